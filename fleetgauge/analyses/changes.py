"""Index definition change tracking across captures, and rollback planning.

Changes are rare, so these analyses work on condensed catalogs: after the scans, their cost scales with the number of
changes rather than the number of captures.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.catalog.definitions import get_named_statements
from fleetgauge.functions.times import timestamp_ntz_literal
from fleetgauge.keys import DATABASE_KEY, NAMED_INDEX_KEY, TABLE_KEY
from fleetgauge.operators.joins import join_skewed, join_large
from fleetgauge.operators.presence import first_per_snapshot, split_consecutive_runs
from fleetgauge.operators.ranking import first_per_group
from fleetgauge.operators.series import time_ordered_window, versions
from fleetgauge.sources.exports import Exports
from fleetgauge.sources.scratch import materialize
from fleetgauge.sources.timeline import Timeline


def build_definition_history(exports: Exports) -> DataFrame:
    """Apply ``build_statement_versions`` to all indexes in the exports."""
    return build_statement_versions(get_named_statements(exports), exports.timeline)


def build_statement_versions(statements: DataFrame, timeline: Timeline) -> DataFrame:
    """Build each named index's version history from its condensed CREATE statements.

    A capture with no statement for the index does not close the current version.
    """
    deduplicated = first_per_snapshot(
        statements.repartition(*NAMED_INDEX_KEY),
        NAMED_INDEX_KEY,
        "object_id",
        "index_id",
    )
    intervals = timeline.dated(split_consecutive_runs(deduplicated))
    previous = (
        F.lag("create_statement")
        .over(time_ordered_window(NAMED_INDEX_KEY, "version_number"))
        .alias("previous_statement")
    )
    return versions(
        intervals,
        NAMED_INDEX_KEY,
        "first_seen",
        ["create_statement"],
        until="last_seen",
    ).select(
        *NAMED_INDEX_KEY,
        "version_number",
        "valid_from",
        "valid_to",
        "last_seen",
        previous,
        "create_statement",
    )


def build_rollback_plan(exports: Exports, point_in_time: datetime | str) -> DataFrame:
    """Return the indexes to ``create``, ``drop`` or ``replace`` to roll each database back to a point in time."""
    statements = materialize(exports.timeline.dated(get_named_statements(exports)))
    captures_as_of = F.filter(
        "seen_at", lambda ts: ts <= timestamp_ntz_literal(point_in_time)
    )
    capture_pairs = statements.groupBy(DATABASE_KEY).agg(
        F.max(F.array_max(captures_as_of)).alias("capture_then"),
        F.max("last_seen").alias("capture_now"),
    )

    def get_statement_at(capture_column: str) -> Column:
        ids = F.when(
            F.array_contains("seen_at", F.col(capture_column)),
            F.struct("object_id", "index_id"),
        )
        return F.min_by("create_statement", ids)

    target_ddl = F.col("statement_then")
    current_ddl = F.col("statement_now")
    action = (
        F.when(current_ddl.isNull(), "create")
        .when(target_ddl.isNull(), "drop")
        .otherwise("replace")
    )
    return (
        join_skewed(
            statements, capture_pairs.dropna(subset="capture_then"), DATABASE_KEY
        )
        .repartition(*NAMED_INDEX_KEY)
        .groupBy(*NAMED_INDEX_KEY, "capture_then", "capture_now")
        .agg(
            get_statement_at("capture_then").alias("statement_then"),
            get_statement_at("capture_now").alias("statement_now"),
        )
        .where(~target_ddl.eqNullSafe(current_ddl))
        .select(
            *NAMED_INDEX_KEY,
            action.alias("plan_action"),
            "capture_then",
            "capture_now",
            target_ddl,
            current_ddl,
        )
    )


def find_dropped_indexes(exports: Exports) -> DataFrame:
    """Return the last CREATE statement for each index name missing from its database's latest capture.

    This includes the former names of renamed indexes.
    """
    name_key = [*TABLE_KEY, "index_name"]
    index_names = (
        exports.complete("db_indexes")
        .groupBy(name_key)
        .agg(F.max("captured_at").alias("name_seen"))
    )
    tables = index_names.groupBy(TABLE_KEY).agg(F.max("name_seen").alias("table_seen"))
    databases = index_names.groupBy(DATABASE_KEY).agg(
        F.max("name_seen").alias("last_visit")
    )
    dropped_indexes = join_skewed(
        join_skewed(index_names, databases, DATABASE_KEY).where(
            "name_seen < last_visit"
        ),
        tables,
        TABLE_KEY,
    )
    latest_statements = first_per_group(
        exports.timeline.dated(get_named_statements(exports)),
        name_key,
        F.desc("last_seen"),
        "index_id",
    )
    return join_large(latest_statements, dropped_indexes, name_key).select(
        *name_key,
        "schema_name",
        "table_name",
        F.col("last_seen").alias("last_scripted"),
        (F.col("table_seen") == F.col("last_visit")).alias("table_exists"),
        "create_statement",
    )
