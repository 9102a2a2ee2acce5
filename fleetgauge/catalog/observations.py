"""Build observations: the data recorded for one index partition in one capture.

An observation has two parts. The index definition (names, settings, statements, identity) rarely changes, so
``identify_partitions`` computes it once per version. The reading (size and usage) changes with every capture, so
``with_size_and_usage`` joins it only for the captures that the caller needs.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.catalog.databases import get_online_user_databases, with_last_restore
from fleetgauge.catalog.definitions import (
    get_table_indexes,
    with_column_lists,
    with_create_statement,
    with_index_options,
)
from fleetgauge.catalog.partitions import (
    explode_partitions,
    index_size_mb,
    compute_bitmask_partition_totals,
    compute_partition_totals,
)
from fleetgauge.functions.indexes import index_hash
from fleetgauge.functions.statements import create_statement, drop_statement
from fleetgauge.keys import (
    CAPTURED_DATABASE_KEY,
    CAPTURED_INDEX_KEY,
    CAPTURED_PARTITION_KEY,
    DATABASE_KEY,
    INDEX_KEY,
    INDEX_NAME_COLUMNS,
)
from fleetgauge.operators.joins import join_large
from fleetgauge.operators.presence import (
    first_per_snapshot,
    join_per_snapshot,
    explode_snapshots,
)
from fleetgauge.operators.ranking import drop_duplicate_rows
from fleetgauge.sources.exports import Exports
from fleetgauge.sources.schemas import (
    SYSTEM_COUNTERS,
    SYSTEM_TIMES,
    USER_COUNTERS,
    USER_TIMES,
)

USAGE_COLUMNS = [*USER_COUNTERS, *USER_TIMES, *SYSTEM_COUNTERS, *SYSTEM_TIMES]
FLAG_COLUMNS = [
    "is_unique",
    "is_unique_constraint",
    "is_primary_key",
    "is_disabled",
    "is_hypothetical",
    "allow_row_locks",
    "allow_page_locks",
]
SETTING_COLUMNS = [*FLAG_COLUMNS, "fill_factor", "has_filter", "filter_definition"]
SIZE_COLUMNS = ["row_count", "index_size_mb"]
STATEMENT_COLUMNS = ["drop_statement", "create_statement"]

_NAME_COLUMNS = ["database_name", *INDEX_NAME_COLUMNS, "index_type"]
_IDENTITY_COLUMNS = [*STATEMENT_COLUMNS, "index_hash"]
_DATABASE_CAPTURE_COLUMNS = [
    *CAPTURED_DATABASE_KEY,
    "database_name",
    "last_restored",
    "index_types",
]


def get_fleet_database_captures(
    exports: Exports, exclude: Collection[str] = ()
) -> DataFrame:
    """Return the database captures for a fleet-wide index load, with ``index_types`` and ``last_restored``."""
    return with_last_restore(get_online_user_databases(exports, exclude), exports)


def is_selected_type() -> Column:
    """Return whether the index type is in the database capture's ``index_types``."""
    return F.expr("array_contains(index_types, type_desc)")


def identify_partitions(exports: Exports, database_captures: DataFrame) -> DataFrame:
    """Return the condensed index partitions of the given captures, with names, settings, DDL and ``index_hash``.

    The result is partitioned by ``index_hash``, so grouping by it needs no additional shuffle.
    """
    indexes_with_ddl = with_create_statement(
        _get_selected_indexes(exports, database_captures), exports
    )
    return _deduplicate_by_identity(
        _add_identity_columns(
            explode_partitions(indexes_with_ddl, exports)
        ).repartition("index_hash")
    )


def identify_partitions_with_readings(
    exports: Exports, database_captures: DataFrame
) -> DataFrame:
    """Like ``identify_partitions``, but return one row per index partition and capture, with size and usage.

    The result is partitioned by ``lane``, a hash of the database key and index name columns. Readings are joined while
    the indexes are still partitioned by id, and DDL and identity hashes are computed after the last shuffle. This is
    faster when most readings are needed, as in a single nightly load.
    """
    usage = exports.timeline.mark(
        exports.raw("index_usage", allow_floods=False), INDEX_KEY
    )
    indexes = explode_snapshots(
        with_column_lists(
            with_index_options(
                _get_selected_indexes(exports, database_captures), exports
            ),
            exports,
        )
    )
    for readings in (
        drop_duplicate_rows(usage, [*INDEX_KEY, "block", "seen"]),
        compute_bitmask_partition_totals(exports),
    ):
        indexes = join_per_snapshot(indexes, readings, INDEX_KEY, "left")
    indexes_with_size = indexes.withColumns(
        {
            "index_size_mb": index_size_mb(),
            "lane": F.hash(*DATABASE_KEY, *INDEX_NAME_COLUMNS),
        }
    )
    indexes_with_ddl = (
        _fill_missing_counters(indexes_with_size)
        .repartition("lane")
        .withColumn("create_statement", create_statement())
    )
    return _deduplicate_by_identity(
        _add_identity_columns(indexes_with_ddl, "lane", *SIZE_COLUMNS, *USAGE_COLUMNS),
        "lane",
    )


def _get_selected_indexes(exports: Exports, database_captures: DataFrame) -> DataFrame:
    return (
        get_table_indexes(exports, database_captures.select(_DATABASE_CAPTURE_COLUMNS))
        .where(is_selected_type())
        .where("schema_name IS NOT NULL")
    )


def _add_identity_columns(partitions: DataFrame, *extra_columns: str) -> DataFrame:
    return partitions.withColumns(
        {
            "index_type": F.col("type_desc"),
            "drop_statement": drop_statement(),
            "index_hash": index_hash(),
        }
    ).selectExpr(
        *INDEX_KEY,
        "partition_number",
        *_NAME_COLUMNS,
        *SETTING_COLUMNS,
        *_IDENTITY_COLUMNS,
        "last_restored",
        *extra_columns,
        "block",
        "seen",
    )


def _deduplicate_by_identity(
    partitions: DataFrame, *partition_columns: str
) -> DataFrame:
    """Keep one row per ``index_hash`` and capture, since a dirty catalog read can show two tables with the same name."""
    return first_per_snapshot(
        partitions, [*partition_columns, "index_hash"], "object_id"
    )


def build_reading_key() -> Column:
    """Build a struct of the captured partition's key columns."""
    return F.expr(f"struct({', '.join(CAPTURED_PARTITION_KEY)})")


def with_size_and_usage(df: DataFrame, exports: Exports) -> DataFrame:
    """Add partition size and usage by joining on the ``reading`` column, a key from ``build_reading_key``."""
    readings = (
        join_large(
            compute_partition_totals(exports),
            exports.distinct("index_usage"),
            CAPTURED_INDEX_KEY,
            "full",
        )
        .withColumn("found", build_reading_key())
        .drop(*CAPTURED_PARTITION_KEY)
    )
    # Use null-safe equality: an index without partitions has one reading, with a null partition number.
    index_condition = " AND ".join(
        f"reading.{name} = found.{name}" for name in CAPTURED_INDEX_KEY
    )
    join_condition = F.expr(
        f"{index_condition} AND reading.partition_number <=> found.partition_number"
    )
    joined = df.join(readings.hint("merge"), join_condition, "left")
    return _fill_missing_counters(joined.withColumn("index_size_mb", index_size_mb()))


def with_usage(indexes: DataFrame, exports: Exports) -> DataFrame:
    """Add usage counters and last-use timestamps to captured indexes."""
    return _fill_missing_counters(
        join_large(indexes, exports.distinct("index_usage"), CAPTURED_INDEX_KEY, "left")
    )


def build_observations(exports: Exports, database_captures: DataFrame) -> DataFrame:
    """Build observations for the given database captures."""
    captured_partitions = exports.timeline.expand(
        identify_partitions(exports, database_captures), by_uptime=True
    )
    return with_size_and_usage(
        captured_partitions.withColumn("reading", build_reading_key()), exports
    ).selectExpr(
        *CAPTURED_PARTITION_KEY,
        *_NAME_COLUMNS,
        *SIZE_COLUMNS,
        *USAGE_COLUMNS,
        *SETTING_COLUMNS,
        "server_start_time",
        *_IDENTITY_COLUMNS,
    )


def build_fleet_observations(
    exports: Exports, exclude: Collection[str] = ()
) -> DataFrame:
    """Build observations for the default index types in all online user databases."""
    return build_observations(exports, get_fleet_database_captures(exports, exclude))


def get_index_identities(exports: Exports) -> DataFrame:
    """Return one row per ``index_hash`` in the fleet, with its identifying fields and first and last seen times."""
    partition_number = F.zeroifnull("partition_number").alias("partition_number")
    fields = F.struct(
        *DATABASE_KEY,
        "database_name",
        *INDEX_NAME_COLUMNS,
        "index_id",
        partition_number,
        "last_restored",
    )
    versions = exports.timeline.dated(
        identify_partitions(exports, get_fleet_database_captures(exports))
    )
    identities = versions.groupBy("index_hash").agg(
        F.min_by(fields, "first_seen").alias("fields"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    )
    return identities.select("index_hash", "fields.*", "first_seen", "last_seen")


def _fill_missing_counters(indexes: DataFrame) -> DataFrame:
    """Fill null counters with 0, as an index unused since the restart has no usage row. Last-use times stay null."""
    return indexes.fillna(0, [*USER_COUNTERS, *SYSTEM_COUNTERS])
