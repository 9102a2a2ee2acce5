"""Database and index lifecycle events (create, drop, rename, disable) and their impact."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.catalog.databases import (
    ONLINE_STATE,
    get_all_databases,
    select_database_names,
    with_last_restore,
)
from fleetgauge.catalog.definitions import get_table_indexes
from fleetgauge.functions.indexes import is_enabled
from fleetgauge.functions.statements import drop_statement
from fleetgauge.functions.times import days
from fleetgauge.keys import (
    CAPTURE_KEY,
    CAPTURED_DATABASE_KEY,
    CAPTURED_INDEX_KEY,
    DATABASE_KEY,
    INDEX_KEY,
    INDEX_NAME_COLUMNS,
    TABLE_KEY,
)
from fleetgauge.operators.components import connected_components, relabel
from fleetgauge.operators.joins import join_skewed
from fleetgauge.operators.presence import (
    condense,
    join_per_snapshot,
    split_consecutive_runs,
)
from fleetgauge.operators.series import time_ordered_window, aggregate_runs
from fleetgauge.sources.exports import Exports, filter_to_latest_capture
from fleetgauge.sources.scratch import materialize
from fleetgauge.sources.timeline import Timeline


def get_online_database_captures(exports: Exports) -> DataFrame:
    """Return the captures in which each database was online, including duplicates and incomplete captures."""
    return (
        get_all_databases(exports)
        .where(F.col("state_code") == ONLINE_STATE)
        .select(CAPTURED_DATABASE_KEY)
    )


def detect_index_events(exports: Exports) -> DataFrame:
    """Detect when indexes were ``created``, ``dropped``, ``renamed``, ``disabled`` or ``enabled``.

    Only captures in which the database is online are compared, so going offline does not produce drop events.
    """
    indexes = exports.raw("db_indexes").select(
        *CAPTURED_INDEX_KEY, "index_name", "is_disabled"
    )
    event_conditions = {
        "disabled": F.expr("is_disabled AND NOT before.is_disabled"),
        "enabled": F.expr("before.is_disabled AND NOT is_disabled"),
    }
    return _extract_events(
        _build_state_intervals(
            exports.timeline, indexes, INDEX_KEY, get_online_database_captures(exports)
        ),
        INDEX_KEY,
        "index_name",
        event_conditions,
    )


def detect_database_events(exports: Exports) -> DataFrame:
    """Detect database events: ``created``, ``dropped``, ``renamed``, ``restored``, ``went_offline``, ``came_online``.

    A ``replaced`` event is emitted when the creation date for a database id changes. Most of these events give the
    database's indexes new identities or reset their counters, so they explain discontinuities in the index history.
    """
    databases = with_last_restore(get_all_databases(exports), exports).selectExpr(
        *CAPTURED_DATABASE_KEY,
        "database_name",
        "create_date",
        "last_restored",
        f"state_code = {ONLINE_STATE} AS is_online",
    )
    # The restore log is keyed by name, so a renamed or new database can also match an old restore.
    is_recent_restore = F.expr("last_restored > greatest(create_date, previous_visit)")
    event_conditions = {
        "replaced": F.expr("create_date != before.create_date"),
        "restored": F.expr("last_restored > before.last_restored") & is_recent_restore,
        "went_offline": F.expr("before.is_online AND NOT is_online"),
        "came_online": F.expr("is_online AND NOT before.is_online"),
    }
    intervals = _build_state_intervals(
        exports.timeline,
        databases,
        DATABASE_KEY,
        exports.captures().select(CAPTURE_KEY),
    )
    return _extract_events(intervals, DATABASE_KEY, "database_name", event_conditions)


def _build_state_intervals(
    timeline: Timeline, entities: DataFrame, key: Sequence[str], captures: DataFrame
) -> DataFrame:
    """Build intervals of consecutive captures in which each entity's state is unchanged.

    ``captures`` holds the relevant captures of the entities' parent, a server or a database. Each interval gets the
    parent's adjacent captures as ``previous_visit`` and ``next_visit``. ``before`` holds the entity's state at the
    previous capture, if it existed then; ``stays`` indicates whether it still exists at the next capture.
    """
    parent_key = [name for name in captures.columns if name != "captured_at"]
    parent_window = time_ordered_window(parent_key, "first_seen")
    entity_window = time_ordered_window(key, "first_seen")
    adjacent_captures = F.array(
        F.lag("last_seen").over(parent_window), F.lead("first_seen").over(parent_window)
    )
    parent_captures = timeline.dated(timeline.condense(captures)).select(
        *parent_key,
        "block",
        "seen",
        F.concat("seen_at", adjacent_captures).alias("visits"),
    )
    intervals = timeline.dated(
        split_consecutive_runs(
            join_per_snapshot(timeline.condense(entities), parent_captures, parent_key)
        )
    ).selectExpr(
        "*",
        "array_max(filter(visits, visit -> visit < first_seen)) AS previous_visit",
        "array_min(filter(visits, visit -> visit > last_seen)) AS next_visit",
    )
    state = F.struct(
        *(name for name in entities.columns if name not in [*key, "captured_at"])
    )
    exists_in_previous = F.lag("last_seen").over(entity_window) == F.col(
        "previous_visit"
    )
    exists_in_next = (
        F.lead("first_seen").over(entity_window).eqNullSafe(F.col("next_visit"))
    )
    return intervals.withColumns(
        {
            "before": F.when(exists_in_previous, F.lag(state).over(entity_window)),
            "stays": exists_in_next,
        }
    )


def _extract_events(
    intervals: DataFrame,
    key: Sequence[str],
    name: str,
    extra_conditions: Mapping[str, Column],
) -> DataFrame:
    """Return one row per create, drop or rename (a change in column ``name``), and per ``extra_conditions`` match."""
    event_conditions = {
        "created": F.expr("before IS NULL AND previous_visit IS NOT NULL"),
        "dropped": F.expr("NOT stays"),
        "renamed": F.expr(
            f"before IS NOT NULL AND {name} IS DISTINCT FROM before.{name}"
        ),
        **extra_conditions,
    }
    event_types = F.array(
        *(
            F.when(condition, event_type)
            for event_type, condition in event_conditions.items()
        )
    )
    events = intervals.withColumn("event_type", F.explode(event_types)).dropna(
        subset="event_type"
    )
    # A drop is detected at the first capture after the interval; all other events occur at its start.
    return events.withColumn("is_drop", F.col("event_type") == "dropped").selectExpr(
        *key,
        "if(is_drop, next_visit, first_seen) AS captured_at",
        "event_type",
        "if(is_drop, last_seen, previous_visit) AS previous_capture",
        f"if(is_drop, NULL, {name}) AS {name}",
        f"if(is_drop, {name}, before.{name}) AS previous_name",
    )


def compute_change_impact(
    events: DataFrame, usage: DataFrame, window_days: float = 7
) -> DataFrame:
    """Compute daily reads of a table's heap or clustered index before and after each secondary index change.

    Renames are ignored.
    """
    changes = events.where("index_id > 1 AND event_type != 'renamed'").alias("change")
    base_usage = usage.where("index_id < 2 AND interval_days > 0").alias("base")
    changed_at = F.col("change.captured_at")
    measured_at = F.col("base.captured_at")
    same_table = [
        F.col(f"change.{name}") == F.col(f"base.{name}") for name in TABLE_KEY
    ]
    is_in_window = measured_at.between(
        changed_at - days(window_days), changed_at + days(window_days)
    )
    periods = {"before": measured_at < changed_at, "after": measured_at > changed_at}

    def compute_read_rate(in_period: Column) -> Column:
        return F.sum(F.when(in_period, F.col("read_count"))) / F.sum(
            F.when(in_period, F.col("interval_days"))
        )

    event_key = [f"change.{name}" for name in [*INDEX_KEY, "captured_at", "event_type"]]
    # Repartitioning by event lets adaptive execution split skewed join partitions for tables with many changes.
    return (
        changes.join(base_usage.hint("merge"), [*same_table, is_in_window], "left")
        .repartition(*event_key)
        .groupBy(event_key)
        .agg(
            *(
                F.count_if(in_period).alias(f"captures_{period}")
                for period, in_period in periods.items()
            ),
            *(
                compute_read_rate(in_period).alias(f"base_reads_{period}")
                for period, in_period in periods.items()
            ),
        )
    )


def find_inactive_indexes(exports: Exports) -> DataFrame:
    """Find indexes on user tables that are disabled or hypothetical in their server's latest capture.

    The standard reports exclude these, so they are easy to overlook. ``last_enabled`` is the last capture in which the
    index was enabled, if any, and ``dormant_since`` is the first capture after that.
    """
    versions = exports.timeline.dated(
        get_table_indexes(exports, select_database_names(get_all_databases(exports)))
    )
    index_window = Window.partitionBy(INDEX_KEY)
    first_inactive_capture = F.expr(
        "array_min(filter(seen_at, time -> last_enabled IS NULL OR time > last_enabled))"
    )
    inactive_indexes = (
        versions.withColumn(
            "last_enabled",
            F.max(F.when(is_enabled(), F.col("last_seen"))).over(index_window),
        )
        .withColumn("dormant_since", F.min(first_inactive_capture).over(index_window))
        .where(~is_enabled())
    )
    index_columns = [
        *INDEX_KEY,
        "database_name",
        *INDEX_NAME_COLUMNS,
        "is_disabled",
        "is_hypothetical",
    ]
    return filter_to_latest_capture(
        inactive_indexes, "last_seen", exports.captures()
    ).select(
        *index_columns,
        "last_enabled",
        "dormant_since",
        drop_statement().alias("drop_statement"),
    )


def build_index_lineage(exports: Exports) -> DataFrame:
    """Map each (index id, name) pair of a table to its earliest ancestor through renames and re-creations.

    A re-created index keeps its name, so the graph's nodes are the table's index names and its only edges are renames.
    """
    named_indexes = (
        exports.raw("db_indexes")
        .select(*CAPTURED_INDEX_KEY, "index_name")
        .dropna(subset="index_name")
    )
    observations = materialize(exports.timeline.condense(named_indexes))
    nodes = (
        exports.timeline.dated(observations)
        .groupBy(*INDEX_KEY, "index_name")
        .agg(
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
        .withColumn("lineage", _build_name_node("index_name"))
    )
    members = materialize(
        relabel(
            nodes,
            "lineage",
            connected_components(_build_rename_edges(observations, exports)),
        )
    )
    lineages = members.groupBy("lineage").agg(
        F.min(F.struct("first_seen", "index_id", "index_name")).alias("root"),
        F.count("*").alias("lineage_size"),
    )
    root_columns = [
        F.col(f"root.{name}").alias(f"root_{name}")
        for name in ("index_id", "index_name")
    ]
    return join_skewed(members, lineages, ["lineage"]).select(
        *INDEX_KEY,
        "index_name",
        "first_seen",
        "last_seen",
        *root_columns,
        "lineage_size",
    )


def _build_name_node(name: str) -> Column:
    return F.struct(*TABLE_KEY, F.col(name).alias("name"))


def _build_rename_edges(observations: DataFrame, exports: Exports) -> DataFrame:
    """Build edges between consecutive names of an index id, unless the table was captured without it in between."""
    intervals = exports.timeline.dated(split_consecutive_runs(observations))
    name_changes = (
        aggregate_runs(
            intervals, INDEX_KEY, "first_seen", ["index_name"], until="last_seen"
        )
        .withColumn(
            "next_name",
            F.lead("index_name").over(time_ordered_window(INDEX_KEY, "run_number")),
        )
        .dropna(subset="next_name")
        .alias("handover")
    )
    tables = exports.timeline.dated(
        condense(observations, without=["index_id", "index_name"])
    ).alias("table")
    same_table = [
        F.col(f"handover.{name}") == F.col(f"table.{name}") for name in TABLE_KEY
    ]
    has_capture_in_gap = F.expr(
        "exists(seen_at, time -> time > last_time AND time < next_time)"
    )
    renames = name_changes.join(
        tables.hint("merge"), [*same_table, has_capture_in_gap], "anti"
    )
    return renames.select(
        _build_name_node("index_name").alias("a"),
        _build_name_node("next_name").alias("b"),
    )
