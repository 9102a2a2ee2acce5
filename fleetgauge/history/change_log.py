"""An append-only log of changes to the definitions and user counters of all indexes.

The index history keeps only each uptime's last counters. This log records every change, so trends and definition
history remain available after the raw exports are deleted. See ``operators.transitions`` for the entry format. Once a
store has a log, every fleet index load, nightly or streaming, updates it in the same commit as the history.
"""

from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.catalog.definitions import get_named_statements
from fleetgauge.functions.times import timestamp_ntz_literal
from fleetgauge.history.tables import (
    COUNTER_LOG,
    DEFINITION_COLUMNS,
    DEFINITION_LOG,
    LOGGED_CAPTURES,
    ChangeLog,
)
from fleetgauge.keys import CAPTURE_KEY, CAPTURED_INDEX_KEY, INDEX_KEY
from fleetgauge.operators import transitions
from fleetgauge.operators.joins import join_lookup, join_large
from fleetgauge.operators.presence import first_per_snapshot
from fleetgauge.operators.ranking import first_per_group
from fleetgauge.operators.series import time_ordered_window, aggregate_runs
from fleetgauge.sources.counts import TableStats
from fleetgauge.sources.drift import (
    WriteAction,
    get_validated_writes,
    run_validated_loads,
)
from fleetgauge.sources.exports import Exports
from fleetgauge.sources.layout import BUCKETED_TABLES
from fleetgauge.sources.schemas import USER_COUNTERS
from fleetgauge.sources.scratch import materialize
from fleetgauge.sources.store import Transaction, Snapshot, Store
from fleetgauge.sources.timeline import Timeline

LOG_SOURCE_TABLES = ["server_info", *BUCKETED_TABLES]


def has_change_log(snapshot: Snapshot) -> bool:
    """Return whether the store has a change log."""
    return snapshot.has(LOGGED_CAPTURES)


def init_change_log(store: Store) -> None:
    """Create an empty change log if none exists. The next nightly run backfills all captures still available."""
    with store.change() as change:
        change.create(LOGGED_CAPTURES, *DEFINITION_LOG, *COUNTER_LOG)


def log_changes(store: Store, exports: Exports) -> None:
    """Append all unlogged captures to the log, regardless of age. The first call creates the log."""
    with store.change() as change:
        stage_changes(change, exports)


def find_unlogged_captures(snapshot: Snapshot, exports: Exports) -> DataFrame:
    """Return the complete captures that are not in the log yet."""
    logged = snapshot.read(
        LOGGED_CAPTURES, snapshot.cells_on(LOGGED_CAPTURES, exports.days)
    )
    return join_large(exports.captures(), logged, CAPTURE_KEY, "anti")


def stage_changes(change: Transaction, exports: Exports) -> None:
    """Log new captures in an existing transaction. Only they are read; adjacent captures' state comes from the log."""
    run_validated_loads(exports.spark, partial(log_writes, change, exports))


def log_writes(change: Transaction, exports: Exports) -> list[WriteAction]:
    """Validate the unlogged captures and return the write actions that append them to the log."""
    before = change.before
    exports = exports.for_load(LOG_SOURCE_TABLES)
    change.create(LOGGED_CAPTURES, *DEFINITION_LOG, *COUNTER_LOG)
    new = exports.of_captures(find_unlogged_captures(before, exports))
    if not new.has_captures():
        return []
    logged = before.read(
        LOGGED_CAPTURES, before.cells_of_servers(LOGGED_CAPTURES, new.captures())
    )
    logged = join_lookup(
        logged,
        new.captures().select("server_id").distinct(),
        new.timeline.count,
        ["server_id"],
        "semi",
    )
    adjacent_captures = materialize(
        transitions.get_adjacent_captures(new.captures(), logged)
    )
    return get_validated_writes(
        new,
        LOG_SOURCE_TABLES,
        partial(
            _append_entries,
            change,
            DEFINITION_LOG,
            _get_index_definitions,
            new,
            adjacent_captures,
        ),
        partial(
            _append_entries,
            change,
            COUNTER_LOG,
            _get_nonzero_counters,
            new,
            adjacent_captures,
        ),
        partial(change.append, LOGGED_CAPTURES, new.captures()),
    )


def read_logged_timeline(snapshot: Snapshot) -> Timeline:
    """Return the timeline of logged captures."""
    captures = snapshot.read(LOGGED_CAPTURES)
    return Timeline(captures, TableStats.of(captures))


def stretches(snapshot: Snapshot) -> DataFrame:
    """Return one row per index and run of consecutive captures with the same name, statement, uptime and counters."""
    timeline = read_logged_timeline(snapshot)
    numbered = timeline.numbered()
    capture_count = timeline.count
    uptimes = aggregate_runs(
        numbered, ["server_id"], "n", ["server_start_time"]
    ).groupBy("server_id")
    uptimes = uptimes.agg(
        F.expr(
            "collect_list(struct(first_time, last_time, server_start_time)) AS uptimes"
        )
    )
    overlapping = "filter(uptimes, uptime -> uptime.first_time <= last_n AND uptime.last_time >= first_n)"
    spans = (
        join_lookup(
            _build_state_spans(snapshot, timeline),
            uptimes,
            capture_count,
            ["server_id"],
        )
        .selectExpr("* EXCEPT (uptimes)", f"inline({overlapping})")
        .withColumns(
            {
                "first_n": F.greatest("first_n", "first_time"),
                "last_n": F.least("last_n", "last_time"),
            }
        )
    )
    for bound in ("first", "last"):
        capture_times = numbered.selectExpr(
            "server_id", f"n AS {bound}_n", f"captured_at AS {bound}_seen"
        )
        spans = join_lookup(
            spans, capture_times, capture_count, ["server_id", f"{bound}_n"]
        )
    state_columns = [
        "server_start_time",
        "index_name",
        *USER_COUNTERS,
        "create_statement",
    ]
    return spans.selectExpr(
        *INDEX_KEY,
        "first_seen",
        "last_seen",
        "last_n - first_n + 1L AS captures",
        *state_columns,
    )


def read_counter_readings(snapshot: Snapshot) -> DataFrame:
    """Return user counters per index and logged capture, as input for ``analyses.usage.compute_interval_deltas``."""
    timeline = read_logged_timeline(snapshot)
    counters = _build_state_spans(snapshot, timeline).select(
        *INDEX_KEY, "first_n", "last_n", *USER_COUNTERS
    )
    return timeline.expand(
        timeline.condense_spans(counters), by_uptime=True
    ).withColumn("is_listed", F.lit(True))


def read_statements(snapshot: Snapshot) -> tuple[DataFrame, Timeline]:
    """Return the ``get_named_statements`` rows for all logged captures, and the timeline used to condense them."""
    timeline = read_logged_timeline(snapshot)
    states = snapshot.read(DEFINITION_LOG.entries).selectExpr(
        *CAPTURED_INDEX_KEY, "after AS state"
    )
    spans = transitions.compute_state_spans(
        states, timeline.numbered(), timeline.count, INDEX_KEY
    )
    return (
        timeline.condense_spans(spans.where("create_statement IS NOT NULL")),
        timeline,
    )


def indexes_as_of(snapshot: Snapshot, point_in_time: datetime | str) -> DataFrame:
    """Return index definitions and counters from each server's latest logged capture at or before ``point_in_time``.

    Partitions for later weeks are not read.
    """
    cutoff = datetime.fromisoformat(str(point_in_time))

    def read_state(log: ChangeLog) -> DataFrame:
        entries = snapshot.read(log.entries, snapshot.cells(log.entries, until=cutoff))
        latest = _get_latest_entries(
            entries.where(F.col("captured_at") <= timestamp_ntz_literal(cutoff))
        )
        return latest.where("after IS NOT NULL").select(*INDEX_KEY, "after.*")

    indexes = join_large(
        read_state(DEFINITION_LOG), read_state(COUNTER_LOG), INDEX_KEY, "left"
    )
    return indexes.fillna(0, USER_COUNTERS).select(
        *INDEX_KEY, "index_name", *USER_COUNTERS, "create_statement"
    )


def _append_entries(
    change: Transaction,
    log: ChangeLog,
    observe: Callable[[Exports], DataFrame],
    new: Exports,
    around: DataFrame,
) -> None:
    """Append log entries for the new captures and upsert each index's latest entry into ``log.heads``.

    In-order captures need only ``log.heads``. Late-arriving captures also need the entries from their own week onward.
    """
    before = change.before
    max_captures = 3 * new.timeline.count
    heads = before.read(log.heads, before.cells_of_servers(log.heads, around))
    later_entries = before.read(
        log.entries,
        before.cells_of_servers(log.entries, around.where("is_late"), "captured_at"),
    )
    observations = observe(new).unionByName(
        transitions.recall(heads, later_entries, around, max_captures, INDEX_KEY)
    )
    appended = change.append(
        log.entries,
        transitions.build_transition_entries(
            observations, around, max_captures, INDEX_KEY
        ),
    )
    if change.changed_cells(log.entries):
        change.upsert(
            log.heads,
            _get_latest_entries(appended.select(log.heads.schema.columns)),
            _get_latest_entries,
            outline=appended,
        )


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    return first_per_group(entries, INDEX_KEY, F.desc("captured_at"))


def _get_index_definitions(exports: Exports) -> DataFrame:
    """Return every listed index with its name, plus its table's names and its CREATE statement when it has one."""
    exports = exports.by_bucket()
    timeline = exports.timeline
    names = timeline.condense(
        exports.catalog("db_indexes").select(*CAPTURED_INDEX_KEY, "index_name"),
        next_key=INDEX_KEY,
    )
    combined = get_named_statements(exports).unionByName(
        names, allowMissingColumns=True
    )
    deduplicated = first_per_snapshot(
        combined.withColumn("is_bare", F.isnull("create_statement")),
        INDEX_KEY,
        "is_bare",
    )
    return timeline.dated(deduplicated).select(
        *INDEX_KEY, F.struct(*DEFINITION_COLUMNS).alias("state"), "seen_at"
    )


def _get_nonzero_counters(exports: Exports) -> DataFrame:
    """Return readings with any nonzero counter, so an unused index gets no entry whether or not it has a usage row."""
    nonzero_usage = exports.complete("index_usage").where(
        " OR ".join(f"{name} != 0" for name in USER_COUNTERS)
    )
    return nonzero_usage.select(
        *INDEX_KEY,
        F.struct(*USER_COUNTERS).alias("state"),
        F.array("captured_at").alias("seen_at"),
    )


def _build_state_spans(snapshot: Snapshot, timeline: Timeline) -> DataFrame:
    """Build the spans in which an index's name, statement and counters are unchanged, in one pass over both logs."""
    definitions, counters = (
        snapshot.read(log.entries).selectExpr(
            *CAPTURED_INDEX_KEY, f"struct(after) AS {name}"
        )
        for log, name in [(DEFINITION_LOG, "definition"), (COUNTER_LOG, "counters")]
    )
    forward_fill_window = time_ordered_window(INDEX_KEY).rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    fields = ["definition.after.index_name", "definition.after.create_statement"]
    fields += [f"zeroifnull(counters.after.{name}) AS {name}" for name in USER_COUNTERS]
    states = (
        definitions.unionByName(counters, allowMissingColumns=True)
        .withColumns(
            {
                name: F.last(name, ignorenulls=True).over(forward_fill_window)
                for name in ("definition", "counters")
            }
        )
        .selectExpr(
            *CAPTURED_INDEX_KEY,
            f"if(definition.after IS NULL, NULL, struct({', '.join(fields)})) AS state",
        )
    )
    return transitions.compute_state_spans(
        states, timeline.numbered(), timeline.count, INDEX_KEY
    )
