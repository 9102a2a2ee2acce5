"""Log index create, drop, rename, disable and enable events from a stream of ``server_info`` rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetgauge.analyses.lifecycle import (
    detect_index_events,
    get_online_database_captures,
)
from fleetgauge.keys import CAPTURE_KEY, CAPTURED_DATABASE_KEY, DATABASE_KEY, INDEX_KEY
from fleetgauge.operators.joins import join_skewed, join_large
from fleetgauge.operators.series import deduplicate_series, time_ordered_window
from fleetgauge.sources.exports import Exports
from fleetgauge.sources.schemas import TableSchema, build_columns_ddl
from fleetgauge.sources.scratch import materialize
from fleetgauge.sources.store import Transaction, Store, StoredTable
from fleetgauge.streaming.feeds import create_store_writer

# Each database capture paired with the next one. Partitioned by the week of next_capture, or undated while it is null.
VISIT_STEPS = StoredTable(
    "visit_steps",
    TableSchema(
        f"{build_columns_ddl(DATABASE_KEY, 'bigint')}, captured_at timestamp_ntz, next_capture timestamp_ntz"
    ),
    "next_capture",
    by_server=True,
)
INDEX_EVENTS = StoredTable(
    "index_events",
    TableSchema(
        f"""{build_columns_ddl(INDEX_KEY, "bigint")}, captured_at timestamp_ntz, event_type string, previous_capture timestamp_ntz,
        index_name string, previous_name string"""
    ),
    "captured_at",
    by_server=True,
)

# Join key for two consecutive captures of a database, using the event table's column names.
_COMPARISON_KEY = [*DATABASE_KEY, "previous_capture", "captured_at"]


def index_events_writer(
    announcements: DataFrame, store: Store, exports: Exports
) -> DataStreamWriter:
    """Return a writer that maintains the index event log.

    A late-arriving capture between two known ones updates their event timestamps or adds events. Each micro-batch
    compares only newly adjacent captures, so it reads the catalogs of its own captures and their neighbours.
    """

    def stage_batch(txn: Transaction, batch_df: DataFrame) -> None:
        batch_exports = exports.of_captures(batch_df)
        txn.create(INDEX_EVENTS)
        if not batch_exports.has_captures():
            return
        _record_visits(txn, batch_exports)
        old_pairs, new_pairs = map(_build_comparisons, txn.compare(VISIT_STEPS))
        partitions = txn.changed_cells(VISIT_STEPS)
        retained_events = join_skewed(
            txn.before.read(INDEX_EVENTS, partitions),
            new_pairs,
            _COMPARISON_KEY,
            "semi",
        )
        new_events = _detect_index_events(
            materialize(join_large(new_pairs, old_pairs, _COMPARISON_KEY, "anti")),
            exports,
        )
        txn.replace(INDEX_EVENTS, retained_events.unionByName(new_events), partitions)

    return create_store_writer(announcements, store, stage_batch)


def _record_visits(txn: Transaction, batch_exports: Exports) -> None:
    partitions = txn.before.cells_of_servers(
        VISIT_STEPS, batch_exports.captures(), since="captured_at"
    )
    existing = txn.before.read(VISIT_STEPS, partitions).select(CAPTURED_DATABASE_KEY)
    captures = deduplicate_series(
        existing.unionByName(
            batch_exports.cleaned(
                get_online_database_captures(batch_exports), CAPTURED_DATABASE_KEY
            )
        ),
        DATABASE_KEY,
    )
    steps = captures.withColumn(
        "next_capture", F.lead("captured_at").over(time_ordered_window(DATABASE_KEY))
    )
    txn.replace(VISIT_STEPS, steps, partitions)


def _build_comparisons(steps: DataFrame) -> DataFrame:
    return steps.dropna(subset="next_capture").toDF(*_COMPARISON_KEY)


def _detect_index_events(capture_pairs: DataFrame, exports: Exports) -> DataFrame:
    """Detect events for the given pairs of adjacent captures, which stay adjacent when others are filtered out."""
    capture_keys = capture_pairs.selectExpr(
        "server_id", "explode(array(previous_capture, captured_at)) AS captured_at"
    )
    pair_exports = exports.of_captures(
        join_large(
            exports.distinct("server_info"),
            capture_keys.distinct(),
            CAPTURE_KEY,
            "semi",
        )
    )
    return join_skewed(
        detect_index_events(pair_exports), capture_pairs, _COMPARISON_KEY, "semi"
    )
