"""Entry point for the scheduled nightly load."""

from collections.abc import Collection
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import timestamp_ntz_literal
from fleetgauge.history import change_log
from fleetgauge.history.loads import find_pending_captures, stage_fleet
from fleetgauge.history.publishing import loading
from fleetgauge.history.records import with_merge_action
from fleetgauge.history.tables import COLLECTION_RUNS, FILE_HISTORY, INDEX_HISTORY
from fleetgauge.operators.joins import join_large
from fleetgauge.sources.exports import Exports
from fleetgauge.sources.schemas import CAPTURED_TABLES
from fleetgauge.sources.store import Transaction, Store


def run_collection(
    spark: SparkSession,
    export_folder: str,
    store_folder: str,
    run_time: datetime | str,
    exclude: Collection[str] = (),
) -> DataFrame:
    """Run ``collect`` on the exports in ``export_folder`` and the store in ``store_folder``."""
    return collect(
        Store(spark, store_folder), Exports(spark, export_folder), run_time, exclude
    )


def collect(
    store: Store,
    exports: Exports,
    run_time: datetime | str,
    exclude: Collection[str] = (),
) -> DataFrame:
    """Load all pending captures exported by ``run_time`` into both histories in a single transaction.

    Returns a per-server run summary, which is also appended to the store's ``collection_runs``. A run with no new
    captures is a no-op. ``exclude`` lists databases whose indexes are skipped; the first run that no longer excludes
    a database backfills its history. The change log is also updated if the store has one. If the pending captures
    fail validation on any day, the run raises an ``ExportError`` and they all stay pending.
    """
    exports = exports.for_load(CAPTURED_TABLES)
    with loading(store) as change:
        change.create(INDEX_HISTORY, FILE_HISTORY, COLLECTION_RUNS)
        pending = [
            find_pending_captures(change.before, exports, name, exclude)
            for name in ("index", "file")
        ]
        if change_log.has_change_log(change.before):
            pending.append(change_log.find_unlogged_captures(change.before, exports))
        # Treat a null export time as due, so the capture reaches validation instead of staying pending forever.
        is_due = F.coalesce(
            F.col("exported_at") <= timestamp_ntz_literal(run_time), F.lit(True)
        )
        due_exports = exports.of_captures(
            reduce(DataFrame.union, pending).where(is_due)
        )
        if not due_exports.has_captures():
            return change.before.read(COLLECTION_RUNS).limit(0)
        stage_fleet(change, due_exports, exclude)
        return change.append(
            COLLECTION_RUNS,
            _summarize_run(change, due_exports).withColumn(
                "run_time", timestamp_ntz_literal(run_time)
            ),
        )


def _summarize_run(change: Transaction, exports: Exports) -> DataFrame:
    server_key = ["server_id"]
    action = F.col("merge_action")
    capture_stats = (
        exports.captures()
        .groupBy(server_key)
        .agg(
            F.count("*").alias("captures_loaded"),
            F.max("captured_at").alias("newest_capture"),
        )
    )
    index_stats = (
        with_merge_action(*change.compare(INDEX_HISTORY))
        .groupBy(server_key)
        .agg(
            *(
                F.count_if(action == outcome).alias(f"index_rows_{outcome}")
                for outcome in ("inserted", "updated")
            )
        )
    )
    _, appended = change.compare(FILE_HISTORY)
    file_stats = appended.groupBy(server_key).agg(
        F.count("*").alias("file_rows_appended")
    )
    return join_large(
        join_large(capture_stats, index_stats, server_key, "left"),
        file_stats,
        server_key,
        "left",
    ).fillna(0)
