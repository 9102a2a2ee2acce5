"""Dry runs of the loads: each populates a scratch store from the exports and returns the stored result."""

from collections.abc import Callable, Collection, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.catalog.databases import online_databases, get_online_user_databases
from fleetgauge.functions.times import days, timestamp_ntz_literal
from fleetgauge.history import loads, records
from fleetgauge.history.change_log import log_changes
from fleetgauge.history.nightly import run_collection
from fleetgauge.history.tables import (
    COLLECTION_RUNS,
    FILE_HISTORY,
    INDEX_HISTORY,
    QUARANTINE,
    compact,
)
from fleetgauge.history.takeover import import_legacy_indexes
from fleetgauge.keys import CAPTURE_KEY, DATABASE_KEY
from fleetgauge.operators.joins import join_large
from fleetgauge.plans.changes import ROLLBACK_POINT
from fleetgauge.plans.stored import query_store
from fleetgauge.session import run_concurrently
from fleetgauge.sources.exports import Exports
from fleetgauge.sources.ingest import (
    estimate_bucket_count,
    ingest_parquet,
    init_landing_buckets,
)
from fleetgauge.sources.scratch import create_scratch_folder
from fleetgauge.sources.store import Store, create_scratch_store
from fleetgauge.streaming.feeds import run_available_now, read_export_stream
from fleetgauge.streaming.histories import index_history_writer

# Example defaults for the dry runs, chosen to match the sample fleets.
SECOND_RUN_FROM = "2024-03-04 00:00:00"
SECOND_LOG_FROM = "2024-02-19 00:00:00"
RUN_TIMES = ("2024-03-09 06:00:00", "2024-03-10 06:00:00", "2024-03-11 06:00:00")
EXCLUDED_AT_FIRST = ("quorvekworks", "ULMDEXOSKMARKET")


def load_all_index_metrics(
    spark: SparkSession, folder: str, exclude: Collection[str] = ()
) -> DataFrame:
    """The index history of all online user databases: one row per index identity and server uptime."""
    store = create_scratch_store(spark)
    loads.load_all_indexes(store, Exports(spark, folder), exclude)
    return store.read(INDEX_HISTORY)


def load_index_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """The index history of the databases and index types that the load requests name."""
    store = create_scratch_store(spark)
    exports = Exports(spark, folder)
    loads.load_requested_indexes(store, exports, exports.raw("load_requests"))
    return store.read(INDEX_HISTORY)


def load_all_file_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Load the file history of all online databases: one row per file and capture."""
    store = create_scratch_store(spark)
    loads.load_all_files(store, Exports(spark, folder))
    return store.read(FILE_HISTORY).select(records.FILE_METRIC_COLUMNS)


def load_file_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Load the file history of the databases specified in the load requests."""
    store = create_scratch_store(spark)
    exports = Exports(spark, folder)
    loads.load_requested_files(store, exports, exports.raw("load_requests"))
    return store.read(FILE_HISTORY).select(records.FILE_METRIC_COLUMNS)


def merge_index_metrics(
    spark: SparkSession,
    folder: str,
    cutoff: datetime | str = SECOND_RUN_FROM,
    overlap_days: float = 3,
) -> DataFrame:
    """The index history after two overlapping loads, with what the second did to each row."""
    store = _load_in_two_runs(
        loads.load_all_indexes, Exports(spark, folder), cutoff, overlap_days
    )
    return records.with_merge_action(
        store.snapshot(1).read(INDEX_HISTORY), store.read(INDEX_HISTORY)
    )


def append_file_metrics(
    spark: SparkSession,
    folder: str,
    cutoff: datetime | str = SECOND_RUN_FROM,
    overlap_days: float = 3,
) -> DataFrame:
    """Return the file history after two overlapping loads, with the run that wrote each row."""
    return _load_in_two_runs(
        loads.load_all_files, Exports(spark, folder), cutoff, overlap_days
    ).read(FILE_HISTORY)


def compact_file_history(
    spark: SparkSession,
    folder: str,
    cutoff: datetime | str = SECOND_RUN_FROM,
    overlap_days: float = 3,
) -> DataFrame:
    """Return the file history after two overlapping loads and compaction of the weekly partitions both wrote to."""
    store = _load_in_two_runs(
        loads.load_all_files, Exports(spark, folder), cutoff, overlap_days
    )
    compact(store)
    return store.read(FILE_HISTORY)


def stored_file_sizes(
    spark: SparkSession,
    folder: str,
    cutoff: datetime | str = SECOND_RUN_FROM,
    overlap_days: float = 3,
) -> DataFrame:
    """Return current file sizes after two overlapping loads, from the latest-record table that the loads maintain."""
    store = _load_in_two_runs(
        loads.load_all_files, Exports(spark, folder), cutoff, overlap_days
    )
    return query_store(store.snapshot(), "current_file_sizes")


def file_load_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Count the rows per capture that a single file load appended to the history or quarantined."""
    store = create_scratch_store(spark)
    loads.load_all_files(store, Exports(spark, folder))
    accepted = store.read(FILE_HISTORY).selectExpr(
        "server_id", "capture_date AS captured_at", "true AS is_accepted"
    )
    outcomes = accepted.union(
        store.read(QUARANTINE).selectExpr(*CAPTURE_KEY, "false")
    ).groupBy(CAPTURE_KEY)
    return outcomes.agg(
        F.count_if("is_accepted").alias("rows_appended"),
        F.count_if(~F.col("is_accepted")).alias("rows_quarantined"),
    )


def load_bucketed_exports(
    spark: SparkSession,
    folder: str,
    cutoff: datetime | str = RUN_TIMES[0],
    buckets: int | None = None,
) -> DataFrame:
    """The index history from exports landed by day and bucket: a backfill, then the last nights' deliveries."""
    source = Exports(spark, folder)
    landed = Exports(spark, create_scratch_folder(spark, "landing"))
    init_landing_buckets(landed, buckets or estimate_bucket_count(source))
    run_concurrently(
        spark,
        *(
            partial(ingest_parquet, landed, table, source.path(table))
            for table in loads.INDEX_SOURCE_TABLES
        )
    )
    return _load_in_two_runs(
        loads.load_all_indexes, landed, cutoff, overlap_days=0
    ).read(INDEX_HISTORY)


def index_change_log(
    spark: SparkSession, folder: str, cutoff: datetime | str = SECOND_LOG_FROM
) -> DataFrame:
    """Return the spans in which each index's name, DDL and counters were unchanged, from a log built in two runs."""
    return _query_change_log(spark, folder, cutoff, "index_change_log")


def logged_usage_trend(
    spark: SparkSession, folder: str, cutoff: datetime | str = SECOND_LOG_FROM
) -> DataFrame:
    """Compute each index's reads and writes between consecutive captures, using only the change log."""
    return _query_change_log(spark, folder, cutoff, "index_usage_trend")


def logged_definition_history(
    spark: SparkSession, folder: str, cutoff: datetime | str = SECOND_LOG_FROM
) -> DataFrame:
    """Return every version of each named index's definition, using only the change log."""
    return _query_change_log(spark, folder, cutoff, "index_definition_history")


def indexes_as_of(
    spark: SparkSession, folder: str, point_in_time: datetime | str = ROLLBACK_POINT
) -> DataFrame:
    """Return all indexes with their DDL and counters as of a point in time, using only the change log."""
    store = create_scratch_store(spark)
    log_changes(store, Exports(spark, folder))
    return query_store(store.snapshot(), "indexes_as_of", point_in_time=point_in_time)


def nightly_collection_run(
    spark: SparkSession, folder: str, run_times: Sequence[datetime | str] = RUN_TIMES
) -> DataFrame:
    """Run the scheduled collection at the given times, starting from an empty store, and return per-server results."""
    store = create_scratch_store(spark)
    for run_time in run_times:
        run_collection(spark, folder, store.path, run_time)
    return store.read(COLLECTION_RUNS)


def catch_up_excluded_databases(
    spark: SparkSession, folder: str, exclude: Collection[str] = EXCLUDED_AT_FIRST
) -> DataFrame:
    """Compare history counts per database after a streaming load with exclusions and after a fleet-wide backfill."""
    store = create_scratch_store(spark)
    exports = Exports(spark, folder)
    capture_stream = read_export_stream(
        spark, "server_info", exports.path("server_info")
    )
    run_available_now(
        index_history_writer(capture_stream, store, exports, exclude),
        create_scratch_folder(spark, "checkpoint"),
    )
    group_columns = [*DATABASE_KEY, "database_name"]

    def summarize_history(rows_alias: str, checks_alias: str) -> DataFrame:
        aggregates = F.count("*").alias(rows_alias), F.sum(
            "index_metrics_checks"
        ).alias(checks_alias)
        return store.read(INDEX_HISTORY).groupBy(group_columns).agg(*aggregates)

    streamed_counts = summarize_history("streamed_rows", "streamed_checks")
    loads.load_all_indexes(store, exports)
    return join_large(
        streamed_counts,
        summarize_history("history_rows", "total_checks"),
        group_columns,
        "right",
    ).fillna(0)


def import_existing_history(
    spark: SparkSession, folder: str, table: str = "legacy_index_history"
) -> DataFrame:
    """The index history after servers' own tables are taken over and all captures loaded, with the imported checks."""
    store = create_scratch_store(spark)
    exports = Exports(spark, folder)
    import_legacy_indexes(store, exports, spark.read.parquet(exports.path(table)))
    imported = store.read(INDEX_HISTORY)
    loads.load_all_indexes(store, exports)
    return records.with_merge_action(imported, store.read(INDEX_HISTORY))


def quarantine_history_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the source rows that the fleet loads reject because a required column is null."""
    store = create_scratch_store(spark)
    exports = Exports(spark, folder)
    rejected_indexes = records.find_rejected_indexes(
        exports, get_online_user_databases(exports)
    )
    with store.change() as transaction:
        transaction.append(
            QUARANTINE,
            rejected_indexes.union(
                records.find_rejected_files(exports, online_databases(exports))
            ),
        )
    return store.read(QUARANTINE)


def _query_change_log(
    spark: SparkSession, folder: str, cutoff: datetime | str, query: str
) -> DataFrame:
    return query_store(
        _load_in_two_runs(
            log_changes, Exports(spark, folder), cutoff, overlap_days=3
        ).snapshot(),
        query,
    )


def _load_in_two_runs(
    load: Callable[[Store, Exports], None],
    exports: Exports,
    cutoff: datetime | str,
    overlap_days: float,
) -> Store:
    """Load the captures exported before ``cutoff``, then those exported at or after ``cutoff - overlap_days``."""
    store = create_scratch_store(exports.spark)
    exported_at = F.col("exported_at")
    for batch_filter in (
        exported_at < timestamp_ntz_literal(cutoff),
        exported_at >= timestamp_ntz_literal(cutoff) - days(overlap_days),
    ):
        load(store, exports.of_captures(exports.raw("server_info").where(batch_filter)))
    return store
