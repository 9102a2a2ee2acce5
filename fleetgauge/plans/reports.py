"""Standard reports. Reports on the current uptime period read only the captures since each server's last restart."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.history import loads, reports
from fleetgauge.history.nightly import run_collection
from fleetgauge.history.publishing import (
    loading,
    publish_in_catalog,
    publish_in_session,
)
from fleetgauge.history.records import (
    file_history,
    index_history,
    build_index_history_without_metrics,
    build_index_history_without_sizes,
)
from fleetgauge.history.script_export import export_scripts
from fleetgauge.plans.loads import RUN_TIMES
from fleetgauge.sources.exports import Exports
from fleetgauge.sources.scratch import create_scratch_folder
from fleetgauge.sources.store import Store, create_scratch_store
from fleetgauge.streaming.feeds import run_available_now, read_export_stream
from fleetgauge.streaming.histories import both_histories_writer


def index_usage_with_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Return each index's usage in its latest uptime period, alongside its totals across all restarts."""
    return reports.usage_with_totals(index_history(Exports(spark, folder)))


def active_index_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return user and system usage of the enabled indexes since each server's last restart."""
    exports = Exports(spark, folder)
    return reports.active_metrics(
        build_index_history_without_sizes(exports.current_uptimes()),
        exports.raw("server_info"),
    )


def active_index_details(spark: SparkSession, folder: str) -> DataFrame:
    """Return the structure, size and settings of the enabled indexes seen since each server's last restart."""
    return reports.active_details(*_current_history(Exports(spark, folder)))


def rarely_used_indexes(spark: SparkSession, folder: str) -> DataFrame:
    """Find secondary indexes with no reads or far more writes than reads since the restart, with DROP statements."""
    return reports.rarely_used(
        *_current_history(Exports(spark, folder).where("index_id", "> 1"))
    )


def index_scripts(
    spark: SparkSession, folder: str, as_of: datetime | str | None = None
) -> DataFrame:
    """Return the latest CREATE and DROP statements of every active index seen in the last five days."""
    exports = Exports(spark, folder)
    return reports.scripts(
        build_index_history_without_metrics(exports.current_uptimes()),
        exports.raw("server_info"),
        as_of,
    )


def current_file_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's last recorded size, used and free space and autogrowth setting, formatted for display."""
    return reports.file_sizes(file_history(Exports(spark, folder)))


def export_index_scripts(
    spark: SparkSession, folder: str, script_folder: str | None = None
) -> DataFrame:
    """Write each database's CREATE and DROP scripts to a new folder (a scratch folder by default) and return them."""
    return export_scripts(
        index_scripts(spark, folder),
        script_folder or f"{create_scratch_folder(spark, 'export')}/scripts",
    )


def publish_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Load a scratch store, publish its reports as SQL views and count their rows and databases per server."""
    store = create_scratch_store(spark)
    exports = Exports(spark, folder)
    publish_in_session(store)
    with loading(store) as transaction:
        loads.stage_fleet(transaction, exports)
    report_dfs = [
        spark.table(name).select(
            F.lit(name).alias("report_name"), "server_id", "database_name"
        )
        for name in publish_in_session(store)
    ]
    by_server = reduce(DataFrame.union, report_dfs).groupBy("report_name", "server_id")
    return by_server.agg(
        F.count("*").alias("report_rows"),
        F.count_distinct("database_name").alias("database_count"),
    )


def reports_follow_loads(
    spark: SparkSession,
    folder: str,
    run_times: Sequence[datetime | str] = RUN_TIMES[:2],
) -> DataFrame:
    """Publish reports to the catalog once, then summarize them after each scheduled run and a final streaming load."""
    store = create_scratch_store(spark)
    exports = Exports(spark, folder)
    summaries = []
    with _publish_to_temp_database(store) as views:
        for load_number, run_time in enumerate(run_times, start=1):
            run_collection(spark, folder, store.path, run_time)
            summaries += [_read_report_view(spark, view, load_number) for view in views]
        capture_stream = read_export_stream(
            spark, "server_info", exports.path("server_info")
        )
        run_available_now(
            both_histories_writer(capture_stream, store, exports),
            create_scratch_folder(spark, "checkpoint"),
        )
        summaries += [
            _read_report_view(spark, view, len(run_times) + 1) for view in views
        ]
    return reduce(DataFrame.union, summaries)


def refresh_published_reports(
    spark: SparkSession, folder: str, buckets: int = 4
) -> DataFrame:
    """Summarize the catalog reports after a backfill and after the last export batch refreshes the affected buckets."""
    store = create_scratch_store(spark, buckets)
    exports = Exports(spark, folder)
    summaries = []
    captures = exports.raw("server_info")
    backfill_captures = captures.where(
        F.col("exported_at") < captures.agg(F.max("exported_at")).scalar()
    )
    with _publish_to_temp_database(store) as views:
        for load_number, batch in enumerate(
            [exports.of_captures(backfill_captures), exports], start=1
        ):
            with loading(store) as transaction:
                loads.stage_fleet(transaction, batch)
            summaries += [_read_report_view(spark, view, load_number) for view in views]
    return reduce(DataFrame.union, summaries)


def published_usage_totals(
    spark: SparkSession,
    folder: str,
    run_times: Sequence[datetime | str] = RUN_TIMES[:1],
) -> DataFrame:
    """The published lifetime usage of every index, carried forward through some scheduled runs and a last load."""
    store = create_scratch_store(spark)
    with _publish_to_temp_database(store) as views:
        for run_time in run_times:
            run_collection(spark, folder, store.path, run_time)
        with loading(store) as transaction:
            loads.stage_fleet(transaction, Exports(spark, folder))
        return spark.table(
            next(view for view in views if view.endswith(".index_usage_with_totals"))
        )


@contextmanager
def _publish_to_temp_database(store: Store) -> Iterator[list[str]]:
    """Publish a store's reports to a new catalog database, yield the view names and drop the database on exit."""
    spark = store.spark
    database = f"trial_{uuid4().hex}"
    spark.sql(
        f"CREATE DATABASE {database} LOCATION '{create_scratch_folder(spark, 'database')}'"
    )
    try:
        yield publish_in_catalog(
            store, database, create_scratch_folder(spark, "reports")
        )
    finally:
        spark.sql(f"DROP DATABASE {database} CASCADE")


def _read_report_view(spark: SparkSession, view: str, load_number: int) -> DataFrame:
    """Count a report view's current rows per server. Stored files are immutable, so lazy evaluation is safe."""
    timestamp_columns = {"date_last_checked", "capture_date"}.intersection(
        spark.table(view).columns
    )
    report_name = view.rpartition(".")[2]
    latest_capture_sql = (
        f"max({timestamp_columns.pop()})" if timestamp_columns else "NULL"
    )
    return spark.sql(
        f"""SELECT {load_number} AS load_number, '{report_name}' AS report_name, server_id, count(*) AS report_rows,
        CAST({latest_capture_sql} AS timestamp_ntz) AS newest_capture FROM {view} GROUP BY server_id"""
    )


def _current_history(exports: Exports) -> tuple[DataFrame, DataFrame]:
    return index_history(exports.current_uptimes()), exports.raw("server_info")
