"""Queries that read only from a store, so they still work after the raw exports have been purged."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.analyses import capacity, changes, lifetimes, storage, usage
from fleetgauge.functions.selectors import DEFAULT_INDEX_TYPES
from fleetgauge.history import change_log
from fleetgauge.history.latest import latest_files
from fleetgauge.history.publishing import REPORTS, read_source
from fleetgauge.history.tables import (
    FILE_HISTORY,
    INDEX_HISTORY,
    LOADED_INDEX_DATABASES,
    LOADED_CAPTURES,
)
from fleetgauge.keys import DATABASE_KEY
from fleetgauge.operators.joins import join_skewed
from fleetgauge.sources.exports import filter_to_latest_capture
from fleetgauge.sources.store import Snapshot, StoreError


def _current_rollup(files: DataFrame, captures: DataFrame) -> DataFrame:
    return storage.rollup(filter_to_latest_capture(files, "capture_date", captures))


def _latest_fleet_loads(snapshot: Snapshot, history_name: str) -> DataFrame:
    """Return the latest capture processed by a fleet load of the given history, per server and ``excluded`` set."""
    fleet_loads = snapshot.read(LOADED_CAPTURES).where(
        F.col("is_whole") & (F.col("history_name") == history_name)
    )
    return fleet_loads.groupBy("server_id", "excluded").agg(
        F.max("captured_at").alias("fleet_capture")
    )


def _latest_file_scans(snapshot: Snapshot) -> DataFrame:
    """Return the latest captures in which loads scanned each database for files, even if none were found."""
    latest_loaded = (
        latest_files(snapshot)
        .groupBy(DATABASE_KEY)
        .agg(F.max("capture_date").alias("captured_at"))
    )
    scans = join_skewed(
        latest_loaded, _latest_fleet_loads(snapshot, "file"), ["server_id"], "left"
    )
    return scans.select(
        *DATABASE_KEY, F.greatest("captured_at", "fleet_capture").alias("captured_at")
    )


def _latest_index_scans(snapshot: Snapshot) -> DataFrame:
    """Return the latest captures in which loads scanned each database for each index type, even if none were found.

    A fleet load does not count as a scan of the databases and index types that it excludes.
    """
    latest_loaded = (
        snapshot.read(LOADED_INDEX_DATABASES)
        .withColumn("index_type", F.explode("index_types"))
        .groupBy(*DATABASE_KEY, "index_type")
        .agg(
            F.max("captured_at").alias("captured_at"),
            F.lower(F.max_by("database_name", "captured_at")).alias("name"),
        )
    )
    is_covered = F.col("index_type").isin(DEFAULT_INDEX_TYPES) & F.expr(
        "array_contains(excluded, name) IS NOT TRUE"
    )
    latest_capture = F.greatest(
        "captured_at", F.when(is_covered, F.col("fleet_capture"))
    ).alias("captured_at")
    scans = join_skewed(
        latest_loaded, _latest_fleet_loads(snapshot, "index"), ["server_id"], "left"
    )
    return scans.select(*DATABASE_KEY, "index_type", latest_capture)


def _require_change_log(snapshot: Snapshot) -> Snapshot:
    if not change_log.has_change_log(snapshot):
        raise StoreError(
            f"{snapshot.path} has no change log; start one with log-changes"
        )
    return snapshot


def _logged_intervals(snapshot: Snapshot) -> DataFrame:
    return usage.compute_interval_deltas(
        change_log.read_counter_readings(_require_change_log(snapshot))
    )


def _logged_definitions(snapshot: Snapshot) -> DataFrame:
    return changes.build_statement_versions(*change_log.read_statements(snapshot))


def _logged_indexes(
    snapshot: Snapshot, point_in_time: datetime | str = datetime.max
) -> DataFrame:
    return change_log.indexes_as_of(snapshot, point_in_time)


# Maps each query name to its function, followed by the store tables or views that it takes as inputs.
STORE_QUERIES = {
    **REPORTS,
    "index_usage_by_uptime": (lifetimes.usage_by_uptime, INDEX_HISTORY),
    "lifetime_rarely_used_indexes": (
        lifetimes.rarely_used,
        INDEX_HISTORY,
        _latest_index_scans,
    ),
    "stored_index_definitions": (
        lifetimes.definitions,
        INDEX_HISTORY,
        _latest_index_scans,
    ),
    "index_change_log": (change_log.stretches, _require_change_log),
    "index_usage_trend": (usage.trend, _logged_intervals),
    "weekly_index_usage": (usage.weekly, _logged_intervals),
    "index_idle_streaks": (usage.idle_streaks, _logged_intervals),
    "index_usage_spikes": (usage.spikes, _logged_intervals),
    "index_definition_history": (_logged_definitions, _require_change_log),
    "indexes_as_of": (_logged_indexes, _require_change_log),
    "file_growth_history": (storage.growth_history, FILE_HISTORY),
    "file_growth_by_month": (storage.growth_by_month, FILE_HISTORY),
    "file_setting_history": (storage.setting_history, FILE_HISTORY),
    "weekly_file_space": (storage.weekly_space, FILE_HISTORY),
    "low_space_episodes": (storage.low_space_episodes, FILE_HISTORY),
    "daily_storage_series": (storage.daily_series, FILE_HISTORY),
    "volume_growth": (storage.volume_growth, FILE_HISTORY),
    "storage_rollup": (_current_rollup, latest_files, _latest_file_scans),
    "file_capacity_forecast": (capacity.forecast, FILE_HISTORY),
    "file_pregrow_plan": (capacity.pregrow_plan, FILE_HISTORY, _latest_file_scans),
    "oversized_files": (capacity.oversized_files, FILE_HISTORY, _latest_file_scans),
}


def query_store(snapshot: Snapshot, name: str, **parameters: object) -> DataFrame:
    """Run one of the ``STORE_QUERIES`` against a store snapshot. Any other name is read as a stored table."""
    if name not in STORE_QUERIES:
        return snapshot.read(snapshot.table(name))
    query, *sources = STORE_QUERIES[name]
    return query(*(read_source(snapshot, source) for source in sources), **parameters)
