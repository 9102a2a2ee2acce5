"""Queries on database file growth and remaining capacity."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.analyses import capacity, costs, storage
from fleetgauge.history.records import file_history
from fleetgauge.models.file_growth import predict_growth
from fleetgauge.sources.exports import Exports


def file_growth_history(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the change in each file's size and used space between consecutive captures."""
    return storage.growth_history(file_history(Exports(spark, folder)))


def file_growth_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate file growth and shrink events by database, month and file type to reveal grow-and-shrink cycles."""
    return storage.growth_by_month(file_history(Exports(spark, folder)))


def weekly_file_space(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample each file's history to weekly closing size, peak usage and growth events for long-term planning."""
    return storage.weekly_space(file_history(Exports(spark, folder)))


def low_space_episodes(
    spark: SparkSession, folder: str, min_percent_free: float = 10
) -> DataFrame:
    """Find the periods in which a file stayed low on free space, and how each period ended."""
    return storage.low_space_episodes(
        file_history(Exports(spark, folder)), min_percent_free
    )


def file_setting_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the effective-dated history of each file's name, location, read-only flag and autogrowth setting."""
    return storage.setting_history(file_history(Exports(spark, folder)))


def storage_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up current allocated, used and free space by file type, database, server and fleet."""
    return storage.rollup(file_history(Exports(spark, folder).newest()))


def daily_storage_series(spark: SparkSession, folder: str) -> DataFrame:
    """Build a gap-filled daily time series of each server's storage, for charts and capacity planning."""
    return storage.daily_series(file_history(Exports(spark, folder)))


def volume_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the growth rate of database files on each server's drives, shares and mounts."""
    return storage.volume_growth(file_history(Exports(spark, folder)))


def file_capacity_forecast(
    spark: SparkSession, folder: str, min_percent_free: float = 10
) -> DataFrame:
    """Estimate each file's daily growth and days until full, and flag files that are low on space."""
    return capacity.forecast(file_history(Exports(spark, folder)), min_percent_free)


def file_pregrow_plan(
    spark: SparkSession,
    folder: str,
    horizon_days: float = 30,
    min_percent_free: float = 10,
) -> DataFrame:
    """Plan which files to grow manually, when and to what size, to avoid autogrowth within ``horizon_days``."""
    exports = Exports(spark, folder)
    return capacity.pregrow_plan(
        file_history(exports),
        exports.raw("server_info"),
        horizon_days,
        min_percent_free,
    )


def oversized_files(
    spark: SparkSession,
    folder: str,
    horizon_days: float = 90,
    max_percent_used: float = 50,
) -> DataFrame:
    """Find files whose past and projected usage stays below ``max_percent_used``, with their reclaimable space."""
    exports = Exports(spark, folder)
    return capacity.oversized_files(
        file_history(exports),
        exports.raw("server_info"),
        horizon_days,
        max_percent_used,
    )


def table_growth(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each user table's growth rate in rows and space to show what drives a database's file growth."""
    return costs.compute_table_growth(Exports(spark, folder))


def database_space_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each database's file space per capture into data, index, unaccounted, free and log space."""
    return costs.compute_space_breakdown(Exports(spark, folder))


def file_growth_headroom(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the size of each file's next autogrowth and flag files that cannot grow further."""
    return capacity.compute_headroom(
        Exports(spark, folder).newest().clean("database_files")
    )


def autogrowth_projection(
    spark: SparkSession, folder: str, factor: float = 2
) -> DataFrame:
    """Project the autogrowths each file needs if its contents grow by ``factor``, and whether it hits its limit."""
    return capacity.autogrowth_projection(
        Exports(spark, folder).newest().clean("database_files"), factor
    )


def approx_file_fullness_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the approximate median and upper quantiles of fleet-wide file utilization by day and file type."""
    return capacity.compute_utilization_quantiles(
        Exports(spark, folder).clean("database_files")
    )


def predict_file_growth(
    spark: SparkSession, folder: str, horizon_days: int = 7
) -> DataFrame:
    """Train on earlier data and return each file's growth probability and outcome for the last ``horizon_days``."""
    return predict_growth(Exports(spark, folder), horizon_days)
