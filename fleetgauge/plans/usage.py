"""Query plans for analyzing index usage over time."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.analyses import costs, lifetimes, usage
from fleetgauge.catalog.observations import with_usage
from fleetgauge.history.records import index_history
from fleetgauge.models.index_reads import forecast_reads
from fleetgauge.models.workloads import cluster_workloads
from fleetgauge.sources.exports import Exports


def index_usage_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each index's reads and writes between captures, across restarts, with the trend direction."""
    return usage.trend(usage.compute_usage_intervals(Exports(spark, folder)))


def weekly_index_usage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each index's weekly reads and writes with a week-over-week comparison."""
    return usage.weekly(usage.compute_usage_intervals(Exports(spark, folder)))


def index_usage_by_uptime(spark: SparkSession, folder: str) -> DataFrame:
    """Each index's daily reads and writes from one uptime to the next, which the index history alone can tell."""
    return lifetimes.usage_by_uptime(index_history(Exports(spark, folder)))


def index_idle_streaks(
    spark: SparkSession, folder: str, min_captures: int = 3
) -> DataFrame:
    """Find periods with no reads, to distinguish abandoned indexes from those used by periodic jobs."""
    return usage.idle_streaks(
        usage.compute_usage_intervals(Exports(spark, folder)), min_captures
    )


def index_usage_spikes(
    spark: SparkSession,
    folder: str,
    lookback: int = 14,
    min_lookback: int = 7,
    factor: float = 5,
) -> DataFrame:
    """Find captures in which an index's reads far exceeded its baseline."""
    return usage.spikes(
        usage.compute_usage_intervals(Exports(spark, folder)),
        lookback,
        min_lookback,
        factor,
    )


def index_counter_resets(spark: SparkSession, folder: str) -> DataFrame:
    """Find counters reset without a restart, and the usage missing from the history totals as a result."""
    return usage.detect_counter_resets(Exports(spark, folder))


def never_read_indexes(spark: SparkSession, folder: str) -> DataFrame:
    """Find existing secondary indexes with no reads in any capture. These are the safest to drop."""
    return usage.find_never_read_indexes(Exports(spark, folder))


def lifetime_rarely_used_indexes(
    spark: SparkSession, folder: str, min_days: float = 14
) -> DataFrame:
    """Find existing secondary indexes with far more writes than reads across all restarts, with DROP statements."""
    exports = Exports(spark, folder)
    return lifetimes.rarely_used(index_history(exports), exports.captures(), min_days)


def never_read_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Find archival candidates: existing user tables with no reads in any capture, with their size and last write."""
    return costs.find_unread_tables(Exports(spark, folder))


def top_indexes_by_usage(
    spark: SparkSession, folder: str, limit: int = 10
) -> DataFrame:
    """Return each server's most read and most written indexes across all restarts."""
    return usage.find_most_used_indexes(Exports(spark, folder), limit)


def approx_weekly_indexes_read(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct indexes read each week, per server and across the fleet."""
    return usage.estimate_weekly_indexes_read(Exports(spark, folder))


def index_workload_clusters(
    spark: SparkSession, folder: str, clusters: int = 6
) -> DataFrame:
    """Cluster the fleet's current indexes into usage profiles, such as seek-heavy, write-only and idle."""
    latest = Exports(spark, folder).newest()
    return cluster_workloads(
        latest.with_uptime(with_usage(latest.distinct("db_indexes"), latest)), clusters
    )


def forecast_index_reads(
    spark: SparkSession, folder: str, horizon_days: int = 7
) -> DataFrame:
    """Backtest the read forecast: return each index's predicted and actual daily reads in the last ``horizon_days``."""
    exports = Exports(spark, folder)
    return forecast_reads(
        usage.compute_usage_intervals(exports), exports.raw("server_info"), horizon_days
    )
