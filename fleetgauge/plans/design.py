"""Index design queries that assess the cost and benefit of the indexes in each server's latest capture."""

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.analyses import costs, fleet, redundancy
from fleetgauge.catalog.observations import build_fleet_observations
from fleetgauge.history.records import file_history
from fleetgauge.sources.exports import Exports


def duplicate_indexes(spark: SparkSession, folder: str) -> DataFrame:
    """Find differently named duplicate indexes on the same table, and identify the one to keep."""
    return redundancy.find_duplicate_indexes(Exports(spark, folder).newest())


def covered_indexes(spark: SparkSession, folder: str) -> DataFrame:
    """Find secondary indexes that are covered by a wider index on the same table."""
    return redundancy.find_covered_indexes(Exports(spark, folder).newest())


def index_consolidation_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Build the steps and DDL to consolidate each table's indexes into fewer that serve the same reads."""
    return redundancy.build_consolidation_plan(Exports(spark, folder).newest())


def table_read_write_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile index usage and cost per table to identify scanned heaps and over-indexed tables."""
    return costs.profile_tables(Exports(spark, folder).newest())


def partition_skew(spark: SparkSession, folder: str) -> DataFrame:
    """Measure row count skew in each partitioned index and flag mixed compression."""
    return costs.compute_partition_skew(Exports(spark, folder).newest())


def reclaimable_space(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the space and writes saved per database by dropping rarely used indexes, alongside data file space."""
    latest_exports = Exports(spark, folder).newest()
    return costs.compute_reclaimable_space(
        build_fleet_observations(latest_exports), file_history(latest_exports)
    )


def index_definition_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Find servers on which an index's definition differs from that in other copies of the database."""
    return fleet.detect_definition_drift(Exports(spark, folder).newest())


def missing_index_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Find tables missing an index that most copies of their database have, with the DDL to create it."""
    return fleet.find_missing_indexes(Exports(spark, folder).newest())


def fleet_index_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each index deployed in multiple databases by its usage across all of them."""
    return fleet.classify_fleet_index_usage(Exports(spark, folder).newest())


def database_families(
    spark: SparkSession, folder: str, min_similarity: float = 0.5
) -> DataFrame:
    """Cluster databases that run versions of the same application, by table similarity rather than database name."""
    return fleet.cluster_similar_databases(
        Exports(spark, folder).newest(), min_similarity
    )
