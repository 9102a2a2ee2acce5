"""Queries on capture completeness and per-capture database, index and file metadata."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.analyses import servers
from fleetgauge.catalog import (
    databases,
    definitions,
    files,
    observations,
    partitions,
    validation,
)
from fleetgauge.keys import CAPTURED_DATABASE_KEY
from fleetgauge.sources.exports import Exports


def validate_captures(spark: SparkSession, folder: str) -> DataFrame:
    """Find incomplete captures and orphaned rows that the loads would silently drop."""
    return validation.check_referential_integrity(Exports(spark, folder))


def server_uptimes(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each server's uptime periods and the gap in captured index usage before each restart."""
    return servers.summarize_uptimes(Exports(spark, folder).captures())


def capture_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find the days on which a server's nightly capture is missing, including servers that stopped reporting."""
    return servers.find_capture_gaps(Exports(spark, folder).captures())


def database_worklist(
    spark: SparkSession, folder: str, exclude: Collection[str] = ()
) -> DataFrame:
    """List the databases that the file and index loads process in each capture, ordered by name."""
    return databases.build_worklist(Exports(spark, folder), exclude)


def database_last_restore(spark: SparkSession, folder: str) -> DataFrame:
    """Return each captured database's last restore time, or else creation time. A restore resets index identities."""
    exports = Exports(spark, folder)
    restored = databases.with_last_restore(exports.clean("server_databases"), exports)
    return restored.select(
        *CAPTURED_DATABASE_KEY, "database_name", "last_restored", "was_restored"
    )


def resolve_index_types(spark: SparkSession, folder: str) -> DataFrame:
    """Expand each load request's selector, such as ALL,-HEAP, into index types."""
    return databases.explode_requested_types(
        Exports(spark, folder).raw("load_requests")
    )


def unmatched_load_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Find load requests that match no database on their server and therefore load nothing."""
    exports = Exports(spark, folder)
    return databases.find_unmatched_requests(exports, exports.raw("load_requests"))


def index_column_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Return each captured index's key columns and included columns as ordered, quoted lists."""
    return definitions.get_column_lists(Exports(spark, folder))


def index_options(spark: SparkSession, folder: str) -> DataFrame:
    """Return the storage options of each captured index that can be scripted."""
    return definitions.options(Exports(spark, folder))


def index_create_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Build a CREATE INDEX statement with an existence check for each captured index that can be scripted."""
    return definitions.build_create_statements(Exports(spark, folder))


def index_drop_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Build a DROP INDEX statement for each captured secondary index on a user table."""
    return definitions.build_drop_statements(Exports(spark, folder))


def index_partition_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each captured index's total row count, and the page count and size of each of its partitions."""
    return partitions.compute_partition_sizes(Exports(spark, folder))


def index_observations(spark: SparkSession, folder: str) -> DataFrame:
    """Build one record per index partition and capture: names, counters, size, settings, DDL and identity."""
    return observations.build_fleet_observations(Exports(spark, folder))


def index_identities(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hashes that identify index partitions across restarts, with their input columns."""
    return observations.get_index_identities(Exports(spark, folder))


def file_space(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the size, used space and free space of each captured file, in megabytes and percent."""
    return files.compute_file_space(Exports(spark, folder))


def file_autogrowth_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Return each file's latest growth increment and maximum size as human-readable text."""
    return files.get_autogrowth_settings(Exports(spark, folder))
