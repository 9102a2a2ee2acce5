"""Queries on the lifecycle and change history of databases and indexes."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.analyses import changes, lifecycle, lifetimes
from fleetgauge.analyses.usage import compute_usage_intervals
from fleetgauge.history.records import build_index_history_without_metrics
from fleetgauge.sources.exports import Exports

log = logging.getLogger(__name__)

ROLLBACK_POINT = "2024-02-19 12:00:00"


def index_definition_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each named index's definition, with the old and new DDL and the validity period."""
    return changes.build_definition_history(Exports(spark, folder))


def stored_index_definitions(spark: SparkSession, folder: str) -> DataFrame:
    """Every CREATE statement that the index history holds for each index, current, replaced or dropped."""
    exports = Exports(spark, folder)
    return lifetimes.definitions(
        build_index_history_without_metrics(exports), exports.captures()
    )


def index_lifecycle_events(spark: SparkSession, folder: str) -> DataFrame:
    """Detect when indexes were created, dropped, renamed, disabled or enabled."""
    return lifecycle.detect_index_events(Exports(spark, folder))


def database_lifecycle_events(spark: SparkSession, folder: str) -> DataFrame:
    """When databases were created, dropped, renamed, restored or taken offline, which breaks their index history."""
    return lifecycle.detect_database_events(Exports(spark, folder))


def dormant_indexes(spark: SparkSession, folder: str) -> DataFrame:
    """Find disabled and hypothetical indexes, which reports omit, with inactive-since times and DROP statements."""
    return lifecycle.find_inactive_indexes(Exports(spark, folder))


def index_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Track each index across renames and re-creations to give it one continuous history."""
    return lifecycle.build_index_lineage(Exports(spark, folder))


def index_change_impact(
    spark: SparkSession, folder: str, window_days: float = 7
) -> DataFrame:
    """Compare reads on a table's heap or clustered index before and after a secondary index was added or removed."""
    exports = Exports(spark, folder)
    return lifecycle.compute_change_impact(
        lifecycle.detect_index_events(exports),
        compute_usage_intervals(exports),
        window_days,
    )


def dropped_index_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Return the last known CREATE statement of every dropped index."""
    return changes.find_dropped_indexes(Exports(spark, folder))


def index_rollback_plan(
    spark: SparkSession, folder: str, point_in_time: datetime | str | None = None
) -> DataFrame:
    """Build the create, drop and replace steps that roll each database's indexes back to a point in time."""
    if point_in_time is None:
        log.warning(
            "no point_in_time was given; this plan goes back to the example date %s",
            ROLLBACK_POINT,
        )
    return changes.build_rollback_plan(
        Exports(spark, folder), point_in_time or ROLLBACK_POINT
    )
