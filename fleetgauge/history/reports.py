"""The six standard reports, computed from the history tables.

An index has one history row per partition, and each row repeats the counters and row count of the whole index. The
reports do not merge these rows, so their counters must not be summed across partitions.
"""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.catalog.observations import (
    SETTING_COLUMNS,
    SIZE_COLUMNS,
    STATEMENT_COLUMNS,
    USAGE_COLUMNS,
)
from fleetgauge.functions.indexes import (
    RARE_READ_RATIO,
    is_droppable,
    is_enabled,
    is_rarely_read,
)
from fleetgauge.functions.text import render_template
from fleetgauge.functions.times import days, timestamp_ntz_literal
from fleetgauge.keys import DATABASE_KEY, FILE_KEY, INDEX_NAME_COLUMNS, UPTIME_KEY
from fleetgauge.operators.ranking import first_per_group
from fleetgauge.sources.exports import newest_captures
from fleetgauge.sources.schemas import USER_COUNTERS, USER_TIMES

# An index not captured for this many days has probably been dropped and is excluded from the scripts report.
FRESHNESS_DAYS = 5

_NAME_COLUMNS = ["database_name", *INDEX_NAME_COLUMNS]
_CHECK_DATE_COLUMNS = ["date_initially_checked", "date_last_checked"]
_AUDIT_COLUMNS = ["index_metrics_checks", *_CHECK_DATE_COLUMNS, "server_start_time"]

# Lifetime usage report columns: those summed over all uptimes, those from the latest uptime, and the full output.
SUMMED_COLUMNS = [*USER_COUNTERS, "index_metrics_checks"]
_LEADING_COLUMNS = [
    "server_id",
    *_NAME_COLUMNS,
    "index_type",
    *SIZE_COLUMNS,
    *SUMMED_COLUMNS,
    "server_start_time",
]
_TRAILING_COLUMNS = ["is_disabled", "is_hypothetical", *STATEMENT_COLUMNS]
LATEST_USAGE_COLUMNS = [*_LEADING_COLUMNS, *_TRAILING_COLUMNS]
USAGE_WITH_TOTALS_COLUMNS = [
    *_LEADING_COLUMNS,
    *(f"total_{name}" for name in SUMMED_COLUMNS),
    *_CHECK_DATE_COLUMNS,
    *_TRAILING_COLUMNS,
]


def filter_current_uptime(history: DataFrame, captures: DataFrame) -> DataFrame:
    """Filter to the uptime of each server's latest capture, with no fallback to an older uptime."""
    return history.join(
        newest_captures(captures).select(UPTIME_KEY), UPTIME_KEY, "semi"
    )


def usage_with_totals(history: DataFrame) -> DataFrame:
    """Return each index identity's latest uptime with totals over all uptimes, including dropped and disabled indexes."""
    aggregated = history.groupBy("index_hash").agg(
        F.max_by(F.struct(*LATEST_USAGE_COLUMNS), "server_start_time").alias("latest"),
        *(F.sum(name).alias(f"total_{name}") for name in SUMMED_COLUMNS),
        F.min("date_initially_checked").alias("date_initially_checked"),
        F.max("date_last_checked").alias("date_last_checked"),
    )
    return aggregated.select("*", "latest.*").select(USAGE_WITH_TOTALS_COLUMNS)


def active_metrics(history: DataFrame, captures: DataFrame) -> DataFrame:
    """Return user and system usage for enabled indexes captured since each server's last restart."""
    active = filter_current_uptime(history, captures).where(is_enabled())
    return active.select(
        *DATABASE_KEY,
        *_NAME_COLUMNS,
        "index_type",
        *USAGE_COLUMNS,
        *_AUDIT_COLUMNS,
        *STATEMENT_COLUMNS,
    )


def active_details(history: DataFrame, captures: DataFrame) -> DataFrame:
    """Return structure, size and settings for enabled indexes captured since each server's last restart."""
    active = filter_current_uptime(history, captures).where(is_enabled())
    detail_columns = [
        "index_id",
        "index_type",
        "partition_number",
        *SIZE_COLUMNS,
        *SETTING_COLUMNS,
    ]
    return active.select(
        *DATABASE_KEY,
        *_NAME_COLUMNS,
        *detail_columns,
        *_AUDIT_COLUMNS,
        *STATEMENT_COLUMNS,
    )


def rarely_used(
    history: DataFrame, captures: DataFrame, share: Decimal = RARE_READ_RATIO
) -> DataFrame:
    """Return secondary indexes with no reads, or a read-to-write ratio below ``share``, since the last restart.

    Review before dropping: unique indexes are included, and usage before the restart is ignored.
    """
    candidates = filter_current_uptime(history, captures).where(
        is_droppable() & is_rarely_read(share)
    )
    usage_columns = [*USER_COUNTERS, *USER_TIMES]
    return candidates.select(
        *DATABASE_KEY,
        *_NAME_COLUMNS,
        "index_type",
        *usage_columns,
        *SIZE_COLUMNS,
        *_AUDIT_COLUMNS,
        "drop_statement",
    )


def scripts(
    history: DataFrame,
    captures: DataFrame,
    as_of: datetime | str | None = None,
    fresh_days: float = FRESHNESS_DAYS,
) -> DataFrame:
    """Return the latest DDL for each active index seen within ``fresh_days`` of ``as_of`` (default: latest capture)."""
    reference_time = (
        timestamp_ntz_literal(as_of)
        if as_of
        else captures.agg(F.max("captured_at")).scalar()
    )
    recent_history = history.where(
        F.col("date_last_checked") > reference_time - days(fresh_days)
    )
    return dated_scripts(recent_history, captures).drop("date_last_checked")


def dated_scripts(history: DataFrame, captures: DataFrame) -> DataFrame:
    """Return the latest DDL and its ``date_last_checked`` for each active index, with no freshness filter."""
    indexes_with_ddl = history.where(
        is_enabled() & F.col("create_statement").isNotNull()
    )
    group_key = ["server_id", *_NAME_COLUMNS, "index_type"]
    latest = first_per_group(
        filter_current_uptime(indexes_with_ddl, captures),
        group_key,
        F.desc("date_last_checked"),
        "index_hash",
    )
    return latest.select(
        *group_key, "create_statement", "drop_statement", "date_last_checked"
    )


def file_sizes(file_history: DataFrame) -> DataFrame:
    """Return the latest recorded sizes of every file, including dropped files, formatted for display."""
    return first_per_group(file_history, FILE_KEY, F.desc("capture_date")).select(
        "server_id",
        "database_name",
        "file_name",
        "file_type",
        render_template("{current_size_mb} MB").alias("current_size"),
        render_template("{space_used_mb} MB").alias("space_used"),
        render_template("{percent_used}%").alias("percent_used"),
        render_template("{free_space_mb} MB").alias("free_space"),
        render_template("{percent_free}%").alias("percent_free"),
        "auto_growth",
        "capture_date",
    )
