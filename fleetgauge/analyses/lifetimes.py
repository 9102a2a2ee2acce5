"""What the index history alone says about each index across restarts, once the raw exports are gone.

The history has no table ids, so an index goes by its names. Where the table's name is unknown, the row's
``index_hash`` stands in for it, in the column ``nameless_hash``.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.indexes import (
    RARE_READ_RATIO,
    compute_counter_increase,
    is_droppable,
    is_rarely_read,
    sum_user_reads,
)
from fleetgauge.functions.times import MICROS_PER_DAY, micros_between
from fleetgauge.keys import NAMED_INDEX_KEY
from fleetgauge.operators.joins import join_skewed
from fleetgauge.operators.series import time_ordered_window
from fleetgauge.sources.exports import (
    filter_to_latest_capture,
    newest_captures,
    get_scope_columns,
)
from fleetgauge.sources.schemas import USER_COUNTERS

# Counters are tracked per index id, so they reset when an index is re-created with a different id.
_INDEX_COUNTER_KEY = [*NAMED_INDEX_KEY, "index_id", "nameless_hash"]
_FLAG_COLUMNS = ["is_unique", "is_primary_key", "is_disabled", "is_hypothetical"]
_ATTRIBUTE_COLUMNS = ["database_name", "index_type", *_FLAG_COLUMNS, "drop_statement"]


def _aggregate_by_uptime(history: DataFrame) -> DataFrame:
    """Return one row per index and uptime period, with total usage across identities and its ``latest`` attributes.

    Partitions share counters, which must be counted only once. A new identity continues the previous one's counters
    (e.g. after a redefinition). If a counter decreased (e.g. after a restore), its full value counts as new usage.
    """
    uptime_key = [*_INDEX_COUNTER_KEY, "server_start_time"]
    snapshots = (
        history.withColumn(
            "nameless_hash", F.when(F.col("table_name").isNull(), F.col("index_hash"))
        )
        .repartition(*_INDEX_COUNTER_KEY)
        .groupBy(*uptime_key, "date_last_checked")
        .agg(
            F.max(
                F.struct("date_last_checked", "index_hash", *_ATTRIBUTE_COLUMNS)
            ).alias("latest"),
            F.min("date_initially_checked").alias("date_initially_checked"),
            *(F.max(name).alias(name) for name in USER_COUNTERS),
        )
    )
    preceding_window = time_ordered_window(uptime_key, "date_last_checked").rowsBetween(
        Window.unboundedPreceding, -1
    )

    def compute_increase(counter: str) -> Column:
        return compute_counter_increase(
            F.col(counter), F.last(counter, ignorenulls=True).over(preceding_window)
        )

    return (
        snapshots.withColumns({name: compute_increase(name) for name in USER_COUNTERS})
        .groupBy(uptime_key)
        .agg(
            F.max("latest").alias("latest"),
            F.min("date_initially_checked").alias("date_initially_checked"),
            *(F.sum(name).alias(name) for name in USER_COUNTERS),
        )
    )


def usage_by_uptime(history: DataFrame) -> DataFrame:
    """Compute daily reads and writes per index and uptime period, and the read rate relative to the previous period.

    Rates are measured from server start to the last check, so they are understated for indexes created in between.
    """
    observed_micros = F.greatest(
        micros_between("server_start_time", "latest.date_last_checked"), F.lit(0)
    )
    usage = _aggregate_by_uptime(history).select(
        *_INDEX_COUNTER_KEY,
        "server_start_time",
        "latest.date_last_checked",
        sum_user_reads().alias("read_count"),
        F.col("user_updates").alias("write_count"),
        (observed_micros / MICROS_PER_DAY).alias("observed_days"),
    )
    rates = {
        f"{operation}s_per_day": F.try_divide(f"{operation}_count", "observed_days")
        for operation in ("read", "write")
    }
    previous_read_rate = F.lag("reads_per_day").over(
        time_ordered_window(_INDEX_COUNTER_KEY, "server_start_time")
    )
    return usage.withColumns(rates).withColumn(
        "read_ratio", F.try_divide("reads_per_day", previous_read_rate)
    )


def rarely_used(
    history: DataFrame,
    captures: DataFrame,
    min_days: float = 14,
    share: Decimal = RARE_READ_RATIO,
) -> DataFrame:
    """Find existing droppable indexes monitored for at least ``min_days`` and rarely read over all uptimes combined.

    The standard report only covers the current uptime period, so it gives false positives right after a restart.
    """
    lifetime_usage = (
        _aggregate_by_uptime(history.where("index_id > 1"))
        .groupBy(_INDEX_COUNTER_KEY)
        .agg(
            F.max("latest").alias("latest"),
            F.count("*").alias("uptimes"),
            F.min("date_initially_checked").alias("watched_since"),
            *(F.sum(name).alias(name) for name in USER_COUNTERS),
        )
    )
    has_enough_history = (
        micros_between("watched_since", "date_last_checked")
        >= min_days * MICROS_PER_DAY
    )
    rarely_used_indexes = lifetime_usage.select("*", "latest.*").where(
        has_enough_history & is_droppable() & is_rarely_read(share)
    )
    return filter_to_latest_capture(
        rarely_used_indexes, "date_last_checked", captures
    ).select(
        *_INDEX_COUNTER_KEY,
        "database_name",
        "is_unique",
        "watched_since",
        "uptimes",
        sum_user_reads().alias("read_count"),
        F.col("user_updates").alias("write_count"),
        "drop_statement",
    )


def definitions(history: DataFrame, captures: DataFrame) -> DataFrame:
    """Return all CREATE statements of each named index, including dropped indexes, numbered in first-seen order.

    A definition that reappears reuses its row, so intervals may overlap. ``is_current`` indicates whether it is present
    in the latest capture.
    """
    intervals = (
        history.dropna(subset="create_statement")
        .groupBy(*NAMED_INDEX_KEY, "create_statement", "index_type")
        .agg(
            F.min("date_initially_checked").alias("first_seen"),
            F.max("date_last_checked").alias("last_seen"),
        )
    )
    definition_window = time_ordered_window(
        NAMED_INDEX_KEY, F.struct("first_seen", "create_statement")
    )
    return join_skewed(
        intervals, newest_captures(captures), get_scope_columns(captures), "left"
    ).select(
        *NAMED_INDEX_KEY,
        F.row_number().over(definition_window).alias("definition_number"),
        "first_seen",
        "last_seen",
        F.col("last_seen").eqNullSafe(F.col("captured_at")).alias("is_current"),
        "create_statement",
    )
