"""Time series analyses of index usage."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.catalog.observations import (
    get_fleet_database_captures,
    identify_partitions,
    with_usage,
)
from fleetgauge.functions.indexes import compute_counter_increase, is_droppable
from fleetgauge.functions.times import MICROS_PER_DAY, micros_between, week_of
from fleetgauge.keys import CAPTURED_INDEX_KEY, INDEX_KEY
from fleetgauge.operators.joins import join_large
from fleetgauge.operators.ranking import first_per_group, top_n_per_group
from fleetgauge.operators.series import (
    get_latest_values,
    time_ordered_window,
    aggregate_runs,
)
from fleetgauge.sources.exports import Exports
from fleetgauge.sources.schemas import USER_COUNTERS
from fleetgauge.sources.scratch import materialize

READ_COUNTERS = ["user_seeks", "user_scans", "user_lookups"]
READ_TIME_COLUMNS = ["last_user_seek", "last_user_scan", "last_user_lookup"]

# HyperLogLog sketches with 2^14 registers have a standard error of 0.8 percent.
SKETCH_BITS = 14


def get_counter_readings(exports: Exports) -> DataFrame:
    """Return user counters per index and complete capture, partitioned by index. Missing counters default to 0.

    ``is_listed`` is false for usage rows with no matching catalog index. Unioning the two tables lets a single
    shuffle match their rows, deduplicate them and partition them for all downstream per-index windows.
    """
    indexes, counters = (
        exports.raw(table, allow_floods=False)
        for table in ("db_indexes", "index_usage")
    )
    catalog_rows = indexes.select(*CAPTURED_INDEX_KEY, F.lit(True).alias("is_listed"))
    usage_rows = counters.select(
        *CAPTURED_INDEX_KEY, F.lit(False).alias("is_listed"), *USER_COUNTERS
    )
    return (
        exports.with_uptime(
            catalog_rows.unionByName(usage_rows, allowMissingColumns=True)
        )
        .repartition(*INDEX_KEY)
        .groupBy(*INDEX_KEY, "captured_at", "server_start_time")
        .agg(
            F.max("is_listed").alias("is_listed"),
            *(F.zeroifnull(F.max(name)).alias(name) for name in USER_COUNTERS),
        )
    )


def _lag_by_index(column: Column | str) -> Column:
    return F.lag(column).over(time_ordered_window(INDEX_KEY))


def _with_previous_reading(readings: DataFrame) -> DataFrame:
    """Add the index's previous capture time and counters as ``previous_*``; null at the start of an uptime period."""
    same_uptime = _lag_by_index("server_start_time") == F.col("server_start_time")
    lag_columns = {
        f"previous_{name}": F.when(same_uptime, _lag_by_index(name))
        for name in ["captured_at", *USER_COUNTERS]
    }
    return readings.where("is_listed").withColumns(lag_columns)


def _compute_counter_delta(counter: str) -> Column:
    return compute_counter_increase(F.col(counter), F.col(f"previous_{counter}"))


def compute_interval_deltas(readings: DataFrame) -> DataFrame:
    """Compute each catalog index's reads and writes since its previous capture or the last restart, if later.

    A decrease indicates a counter reset, so the full current value is used as the delta.
    """
    positive_days = F.when(F.col("interval_days") > 0, F.col("interval_days"))
    return (
        _with_previous_reading(readings)
        .withColumns(
            {
                "interval_start": F.coalesce(
                    "previous_captured_at", "server_start_time"
                ),
                "read_count": sum(map(_compute_counter_delta, READ_COUNTERS)),
                "write_count": _compute_counter_delta("user_updates"),
            }
        )
        .withColumn("interval_micros", micros_between("interval_start", "captured_at"))
        .withColumn("interval_days", F.col("interval_micros") / MICROS_PER_DAY)
        .withColumns(
            {
                f"{kind}s_per_day": F.col(f"{kind}_count") / positive_days
                for kind in ("read", "write")
            }
        )
    )


def compute_usage_intervals(exports: Exports) -> DataFrame:
    """Apply ``compute_interval_deltas`` to the counter readings of all indexes in the exports."""
    return compute_interval_deltas(get_counter_readings(exports))


def _compare_to_previous_rate(count_column: str) -> Column:
    """Compare each rate with the previous one, cross-multiplying so that rounding cannot make equal rates differ."""
    duration = F.when(F.col("interval_micros") > 0, F.col("interval_micros")).cast(
        "decimal(18,0)"
    )
    current = F.col(count_column) * _lag_by_index(duration)
    previous = _lag_by_index(count_column) * duration
    return (
        F.when(current > previous, "up")
        .when(current < previous, "down")
        .when(current == previous, "flat")
    )


def trend(usage: DataFrame) -> DataFrame:
    """Label each interval's daily read and write rates as ``up``, ``down`` or ``flat`` versus the previous interval."""
    metric_columns = [
        "read_count",
        "write_count",
        "interval_days",
        "reads_per_day",
        "writes_per_day",
    ]
    trend_columns = [
        _compare_to_previous_rate(f"{kind}_count").alias(f"{kind}_trend")
        for kind in ("read", "write")
    ]
    return usage.select(*INDEX_KEY, "captured_at", *metric_columns, *trend_columns)


def weekly(usage: DataFrame) -> DataFrame:
    """Aggregate each index's reads and writes by capture week, with the week-over-week read rate ratio."""
    week_window = time_ordered_window(INDEX_KEY, "week_start")
    is_consecutive_week = F.lag("week_start").over(week_window) == F.date_sub(
        "week_start", 7
    )
    previous_rate = F.when(
        is_consecutive_week, F.lag("reads_per_day").over(week_window)
    )
    return (
        usage.where("interval_days > 0")
        .groupBy(*INDEX_KEY, week_of("captured_at").alias("week_start"))
        .agg(
            F.sum("read_count").alias("read_count"),
            F.sum("write_count").alias("write_count"),
            F.sum("interval_days").alias("covered_days"),
        )
        .withColumn("reads_per_day", F.col("read_count") / F.col("covered_days"))
        .withColumn("read_ratio", F.try_divide("reads_per_day", previous_rate))
    )


def idle_streaks(usage: DataFrame, min_captures: int = 3) -> DataFrame:
    """Find each index's runs of at least ``min_captures`` consecutive captures with no reads, and when reads resumed."""
    aggregates = F.count("*").alias("captures"), F.sum("write_count").alias(
        "write_count"
    )
    streaks = aggregate_runs(
        usage.withColumn("is_idle", F.col("read_count") == 0),
        INDEX_KEY,
        "captured_at",
        ["is_idle"],
        *aggregates,
    )
    return streaks.where(F.col("is_idle") & (F.col("captures") >= min_captures)).select(
        *INDEX_KEY,
        F.col("first_time").alias("first_idle"),
        F.col("last_time").alias("last_idle"),
        "captures",
        "write_count",
        F.col("next_time").alias("next_read_at"),
    )


def spikes(
    usage: DataFrame, lookback: int = 14, min_lookback: int = 7, factor: float = 5
) -> DataFrame:
    """Find captures whose read rate exceeds ``factor`` times the rolling median of up to ``lookback`` prior rates.

    Ratios within 1e-9 of ``factor`` are treated as equal to it, to avoid false positives from rounding.
    """
    previous_rates = F.collect_list("reads_per_day").over(
        time_ordered_window(INDEX_KEY).rowsBetween(-lookback, -1)
    )
    median = F.expr(
        "(get(rates, int((size(rates) - 1) div 2)) + get(rates, int(size(rates) div 2))) / 2"
    )
    return (
        usage.where("interval_days > 0")
        .withColumn("rates", F.sort_array(previous_rates))
        .withColumn(
            "usual_reads_per_day", F.when(F.size("rates") >= min_lookback, median)
        )
        .withColumn(
            "spike_factor", F.try_divide("reads_per_day", "usual_reads_per_day")
        )
        .where((F.col("spike_factor") > factor + 1e-9) & (F.col("reads_per_day") > 0))
        .select(
            *INDEX_KEY,
            "captured_at",
            "reads_per_day",
            "usual_reads_per_day",
            "spike_factor",
        )
    )


def detect_counter_resets(exports: Exports) -> DataFrame:
    """Find captures where a fleet load overwrites a history row with lower counters.

    This can follow a rebuild or an offline period, and the row's totals then undercount by ``lost_reads`` and
    ``lost_writes``. Restarts, restores and definition changes lose no data, because the earlier counters remain
    in a separate row.
    """
    versions = identify_partitions(
        exports, get_fleet_database_captures(exports)
    ).select(*INDEX_KEY, "index_hash", "block", "seen")
    history_window = time_ordered_window(["index_hash", "server_start_time"])
    previous_counters = {
        name: F.lag(name).over(history_window) for name in USER_COUNTERS
    }
    lost_counts = {
        f"lost_{name}": F.when(F.col(name) < previous, previous)
        for name, previous in previous_counters.items()
    }
    resets = (
        with_usage(exports.timeline.expand(versions, by_uptime=True), exports)
        .withColumns(
            {
                **lost_counts,
                "previous_capture": F.lag("captured_at").over(history_window),
            }
        )
        .dropna(how="all", subset=list(lost_counts))
    )
    # Partitions of an index share the same counters, so deduplicate to one row per index and capture.
    return first_per_group(
        resets, CAPTURED_INDEX_KEY, F.desc("previous_capture"), "index_hash"
    ).select(
        *INDEX_KEY,
        "captured_at",
        "previous_capture",
        sum(F.zeroifnull(f"lost_{name}") for name in READ_COUNTERS).alias("lost_reads"),
        F.zeroifnull("lost_user_updates").alias("lost_writes"),
    )


def find_never_read_indexes(exports: Exports) -> DataFrame:
    """Find droppable indexes in each server's latest capture that have no reads in any complete capture."""
    candidates = (
        exports.newest()
        .clean("db_indexes")
        .where(is_droppable())
        .select(*INDEX_KEY, "index_name", "is_unique")
    )
    read_indexes = (
        exports.complete("index_usage")
        .where(F.greatest(*READ_COUNTERS) > 0)
        .select(INDEX_KEY)
        .distinct()
    )
    unread_indexes = materialize(
        join_large(candidates, read_indexes, INDEX_KEY, "anti")
    )
    lifetime_stats = (
        compute_usage_intervals(exports.focus(unread_indexes.select(INDEX_KEY)))
        .groupBy(INDEX_KEY)
        .agg(
            F.min("captured_at").alias("first_seen"),
            F.count("*").alias("captures"),
            F.count_distinct("server_start_time").alias("uptimes"),
            F.sum("write_count").alias("lifetime_writes"),
        )
    )
    return join_large(unread_indexes, lifetime_stats, INDEX_KEY)


def find_most_used_indexes(exports: Exports, limit: int = 10) -> DataFrame:
    """Return each server's top indexes by reads and by writes across all captures, with their share of its total."""
    group_key = ["server_id", "usage_kind"]
    index_totals = materialize(
        compute_usage_intervals(exports)
        .groupBy(INDEX_KEY)
        .agg(F.sum("read_count").alias("reads"), F.sum("write_count").alias("writes"))
        .unpivot(INDEX_KEY, ["reads", "writes"], "usage_kind", "total_count")
        .where("total_count > 0")
    )
    index_names = get_latest_values(
        exports.complete("db_indexes"), INDEX_KEY, ["index_name"]
    )
    server_totals = index_totals.groupBy(group_key).agg(
        F.sum(F.col("total_count").cast("double")).alias("server_count")
    )
    top_indexes = join_large(
        top_n_per_group(
            index_totals, group_key, [F.desc("total_count"), *INDEX_KEY], limit, "place"
        ),
        server_totals,
        group_key,
    )
    share = (F.col("total_count") / F.col("server_count")).alias("server_share")
    return join_large(top_indexes, index_names, INDEX_KEY).select(
        *group_key, "place", *INDEX_KEY[1:], "index_name", "total_count", share
    )


def estimate_weekly_indexes_read(exports: Exports) -> DataFrame:
    """Estimate the number of distinct indexes read per week, based on their last-read timestamps.

    Returns per-server counts and a fleet-wide total, which has a null ``server_id``.
    """
    weeks = F.array_distinct(F.array(*map(week_of, READ_TIME_COLUMNS)))
    server_sketches = (
        exports.complete("index_usage")
        .select(
            "server_id",
            F.xxhash64(*INDEX_KEY).alias("index"),
            F.explode(weeks).alias("week_start"),
        )
        .dropna(subset="week_start")
        .groupBy("week_start", "server_id")
        .agg(F.hll_sketch_agg("index", SKETCH_BITS).alias("sketch"))
    )
    grouped_sketches = server_sketches.groupingSets(
        [["week_start", "server_id"], ["week_start"]], "week_start", "server_id"
    )
    return grouped_sketches.agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("indexes_read")
    )
