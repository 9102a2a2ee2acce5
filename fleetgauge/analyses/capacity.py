"""Capacity planning for database files: remaining space and growth forecasts."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.space import ceil_div, free_pages, compute_growth_step
from fleetgauge.functions.times import days_between
from fleetgauge.keys import FILE_KEY
from fleetgauge.sources.exports import filter_to_latest_capture

# Regression slopes below this threshold (MB per day) are treated as rounding noise.
FLAT_SLOPE_THRESHOLD = 1e-6

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

_SIZE_COLUMNS = ["current_size_mb", "space_used_mb", "free_space_mb"]
_HAS_SPACE_METRICS = "size_pages > 0 AND space_used IS NOT NULL"


def _clip_negative_to_zero(value: Column) -> Column:
    return F.when(value < 0, 0.0).otherwise(value)


def _fit_usage_trend(files: DataFrame) -> DataFrame:
    """Return each file's latest history row, with the peak and least-squares slope of its used space over all rows."""
    day = days_between("TIMESTAMP_NTZ '2020-01-01'", "capture_date")
    trends = files.groupBy(FILE_KEY).agg(
        F.max(
            F.struct("capture_date", *_SIZE_COLUMNS, "percent_free", "auto_growth")
        ).alias("newest"),
        F.count("space_used_mb").alias("samples"),
        F.max("space_used_mb").alias("peak_used_mb"),
        F.max("percent_used").alias("peak_percent_used"),
        F.regr_slope("space_used_mb", day).alias("slope"),
    )
    slope = F.when(F.abs("slope") < FLAT_SLOPE_THRESHOLD, 0.0).otherwise(F.col("slope"))
    peak_columns = ["peak_used_mb", "peak_percent_used"]
    return trends.select(
        *FILE_KEY, "newest.*", "samples", *peak_columns, slope.alias("used_mb_per_day")
    )


def _estimate_days_until_full(available_mb: Column) -> Column:
    return F.when(
        F.col("used_mb_per_day") > 0,
        _clip_negative_to_zero(available_mb / F.col("used_mb_per_day")),
    )


def forecast(files: DataFrame, min_percent_free: float = 10) -> DataFrame:
    """Estimate daily growth and days until full from the file history, and flag files currently low on space."""
    return _fit_usage_trend(files).select(
        *FILE_KEY,
        "capture_date",
        *_SIZE_COLUMNS,
        "samples",
        "used_mb_per_day",
        _estimate_days_until_full(F.col("free_space_mb")).alias("days_until_full"),
        (F.col("percent_free") < min_percent_free).alias("low_space"),
    )


def pregrow_plan(
    files: DataFrame,
    captures: DataFrame,
    horizon_days: float = 30,
    min_percent_free: float = 10,
) -> DataFrame:
    """Plan when and to what size existing files must grow to maintain ``min_percent_free`` over the horizon."""
    usable_fraction = (100 - min_percent_free) / 100
    projected_mb = F.col("space_used_mb") + F.col("used_mb_per_day") * horizon_days
    growing_files = filter_to_latest_capture(
        _fit_usage_trend(files), "capture_date", captures
    ).where("used_mb_per_day > 0")
    plan = growing_files.select(
        *FILE_KEY,
        "current_size_mb",
        projected_mb.alias("projected_used_mb"),
        (projected_mb / usable_fraction).alias("target_size_mb"),
        _estimate_days_until_full(
            F.col("current_size_mb") * usable_fraction - F.col("space_used_mb")
        ).alias("days_until_low"),
        "auto_growth",
    )
    return plan.where("target_size_mb > current_size_mb")


def oversized_files(
    files: DataFrame,
    captures: DataFrame,
    horizon_days: float = 90,
    max_percent_used: float = 50,
) -> DataFrame:
    """Return existing files whose historical peak and projected utilization are both below ``max_percent_used``.

    Using the peak excludes logs and temporary files that are usually empty but occasionally fill up. Utilization is
    relative to the file size at each capture, which excludes files that only have free space because they filled up
    and grew.
    """
    projected_mb = F.col("space_used_mb") + F.col("used_mb_per_day") * horizon_days
    return (
        filter_to_latest_capture(_fit_usage_trend(files), "capture_date", captures)
        .where(F.col("peak_percent_used") < max_percent_used)
        .select(
            *FILE_KEY,
            "current_size_mb",
            "peak_used_mb",
            F.greatest("peak_used_mb", projected_mb).alias("needed_mb"),
        )
        .where(F.col("needed_mb") < F.col("current_size_mb") * (max_percent_used / 100))
        .withColumn("spare_mb", F.col("current_size_mb") - F.col("needed_mb"))
    )


def classify_growth_status() -> Column:
    """Classify a file as ``fixed``, ``unlimited``, ``at_limit``, ``last_step`` or ``limited``."""
    size = F.col("size_pages")
    limit = F.col("max_size")
    return (
        F.when((limit == 0) | (compute_growth_step(size) <= 0), "fixed")
        .when(limit < 0, "unlimited")
        .when(size >= limit, "at_limit")
        .when(compute_growth_step(size) >= limit - size, "last_step")
        .otherwise("limited")
    )


def can_grow() -> Column:
    """Return whether autogrowth can still add pages to the file in a ``database_files`` row."""
    return ~classify_growth_status().isin("fixed", "at_limit")


def compute_headroom(file_stats: DataFrame) -> DataFrame:
    """Compute the next autogrowth increment and the pages left below the limit for each ``database_files`` row."""
    remaining_pages = F.when(
        F.col("max_size") > 0, F.col("max_size") - F.col("size_pages")
    )
    next_growth = F.least(compute_growth_step(F.col("size_pages")), remaining_pages)
    return file_stats.select(
        *FILE_KEY,
        "size_pages",
        free_pages().alias("free_pages"),
        classify_growth_status().alias("growth_status"),
        F.when(can_grow(), next_growth).otherwise(0).alias("next_growth_pages"),
        F.when(can_grow(), remaining_pages).otherwise(0).alias("headroom_pages"),
    )


def autogrowth_projection(file_stats: DataFrame, factor: float = 2) -> DataFrame:
    """Project the autogrowth events each ``database_files`` row needs to hold ``factor`` times its used space.

    Growth is capped at the file's size limit.
    """
    size = F.col("size_pages")
    limit = F.when(F.col("max_size") > 0, F.col("max_size"))
    target_size = F.least("target_pages", limit)
    growth_state = (
        F.when(~can_grow() | (size >= target_size), _build_growth_state(F.lit(0), size))
        .when(F.col("is_percent_growth"), _grow_by_percent(size, target_size))
        .otherwise(_grow_by_pages(size, target_size))
    )
    final_pages = F.when(F.col("events") > 0, F.least("pages", limit)).otherwise(size)
    return (
        file_stats.where(_HAS_SPACE_METRICS)
        .withColumn("target_pages", F.ceil(F.col("space_used") * factor))
        .select("*", F.inline(F.array(growth_state)))
        .withColumns({"growth_events": F.col("events"), "final_pages": final_pages})
        .select(*FILE_KEY, "size_pages", "target_pages", "growth_events", "final_pages")
        .withColumn("reaches_target", F.col("final_pages") >= F.col("target_pages"))
    )


def _build_growth_state(events: Column, pages: Column) -> Column:
    return F.struct(events.cast("long").alias("events"), pages.alias("pages"))


def _grow_by_pages(size: Column, target_size: Column) -> Column:
    events = ceil_div(target_size - size, F.col("growth"))
    return _build_growth_state(events, size + events * F.col("growth"))


def _grow_by_percent(size: Column, target_size: Column) -> Column:
    """Simulate percentage-based autogrowth until the file reaches ``target_size``.

    Each step is rounded up, so there is no closed form. Unrounded compounding gives an upper bound on the step count.
    """
    max_steps = F.ceil(F.log(target_size / size) / F.log1p(F.col("growth") / 100)) + 1

    def apply_growth_step(acc: Column, _: Column) -> Column:
        pages = acc["pages"]
        return F.when(
            pages < target_size,
            _build_growth_state(acc["events"] + 1, pages + compute_growth_step(pages)),
        ).otherwise(acc)

    return F.aggregate(
        F.sequence(F.lit(1), max_steps),
        _build_growth_state(F.lit(0), size),
        apply_growth_step,
    )


def compute_utilization_quantiles(
    file_stats: DataFrame, accuracy: int = 10_000
) -> DataFrame:
    """Compute approximate utilization (used / size) quantiles of ``database_files`` rows per day and file type.

    The relative rank error is at most ``1 / accuracy``.
    """
    quantiles = F.percentile_approx(
        F.col("space_used") / F.col("size_pages"), list(QUANTILES.values()), accuracy
    )
    return (
        file_stats.where(_HAS_SPACE_METRICS)
        .groupBy(
            F.to_date("captured_at").alias("capture_day"),
            F.col("type_desc").alias("file_type"),
        )
        .agg(
            F.count("*").alias("readings"),
            *(quantiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )
