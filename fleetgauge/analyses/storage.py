"""Fleet storage growth and capacity trends. All analyses take file history rows as input."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.space import sum_mb, extract_volume
from fleetgauge.functions.times import days_between, truncate_to_month, week_of
from fleetgauge.keys import DATABASE_KEY, FILE_KEY
from fleetgauge.operators.series import time_ordered_window, aggregate_runs, versions
from fleetgauge.sources.scratch import materialize

FILE_SETTING_COLUMNS = ["file_name", "file_location", "is_read_only", "auto_growth"]
ROLLUP_LEVELS = ["file_type", "database", "server", "fleet"]


def _lag_by_file(column: str) -> Column:
    return F.lag(column).over(time_ordered_window(FILE_KEY, "capture_date"))


def _compute_delta_mb(column: str) -> Column:
    return (F.col(column) - _lag_by_file(column)).cast("decimal(18,2)")


def _build_size_aggregates() -> list[Column]:
    return [
        F.count("*").alias("file_count"),
        sum_mb("current_size_mb").alias("size_mb"),
        sum_mb("space_used_mb").alias("used_mb"),
    ]


def growth_history(files: DataFrame) -> DataFrame:
    """Compute each file's size and used space deltas since its previous capture, regardless of elapsed time."""
    size_delta = F.col("size_change_mb")
    deltas = files.select(
        *FILE_KEY,
        "capture_date",
        "current_size_mb",
        "space_used_mb",
        _lag_by_file("capture_date").alias("previous_capture"),
        _compute_delta_mb("current_size_mb").alias("size_change_mb"),
        _compute_delta_mb("space_used_mb").alias("used_change_mb"),
    )
    size_event = (
        F.when(size_delta > 0, "grew")
        .when(size_delta < 0, "shrank")
        .when(size_delta == 0, "same")
    )
    return deltas.withColumn("size_event", size_event)


def growth_by_month(files: DataFrame) -> DataFrame:
    """Aggregate growth and shrink events by database, file type and month, and count the files that had both."""
    group_key = [*DATABASE_KEY, "file_type", "month_start"]
    size_delta = F.col("change_mb")
    per_file = (
        files.withColumns(
            {
                "change_mb": _compute_delta_mb("current_size_mb"),
                "month_start": truncate_to_month("capture_date"),
            }
        )
        .groupBy(*group_key, "file_id")
        .agg(
            F.count_if(size_delta > 0).alias("ups"),
            F.count_if(size_delta < 0).alias("downs"),
            F.sum(F.greatest(size_delta, F.lit(0))).alias("up_mb"),
            F.sum(F.greatest(-size_delta, F.lit(0))).alias("down_mb"),
        )
    )
    return per_file.groupBy(group_key).agg(
        F.sum("ups").alias("growths"),
        F.sum("downs").alias("shrinks"),
        sum_mb("up_mb").alias("grown_mb"),
        sum_mb("down_mb").alias("shrunk_mb"),
        F.count_if((F.col("ups") > 0) & (F.col("downs") > 0)).alias("cycling_files"),
    )


def weekly_space(files: DataFrame) -> DataFrame:
    """Downsample to one row per file and week: latest size and usage, peak usage, minimum percent free and growth."""
    size_delta = F.col("change_mb")
    return (
        files.withColumn("change_mb", _compute_delta_mb("current_size_mb"))
        .groupBy(*FILE_KEY, week_of("capture_date").alias("week_start"))
        .agg(
            F.count("*").alias("captures"),
            F.max_by("current_size_mb", "capture_date").alias("size_mb"),
            F.max_by("space_used_mb", "capture_date").alias("used_mb"),
            F.max("space_used_mb").alias("peak_used_mb"),
            F.min("percent_free").alias("min_percent_free"),
            F.count_if(size_delta > 0).alias("growths"),
            sum_mb(F.greatest(size_delta, F.lit(0))).alias("grown_mb"),
        )
    )


def low_space_episodes(files: DataFrame, min_percent_free: float = 10) -> DataFrame:
    """Find each file's periods of low free space and their outcome: ``grown``, ``freed`` or still ``open``."""
    flagged_files = files.dropna(subset="percent_free").withColumn(
        "is_low", F.col("percent_free") < min_percent_free
    )
    periods = aggregate_runs(
        flagged_files,
        FILE_KEY,
        "capture_date",
        ["is_low"],
        F.count("*").alias("captures"),
        F.min("percent_free").alias("min_percent_free"),
        F.min_by("current_size_mb", "capture_date").alias("first_size_mb"),
        F.max_by("current_size_mb", "capture_date").alias("last_size_mb"),
    )
    was_grown = F.lead("first_size_mb").over(
        time_ordered_window(FILE_KEY, "run_number")
    ) > F.col("last_size_mb")
    outcome = (
        F.when(F.col("next_time").isNull(), "open")
        .when(was_grown, "grown")
        .otherwise("freed")
    )
    column_renames = {
        "first_time": "started_at",
        "last_time": "last_low_at",
        "next_time": "ended_at",
    }
    episodes = (
        periods.withColumn("outcome", outcome)
        .where("is_low")
        .withColumnsRenamed(column_renames)
    )
    return episodes.select(
        *FILE_KEY, *column_renames.values(), "captures", "min_percent_free", "outcome"
    )


def setting_history(files: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each file's name, location, read-only flag and autogrowth setting."""
    history = versions(files, FILE_KEY, "capture_date", FILE_SETTING_COLUMNS)
    return history.select(
        *FILE_KEY,
        "version_number",
        *FILE_SETTING_COLUMNS,
        "valid_from",
        "valid_to",
        "last_seen",
    )


def rollup(files: DataFrame) -> DataFrame:
    """Sum allocated, used and free space by file type, database, server and fleet. Expects one capture per server."""
    level = F.lit(ROLLUP_LEVELS)[F.bit_count(F.grouping_id())].alias("rollup_level")
    totals = files.rollup(*DATABASE_KEY, "file_type").agg(
        level, *_build_size_aggregates(), sum_mb("free_space_mb").alias("free_mb")
    )
    return totals.select(
        "rollup_level",
        *DATABASE_KEY,
        "file_type",
        "file_count",
        "size_mb",
        "used_mb",
        "free_mb",
    )


def daily_series(files: DataFrame) -> DataFrame:
    """Build a daily storage series per server, forward-filling missing days up to the fleet's latest capture."""
    captures = materialize(
        files.groupBy("server_id", "capture_date").agg(*_build_size_aggregates())
    )
    capture_day = F.to_date("capture_date")
    fill_end_day = F.date_sub(
        F.lead(capture_day).over(time_ordered_window(["server_id"], "capture_date")), 1
    )
    previous_week_size = F.lag("size_mb", 7).over(
        time_ordered_window(["server_id"], "storage_day")
    )
    return (
        captures.withColumn(
            "stands_until",
            F.coalesce(fill_end_day, captures.agg(F.max(capture_day)).scalar()),
        )
        .where(capture_day <= F.col("stands_until"))
        .withColumn("storage_day", F.explode(F.sequence(capture_day, "stands_until")))
        .withColumn("is_carried", capture_day < F.col("storage_day"))
        .select(
            "server_id",
            "storage_day",
            "capture_date",
            "is_carried",
            "file_count",
            "size_mb",
            "used_mb",
        )
        .withColumn(
            "week_growth_mb",
            (F.col("size_mb") - previous_week_size).cast("decimal(18,2)"),
        )
    )


def volume_growth(files: DataFrame) -> DataFrame:
    """Compute the file growth rate per server and volume (drive, share or mount), from its first to last capture."""
    per_capture = files.groupBy(
        "server_id", extract_volume("file_location").alias("volume"), "capture_date"
    ).agg(
        F.count("*").alias("files"),
        sum_mb(F.zeroifnull("current_size_mb")).alias("size_mb"),
    )
    volumes = per_capture.groupBy("server_id", "volume").agg(
        F.min("capture_date").alias("first_capture"),
        F.max("capture_date").alias("last_capture"),
        F.max_by("files", "capture_date").alias("file_count"),
        F.min_by("size_mb", "capture_date").alias("first_size_mb"),
        F.max_by("size_mb", "capture_date").alias("last_size_mb"),
    )
    growth_mb = F.col("last_size_mb") - F.col("first_size_mb")
    return volumes.withColumn(
        "mb_per_day",
        F.try_divide(growth_mb, days_between("first_capture", "last_capture")),
    )
