"""Server restart, uptime and capture coverage analyses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.times import hours_between
from fleetgauge.keys import UPTIME_KEY
from fleetgauge.operators.series import time_ordered_window


def summarize_uptimes(captures: DataFrame) -> DataFrame:
    """Summarize each server's uptime periods.

    ``unobserved_hours`` is the time from the last capture to the next restart, for which usage data was lost.
    """
    unobserved_hours = F.greatest(
        hours_between("last_capture", "next_start_time"), F.lit(0.0)
    )
    return (
        captures.groupBy(UPTIME_KEY)
        .agg(
            F.count("*").alias("captures"),
            F.min("captured_at").alias("first_capture"),
            F.max("captured_at").alias("last_capture"),
        )
        .withColumn(
            "next_start_time",
            F.lead("server_start_time").over(
                time_ordered_window(["server_id"], "server_start_time")
            ),
        )
        .withColumn(
            "unobserved_hours",
            F.when(F.col("next_start_time").isNotNull(), unobserved_hours),
        )
        .withColumn(
            "is_current",
            F.col("last_capture")
            == F.max("last_capture").over(Window.partitionBy("server_id")),
        )
    )


def find_capture_gaps(captures: DataFrame) -> DataFrame:
    """Find each server's date ranges with no capture. A gap is open if it reaches the fleet's latest capture date."""
    capture_days = captures.select("server_id", F.to_date("captured_at").alias("day"))
    last_day = capture_days.agg(F.max("day")).scalar()
    gaps = capture_days.withColumn(
        "next_day", F.lead("day").over(time_ordered_window(["server_id"], "day"))
    ).withColumns(
        {
            "gap_start": F.date_add("day", 1),
            "gap_end": F.coalesce(F.date_sub("next_day", 1), last_day),
        }
    )
    return gaps.where("gap_start <= gap_end").select(
        "server_id",
        "gap_start",
        "gap_end",
        F.datediff("gap_end", "day").alias("missed_days"),
        F.col("next_day").isNull().alias("is_open"),
    )


def collection_health(captures: DataFrame, late_hours: float = 24) -> DataFrame:
    """Summarize capture counts, reporting servers and export latency per capture day."""
    delay_hours = hours_between("captured_at", "exported_at")
    return captures.groupBy(F.to_date("captured_at").alias("capture_day")).agg(
        F.count("*").alias("captures"),
        F.count_distinct("server_id").alias("servers"),
        F.count_if(delay_hours > late_hours).alias("late_captures"),
        F.max(delay_hours).alias("max_delay_hours"),
    )
