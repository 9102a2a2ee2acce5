"""Column expressions for file sizes, percentages and growth settings, based on 8 KB page counts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.text import render_template

PAGES_PER_MB = 128
PAGES_PER_GB = 1024 * PAGES_PER_MB


def pages_to_mb(pages: Column, precision: int = 10) -> Column:
    """Convert pages to megabytes with exact arithmetic, rounding once to two decimals; null on overflow."""
    return (pages * F.lit(Decimal(1) / PAGES_PER_MB)).try_cast(
        f"decimal({precision},2)"
    )


def safe_percent(numerator: Column, denominator: Column) -> Column:
    """Return ``100 * numerator / denominator`` to two decimals; null on division by zero or overflow."""
    ratio = F.try_divide(
        numerator.cast("decimal(21,2)"), denominator.cast("decimal(21,2)")
    )
    return (ratio.try_cast("decimal(10,4)") * 100).cast("decimal(10,2)")


def sum_mb(sizes: Column | str) -> Column:
    """Sum the sizes in a group, in megabytes; null if all values are null."""
    return F.sum(sizes).cast("decimal(18,2)")


def free_pages() -> Column:
    """Return a file's unused page count, which can be negative if the file grew during the export."""
    return F.col("size_pages") - F.col("space_used")


def build_space_columns() -> dict[str, Column]:
    """Build the five space metrics for a ``database_files`` row.

    ``percent_used`` is based on rounded megabytes and ``percent_free`` on pages, so they may not sum to 100.
    """
    size_mb = pages_to_mb(F.col("size_pages"))
    used_mb = pages_to_mb(F.col("space_used"))
    return {
        "current_size_mb": size_mb,
        "space_used_mb": used_mb,
        "free_space_mb": pages_to_mb(free_pages()),
        "percent_used": safe_percent(used_mb, size_mb),
        "percent_free": safe_percent(free_pages(), F.col("size_pages")),
    }


def format_autogrowth() -> Column:
    """A file's growth step and size limit in words, such as ``By 64 MB - Unrestricted``."""
    is_percent_growth = F.col("is_percent_growth")
    max_size = F.col("max_size")
    increment = F.when(is_percent_growth, render_template("{growth}% -")).when(
        ~is_percent_growth,
        render_template("{mb} MB -", mb=F.expr(f"growth div {PAGES_PER_MB}")),
    )
    limit = (
        F.when(max_size == 0, "DISABLED")
        .when(max_size == -1, " Unrestricted")
        .otherwise(
            render_template(
                " Restricted to {gb} GB", gb=F.expr(f"max_size div {PAGES_PER_GB}")
            )
        )
    )
    return F.concat_ws("", F.lit("By "), increment, limit)


def ceil_div(dividend: Column, divisor: Column) -> Column:
    """Divide integers, rounding towards positive infinity. The divisor must be positive."""
    return F.call_function("div", dividend, divisor) + (dividend % divisor > 0).cast(
        "long"
    )


def compute_growth_step(size_pages: Column) -> Column:
    """Return the pages that one autogrowth event adds to a file of the given size, ignoring any size limit."""
    percent_growth_pages = ceil_div(size_pages * F.col("growth"), F.lit(100))
    return F.when(F.col("is_percent_growth"), percent_growth_pages).otherwise(
        F.col("growth")
    )


def extract_volume(path: Column | str) -> Column:
    """Extract the lowercase drive, network share or top-level mount point from a path, defaulting to ``other``."""
    volume = F.regexp_extract(
        F.lower(path), r"^([a-z]:|\\\\[^\\]*(?:\\[^\\]*)?|/[^/]*)", 1
    )
    return F.when(volume == "", "other").otherwise(volume)
