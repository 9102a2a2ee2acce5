"""Usage and cost metrics for tables and indexes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.analyses.usage import READ_COUNTERS
from fleetgauge.catalog.observations import with_usage
from fleetgauge.catalog.partitions import (
    deduplicate_partitions,
    compute_partition_totals,
)
from fleetgauge.functions.indexes import is_droppable, is_rarely_read
from fleetgauge.functions.space import PAGES_PER_MB, free_pages, pages_to_mb, sum_mb
from fleetgauge.functions.times import days_between
from fleetgauge.keys import (
    CAPTURED_DATABASE_KEY,
    CAPTURED_INDEX_KEY,
    CAPTURED_TABLE_KEY,
    DATABASE_KEY,
    INDEX_KEY,
    TABLE_KEY,
)
from fleetgauge.operators.joins import join_large
from fleetgauge.operators.series import get_latest_values
from fleetgauge.sources.exports import Exports
from fleetgauge.sources.schemas import USER_COUNTERS


def _safe_ratio(numerator: str, denominator: str) -> Column:
    return F.when(
        F.col(denominator) > 0, F.col(numerator).cast("double") / F.col(denominator)
    )


def profile_tables(exports: Exports) -> DataFrame:
    """Summarize usage and page counts for each user table's heap or clustered index and its secondary indexes.

    Expects one capture per server.
    """
    sizes = (
        deduplicate_partitions(exports.raw("index_partitions", allow_floods=False))
        .groupBy(CAPTURED_INDEX_KEY)
        .agg(F.sum("row_count").alias("rows"), F.sum("used_page_count").alias("pages"))
    )
    indexes = join_large(
        with_usage(exports.distinct("db_indexes"), exports),
        sizes,
        CAPTURED_INDEX_KEY,
        "left",
    )
    is_secondary = F.col("index_id") > 1
    metrics = {
        **{name: F.col(name) for name in USER_COUNTERS},
        "secondary_updates": F.when(is_secondary, F.col("user_updates")),
        "row_count": F.when(~is_secondary, F.col("rows")),
        "base_pages": F.when(~is_secondary, F.col("pages")),
        "secondary_pages": F.when(is_secondary, F.col("pages")),
    }
    tables = indexes.groupBy(CAPTURED_TABLE_KEY).agg(
        F.bool_or(F.col("index_id") == 0).alias("is_heap"),
        F.count_if(is_secondary).alias("secondary_indexes"),
        *(F.zeroifnull(F.sum(value)).alias(name) for name, value in metrics.items()),
    )
    table_names = (
        exports.clean("db_objects")
        .where("is_user_table")
        .withColumnRenamed("object_name", "table_name")
    )
    return join_large(table_names, tables, CAPTURED_TABLE_KEY).select(
        *TABLE_KEY,
        "schema_name",
        "table_name",
        "is_heap",
        "secondary_indexes",
        *metrics,
    )


def find_unread_tables(exports: Exports) -> DataFrame:
    """Find user tables in each server's latest capture that have no recorded reads in any capture.

    Reads through any index count, including indexes that have since been dropped.
    """
    usage = (
        exports.complete("index_usage")
        .groupBy(TABLE_KEY)
        .agg(
            F.bool_or(F.greatest(*READ_COUNTERS) > 0).alias("was_read"),
            F.max("last_user_update").alias("last_written"),
        )
    )
    first_captures = (
        exports.complete("db_objects")
        .groupBy(TABLE_KEY)
        .agg(F.min("captured_at").alias("first_seen"))
    )
    unread_tables = join_large(
        profile_tables(exports.newest()), usage, TABLE_KEY, "left"
    ).where("was_read IS NOT TRUE")
    size = pages_to_mb(
        F.col("base_pages") + F.col("secondary_pages"), precision=18
    ).alias("size_mb")
    return join_large(unread_tables, first_captures, TABLE_KEY).select(
        *TABLE_KEY,
        "schema_name",
        "table_name",
        "first_seen",
        "last_written",
        "secondary_indexes",
        "row_count",
        size,
    )


def compute_table_growth(exports: Exports) -> DataFrame:
    """Compute each user table's latest row count and size, and their daily growth since its first capture.

    Size includes indexes. Dropped tables are reported under their last known name.
    """
    sizes = (
        deduplicate_partitions(exports.complete("index_partitions", allow_floods=False))
        .groupBy(CAPTURED_TABLE_KEY)
        .agg(
            F.expr("sum(if(index_id < 2, row_count, NULL)) AS rows"),
            F.sum("used_page_count").alias("pages"),
        )
    )

    def compute_delta(column: str) -> Column:
        return F.max_by(column, "captured_at") - F.min_by(column, "captured_at")

    elapsed_days = days_between("min(captured_at)", "max(captured_at)")
    growth = sizes.groupBy(TABLE_KEY).agg(
        F.min("captured_at").alias("first_capture"),
        F.max("captured_at").alias("last_capture"),
        F.max_by("rows", "captured_at").alias("row_count"),
        pages_to_mb(F.max_by("pages", "captured_at"), precision=18).alias("size_mb"),
        F.try_divide(compute_delta("rows"), elapsed_days).alias("rows_per_day"),
        F.try_divide(compute_delta("pages") / PAGES_PER_MB, elapsed_days).alias(
            "mb_per_day"
        ),
    )
    tables = (
        exports.complete("db_objects")
        .where("is_user_table")
        .withColumnRenamed("object_name", "table_name")
    )
    return join_large(
        get_latest_values(tables, TABLE_KEY, ["schema_name", "table_name"]),
        growth,
        TABLE_KEY,
    )


def compute_partition_skew(exports: Exports) -> DataFrame:
    """Compute row count skew for each index with multiple partitions. Expects one capture per server."""
    partitions = (
        deduplicate_partitions(exports.complete("index_partitions", allow_floods=False))
        .groupBy(*CAPTURED_INDEX_KEY, "partition_number")
        .agg(
            F.zeroifnull(F.sum("row_count")).alias("rows"),
            F.min("data_compression").alias("least_compression"),
            F.max("data_compression").alias("most_compression"),
        )
    )
    indexes = partitions.groupBy(CAPTURED_INDEX_KEY).agg(
        F.count("*").alias("partition_count"),
        F.count_if(F.col("rows") == 0).alias("empty_partitions"),
        F.sum("rows").alias("row_count"),
        F.min(F.struct(-F.col("rows"), "partition_number"))["partition_number"].alias(
            "largest_partition"
        ),
        F.max("rows").alias("largest_rows"),
        (F.min("least_compression") != F.max("most_compression")).alias(
            "mixed_compression"
        ),
    )
    stat_columns = [
        "partition_count",
        "empty_partitions",
        "row_count",
        "largest_partition",
    ]
    largest_share = _safe_ratio("largest_rows", "row_count").alias("largest_share")
    return indexes.where("partition_count > 1").select(
        *INDEX_KEY, *stat_columns, largest_share, "mixed_compression"
    )


def compute_reclaimable_space(observations: DataFrame, files: DataFrame) -> DataFrame:
    """Compute each database's savings from dropping rarely used indexes, compared with its data file space.

    Expects the observations and file history rows of one capture per server.
    """
    savings = (
        observations.where(is_droppable() & is_rarely_read())
        .groupBy(*INDEX_KEY, "database_name")
        .agg(
            F.max("user_updates").alias("updates"),
            F.sum("index_size_mb").alias("size_mb"),
        )
        .groupBy(*DATABASE_KEY, "database_name")
        .agg(
            F.count("*").alias("index_count"),
            F.sum("updates").alias("saved_updates"),
            sum_mb("size_mb").alias("reclaimable_mb"),
        )
    )
    data_files = (
        files.where("file_type = 'ROWS'")
        .groupBy(DATABASE_KEY)
        .agg(
            sum_mb("space_used_mb").alias("data_used_mb"),
            sum_mb("free_space_mb").alias("data_free_mb"),
        )
    )
    joined = join_large(savings, data_files, DATABASE_KEY, "left")
    return joined.withColumn(
        "share_of_used", _safe_ratio("reclaimable_mb", "data_used_mb")
    )


def compute_space_breakdown(exports: Exports) -> DataFrame:
    """Compute data file pages by category, plus log pages, for each database and capture.

    Pages that are neither free nor part of an index are reported as unaccounted. Catalogs are read sequentially, so
    this value can be negative. Unaccounted and free pages are both null if any data file's used space is null.
    """
    is_data = F.col("type_desc") == "ROWS"
    all_measured = F.count_if(is_data & F.col("space_used").isNull()) == 0
    files = (
        exports.clean("database_files")
        .groupBy(CAPTURED_DATABASE_KEY)
        .agg(
            F.sum(F.when(is_data, F.col("size_pages"))).alias("allocated_pages"),
            F.when(all_measured, F.sum(F.when(is_data, free_pages()))).alias(
                "free_pages"
            ),
            F.sum(F.when(F.col("type_desc") == "LOG", F.col("size_pages"))).alias(
                "log_pages"
            ),
        )
    )
    index_sizes = join_large(
        compute_partition_totals(exports),
        exports.distinct("db_indexes"),
        CAPTURED_INDEX_KEY,
    )
    index_totals = index_sizes.groupBy(CAPTURED_DATABASE_KEY).agg(
        F.sum("data_pages").alias("data_pages"),
        F.expr("sum(greatest(used_pages - data_pages, 0)) AS index_pages"),
    )
    return (
        join_large(
            files.dropna(subset="allocated_pages"),
            index_totals,
            CAPTURED_DATABASE_KEY,
            "left",
        )
        .fillna(0, ["data_pages", "index_pages", "log_pages"])
        .selectExpr(
            *CAPTURED_DATABASE_KEY,
            "allocated_pages",
            "data_pages",
            "index_pages",
            "allocated_pages - free_pages - data_pages - index_pages AS unaccounted_pages",
            "free_pages",
            "log_pages",
        )
    )
