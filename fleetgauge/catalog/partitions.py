"""Index partition layouts, which rarely change, and row and page counts, which change with every capture."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.functions.space import pages_to_mb
from fleetgauge.keys import CAPTURED_INDEX_KEY, CAPTURED_PARTITION_KEY, INDEX_KEY
from fleetgauge.operators.joins import join_large
from fleetgauge.operators.presence import (
    condense,
    first_or_null_per_snapshot,
    join_per_snapshot,
)
from fleetgauge.operators.ranking import drop_duplicate_rows
from fleetgauge.sources.exports import Exports

_PARTITION_SORT_COLUMNS = ["partition_number", "partition_id"]
_COMPRESSION_COLUMNS = ["data_compression", "data_compression_desc"]


def _get_partition_layout(exports: Exports) -> DataFrame:
    """Return condensed partition rows without size columns, partitioned for joins on the index key."""
    partitions = exports.catalog("index_partitions").select(
        *CAPTURED_INDEX_KEY, *_PARTITION_SORT_COLUMNS, *_COMPRESSION_COLUMNS
    )
    return exports.timeline.keyed(
        exports.timeline.condense(partitions, next_key=INDEX_KEY), INDEX_KEY
    )


def with_compression(indexes: DataFrame, exports: Exports) -> DataFrame:
    """Add the first partition's compression settings to condensed indexes; null in captures with no partition."""
    return join_per_snapshot(
        indexes,
        first_or_null_per_snapshot(
            _get_partition_layout(exports),
            INDEX_KEY,
            _PARTITION_SORT_COLUMNS,
            _COMPRESSION_COLUMNS,
        ),
        INDEX_KEY,
        "left",
    )


def explode_partitions(indexes: DataFrame, exports: Exports) -> DataFrame:
    """Expand ``with_compression`` output to one row per ``partition_number`` (null if the index has no partitions)."""
    partition_numbers = condense(
        _get_partition_layout(exports), without=["partition_id", *_COMPRESSION_COLUMNS]
    )
    return join_per_snapshot(indexes, partition_numbers, INDEX_KEY, "left")


def deduplicate_partitions(partitions: DataFrame) -> DataFrame:
    """Deduplicate captured partition rows, repartitioning so that sums by partition or index need no extra shuffle."""
    return drop_duplicate_rows(
        partitions.repartition(*CAPTURED_INDEX_KEY),
        [*CAPTURED_INDEX_KEY, *_PARTITION_SORT_COLUMNS],
    )


def compute_partition_totals(exports: Exports) -> DataFrame:
    """Compute ``used_pages`` and ``data_pages`` per captured partition, plus the index-level ``row_count``."""
    return _aggregate_partitions(
        deduplicate_partitions(exports.raw("index_partitions", allow_floods=False)),
        CAPTURED_INDEX_KEY,
    )


def compute_bitmask_partition_totals(exports: Exports) -> DataFrame:
    """Compute partition totals with captures encoded as bitmasks, partitioned for joins with condensed indexes."""
    bitmask_index_key = [*INDEX_KEY, "block", "seen"]
    partitions = exports.timeline.mark(
        exports.raw("index_partitions", allow_floods=False), INDEX_KEY
    )
    return _aggregate_partitions(
        drop_duplicate_rows(partitions, [*bitmask_index_key, *_PARTITION_SORT_COLUMNS]),
        bitmask_index_key,
    )


def _aggregate_partitions(partitions: DataFrame, index_key: list[str]) -> DataFrame:
    data_pages = "if(index_id < 2, in_row_data_page_count, 0) + lob_used_page_count + row_overflow_used_page_count"
    return (
        partitions.groupBy(*index_key, "partition_number")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("used_page_count").alias("used_pages"),
            F.sum(F.expr(data_pages)).alias("data_pages"),
        )
        .withColumn("row_count", F.sum("row_count").over(Window.partitionBy(index_key)))
    )


def index_size_mb() -> Column:
    """Return partition size in MB excluding data pages (overhead only for a heap or clustered index); 0 if unknown."""
    return pages_to_mb(F.expr("greatest(used_pages - data_pages, 0)"), precision=18)


def compute_partition_sizes(exports: Exports) -> DataFrame:
    """Compute page counts and size for each partition of every captured index, plus the index-level row count."""
    partition_totals = join_large(
        exports.clean("db_indexes"),
        compute_partition_totals(exports),
        CAPTURED_INDEX_KEY,
        "left",
    )
    size_mb = index_size_mb().alias("index_size_mb")
    return partition_totals.select(
        *CAPTURED_PARTITION_KEY, "row_count", "used_pages", "data_pages", size_mb
    )
