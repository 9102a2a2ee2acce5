"""Top-N selection, deduplication and row numbering within groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.operators.joins import join_large
from fleetgauge.sources.scratch import materialize

# A key with this many rows causes a straggler task. Sampling at this fraction yields about 100 of those rows.
SKEW_THRESHOLD_ROWS = 100_000
SAMPLE_FRACTION = 0.001


def top_n_per_group(
    rows: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    limit: int,
    name: str,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with their row number in column ``name``.

    Each task keeps only its local top rows before the shuffle, so even a huge group sends few rows to its reducer.
    """
    row_number = F.row_number().over(Window.partitionBy(*group).orderBy(*order))
    return rows.withColumn(name, row_number).where(f"{name} <= {limit}")


def first_per_group(
    rows: DataFrame, group: Sequence[str], *order: Column | str
) -> DataFrame:
    """Return the entire first row of each group, including null values."""
    return top_n_per_group(rows, group, order, 1, "_place").drop("_place")


def drop_duplicate_rows(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate identical rows by key. The result is partitioned and sorted for a sort-merge join on that key."""
    return first_per_group(rows, key, F.lit(0))


def has_skewed_key(scan: DataFrame, key: Sequence[str]) -> bool:
    """Return whether a sample shows a key with too many rows for one task. Use it to choose between equivalent plans.

    A single-partition table is not sampled, since no later task can receive more rows than the one that reads it.
    """
    if scan.rdd.getNumPartitions() <= 1:
        return False
    sample_counts = (
        scan.select(*key).sample(SAMPLE_FRACTION, seed=0).groupBy(*key).count()
    )
    return not sample_counts.where(
        F.col("count") >= SKEW_THRESHOLD_ROWS * SAMPLE_FRACTION
    ).isEmpty()


def numbered_by_window(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Number rows like ``numbered`` but with a single shuffle, for groups that fit in one task."""
    return rows.withColumn(
        name,
        F.row_number().over(Window.partitionBy(*group).orderBy(*order)).cast("long"),
    )


def numbered(
    rows: DataFrame, group: Sequence[str], order: Sequence[str], name: str
) -> DataFrame:
    """Number each group's rows from 1 without sending a whole group to one task. Group columns must not be null.

    The rows are range-partitioned evenly; each partition numbers its own rows, offset by the group's row count in
    preceding partitions. Range boundaries come from a sample, so the partitioning is materialized before use.
    """
    partitioned = materialize(
        rows.repartitionByRange(*group, *order).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_key = [*group, "_slice"]
    preceding_count = F.sum("count").over(
        Window.partitionBy(*group).orderBy("_slice")
    ) - F.col("count")
    offsets = (
        partitioned.groupBy(partition_key)
        .count()
        .select(*partition_key, preceding_count.alias("_offset"))
    )
    row_number = F.col("_offset") + F.row_number().over(
        Window.partitionBy(partition_key).orderBy(*order)
    )
    return join_large(partitioned, offsets, partition_key).select(
        *rows.columns, row_number.alias(name)
    )
