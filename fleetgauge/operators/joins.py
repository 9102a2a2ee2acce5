"""Join strategies for large, skewed and lookup tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# This many rows of a few numeric columns take about 100 MB as a hash table.
MAX_BROADCAST_ROWS = 1_000_000


def fits_broadcast(row_count: int) -> bool:
    """Return whether a narrow table of ``row_count`` rows is small enough to broadcast."""
    return row_count <= MAX_BROADCAST_ROWS


def broadcast_rows_per_part(num_parts: int) -> int:
    """Return the row limit per part when the broadcast limit is divided evenly among ``num_parts`` parts."""
    return MAX_BROADCAST_ROWS // num_parts


def count_broadcast_parts(row_count: int) -> int:
    """Return how many parts to split a narrow table into so each can be broadcast, even at twice the mean size."""
    return (
        1
        if fits_broadcast(row_count)
        else -(-row_count // max(broadcast_rows_per_part(2), 1))
    )


def join_large(
    left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join two tables that both grow with the fleet, on a high-cardinality, evenly distributed key.

    Nightly catalogs are repetitive and compress 50x, so size estimates based on files would make Spark broadcast
    millions of rows. A sort-merge join spills instead, and reuses the sort order from deduplication.
    """
    return left.join(right.hint("merge"), list(on), how)


def join_skewed(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join rows that may be skewed on the join key, such as by a very large database, to a table with few rows per key.

    Adaptive query execution splits a skewed key across tasks, but only when both sides come directly from the
    join's own shuffle. A lookup that was just aggregated on the join key does not, so it is rebalanced first.
    The key is also not split if the next step can reuse the join's partitioning: before grouping by a superset of
    the join key, repartition by that grouping key.
    """
    return join_large(rows, lookup.hint("rebalance"), on, how)


def anti_join_null_safe(
    rows: DataFrame, existing: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return rows whose key is not in the large table ``existing``. Keys are compared as structs, so nulls match."""
    existing_keys = existing.select(F.struct(*key).alias("_held_key")).hint("merge")
    return rows.join(existing_keys, F.struct(*key) == F.col("_held_key"), "anti")


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    lookup_count: int,
    on: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join to a narrow lookup of at most ``lookup_count`` rows. Broadcast it if it fits; otherwise use a skew join."""
    if fits_broadcast(lookup_count):
        return rows.join(F.broadcast(lookup), list(on), how)
    return join_skewed(rows, lookup, on, how)
