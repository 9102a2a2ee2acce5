"""Key membership filters that separate possible matches from definite non-matches without a shuffle.

Every broadcast passes through the Spark driver, once for each job that uses it, so only small key sets are broadcast
directly. For larger ones the executors build a blocked Bloom filter (Putze, Sanders and Singler, WEA 2007). It takes
about two bytes per key regardless of key width, and its word count never exceeds the broadcast row limit.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.joins import (
    broadcast_rows_per_part,
    fits_broadcast,
    join_lookup,
)
from fleetgauge.sources.scratch import materialize

# Up to this many keys, broadcasting them is cheaper than building a Bloom filter.
MAX_EXACT_KEYS = 20_000

# The false positive rate is about 1 in 60 at the default bits per key, and about 1 in 2 at the minimum.
BITS_PER_KEY = 12
MIN_BITS_PER_KEY = 2

# A filter has one row per page. Separate bit ranges of a key's hash select the page, the word and three bits in it.
_PAGE_WORDS = 16
_PAGE_BITS = 64 * _PAGE_WORDS
_WORD_INDEX_SQL = f"int(shiftrightunsigned(_hash, 18) % {_PAGE_WORDS})"
_BIT_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftrightunsigned(_hash, {start}) & 63))"
    for start in (0, 6, 12)
)


@dataclass(frozen=True, eq=False)
class ExactKeyFilter:
    """An exact filter over at most ``count`` keys. Uses a shuffle join if there are too many to broadcast."""

    keys: DataFrame
    count: int

    @property
    def columns(self) -> list[str]:
        """The key column names."""
        return self.keys.columns

    def among(self, df: DataFrame) -> DataFrame:
        """Return the rows that match one of the keys."""
        return join_lookup(df, self.keys, self.count, self.columns, "semi")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``among`` excludes."""
        return join_lookup(df, self.keys, self.count, self.columns, "anti")


@dataclass(frozen=True, eq=False)
class BloomKeyFilter:
    """A Bloom filter over keys with the given column ``types``. Rows with equal keys always get the same result."""

    pages: DataFrame
    page_count: int
    types: dict[str, str]

    @classmethod
    def of(cls, keys: DataFrame, count: int) -> Self | None:
        """Build a filter from at most ``count`` keys, duplicates allowed. Return None if even the largest saturates."""
        page_count = min(
            count * BITS_PER_KEY // _PAGE_BITS + 1, broadcast_rows_per_part(_PAGE_WORDS)
        )
        if page_count * _PAGE_BITS <= count * MIN_BITS_PER_KEY:
            return None
        bit_positions = keys.select(F.xxhash64(*keys.columns).alias("_hash")).select(
            _page_index(page_count).alias("_page"),
            F.expr(f"{_WORD_INDEX_SQL} AS word"),
            F.expr(f"{_BIT_MASK_SQL} AS bits"),
        )
        words_sql = ", ".join(
            f"bit_or(if(word = {word}, bits, 0L))" for word in range(_PAGE_WORDS)
        )
        pages = bit_positions.groupBy("_page").agg(
            F.expr(f"array({words_sql}) AS _words")
        )
        return cls(materialize(pages), page_count, dict(keys.dtypes))

    @property
    def columns(self) -> list[str]:
        """The key column names."""
        return list(self.types)

    def among(self, df: DataFrame) -> DataFrame:
        """Return all rows that match one of the keys, plus any false positives."""
        return self._join(df, "inner")

    def others(self, df: DataFrame) -> DataFrame:
        """Return the rows that ``among`` excludes."""
        return self._join(df, "anti")

    def _join(self, df: DataFrame, how: str) -> DataFrame:
        # Cast to the filter's key types, since equal numbers of different types hash differently.
        key = (F.col(name).try_cast(dtype) for name, dtype in self.types.items())
        might_contain = (_page_index(self.page_count) == F.col("_page")) & F.expr(
            f"(({_BIT_MASK_SQL}) & ~_words[{_WORD_INDEX_SQL}]) = 0"
        )
        hashed = df.withColumn("_hash", F.xxhash64(*key))
        return hashed.join(F.broadcast(self.pages), might_contain, how).select(
            df.columns
        )


KeyFilter = ExactKeyFilter | BloomKeyFilter


def build_key_filter(keys: DataFrame, count: int) -> KeyFilter | None:
    """Build a shuffle-free filter for at most ``count`` keys, or return None if there are too many."""
    return (
        ExactKeyFilter(keys, count)
        if count <= MAX_EXACT_KEYS and fits_broadcast(count)
        else BloomKeyFilter.of(keys, count)
    )


def build_batch_filter(batch: DataFrame, key: Sequence[str]) -> KeyFilter | None:
    """Build a filter on a batch's keys. If there are too many, fall back to its server IDs, and then to None."""
    if key_filter := build_key_filter(batch.select(*key), batch.count()):
        return key_filter
    if "server_id" not in batch.columns:
        return None
    servers = batch.select("server_id").distinct()
    return build_key_filter(servers, servers.count())


def split(df: DataFrame, key_filter: KeyFilter | None) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that pass the filter and those that do not. Without a filter, all rows pass."""
    if key_filter is None:
        return df, df.limit(0)
    return key_filter.among(df).select(df.columns), key_filter.others(df).select(
        df.columns
    )


def split_by_batch_keys(
    df: DataFrame, batch: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into possible matches and definite non-matches for a batch's keys. Keys must not be null."""
    return split(df, build_batch_filter(batch, key))


def _page_index(page_count: int) -> Column:
    return F.expr(f"shiftrightunsigned(_hash, 24) % {page_count}")
