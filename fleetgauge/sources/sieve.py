"""Pre-filter rows by capture before any shuffle, when the selected captures are too many to broadcast."""

from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.joins import broadcast_rows_per_part
from fleetgauge.sources.counts import TableStats
from fleetgauge.sources.scratch import materialize

WORD_BITS = 64


@dataclass(frozen=True, eq=False)
class CaptureBitmapFilter:
    """A Bloom-style filter with one bitmap per day, in which each selected capture sets the bit that it hashes to.

    Most selected captures fall in the last day or two, but a few late or inactive servers widen the date range.
    Dense days saturate their bitmaps, which is harmless because their rows are needed anyway. The other days stay
    sparse, so nearly all of their rows are filtered out. There are no false negatives, and the exact joins
    downstream remove the false positives.
    """

    words: DataFrame
    words_per_day: int

    @classmethod
    def of(cls, captures: DataFrame, stats: TableStats) -> Self | None:
        """Build a filter, dividing the broadcast row limit among the days. Return None if the limit is too low."""
        words_per_day = broadcast_rows_per_part(max(len(stats.days), 1))
        if not words_per_day:
            return None
        word_index, bit_mask = _get_bit_position(words_per_day)
        return cls(
            materialize(
                captures.groupBy(word_index.alias("_word")).agg(
                    F.bit_or(bit_mask).alias("_bits")
                )
            ),
            words_per_day,
        )

    def apply(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose capture matches the filter, which may include false positives."""
        word_index, bit_mask = _get_bit_position(self.words_per_day)
        is_bit_set = (word_index == F.col("_word")) & (
            bit_mask.bitwiseAND(F.col("_bits")) != 0
        )
        return rows.join(F.broadcast(self.words), is_bit_set, "semi")


def _get_bit_position(words_per_day: int) -> tuple[Column, Column]:
    """Return the bitmap word index and bit mask for a row's capture."""
    bit_offset_sql = (
        f"pmod(xxhash64(server_id, captured_at), {words_per_day * WORD_BITS})"
    )
    word_index = F.expr(
        f"unix_date(date(captured_at)) * {words_per_day}L + {bit_offset_sql} div {WORD_BITS}"
    )
    return word_index, F.expr(f"shiftleft(1L, int({bit_offset_sql} % {WORD_BITS}))")
