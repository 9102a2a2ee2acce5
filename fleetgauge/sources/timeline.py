"""Convert between per-capture rows and the condensed bitmap form used by ``operators.presence``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.keys import CAPTURE_KEY
from fleetgauge.operators.joins import fits_broadcast, join_lookup, join_skewed
from fleetgauge.operators.presence import BLOCK_SIZE, condense
from fleetgauge.sources.counts import TableStats

# Below this many captures per server, as in a nightly load, there are too few duplicates to justify extra passes.
MIN_REPEATS = 3

_BLOCK_KEY = ["server_id", "block"]


class Timeline:
    """Each server's captures, numbered in chronological order.

    Presence bitmaps are valid only for the timeline that created them. Convert them back to timestamps before
    persisting rows or combining them with rows from another timeline.
    """

    def __init__(
        self, captures: DataFrame, stats: TableStats, is_bucketed: bool = False
    ):
        """``captures`` may contain duplicates. The other arguments affect only the query plan, not the results."""
        self.repeats = stats.rows >= MIN_REPEATS * stats.servers
        self.count = stats.rows
        self._is_bucketed = is_bucketed
        rank = F.expr("dense_rank() OVER (PARTITION BY server_id ORDER BY captured_at)")
        self._ranked = captures.withColumn("n", rank - 1)
        self._captures = self._ranked.selectExpr(
            "* EXCEPT (n)",
            f"n div {BLOCK_SIZE} AS block",
            f"shiftleft(1L, n % {BLOCK_SIZE}) AS seen",
        ).distinct()
        self._bits = self._captures.select(*CAPTURE_KEY, "block", "seen")

    def numbered(self) -> DataFrame:
        """Return the distinct captures with a zero-based sequence number ``n`` per server."""
        return self._ranked.distinct()

    def condense(self, rows: DataFrame, next_key: Sequence[str] = ()) -> DataFrame:
        """Filter rows to this timeline's captures and deduplicate across captures. Select the needed columns first.

        When there are few duplicates, rows are partitioned directly by ``next_key``, so a subsequent join on that key
        needs no extra shuffle.
        """
        encoded_rows = self._with_bits(rows)
        if next_key and not self.repeats:
            encoded_rows = self.keyed(encoded_rows, next_key)
        return condense(encoded_rows, without=["captured_at"])

    def condense_spans(self, rows: DataFrame) -> DataFrame:
        """Condense rows that are valid for their server's captures ``first_n`` through ``last_n``, inclusive."""
        block_start = f"block * {BLOCK_SIZE}"
        low_bit = f"greatest(first_n - {block_start}, 0)"
        high_bit = f"least(last_n - {block_start}, {BLOCK_SIZE - 1})"
        blocks = rows.selectExpr(
            "*",
            f"explode(sequence(first_n div {BLOCK_SIZE}, last_n div {BLOCK_SIZE})) AS block",
        )
        return blocks.selectExpr(
            "* EXCEPT (first_n, last_n)",
            f"shiftleft(2L, int({high_bit})) - shiftleft(1L, int({low_bit})) AS seen",
        )

    def mark(self, rows: DataFrame, next_key: Sequence[str]) -> DataFrame:
        """Encode rows like ``condense`` but without deduplicating, for readings that differ in every capture."""
        return self.keyed(self._with_bits(rows).drop("captured_at"), next_key)

    def keyed(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Repartition catalog rows for joins on a key within their table. Bucketed input is already partitioned."""
        return rows if self._is_bucketed else rows.repartition(*key, "block")

    def dated(self, rows: DataFrame, by_uptime: bool = False) -> DataFrame:
        """Add each condensed row's capture timestamps (``seen_at``) and their bounds (``first_seen``, ``last_seen``).

        With ``by_uptime``, a row is split at server restarts and each part gets its ``server_start_time``.
        """
        periods = self._captures.groupBy(
            [*_BLOCK_KEY, "server_start_time"] if by_uptime else _BLOCK_KEY
        ).agg(
            F.expr("bit_or(seen) AS period"),
            F.expr("collect_list(struct(seen AS bit, captured_at)) AS captures"),
        )
        return (
            join_lookup(rows, periods, self.count, _BLOCK_KEY)
            .where("(seen & period) != 0")
            .selectExpr(
                "* EXCEPT (seen, period, captures)",
                "seen & period AS seen",
                "filter(captures, capture -> (capture.bit & seen) != 0).captured_at AS seen_at",
            )
            .selectExpr(
                "*",
                "array_min(seen_at) AS first_seen",
                "array_max(seen_at) AS last_seen",
            )
        )

    def expand(self, rows: DataFrame, by_uptime: bool = False) -> DataFrame:
        """Explode each condensed row into one row per capture, with that capture's ``captured_at``."""
        return self.dated(rows, by_uptime).selectExpr(
            "* EXCEPT (block, seen, seen_at, first_seen, last_seen)",
            "explode(seen_at) AS captured_at",
        )

    def _with_bits(self, rows: DataFrame) -> DataFrame:
        """Add the ``block`` number and ``seen`` bit mask of each row's capture.

        When there are too many captures to broadcast, rows are shuffled by server rather than by capture. This
        co-locates duplicates in one task, where partial aggregation merges them before the next shuffle. The join key
        is a copy of ``server_id``: if that next step could reuse the join's partitioning, adaptive query execution
        would not split the skewed partition of a very large server.
        """
        if fits_broadcast(self.count):
            return rows.join(F.broadcast(self._bits), CAPTURE_KEY)
        capture_times = F.expr("sort_array(collect_list(captured_at)) AS times")
        blocks = (
            self._bits.groupBy(_BLOCK_KEY)
            .agg(capture_times)
            .withColumnRenamed("server_id", "owner")
        )
        return (
            join_skewed(rows.withColumn("owner", F.col("server_id")), blocks, ["owner"])
            .where(
                "captured_at BETWEEN times[0] AND element_at(times, -1) AND array_contains(times, captured_at)"
            )
            .selectExpr(
                "* EXCEPT (owner, times)",
                "shiftleft(1L, int(array_position(times, captured_at)) - 1) AS seen",
            )
        )
