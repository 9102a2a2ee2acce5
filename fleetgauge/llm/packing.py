"""Sequence packing with the minimum bin slack heuristic (Gupta and Ho, 1999; Fleszar and Hindi, 2002).

Chunks of equal length are interchangeable, so bins are planned from a length histogram, which has at most ``capacity``
entries regardless of corpus size. Any chunk can therefore share a bin with any other. Spark computes the histogram,
numbers the chunks of each length, and joins each chunk to its slot in the plan.
"""

from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.llm.frames import (
    create_broadcast_table,
    deterministic_uniform,
    unpack_row_struct,
    with_exclusive_prefix_sum,
)
from fleetgauge.operators.joins import join_large
from fleetgauge.sources.scratch import materialize

_SLOTS_SCHEMA = "slot_length long, first long, end long, per_bin long, first_sequence long, first_offset long"

# Safety factor: duplicates are evenly spaced only on average, so a bin spans at most their spacing divided by this.
_CLEARANCE = 3


def pack_sequences(chunks: DataFrame, capacity: int) -> DataFrame:
    """Pack rows by ``length``, adding a zero-based ``sequence_id`` and a contiguous, zero-based ``offset`` within it.

    No sequence exceeds ``capacity``. Existing columns with those two names are replaced and all others pass through.
    Duplicate rows are all packed. Chunks of equal length are assigned to slots in row-hash order, so the result does
    not depend on partitioning. A row whose length is null, below 1 or above the capacity cannot be packed and gets
    nulls. Empty input produces empty output.
    """
    chunks = materialize(chunks)
    rows_df = chunks.select(_packable_length(capacity), F.struct("*").alias("row"))
    counts = dict(
        map(tuple, rows_df.groupBy("length").count().where("length > 0").collect())
    )
    assigned_df = _assign_to_slots(
        rows_df.withColumn("lot", F.xxhash64(F.to_json("row"))),
        plan_bins(counts, capacity),
    )
    return unpack_row_struct(
        assigned_df,
        chunks.columns,
        sequence_id=F.col("sequence_id"),
        offset=F.col("offset"),
    )


def pack_separating_duplicates(
    chunks: DataFrame, capacity: int, key_columns: Sequence[str]
) -> DataFrame:
    """Pack like ``pack_sequences``, but make rows with the same key unlikely to share a sequence.

    Intended for mixes with a few duplicates per key, since a model that sees a text twice in one sequence learns to
    copy it. Duplicates are spaced evenly among all chunks of the same length, and the number of chunks of that length
    per bin is capped so that no bin spans two duplicates. This leaves the last few bins underfilled, regardless of
    corpus size.
    """
    row_id = F.monotonically_increasing_id().alias("serial")
    rows_df = materialize(
        chunks.select(_packable_length(capacity), row_id, F.struct("*").alias("row"))
    )
    keys_df = rows_df.select(
        "length",
        "serial",
        deterministic_uniform(*(F.col("row")[name] for name in key_columns)).alias(
            "start"
        ),
    )
    key_window = Window.partitionBy("start", "length")
    num_copies = F.count("*").over(key_window)
    copy_number = F.row_number().over(key_window.orderBy("serial"))
    sort_key = (
        ((F.col("start") + copy_number / num_copies) % 1 - 0.5) * 2.0**64
    ).cast("long")
    spaced_df = materialize(
        keys_df.select(
            "length", "serial", num_copies.alias("copies"), sort_key.alias("lot")
        )
    )

    length_stats = (
        spaced_df.where("length > 0")
        .groupBy("length")
        .agg(F.count("*"), F.max("copies"))
        .collect()
    )
    limits = {
        length: max(count // (_CLEARANCE * max_copies), 1)
        for length, count, max_copies in length_stats
        if max_copies > 1
    }
    assigned_df = _assign_to_slots(
        spaced_df,
        plan_bins(
            {length: count for length, count, _ in length_stats}, capacity, limits
        ),
    )
    joined_df = join_large(rows_df.drop("length"), assigned_df, ["serial"])
    return unpack_row_struct(
        joined_df,
        chunks.columns,
        sequence_id=F.col("sequence_id"),
        offset=F.col("offset"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed token chunks into one row per ``sequence_id``, with ``ids``, ``doc_ids`` and ``offsets``.

    Unassigned chunks are dropped. Duplicate chunks and null ids are included, and other columns are ignored. Empty
    input produces empty output.
    """
    sorted_chunks = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "ids"))
    ).alias("pieces")
    return (
        packed_df.where("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(sorted_chunks)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_bins(
    counts: Mapping[int, int], capacity: int, limits: Mapping[int, int] | None = None
) -> Iterator[tuple[Counter, int]]:
    """Yield packing patterns (chunk counts by length) and the number of bins for each, until all chunks are packed.

    Each bin takes the longest remaining chunk, which is the hardest to place, plus the combination that minimises
    slack. That pattern stays optimal while its chunks are available, so it is repeated as often as they allow.
    ``limits`` optionally caps the number of chunks of a given length per bin.
    """
    remaining = dict(counts)
    max_per_bin = {**counts, **(limits or {})}
    lengths = sorted(remaining)
    while lengths:
        longest = lengths[-1]
        feasible_lengths = reversed(
            lengths[: bisect_right(lengths, capacity - longest)]
        )
        candidates = (
            (length, min(remaining[length], max_per_bin[length]) - (length == longest))
            for length in feasible_lengths
        )
        pattern = Counter([longest, *_solve_subset_sum(candidates, capacity - longest)])
        num_bins = min(
            remaining[length] // per_bin for length, per_bin in pattern.items()
        )
        for length, per_bin in pattern.items():
            remaining[length] -= num_bins * per_bin
            if not remaining[length]:
                del lengths[bisect_right(lengths, length) - 1]
        yield pattern, num_bins


def _solve_subset_sum(
    candidates: Iterable[tuple[int, int]], capacity: int
) -> Iterator[int]:
    """Given (length, count) candidates, yield the lengths with the largest sum that does not exceed ``capacity``.

    Earlier candidates are preferred. Bit ``s`` of ``reachable`` is set if a subset of the chunks so far sums to ``s``.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    history = []
    for length, count in candidates:
        for _ in range(min(count, capacity // length)):
            history.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    total = reachable.bit_length() - 1
    for length, prev_reachable in reversed(history):
        if not prev_reachable >> total & 1:
            total -= length
            yield length


def _packable_length(capacity: int) -> Column:
    return (
        F.when(F.col("length").between(1, capacity), F.col("length"))
        .otherwise(0)
        .cast("long")
        .alias("length")
    )


def _assign_to_slots(
    df: DataFrame, patterns: Iterable[tuple[Counter, int]]
) -> DataFrame:
    """Assign the rows of each ``length``, ordered by the ``lot`` sort key, to that length's slots in the patterns."""
    slots_df = create_broadcast_table(
        df.sparkSession, list(_iter_slots(patterns)), _SLOTS_SCHEMA
    )
    join_condition = F.expr("length = slot_length AND first <= before AND before < end")
    return (
        with_exclusive_prefix_sum(df, "length", F.lit(1))
        .join(slots_df, join_condition, "left")
        .withColumn(
            "sequence_id", F.expr("first_sequence + (before - first) div per_bin")
        )
        .withColumn(
            "offset", F.expr("first_offset + (before - first) % per_bin * length")
        )
    )


def _iter_slots(patterns: Iterable[tuple[Counter, int]]) -> Iterator[tuple[int, ...]]:
    """Yield one row per pattern and length: the chunk index range, chunks per bin, and starting sequence and offset."""
    assigned_counts, sequence_id = Counter(), 0
    for pattern, num_bins in patterns:
        offset = 0
        for length, per_bin in pattern.items():
            yield length, assigned_counts[length], assigned_counts[
                length
            ] + num_bins * per_bin, per_bin, sequence_id, offset
            assigned_counts[length] += num_bins * per_bin
            offset += per_bin * length
        sequence_id += num_bins
