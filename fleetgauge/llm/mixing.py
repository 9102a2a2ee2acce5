"""Weighted mixing of corpus sources into shuffled shards that each approximate the overall source distribution.

1. Each source's documents form a pool of roughly equal-sized blocks. Every pass (epoch) over a pool uses its own
   permutation, and the source's quota is the number of blocks, in that order, needed to reach its target.
2. Quotas are split across shards with a binary tree: each node samples its left child's quotas from its own without
   replacement (multivariate hypergeometric). Quotas therefore sum exactly, and tasks can expand subtrees independently.
3. Each shard thus owns a range of each source's sample indices and maps them to blocks in the permuted pools. No two
   shards sample the same block in the same pass.
4. Documents are shuffled within each shard.
"""

import math
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import GOLDEN_GAMMA, compute_ragged_indices, mix64
from fleetgauge.llm.frames import (
    deduplicate_by_key,
    create_broadcast_table,
    unpack_row_struct,
    with_exclusive_prefix_sum,
)
from fleetgauge.llm.words import WORD_END_PATTERN
from fleetgauge.operators.joins import join_large
from fleetgauge.sources.scratch import materialize

# The source count is capped because sources are listed in a weight mapping and their quotas are sent to every task.
MAX_SOURCES = 100_000
# Block limit for hypergeometric sampling. A larger mix needs a block size above the default.
MAX_BLOCKS = 500_000_000
DEFAULT_BLOCK_SIZE = 4096

Source = str | None


def compute_source_sizes(documents: DataFrame) -> dict[Source, int]:
    """Return the total ``size`` per ``source``, in code point order, nulls last. Null and negative sizes count as 0."""
    totals_df = documents.groupBy("source").agg(F.sum(F.greatest("size", F.lit(0))))
    rows = (
        totals_df.orderBy(F.asc_nulls_last("source")).limit(MAX_SOURCES + 1).collect()
    )
    if len(rows) > MAX_SOURCES:
        raise ValueError(
            f"there are more than {MAX_SOURCES} sources; group them before giving them weights"
        )
    return dict(map(tuple, rows))


def allocate_by_weight(
    sizes: Mapping[Source, int],
    weights: Mapping[Source, float],
    budget: float,
    max_passes: float,
) -> dict[Source, float]:
    """Allocate a budget across sources by weight, capping each source at ``max_passes`` times its size.

    Any excess over a cap is redistributed to the other sources by weight. Sources without a positive weight get 0.
    """
    targets = dict.fromkeys(sizes, 0.0)
    weighted_sources = [source for source in sizes if weights.get(source, 0) > 0]
    remaining_weight = sum(weights[source] for source in weighted_sources)
    for source in sorted(
        weighted_sources, key=lambda source: sizes[source] / weights[source]
    ):
        targets[source] = float(
            min(max_passes * sizes[source], budget * weights[source] / remaining_weight)
        )
        budget = budget - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def plan_mix(
    documents: DataFrame,
    targets: Mapping[Source, float],
    shard_size: int = 1_000_000,
    block_size: int | None = None,
    seed: int = 0,
    exact: bool = False,
) -> DataFrame:
    """Sample documents (``doc_id``, ``source``, ``size``) until each source reaches its target size.

    Returns one row per sample: ``doc_id``, ``size``, ``taken`` (how much of that size is used), ``repeat`` (0 the first
    time a document is sampled), ``shard`` and ``position`` (zero-based within the shard). With whole documents, a
    source can miss its target by up to half its largest document, which is significant for a small source. An ``exact``
    mix meets the rounded target by truncating the source's last sample. Within a source, per-document sample counts
    differ by at most one. The result depends on the seed but not on partitioning, since ties are broken by id. A
    ``block_size`` that yields more than ``MAX_BLOCKS`` blocks raises ``ValueError``. If it is omitted, the larger of
    the default and the minimum valid size is used.

    Null is treated as a regular source. Sources with no target or zero total size are skipped, and null or negative
    sizes count as 0. Rows with a null id are dropped, rows are deduplicated by id keeping the largest size, and other
    columns are ignored. Empty input produces empty output.
    """
    spark = documents.sparkSession
    if exact:
        targets = {source: round(target) for source, target in targets.items()}
    sizes_df = documents.select(
        "doc_id", "source", F.greatest("size", F.lit(0)).cast("long").alias("size")
    )
    sizes_df = deduplicate_by_key(materialize(sizes_df), "doc_id", "size")
    sizes = {
        source: size
        for source, size in compute_source_sizes(sizes_df).items()
        if size and targets.get(source, 0) > 0
    }
    total_target = sum(targets[source] for source in sizes)
    min_block_size = math.ceil(max(total_target, sum(sizes.values())) / MAX_BLOCKS)
    if (
        block_size := block_size or max(DEFAULT_BLOCK_SIZE, min_block_size)
    ) < min_block_size:
        raise ValueError(
            f"this mix needs a block_size of at least {min_block_size}, not {block_size}"
        )
    pools = SourcePools.of(
        list(sizes.values()), [targets[source] for source in sizes], block_size, seed
    )
    pooled_df = materialize(_assign_blocks(sizes_df, list(sizes), pools, block_size))
    quotas, ends = _compute_quotas(pooled_df, pools)
    blocks_df = _sample_blocks(
        spark, pools, quotas, ends, range(max(math.ceil(total_target / shard_size), 1))
    )

    # Only a source's last sampled block has an end offset. In exact mode a document can be truncated, so it only has
    # to start before that offset. Otherwise its midpoint must come before it.
    offset = F.col("before") if exact else F.col("before") + F.col("size") / 2
    taken = (
        F.least("size", (F.col("end") - F.col("before")).cast("long"))
        if exact
        else F.col("size")
    )
    shard_window = Window.partitionBy("shard").orderBy(
        F.xxhash64("repeat", "doc_id", F.lit(seed)), "doc_id", "repeat"
    )
    samples_df = join_large(pooled_df, blocks_df, ["pool", "block"]).where(
        F.col("end").isNull() | (offset < F.col("end"))
    )
    position = (F.row_number().over(shard_window) - 1).alias("position")
    return samples_df.select(
        "doc_id", "size", taken.alias("taken"), "repeat", "shard", position
    )


def mix_documents(
    documents: DataFrame, targets: Mapping[Source, float], seed: int = 0, **options
) -> DataFrame:
    """Build and apply a mix plan. ``options`` are forwarded to ``plan_mix``."""
    documents = deduplicate_by_key(documents, "doc_id", "size")
    return apply_mix_plan(plan_mix(documents, targets, seed=seed, **options), documents)


def apply_mix_plan(plan: DataFrame, documents: DataFrame) -> DataFrame:
    """Join a plan to the full document rows, partitioned by shard and sorted by shuffled position.

    Document ids must be unique. Adds ``taken``, ``repeat``, ``shard`` and ``position``, replacing any columns with
    those names. Files written from the result preserve the order, even if these columns are dropped.
    """
    joined_df = join_large(
        documents.select("doc_id", F.struct("*").alias("row")), plan, ["doc_id"]
    )
    sorted_df = joined_df.repartition("shard").sortWithinPartitions("shard", "position")
    plan_columns = {
        name: F.col(name) for name in ("taken", "repeat", "shard", "position")
    }
    return unpack_row_struct(sorted_df, documents.columns, **plan_columns)


def truncate_partial_draws(mixed_df: DataFrame) -> DataFrame:
    """Truncate each partially sampled ``text`` to its first ``taken`` words. Assumes ``size`` is a word count.

    Fully sampled texts, including null and empty ones, and all other columns are unchanged.
    """
    prefix = F.array_join(
        F.slice(F.split("text", WORD_END_PATTERN), 1, F.col("taken").cast("int")), ""
    )
    return mixed_df.withColumn(
        "text", F.when(F.col("taken") < F.col("size"), prefix).otherwise(F.col("text"))
    )


def split_quotas(
    quotas: np.ndarray,
    shards: range,
    requested_shards: range,
    seed: int,
    offsets: np.ndarray | int = 0,
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Split quotas recursively, yielding each requested shard's index and its per-source block offsets and counts."""
    if shards.stop <= requested_shards.start or requested_shards.stop <= shards.start:
        return
    if len(shards) == 1:
        yield shards.start, np.broadcast_to(offsets, quotas.shape), quotas
        return
    mid = len(shards) // 2
    rng = np.random.default_rng([seed, shards.start, shards.stop])
    left_quotas = rng.multivariate_hypergeometric(
        quotas, int(quotas.sum()) * mid // len(shards)
    )
    yield from split_quotas(left_quotas, shards[:mid], requested_shards, seed, offsets)
    yield from split_quotas(
        quotas - left_quotas,
        shards[mid:],
        requested_shards,
        seed,
        offsets + left_quotas,
    )


@dataclass(frozen=True)
class SourcePools:
    """Per-source counts of ``blocks`` and full ``passes``, and the target remainder (``rest``) for a partial pass."""

    blocks: np.ndarray
    passes: np.ndarray
    rest: np.ndarray
    seed: int

    @classmethod
    def of(
        cls, sizes: list[int], targets: list[float], block_size: int, seed: int
    ) -> Self:
        """Build the pools from per-source sizes and targets."""
        passes, remainders = np.divmod(np.array(targets, float), sizes)
        return cls(
            -(-np.array(sizes, np.int64) // block_size),
            passes.astype(np.int64),
            remainders,
            seed,
        )

    def permutation(
        self, pool: np.ndarray, repeat: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the stride and shift of the affine permutation for each given pool and pass.

        Sample ``n`` maps to block ``n * stride + shift`` modulo the block count. The stride is coprime with the block
        count, so a pass visits every block exactly once.
        """
        num_blocks, hashes = self.blocks[pool], mix64(
            np.full(len(pool), self.seed).astype(np.uint64) + GOLDEN_GAMMA
        )
        hashes = mix64(
            mix64(hashes + pool.astype(np.uint64)) + repeat.astype(np.uint64)
        )
        stride, shift = (
            (bits >> 1).astype(np.int64) % num_blocks
            for bits in (hashes, mix64(hashes))
        )
        while (shares_factor := np.gcd(stride, num_blocks) > 1).any():
            stride += shares_factor
        return stride, shift


def _assign_blocks(
    sizes_df: DataFrame, sources: list[Source], pools: SourcePools, block_size: int
) -> DataFrame:
    """Assign each document a ``pool``, an offset within it (``before``) and the ``block`` containing its midpoint."""
    pool_rows = zip(sources, range(len(sources)), pools.blocks.tolist())
    lookup_df = create_broadcast_table(
        sizes_df.sparkSession, list(pool_rows), "name string, pool long, blocks long"
    )
    joined_df = sizes_df.join(
        lookup_df, F.col("source").eqNullSafe(F.col("name"))
    ).drop("source", "name")
    sort_key = F.xxhash64("doc_id", F.lit(pools.seed))
    offsets_df = with_exclusive_prefix_sum(
        joined_df.withColumn("lot", sort_key), "pool", F.col("size"), "doc_id"
    )
    block_expr = f"least((before + size div 2) div {block_size}, blocks - 1) AS block"
    return offsets_df.selectExpr("doc_id", "size", "pool", "before", block_expr)


def _compute_quotas(
    pooled_df: DataFrame, pools: SourcePools
) -> tuple[np.ndarray, np.ndarray]:
    """Return each pool's block quota and the pool offset at which its last block is cut off (NaN if it is not).

    Blocks hold whole documents and so vary in size. Their actual sizes are accumulated in the order of the last pass.
    """
    strides, shifts = pools.permutation(np.arange(len(pools.blocks)), pools.passes)
    columns = (
        column.tolist() for column in (pools.blocks, strides, shifts, pools.rest)
    )
    last_pass_df = create_broadcast_table(
        pooled_df.sparkSession,
        [
            (pool, size, pow(stride, -1, size), *others)
            for pool, (size, stride, *others) in enumerate(zip(*columns))
        ],
        "pool long, blocks long, inverse long, shift long, rest double",
    )
    blocks_df = pooled_df.groupBy("pool", "block").agg(
        F.sum("size").alias("size"), F.min("before").alias("start")
    )
    indexed_df = blocks_df.join(last_pass_df, "pool").withColumn(
        "draw", F.expr("pmod((block - shift) * inverse, blocks)")
    )
    keyed_df = indexed_df.withColumn(
        "lot", ((F.col("draw") / F.col("blocks") - 0.5) * 2.0**64).cast("long")
    )
    cutoff_df = with_exclusive_prefix_sum(keyed_df, "pool", F.col("size")).where(
        "before < rest AND rest <= before + size"
    )
    quotas = pools.passes * pools.blocks
    ends = np.full(len(pools.blocks), np.nan)
    for pool, sample_index, end in cutoff_df.selectExpr(
        "pool", "draw", "start + rest - before"
    ).collect():
        quotas[pool] += sample_index + 1
        ends[pool] = end
    return quotas, ends


def _sample_blocks(
    spark: SparkSession,
    pools: SourcePools,
    quotas: np.ndarray,
    ends: np.ndarray,
    shards: range,
) -> DataFrame:
    """Return one row per sampled ``block``, with its ``shard``, ``pool``, pass (``repeat``) and any ``end`` offset."""

    def sample_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            requested_shards = range(
                batch["id"][0].as_py(), batch["id"][-1].as_py() + 1
            )
            for shard, offsets, counts in split_quotas(
                quotas, shards, requested_shards, pools.seed
            ):
                pool, local_index = compute_ragged_indices(counts)
                sample_index = offsets[pool] + local_index
                repeat, index_in_pass = np.divmod(sample_index, pools.blocks[pool])
                stride, shift = pools.permutation(pool, repeat)
                block = (index_in_pass * stride + shift) % pools.blocks[pool]
                end = pa.array(
                    np.where(sample_index == quotas[pool] - 1, ends[pool], np.nan),
                    from_pandas=True,
                )
                columns = [
                    np.full(len(pool), shard),
                    pool,
                    repeat.astype(np.int32),
                    block,
                    end,
                ]
                yield pa.record_batch(
                    columns, ["shard", "pool", "repeat", "block", "end"]
                )

    return spark.range(len(shards)).mapInArrow(
        sample_partition, "shard long, pool long, repeat int, block long, end double"
    )
