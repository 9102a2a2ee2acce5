"""Set similarity search with the Chosen Path algorithm (Christiani, Pagh and Sivertsen, ICDE 2018).

Each set is encoded as a MinHash signature of ``TOKENS`` tokens. A run starts with all sets in one bucket. A bucket
samples ``1 / threshold`` signature positions on average and splits into one child per token value at each position,
so a pair at the threshold shares one child in expectation while less similar pairs tend to be separated. Small buckets
are compared by brute force. Oversized buckets are split again, unless their sets are too similar to be separated.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import (
    to_binary_array,
    binary_array_to_matrix,
    counts_to_offsets,
    mix64,
)
from fleetgauge.llm.frames import (
    CountedFrame,
    group_offsets,
    map_groups,
    deterministic_uniform,
)
from fleetgauge.operators.joins import join_large
from fleetgauge.sources.scratch import materialize

TOKENS = 128
# Size of a row with a signature, in narrow rows, for broadcast size estimates.
SIGNATURE_WIDTH = 8
# Three 16-bit tokens distinguish billions of unrelated sets, so bucket sizes are counted after every third split.
SPLITS_PER_PASS = 3
# Path depth used to choose the initial number of runs. More runs are added if a path goes deeper.
EXPECTED_DEPTH = 12
# An oversized bucket is dense if this many random members all reach this fraction of the threshold against its pivot.
DENSITY_PROBES = 3
DENSE_BUCKET_FRACTION = 0.9
# A set with at most this many candidates in a bucket is cheaper to compare pairwise than as part of a group.
MAX_PAIRWISE_CANDIDATES = 64


def compute_signatures(items: np.ndarray, set_sizes: np.ndarray) -> pa.Array:
    """Compute MinHash signatures for non-empty sets of 64-bit items, concatenated in one flat array."""
    offsets = counts_to_offsets(set_sizes)[:-1]
    items32 = (items >> 32).astype(np.uint32) | 1
    multipliers = mix64(np.arange(1, TOKENS + 1, dtype=np.uint64)).astype(np.uint32) | 1
    min_hashes = np.stack(
        [
            np.minimum.reduceat(items32 * multiplier, offsets)
            for multiplier in multipliers
        ],
        axis=1,
    )
    return to_binary_array((min_hashes >> 1).astype(np.uint16))


@dataclass(frozen=True)
class Candidates:
    """Search result: small buckets (``leaves``) and edges from sets to the pivots of dense buckets.

    Two sets are a candidate pair if they share a leaf and at least ``least_shared`` tokens, or link to the same pivot.
    """

    leaves: DataFrame
    pivot_links: DataFrame
    sets: DataFrame
    least_shared: int

    def links(self) -> DataFrame:
        """Return a sparse edge list (``node``, ``root``) connecting every candidate pair, directly or transitively."""
        return (
            self._brute_force(self.leaves, _build_star_edges)
            .drop("is_pair")
            .union(self.pivot_links)
        )

    def finer_links(self, nodes: CountedFrame) -> DataFrame:
        """Return edges flagged with ``is_pair`` for ``nodes``, which must cover whole connected components.

        Each candidate pair is either an ``is_pair`` edge or connected through the other edges, which only join sets
        with many candidates. A long chain of revisions thus splits into pairs, while a dense cluster stays one group.
        """
        leaves, pivot_links = (
            nodes.joined_to(df, "node", "semi")
            for df in (self.leaves, self.pivot_links)
        )
        return self._brute_force(leaves, _build_pair_and_star_edges).union(
            pivot_links.withColumn("is_pair", F.lit(False))
        )

    def _brute_force(
        self, leaves: DataFrame, build_edges: Callable[[np.ndarray, int], np.ndarray]
    ) -> DataFrame:
        """Compare the sets within each leaf bucket, after deduplicating buckets with identical members."""
        bucket_members = leaves.groupBy("bucket").agg(
            F.sort_array(F.collect_list("node")).alias("nodes")
        )
        distinct_buckets = bucket_members.groupBy("nodes").agg(
            F.min("bucket").alias("bucket")
        )
        signatures_df = join_large(
            distinct_buckets.select("bucket", F.explode("nodes").alias("node")),
            self.sets,
            ["node"],
        )
        least_shared = self.least_shared

        def compare_buckets(table: pa.Table) -> Iterator[pa.RecordBatch]:
            nodes = table["node"].to_numpy()
            tokens = binary_array_to_matrix(table["signature"], np.uint16)
            bucket_bounds = pairwise(group_offsets(table, ["bucket"]))
            edges = [
                build_edges(tokens[start:end], least_shared) + (start, start, 0)
                for start, end in bucket_bounds
            ]
            src, dst, is_pair = np.concatenate(edges).T
            yield pa.record_batch(
                {"node": nodes[src], "root": nodes[dst], "is_pair": is_pair > 0}
            )

        return map_groups(
            signatures_df,
            ["bucket"],
            ["node"],
            compare_buckets,
            "node long, root long, is_pair boolean",
        )


@dataclass(frozen=True)
class ChosenPathSearch:
    """A search that finds a pair with Jaccard similarity ``threshold`` with probability at least ``recall``.

    The bound holds for the deepest path taken; recall is much higher for most pairs, and for all more similar ones.
    """

    threshold: float
    recall: float
    bucket_sets: int

    def __post_init__(self):
        if not (
            0 < self.threshold <= 1 and 0 < self.recall < 1 and self.bucket_sets > 1
        ):
            raise ValueError(
                f"need 0 < threshold <= 1, 0 < recall < 1 and buckets of two sets or more, not {self}"
            )

    def candidates(self, sets: CountedFrame) -> Candidates:
        """Find candidate pairs among sets with ``node`` and ``signature`` columns."""
        leaves = []
        links = []
        num_runs = 0
        depth = EXPECTED_DEPTH
        while (required_runs := self.runs_for(depth)) > num_runs:
            new_leaves, new_links = self._descend(sets, range(num_runs, required_runs))
            leaves = leaves + new_leaves
            links = links + new_links
            num_runs = required_runs
            depth = max(depth, SPLITS_PER_PASS * len(new_leaves))
        pivot_links = reduce(
            DataFrame.union,
            links,
            sets.rows.selectExpr("node", "node AS root").limit(0),
        )
        return Candidates(
            reduce(DataFrame.union, leaves),
            pivot_links,
            sets.rows,
            self._least_shared(),
        )

    def runs_for(self, depth: int) -> int:
        """Return the runs needed to reach the target recall if a pair at the threshold must survive ``depth`` splits."""
        match_fraction, survival_prob = np.arange(TOKENS + 1) / TOKENS, 1.0
        num_children, extra_child_prob = divmod(1 / self.threshold, 1)
        for _ in range(depth):
            child_miss_prob = 1 - match_fraction * survival_prob
            survival_prob = 1 - child_miss_prob**num_children * (
                1 - extra_child_prob + extra_child_prob * child_miss_prob
            )
        survival_prob[: self._least_shared()] = 0
        match_pmf = self._chances_of_sharing()
        return next(
            num_runs
            for num_runs in count(1)
            if match_pmf @ (1 - survival_prob) ** num_runs <= 1 - self.recall
        )

    def _chances_of_sharing(self) -> np.ndarray:
        """Return the binomial probabilities that a pair at the threshold shares 0, 1, ... ``TOKENS`` tokens."""
        p, q = self.threshold, 1 - self.threshold
        return np.array(
            [
                math.comb(TOKENS, n) * p**n * q ** (TOKENS - n)
                for n in range(TOKENS + 1)
            ],
            float,
        )

    def _least_shared(self) -> int:
        """Return the minimum shared tokens for a candidate pair. This cutoff uses 1% of the false-negative budget."""
        return int(
            np.searchsorted(
                np.cumsum(self._chances_of_sharing()), (1 - self.recall) / 100
            )
        )

    def _descend(
        self, sets: CountedFrame, run_ids: range
    ) -> tuple[list[DataFrame], list[DataFrame]]:
        """Split the given runs until no oversized bucket remains. Return each pass's leaf buckets and pivot edges."""
        paths = sets.rows.withColumn(
            "bucket", F.explode(F.sequence(F.lit(run_ids[0]), F.lit(run_ids[-1])))
        )
        leaves = []
        links = []
        path_count = sets.count * len(run_ids)
        is_oversized = F.col("count") > self.bucket_sets
        while True:
            for _ in range(SPLITS_PER_PASS):
                paths = self._split(paths)
            bucket_sizes = CountedFrame.of(
                paths.groupBy("bucket").count().where("count > 1"), path_count
            )
            members_df = materialize(
                bucket_sizes.joined_to(paths.select("bucket", "node"), "bucket")
            )
            leaves.append(members_df.where(~is_oversized))
            oversized_df = members_df.where(is_oversized).drop("count")
            if not (path_count := oversized_df.count()):
                return leaves, links
            flagged_df = self._near_pivots(
                CountedFrame.of(
                    CountedFrame(oversized_df, path_count).joined_to(sets.rows, "node")
                )
            )
            links.append(flagged_df.where("in_reach").select("node", "root"))
            paths = flagged_df.where("NOT in_core").select(
                "bucket", "node", "signature"
            )

    def _split(self, paths: DataFrame) -> DataFrame:
        num_children = F.floor(1 / self.threshold + deterministic_uniform("bucket"))
        token = _token_at(
            F.col("signature"), F.pmod(F.xxhash64("bucket", "child"), F.lit(TOKENS))
        )
        child_paths = paths.withColumn(
            "child", F.explode(F.sequence(F.lit(1), num_children))
        )
        return child_paths.select(
            F.xxhash64("bucket", "child", token).alias("bucket"), "node", "signature"
        )

    def _near_pivots(self, oversized: CountedFrame) -> DataFrame:
        """Flag each dense bucket's core (``in_core``) and all sets that could pair with a core set (``in_reach``).

        All flagged sets join the pivot's group, where they are compared exactly, so the core needs no more splitting.
        """
        min_density = DENSE_BUCKET_FRACTION * self.threshold * TOKENS
        member = F.struct("node", "signature")
        pivot, *probes = (
            F.min_by(member, F.xxhash64("bucket", "node", F.lit(n)))
            for n in range(DENSITY_PROBES + 1)
        )
        density = F.least(
            *(
                _count_shared_tokens(pivot["signature"], probe["signature"])
                for probe in probes
            )
        )
        density_df = oversized.rows.groupBy("bucket").agg(
            pivot.alias("pivot"), density.alias("density")
        )
        pivots = CountedFrame.of(
            density_df.where(F.col("density") >= min_density), oversized.count
        )
        shared_count = F.when(
            F.col("pivot").isNotNull(),
            _count_shared_tokens(F.col("signature"), F.col("pivot.signature")),
        )
        joined_df = pivots.joined_to(oversized.rows, "bucket", "left", SIGNATURE_WIDTH)
        scored_df = materialize(
            joined_df.withColumns(
                {"root": F.col("pivot.node"), "shared": shared_count}
            ).drop("pivot")
        )
        return scored_df.withColumns(
            {
                "in_core": (F.col("shared") >= min_density).eqNullSafe(True),
                "in_reach": F.col("shared")
                >= min_density - (TOKENS - self._least_shared()),
            }
        )


def _token_at(signature: Column, position: Column) -> Column:
    return F.substring(signature, (position * 2 + 1).cast("int"), 2)


def _count_shared_tokens(left: Column, right: Column) -> Column:
    positions = F.sequence(F.lit(0), F.lit(TOKENS - 1))
    return F.size(
        F.filter(
            positions,
            lambda position: _token_at(left, position) == _token_at(right, position),
        )
    )


def _build_star_edges(tokens: np.ndarray, least_shared: int) -> np.ndarray:
    """Return an edge (set, component root, 0) for each set in a bucket that is connected to an earlier one."""
    roots = _find_component_roots(tokens, least_shared)
    non_roots = np.flatnonzero(roots != np.arange(len(roots)))
    return np.column_stack([non_roots, roots[non_roots], np.zeros_like(non_roots)])


def _build_pair_and_star_edges(tokens: np.ndarray, least_shared: int) -> np.ndarray:
    """Return (later set, earlier set, 1) for each candidate pair with a low-degree set, and star edges for the rest."""
    adjacency = np.zeros((len(tokens), len(tokens)), bool)
    for i in range(1, len(tokens)):
        adjacency[i, :i] = (tokens[:i] == tokens[i]).sum(
            axis=1, dtype=np.uint8
        ) >= least_shared
    high_degree = np.flatnonzero(
        adjacency.sum(axis=0) + adjacency.sum(axis=1) > MAX_PAIRWISE_CANDIDATES
    )
    adjacency[np.ix_(high_degree, high_degree)] = False
    star_edges = _build_star_edges(tokens[high_degree], least_shared)
    star_edges[:, :2] = high_degree[star_edges[:, :2]]
    return np.concatenate(
        [
            np.pad(np.argwhere(adjacency), ((0, 0), (0, 1)), constant_values=1),
            star_edges,
        ]
    )


def _find_component_roots(tokens: np.ndarray, least_shared: int) -> np.ndarray:
    """Return the lowest index in each set's connected component. Sets already connected are not compared again."""
    roots = np.arange(len(tokens))
    unvisited = np.arange(len(tokens))
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        stack = [root]
        while stack and len(unvisited):
            is_candidate = (tokens[unvisited] == tokens[stack.pop()]).sum(
                axis=1, dtype=np.uint8
            ) >= least_shared
            if is_candidate.any():
                roots[unvisited[is_candidate]] = root
                stack.extend(unvisited[is_candidate])
                unvisited = unvisited[~is_candidate]
    return roots
