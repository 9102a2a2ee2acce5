"""Random-projection forest for maximum inner product search over one shard of vectors."""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from io import BytesIO
from itertools import islice
from typing import Self

import numpy as np

from fleetgauge.llm.vectors import normalise_rows

# Number of indexed vectors used as queries to calibrate the search step count against brute-force results.
CALIBRATION_QUERIES = 128
QUERY_BATCH_SIZE = 512


@dataclass
class Forest:
    """Balanced trees in heap order: node ``n`` has the children ``2n`` and ``2n + 1``.

    With ``t`` trees the roots are the nodes in ``[t, 2t)``. Nodes below ``len(cuts)`` split their vectors at a
    hyperplane; the others are ``leaves``, which hold indices into ``ids`` and ``vectors``. Ids are sorted ascending.
    """

    ids: np.ndarray
    vectors: np.ndarray
    roots: np.ndarray
    normals: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray
    steps: int = 0

    @classmethod
    def grow(
        cls,
        ids: np.ndarray,
        vectors: np.ndarray,
        num_trees: int,
        leaf_size: int,
        seed: int,
    ) -> Self:
        """Build trees down to ``leaf_size``, splitting at the median along the line through two random members."""
        rng = np.random.default_rng(seed)
        points = _project_to_sphere(vectors, get_max_norm_vector(vectors))
        depth = max(math.ceil(math.log2(len(ids) / leaf_size)), 0)
        # Pad with a few repeated vectors so that all leaves have the same size.
        padded_size = math.ceil(len(ids) / 2**depth) << depth
        normals = np.zeros((num_trees << depth, points.shape[1]), np.float32)
        cuts = np.zeros(num_trees << depth, np.float32)
        roots = np.arange(num_trees, 2 * num_trees)
        leaves = []
        for root in roots:
            members = np.resize(rng.permutation(len(ids)), (1, padded_size))
            for level in range(depth):
                nodes = slice(root << level, (root + 1) << level)
                normals[nodes], cuts[nodes], members = _split_by_hyperplanes(
                    points, members, rng
                )
            leaves.append(members.astype(np.int32))
        return cls(ids, vectors, roots, normals, cuts, np.concatenate(leaves))

    def calibrate(self, neighbours: int, recall: float) -> None:
        """Set ``steps`` to the minimum that achieves ``recall`` for queries sampled from the shard's own vectors."""
        sample_indices = np.unique(
            np.linspace(0, len(self.ids) - 1, CALIBRATION_QUERIES).astype(int)
        )
        missing = np.zeros((len(sample_indices), len(self.ids)), bool)
        for row, index in enumerate(sample_indices):
            other_indices = np.delete(np.arange(len(self.ids)), index)
            missing[
                row, self._rerank(self.vectors[index], other_indices, neighbours)[0]
            ] = True
        ground_truth = np.nonzero(missing)
        for step, (query_indices, members) in enumerate(
            self.walk(self.vectors[sample_indices]), start=1
        ):
            missing[query_indices[:, None], members] = False
            self.steps = step
            if missing[ground_truth].sum() <= (1 - recall) * len(ground_truth[0]):
                break

    def walk(self, queries: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Traverse best-first. After each step, yield the indices of queries at a leaf and those leaves' members.

        Each query has one priority queue for all trees: a row of ``nodes`` and of their ``costs``, the summed squared
        distances to the hyperplanes crossed so far. A step pops each query's lowest-cost node and pushes its children.
        """
        points = np.pad(normalise_rows(queries), ((0, 0), (0, 1))).astype(np.float32)
        query_indices = np.arange(len(queries))
        num_trees = len(self.roots)
        first_leaf = len(self.cuts)
        nodes = np.tile(self.roots.astype(np.int32), (len(queries), 1))
        costs = np.zeros(nodes.shape, np.float32)
        for free_slot in range(num_trees, 2 * first_leaf):
            if free_slot == nodes.shape[1]:
                padding = ((0, 0), (0, free_slot // 2 + 1))
                nodes = np.pad(nodes, padding)
                costs = np.pad(costs, padding, constant_values=np.inf)
            best_slot = costs.argmin(axis=1)
            node = nodes[query_indices, best_slot]
            cost = costs[query_indices, best_slot]
            at_leaf = node >= first_leaf
            split_node = np.where(at_leaf, 0, node)
            margin = (
                np.einsum("ij,ij->i", points, self.normals[split_node])
                - self.cuts[split_node]
            )
            near_child = 2 * split_node + (margin > 0)
            cost = np.where(at_leaf, np.inf, cost)
            nodes[query_indices, best_slot], costs[query_indices, best_slot] = (
                near_child,
                cost,
            )
            nodes[:, free_slot], costs[:, free_slot] = near_child ^ 1, cost + margin**2
            yield query_indices[at_leaf], self.leaves[node[at_leaf] - first_leaf]

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, neighbours: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the ids and exact scores of each query's top candidates, excluding the query's own id."""
        for start in range(0, len(queries), QUERY_BATCH_SIZE):
            batch = slice(start, start + QUERY_BATCH_SIZE)
            for query_id, query, is_candidate in zip(
                query_ids[batch],
                queries[batch],
                self.candidates(queries[batch], neighbours + 1),
            ):
                indices, scores = self._rerank(
                    query,
                    np.flatnonzero(is_candidate & (self.ids != query_id)),
                    neighbours,
                )
                yield self.ids[indices], scores

    def candidates(self, queries: np.ndarray, min_candidates: int) -> np.ndarray:
        """Return a mask of the members each query visits in ``steps`` steps, or more to reach ``min_candidates``."""
        visited = np.zeros((len(queries), len(self.ids)), bool)
        traversal = self.walk(queries)
        while visited.sum(axis=1).min() < min(min_candidates, len(self.ids)):
            for query_indices, members in islice(traversal, max(int(self.steps), 1)):
                visited[query_indices[:, None], members] = True
        return visited

    def as_router(self) -> Self:
        """Return a copy with the same trees and steps but no vectors, where each leaf holds only its own index."""
        leaf_ids = np.arange(len(self.leaves), dtype=np.int32)
        return replace(
            self, ids=leaf_ids, vectors=self.vectors[:0], leaves=leaf_ids[:, None]
        )

    def leaves_of(self, vectors: np.ndarray, max_norm_vector: np.ndarray) -> np.ndarray:
        """Assign each new vector to a leaf of the first tree, given the indexed vector with the largest norm."""
        points = _project_to_sphere(vectors, max_norm_vector)
        node = np.full(len(vectors), self.roots[0])
        while node[0] < len(self.cuts):
            node = 2 * node + (
                np.einsum("ij,ij->i", points, self.normals[node]) > self.cuts[node]
            )
        return node - len(self.cuts)

    def _rerank(
        self, query: np.ndarray, indices: np.ndarray, neighbours: int
    ) -> tuple[np.ndarray, np.ndarray]:
        # Unlike a matrix product, einsum sums every row in the same order, so equal vectors tie exactly.
        scores = np.einsum("ij,j->i", self.vectors.take(indices, axis=0), query)
        if len(indices) > neighbours:
            in_top_k = scores >= np.partition(scores, -neighbours)[-neighbours]
            indices = indices[in_top_k]
            scores = scores[in_top_k]
        top_k = np.argsort(-scores, kind="stable")[:neighbours]
        return indices[top_k], scores[top_k]

    def to_bytes(self) -> bytes:
        """Serialise the forest as a NumPy ``.npz`` archive."""
        archive = BytesIO()
        np.savez(archive, **vars(self))
        return archive.getvalue()

    @classmethod
    def from_bytes(cls, archive: bytes) -> Self:
        """Deserialise a forest written by ``to_bytes``."""
        return cls(**np.load(BytesIO(archive)))


def get_max_norm_vector(vectors: np.ndarray) -> np.ndarray:
    """Return the vector with the largest L2 norm."""
    return vectors[np.linalg.norm(vectors / np.abs(vectors).max(), axis=1).argmax()]


def _project_to_sphere(vectors: np.ndarray, max_norm_vector: np.ndarray) -> np.ndarray:
    """Add a dimension that equalises all norms, reducing maximum inner product search to nearest-neighbour search.

    Norms are clipped to the norm of ``max_norm_vector``.
    """
    scale = np.abs(max_norm_vector).max()
    with np.errstate(over="ignore"):
        norm_ratios = np.minimum(
            np.linalg.norm(vectors / scale, axis=1)
            / np.linalg.norm(max_norm_vector / scale),
            1,
        )
    return np.column_stack(
        [normalise_rows(vectors) * norm_ratios[:, None], np.sqrt(1 - norm_ratios**2)]
    ).astype(np.float32)


def _split_by_hyperplanes(
    points: np.ndarray, members: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Split each row of ``members`` in half. Return the hyperplane normals, split thresholds and child members."""
    num_nodes, node_size = members.shape
    pairs = points[
        np.take_along_axis(
            members, rng.integers(node_size, size=(num_nodes, 2)), axis=1
        )
    ]
    # Add noise so that the normal is non-zero even when the two sampled points are equal.
    normals = (
        pairs[:, 0]
        - pairs[:, 1]
        + 1e-4 * rng.standard_normal((num_nodes, points.shape[1]), np.float32)
    )
    normals /= np.linalg.norm(normals, axis=1, keepdims=True)
    projections = (points.take(members, axis=0) @ normals[:, :, None])[:, :, 0]
    order = np.argsort(projections, axis=1)
    cuts = np.take_along_axis(
        projections, order[:, node_size // 2 - 1 : node_size // 2 + 1], axis=1
    ).mean(axis=1)
    return (
        normals,
        cuts,
        np.take_along_axis(members, order, axis=1).reshape(2 * num_nodes, -1),
    )
