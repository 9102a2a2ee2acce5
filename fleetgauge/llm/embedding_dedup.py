"""Exact near-duplicate detection for embeddings, using tiled comparison along their principal axes.

Unit vectors are rotated so that the highest-energy dimensions come first. Each tile accumulates partial dot products
over the leading dimensions; the remaining dimensions contribute at most the product of the two suffix norms. Vectors
that can no longer reach the threshold in any pair are pruned, and the tile exits early when none remain.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.frames import CountedFrame, deduplicate_by_key
from fleetgauge.llm.linking import assign_block, compare_in_tiles, with_component_labels
from fleetgauge.llm.vectors import (
    is_finite_nonzero,
    rescale_rows,
    normalise_rows,
    to_vector_matrix,
)
from fleetgauge.operators.joins import join_lookup

# Dot products are accumulated in this many steps, checking the upper bound after each.
STEPS = 4
# Exceeds the rounding error that rotation adds to a cosine. Pairs this close to the threshold are rechecked unrotated.
ROUNDING_TOLERANCE = 1e-9


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.93,
    block_rows: int = 8192,
    tile_rows: int = 512,
) -> DataFrame:
    """Link rows (``vec_id``, ``embedding``, ``label``) with equal labels and float64 cosine similarity >= threshold.

    Returns ``vec_id``, ``n_links`` (number of other vectors linked directly), ``component_id`` (smallest id in the
    connected component) and ``kept`` (whether the vector has that id). No link is missed. Identical vectors are
    compared once, and each label, however large, is split into blocks of about ``block_rows`` vectors. Each task
    compares two blocks in ``tile_rows`` by ``tile_rows`` tiles. The cost is still quadratic in the number of distinct
    vectors per label, so labels should be clusters whose number grows with the corpus.

    A vector has no links if its label is null, or if it is null, empty or zero or has a null or non-finite element.
    Vectors of different lengths never link. Rows with a null id are dropped, duplicate ids are deduplicated by keeping
    the greatest vector, and other columns are ignored. Empty input produces empty output.
    """
    deduped_df = deduplicate_by_key(
        embeddings.selectExpr("bigint(vec_id) AS id", "embedding AS item", "label"),
        "id",
        "item",
    )
    is_valid = is_finite_nonzero("item") & F.col("label").isNotNull()
    valid_df = deduped_df.where(is_valid)
    distinct_df = valid_df.groupBy("label", "item").agg(
        F.min("id").alias("node"), F.count("*").alias("copies")
    )
    nodes = CountedFrame.of(distinct_df.withColumn("length", F.size("item")))

    group_keys = ["label", "length"]
    axes = compute_principal_axes(nodes.rows)
    block_counts = CountedFrame.of(
        nodes.rows.groupBy(group_keys).agg(
            F.ceil(F.count("*") / block_rows).alias("partners")
        ),
        nodes.count,
    )
    blocked_df = join_lookup(
        nodes.rows, block_counts.rows, block_counts.count, group_keys
    ).withColumn("block", assign_block("partners"))
    matches = compare_in_tiles(
        blocked_df,
        group_keys,
        partial(close_pairs, axes=axes, threshold=threshold),
        tile_rows,
    )

    # Join duplicates to their node on a 128-bit digest to avoid shuffling the vectors.
    digest = F.array(
        *(F.xxhash64(F.lit(seed), "label", "item") for seed in range(2))
    ).alias("digest")
    duplicates = CountedFrame.of(
        nodes.rows.where("copies > 1").select(digest, "node", "copies"), nodes.count
    )
    members_df = duplicates.joined_to(
        valid_df.select("id", digest), "digest", "left"
    ).selectExpr("id", "coalesce(node, id) AS node", "coalesce(copies, 1) AS copies")
    singletons_df = deduped_df.where(~is_valid).selectExpr(
        "id", "id AS node", "1 AS copies"
    )
    return with_component_labels(
        members_df.union(singletons_df), matches, nodes.count
    ).selectExpr(
        "id AS vec_id", "n_links", "component AS component_id", "id = component AS kept"
    )


def compute_principal_axes(nodes: DataFrame) -> np.ndarray:
    """Compute the principal axes, strongest first, of the normalised ``item`` vectors of the most common ``length``.

    The second moments are not centred, because only a pure rotation preserves cosine similarity.
    """
    most_common = (
        nodes.groupBy("length").count().orderBy(F.desc("count"), "length").first()
    )
    if most_common is None:
        return np.empty((0, 0))
    dim = most_common["length"]

    def sum_second_moments(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = np.zeros((dim, dim))
        for batch in batches:
            unit_vectors = normalise_rows(to_vector_matrix(batch["item"]))
            moments += unit_vectors.T @ unit_vectors
        yield pa.record_batch(
            {"cell": np.arange(moments.size), "moment": moments.ravel()}
        )

    partial_sums = (
        nodes.where(F.col("length") == dim)
        .select("item")
        .mapInArrow(sum_second_moments, "cell long, moment double")
    )
    totals = (
        partial_sums.groupBy("cell")
        .agg(F.sum("moment").alias("moment"))
        .toArrow()
        .sort_by("cell")
    )
    return (
        np.linalg.eigh(totals["moment"].to_numpy().reshape(dim, dim))
        .eigenvectors[:, ::-1]
        .copy()
    )


def close_pairs(
    left: pa.Array, right: pa.Array, axes: np.ndarray, threshold: float
) -> np.ndarray:
    """Return a mask of pairs with cosine similarity >= threshold. Skip rotation if ``axes`` has another dimension."""
    left = to_vector_matrix(left)
    right = to_vector_matrix(right)
    left_unit = normalise_rows(left)
    right_unit = normalise_rows(right)
    if left.shape[1] == len(axes):
        left_unit = left_unit @ axes
        right_unit = right_unit @ axes
    rows = np.arange(len(left))
    columns = np.arange(len(right))
    matches = np.zeros((len(left), len(right)), bool)
    dot_products = 0.0
    step = -(-left.shape[1] // STEPS)
    for end in range(step, left.shape[1] + step, step):
        dot_products += (
            left_unit[rows, end - step : end] @ right_unit[columns, end - step : end].T
        )
        suffix_bound = np.outer(
            np.linalg.norm(left_unit[rows, end:], axis=1),
            np.linalg.norm(right_unit[columns, end:], axis=1),
        )
        is_candidate = dot_products + suffix_bound >= threshold - ROUNDING_TOLERANCE
        active_rows = is_candidate.any(axis=1)
        active_columns = is_candidate.any(axis=0)
        if not active_rows.any():
            return matches
        rows = rows[active_rows]
        columns = columns[active_columns]
        dot_products = dot_products[active_rows][:, active_columns]
    is_match = dot_products >= threshold
    is_borderline = np.abs(dot_products - threshold) <= ROUNDING_TOLERANCE
    if is_borderline.any():
        is_match[is_borderline] = (
            _cosine_similarities(left[rows], right[columns])[is_borderline] >= threshold
        )
    matches[np.ix_(rows, columns)] = is_match
    return matches


def _cosine_similarities(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    left = rescale_rows(left)
    right = rescale_rows(right)
    squared_norm_products = np.outer(
        np.einsum("ik,ik->i", left, left), np.einsum("jk,jk->j", right, right)
    )
    return np.einsum("ik,jk->ij", left, right) / np.sqrt(squared_norm_products)
