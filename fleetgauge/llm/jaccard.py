"""Self-join of documents on the Jaccard similarity of their word shingles."""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.arrays import (
    to_binary_array,
    distinct,
    to_list_array,
    counts_to_offsets,
    mix64,
    is_run_start,
    union_distinct,
)
from fleetgauge.llm.chosen_paths import Candidates, ChosenPathSearch, compute_signatures
from fleetgauge.llm.frames import (
    CountedFrame,
    prevent_udf_pushdown,
    limit_arrow_batch_size,
    deduplicate_by_key,
    with_text_udf_columns,
)
from fleetgauge.llm.linking import (
    assign_block,
    compare_in_tiles,
    label_components,
    with_component_labels,
)
from fleetgauge.llm.words import Words, iter_chunks, hash_ngrams, iter_hashed_sections
from fleetgauge.operators.joins import join_skewed
from fleetgauge.operators.ranking import top_n_per_group
from fleetgauge.sources.scratch import materialize

# Approximate maximum shingles per side of a tile, and shared shingles per strip of the matrix multiplication.
BLOCK_SHINGLES = 400_000
STRIP_SHINGLES = 2048
# Sets sampled per large component. Its centre consists of the shingles found in a majority of the sample.
CENTRE_SAMPLE_SIZE = 9
# A component is sparse if its outer sets (those far from the centre) fill more than this many blocks.
SPARSE_COMPONENT_BLOCKS = 4


def jaccard_join(
    documents: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    recall: float = 0.99,
    bucket_sets: int = 1024,
) -> DataFrame:
    """Link documents (``doc_id``, ``text``) whose sets of ``width``-word shingles have a Jaccard index >= threshold.

    Returns ``doc_id``, ``class_id`` (the smallest id in the connected component), ``n_links`` (the number of directly
    linked documents) and ``kept`` (whether the document has that smallest id). Chosen Path search generates candidate
    groups, missing a pair with probability below ``1 - recall``. Candidates are verified on their full shingle sets,
    so there are no false positives. A task compares about ``bucket_sets`` sets with as many others at a time,
    regardless of bucket or group size.

    Text is lower-cased and tokenized on ASCII whitespace. A text of fewer than ``width`` words is a single shingle.
    Null texts and texts without words match nothing. Rows with a null id are dropped, duplicate ids are deduplicated
    by keeping the greatest text, and other columns are ignored. Empty input gives empty output. Long texts are not
    truncated: they are read in sections, and only the shingle set is held fully in memory, at eight bytes per shingle.
    """
    search = ChosenPathSearch(threshold, recall, bucket_sets)
    texts = limit_arrow_batch_size(documents).selectExpr(
        "bigint(doc_id) AS id", "string(text) AS text"
    )
    texts = deduplicate_by_key(texts, "id", "text")
    sketches = CountedFrame.of(
        texts.mapInArrow(
            partial(_compute_sketches, width=width),
            "id long, digest binary, signature binary",
        )
    )
    by_digest = sketches.rows.where("digest IS NOT NULL").groupBy("digest", "signature")
    sets = CountedFrame.of(
        by_digest.agg(F.min("id").alias("node"), F.count("*").alias("copies")),
        sketches.count,
    )
    duplicate_sets = CountedFrame.of(sets.rows.where("copies > 1").drop("signature"))

    search_result = search.candidates(sets.select("node", "signature"))
    components = label_components(search_result.links(), sets.count)
    with_copies = (
        duplicate_sets.select("node", "copies")
        .joined_to(components.rows, "node", "left")
        .fillna(1, ["copies"])
    )
    with_text = CountedFrame(with_copies, components.count).joined_to(
        texts.withColumnRenamed("id", "node"), "node"
    )
    shingled = with_text_udf_columns(
        with_text, partial(_shingle_lists, width=width), item="array<long>", size="long"
    )
    links = _verify_candidates(
        CountedFrame(materialize(shingled.drop("text")), components.count),
        search_result,
        threshold,
        bucket_sets,
    )

    members = duplicate_sets.joined_to(sketches.rows, "digest", "left").selectExpr(
        "id", "coalesce(node, id) AS node", "coalesce(copies, 1) AS copies"
    )
    return with_component_labels(members, links, components.count).selectExpr(
        "id AS doc_id", "component AS class_id", "n_links", "id = component AS kept"
    )


def drop_near_duplicates(documents: DataFrame, **parameters) -> DataFrame:
    """Keep one full row per cluster of near-duplicates. ``parameters`` are forwarded to ``jaccard_join``."""
    documents = deduplicate_by_key(documents, "doc_id", "text")
    duplicates = CountedFrame.of(
        jaccard_join(documents, **parameters).where("NOT kept").select("doc_id")
    )
    return duplicates.joined_to(documents, "doc_id", "anti").select(documents["*"])


def _shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted shingle hashes in one flat array, and the number of hashes per text."""
    chunks_by_text = [[] for _ in range(len(texts))]
    short_text_hashes = [np.empty(0, np.uint64)] * len(texts)
    for hashed in iter_hashed_sections(
        texts, width - 1, lambda section: Words.of(pc.utf8_lower(section))
    ):
        ngrams = hash_ngrams(hashed.hashes, width)
        starts = np.flatnonzero(is_run_start(hashed.owners)).tolist()
        for text_idx, (start, end) in zip(
            hashed.owners[starts].tolist(), pairwise([*starts, len(hashed.owners)])
        ):
            if end - start < width:
                short_text_hashes[text_idx] = hashed.hashes[start:end]
            else:
                chunks_by_text[text_idx].append(
                    distinct(ngrams[start : end - width + 1])
                )
    sets = [
        union_distinct(chunks) if chunks else hash_ngrams(words, max(len(words), 1))
        for chunks, words in zip(chunks_by_text, short_text_hashes)
    ]
    return np.concatenate(sets), np.array([len(hashes) for hashes in sets])


def _shingle_lists(texts: pa.Array, width: int) -> tuple[pa.Array, np.ndarray]:
    hashes, sizes = _shingle_sets(texts, width)
    return to_list_array(hashes.view(np.int64), sizes), sizes


def _compute_sketches(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield a 128-bit digest and a signature for each text's shingle set. Both are null if the set is empty."""
    for batch in batches:
        for chunk in iter_chunks(batch["text"]):
            hashes, sizes = _shingle_sets(batch["text"][chunk], width)
            non_empty = sizes > 0
            starts = counts_to_offsets(sizes[non_empty])[:-1]
            digests = to_binary_array(
                np.stack(
                    [np.add.reduceat(half, starts) for half in (hashes, mix64(hashes))],
                    1,
                )
            )
            indices = pa.array(np.cumsum(non_empty) - 1, mask=~non_empty)
            columns = [
                batch["id"][chunk],
                digests.take(indices),
                compute_signatures(hashes, sizes[non_empty]).take(indices),
            ]
            yield pa.record_batch(columns, ["id", "digest", "signature"])


def _verify_candidates(
    candidates: CountedFrame,
    search_result: Candidates,
    threshold: float,
    sets_per_block: int,
) -> DataFrame:
    """Return the verified links within each ``component``, in the output schema of ``compare_in_tiles``.

    An all-pairs comparison of a sparse component is quadratic in its size, even though most pairs were never
    candidates. Sparse components are therefore split into dense clusters and the remaining candidate pairs.
    """
    flagged, block_plan = _plan_component_blocks(candidates, threshold, sets_per_block)
    sparse_components = block_plan.rows.where(
        F.col("outer_blocks") > SPARSE_COMPONENT_BLOCKS
    ).select("component")
    if sparse_components.isEmpty():
        return _compute_tiled_links(candidates, flagged, block_plan, threshold)

    sparse_components = CountedFrame(sparse_components, block_plan.count)
    sparse_sets, dense_sets = (
        sparse_components.joined_to(candidates.rows, "component", how)
        for how in ("semi", "anti")
    )
    refined_links = materialize(
        search_result.finer_links(
            CountedFrame(sparse_sets.select("node"), candidates.count)
        ).distinct()
    )
    clusters = label_components(refined_links.where("NOT is_pair"), candidates.count)
    sparse_sets = clusters.joined_to(sparse_sets.drop("component"), "node", "left")
    regrouped = CountedFrame(
        dense_sets.unionByName(sparse_sets.where("component IS NOT NULL")),
        candidates.count,
    )
    tiled_links = _compute_tiled_links(
        regrouped,
        *_plan_component_blocks(regrouped, threshold, sets_per_block),
        threshold,
    )
    return tiled_links.union(
        _links_of_pairs(
            refined_links.where("is_pair"), clusters, sparse_sets, threshold
        )
    )


def _links_of_pairs(
    pairs: DataFrame, crowds: CountedFrame, sets: DataFrame, threshold: float
) -> DataFrame:
    """Verify pairs (``node``, ``root``) that share no cluster in ``crowds``, counting each link at both endpoints."""
    for endpoint in ("node", "root"):
        pairs = crowds.select(
            f"node AS {endpoint}", f"component AS {endpoint}_crowd"
        ).joined_to(pairs, endpoint, "left")
    pairs = pairs.where("(node_crowd = root_crowd) IS NOT TRUE")
    for endpoint, side in [("node", "a"), ("root", "b")]:
        pairs = join_skewed(
            pairs,
            sets.selectExpr(
                f"node AS {endpoint}", f"struct(item, size, copies) AS {side}"
            ),
            [endpoint],
        )
    matches = pairs.withColumn(
        "shared", prevent_udf_pushdown(F.size(F.array_intersect("a.item", "b.item")))
    )
    matches = matches.where(F.expr("shared / (a.size + b.size - shared)") >= threshold)
    endpoints_sql = "array(struct(node, b.copies AS links, root), struct(root AS node, a.copies AS links, root))"
    return matches.selectExpr(f"inline({endpoints_sql})")


def _plan_component_blocks(
    candidates: CountedFrame, threshold: float, sets_per_block: int
) -> tuple[DataFrame, CountedFrame]:
    """Return the sets flagged by ``_with_inner_flag``, and each component's inner and outer block counts."""
    flagged = materialize(_with_inner_flag(candidates, threshold, sets_per_block))
    is_inner = F.col("inner")
    block_fraction = F.least(
        F.lit(1.0),
        F.greatest(F.lit(1 / sets_per_block), F.col("size") / BLOCK_SHINGLES),
    )
    block_plan = flagged.groupBy("component").agg(
        F.ceil(F.sum(F.when(is_inner, 0.0).otherwise(block_fraction))).alias(
            "outer_blocks"
        ),
        F.ceil(F.sum(F.when(is_inner, block_fraction).otherwise(0.0))).alias(
            "inner_blocks"
        ),
        F.sum(F.when(is_inner, F.col("copies"))).alias("inner_copies"),
        F.min(F.when(is_inner, F.col("node"))).alias("root"),
    )
    return flagged, CountedFrame.of(block_plan, candidates.count)


def _compute_tiled_links(
    candidates: CountedFrame,
    flagged: DataFrame,
    block_plan: CountedFrame,
    threshold: float,
) -> DataFrame:
    """Compute all links within each component.

    Jaccard distance is a metric, so sets within half the maximum distance of a centre all match each other.
    These inner sets are counted instead of compared, which keeps the cost linear for large near-duplicate clusters.
    """
    is_inner = F.col("inner")
    outer_blocks = F.col("outer_blocks")
    with_blocks = block_plan.joined_to(flagged, "component").withColumns(
        {
            "block": F.when(
                is_inner, outer_blocks + assign_block("inner_blocks")
            ).otherwise(assign_block(outer_blocks)),
            "partners": F.when(is_inner, outer_blocks).otherwise(
                outer_blocks + F.col("inner_blocks")
            ),
        }
    )
    inner_links = with_blocks.where(is_inner).selectExpr(
        "node", "inner_copies - copies AS links", "root"
    )
    assignments = CountedFrame(with_blocks, candidates.count).select(
        "node", "block", "partners"
    )
    is_similar = partial(_similar, threshold=threshold)
    return compare_in_tiles(
        assignments.joined_to(candidates.rows, "node"), ["component"], is_similar
    ).union(inner_links)


def _with_inner_flag(
    candidates: CountedFrame, threshold: float, sets_per_block: int
) -> DataFrame:
    """Drop the shingles and add ``inner``, which flags sets close to the centre of a multi-block component."""
    sets = candidates.rows.drop("item")
    large_components = CountedFrame.of(
        sets.groupBy("component").count().where(F.col("count") > sets_per_block),
        candidates.count,
    )
    if not large_components.count:
        return sets.withColumn("inner", F.lit(False))
    sample = top_n_per_group(
        large_components.joined_to(sets, "component"),
        ["component"],
        [F.xxhash64("node")],
        CENTRE_SAMPLE_SIZE,
        "place",
    )
    sampled_sets = CountedFrame(
        sample.select("node"), large_components.count * CENTRE_SAMPLE_SIZE
    ).joined_to(candidates.rows, "node")
    shingle_counts = (
        sampled_sets.select("component", F.explode("item").alias("shingle"))
        .groupBy("component", "shingle")
        .count()
    )
    majority_shingles = CountedFrame.of(
        shingle_counts.where(F.col("count") > CENTRE_SAMPLE_SIZE / 2), candidates.count
    )
    # One array per centre is smaller to broadcast than one row per shingle.
    centres = CountedFrame(
        majority_shingles.rows.groupBy("component").agg(
            F.collect_list("shingle").alias("centre")
        ),
        majority_shingles.count,
    )
    overlap = F.when(
        F.col("centre").isNotNull(), F.size(F.array_intersect("item", "centre"))
    )
    is_inner = (
        overlap / (F.col("size") + F.size("centre") - overlap) > (1 + threshold) / 2
    )
    with_centre = centres.joined_to(candidates.rows, "component", "left")
    return with_centre.select(*sets.columns, is_inner.eqNullSafe(True).alias("inner"))


def _similar(left: pa.Array, right: pa.Array, threshold: float) -> np.ndarray:
    """Return a boolean matrix of similar pairs, computed by multiplying incidence matrices of the common shingles."""
    common_shingles = np.intersect1d(
        *(distinct(side.flatten().to_numpy()) for side in (left, right)),
        assume_unique=True,
    )
    overlap = np.zeros((len(left), len(right)))
    for left_strip, right_strip in zip(
        _iter_incidence_strips(left, common_shingles),
        _iter_incidence_strips(right, common_shingles),
    ):
        overlap += left_strip @ right_strip.T
    size_sums = np.add.outer(
        left.value_lengths().to_numpy(), right.value_lengths().to_numpy()
    )
    return overlap / (size_sums - overlap) >= threshold


def _iter_incidence_strips(
    sets: pa.Array, shingles: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield the set-by-shingle incidence matrix in column strips. ``shingles`` must be sorted."""
    hashes = sets.flatten().to_numpy()
    order = np.argsort(hashes)
    hashes = hashes[order]
    row_indices = sets.value_parent_indices().to_numpy()[order]
    for start in range(0, len(shingles), STRIP_SHINGLES):
        columns = shingles[start : start + STRIP_SHINGLES]
        in_range = slice(
            np.searchsorted(hashes, columns[0]),
            np.searchsorted(hashes, columns[-1], "right"),
        )
        column_indices = np.searchsorted(columns, hashes[in_range])
        present = columns[column_indices] == hashes[in_range]
        strip = np.zeros((len(sets), len(columns)), np.float32)
        strip[row_indices[in_range][present], column_indices[present]] = 1
        yield strip
