"""Exact single-linkage clustering of sets by Jaccard similarity.

Finds every edge that affects the clustering, without an all-pairs comparison within groups of similar sets:

1. Identical sets are deduplicated before any comparison.
2. With items ordered by ascending frequency, similar sets must share an item in their prefixes. These are the prefix
   and position filters of Xiao, Wang, Lin and Yu (WWW 2008).
3. When many sets share a prefix item, each is compared with a single pivot, which merges most of them.
4. When many dissimilar sets still share an item, candidate pairs must also share a second prefix item.
5. Bitmaps of the sets bound each remaining pair's overlap (Sandes, Teodoro and Melo, 2020).
6. The remaining candidates are verified exactly, but only if they are not yet in the same cluster.

A set is never collected into one row or one task, so it may be of any size.
"""

from fractions import Fraction
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.operators.components import connected_components, relabel
from fleetgauge.operators.joins import join_skewed
from fleetgauge.operators.ranking import first_per_group, numbered
from fleetgauge.sources.scratch import materialize

# Pivot passes continue while exact verification would have more candidate pairs than this per prefix row.
MAX_CANDIDATE_PAIRS_PER_ROW = 16

# A shape holds the only inputs the filters need: an item, the set's size and its suffix length from that item on.
_SHAPE_KEY = ["item", "size", "left"]

# Number of 64-bit words in a set's bitmap.
BITMAP_WORDS = 4


def cluster_sets(members: DataFrame, threshold: Fraction) -> DataFrame:
    """Cluster the sets given as distinct (``set_id``, ``item``) rows. Returns ``set_id``, ``size`` and ``cluster``.

    Two sets are linked if their Jaccard similarity is at least ``threshold``.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"the similarity threshold must be above 0 and at most 1, not {threshold}"
        )
    members = materialize(members)
    set_digests = members.groupBy("set_id").agg(_content_digest().alias("content"))
    items = materialize(
        join_skewed(members, set_digests, ["set_id"])
        .select("content", "item")
        .distinct()
    )
    prefixes = _select_prefix_items(items, threshold).withColumn(
        "cluster", F.col("content")
    )
    clusters = set_digests.select(
        "set_id", "content.size", F.col("content").alias("cluster")
    )
    for seed in count():
        prefixes = materialize(prefixes)
        probe_items = prefixes.where(_can_meet_threshold(F.col("left"), threshold))
        if not _has_too_many_candidates(probe_items):
            signatures = probe_items
            break
        edges = materialize(
            _similar(
                _generate_pivot_pairs(probe_items, seed, threshold), items, threshold
            )
        )
        if edges.isEmpty():
            signatures = materialize(
                _expand_to_item_pairs(probe_items, prefixes, threshold)
            )
            break
        components = materialize(connected_components(edges))
        prefixes = relabel(prefixes, "cluster", components)
        clusters = relabel(clusters, "cluster", components)
    edges = _similar(_generate_candidate_pairs(signatures, threshold), items, threshold)
    return relabel(clusters, "cluster", connected_components(edges))


def _content_digest() -> Column:
    """Return an aggregate of a set's size and an order-independent 128-bit hash of its items."""
    hash_halves = [
        F.bit_xor(F.xxhash64(F.lit(half), "item")).alias(half)
        for half in ("high", "low")
    ]
    return F.struct(F.count("*").alias("size"), *hash_halves)


def _meets_threshold(
    shared: Column, size: Column, other_size: Column, threshold: Fraction
) -> Column:
    return (
        shared * threshold.denominator
        >= (size + other_size - shared) * threshold.numerator
    )


def _with_other_prefix(rows: DataFrame) -> DataFrame:
    return rows.withColumnsRenamed(
        {name: f"other_{name}" for name in rows.columns if name != "item"}
    )


def _can_meet_threshold(shared: Column, threshold: Fraction) -> Column:
    """Return whether a set of the row's ``size`` can meet the threshold with an overlap of ``shared`` items."""
    return _meets_threshold(shared, F.col("size"), shared, threshold)


def _passes_bitmap_filter(threshold: Fraction) -> Column:
    """Return whether the upper bound on a pair's overlap, derived from their bitmaps, meets the threshold.

    Each item flips one bit, so the bitmaps' Hamming distance is a lower bound on the sets' symmetric difference.
    """
    hamming_distance = F.expr(
        " + ".join(
            f"bit_count(bitmap[{n}] ^ other_bitmap[{n}])" for n in range(BITMAP_WORDS)
        )
    )
    size = F.col("size")
    other_size = F.col("other_size")
    max_overlap = F.least(
        size, other_size, F.floor((size + other_size - hamming_distance) / 2)
    )
    return _meets_threshold(max_overlap, size, other_size, threshold)


def _select_prefix_items(items: DataFrame, threshold: Fraction) -> DataFrame:
    """Select enough of each set's rarest items to include the first two that it shares with any similar set."""
    bit = F.pmod(F.hash("item"), F.lit(64 * BITMAP_WORDS)).alias("bit")
    words = (
        F.expr(f"bit_xor(if(bit div 64 = {n}, shiftleft(1L, bit % 64), 0L))")
        for n in range(BITMAP_WORDS)
    )
    bitmaps = (
        items.select("content", bit)
        .groupBy("content")
        .agg(F.array(*words).alias("bitmap"))
    )
    with_frequency = join_skewed(items, items.groupBy("item").count(), ["item"])
    ranked = numbered(
        with_frequency, ["content"], ["count", "item"], "position"
    ).withColumn("size", F.col("content.size"))
    prefix_items = ranked.withColumn(
        "left", F.col("size") - F.col("position") + 1
    ).where((F.col("count") > 1) & _can_meet_threshold(F.col("left") + 1, threshold))
    return join_skewed(
        prefix_items.select("content", *_SHAPE_KEY), bitmaps, ["content"]
    )


def _compute_item_stats(probe_items: DataFrame) -> DataFrame:
    """Compute each item's set count (``sets``), cross-cluster pair count (``open_pairs``) and sum of ``left``."""
    sets_in_cluster = F.col("count").cast("double")
    cross_cluster_pairs = (F.sum(sets_in_cluster) ** 2 - F.sum(sets_in_cluster**2)) / 2
    return (
        probe_items.groupBy("item", "cluster")
        .agg(F.count("*").alias("count"), F.sum("left").alias("left"))
        .groupBy("item")
        .agg(
            F.sum(sets_in_cluster).alias("sets"),
            cross_cluster_pairs.alias("open_pairs"),
            F.sum("left").alias("left"),
        )
    )


def _has_too_many_candidates(probe_items: DataFrame) -> bool:
    return bool(
        _compute_item_stats(probe_items)
        .agg(F.sum("open_pairs") > F.sum("sets") * MAX_CANDIDATE_PAIRS_PER_ROW)
        .first()[0]
    )


def _generate_pivot_pairs(
    probe_items: DataFrame, seed: int, threshold: Fraction
) -> DataFrame:
    pivots = first_per_group(
        probe_items, ["item"], F.xxhash64(F.lit(seed), "item", "content"), "content"
    )
    pairs = join_skewed(probe_items, _with_other_prefix(pivots), ["item"])
    return pairs.where("cluster != other_cluster").where(
        _passes_bitmap_filter(threshold)
    )


def _expand_to_item_pairs(
    probe_items: DataFrame, prefixes: DataFrame, threshold: Fraction
) -> DataFrame:
    """Replace an item with its pairs with later prefix items, if these are fewer than its candidate set pairs.

    A set small enough to meet the threshold with one shared item also keeps its single-item signature.
    """
    hot_items = (
        _compute_item_stats(probe_items)
        .where("open_pairs > left")
        .select("item", F.lit(True).alias("is_crowded"))
    )
    flagged = join_skewed(probe_items, hot_items, ["item"], "left")
    single_items = flagged.where(
        F.col("is_crowded").isNull() | _can_meet_threshold(F.lit(1), threshold)
    )
    second_items = prefixes.selectExpr(
        "content", "item AS second", "left AS second_left"
    )
    item_pairs = (
        join_skewed(flagged.where("is_crowded"), second_items, ["content"])
        .where("second_left < left")
        .withColumns(
            {"item": F.xxhash64("item", "second"), "left": F.col("second_left") + 1}
        )
    )
    return (
        single_items.withColumn("item", F.xxhash64("item"))
        .select(probe_items.columns)
        .union(item_pairs.select(probe_items.columns))
    )


def _generate_candidate_pairs(prefixes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return cross-cluster pairs that pass the filters, pruning by shape and cluster before pairing individual sets."""
    shapes = prefixes.select(_SHAPE_KEY).distinct()
    compatible_shapes = join_skewed(shapes, _with_other_prefix(shapes), ["item"]).where(
        _meets_threshold(
            F.least("left", "other_left"), F.col("size"), F.col("other_size"), threshold
        )
    )
    buckets = _with_other_prefix(prefixes.select(*_SHAPE_KEY, "cluster").distinct())
    candidate_buckets = join_skewed(
        join_skewed(prefixes, compatible_shapes, _SHAPE_KEY),
        buckets,
        ["item", "other_size", "other_left"],
    )
    pairs = candidate_buckets.where("cluster < other_cluster").join(
        _with_other_prefix(prefixes), buckets.columns
    )
    return pairs.where(_passes_bitmap_filter(threshold))


def _similar(pairs: DataFrame, items: DataFrame, threshold: Fraction) -> DataFrame:
    """Compute each pair's exact overlap and return edges between the clusters of pairs that meet the threshold."""
    pair_key = ["content", "other_content", "cluster", "other_cluster"]
    size = F.col("content.size")
    other_size = F.col("other_content.size")
    shared = (
        pairs.select(pair_key)
        .distinct()
        .join(items, "content")
        .join(_with_other_prefix(items), ["other_content", "item"])
    )
    similar_pairs = (
        shared.groupBy(pair_key)
        .count()
        .where(_meets_threshold(F.col("count"), size, other_size, threshold))
    )
    return similar_pairs.select(
        F.col("cluster").alias("a"), F.col("other_cluster").alias("b")
    )
