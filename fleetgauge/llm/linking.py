"""Build connected components from pairwise comparisons without materializing all linked pairs.

Identical items are first deduplicated into one *node*, identified by their smallest id. Each group of nodes is split
into blocks, and each pair of blocks is a *tile* compared by one task. For each node, a tile emits its link count and a
representative of its component. These rows are enough to recover exact link counts and exact connected components.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.frames import CountedFrame, group_offsets, map_groups


def assign_block(block_count: Column | str) -> Column:
    """Hash ``node`` into one of ``block_count`` blocks."""
    return F.pmod(F.xxhash64("node"), block_count)


def compare_in_tiles(
    nodes: DataFrame,
    group: Sequence[str],
    linked: Callable[[pa.Array, pa.Array], np.ndarray],
    step_rows: int = 2048,
) -> DataFrame:
    """Compare the ``item`` of each ``node`` with those in the first ``partners`` blocks of its group.

    ``nodes`` must also have ``copies`` and ``block`` columns. ``linked`` returns a boolean match matrix for two batches
    of at most ``step_rows`` items, so blocks can be large and node replication stays low. Returns one row per tile and
    linked ``node``, with its link count (``links``) and component ``root`` within that tile.
    """
    tile_keys = [*group, "low", "high"]

    def compare_tiles(table: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, copies, block, low, high = (
            table[name].to_numpy()
            for name in ("node", "copies", "block", "low", "high")
        )
        items = table["item"].combine_chunks()
        link_counts = np.zeros(len(table), np.int64)
        roots = np.arange(len(table))
        for start, end in pairwise(group_offsets(table, tile_keys)):
            sides = (
                start + np.flatnonzero(block[start:end] == side[start])
                for side in (low, high)
            )
            batches = [
                [
                    side[offset : offset + step_rows]
                    for offset in range(0, len(side), step_rows)
                ]
                for side in sides
            ]
            for left, right in product(*batches):
                if low[start] == high[start] and left[0] > right[0]:
                    continue
                matches = linked(items.take(left), items.take(right))
                rows, columns = np.nonzero(
                    np.triu(matches, 1) if left[0] == right[0] else matches
                )
                src, dst = left[rows], right[columns]
                np.add.at(link_counts, src, copies[dst])
                np.add.at(link_counts, dst, copies[src])
                merged_roots = _label_local_components(
                    end - start, roots[src] - start, roots[dst] - start
                )
                roots[start:end] = start + merged_roots[roots[start:end] - start]
        yield pa.record_batch(
            {"node": ids, "links": link_counts, "root": ids[roots]}
        ).filter(link_counts > 0)

    partner_block = F.explode(F.sequence(F.lit(0), F.col("partners") - 1)).alias(
        "partner"
    )
    replicated = nodes.where("partners > 0").select(
        *group, "node", "copies", "item", "block", partner_block
    )
    tiles = replicated.withColumns(
        {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
    )
    return map_groups(
        tiles.drop("partner"),
        tile_keys,
        ["node"],
        compare_tiles,
        "node long, links long, root long",
    )


def _label_local_components(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node in ``range(node_count)`` with the smallest node in its connected component."""
    roots = np.arange(node_count)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        src, dst = roots[src], roots[dst]
        unmerged = src != dst
        src, dst = src[unmerged], dst[unmerged]
    return roots


def label_components(links: DataFrame, node_count: int) -> CountedFrame:
    """Return each endpoint of the links (``node``, ``root``) as ``node``, with its connected ``component``.

    A component is labelled with its smallest node. Each iteration points both endpoints of a link at the smallest node
    that either points at, until only star graphs remain. Chains halve in length per iteration, and links that already
    form stars, such as tile output, need few iterations or none.
    """
    child = F.greatest("node", "root").alias("child")
    parent = F.least("node", "root").alias("parent")
    size_hint = node_count
    while True:
        edges = CountedFrame.of(
            links.where("node != root").select(child, parent).distinct(), size_hint
        )
        endpoints = edges.rows.selectExpr(
            "explode(array(child, parent)) AS node", "parent"
        )
        size_hint = 2 * edges.count
        targets = endpoints.groupBy("node").agg(
            F.min("parent").alias("target"), F.count("*").alias("degree")
        )
        nodes = CountedFrame.of(targets, size_hint)
        if not nodes.rows.where("target < node AND degree > 1").count():
            return nodes.select("node", "target AS component")
        with_targets = edges.rows
        for endpoint in ("child", "parent"):
            with_targets = nodes.select(
                f"node AS {endpoint}", f"target AS {endpoint}_target"
            ).joined_to(with_targets, endpoint)
        links = with_targets.selectExpr(
            "explode(array(child, parent)) AS node",
            "least(child_target, parent_target) AS root",
        )


def with_component_labels(
    members: DataFrame, tile_links: DataFrame, node_count: int
) -> DataFrame:
    """Compute ``n_links`` and ``component`` for each ``id`` from its ``node``, its ``copies`` and the tile links."""
    edges = CountedFrame.of(
        tile_links.groupBy("node", "root").agg(F.sum("links").alias("links")),
        node_count,
    )
    link_counts = edges.rows.groupBy("node").agg(F.sum("links").alias("links"))
    labelled = CountedFrame(
        label_components(edges.rows, edges.count).joined_to(
            link_counts, "node", "left"
        ),
        edges.count,
    )
    return labelled.joined_to(members, "node", "left").select(
        "id",
        (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node").alias("component"),
    )
