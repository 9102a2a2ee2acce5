"""Merkle manifests: one root digest for a dataset and an inclusion proof for each row.

Rows are the leaves of one tree per group, and the groups' subroots are the leaves of a top tree. The trees are
evaluated by time-forward processing (Chiang et al., SODA 1995). Nodes are labelled in topological order, children
before parents. Instead of looking each other up, nodes post messages to a priority queue, which delivers them in
recipient label order. A bottom-up pass sends digests to parents. A top-down pass then sends each node the suffix of
its leaves' proofs, from that node to the root.

All digests are SHA-256 in lower-case hexadecimal. A node's digest is the hash of its children's concatenated digests.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.frames import (
    CountedFrame,
    partition_by_input_size,
    unpack_row_struct,
)
from fleetgauge.operators.joins import join_large
from fleetgauge.operators.ranking import numbered
from fleetgauge.sources.scratch import materialize

# Columns that identify a node. ``stage`` counts the levels of the tallest group tree, then those of the top tree.
_LABEL = ["stage", "tree", "place"]
_TOP_TREE = -1

_DIGEST_LENGTH = 64


def row_digest(*fields: Column | str) -> Column:
    """Hash the fields as strings, encoding each as ``<UTF-8 byte length>:<value>``, or ``-`` if null."""
    strings = [
        (F.col(field) if isinstance(field, str) else field).cast("string")
        for field in fields
    ]
    encoded = [
        F.coalesce(F.concat(F.octet_length(text), F.lit(":"), text), F.lit("-"))
        for text in strings
    ]
    return _hash(F.concat(*encoded))


def build_manifest(
    leaves: DataFrame, group: str, order: str, fan_out: int = 8
) -> DataFrame:
    """Add ``subroot``, ``root`` and ``proof`` to rows that have a ``leaf`` digest, such as one from ``row_digest``.

    Within each ``group``, leaves are sorted ascending by ``order``. Every ``fan_out`` consecutive nodes, and any
    smaller remainder, are hashed into a parent until only the group's subroot is left. The subroots, sorted by group
    as a string, are combined into the root in the same way. A proof lists, for each level, the sibling digests
    ``before`` and ``after`` the node on the row's path.

    Every row is a leaf, including duplicates. Null is its own group, nulls sort first in both ``group`` and ``order``,
    and ties are broken by digest. Other columns pass through unless they have one of the three new names. They are
    shuffled, so drop text columns first. Empty input gives empty output.
    """
    if fan_out < 2:
        raise ValueError(f"a node needs room for at least two children, not {fan_out}")
    leaf_nodes, shape = _assign_leaf_positions(leaves, group, order, fan_out)
    with_proofs = _propagate_proofs(_hash_bottom_up(leaf_nodes, shape), shape)
    return unpack_row_struct(
        with_proofs,
        leaves.columns,
        **{name: F.col(name) for name in ("subroot", "root", "proof")},
    )


def compute_root_from_proof(
    leaf: Column | str, proof: Column | str = "proof"
) -> Column:
    """Recompute the root from a leaf digest and its proof. It matches the manifest only if the row is unchanged."""
    return F.aggregate(
        proof,
        leaf,
        lambda digest, step: _hash(F.concat(step["before"], digest, step["after"])),
    )


def proof_digest(proof: Column | str = "proof") -> Column:
    """Hash all sibling digests in a proof, level by level and from left to right."""
    return _hash(
        F.array_join(
            F.transform(proof, lambda step: F.concat(step["before"], step["after"])), ""
        )
    )


def audit_manifest(
    leaves: DataFrame, manifest: DataFrame, key_cols: Sequence[str], trusted_root: str
) -> DataFrame:
    """Reconcile a dataset's current digests (``leaf``) with a stored manifest. Only the root needs to be trusted.

    Returns one ``status`` per key: ``forged`` if a manifest entry fails verification against the root, ``missing`` if
    the dataset lacks a listed row, ``unlisted`` if it has an extra row, ``changed`` if both hold, and otherwise
    ``intact``. Duplicates are counted, null is a valid key, and empty input gives empty output. A row that was deleted
    or duplicated together with its manifest entry is detected only by ``is_complete``.

    Proofs are verified map-side, so only keys and digests are shuffled, and no task collects all rows of a key.
    """
    key_and_leaf = [F.struct(*key_cols).alias("key"), "leaf"]
    actual = leaves.select(
        *key_and_leaf, F.lit(1).alias("surplus"), F.lit(True).alias("is_proven")
    )
    expected = manifest.select(
        *key_and_leaf,
        F.lit(-1).alias("surplus"),
        _proof_matches_root(trusted_root).alias("is_proven"),
    )
    all_verified = F.bool_and("is_proven")
    digests = actual.unionByName(expected).groupBy("key", "leaf")
    digests = digests.agg(
        F.sum("surplus").alias("surplus"), all_verified.alias("is_proven")
    )
    has_extra = F.max("surplus") > 0
    has_missing = F.min("surplus") < 0
    status = (
        F.when(~all_verified, "forged")
        .when(has_extra & has_missing, "changed")
        .when(has_extra, "unlisted")
        .when(has_missing, "missing")
        .otherwise("intact")
    )
    return digests.groupBy("key").agg(status.alias("status")).select("key.*", "status")


def is_complete(manifest: DataFrame, trusted_root: str) -> bool:
    """Check that the entries verified against the root cover each leaf exactly once. False if there are none.

    A proof encodes its leaf's path and the number of children of each node on that path. If the root has weight one
    and every node splits its weight evenly among its children, the leaf weights sum to one only if no leaf is missing.
    One row of counts is collected to the driver per distinct weight. The denominators are products of numbers up to
    the fan-out, so a trillion leaves with a fan-out of eight produce at most tens of thousands of rows.
    """
    n_before_sql, n_after_sql = (
        f"length(step.{side}) div {_DIGEST_LENGTH}" for side in ("before", "after")
    )
    paths = manifest.where(_proof_matches_root(trusted_root)).selectExpr(
        f"array_join(transform(proof, step -> string({n_before_sql})), '.') AS way",
        f"aggregate(proof, 1L, (shares, step) -> shares * ({n_before_sql} + 1 + {n_after_sql})) AS shares",
    )
    counts = (
        paths.groupBy("shares").agg(F.count("*"), F.count_distinct("way")).collect()
    )
    total_weight = sum(
        Fraction(entry_count, denominator) for denominator, entry_count, _ in counts
    )
    return total_weight == 1 and all(
        entry_count == distinct_paths for _, entry_count, distinct_paths in counts
    )


class MessageQueue:
    """An external-memory priority queue of messages: rows whose leading columns are the recipient's label.

    Messages are kept in shared storage, so they survive executor loss. Nodes in the same stage never message each
    other, so each stage is processed as one batch, and Spark's shuffle orders its messages by the rest of the label.
    """

    def __init__(self, reverse: bool = False):
        self._next_stage = max if reverse else min
        self._waiting: dict[int, list[DataFrame]] = defaultdict(list)

    def post(self, stored_messages: DataFrame, stages: Iterable[int]) -> None:
        """Enqueue messages read from a materialized table. Each must be addressed to one of ``stages``."""
        for stage in set(stages):
            self._waiting[stage].append(stored_messages.where(F.col("stage") == stage))

    def __iter__(self) -> Iterator[tuple[int, DataFrame]]:
        """Yield each stage with its messages, including those posted during iteration."""
        while self._waiting:
            stage = self._next_stage(self._waiting)
            yield stage, reduce(DataFrame.unionByName, self._waiting.pop(stage))


@dataclass(frozen=True)
class _TreeShape:
    """The tree dimensions that determine all node labels."""

    fan_out: int
    leaves: int
    groups: int
    largest_group: int

    @property
    def top_stage(self) -> int:
        """The stage that receives the subroots."""
        return self._levels(self.largest_group) + 1

    @property
    def root_stage(self) -> int:
        """The last stage."""
        return self.top_stage + self._levels(self.groups) - 1

    def most_children(self, stage: int) -> int:
        """Return an upper bound on the total number of children of a stage's nodes."""
        return self.leaves // self.fan_out ** (stage - 1) + self.groups

    def _levels(self, width: int) -> int:
        return (
            1 if width <= self.fan_out else 1 + self._levels(-(-width // self.fan_out))
        )


def _hash(text: Column) -> Column:
    return F.sha2(text, 256)


def _proof_matches_root(root: str) -> Column:
    return compute_root_from_proof("leaf").eqNullSafe(root)


def _assign_leaf_positions(
    leaves: DataFrame, group: str, order: str, fan_out: int
) -> tuple[DataFrame, _TreeShape]:
    """Return the stage 0 nodes, each with its ``row`` and the ``width`` of its tree level, and the tree shape."""
    group_key = F.coalesce(
        F.concat(F.lit("="), F.col(group).cast("string")), F.lit("")
    ).alias("name")
    # A unique row id lets range partitioning split a large run of identical rows.
    row_id = F.monotonically_increasing_id().alias("serial")
    rows = materialize(
        leaves.select(
            group_key,
            F.col(order).alias("order"),
            "leaf",
            row_id,
            F.struct("*").alias("row"),
        )
    )
    group_sizes = materialize(rows.groupBy("name").agg(F.count("*").alias("width")))
    trees = CountedFrame.of(
        numbered(group_sizes.withColumn("all", F.lit(0)), ["all"], ["name"], "tree")
    )
    counts = trees.rows.selectExpr(
        "zeroifnull(sum(width))", "count(*)", "zeroifnull(max(width))"
    ).first()
    ranked = numbered(rows, ["name"], ["order", "leaf", "serial"], "rank")
    with_tree = trees.weighed("octet_length(name)").joined_to(ranked, "name")
    nodes = with_tree.selectExpr(
        "0 AS stage",
        "tree - 1 AS tree",
        "rank - 1 AS place",
        "width",
        "leaf AS digest",
        "row",
    )
    return nodes, _TreeShape(fan_out, *counts)


def _hash_bottom_up(leaves: DataFrame, shape: _TreeShape) -> dict[int, DataFrame]:
    """Compute and materialize the nodes of each stage, with their ``digest`` and ``children``.

    A level of width 1 is not hashed again. Its node is a subroot and sends its digest directly to the top tree,
    regardless of its own tree's height. A single leaf or subroot gets a pass-through parent with the same digest.
    """
    queue, nodes_by_stage = MessageQueue(), {}
    queue.post(_build_messages_to_parents(leaves, shape, "row"), [1])
    for stage, messages in queue:
        children = F.array_sort(
            F.collect_list("child"), lambda a, b: a["slot"] - b["slot"]
        )
        parents = messages.groupBy(*_LABEL, "width", "passes_on").agg(
            children.alias("children")
        )
        child_digests = F.array_join("children.digest", "")
        parents = parents.withColumn(
            "digest",
            F.when(F.col("passes_on"), child_digests).otherwise(_hash(child_digests)),
        )
        nodes_by_stage[stage] = materialize(
            partition_by_input_size(parents, shape.most_children(stage))
        )
        if stage < shape.root_stage:
            queue.post(
                _build_messages_to_parents(nodes_by_stage[stage], shape),
                [stage + 1, max(stage + 1, shape.top_stage)],
            )
    return nodes_by_stage


def _build_messages_to_parents(
    nodes: DataFrame, shape: _TreeShape, *payload_cols: str
) -> DataFrame:
    """Build each node's message to its parent. A subroot's position in the top tree is the index of its own tree."""
    top_tree_sql = f"struct({shape.top_stage} AS stage, {_TOP_TREE}L AS tree, tree AS place, {shape.groups}L AS width)"
    same_tree_sql = "struct(stage + 1 AS stage, tree, place, width)"
    position = F.expr(
        f"if(width = 1 AND stage BETWEEN 1 AND {shape.top_stage - 1}, {top_tree_sql}, {same_tree_sql})"
    )
    return nodes.withColumn("seat", position).selectExpr(
        "seat.stage",
        "seat.tree",
        f"seat.place div {shape.fan_out} AS place",
        f"(seat.width + {shape.fan_out - 1}) div {shape.fan_out} AS width",
        "seat.width = 1 AS passes_on",
        f"struct(int(seat.place % {shape.fan_out}) AS slot, {', '.join([*_LABEL, 'digest', *payload_cols])}) AS child",
    )


def _propagate_proofs(
    nodes_by_stage: dict[int, DataFrame], shape: _TreeShape
) -> DataFrame:
    """Propagate proofs top-down and return each leaf's ``row`` with its ``subroot``, ``root`` and ``proof``.

    Leaves are nested in their parents' rows, so the final step, which is by far the largest, needs no shuffle.
    """
    queue = MessageQueue(reverse=True)
    empty_proof_sql = (
        "CAST(array() AS array<struct<before: string, after: string>>) AS proof"
    )
    root_message = nodes_by_stage[shape.root_stage].selectExpr(
        *_LABEL, "string(NULL) AS subroot", "digest AS root", empty_proof_sql
    )
    queue.post(root_message, [shape.root_stage])
    for stage, messages in queue:
        child_messages = _build_messages_to_children(
            join_large(nodes_by_stage[stage], messages, _LABEL)
        )
        if stage > 1:
            target_stages = range(1, stage) if stage == shape.top_stage else [stage - 1]
            queue.post(
                materialize(
                    partition_by_input_size(child_messages, shape.most_children(stage))
                ),
                target_stages,
            )
    return child_messages


def _build_messages_to_children(nodes: DataFrame) -> DataFrame:
    """Build each node's message to each child: the child's sibling digests, prepended to the node's own proof."""
    siblings_sql = """struct(array_join(slice(digests, 1, child.slot), '') AS before,
        array_join(slice(digests, child.slot + 2, size(digests)), '') AS after)"""
    return (
        nodes.withColumn("digests", F.col("children.digest"))
        .withColumn("child", F.explode("children"))
        .selectExpr(
            "child.*",
            f"coalesce(subroot, if(tree = {_TOP_TREE}, NULL, digest)) AS subroot",
            "root",
            f"if(passes_on, proof, array_prepend(proof, {siblings_sql})) AS proof",
        )
        .drop("slot", "digest")
    )
