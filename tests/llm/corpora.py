"""Helpers for building small synthetic corpora, and pure-Python reference implementations of the operators."""

import re
from collections.abc import Callable, Iterable, Mapping
from hashlib import sha256
from itertools import combinations, groupby
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fleetgauge.llm.words import WORD_PATTERN

# Names that collide with the operators' intermediate or output columns, plus one that needs quoting.
CLASHING_COLUMNS = "row id key node item count part spans cut results carried lot before shard score offset a.b".split()


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame from the rows, coalesced to two partitions."""
    spark_schema = StructType.fromDDL(schema)
    arrow_table = pa.Table.from_pylist(
        [dict(zip(spark_schema.names, row)) for row in rows],
        to_arrow_schema(spark_schema),
    )
    return spark.createDataFrame(arrow_table, spark_schema).coalesce(2)


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add each of ``CLASHING_COLUMNS`` as a literal column containing its own name."""
    return rows.select("*", *(F.lit(name).alias(name) for name in CLASHING_COLUMNS))


def generate_words(
    rng: Random, num_words: int, alphabet: str = "abcdefghij"
) -> list[str]:
    """Generate random words of two to five letters."""
    return [
        "".join(rng.choices(alphabet, k=rng.randint(2, 5))) for _ in range(num_words)
    ]


def split_words(text: str | None) -> list[str]:
    """Split a text on ASCII whitespace."""
    return re.findall(WORD_PATTERN, text or "")


def cluster_by_brute_force(
    items: Mapping[int, object], is_linked: Callable[[object, object], bool]
) -> list[tuple]:
    """Compare all pairs and return (id, smallest id in its connected component, degree) for each item."""
    neighbours = {node: [] for node in items}
    for a, b in combinations(items, 2):
        if is_linked(items[a], items[b]):
            neighbours[a].append(b)
            neighbours[b].append(a)
    component_ids = {}
    for root in sorted(items):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbours[node]
    return [
        (node, component_ids[node], len(neighbours[node])) for node in sorted(items)
    ]


def cluster_by_shingles(
    texts: Mapping[int, str | None], threshold: float = 0.8
) -> list[tuple]:
    """Cluster texts by the Jaccard similarity of their five-word shingles."""

    def get_shingles(words: list[str]) -> set[tuple]:
        return (
            {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
            if words
            else set()
        )

    shingles = {
        doc_id: get_shingles(split_words((text or "").lower()))
        for doc_id, text in texts.items()
    }
    return cluster_by_brute_force(
        shingles,
        lambda a, b: bool(overlap := len(a & b)) and overlap / len(a | b) >= threshold,
    )


def find_repeated_word_positions(
    texts: Mapping[int, str | None], width: int
) -> dict[int, set[int]]:
    """Return, for each text, the word positions covered by a previously seen n-gram of ``width`` words."""
    seen, repeated_positions = set(), {}
    for doc_id in sorted(texts):
        words, repeated_positions[doc_id] = split_words(texts[doc_id]), set()
        for start in range(len(words) - width + 1):
            ngram = " ".join(words[start : start + width])
            if ngram in seen:
                repeated_positions[doc_id].update(range(start, start + width))
            seen.add(ngram)
    return repeated_positions


def compute_sha256(*texts: str) -> str:
    """Return the SHA-256 hex digest of the concatenated texts."""
    return sha256("".join(texts).encode()).hexdigest()


def build_expected_manifest(leaves: list[tuple], fan_out: int) -> list[tuple]:
    """Return (id, digest, subroot, root, Merkle proof digest) for each of the ordered (group, id, digest) leaves."""

    def build_merkle_tree(level: list[str]) -> tuple[str, list[list[str]]]:
        if len(level) == 1:
            return level[0], [[]]
        chunks = [
            level[start : start + fan_out] for start in range(0, len(level), fan_out)
        ]
        tree_root, proofs = build_merkle_tree(
            [compute_sha256(*chunk) for chunk in chunks]
        )
        return tree_root, [
            chunk[:n] + chunk[n + 1 :] + parent_proof
            for chunk, parent_proof in zip(chunks, proofs)
            for n in range(len(chunk))
        ]

    groups = [list(members) for _, members in groupby(leaves, lambda leaf: leaf[0])]
    subtrees = [
        build_merkle_tree([digest for _, _, digest in members]) for members in groups
    ]
    root, subroot_proofs = build_merkle_tree([subroot for subroot, _ in subtrees])
    return [
        (leaf_id, digest, subroot, root, compute_sha256(*proof, *subroot_proof))
        for members, (subroot, proofs), subroot_proof in zip(
            groups, subtrees, subroot_proofs
        )
        for (_, leaf_id, digest), proof in zip(members, proofs)
    ]
