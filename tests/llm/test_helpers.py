"""Tests for the helpers shared by the corpus operators."""

from itertools import accumulate
from random import Random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetgauge.llm.frames import deduplicate_by_key, with_exclusive_prefix_sum
from fleetgauge.llm.linking import label_components
from fleetgauge.llm.words import Words, iter_chunks
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import cluster_by_brute_force, table, split_words


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("ab\0 \n é😀", max_size=40), min_size=1))
def test_word_hashes_match_iff_words_are_equal(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ] == expected
    assert (
        len(set(zip(expected, words.hashes())))
        == len(set(expected))
        == len(set(words.hashes()))
    )


def test_chunks_cover_batch_without_splitting_long_texts():
    texts = pa.array(["a" * 3, None, "b" * 50, "c", "d" * 9, ""])
    assert [(chunk.start, chunk.stop) for chunk in iter_chunks(texts, 10)] == [
        (0, 3),
        (3, 5),
        (5, 6),
    ]


def test_deduplicate_by_key_keeps_max_value_per_key(spark):
    df = table(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    )
    assert collect_sorted_rows(deduplicate_by_key(df, "doc_id", "text")) == [
        (1, "b"),
        (2, None),
    ]


def test_exclusive_prefix_sum_carries_across_buckets_within_group(spark):
    df = spark.range(300).selectExpr(
        "id", "least(id % 10, 1) AS team", "xxhash64(id) AS lot"
    )
    actual = collect_sorted_rows(
        with_exclusive_prefix_sum(df, "team", F.col("id")),
        "team",
        "lot",
        "id",
        "before",
    )
    for group_id in (0, 1):
        values, prefix_sums = zip(*(row[2:] for row in actual if row[0] == group_id))
        assert list(prefix_sums) == [0, *accumulate(values[:-1])]


def test_labels_connected_components_of_sorted_chain_shuffled_chain_and_star(spark):
    shuffled = Random(1).sample(range(100, 160), 60)
    edges = {
        *((n + 1, n) for n in range(60)),
        *zip(shuffled, shuffled[1:]),
        *((299, n) for n in range(200, 299)),
    }
    nodes = {node: node for edge in edges for node in edge}
    expected = cluster_by_brute_force(
        nodes, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    actual = label_components(table(spark, edges, "node long, root long"), len(nodes))
    assert collect_sorted_rows(actual.rows) == [row[:2] for row in expected]
