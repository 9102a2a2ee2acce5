"""Tests for the Chosen Path Jaccard join against a brute-force all-pairs reference."""

from random import Random

import pytest

from fleetgauge.llm import jaccard
from fleetgauge.llm.chosen_paths import ChosenPathSearch
from fleetgauge.operators import joins
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    generate_words,
    cluster_by_shingles,
    table,
    with_clashing_columns,
)


def replace_random_words(rng: Random, words: list[str], num_edits: int) -> list[str]:
    """Return a copy of `words` with `num_edits` randomly chosen words replaced."""
    positions = set(rng.sample(range(len(words)), num_edits))
    return [
        f"new{rng.random()}" if position in positions else word
        for position, word in enumerate(words)
    ]


def test_dense_clusters_chains_and_pairs_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    rng = Random(1)
    template = generate_words(rng, 200)
    passage = generate_words(rng, 50)
    long_text = generate_words(rng, 400)
    originals = [generate_words(rng, 120) for _ in range(40)]
    texts = [
        *(replace_random_words(rng, template, i % 7) for i in range(140)),
        *(passage + generate_words(rng, 30) for _ in range(150)),
        *(long_text[start : start + 200] for start in range(0, 200, 15)),
        *originals,
        *(replace_random_words(rng, words, i % 5) for i, words in enumerate(originals)),
    ]
    documents = dict(
        zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts))
    )
    result = jaccard.jaccard_join(table(spark, documents.items()), bucket_sets=24)
    assert collect_sorted_rows(
        result, "doc_id", "class_id", "n_links"
    ) == cluster_by_shingles(documents)


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    tiled_counts = []
    original_compare = jaccard.compare_in_tiles

    def compare_spy(nodes, *args):
        tiled_counts.append(nodes.where("partners > 0").count())
        return original_compare(nodes, *args)

    monkeypatch.setattr(jaccard, "compare_in_tiles", compare_spy)
    text = " ".join(generate_words(Random(2), 200))
    result = jaccard.jaccard_join(
        table(spark, ((n, f"{text} page{n}") for n in range(600))), bucket_sets=24
    )
    assert set(collect_sorted_rows(result, "class_id", "n_links")) == {(0, 599)}
    assert tiled_counts == [0]


def test_long_revision_chain_is_verified_pairwise_without_tiling(spark, monkeypatch):
    row_counts = {}
    compare_tiles = jaccard.compare_in_tiles
    compare_pairs = jaccard._links_of_pairs

    def make_spy(name, compare):
        return lambda df, *args: row_counts.update({name: df.count()}) or compare(
            df, *args
        )

    monkeypatch.setattr(
        jaccard, "compare_in_tiles", make_spy("tiled sets", compare_tiles)
    )
    monkeypatch.setattr(jaccard, "_links_of_pairs", make_spy("pairs", compare_pairs))
    words = generate_words(Random(4), 2400 + 104)
    documents = {n: " ".join(words[6 * (n % 400) :][:104]) for n in range(410)}
    result = jaccard.jaccard_join(table(spark, documents.items()), bucket_sets=24)
    assert collect_sorted_rows(
        result, "doc_id", "class_id", "n_links"
    ) == cluster_by_shingles(documents)
    assert row_counts["tiled sets"] == 0 and row_counts["pairs"] < 5 * 400


def test_handles_edge_case_rows_and_pair_at_exact_threshold(spark):
    rng = Random(3)
    words = generate_words(rng, 54)
    long_text = generate_words(rng, 150_000)
    documents = {
        **{
            1: None,
            2: None,
            3: "",
            4: " \n",
            5: "Two words",
            6: "TWO\twords ",
            7: "words two",
        },
        **{8: " ".join(words), 9: " ".join(words[:44]), 10: " ".join(words[11:])},
        **{
            11: " ".join(long_text),
            12: " ".join(long_text[:100_000] + generate_words(rng, 50_000)),
            13: " ".join(long_text[9000:]),
        },
    }
    df = table(
        spark, [*documents.items(), (5, "Two words"), (8, None), (None, "two words")]
    )
    result = jaccard.jaccard_join(with_clashing_columns(df))
    assert collect_sorted_rows(
        result, "doc_id", "class_id", "n_links"
    ) == cluster_by_shingles(documents)
    assert collect_sorted_rows(result.where("NOT kept"), "doc_id") == [
        (6,),
        (9,),
        (13,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard.jaccard_join(table(spark, [])).collect() == []


def test_run_count_increases_with_path_depth_and_recall():
    search = ChosenPathSearch(0.8, 0.99, 100)
    assert (
        1
        < search.runs_for(3)
        < search.runs_for(12)
        < ChosenPathSearch(0.8, 0.999, 100).runs_for(12)
    )
    assert ChosenPathSearch(1, 0.99, 100).runs_for(12) == 1
    with pytest.raises(ValueError, match="recall"):
        ChosenPathSearch(0.8, 1, 100)
