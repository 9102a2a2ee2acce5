"""Tests for spelling variant detection against a brute-force pairwise comparison."""

from collections import Counter
from itertools import permutations
from os.path import commonprefix
from random import Random

import pytest

from fleetgauge.llm import trie
from fleetgauge.llm.spelling import (
    group_variants,
    build_vocabulary,
    extract_word_occurrences,
)
from fleetgauge.llm.trie import find_one_edit_pairs
from fleetgauge.operators import joins
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import table, with_clashing_columns


def is_one_edit_apart(a: str, b: str) -> bool:
    prefix_length = len(commonprefix([a, b]))
    a, b = a[prefix_length:], b[prefix_length:]
    return a != b and (a[1:] == b or a == b[1:] or a[1:] == b[1:])


def group_by_brute_force(counts: dict[str, int]) -> list[tuple]:
    neighbors = {
        word: [other for other in counts if is_one_edit_apart(word, other)]
        for word in counts
    }
    top_neighbor = {
        word: min(candidates, key=lambda other: (-counts[other], other))
        for word, candidates in neighbors.items()
        if candidates
    }
    preferred_forms = {
        word: other
        for word, other in top_neighbor.items()
        if counts[other] >= 5 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return sorted(
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            count,
            len(neighbors[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word, count in counts.items()
    )


def collect_one_edit_pairs(spark, words) -> list[tuple]:
    return collect_sorted_rows(
        find_one_edit_pairs(table(spark, [(word,) for word in words], "word string"))
    )


@pytest.mark.parametrize(
    ("letters", "shortest", "broadcast_rows"), [("ab", 0, 10**6), ("aé😀<", 4, 0)]
)
def test_finds_all_pairs_at_edit_distance_one(
    spark, monkeypatch, letters, shortest, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    rng = Random(1)
    words = {
        "".join(rng.choices(letters, k=rng.randint(shortest, 7))) for _ in range(600)
    }
    assert collect_one_edit_pairs(spark, words) == sorted(
        pair for pair in permutations(words, 2) if is_one_edit_apart(*pair)
    )


def test_very_long_words_do_not_add_trie_levels(spark, written_plans):
    stem = "ab" * 40_000
    words = [
        stem + stem,
        stem + "x" + stem,
        "y" + stem + stem,
        stem + stem[:-1] + "z",
        stem + "xx" + stem + "x",
    ]
    assert collect_one_edit_pairs(spark, words) == sorted(
        pair for pair in permutations(words, 2) if is_one_edit_apart(*pair)
    )
    assert len(written_plans) <= 12


def test_job_count_is_bounded_for_repeated_letter_runs(
    spark, monkeypatch, written_plans
):
    monkeypatch.setattr(trie, "SINGLE_LEVELS", 3)
    rng = Random(3)
    words = {"".join(rng.choices("aé😀", k=rng.randint(2, 7))) for _ in range(400)}
    words |= {
        "a" * length + suffix for length in range(6, 150) for suffix in ("", "h", "ha")
    }
    assert collect_one_edit_pairs(spark, words) == sorted(
        pair for pair in permutations(words, 2) if is_one_edit_apart(*pair)
    )
    assert len(written_plans) == 2 * 3


def test_common_prefix_does_not_cause_quadratic_state_growth(spark, monkeypatch):
    state_counts, original_edges = [], trie._edges
    monkeypatch.setattr(
        trie,
        "_edges",
        lambda frontier, states: state_counts.append(states)
        or original_edges(frontier, states),
    )
    words_df = spark.range(3000).selectExpr(
        "concat(repeat('prefix', 3), substr(sha1(string(id)), 1, 8)) AS word"
    )
    assert find_one_edit_pairs(words_df).count() == 0
    # A 16-letter alphabet separates 3000 words in three trie levels, with up to 16 transitions per word at each level.
    assert max(state_counts) < 3 * 16 * 3000


def test_variant_groups_match_brute_force(spark):
    rng = Random(2)
    counts = {
        "".join(rng.choices("abÉ", k=rng.randint(4, 6))): 5 ** rng.randint(0, 7)
        for _ in range(300)
    }
    words_df = with_clashing_columns(
        table(spark, counts.items(), "word string, n long")
    )
    assert collect_sorted_rows(group_variants(words_df)) == group_by_brute_force(counts)


def test_resolves_roots_transitively_and_breaks_ties_lexicographically(spark):
    chain = {"colour" + "s" * depth: 5 ** (6 - depth) for depth in range(7)}
    counts = chain | {
        "tiebreak": 2,
        "tiebreaz": 10,
        "tiebreaé": 10,
        "almost": 2,
        "almosts": 9,
    }
    result_rows = collect_sorted_rows(
        group_variants(table(spark, counts.items(), "word string, n long")),
        "word",
        "form",
        "root",
    )
    assert {root for word, _, root in result_rows if word in chain} == {"colour"}
    assert {("tiebreak", "tiebreaz", "tiebreaz"), ("almost", None, "almost")} <= set(
        result_rows
    )


def test_tokenizes_every_row_into_maximal_letter_sequences(spark):
    texts = [
        (1, "École ÉCOLE's x×y2ab"),
        (1, "École"),
        (None, "ab_Ab"),
        (2, None),
        (3, ""),
        (4, "long " * 200_000),
    ]
    occurrences_df = extract_word_occurrences(
        with_clashing_columns(table(spark, texts)), min_length=2
    )
    assert Counter(
        dict(collect_sorted_rows(build_vocabulary(occurrences_df, 2, 1)))
    ) == {"École": 3, "x×y": 1, "ab": 3, "long": 200_000}
    assert collect_sorted_rows(
        build_vocabulary(occurrences_df, min_length=3, min_count=3), "word"
    ) == [("long",), ("École",)]


def test_empty_input_returns_no_groups(spark):
    groups_df = group_variants(
        build_vocabulary(extract_word_occurrences(table(spark, [])))
    )
    assert groups_df.collect() == [] and groups_df.columns == [
        "word",
        "form",
        "root",
        "n",
        "n_near",
        "form_n",
    ]


def test_rejects_min_ratio_that_allows_cycles(spark):
    with pytest.raises(ValueError, match="circle"):
        group_variants(table(spark, [], "word string, n long"), min_ratio=1)
