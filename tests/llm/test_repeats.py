"""Tests for sparse suffix array deduplication against a brute-force sliding-window reference."""

from random import Random

import pytest

from fleetgauge.llm.repeats import remove_repeated_passages
from fleetgauge.sources.scratch import materialize
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    generate_words,
    find_repeated_word_positions,
    table,
    with_clashing_columns,
    split_words,
)


@pytest.mark.parametrize(
    ("min_words", "bucket_suffixes"), [(50, 2048), (50, 3), (7, 5), (2, 2048)]
)
def test_removed_spans_match_brute_force(spark, min_words, bucket_suffixes):
    rng = Random(min_words)
    passages = [generate_words(rng, 3 * min_words) for _ in range(3)]

    def sample_excerpt() -> list[str]:
        start = rng.randrange(2 * min_words)
        return rng.choice(passages)[
            start : start + min_words + rng.randint(-2, min_words // 4)
        ]

    texts = [
        generate_words(rng, rng.randrange(9))
        + sample_excerpt()
        + generate_words(rng, i % 3)
        + sample_excerpt()
        for i in range(80)
    ]
    texts += [
        ["again"] * 200,
        ["to", "and", "fro"] * 70,
        rng.choices("xy", k=400),
        passages[0] * 2,
    ]
    documents = dict(zip(rng.sample(range(-99, 99), len(texts)), map(" ".join, texts)))
    expected = find_repeated_word_positions(documents, min_words)
    result_rows = remove_repeated_passages(
        table(spark, documents.items()), min_words, bucket_suffixes
    ).collect()
    assert {
        row.doc_id: {i for span in row.removed_spans for i in range(*span)}
        for row in result_rows
    } == expected
    for row in result_rows:
        remaining_words = [
            word
            for i, word in enumerate(split_words(documents[row.doc_id]))
            if i not in expected[row.doc_id]
        ]
        assert (row.text, row.removed_words) == (
            " ".join(remaining_words),
            len(expected[row.doc_id]),
        )


def test_preserves_columns_and_whitespace_for_edge_case_rows(spark):
    rng = Random(1)
    passage = " ".join(generate_words(rng, 50, "äöü😀"))
    large_text = " ".join(generate_words(rng, 200_000))
    rows = [
        *[
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, f" {passage}\n"),
            (4, f" {passage}\n"),
            (None, passage),
        ],
        *[
            (5, "one\n\n" + passage.replace(" ", "\t ") + "  two "),
            (6, f"\n{passage} "),
            (7, f"{large_text} {passage}\n"),
        ],
    ]
    result_df = remove_repeated_passages(
        with_clashing_columns(table(spark, rows)).selectExpr(
            "*", "'old' AS removed_words"
        )
    )
    assert result_df.columns == [
        "doc_id",
        *CLASHING_COLUMNS,
        "text",
        "removed_words",
        "removed_spans",
    ]
    assert collect_sorted_rows(
        result_df, "text", "removed_words", "spans", "`a.b`"
    ) == [
        (text, removed_count, "spans", "a.b")
        for text, removed_count in [
            (None, 0),
            ("", 0),
            ("", 50),
            (" \n", 0),
            (f" {passage}\n", 0),
        ]
        + [(f"{large_text}\n", 50), ("one\n\ntwo ", 50)]
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(table(spark, [])).collect() == []


def test_texts_are_shuffled_once(spark):
    text = " ".join(generate_words(Random(1), 60))
    deduplicated_df = remove_repeated_passages(
        materialize(
            table(spark, [(1, text), (2, text)]).selectExpr("*", "'en' AS lang")
        )
    )
    assert len(deduplicated_df.collect()) == 2
    assert "ReusedExchange [doc_id" in get_physical_plan(deduplicated_df)
