"""Tests that processing long texts in sections bounds task memory without changing results."""

import tracemalloc
from collections import deque
from random import Random
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fleetgauge.llm import jaccard, language, quality, repeats, toxicity, words
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    generate_words,
    find_repeated_word_positions,
    cluster_by_shingles,
    table,
    split_words,
)

EDGE_CASE_TEXTS = st.lists(
    st.none() | st.text("aB1,\0 \n\té😀", max_size=60), min_size=1, max_size=6
)
SECTION_BYTES = st.integers(1, 20)


def patch_chunk_bytes(size: int):
    return patch.object(words, "CHUNK_BYTES", size)


@pytest.fixture(scope="module")
def scorers() -> dict:
    """Return the per-chunk text processing functions by name, using models with random weights."""
    rng = np.random.default_rng(1)
    kernels = [rng.standard_normal((width, 256, 2), np.float32) for width in (2, 3)]
    language_model = language.LanguageModel(
        ["de", "en"], np.zeros(2), kernels, rng.standard_normal((4, 2)), np.zeros(2)
    )
    quality_model = quality.QualityModel(
        np.arange(2), np.zeros(1), rng.standard_normal(1 << quality.HASH_BITS)
    )
    (vocabulary,) = toxicity._feature_sets(
        pa.array([" ".join(rng.choice(["a", "b", "1", "é", "ab"], 300))])
    )
    features = np.sort(vocabulary.values.to_numpy().view(np.uint64))
    toxicity_model = toxicity.ToxicityModel(
        features, rng.standard_normal(len(features)), 0.0
    )
    return {
        "language": language_model.predict,
        "quality": lambda texts: quality_model.predict(texts, min_grade=1),
        "toxicity": toxicity_model.predict,
        "shingles": lambda texts: jaccard._shingle_sets(texts, width=5),
        "seeds": repeats._SuffixProcessor(50).select,
    }


@settings(deadline=None, database=None)
@given(EDGE_CASE_TEXTS, SECTION_BYTES, st.integers(0, 4))
def test_each_ngram_appears_in_exactly_one_section(texts, size, overlap):
    chunk = pa.array(["skipped", *texts], pa.string())[1:]
    ngrams = []
    with patch_chunk_bytes(size):
        for section in words.iter_hashed_sections(chunk, overlap):
            row_indices, hashes = section.owners, section.hashes.tolist()
            starts = np.flatnonzero(
                row_indices[overlap:] == row_indices[: len(row_indices[overlap:])]
            )
            ngrams += zip(
                row_indices[starts],
                section.positions(starts),
                (hashes[i : i + overlap + 1] for i in starts),
            )
    expected_hashes = [
        words.Words.of(pa.array([text], pa.string())).hashes().tolist()
        for text in texts
    ]
    assert ngrams == [
        (row, i, hashes[i : i + overlap + 1])
        for row, hashes in enumerate(expected_hashes)
        for i in range(len(hashes) - overlap)
    ]


@settings(deadline=None, database=None)
@given(EDGE_CASE_TEXTS, SECTION_BYTES)
def test_finds_word_bounds_by_position_across_sections(texts, size):
    padded = [[None, *split_words(text), None] for text in texts]
    lookups = [
        (row, position, word)
        for row, row_words in enumerate(padded)
        for position, word in enumerate(row_words, start=-1)
    ]
    rows, positions, expected = zip(*reversed(lookups))
    with patch_chunk_bytes(size):
        starts, ends = words.find_word_bounds(
            pa.array(texts, pa.string()), np.array(rows), np.array(positions)
        )
    for row, start, end, word in zip(rows, starts, ends, expected):
        assert (
            None if start == end == -1 else texts[row].encode()[start:end].decode()
        ) == word


@pytest.mark.parametrize("name", ["language", "quality", "toxicity", "shingles"])
@settings(deadline=None, database=None)
@given(EDGE_CASE_TEXTS, SECTION_BYTES)
def test_section_size_does_not_affect_scores_or_shingles(scorers, name, texts, size):
    chunk = pa.array([*texts, "".join(filter(None, texts))], pa.string())
    expected = scorers[name](chunk)
    with patch_chunk_bytes(size), patch.object(language, "WINDOWS_HELD", size):
        assert [column.tolist() for column in scorers[name](chunk)] == [
            column.tolist() for column in expected
        ]


@pytest.mark.parametrize(
    "name", ["language", "quality", "toxicity", "shingles", "seeds"]
)
def test_peak_memory_is_below_five_times_text_size(scorers, name):
    text_bytes = np.random.default_rng(1).choice(
        np.frombuffer(b"abcdefghijklmnop    ", np.uint8), 8_000_000
    )
    chunk = pa.array(["short", None, text_bytes.tobytes()], pa.string())
    tracemalloc.start()
    try:
        deque(scorers[name](chunk), maxlen=0)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert peak_bytes < 5 * len(text_bytes)


@pytest.mark.parametrize(("size", "bucket_suffixes"), [(20, 2048), (150, 3)])
def test_removes_repeated_passages_across_sections(spark, size, bucket_suffixes):
    rng = Random(size)
    passage = generate_words(rng, 60)
    excerpts = [passage[rng.randrange(30) : rng.randint(30, 60)] for _ in range(30)]
    texts = [
        generate_words(rng, n) + excerpt + generate_words(rng, n % 3)
        for n, excerpt in enumerate(excerpts)
    ]
    texts += [
        ["again"] * 99,
        rng.choices("xy", k=300),
        generate_words(rng, 90) * 2,
        generate_words(rng, 200),
        [],
    ]
    documents = dict(zip(rng.sample(range(99), len(texts)), map(" ".join, texts)))
    expected = find_repeated_word_positions(documents, 12)
    with patch_chunk_bytes(size):
        result = repeats.remove_repeated_passages(
            table(spark, documents.items()), 12, bucket_suffixes
        ).collect()
    assert {
        row.doc_id: {n for span in row.removed_spans for n in range(*span)}
        for row in result
    } == expected
    for row in result:
        kept_words = [
            word
            for n, word in enumerate(split_words(documents[row.doc_id]))
            if n not in expected[row.doc_id]
        ]
        assert row.text == " ".join(kept_words)


def test_finds_near_duplicates_regardless_of_section_boundaries(spark):
    rng = Random(1)
    original = generate_words(rng, 200)
    texts = {
        n: (" " * (1 + n % 3)).join(generate_words(rng, 4 * n) + original[2 * n :])
        for n in range(12)
    }
    texts |= {
        20: "x" * 99 + " y",
        21: "X" * 99 + " " * 99 + "Y" + " " * 99,
        22: " " * 200,
        23: None,
    }
    with patch_chunk_bytes(40):
        result = collect_sorted_rows(
            jaccard.jaccard_join(table(spark, texts.items())),
            "doc_id",
            "class_id",
            "n_links",
        )
    assert result == cluster_by_shingles(texts)
