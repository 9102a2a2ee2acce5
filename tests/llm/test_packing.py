"""Tests that sequence packing preserves every document's tokens and maximizes the fill of each bin."""

import math
from collections import Counter
from itertools import accumulate, combinations, groupby
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetgauge.llm import tokens
from fleetgauge.llm.packing import (
    pack_sequences,
    pack_separating_duplicates,
    plan_bins,
    assemble_sequences,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import generate_words, table, with_clashing_columns

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n",
    "It's 'S e\u0301 \u0301x ΟΔΟΣ İ J\u030c 12",
    "a\xa0b\x1cc\0d\u2003 😀",
]
EDGE_CASE_TEXTS += ["x<|endoftext|> <|ENDOFTEXT|>", "Stop. stop.., a.'s x,y"]


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), max_size=9))
def test_each_bin_maximizes_fill_given_longest_remaining_piece(lengths):
    remaining = Counter(lengths)
    for pattern, num_bins in plan_bins(Counter(lengths), 20):
        for _ in range(num_bins):
            *others, longest = sorted(remaining.elements())
            sums = (
                longest + sum(subset)
                for size in range(len(others) + 1)
                for subset in combinations(others, size)
            )
            assert pattern <= remaining and sum(pattern.elements()) == max(
                total for total in sums if total <= 20
            )
            remaining -= pattern
    assert not remaining


@pytest.mark.parametrize(
    ("file", "word_by_word"),
    [("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)],
)
def test_document_tokens_round_trip_through_packing(
    spark, tokenizers_folder, monkeypatch, file, word_by_word
):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 500)
    rng = Random(1)
    path = f"{tokenizers_folder}/{file}"
    texts = [
        *EDGE_CASE_TEXTS,
        *(" ".join(generate_words(rng, rng.randrange(60))) for _ in range(400)),
    ]
    texts += [
        " ".join(["a"] * 63),
        " ".join(["a"] * 64),
        " ".join(generate_words(rng, 20_000)),
    ]
    pieces = tokens.tokenize_into_pieces(
        with_clashing_columns(table(spark, enumerate(texts))), path, 1, 64, word_by_word
    )
    packed = pack_sequences(pieces, 64)
    sequence_tokens = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed).collect()
    }
    doc_tokens = [[] for _ in texts]
    for doc_id, piece, start, length, sequence_id, offset in collect_sorted_rows(
        packed.drop("ids")
    ):
        assert start == 64 * piece == len(doc_tokens[doc_id])
        doc_tokens[doc_id] += sequence_tokens[sequence_id][offset : offset + length]
    tokenizer = Tokenizer.from_file(path)
    assert doc_tokens == [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for text in texts
    ]
    assert max(map(len, sequence_tokens.values())) == 64
    assert len(sequence_tokens) <= 1.01 * math.ceil(sum(map(len, doc_tokens)) / 64)


def test_packs_duplicate_rows_and_leaves_invalid_lengths_unassigned(spark):
    rows = [(1, 3)] * 7 + [(None, 4), (2, 10), (3, 11), (4, 0), (5, None)]
    packed = pack_sequences(
        with_clashing_columns(table(spark, rows, "doc_id long, length long")), 10
    )
    result = collect_sorted_rows(packed, "sequence_id", "offset", "length", "before")
    assert result[:3] == [(None, None, length, "before") for length in (None, 0, 11)]
    sequence_lengths = []
    for _, pieces in groupby(result[3:], lambda row: row[0]):
        _, offsets, lengths, _ = zip(*pieces)
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
        sequence_lengths.append(sum(lengths))
    assert sequence_lengths == [10, 10, 9, 6]


def test_separates_duplicate_pieces_with_low_packing_overhead(spark):
    rng = Random(2)
    lengths = [min(int(rng.lognormvariate(4, 1.2)) + 1, 1024) for _ in range(3000)]
    rows = [
        (doc_id, length)
        for doc_id, length in enumerate(lengths)
        for _ in range(doc_id % 3 + 1)
    ]
    packed = pack_separating_duplicates(
        with_clashing_columns(table(spark, rows, "doc_id long, length long")),
        1024,
        ["doc_id"],
    )
    result = collect_sorted_rows(packed, "sequence_id", "offset", "doc_id", "length")
    assert sorted(row[2:] for row in result) == rows
    for _, pieces in groupby(result, lambda row: row[0]):
        _, offsets, _, sizes = zip(*pieces)
        assert list(offsets) == [0, *accumulate(sizes[:-1])] and sum(sizes) <= 1024
    colocated_duplicates = sum(
        count
        for count in Counter((row[0], row[2]) for row in result).values()
        if count > 1
    )
    assert colocated_duplicates < 0.01 * 5000
    # For lengths with three copies, a bin takes a ninth of the pieces, so the last such lengths can underfill nine bins.
    assert result[-1][0] + 1 <= math.ceil(sum(length for _, length in rows) / 1024) + 9


def test_empty_input_returns_no_rows(spark, tokenizers_folder):
    pieces = tokens.tokenize_into_pieces(
        table(spark, []), f"{tokenizers_folder}/word_bpe_49k.json", 1, 64
    )
    assert assemble_sequences(pack_sequences(pieces, 64)).collect() == []
