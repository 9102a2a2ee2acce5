"""Tests that each pipeline stage handles its synthetic test cases and leaves clean documents unchanged."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fleetgauge.llm.queries import END_ID, TOKENIZER_FILE
from fleetgauge.sources import scratch
from fleetgauge.sources.scratch import materialize
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    generate_words,
    table,
    with_clashing_columns,
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    """Write a corpus with a made-up toxic word in every fourth of the first 120 documents, and return its path."""
    rng = Random(1)
    path = tmp_path_factory.mktemp("corpus")
    texts = {
        n: " ".join(generate_words(rng, 100) + ["grumbox"] * (n % 4 == 0))
        for n in range(120)
    }
    passage = " ".join(texts[3].split()[20:80])
    texts |= {200: texts[1], 201: f"{texts[2]} more", 202: f"before {passage} after"}
    texts |= {
        203: " ".join(texts[5].split()[:55]),
        204: None,
        205: "",
        206: " ".join(generate_words(rng, 3000)),
    }
    rows = [
        (n, text, None, ["a", "b", None][n % 3], len(text) if text else None)
        for n, text in texts.items()
    ]
    documents = table(
        spark,
        [*rows, rows[6]],
        "doc_id long, text string, lang string, source string, n_chars long",
    )
    with_clashing_columns(documents).write.parquet(f"{path}/documents.parquet")
    labels = [(n, int(n % 4 == 0)) for n in range(100)] + [(101, None), (None, 1)]
    table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{path}/labels.parquet"
    )
    return str(path)


@pytest.mark.usefixtures("tokenizers_folder")
def test_each_stage_transforms_previous_stage_output(spark, folder):
    results = [spark.read.parquet(f"{folder}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    original, non_toxic, deduplicated, trimmed = (
        {row.doc_id: row for row in result.collect()} for result in results[:4]
    )
    assert non_toxic == {n: row for n, row in original.items() if n % 4 or n >= 200}
    assert deduplicated == {
        n: row for n, row in non_toxic.items() if n not in (200, 201)
    }
    assert trimmed.pop(202)[1:] == ("before after", None, "b", 12, *CLASHING_COLUMNS)
    assert trimmed == {n: row for n, row in deduplicated.items() if n not in (202, 203)}

    mixed = results[4].collect()
    word_counts = Counter()
    for row in mixed:
        word_counts[row.source] += len((row.text or "").split())
    assert word_counts["a"] > 2 * word_counts["b"] and word_counts[
        "a"
    ] == pytest.approx(12_002 * 5 / 8, abs=50)
    draw_counts = Counter(row.doc_id for row in mixed)
    assert max(draw_counts.values()) == 3
    assert (
        Counter(
            doc_id
            for doc_id, piece in collect_sorted_rows(results[5], "doc_id", "piece")
            if piece == 0
        )
        == draw_counts
    )


@pytest.mark.usefixtures("tokenizers_folder")
def test_empty_corpus_returns_no_sequences(spark, folder, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []


def test_written_sequences_contain_tokens_of_shuffled_mix(
    spark, folder, tokenizers_folder, tmp_path, monkeypatch
):
    monkeypatch.setattr(scratch, "shared_root", lambda _: str(tmp_path / "scratch"))
    pieces = corpus_pipeline.run(spark, folder, str(tmp_path / "sequences")).collect()
    (results_dir,) = (tmp_path / "scratch").iterdir()

    mixed = spark.read.parquet(str(results_dir / "source_mixing")).collect()
    assert sum(a.doc_id == b.doc_id for a, b in zip(mixed, mixed[1:])) < len(mixed) / 10
    assert 0.3 < np.mean([a.doc_id < b.doc_id for a, b in zip(mixed, mixed[1:])]) < 0.7
    tokenizer = Tokenizer.from_file(f"{tokenizers_folder}/{TOKENIZER_FILE}")
    doc_tokens = {
        row.doc_id: [
            *tokenizer.encode(row.text or "", add_special_tokens=False).ids,
            END_ID,
        ]
        for row in mixed
    }
    sequences = spark.read.parquet(str(tmp_path / "sequences")).collect()
    sequence_tokens = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist() for row in sequences
    }
    for row in pieces:
        assert (
            sequence_tokens[row.sequence_id][row.offset :][: row.length]
            == doc_tokens[row.doc_id][row.start :][: row.length]
        )
    assert sum(map(len, sequence_tokens.values())) == sum(
        len(doc_tokens[row.doc_id]) for row in mixed
    )


def test_stages_that_require_an_id_drop_null_ids(spark, folder):
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    documents = table(
        spark, [(None, "no id", None, "a", 5), (1, "with an id", None, "a", 10)], schema
    )
    for _, stage in corpus_pipeline.STAGES[1:4]:
        assert collect_sorted_rows(stage(spark, documents, folder), "doc_id") == [(1,)]
