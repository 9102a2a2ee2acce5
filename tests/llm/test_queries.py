"""Tests for the corpus queries on a sample corpus against reference SQL, brute force or held-out labels."""

import math
import zlib
from itertools import cycle

import duckdb
import numpy as np
import pandas as pd
import pytest
from tokenizers import Tokenizer

from fleetgauge.llm import queries, specifications
from fleetgauge.llm.merkle import proof_digest
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    build_expected_manifest,
    find_repeated_word_positions,
    split_words,
)


@pytest.fixture(scope="module")
def folder(samples) -> str:
    """Return the path to the sample corpus."""
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def documents(folder) -> pd.DataFrame:
    """Return the sample documents left-joined with their labels, indexed by `doc_id`."""
    texts, labels = (
        pd.read_parquet(f"{folder}/{name}.parquet") for name in ("documents", "labels")
    )
    return texts.merge(labels, how="left").set_index("doc_id").sort_index()


def collect_per_document(df, documents: pd.DataFrame) -> pd.DataFrame:
    """Collect `df` to pandas, sorted by `doc_id`, and assert that it has exactly one row per document."""
    result = df.toPandas().set_index("doc_id").sort_index()
    assert result.index.equals(documents.index)
    return result


@pytest.mark.parametrize(
    ("query", "sql"),
    [
        (queries.jaccard_join, specifications.SHINGLE_CLASSES_SQL),
        (queries.embedding_near_dedup, specifications.COSINE_COMPONENTS_SQL),
        (queries.warc_round_trip, specifications.ARCHIVED_PAGES_SQL),
        (queries.line_dedup, specifications.BOILERPLATE_LINES_SQL),
        (queries.spelling_variants, specifications.SPELLING_VARIANTS_SQL),
    ],
    ids=[
        "shingle classes",
        "cosine components",
        "archived pages",
        "boilerplate lines",
        "spelling variants",
    ],
)
def test_query_matches_reference_sql(spark, folder, query, sql):
    with duckdb.connect() as connection:
        for name in ("documents", "embeddings", "pages"):
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        result = query(spark, folder)
        expected = connection.sql(sql)
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


@pytest.mark.parametrize(
    ("query", "prediction", "truth", "fold", "folds", "least_accuracy"),
    [
        (queries.language_id, "lang_pred", "lang", 1, 3, 0.97),
        (queries.quality_grades, "selected", "quality", 0, 5, 0.95),
        (queries.toxicity_scores, "predicted", "toxic", 0, 5, 0.94),
    ],
)
def test_held_out_accuracy_meets_threshold(
    spark, folder, documents, query, prediction, truth, fold, folds, least_accuracy
):
    result = collect_per_document(query(spark, folder), documents)
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % folds == fold for doc_id in result.index
    ]
    eval_mask = result.held_out & documents[truth].notna() & documents.text.notna()
    assert (result[prediction] == documents[truth])[eval_mask].mean() >= least_accuracy


def test_held_out_toxicity_recall_and_precision_meet_thresholds(spark, samples):
    result = (
        queries.toxicity_scores(spark, str(samples / "sf0.1"))
        .where("held_out")
        .toPandas()
    )
    eval_df = result.merge(
        pd.read_parquet(samples / "sf0.1" / "labels.parquet")
    ).dropna(subset="toxic")
    assert (
        eval_df.predicted[eval_df.toxic == 1].mean() >= 0.85
        and eval_df.toxic[eval_df.predicted == 1].mean() >= 0.95
    )


def test_repeated_passages_match_brute_force(spark, folder, documents):
    result = collect_per_document(queries.suffix_array_dedup(spark, folder), documents)
    assert result.removed_words.tolist() == list(
        map(len, find_repeated_word_positions(documents.text.to_dict(), 50).values())
    )


def test_source_mixing_meets_weighted_word_targets(spark, folder, documents):
    result = collect_per_document(queries.source_mixing(spark, folder), documents)
    assert result["size"].tolist() == [
        len(split_words(text)) for text in documents.text
    ]
    truncated_words = result.draws * result["size"] - result.taken
    assert (
        truncated_words.between(0, (result["size"] - 1).clip(lower=0)).all()
        and result.draws.max() <= 3
    )
    assert result.source[truncated_words > 0].is_unique
    sources = result.groupby("source", dropna=False).agg(
        words=("size", "sum"), taken=("taken", "sum"), target=("target", "max")
    )
    target_per_weight = sources.target / [
        weight for weight, _ in zip(cycle([5, 2, 1]), sources.index)
    ]
    is_capped = sources.target == 3 * sources.words
    assert sources.target.sum() == pytest.approx(sources.words.sum())
    assert np.allclose(target_per_weight[~is_capped], target_per_weight.max())
    assert ((sources.taken - sources.target).abs() <= 0.5).all()


def test_nearest_neighbour_recall_is_at_least_90_percent(spark, folder):
    vectors = (
        pd.read_parquet(f"{folder}/embeddings.parquet")
        .set_index("vec_id")
        .embedding.dropna()
    )
    matrix = pd.DataFrame(np.stack(vectors).astype(float), vectors.index)
    result = queries.nearest_neighbours(spark, folder).toPandas()
    query_ids = [vec_id for vec_id in vectors.index if vec_id % 20 == 0]
    expected = {
        (query_id, neighbour_id)
        for query_id in query_ids
        for neighbour_id in (matrix @ matrix.loc[query_id])
        .drop(query_id)
        .nlargest(20)
        .index
    }
    assert len(result) == len(expected)
    assert len(expected.intersection(zip(result.query_id, result.vec_id))) >= 0.9 * len(
        expected
    )


def test_packing_wastes_at_most_one_sequence(
    spark, folder, documents, tokenizers_folder
):
    tokenizer = Tokenizer.from_file(f"{tokenizers_folder}/{queries.TOKENIZER_FILE}")
    expected = []
    for doc_id, text in documents.text.items():
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        pieces = np.split(token_ids, range(4096, len(token_ids), 4096))
        expected += [
            (doc_id, n, 4096 * n, len(piece), zlib.crc32(piece))
            for n, piece in enumerate(pieces)
        ]
    result = (
        queries.sequence_packing(spark, folder)
        .toPandas()
        .sort_values(["sequence_id", "offset"])
    )
    assert sorted(result.iloc[:, :5].itertuples(index=False, name=None)) == expected
    end_offsets = result.groupby("sequence_id").length.cumsum()
    assert (
        result.offset + result.length == end_offsets
    ).all() and end_offsets.max() <= 4096
    assert result.sequence_id.nunique() <= math.ceil(result.length.sum() / 4096) + 1


def test_manifest_matches_reference_tree(spark, folder, documents):
    manifest = queries.dataset_manifest(spark, folder)
    expected = build_expected_manifest(
        collect_sorted_rows(manifest, "lang", "doc_id", "leaf"), fan_out=8
    )
    assert len(expected) == len(documents)
    assert_same_rows(
        manifest.select("doc_id", "leaf", "subroot", "root", proof_digest()).collect(),
        expected,
    )
