"""Tests that Python UDFs evaluate each text once, regardless of downstream operations."""

import numpy as np
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.repeats import remove_repeated_passages
from fleetgauge.llm.toxicity import ToxicityModel, score_toxicity
from fleetgauge.sources.scratch import materialize
from tests.comparison import get_physical_plan

NON_TOXIC_MODEL = ToxicityModel(np.empty(0, np.uint64), np.empty(0), -1.0)


@pytest.fixture(scope="module")
def stored(spark) -> DataFrame:
    rows = [
        (1, "a b c d", "web"),
        (2, "x a b c d", "web"),
        (3, None, "web"),
        (4, "", "books"),
    ]
    return materialize(
        spark.createDataFrame(rows, "doc_id long, text string, source string")
    )


def test_score_filter_evaluates_udf_once_and_preserves_predicate_pushdown(stored):
    filtered = (
        score_toxicity(stored, NON_TOXIC_MODEL)
        .where("predicted = 0 AND source = 'web'")
        .select("doc_id", "score")
    )
    assert get_physical_plan(filtered).count("ArrowEvalPython") == 1
    assert "EqualTo(source,web)" in get_physical_plan(filtered)
    assert sorted(row.doc_id for row in filtered.collect()) == [1, 2, 3]


def test_scoring_preserves_column_pruning(stored):
    scores = score_toxicity(stored, NON_TOXIC_MODEL).select("doc_id", "score")
    assert "ReadSchema: struct<doc_id:bigint,text:string>" in get_physical_plan(scores)


def test_filtering_and_exploding_removed_spans_evaluates_udf_once(stored):
    spans = (
        remove_repeated_passages(stored, min_words=4)
        .where("removed_words > 0")
        .select("text", F.inline("removed_spans"))
    )
    assert get_physical_plan(spans).count("ArrowEvalPython") == 1
    assert spans.collect() == [("x", 1, 5)]
