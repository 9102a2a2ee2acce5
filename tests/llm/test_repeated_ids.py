"""Tests that deduplication keeps one row per id, at a cost that scales with the number of duplicates."""

import pytest

from fleetgauge.llm.frames import deduplicate_by_key
from fleetgauge.operators import joins
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import table, with_clashing_columns

ROWS = [
    (1, "a"),
    (1, "c"),
    (1, None),
    (2, None),
    (2, None),
    (3, "z"),
    (None, "y"),
    *[(4, "hot")] * 500,
]


@pytest.mark.parametrize("broadcast_rows", [0, 1000])
def test_keeps_max_text_per_id(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    documents = with_clashing_columns(table(spark, ROWS))
    deduplicated = deduplicate_by_key(documents, "doc_id", "text")
    assert deduplicated.dtypes == documents.dtypes
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (1, "c"),
        (2, None),
        (3, "z"),
        (4, "hot"),
    ]


def test_unique_rows_are_not_shuffled_when_few_ids_are_duplicated(spark):
    plan = get_physical_plan(deduplicate_by_key(table(spark, ROWS), "doc_id", "text"))
    assert "LeftAnti" in plan and "hashpartitioning" not in plan
