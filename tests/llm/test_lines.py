"""Tests for line deduplication against an in-memory reference implementation."""

from collections import defaultdict
from random import Random

import pytest

from fleetgauge.llm import lines
from fleetgauge.llm.frames import CountedFrame
from fleetgauge.llm.lines import build_keep_bitmaps, remove_repeated_lines
from fleetgauge.operators import joins
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.llm.corpora import CLASHING_COLUMNS, table, with_clashing_columns

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_dropped")


def deduplicate_lines_in_memory(
    texts: dict[int, str | None], min_documents: int, keep_first: bool, min_length: int
) -> list[tuple]:
    def normalize_line(line: str) -> str:
        return line.encode().strip().lower().decode()

    occurrences_by_key = defaultdict(list)
    for doc_id in sorted(texts):
        for position, line in enumerate((texts[doc_id] or "").split("\n")):
            occurrences_by_key[normalize_line(line)].append((doc_id, position))
    dropped = {
        occurrence
        for key, occurrences in occurrences_by_key.items()
        if len(key) >= min_length
        and len({doc_id for doc_id, _ in occurrences}) >= min_documents
        for occurrence in occurrences[keep_first:]
    }
    results = []
    for doc_id, text in sorted(texts.items()):
        all_lines = (text or "").split("\n")
        kept_lines = [
            line
            for position, line in enumerate(all_lines)
            if (doc_id, position) not in dropped
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(kept_lines),
                len(all_lines),
                len(all_lines) - len(kept_lines),
            )
        )
    return results


def build_edge_case_texts() -> dict[int, str | None]:
    rng = Random(3)
    common_lines = [
        "Menu",
        " MENU\r",
        "\tmenu\v\f",
        "",
        "  ",
        "École",
        "école",
        "\xa0menu",
        "\N{KELVIN SIGN}",
        "k",
        "😀",
    ]
    rare_lines = [f"line {i}" for i in range(150)]
    texts = {
        doc_id: "\n".join(
            rng.choices(common_lines * 20 + rare_lines, k=rng.randint(1, 30))
        )
        for doc_id in rng.sample(range(-100, 100), 120)
    }
    return texts | {
        200: None,
        201: "",
        202: "\n",
        203: "menu",
        204: "only here\nonly here",
        205: "menu\n",
    }


@pytest.mark.parametrize(
    ("min_documents", "keep_first", "min_length", "broadcast_rows"),
    [(1, True, 1, 10**6), (5, False, 1, 0), (4, True, 2, 0), (5, False, 0, 10**6)],
)
def test_line_deduplication_matches_reference(
    spark, monkeypatch, min_documents, keep_first, min_length, broadcast_rows
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    texts = build_edge_case_texts()
    cleaned = remove_repeated_lines(
        table(spark, texts.items()), min_documents, keep_first, min_length
    )
    assert collect_sorted_rows(cleaned, *RESULT_COLUMNS) == deduplicate_lines_in_memory(
        texts, min_documents, keep_first, min_length
    )


def test_min_documents_counts_distinct_documents_not_occurrences(spark):
    texts = [(1, "a\na\na\nb"), (2, "a\nb"), (3, "b")]
    cleaned = remove_repeated_lines(
        table(spark, texts), min_documents=3, keep_first=False
    )
    assert collect_sorted_rows(cleaned, *RESULT_COLUMNS) == [
        (1, "a\na\na", 4, 1),
        (2, "a", 2, 1),
        (3, "", 1, 1),
    ]


def test_bitmaps_are_run_length_encoded_and_omit_unchanged_documents(spark):
    texts = [(1, "x\ny"), (2, "x\ny\n1\n2\n3\n4\n5\nx\n6"), (3, "7\ny")]
    assert collect_sorted_rows(build_keep_bitmaps(table(spark, texts))) == [
        (2, 3, [0, 2, 5, 1]),
        (3, 1, [1, 1]),
    ]


def test_removes_alternating_duplicate_lines_from_long_text(spark):
    texts = {1: "again", 2: "\n".join(f"{i}\nagain" for i in range(150_000))}
    assert collect_sorted_rows(
        remove_repeated_lines(table(spark, texts.items())), *RESULT_COLUMNS
    ) == deduplicate_lines_in_memory(texts, 1, True, 1)


def test_skewed_line_key_is_salted_across_tasks(spark):
    documents = spark.range(6000).selectExpr(
        "id AS doc_id", "concat('footer\n', id, '\n', -id - 1) AS text"
    )
    salted_counts = (
        lines._salt_skewed_keys(CountedFrame.of(lines._hash_lines(documents, 1)))
        .groupBy("key_high", "part")
        .count()
    )
    assert salted_counts.selectExpr("max(count)").first()[0] < 1000
    assert collect_sorted_rows(
        build_keep_bitmaps(documents), "doc_id", "keep_runs"
    ) == [(doc_id, [0, 1]) for doc_id in range(1, 6000)]


def test_handles_edge_case_rows_and_clashing_columns(spark):
    documents = with_clashing_columns(
        table(spark, [(1, "a"), (1, "a"), (2, "a\nb"), (2, None), (None, "b")])
    )
    documents = documents.selectExpr(
        "*", "'old' AS n_dropped", "'own' AS keep_runs", "'own' AS position"
    )
    cleaned = remove_repeated_lines(documents)
    assert cleaned.columns == [
        "doc_id",
        *CLASHING_COLUMNS,
        "keep_runs",
        "position",
        *RESULT_COLUMNS[1:],
    ]
    assert collect_sorted_rows(cleaned, *RESULT_COLUMNS, "keep_runs") == [
        (1, "a", 1, 0, "own"),
        (2, "b", 2, 1, "own"),
    ]
    assert remove_repeated_lines(documents.limit(0)).collect() == []


def test_plan_sorts_only_hashes_and_has_no_python_udfs(spark, written_plans):
    result_plan = get_physical_plan(
        remove_repeated_lines(table(spark, build_edge_case_texts().items()))
    )
    (sort_plan,) = (plan for plan in written_plans if "rangepartitioning" in plan)
    assert "text" not in sort_plan and "hashpartitioning" not in sort_plan
    assert not any(
        keyword in plan
        for plan in [*written_plans, result_plan]
        for keyword in ("Python", "Arrow", "Pandas")
    )
