"""Tests for Merkle manifests against in-memory reference trees."""

from random import Random

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.llm.merkle import (
    MessageQueue,
    audit_manifest,
    build_manifest,
    compute_root_from_proof,
    is_complete,
    proof_digest,
    row_digest,
)
from fleetgauge.operators import joins
from fleetgauge.sources.scratch import materialize
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.llm.corpora import (
    CLASHING_COLUMNS,
    build_expected_manifest,
    compute_sha256,
    table,
    with_clashing_columns,
)

SCHEMA = "doc_id long, lang string, text string"


def leaves_of(documents: DataFrame) -> DataFrame:
    return documents.withColumn("leaf", row_digest("doc_id", "lang", "text")).drop(
        "text"
    )


def assert_manifest_matches_reference(spark, rows: list[tuple], fan_out: int) -> None:
    leaves = leaves_of(table(spark, rows, SCHEMA))
    manifest = build_manifest(leaves, "lang", "doc_id", fan_out)
    result = manifest.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        proof_digest(),
        compute_root_from_proof("leaf"),
    ).collect()
    expected = build_expected_manifest(
        collect_sorted_rows(leaves, "lang", "doc_id", "leaf"), fan_out
    )
    assert_same_rows(result, [(*row, row[3]) for row in expected])


@pytest.mark.parametrize(
    ("sizes", "fan_out"),
    [
        ({"en": 1}, 8),
        ({"en": 9}, 8),
        ({None: 1, "": 8, "en": 65, "é": 64, "😀": 2, chr(0xFFFD): 1}, 8),
        ({f"lang {i}": 1 + i for i in range(10)}, 3),
    ],
    ids=["lone leaf", "lone group", "uneven heights", "tall top tree"],
)
def test_digests_and_proofs_match_reference_tree(spark, sizes, fan_out):
    languages = [lang for lang, size in sizes.items() for _ in range(size)]
    ids = Random(1).sample(range(-500, 500), len(languages))
    assert_manifest_matches_reference(
        spark,
        [(doc_id, lang, f"text {doc_id}") for doc_id, lang in zip(ids, languages)],
        fan_out,
    )


def test_manifest_includes_null_ids_duplicate_ids_and_duplicate_rows(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    rows = [
        (None, "en", "a"),
        (None, None, None),
        (1, "en", "b"),
        (1, "en", ""),
        *[(2, "en", "same")] * 40,
    ]
    assert_manifest_matches_reference(spark, rows, fan_out=4)


def test_row_digest_encodes_field_boundaries_unambiguously(spark):
    long_text = "é" * 3_000_000
    rows = [(1, None, ""), (1, "-", "1:é"), (-20, "", None), (None, "en", long_text)]
    encoded = ["1:1-0:", "1:11:-4:1:é", "3:-200:-", f"-2:en6000000:{long_text}"]
    assert collect_sorted_rows(leaves_of(table(spark, rows, SCHEMA)), "leaf") == sorted(
        (compute_sha256(text),) for text in encoded
    )


def test_preserves_extra_columns_and_handles_empty_input(spark):
    extra_columns = ["name", "order", "stage", "tree", "width"]
    leaves = with_clashing_columns(
        leaves_of(table(spark, [(1, "en", "a"), (2, "de", "b")], SCHEMA))
    )
    leaves = leaves.withColumns(
        {name: F.lit(name) for name in [*extra_columns, "root"]}
    )
    manifest = build_manifest(leaves, "lang", "doc_id")
    assert manifest.columns == [
        "doc_id",
        "lang",
        "leaf",
        *CLASHING_COLUMNS,
        *extra_columns,
        "subroot",
        "root",
        "proof",
    ]
    assert all(
        row[3:-3] == (*CLASHING_COLUMNS, *extra_columns) and len(row.root) == 64
        for row in manifest.collect()
    )
    empty_manifest = build_manifest(leaves.limit(0), "lang", "doc_id")
    assert empty_manifest.collect() == [] and empty_manifest.dtypes == manifest.dtypes


def test_audit_reports_status_of_each_row(spark):
    original = [(doc_id, "en", f"text {doc_id}") for doc_id in range(1, 6)]
    manifest = materialize(
        build_manifest(leaves_of(table(spark, original, SCHEMA)), "lang", "doc_id")
    )
    # Simulate tampering: modify row 3, delete row 4, insert row 6, and modify both row 5 and its manifest entry.
    tampered = leaves_of(
        table(
            spark,
            [*original[:2], (3, "en", "TEXT 3"), (5, "en", "other"), (6, "en", "new")],
            SCHEMA,
        )
    )
    forged_leaf = F.when(
        F.col("doc_id") == 5, tampered.where("doc_id = 5").first().leaf
    ).otherwise(F.col("leaf"))
    statuses = audit_manifest(
        tampered,
        manifest.withColumn("leaf", forged_leaf),
        ["doc_id"],
        manifest.first().root,
    )
    assert collect_sorted_rows(statuses) == list(
        enumerate(["intact", "intact", "changed", "missing", "forged", "unlisted"], 1)
    )


def test_audit_counts_duplicates_and_matches_null_keys(spark):
    original = [
        (None, "en", "no id"),
        (1, "en", "once"),
        *[(2, "en", "thrice")] * 3,
        *[(3, None, None)] * 40,
    ]
    manifest = materialize(
        build_manifest(leaves_of(table(spark, original, SCHEMA)), "lang", "doc_id")
    )
    # Simulate tampering: duplicate row 1 and delete one copy of row 2.
    tampered = with_clashing_columns(
        leaves_of(table(spark, [*original[:2], original[1], *original[3:]], SCHEMA))
    )
    root = manifest.first().root
    statuses = audit_manifest(tampered, manifest, ["doc_id"], root)
    assert collect_sorted_rows(statuses) == [
        (None, "intact"),
        (1, "unlisted"),
        (2, "missing"),
        (3, "intact"),
    ]
    assert (
        audit_manifest(tampered.limit(0), manifest.limit(0), ["doc_id"], root).collect()
        == []
    )


@pytest.mark.parametrize(
    "sizes",
    [{"en": 1}, {None: 1, "de": 4, "en": 11, "fr": 3}],
    ids=["lone leaf", "uneven trees"],
)
def test_completeness_check_rejects_missing_or_duplicate_entries(spark, sizes):
    languages = [lang for lang, size in sizes.items() for _ in range(size)]
    leaves = leaves_of(
        table(
            spark, [(i // 2, lang, "twice") for i, lang in enumerate(languages)], SCHEMA
        )
    )
    manifest = build_manifest(leaves, "lang", "doc_id", fan_out=3)
    entries = manifest.orderBy("doc_id").collect()

    def is_complete_manifest(rows: list, root: str = entries[0].root) -> bool:
        return is_complete(spark.createDataFrame(rows, manifest.schema), root)

    assert is_complete_manifest(entries)
    assert not is_complete_manifest(entries, root=compute_sha256("another dataset"))
    assert not is_complete_manifest(entries[1:]) and not is_complete_manifest(
        entries[:-1]
    )
    assert not is_complete_manifest([entry for entry in entries if entry.lang != "en"])
    assert not is_complete_manifest([*entries, entries[-1]])
    assert not is_complete_manifest([*entries[:-2], entries[-1], entries[-1]])


@pytest.mark.parametrize(("reverse", "stages"), [(False, [1, 2, 3]), (True, [3, 2, 1])])
def test_queue_yields_stages_in_order_including_messages_posted_during_iteration(
    spark, reverse, stages
):
    queue, stage_counts = MessageQueue(reverse), []
    queue.post(table(spark, [(1,), (3,), (3,)], "stage int"), [3, 1])
    for stage, messages in queue:
        stage_counts.append((stage, messages.count()))
        if stage == stages[0]:
            queue.post(table(spark, [(2,)], "stage int"), [2])
    assert stage_counts == [(stage, 2 if stage == 3 else 1) for stage in stages]
