"""Tests that source mixing meets its targets and splits quotas exactly across shards."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from fleetgauge.llm import mixing
from tests.comparison import collect_sorted_rows
from tests.llm.corpora import table, with_clashing_columns

SCHEMA = "doc_id long, source string, size long"


def test_excess_allocation_of_capped_sources_is_redistributed():
    sizes = {"a": 10, "b": 100, "c": 890, "d": 0, None: 5}
    weights = {"a": 5, "b": 2, "c": 1, "d": 5}
    assert mixing.allocate_by_weight(sizes, weights, 1000, 3) == pytest.approx(
        {"a": 30, "b": 300, "c": 670, "d": 0, None: 0}
    )
    assert mixing.allocate_by_weight(sizes, weights, 330, 3) == pytest.approx(
        {"a": 30, "b": 200, "c": 100, "d": 0, None: 0}
    )


def test_shard_ranges_are_disjoint_and_sum_to_quotas():
    quotas = np.array([7000, 0, 2990, 13])
    shards = range(37)
    shard_ids, starts, counts = map(
        np.array, zip(*mixing.split_quotas(quotas, shards, shards, seed=1))
    )
    assert shard_ids.tolist() == list(shards)
    assert (starts + counts == counts.cumsum(axis=0)).all() and (
        counts.sum(axis=0) == quotas
    ).all()
    assert np.ptp(counts.sum(axis=1)) <= 1
    assert 3 < counts[:, 0].std() < 12
    subset_counts = [
        shard_counts
        for *_, shard_counts in mixing.split_quotas(
            quotas, shards, range(20, 23), seed=1
        )
    ]
    assert np.array_equal(subset_counts, counts[20:23])


def test_mix_meets_targets_with_balanced_shuffled_shards_regardless_of_partitioning(
    spark, configure
):
    rng = Random(1)
    rows = [
        (n, rng.choice(["hot", "hot", "hot", "small", None]), rng.randint(1, 40))
        for n in range(1500)
    ]
    documents = table(spark, rows, SCHEMA)
    targets = {"hot": 6000, "small": 15_000, None: 9000}
    mixed = mixing.mix_documents(
        documents, targets, shard_size=5000, block_size=100
    ).collect()
    for source, target in targets.items():
        assert (
            abs(sum(row.size for row in mixed if row.source == source) - target) <= 20
        )
        draw_counts = Counter(row.doc_id for row in mixed if row.source == source)
        assert (
            np.ptp(
                [draw_counts[n] for n, doc_source, _ in rows if doc_source == source]
            )
            <= 1
        )
    assert len({(row.doc_id, row.repeat) for row in mixed}) == len(mixed)
    for shard in range(6):
        shard_rows = [row for row in mixed if row.shard == shard]
        assert [row.position for row in shard_rows] == list(range(len(shard_rows)))
        assert sum(row.size for row in shard_rows) == pytest.approx(5000, rel=0.1)
        assert (
            sum(a.source != b.source for a, b in zip(shard_rows, shard_rows[1:]))
            > len(shard_rows) / 3
        )
    configure({"spark.sql.shuffle.partitions": "9"})
    repartitioned_mix = mixing.mix_documents(
        documents.repartition(3), targets, shard_size=5000, block_size=100
    )
    assert set(repartitioned_mix.collect()) == set(mixed)


def test_each_shard_samples_its_quota_from_permuted_pools(spark):
    documents = table(
        spark, [(n, "a" if n < 200 else "b", 10) for n in range(270)], SCHEMA
    )
    plan = mixing.plan_mix(
        documents, {"a": 900, "b": 1600}, shard_size=500, block_size=50, seed=3
    )
    ordered_rows = documents.orderBy(F.xxhash64("doc_id", F.lit(3))).collect()
    pools, expected = mixing.SourcePools.of([2000, 700], [900, 1600], 50, seed=3), []
    for shard, starts, counts in mixing.split_quotas(
        np.array([18, 32]), range(5), range(5), seed=3
    ):
        for pool, source in enumerate("ab"):
            ids = [row.doc_id for row in ordered_rows if row.source == source]
            for draw in range(starts[pool], starts[pool] + counts[pool]):
                repeat, index = divmod(draw, len(ids) // 5)
                (stride,), (shift,) = pools.permutation(
                    np.array([pool]), np.array([repeat])
                )
                block = (index * stride + shift) % (len(ids) // 5)
                expected += [
                    (shard, doc_id, repeat) for doc_id in ids[5 * block : 5 * block + 5]
                ]
    assert collect_sorted_rows(plan, "shard", "doc_id", "repeat") == sorted(expected)
    assert Counter(shard for shard, _, _ in expected) == dict.fromkeys(range(5), 50)
    unpermuted_ids = {
        row.doc_id for row in [row for row in ordered_rows if row.source == "a"][:90]
    }
    assert {doc_id for _, doc_id, _ in expected if doc_id < 200} != unpermuted_ids


def test_exact_mix_meets_targets_by_truncating_at_most_one_draw_per_source(spark):
    rng = Random(2)
    rows = [
        (n, rng.choice(["hot", "hot", None]), rng.choice([0, 3, 40, 5000]))
        for n in range(60)
    ]
    targets = {"hot": 7094.4, None: 50_000.6, "single": 250, "slight": 0.2}
    documents = table(spark, [*rows, (60, "single", 100), (61, "slight", 9)], SCHEMA)
    mixed = mixing.mix_documents(
        documents, targets, shard_size=10_000, block_size=100, exact=True
    ).collect()
    for source, target in targets.items():
        source_rows = [row for row in mixed if row.source == source]
        assert sum(row.taken for row in source_rows) == round(target)
        assert sum(row.taken != row.size for row in source_rows) <= 1
    assert sorted((row.repeat, row.taken) for row in mixed if row.doc_id == 60) == [
        (0, 100),
        (1, 100),
        (2, 50),
    ]


def test_partial_draws_are_truncated_at_word_boundaries(spark):
    text = " \u00e9t\u00e9\t\U0001f600  c\u00a0d\ne "
    long_text = "word " * 100_000
    rows = [
        (1, "a", 4, text),
        (2, "b", 100_000, long_text),
        (3, "c", 2, None),
        (4, "d", 0, ""),
    ]
    documents = with_clashing_columns(table(spark, rows, f"{SCHEMA}, text string"))
    mixed = mixing.truncate_partial_draws(
        mixing.mix_documents(
            documents, {"a": 7, "b": 70_000, "c": 1, "d": 1}, exact=True
        )
    )
    assert collect_sorted_rows(mixed, "doc_id", "repeat", "text") == [
        (1, 0, text),
        (1, 1, text.removesuffix("\ne ")),
        (2, 0, " ".join(["word"] * 70_000)),
        (3, 0, None),
    ]


@pytest.mark.parametrize("exact", [False, True])
def test_handles_edge_case_rows(spark, exact):
    rows = [
        (1, "a", 10),
        (1, "a", 10),
        (None, "a", 9),
        (2, "empty", None),
        (3, "empty", -4),
        (4, "unasked", 5),
    ]
    documents = with_clashing_columns(table(spark, [*rows, (5, "huge", 10**7)], SCHEMA))
    mixed = mixing.mix_documents(
        documents, {"a": 30, "empty": 5, "absent": 5, "huge": 10**7}, exact=exact
    )
    assert collect_sorted_rows(mixed, "doc_id", "repeat", "lot") == [
        (1, 0, "lot"),
        (1, 1, "lot"),
        (1, 2, "lot"),
        (5, 0, "lot"),
    ]
    assert dict(mixed.dtypes)["shard"] == "bigint"


@pytest.mark.parametrize("exact", [False, True])
def test_empty_input_returns_no_rows(spark, exact):
    assert (
        mixing.mix_documents(table(spark, [], SCHEMA), {"a": 5}, exact=exact).collect()
        == []
    )


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 1)
    with pytest.raises(ValueError, match="more than 1 sources"):
        mixing.compute_source_sizes(table(spark, [(1, "a", 1), (2, "b", 1)], SCHEMA))


def test_rejects_block_size_that_produces_too_many_blocks(spark):
    with pytest.raises(ValueError, match="block_size of at least 20000"):
        mixing.plan_mix(
            table(spark, [(1, "a", 10**13)], SCHEMA), {"a": 5}, block_size=4096
        )
