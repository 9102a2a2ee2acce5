"""Membership filters over large key sets have no false negatives and are much smaller than the keys."""

import re

import pytest
from pyspark.sql import functions as F

from fleetgauge.operators import joins, membership
from fleetgauge.sources import store as store_module
from fleetgauge.sources.schemas import TableSchema
from fleetgauge.sources.store import StoredTable
from tests.comparison import collect_sorted_rows

NUM_KEYS = 30_000


@pytest.mark.parametrize(
    ("broadcast_rows", "most_strays"),
    [(10**6, 0.03), (2000, 0.3)],
    ids=["roomy", "tight"],
)
def test_hash_filter_splits_rows_without_false_negatives(
    spark, monkeypatch, broadcast_rows, most_strays
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", broadcast_rows)
    df = spark.range(2 * NUM_KEYS).selectExpr("sha1(string(id)) AS name", "id")
    batch_df = df.where(f"id < {NUM_KEYS}").selectExpr("int(id) AS id", "name")
    key_filter = membership.build_batch_filter(batch_df, ["id", "name"])
    candidate_ids, unmatched_ids = (
        [row.id for row in split_df.collect()]
        for split_df in membership.split(df, key_filter)
    )
    assert sorted(candidate_ids + unmatched_ids) == list(range(2 * NUM_KEYS))
    assert min(unmatched_ids) >= NUM_KEYS
    assert len(candidate_ids) < NUM_KEYS * (1 + most_strays)
    assert key_filter.pages.select(F.explode("_words")).count() <= min(
        broadcast_rows, NUM_KEYS / 4
    )


def test_split_falls_back_to_server_ids_when_keys_would_saturate_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 16)
    df = spark.range(4000).selectExpr("id % 2 AS server_id", "id")
    splits = membership.split_by_batch_keys(df, df.where("id % 4 = 0"), ["id"])
    assert [
        collect_sorted_rows(split_df.groupBy("server_id").count())
        for split_df in splits
    ] == [[(0, 2000)], [(1, 2000)]]


def test_large_upsert_does_not_broadcast_keys(spark, store, monkeypatch, written_plans):
    monkeypatch.setattr(store_module, "SMALL_TABLE_BYTES", 0)
    table = StoredTable("tallies", TableSchema("name string, tally bigint", ["name"]))
    for start_id in (0, NUM_KEYS // 2):
        batch_df = spark.range(start_id, start_id + NUM_KEYS).selectExpr(
            "sha1(string(id)) AS name", "1L AS tally"
        )
        with store.change() as txn:
            txn.upsert(
                table,
                batch_df,
                lambda df: df.groupBy("name").agg(F.sum("tally").alias("tally")),
            )
    assert collect_sorted_rows(store.read(table).groupBy("tally").count()) == [
        (1, NUM_KEYS),
        (2, NUM_KEYS // 2),
    ]
    broadcasts = re.findall("BroadcastExchange.*", "".join(written_plans))
    assert broadcasts and "string" not in "".join(broadcasts)
