"""Tests that the store commits atomically and rewrites only the affected partitions."""

from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from fleetgauge.sources import store as store_module
from fleetgauge.sources.schemas import TableSchema
from fleetgauge.sources.scratch import materialize, shared_root
from fleetgauge.sources.store import (
    BUCKETS_SETTING,
    UNDATED,
    StorePartition,
    Transaction,
    StoredTable,
    StoreError,
)
from tests.comparison import collect_sorted_rows

SEEN = StoredTable(
    "seen", TableSchema("name string, last_day date", ["name"]), "last_day"
)
JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 5)
MARCH = date(2024, 3, 4)

VISITED = StoredTable(
    "visited",
    TableSchema("server_id bigint, last_day date", ["server_id"]),
    "last_day",
    by_server=True,
)


def get_partition_weeks(partitions) -> set[str]:
    """Return the distinct weeks of the given partitions."""
    return {partition.week for partition in partitions}


@pytest.fixture
def seen(spark):
    """Return a factory that builds a ``SEEN`` DataFrame from ``name=date`` keyword arguments."""
    return lambda **dates_by_name: spark.createDataFrame(
        list(dates_by_name.items()), SEEN.schema.ddl
    ).coalesce(1)


def latest(rows):
    """Return the latest ``last_day`` for each name."""
    return rows.groupBy("name").agg(F.max("last_day").alias("last_day"))


def test_missing_table_reads_as_empty_with_schema(store):
    assert store.read(SEEN).dtypes == [("name", "string"), ("last_day", "date")]
    assert store.read(SEEN).isEmpty()


def test_writes_are_visible_only_after_commit(store, seen):
    with store.change() as txn:
        txn.append(SEEN, seen(a=JANUARY))
    first_version_df = store.read(SEEN)
    with store.change() as txn:
        txn.replace(SEEN, seen(b=MARCH))
        assert collect_sorted_rows(store.read(SEEN)) == [("a", JANUARY)]
    assert collect_sorted_rows(store.read(SEEN)) == [("b", MARCH)]
    assert (
        collect_sorted_rows(first_version_df)
        == collect_sorted_rows(store.snapshot(1).read(SEEN))
        == [("a", JANUARY)]
    )


def test_failed_or_empty_transaction_creates_no_version(store, seen):
    with store.change() as txn:
        txn.create(SEEN)
    with pytest.raises(InterruptedError), store.change() as txn:
        txn.append(SEEN, seen(a=JANUARY))
        raise InterruptedError
    with store.change() as txn:
        txn.append(SEEN, seen())
    assert store.versions() == [1]
    assert store.read(SEEN).isEmpty()


def test_conflicting_commit_is_rejected(store, seen):
    stale_txn = Transaction(store.snapshot())
    stale_txn.append(SEEN, seen(a=JANUARY))
    with store.change() as txn:
        txn.append(SEEN, seen(b=MARCH))
    with pytest.raises(StoreError, match="another job"):
        stale_txn.commit()
    assert collect_sorted_rows(store.read(SEEN)) == [("b", MARCH)]


def test_incompatible_schema_change_is_rejected(store):
    with store.change() as txn:
        txn.create(SEEN)
    with pytest.raises(StoreError, match="another schema"), store.change() as txn:
        txn.create(StoredTable(SEEN.name, TableSchema("name string")))


@pytest.mark.parametrize(
    ("small_table_bytes", "untouched"), [(0, {str(JANUARY)}), (10**9, set())]
)
def test_upsert_into_large_table_skips_unaffected_partitions(
    store, seen, monkeypatch, small_table_bytes, untouched
):
    monkeypatch.setattr(store_module, "SMALL_TABLE_BYTES", small_table_bytes)
    with store.change() as txn:
        txn.upsert(SEEN, seen(gone=JANUARY, moved=FEBRUARY, stayed=FEBRUARY), latest)
    with store.change() as txn:
        txn.upsert(SEEN, seen(moved=MARCH, new=MARCH), latest)
    assert collect_sorted_rows(store.read(SEEN)) == [
        ("gone", JANUARY),
        ("moved", MARCH),
        ("new", MARCH),
        ("stayed", FEBRUARY),
    ]
    assert (
        get_partition_weeks(txn.after.cells(SEEN) - txn.changed_cells(SEEN))
        == untouched
    )


def test_upsert_merges_only_matching_keys_and_keeps_original_bucket_count(
    spark, store, configure, monkeypatch
):
    monkeypatch.setattr(store_module, "SMALL_TABLE_BYTES", 0)
    merge_inputs = []

    def merge(rows):
        merge_inputs.extend(collect_sorted_rows(rows))
        return rows.groupBy("server_id").agg(F.max("last_day").alias("last_day"))

    for num_buckets, servers_df, last_day in [
        ("4", spark.range(40), JANUARY),
        ("9", spark.range(7, 8), MARCH),
    ]:
        configure({BUCKETS_SETTING: num_buckets})
        with store.change() as txn:
            txn.upsert(
                VISITED,
                servers_df.select("id", F.lit(last_day)).toDF(*VISITED.schema.columns),
                merge,
            )
    assert merge_inputs == [(7, JANUARY), (7, MARCH)]
    assert collect_sorted_rows(store.read(VISITED)) == [
        (server, MARCH if server == 7 else JANUARY) for server in range(40)
    ]
    assert (len(txn.before.cells(VISITED)), len(txn.changed_cells(VISITED))) == (4, 2)


def test_rebucket_requires_all_tables(store):
    with store.change() as txn:
        txn.create(SEEN, VISITED)
    with pytest.raises(
        StoreError, match="because it holds visited"
    ), store.change() as txn:
        txn.rebucket(5, [SEEN])
    with store.change() as txn:
        txn.rebucket(5, [SEEN, VISITED])
    assert store.snapshot().buckets == 5


def test_schema_evolution_allows_appending_columns(spark, store, seen):
    evolved_table = StoredTable(
        SEEN.name, TableSchema(f"{SEEN.schema.ddl}, note string"), "last_day"
    )
    for table, df in [
        (SEEN, seen(a=JANUARY)),
        (evolved_table, seen(b=MARCH).withColumn("note", F.lit("new"))),
    ]:
        with store.change() as txn:
            txn.append(table, df)
    assert collect_sorted_rows(store.read(evolved_table)) == [
        ("a", JANUARY, None),
        ("b", MARCH, "new"),
    ]


def test_compaction_merges_and_sorts_only_fragmented_partitions(store, seen):
    for dates_by_name in ({"a": JANUARY, "d": MARCH}, {"c": MARCH, "b": MARCH}):
        with store.change() as txn:
            txn.append(SEEN, seen(**dates_by_name))
    with store.change() as compaction_txn:
        compaction_txn.compact(SEEN)
    with store.change() as txn:
        txn.compact(SEEN)
    assert store.versions() == [1, 2, 3]
    assert get_partition_weeks(compaction_txn.changed_cells(SEEN)) == {str(MARCH)}
    assert len(store.read(SEEN).inputFiles()) == 2
    assert [
        row.name
        for row in store.snapshot()
        .read(SEEN, [StorePartition(str(MARCH), 0)])
        .collect()
    ] == ["b", "c", "d"]


def test_partitions_are_pruned_by_time_range(store, seen):
    with store.change() as txn:
        txn.append(SEEN, seen(a=JANUARY, b=FEBRUARY, c=MARCH, d=None))
    sunday = datetime(2024, 2, 11, 23)
    assert get_partition_weeks(store.snapshot().cells(SEEN, since=sunday)) == {
        str(FEBRUARY),
        str(MARCH),
        UNDATED,
    }
    assert get_partition_weeks(store.snapshot().cells(SEEN, until=sunday)) == {
        str(JANUARY),
        str(FEBRUARY),
    }


def test_superseded_folders_are_listed_but_not_removed(store, seen):
    for day in (JANUARY, FEBRUARY, MARCH):
        with store.change() as txn:
            txn.replace(SEEN, seen(a=day))
    (unused_folder,) = map(Path, store.unused_folders(keep_versions=2))
    assert unused_folder.name == f"cell={JANUARY}_0"
    assert unused_folder.is_dir()


def test_scratch_tables_are_written_to_shared_folder(spark, seen):
    (file,) = materialize(seen(a=JANUARY)).inputFiles()
    assert shared_root(spark).removeprefix("file:") in file


def test_transaction_cleans_up_only_its_own_scratch_tables(store, seen):
    existing_df = materialize(seen(a=JANUARY))
    with store.change() as txn:
        scratch_df = materialize(existing_df)
        (scratch_file,) = scratch_df.inputFiles()
        txn.append(SEEN, scratch_df)
    assert not Path(scratch_file.removeprefix("file:")).exists()
    assert (
        collect_sorted_rows(store.read(SEEN))
        == collect_sorted_rows(existing_df)
        == [("a", JANUARY)]
    )


def test_cluster_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    assert (
        shared_root(
            SimpleNamespace(
                conf={"spark.checkpoint.dir": "/shared"}, sparkContext=context
            )
        )
        == "/shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(conf={}, sparkContext=context))
