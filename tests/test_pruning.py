"""Loads and reports read only the tables and the daily or weekly partitions they need."""

import re
from functools import partial

import pytest
from pyspark.sql import DataFrameWriter

from fleetgauge.history import loads, records, reports
from fleetgauge.history.publishing import build_standard_report
from fleetgauge.history.tables import (
    FILE_HISTORY,
    INDEX_HISTORY,
    LATEST_FILES,
    QUARANTINE,
)
from fleetgauge.plans.specifications import build_reference_sql
from fleetgauge.session import run_concurrently
from fleetgauge.sources import ingest
from fleetgauge.sources import store as store_module
from fleetgauge.sources.exports import ExportError, Exports
from fleetgauge.sources.ingest import ingest_parquet, init_landing_buckets
from fleetgauge.sources.store import Transaction, Store
from fleetgauge.streaming import files, usage
from fleetgauge.streaming.feeds import run_available_now, read_export_stream
from tests.comparison import assert_matches_sql, get_physical_plan, collect_sorted_rows
from tests.fleets import day


def cells_of(folders, table) -> set[tuple[str, str]]:
    """Parse the (week, bucket) partitions of `table` from the given folder paths."""
    return {
        tuple(folder.rpartition("=")[2].split("_"))
        for folder in folders
        if folder.startswith(f"{table.name}/")
    }


@pytest.mark.parametrize("small_table_bytes", [0, 10**9], ids=["large", "small"])
def test_upsert_prunes_weeks_before_earliest_server_start_per_bucket(
    spark, fleet, tmp_path, opened_folders, monkeypatch, small_table_bytes
):
    monkeypatch.setattr(store_module, "SMALL_TABLE_BYTES", small_table_bytes)
    store = Store(spark, str(tmp_path / "store"), buckets=64)

    def add_capture(capture_day: int, started: int, server: int) -> None:
        table = fleet.capture(capture_day, started, server).database().table()
        table.index(user_seeks=capture_day).index(f"ONLY_ON_{capture_day}", 3)

    for capture_day in (1, 8, 15, 22):
        add_capture(capture_day, started=capture_day - 1, server=1)
        add_capture(capture_day, started=0 if capture_day == 1 else 7, server=2)
    loads.load_all_indexes(store, fleet.export())
    add_capture(23, started=21, server=1)
    add_capture(23, started=7, server=2)
    opened_folders.clear()
    loads.load_all_indexes(store, fleet.export())

    partitions = cells_of(opened_folders, INDEX_HISTORY)
    first_weeks = [
        min(week for week, other_bucket in partitions if other_bucket == bucket)
        for bucket in {partition[1] for partition in partitions}
    ]
    assert sorted(first_weeks) == ["2024-02-05", "2024-02-19"]
    updated_df = store.read(INDEX_HISTORY).where("user_seeks = 23")
    assert collect_sorted_rows(updated_df, "server_id", "index_metrics_checks") == [
        (1, 2),
        (2, 4),
    ]


def test_upsert_matches_row_checked_before_server_start_time(fleet, store):
    fleet.capture(1, started=0).database().table().index(user_seeks=1)
    for capture_day in (9, 10):
        fleet.capture(capture_day, started=20).database().table().index(
            user_seeks=capture_day
        )
        loads.load_all_indexes(store, fleet.export())
    assert collect_sorted_rows(
        store.read(INDEX_HISTORY), "user_seeks", "index_metrics_checks"
    ) == [(1, 1), (10, 2)]


@pytest.mark.parametrize(
    ("writer", "feed", "state"),
    [
        (usage.lifetime_usage_writer, "index_usage", usage.UPTIME_USAGE),
        (files.growth_events_writer, "database_files", files.FILE_SIZE_STEPS),
    ],
    ids=["lifetime usage", "file growth"],
)
def test_streams_prune_earlier_week_partitions(
    spark, fleet, store, tmp_path, opened_folders, monkeypatch, writer, feed, state
):
    monkeypatch.setattr(store_module, "SMALL_TABLE_BYTES", 0)
    for capture_days in [(1, 8, 15, 22), (23,)]:
        for capture_day in capture_days:
            fleet.capture(
                capture_day, started=min(capture_day, 22) - 1
            ).database().file(128 * capture_day).table().index(user_seeks=capture_day)
        exports = fleet.export()
        opened_folders.clear()
        args = [store, exports] if feed == "index_usage" else [store]
        run_available_now(
            writer(read_export_stream(spark, feed, exports.path(feed)), *args),
            str(tmp_path / "checkpoint"),
        )
    assert min(cells_of(opened_folders, state))[0] == "2024-02-19"


def test_capture_nine_days_late_scans_one_extra_partition(fleet, store, monkeypatch):
    for capture_day in range(1, 10):
        fleet.capture(capture_day).database().file().table().index(
            user_seeks=capture_day
        )
    with store.change() as txn:
        loads.stage_fleet(txn, fleet.export(by_day=True))
    fleet.capture(10).database().file().table().index(user_seeks=10)
    fleet.capture(1, server=2, exported=10).database().file().table().index(
        user_seeks=1
    )
    scanned_partitions = set()
    original_scan = Exports.scan

    def scan_spy(exports: Exports, table: str):
        df = original_scan(exports, table)
        scanned_partitions.update(
            (table, file.split("/")[-2])
            for file in df.inputFiles()
            if table != "server_info"
        )
        return df

    monkeypatch.setattr(Exports, "scan", scan_spy)
    with store.change() as txn:
        loads.stage_fleet(txn, fleet.export(by_day=True))
    assert {partition for _, partition in scanned_partitions} == {
        "capture_day=2024-02-01",
        "capture_day=2024-02-10",
    }
    assert collect_sorted_rows(
        store.read(INDEX_HISTORY), "server_id", "index_metrics_checks"
    ) == [(1, 10), (2, 1)]
    assert store.read(FILE_HISTORY).count() == 11


def test_catch_up_load_pushes_down_pending_id_filters(fleet, store, written_plans):
    for server in (7, 8):
        fleet.capture(1, server=server).database("Shop").table().index(user_seeks=1)
    fleet.capture(1, server=8).database("Crm", 6).table().index(user_seeks=1)
    exports = fleet.export()
    loads.load_all_indexes(store, exports, exclude=["crm"])
    written_plans.clear()
    loads.load_all_indexes(store, exports)
    scans = [
        line
        for plan in written_plans
        for line in plan.splitlines()
        if re.search("FileScan.*object_id", line)
    ]
    export_scans = [scan for scan in scans if exports.folder in scan]
    assert export_scans
    assert all(
        "EqualTo(server_id,8)" in scan and "EqualTo(database_id,6)" in scan
        for scan in export_scans
    )
    assert store.read(INDEX_HISTORY).count() == 3


def test_current_file_sizes_report_reads_only_latest_files_table(
    fleet, store, opened_folders
):
    for capture_days in [range(1, 60, 3), (70,), (65,)]:
        for capture_day in capture_days:
            fleet.capture(capture_day).database().file(128 * capture_day).file(
                128, file_id=2 + (capture_day == 65)
            )
        loads.load_all_files(store, fleet.export())
    opened_folders.clear()
    sizes = build_standard_report(store.snapshot(), "current_file_sizes")
    assert [folder.partition("/")[0] for folder in opened_folders] == [
        LATEST_FILES.name
    ]
    assert collect_sorted_rows(store.read(LATEST_FILES), "file_id", "capture_date") == [
        (1, day(70)),
        (2, day(70)),
        (3, day(65)),
    ]
    assert collect_sorted_rows(sizes) == collect_sorted_rows(
        reports.file_sizes(store.read(FILE_HISTORY))
    )


def test_missing_latest_files_table_falls_back_to_history_and_is_rebuilt_on_next_load(
    fleet, store
):
    fleet.capture(1).database().file().file(file_id=2)
    loads.load_all_files(store, fleet.export())
    txn = Transaction(store.snapshot())
    del txn.after.tables[LATEST_FILES.name]
    txn.commit()
    assert build_standard_report(store.snapshot(), "current_file_sizes").count() == 2
    fleet.capture(2).database().file()
    loads.load_all_files(store, fleet.export())
    assert collect_sorted_rows(store.read(LATEST_FILES), "file_id", "capture_date") == [
        (1, day(2)),
        (2, day(1)),
    ]


def test_single_scan_populates_file_history_and_quarantine(
    spark, mixed_folder, store, written_plans
):
    exports = Exports(spark, mixed_folder)
    loads.load_all_files(store, exports)
    for table in ("database_files", "master_files"):
        assert "".join(written_plans).count(exports.path(table)) == 1
    quarantine_sql = f"SELECT * FROM ({build_reference_sql('quarantined_rows')}) WHERE history_name = 'file'"
    assert assert_matches_sql(store.read(QUARANTINE), quarantine_sql, mixed_folder) > 0
    assert all(
        f"/{QUARANTINE.name}/" in file for file in store.read(QUARANTINE).inputFiles()
    )
    assert store.unused_folders() == []


def test_nightly_build_from_bucketed_exports_avoids_catalog_shuffles(
    spark, fleet, tmp_path
):
    landed = Exports(spark, str(tmp_path / "landed here"))
    init_landing_buckets(landed, 3)
    for capture_day in (1, 2):
        for server in range(4):
            database = fleet.capture(capture_day, server=server).database()
            for object_id in range(3):
                database.table(f"T{object_id}", object_id).index(
                    user_seeks=capture_day
                ).index("PK", 1, "bc")
        source = fleet.export()
        run_concurrently(
            spark,
            *(
                partial(ingest_parquet, landed, name, source.path(name))
                for name in loads.INDEX_SOURCE_TABLES
            ),
        )

    def get_shuffle_keys(exports: Exports) -> list[str]:
        return re.findall(
            r"Exchange hashpartitioning\((.*)\)",
            get_physical_plan(records.index_history(exports)),
        )

    latest_exports = landed.newest()
    assert [
        keys
        for keys in get_shuffle_keys(latest_exports)
        if re.search("index_id|column_id", keys)
    ]
    assert not [
        keys
        for keys in get_shuffle_keys(latest_exports.by_bucket())
        if re.search("index_id|column_id", keys)
    ]
    assert collect_sorted_rows(
        records.index_history(latest_exports.by_bucket())
    ) == collect_sorted_rows(records.index_history(source.newest()))
    assert spark.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"
    with pytest.raises(ExportError, match="have 3 buckets and cannot get 4"):
        init_landing_buckets(landed, 4)
    with pytest.raises(ExportError, match="have no buckets"):
        init_landing_buckets(source, 4)


def test_bucketed_ingest_deduplicates_with_single_shuffle(
    spark, fleet, tmp_path, monkeypatch
):
    fleet.capture(1).database().table().index().index("PK", 1)
    df = fleet.export().raw("db_indexes")
    landed = Exports(spark, str(tmp_path / "landed"))
    plans = []
    original_insert = DataFrameWriter.insertInto

    def insert_spy(writer: DataFrameWriter, name: str) -> None:
        plans.append(get_physical_plan(writer._df))
        original_insert(writer, name)

    monkeypatch.setattr(DataFrameWriter, "insertInto", insert_spy)
    init_landing_buckets(landed, 3)
    for _ in range(2):
        ingest.append_new_rows(landed, "db_indexes", df.union(df))
    assert plans[0].count("Exchange") == 1
    assert collect_sorted_rows(landed.raw("db_indexes")) == collect_sorted_rows(df)


def test_bucket_count_scales_with_catalog_size(spark, fleet, configure, monkeypatch):
    configure({"spark.sql.shuffle.partitions": "1000"})
    fleet.capture(1).database().table().index()
    source = fleet.export()
    assert ingest.estimate_bucket_count(source) == spark.sparkContext.defaultParallelism
    monkeypatch.setattr(ingest, "BUCKET_BYTES", 1)
    assert ingest.estimate_bucket_count(source) == 1000
