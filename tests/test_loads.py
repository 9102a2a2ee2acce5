"""Loads process each capture exactly once, regardless of arrival order, duplicates or failures."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetgauge.history import loads, records, reports
from fleetgauge.history.nightly import run_collection
from fleetgauge.history.tables import (
    COLLECTION_RUNS,
    FILE_HISTORY,
    INDEX_HISTORY,
    QUARANTINE,
)
from fleetgauge.operators import joins
from fleetgauge.sources import store as store_module
from fleetgauge.sources.exports import ExportError
from fleetgauge.streaming.feeds import read_export_stream
from tests.comparison import collect_sorted_rows
from tests.fleets import day

CHECK_COLUMNS = [
    "user_seeks",
    "index_metrics_checks",
    "date_initially_checked",
    "date_last_checked",
]


def test_counters_are_overwritten_within_an_uptime_and_summed_across_uptimes(
    fleet, store
):
    for capture_day, start_day, seeks, fill_factor in [
        (1, 0, 10, 0),
        (2, 0, 25, 0),
        (3, 2.5, 4, 0),
        (4, 2.5, 1, 80),
    ]:
        fleet.capture(capture_day, start_day).database().table().index(
            user_seeks=seeks, fill_factor=fill_factor
        )
    fleet.capture(5, 2.5, is_complete=False).database().table().index(user_seeks=999)
    loads.load_all_indexes(store, fleet.export())
    history = store.read(INDEX_HISTORY)
    assert collect_sorted_rows(history, *CHECK_COLUMNS) == [
        (1, 1, day(4), day(4)),
        (4, 1, day(3), day(3)),
        (25, 2, day(1), day(2)),
    ]
    totals = reports.usage_with_totals(history)
    assert collect_sorted_rows(
        totals, "user_seeks", "total_user_seeks", "total_index_metrics_checks"
    ) == [(1, 1, 1), (4, 29, 3)]


@pytest.mark.parametrize("is_large", [False, True], ids=["small", "large"])
def test_late_capture_increments_check_count_and_duplicate_is_ignored(
    fleet, store, monkeypatch, is_large
):
    if is_large:
        monkeypatch.setattr(store_module, "SMALL_TABLE_BYTES", 0)
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    fleet.capture(20).database().table().index(user_seeks=25)
    loads.load_all_indexes(store, fleet.export())
    fleet.capture(1, exported=21).database().table().index(
        user_seeks=90, last_user_seek=day(1)
    )
    fleet.capture(20).database().table().index(user_seeks=25)
    loads.load_all_indexes(store, fleet.export())
    loads.load_all_indexes(store, fleet.exports)
    assert collect_sorted_rows(
        store.read(INDEX_HISTORY), *CHECK_COLUMNS, "last_user_seek"
    ) == [(25, 2, day(1), day(20), None)]
    assert store.versions() == [1, 2]


@settings(max_examples=4, deadline=None, database=None)
@given(
    st.dictionaries(
        st.tuples(st.sampled_from("abcd"), st.integers(1, 12)),
        st.tuples(st.none() | st.integers(0, 9), st.booleans()),
        min_size=15,
    )
)
def test_merging_in_two_arbitrary_batches_matches_ordered_replay(spark, checks):
    expected, rows = {}, []
    for (index_hash, capture_day), (seeks, is_early) in sorted(checks.items()):
        _, count, first_checked, _ = expected.get(
            index_hash, (None, 0, day(capture_day), None)
        )
        expected[index_hash] = (seeks, count + 1, first_checked, day(capture_day))
        rows.append(
            {
                "index_hash": index_hash,
                "is_early": is_early,
                **dict(
                    zip(CHECK_COLUMNS, (seeks, 1, day(capture_day), day(capture_day)))
                ),
            }
        )
    df = spark.createDataFrame(rows, f"{INDEX_HISTORY.schema.ddl}, is_early boolean")
    early_df, late_df = (
        df.where(F.col("is_early") == flag).drop("is_early") for flag in (True, False)
    )
    merged_df = records.merge_history(
        records.merge_history(early_df).unionByName(late_df)
    )
    assert collect_sorted_rows(merged_df, "index_hash", *CHECK_COLUMNS) == [
        (index_hash, *row) for index_hash, row in expected.items()
    ]


def test_database_restore_starts_new_history_row(fleet, store):
    fleet.capture(1).database().table().index(user_seeks=10)
    fleet.capture(2).restore("SHOP", day(1.5)).database().table().index(user_seeks=3)
    loads.load_all_indexes(store, fleet.export())
    assert collect_sorted_rows(
        store.read(INDEX_HISTORY), "user_seeks", "index_metrics_checks"
    ) == [(3, 1), (10, 1)]


def test_fleet_load_adds_only_rows_skipped_by_database_load(fleet, store):
    capture = fleet.capture(1)
    capture.database("Shop").table().index("PK", 1).index("IX", 2).index(
        "XML", 3, type_code=3
    )
    capture.database("Private", 6).table().index("HIDDEN")
    fleet.capture(1, server=2).database("Shop").table().index("ELSEWHERE", 1)
    exports = fleet.export()
    loads.load_database_indexes(store, exports, "SHOP", "clustered, xml", server_id=1)
    assert collect_sorted_rows(store.read(INDEX_HISTORY), "index_name") == [
        ("PK",),
        ("XML",),
    ]
    loads.load_all_indexes(store, exports, exclude=["private"])
    loaded = collect_sorted_rows(
        store.read(INDEX_HISTORY), "index_name", "index_metrics_checks"
    )
    assert loaded == [("ELSEWHERE", 1), ("IX", 1), ("PK", 1), ("XML", 1)]


def test_requested_loads_ignore_database_state_and_return_unmatched_requests(
    fleet, store
):
    capture = fleet.capture(1)
    capture.database("Offline", state_code=6).file().table().index("PK", 1).index(
        "IX", 2
    ).index(None, 0)
    capture.database("Unasked", 6).file().table().index("OTHER")
    for name, types in [
        ("OFFLINE", "CLUSTERED"),
        ("offline", "ALL,-HEAP"),
        ("Unasked ", "ALL"),
        (None, "ALL"),
    ]:
        fleet.request(name, types)
    exports = fleet.export()
    for load in (loads.load_requested_indexes, loads.load_requested_files):
        assert collect_sorted_rows(
            load(store, exports, exports.raw("load_requests")), "database_name"
        ) == [(None,), ("Unasked ",)]
    assert collect_sorted_rows(
        store.read(INDEX_HISTORY), "index_name", "index_metrics_checks"
    ) == [("IX", 1), ("PK", 1)]
    assert collect_sorted_rows(store.read(FILE_HISTORY), "database_name") == [
        ("Offline",)
    ]


def test_file_history_and_quarantine_appends_are_idempotent(fleet, store):
    capture = fleet.capture(9)
    capture.database("Shop").file()
    capture.database("Broken", 6).file(path=None, file_name=None)
    loads.load_database_files(store, fleet.export(), "shop")
    stored_files = set(store.read(FILE_HISTORY).inputFiles())
    fleet.capture(1, exported=10).database("Shop").file()
    loads.load_all_files(store, fleet.export())
    loads.load_all_files(store, fleet.exports)
    assert collect_sorted_rows(
        store.read(FILE_HISTORY), "capture_date", "load_run"
    ) == [(day(1), 2), (day(9), 1)]
    assert collect_sorted_rows(
        store.read(QUARANTINE), "database_id", "null_columns"
    ) == [(6, "file_name,file_location")]
    assert stored_files < set(store.read(FILE_HISTORY).inputFiles())
    assert store.versions() == [1, 2]


def test_unmatched_database_name_is_logged(fleet, store, caplog):
    fleet.capture(1).database().file()
    loads.load_database_files(store, fleet.export(), "Absent")
    assert "'Absent'" in caplog.text
    assert store.read(FILE_HISTORY).isEmpty()


def test_backfill_resumes_after_failure_between_writes(fleet, store, monkeypatch):
    for capture_day in (1, 2, 3):
        capture = fleet.capture(capture_day)
        capture.database().table().index(user_seeks=capture_day)
        capture.database("Empty", 6).table(schema_name=None).index()
    exports = fleet.export()
    backfill = loads.backfill_indexes(store, exports, steps=2)
    next(backfill)

    def failing_upsert(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(store_module.Transaction, "upsert", failing_upsert)
        next(backfill)
    assert collect_sorted_rows(store.read(INDEX_HISTORY), *CHECK_COLUMNS) == [
        (2, 2, day(1), day(2))
    ]
    assert list(loads.backfill_indexes(store, exports)) == [2]
    assert list(loads.backfill_indexes(store, exports)) == []
    assert collect_sorted_rows(store.read(INDEX_HISTORY), *CHECK_COLUMNS) == [
        (3, 3, day(1), day(3))
    ]
    assert collect_sorted_rows(loads.get_index_load_progress(store.snapshot())) == [
        (1, 5, 3, day(3), 1, 3),
        (1, 6, 3, day(3), 0, 0),
    ]
    assert (
        collect_sorted_rows(store.read(QUARANTINE), "null_columns")
        == [("schema_name",)] * 3
    )


def test_nightly_runs_respect_export_cutoff_and_are_idempotent(spark, fleet, store):
    fleet.capture(1).database().file().table().index("OLD")
    fleet.capture(2, exported=2.5).database().file().table().index("OLD").index(
        "NEW", 3
    )
    fleet.capture(2, server=2)
    folder = fleet.export().folder
    assert collect_sorted_rows(run_collection(spark, folder, store.path, day(2))) == [
        (day(2), 1, 1, day(1), 1, 0, 1),
        (day(2), 2, 1, day(2), 0, 0, 0),
    ]
    assert run_collection(spark, folder, store.path, day(2)).isEmpty()
    assert store.versions() == [1]
    assert collect_sorted_rows(run_collection(spark, folder, store.path, day(3))) == [
        (day(3), 1, 1, day(2), 1, 1, 1)
    ]
    assert store.read(COLLECTION_RUNS).count() == 3


def test_nightly_run_with_missing_exports_fails_before_writing(spark, tmp_path, store):
    with pytest.raises(ExportError, match="table index_usage is missing"):
        run_collection(spark, str(tmp_path), store.path, day(1))
    assert store.versions() == []


def test_missing_column_fails_all_loads_and_streams_before_writing(spark, fleet, store):
    fleet.capture(1).database().file().table().index(user_seeks=1000)
    fleet.request("Shop")
    exports = fleet.export()
    for table, column in [
        ("index_usage", "user_seeks"),
        ("database_files", "space_used"),
    ]:
        (file,) = Path(exports.path(table)).iterdir()
        pq.write_table(pq.read_table(file).drop_columns(column), file)
        with pytest.raises(
            ExportError, match=f"{table}.{column} should be bigint but is missing"
        ):
            read_export_stream(spark, table, exports.path(table))
    for load, *args in [
        (loads.load_all_indexes,),
        (loads.load_all_files,),
        (loads.load_database_indexes, "Shop"),
        (loads.load_database_files, "Shop"),
        (loads.load_requested_indexes, exports.raw("load_requests")),
        (loads.load_requested_files, exports.raw("load_requests")),
    ]:
        with pytest.raises(ExportError, match="but is missing"):
            load(store, exports, *args)
    assert store.versions() == []


def test_database_is_backfilled_once_no_longer_excluded(spark, fleet, store):
    capture = fleet.capture(1)
    for database_id, name in enumerate(["Shop", "Crm", "Hr"], start=5):
        capture.database(name, database_id).table().index()
    exports = fleet.export()
    assert list(loads.backfill_indexes(store, exports, exclude=["CRM", "hr"])) == [1]
    assert (
        list(loads.backfill_indexes(store, exports, exclude=["crm", "HR", "other"]))
        == []
    )
    assert list(loads.backfill_indexes(store, exports, exclude=["hr"])) == [2]
    assert collect_sorted_rows(store.read(INDEX_HISTORY), "database_name") == [
        ("Crm",),
        ("Shop",),
    ]
    run_summary = run_collection(spark, exports.folder, store.path, day(2))
    assert collect_sorted_rows(
        run_summary, "index_rows_inserted", "index_rows_updated"
    ) == [(1, 0)]
    assert list(loads.backfill_indexes(store, exports)) == []
    assert (
        collect_sorted_rows(store.read(INDEX_HISTORY), "index_metrics_checks")
        == [(1,)] * 3
    )


def test_database_load_pushes_down_id_filters_to_every_scan(
    fleet, store, written_plans
):
    for server in (7, 8):
        fleet.capture(1, server=server).database().file().table().index(user_seeks=1)
    exports = fleet.export()
    loads.load_database_indexes(store, exports, "Shop", server_id=7)
    loads.load_database_files(store, exports, "Shop", server_id=7)
    scans = [
        line
        for plan in written_plans
        for line in plan.splitlines()
        if "FileScan" in line
    ]
    for table in [*loads.INDEX_SOURCE_TABLES, *loads.FILE_SOURCE_TABLES]:
        table_scans = [scan for scan in scans if exports.path(table) in scan]
        assert table_scans and all(
            "EqualTo(server_id,7)" in scan for scan in table_scans
        )
        if table not in ("server_info", "server_databases", "restore_history"):
            assert all("EqualTo(database_id,5)" in scan for scan in table_scans)
    assert (
        collect_sorted_rows(store.read(INDEX_HISTORY), "server_id")
        == collect_sorted_rows(store.read(FILE_HISTORY), "server_id")
        == [(7,)]
    )


def test_backfill_batches_stay_within_broadcast_limit(fleet, store, monkeypatch):
    batch_sizes = []
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 4)
    monkeypatch.setattr(
        loads,
        "load_all_indexes",
        lambda _, exports, __: batch_sizes.append(exports.captures().count()),
    )
    for capture_day in range(1, 7):
        fleet.capture(capture_day)
    list(loads.backfill_indexes(store, fleet.export()))
    assert batch_sizes == [2, 2, 2]
