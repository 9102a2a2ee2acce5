"""Tests that streaming jobs keep their tables correct across restarts, late data and replayed batches."""

from datetime import date

import pytest

from fleetgauge.history.tables import FILE_HISTORY, INDEX_HISTORY, QUARANTINE
from fleetgauge.sources import store as store_module
from fleetgauge.sources.store import BUCKETS_SETTING, Snapshot
from fleetgauge.streaming import files, histories, indexes, servers, usage
from fleetgauge.streaming.feeds import run_available_now, read_export_stream
from tests.comparison import collect_sorted_rows
from tests.fleets import day


@pytest.fixture
def run(spark, fleet, store, tmp_path, monkeypatch, configure):
    """Return a function that exports the fleet's new rows and runs a streaming job on the available data.

    All tables are treated as large. Passing a new ``checkpoint`` replays all input.
    """
    monkeypatch.setattr(store_module, "SMALL_TABLE_BYTES", 0)
    configure({BUCKETS_SETTING: "4"})

    def run_job(
        writer, *tables: str, checkpoint: str = "checkpoint", **writer_kwargs
    ) -> None:
        exports = fleet.export()
        streams = [
            read_export_stream(spark, table, exports.path(table)) for table in tables
        ]
        run_available_now(
            writer(*streams, store, **writer_kwargs), str(tmp_path / checkpoint)
        )

    return run_job


def test_history_writers_process_each_complete_capture_once(fleet, store, run):
    def add_capture(capture_day: int, **kwargs) -> None:
        database = fleet.capture(capture_day, **kwargs).database().file()
        database.table().index(user_seeks=capture_day)
        database.table("Nameless", 101, schema_name=None).index()

    add_capture(9)
    add_capture(10, is_complete=False)
    run(histories.both_histories_writer, "server_info", exports=fleet.exports)
    add_capture(1, exported=11)
    add_capture(9)
    run(histories.both_histories_writer, "server_info", exports=fleet.exports)
    run(
        histories.index_history_writer,
        "server_info",
        exports=fleet.exports,
        checkpoint="indexes again",
    )
    run(
        histories.file_history_writer,
        "server_info",
        exports=fleet.exports,
        checkpoint="files again",
    )
    assert collect_sorted_rows(
        store.read(INDEX_HISTORY), "user_seeks", "index_metrics_checks"
    ) == [(9, 2)]
    assert collect_sorted_rows(store.read(FILE_HISTORY), "capture_date") == [
        (day(1),),
        (day(9),),
    ]
    assert collect_sorted_rows(store.read(QUARANTINE), "captured_at") == [
        (day(1),),
        (day(9),),
    ]
    assert store.versions() == [1, 2]


def test_late_capture_corrects_event_times_and_detects_short_lived_indexes(
    fleet, store, run
):
    def run_and_collect_events(names_by_day: dict[int, str], **kwargs) -> list[tuple]:
        for capture_day, names in names_by_day.items():
            table = fleet.capture(capture_day).database().table()
            for name in names:
                table.index(name, ord(name))
        run(indexes.index_events_writer, "server_info", exports=fleet.exports, **kwargs)
        return collect_sorted_rows(
            store.read(indexes.INDEX_EVENTS),
            "previous_capture",
            "captured_at",
            "event_type",
            "index_id",
        )

    first_event = (day(1), day(2), "created", ord("B"))
    fleet.capture(20).database(state_code=6)
    assert run_and_collect_events({1: "A", 2: "AB", 28: "B"}) == [
        first_event,
        (day(2), day(28), "dropped", ord("A")),
    ]
    first_week_folder = min(store.snapshot().folders(indexes.INDEX_EVENTS))
    corrected_events = [
        first_event,
        (day(2), day(14), "created", ord("C")),
        (day(2), day(14), "dropped", ord("A")),
        (day(14), day(28), "dropped", ord("C")),
    ]
    assert run_and_collect_events({14: "BC"}) == corrected_events
    assert first_week_folder in store.snapshot().folders(indexes.INDEX_EVENTS)
    assert run_and_collect_events({}, checkpoint="again") == corrected_events


def test_lifetime_usage_sums_latest_reading_per_uptime(fleet, store, run):
    def run_and_collect_totals(**kwargs) -> list[tuple]:
        run(usage.lifetime_usage_writer, "index_usage", exports=fleet.exports, **kwargs)
        return collect_sorted_rows(
            store.read(usage.LIFETIME_USAGE),
            "total_user_seeks",
            "uptimes",
            "last_capture",
        )

    fleet.capture(2).database().table().index(user_seeks=25)
    fleet.capture(20, is_complete=False).database().table().index(user_seeks=4)
    fleet.capture(21, is_complete=False).database().table().index(user_seeks=999)
    assert run_and_collect_totals() == [(25, 1, day(2))]
    fleet.capture(1).database().table().index(user_seeks=10)
    fleet.capture(9).database().table().index(user_seeks=7)
    fleet.capture(20, started=15)
    assert run_and_collect_totals() == [(11, 2, day(20))]
    assert run_and_collect_totals(checkpoint="again") == [(11, 2, day(20))]


def test_late_reading_updates_peak_without_overwriting_current_values(
    fleet, store, run
):
    fleet.capture(9).database().file(1000, None)
    run(files.current_space_writer, "database_files")
    fleet.capture(1, is_complete=False).database().file(2000, 1500)
    for checkpoint in ("checkpoint", "again"):
        run(files.current_space_writer, "database_files", checkpoint=checkpoint)
        assert collect_sorted_rows(store.read(files.CURRENT_FILE_SPACE)) == [
            (1, 5, 1, day(9), "data", 1000, None, None, 1500)
        ]


def test_late_reading_corrects_growth_events_without_rewriting_older_partitions(
    fleet, store, run
):
    def run_and_collect_events(sizes_by_day: dict[int, int], **kwargs) -> list[tuple]:
        for capture_day, size in sizes_by_day.items():
            fleet.capture(capture_day).database().file(size)
        run(files.growth_events_writer, "database_files", **kwargs)
        return collect_sorted_rows(
            store.read(files.FILE_GROWTH_EVENTS),
            "previous_capture",
            "captured_at",
            "grown_pages",
        )

    assert run_and_collect_events({1: 50, 2: 100, 28: 300}) == [
        (day(1), day(2), 50),
        (day(2), day(28), 200),
    ]
    first_week_folder = min(store.snapshot().folders(files.FILE_SIZE_STEPS))
    corrected_events = [(day(1), day(2), 50), (day(2), day(14), 300)]
    assert run_and_collect_events({14: 400}) == corrected_events
    assert first_week_folder in store.snapshot().folders(files.FILE_SIZE_STEPS)
    assert run_and_collect_events({}, checkpoint="again") == corrected_events


def test_low_space_alert_waits_for_both_join_sides_and_uses_earliest_daily_breach(
    fleet, store, run
):
    def run_and_collect_alerts(**kwargs) -> list[tuple]:
        run(files.low_space_alerts_writer, "database_files", "master_files", **kwargs)
        return collect_sorted_rows(
            store.read(files.LOW_SPACE_ALERTS),
            "first_low_at",
            "free_pages",
            "file_location",
        )

    fleet.capture(1.125).database().file(1000, 900, path="exactly ten percent")
    fleet.capture(1.75).database().file(1000, 990, path="evening")
    fleet.capture(1.25).database().file(1000, 901, path=None)
    late_path_row = fleet.rows["master_files"].pop()
    fleet.capture(20).database().file(1000, 1001, path="later")
    late_size_row = fleet.rows["database_files"].pop()
    assert run_and_collect_alerts() == [(day(1.75), 10, "evening")]
    fleet.rows["master_files"].append(late_path_row)
    fleet.rows["database_files"].append(late_size_row)
    assert (
        run_and_collect_alerts()
        == run_and_collect_alerts(checkpoint="again")
        == [(day(1.25), 99, None), (day(20), -1, "later")]
    )
    assert store.read(files.FILE_PAIRS).where("has_room").isEmpty()


def test_new_week_evicts_redelivered_rows_from_join_state_and_keeps_pending_rows(
    fleet, store, run
):
    def run_and_collect_join_state() -> list[tuple]:
        run(
            files.low_space_alerts_writer,
            "database_files",
            "master_files",
            exports=fleet.exports,
        )
        return collect_sorted_rows(store.read(files.FILE_PAIRS), "captured_at")

    for capture_day, used_pages in [(1, 100), (2, 100), (3, 999)]:
        fleet.capture(capture_day).database().file(1000, used_pages, path="data")
    redelivered_path_row = fleet.rows["master_files"][0]
    redelivered_size_row = fleet.rows["database_files"][1]
    late_size_row = fleet.rows["database_files"].pop()
    assert run_and_collect_join_state() == [(day(3),)]
    fleet.rows["master_files"].append(redelivered_path_row)
    fleet.rows["database_files"].append(redelivered_size_row)
    assert run_and_collect_join_state() == [(day(1),), (day(2),), (day(3),)]
    fleet.capture(20).database().file(1000, 950, path="data")
    assert run_and_collect_join_state() == [(day(3),), (day(20),)]
    fleet.rows["database_files"].append(late_size_row)
    run_and_collect_join_state()
    assert collect_sorted_rows(
        store.read(files.LOW_SPACE_ALERTS), "first_low_at", "free_pages"
    ) == [(day(3), 1), (day(20), 50)]


def test_late_capture_detects_intermediate_restart(fleet, store, run):
    fleet.capture(1, started=0)
    fleet.capture(9, started=7)
    run(servers.restart_events_writer, "server_info")
    assert collect_sorted_rows(store.read(servers.RESTART_EVENTS)) == [
        (1, day(7), day(0), day(9), day(9))
    ]
    fleet.capture(4, started=3, exported=10)
    fleet.capture(8, started=7, exported=11)
    run(servers.restart_events_writer, "server_info")
    assert collect_sorted_rows(store.read(servers.RESTART_EVENTS)) == [
        (1, day(3), day(0), day(4), day(10)),
        (1, day(7), day(3), day(8), day(9)),
    ]


def test_captures_of_known_uptimes_do_not_rewrite_restart_events(fleet, store, run):
    fleet.capture(1, started=0)
    fleet.capture(9, started=7)
    run(servers.restart_events_writer, "server_info")
    fleet.capture(10, started=7)
    for checkpoint in ("checkpoint", "again"):
        run(servers.restart_events_writer, "server_info", checkpoint=checkpoint)
    assert store.versions() == [1]


def test_collection_health_counts_late_and_redelivered_captures_correctly(
    fleet, store, run
):
    fleet.capture(1, exported=2)
    fleet.capture(20)
    run(servers.collection_health_writer, "server_info")
    fleet.capture(1, exported=2)
    fleet.capture(1.5, exported=21.5)
    fleet.capture(1, server=2)
    for checkpoint in ("checkpoint", "again"):
        run(servers.collection_health_writer, "server_info", checkpoint=checkpoint)
        assert collect_sorted_rows(store.read(servers.COLLECTION_HEALTH)) == [
            (date(2024, 2, 1), 3, 2, 1, 480.0),
            (date(2024, 2, 20), 1, 1, 0, 0.0),
        ]


@pytest.mark.parametrize(
    ("writer", "feeds", "result", "rows_after"),
    [
        (histories.index_history_writer, ["server_info"], INDEX_HISTORY, 12),
        (usage.lifetime_usage_writer, ["index_usage"], usage.LIFETIME_USAGE, 12),
        (files.current_space_writer, ["database_files"], files.CURRENT_FILE_SPACE, 12),
        (files.growth_events_writer, ["database_files"], files.FILE_GROWTH_EVENTS, 13),
        (
            files.low_space_alerts_writer,
            ["database_files", "master_files"],
            files.LOW_SPACE_ALERTS,
            25,
        ),
    ],
    ids=["index history", "lifetime usage", "file space", "file growth", "low space"],
)
def test_single_server_batch_neither_reads_nor_rewrites_other_buckets(
    fleet, store, run, monkeypatch, writer, feeds, result, rows_after
):
    def add_capture(capture_day: int, server: int, **kwargs) -> None:
        fleet.capture(capture_day, server=server, **kwargs).database().file(
            1000 * capture_day, 990 * capture_day
        ).table().index(user_seeks=capture_day)

    writer_kwargs = (
        {"exports": fleet.exports}
        if result in (INDEX_HISTORY, usage.LIFETIME_USAGE)
        else {}
    )
    for server in range(12):
        add_capture(1, server)
        add_capture(2, server, is_complete=False)
    run(writer, *feeds, **writer_kwargs)
    initial_folders = store.snapshot().folders(result).keys()
    scanned_folders = set()
    original_read_folders = Snapshot.read_folders

    def read_folders_spy(snapshot, table, folders):
        scanned_folders.update(
            folders if table.by_server and table != usage.WAITING_CAPTURES else []
        )
        return original_read_folders(snapshot, table, folders)

    monkeypatch.setattr(Snapshot, "read_folders", read_folders_spy)
    add_capture(3, server=7)
    run(writer, *feeds, **writer_kwargs)
    rewritten_folders = initial_folders ^ store.snapshot().folders(result).keys()
    assert len({folder[-1] for folder in initial_folders}) == 4
    assert (
        rewritten_folders
        and len({folder[-1] for folder in scanned_folders | rewritten_folders}) == 1
    )
    assert not [
        folder
        for folder in scanned_folders
        if folder.startswith(usage.WAITING_USAGE.name)
    ]
    assert store.read(result).count() == rows_after
