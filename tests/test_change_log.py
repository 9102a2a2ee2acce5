"""Tests that the change log is append-only and matches the raw exports regardless of capture arrival order."""

from itertools import groupby
from random import Random

import pytest

from fleetgauge.history import change_log
from fleetgauge.history.nightly import collect
from fleetgauge.history.tables import (
    COUNTER_LOG,
    DEFINITION_LOG,
    LOGGED_CAPTURES,
    compact,
)
from fleetgauge.operators import joins
from fleetgauge.plans.specifications import build_reference_sql
from fleetgauge.plans.stored import query_store
from fleetgauge.sources import store as store_module
from fleetgauge.sources import timeline
from fleetgauge.sources.exports import Exports
from fleetgauge.sources.store import Store, StoreError
from tests.comparison import assert_matches_sql, collect_sorted_rows
from tests.fleets import Fleet, day


def log_single_index_captures(
    store: Store, base_dir, states_by_day: dict[float, tuple[str, int] | None]
) -> None:
    """Export and log only the given captures of one index. Each state is (name, seeks), or None if the index is absent."""
    fleet = Fleet(store.spark, base_dir / f"exports {len(store.versions())}")
    for capture_day, state in states_by_day.items():
        table = fleet.capture(capture_day).database().table()
        if state:
            table.index(state[0], user_seeks=state[1])
    change_log.log_changes(store, fleet.export())


def collect_intervals(store: Store) -> list[tuple]:
    return collect_sorted_rows(
        change_log.stretches(store.snapshot()),
        "first_seen",
        "last_seen",
        "captures",
        "index_name",
    )


def test_late_capture_splits_interval_with_append_only_writes(store, tmp_path):
    log_single_index_captures(
        store, tmp_path, {1: ("A", 5), 2: ("A", 5), 20: ("A", 5), 21: ("A", 5)}
    )
    assert collect_intervals(store) == [(day(1), day(21), 4, "A")]
    logs = [DEFINITION_LOG.entries, COUNTER_LOG.entries]
    assert [store.read(log).count() for log in logs] == [1, 1]
    existing_files = {file for log in logs for file in store.read(log).inputFiles()}

    log_single_index_captures(store, tmp_path, {10: ("B", 5), 20: ("A", 5)})
    assert collect_intervals(store) == [
        (day(1), day(2), 2, "A"),
        (day(10), day(10), 1, "B"),
        (day(20), day(21), 2, "A"),
    ]
    assert [store.read(log).count() for log in logs] == [3, 1]
    assert existing_files < {
        file for log in logs for file in store.read(log).inputFiles()
    }

    log_single_index_captures(store, tmp_path, {10: ("B", 5)})
    assert store.versions() == [1, 2]


def test_reverted_definition_creates_new_version(spark, store, tmp_path):
    for batch_id, fill_factors_by_day in enumerate([{1: 0, 3: 0}, {2: 80}]):
        fleet = Fleet(spark, tmp_path / f"exports {batch_id}")
        for capture_day, fill_factor in fill_factors_by_day.items():
            fleet.capture(capture_day).database().table().index(fill_factor=fill_factor)
        change_log.log_changes(store, fleet.export())
    versions_df = query_store(store.snapshot(), "index_definition_history")
    first, second, third = collect_sorted_rows(
        versions_df, "version_number", "valid_from", "valid_to", "create_statement"
    )
    assert [first[:3], second[:3], third[:3]] == [
        (1, day(1), day(2)),
        (2, day(2), day(3)),
        (3, day(3), None),
    ]
    assert first[3] == third[3] != second[3]


def test_in_order_captures_skip_log_reads_and_late_captures_prune_older_partitions(
    store, tmp_path, opened_folders
):
    def log_and_get_scanned_weeks(states_by_day: dict) -> set[str]:
        existing_folders = store.snapshot().folders(COUNTER_LOG.entries).keys()
        opened_folders.clear()
        log_single_index_captures(store, tmp_path, states_by_day)
        return {folder[-12:-2] for folder in opened_folders & existing_folders}

    log_single_index_captures(
        store,
        tmp_path,
        {capture_day: ("A", capture_day) for capture_day in (1, 8, 15, 22)},
    )
    assert log_and_get_scanned_weeks({23: ("A", 23)}) == set()
    assert log_and_get_scanned_weeks({14: None}) == {"2024-02-12", "2024-02-19"}
    trend_rows = collect_sorted_rows(
        query_store(store.snapshot(), "index_usage_trend"), "captured_at", "read_count"
    )
    assert trend_rows == [
        (day(1), 1),
        (day(8), 7),
        (day(15), 7),
        (day(22), 7),
        (day(23), 1),
    ]
    for as_of_day, expected_seeks in [(0, []), (13, [(8,)]), (14.5, [])]:
        assert (
            collect_sorted_rows(
                change_log.indexes_as_of(store.snapshot(), day(as_of_day)), "user_seeks"
            )
            == expected_seeks
        )


@pytest.mark.parametrize("is_large", [False, True], ids=["small", "large"])
def test_results_match_exports_regardless_of_arrival_order(
    spark, fleet, tmp_path, monkeypatch, is_large
):
    store = Store(spark, str(tmp_path / "store"), buckets=3 if is_large else 1)
    if is_large:
        monkeypatch.setattr(store_module, "SMALL_TABLE_BYTES", 0)
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(timeline, "BLOCK_SIZE", 4)
    rng = Random(is_large)
    arrivals = sorted(
        (rng.randrange(3), server_id, capture_day)
        for server_id in range(4)
        for capture_day in range(1, 31, 2)
    )
    for _, batch in groupby(arrivals, key=lambda arrival: arrival[0]):
        for _, server_id, capture_day in batch:
            table = (
                fleet.capture(capture_day, rng.choices([0, -1], [9, 1])[0], server_id)
                .database()
                .table()
            )
            for index_id in range(2, 9):
                counters = (
                    {"user_seeks": rng.choice([0, 0, 7])} if rng.random() < 0.7 else {}
                )
                if rng.random() < 0.85:
                    name, keys = rng.choices(
                        [("A", "a"), ("A", "b"), ("B", "a"), (None, "a")], [9, 1, 1, 1]
                    )[0]
                    table.index(
                        name and f"{name}{index_id // 2}", index_id, keys, **counters
                    )
        change_log.log_changes(store, fleet.export())
    compact(store)
    for name in ("index_change_log", "index_usage_trend", "index_definition_history"):
        assert (
            assert_matches_sql(
                query_store(store.snapshot(), name),
                build_reference_sql(name),
                fleet.exports.folder,
            )
            > 0
        )


def test_nightly_runs_update_and_backfill_log_once_initialized(fleet, store):
    fleet.capture(1).database().table().index(user_seeks=1)
    collect(store, fleet.export(), day(9))
    with pytest.raises(StoreError, match="no change log"):
        query_store(store.snapshot(), "index_usage_trend")
    change_log.init_change_log(store)
    assert collect_intervals(store) == []
    fleet.capture(2).database().table().index(user_seeks=1)
    collect(store, fleet.export(), day(9))
    assert collect_intervals(store) == [(day(1), day(2), 2, "IX_A")]
    assert collect_sorted_rows(store.read(LOGGED_CAPTURES), "captured_at") == [
        (day(1),),
        (day(2),),
    ]
    assert store.versions() == [1, 2, 3]


def test_validation_does_not_broadcast_valid_captures(fleet, store, monkeypatch):
    fleet.capture(1).database().table().index(user_seeks=3)
    calls = []
    original_with_uptime = Exports.with_uptime
    monkeypatch.setattr(
        Exports,
        "with_uptime",
        lambda *args: calls.append(args) or original_with_uptime(*args),
    )
    change_log.log_changes(store, fleet.export())
    assert not calls
    assert collect_sorted_rows(
        store.read(COUNTER_LOG.entries).select("after.user_seeks")
    ) == [(3,)]
