"""Tests for reports that read only from the store, using small fleets with hand-computed results."""

from datetime import date

from fleetgauge.history import loads
from fleetgauge.plans.stored import query_store
from tests.comparison import collect_sorted_rows
from tests.fleets import day


def test_uptime_usage_is_not_double_counted_across_partitions_or_redefinitions(
    fleet, store
):
    for day_num, start_day, keys, seeks in [
        (1, 0, "a", 10),
        (2, 0, "ab", 40),
        (5, 3, "a", 10),
        (6, 6, "a", 0),
    ]:
        table = fleet.capture(day_num, start_day).database().table()
        table.index(keys=keys, partitions=[{}, {}], user_seeks=seeks)
    loads.load_all_indexes(store, fleet.export())
    usage_df = query_store(store.snapshot(), "index_usage_by_uptime")
    assert collect_sorted_rows(
        usage_df, "server_start_time", "read_count", "reads_per_day", "read_ratio"
    ) == [
        (day(0), 40, 20.0, None),
        (day(3), 10, 5.0, 0.25),
        (day(6), 0, None, None),
    ]
    definitions_df = query_store(store.snapshot(), "stored_index_definitions")
    assert collect_sorted_rows(
        definitions_df, "definition_number", "first_seen", "last_seen", "is_current"
    ) == [
        (1, day(1), day(6), True),
        (2, day(2), day(2), False),
    ]


def test_used_index_is_not_flagged_as_rarely_used_after_restart(fleet, store):
    pre_restart_table = fleet.capture(1).database().table()
    pre_restart_table.index("NEEDED", 2, user_seeks=100).index(
        "IDLE", 3, user_seeks=1, user_updates=20
    ).index("DROPPED", 4)
    post_restart_table = fleet.capture(15, started=14).database().table()
    post_restart_table.index("NEEDED", 2, user_updates=9).index(
        "IDLE", 3, user_updates=9
    ).index("DROPPED", 4)
    latest_table = fleet.capture(16, started=14).database().table()
    latest_table.index("NEEDED", 2, user_updates=10).index(
        "IDLE", 3, user_updates=10
    ).index("NEW", 5)
    loads.load_all_indexes(store, fleet.export())
    rarely_used_df = query_store(store.snapshot(), "lifetime_rarely_used_indexes")
    assert collect_sorted_rows(
        rarely_used_df, "index_name", "uptimes", "read_count", "write_count"
    ) == [("IDLE", 2, 1, 30)]
    no_min_days_df = query_store(
        store.snapshot(), "lifetime_rarely_used_indexes", min_days=0
    )
    assert collect_sorted_rows(no_min_days_df, "index_name") == [("IDLE",), ("NEW",)]


def test_files_stay_current_when_file_history_lags_index_history(fleet, store):
    fleet.capture(1).database().file(1280, 128)
    loads.load_all_files(store, fleet.export())
    fleet.capture(2).database().file(1280, 256).table().index()
    loads.load_all_indexes(store, fleet.export())
    assert (
        collect_sorted_rows(query_store(store.snapshot(), "storage_rollup"), "used_mb")
        == [(1,)] * 4
    )
    assert collect_sorted_rows(
        query_store(store.snapshot(), "oversized_files"), "spare_mb"
    ) == [(9.0,)]


def test_weekly_rollup_retains_intraweek_peak_and_growth(fleet, store):
    for day_num, size, used in [(4, 1280, 128), (5, 2560, 2432), (6, 1280, None)]:
        fleet.capture(day_num).database().file(size, used)
    loads.load_all_files(store, fleet.export())
    assert collect_sorted_rows(query_store(store.snapshot(), "weekly_file_space")) == [
        (1, 5, 1, date(2024, 1, 29), 1, 10, 1, 1, 90, 0, 0),
        (1, 5, 1, date(2024, 2, 5), 2, 10, None, 19, 5, 1, 10),
    ]


def test_usage_includes_reads_before_database_restore(fleet, store):
    fleet.capture(1).database().table().index("NEEDED", 2, user_seeks=1_000_000).index(
        "IDLE", 3, user_updates=7
    )
    for day_num in (3, 20):
        table = fleet.capture(day_num).restore("Shop", day(2)).database().table()
        table.index("NEEDED", 2, user_updates=day_num).index("IDLE", 3, user_updates=4)
    loads.load_all_indexes(store, fleet.export())
    usage_df = query_store(store.snapshot(), "index_usage_by_uptime")
    assert collect_sorted_rows(usage_df, "index_name", "read_count", "write_count") == [
        ("IDLE", 0, 11),
        ("NEEDED", 1_000_000, 20),
    ]
    rarely_used_df = query_store(store.snapshot(), "lifetime_rarely_used_indexes")
    assert collect_sorted_rows(rarely_used_df, "index_name", "watched_since") == [
        ("IDLE", day(1))
    ]


def test_indexes_with_null_table_name_are_keyed_by_hash(fleet, store):
    fleet.capture(1).database().table(None).index(user_seeks=8)
    loads.load_all_indexes(store, fleet.export())
    index_hash = query_store(store.snapshot(), "index_history").first().index_hash
    usage_df = query_store(store.snapshot(), "index_usage_by_uptime")
    assert collect_sorted_rows(
        usage_df, "table_name", "nameless_hash", "read_count"
    ) == [(None, index_hash, 8)]


def test_single_database_load_keeps_other_databases_in_file_reports(fleet, store):
    for day_num in (1, 2, 3):
        capture = fleet.capture(day_num)
        for database_id, name in enumerate(
            ["Shop", "Crm", "Dropped"][: 3 if day_num == 1 else 2], start=5
        ):
            capture.database(name, database_id).file(1280 * day_num, 128)
        if day_num == 2:
            loads.load_all_files(store, fleet.export())
    loads.load_database_files(store, fleet.export(), "Shop")
    oversized_df = query_store(store.snapshot(), "oversized_files")
    assert collect_sorted_rows(oversized_df, "database_id", "current_size_mb") == [
        (5, 30),
        (6, 20),
    ]
    assert collect_sorted_rows(
        query_store(store.snapshot(), "storage_rollup"), "file_count", "size_mb"
    )[-1] == (2, 50)


def test_index_is_marked_dropped_only_when_in_load_scope(fleet, store):
    first_capture = fleet.capture(1)
    first_capture.database("Shop").table().index("PK", 1).index("UNASKED", 2)
    first_capture.database("Crm", 6).table().index("EXCLUDED")
    first_capture.database("Dropped", 7).table().index("DROPPED")
    loads.load_all_indexes(store, fleet.export())
    fleet.capture(2).database("Shop").table().index("PK", 1).index("UNASKED", 2)
    loads.load_all_indexes(store, fleet.export(), exclude=["crm"])
    fleet.capture(3).database("Shop").table().index("NEW_PK", 1).index("UNASKED", 2)
    loads.load_database_indexes(store, fleet.export(), "Shop", "CLUSTERED")
    current_df = query_store(store.snapshot(), "stored_index_definitions").where(
        "is_current"
    )
    assert collect_sorted_rows(current_df, "index_name") == [
        ("EXCLUDED",),
        ("NEW_PK",),
        ("UNASKED",),
    ]
