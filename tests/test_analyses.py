"""Tests for the analyses, using small fleets whose results can be verified by hand."""

from itertools import product
from random import Random

import pytest

from fleetgauge.analyses import (
    capacity,
    changes,
    costs,
    lifecycle,
    redundancy,
    servers,
    storage,
    usage,
)
from fleetgauge.analyses.fleet import cluster_similar_databases, find_missing_indexes
from fleetgauge.history.records import file_history
from tests.comparison import collect_sorted_rows
from tests.fleets import day


def test_usage_counts_from_zero_after_restart_or_counter_decrease(fleet):
    for capture_day, start_day, seeks in [
        (1, 0, 10),
        (3, 0, 30),
        (4, 0, 5),
        (5, 4.5, 4),
        (6, 6, 0),
        (7, 6, None),
    ]:
        fleet.capture(capture_day, start_day).database().table().index(
            **({} if seeks is None else {"user_seeks": seeks})
        )
    readings_df = usage.get_counter_readings(fleet.export())
    trend_df = usage.trend(usage.compute_interval_deltas(readings_df))
    assert collect_sorted_rows(
        trend_df, "captured_at", "read_count", "reads_per_day", "read_trend"
    ) == [
        (day(1), 10, 10.0, None),
        (day(3), 20, 10.0, "flat"),
        (day(4), 5, 5.0, "down"),
        (day(5), 4, 8.0, "up"),
        (day(6), 0, None, None),
        (day(7), 0, 0.0, None),
    ]
    assert collect_sorted_rows(
        usage.detect_counter_resets(fleet.exports),
        "captured_at",
        "lost_reads",
        "lost_writes",
    ) == [(day(4), 30, 0)]


def test_counter_resets_are_detected_only_within_same_index_identity(fleet):
    for capture_day, seeks, updates in [(1, 1_000_000, 40), (3, 2, 1)]:
        capture = fleet.capture(capture_day)
        for database_id, name in [(4, "System"), (5, "Restored"), (6, "Rebuilt")]:
            table = capture.database(name, database_id).table()
            table.index(partitions=[{}, {}], user_seeks=seeks, user_updates=updates)
    capture.restore("Restored", day(2))
    assert collect_sorted_rows(usage.detect_counter_resets(fleet.export())) == [
        (1, 6, 100, 2, day(3), day(1), 1_000_000, 40)
    ]


def test_trend_is_flat_for_equal_rates_despite_floating_point_error(fleet):
    fleet.capture(0.7).database().table().index(user_seeks=21)
    fleet.capture(1.7).database().table().index(user_seeks=51)
    trend_df = usage.trend(usage.compute_usage_intervals(fleet.export()))
    (_, first_rate, _), (_, second_rate, direction) = collect_sorted_rows(
        trend_df, "captured_at", "reads_per_day", "read_trend"
    )
    assert first_rate != second_rate
    assert direction == "flat"


def test_offline_database_does_not_emit_index_drop_events(fleet):
    fleet.capture(1).database().table().index("KEPT", 2).index("GONE", 3)
    fleet.capture(2).database(state_code=6)
    fleet.capture(3).database().table().index("RENAMED", 2, is_disabled=True).index(
        "NEW", 4
    )
    events_df = lifecycle.detect_index_events(fleet.export())
    assert collect_sorted_rows(
        events_df,
        "event_type",
        "previous_name",
        "index_name",
        "previous_capture",
        "captured_at",
    ) == [
        ("created", None, "NEW", day(1), day(3)),
        ("disabled", "KEPT", "RENAMED", day(1), day(3)),
        ("dropped", "GONE", None, day(1), day(3)),
        ("renamed", "KEPT", "RENAMED", day(1), day(3)),
    ]


def test_detects_database_lifecycle_events(fleet):
    fleet.capture(1)
    fleet.capture(2).database("Shop")
    fleet.capture(3).restore("Store", day(-5)).database("Store")
    fleet.capture(4).restore("Store", day(3.5)).database("Store", state_code=1)
    fleet.capture(5).database("Store", create_date=day(4.5))
    fleet.capture(6, is_complete=False)
    fleet.capture(7)
    assert collect_sorted_rows(
        lifecycle.detect_database_events(fleet.export()),
        "captured_at",
        "event_type",
        "previous_name",
    ) == [
        (day(2), "created", None),
        (day(3), "renamed", "Shop"),
        (day(4), "restored", "Store"),
        (day(4), "went_offline", "Store"),
        (day(5), "came_online", "Store"),
        (day(5), "replaced", "Store"),
        (day(7), "dropped", "Store"),
    ]


def test_dormant_since_is_when_index_was_last_disabled(fleet):
    for capture_day, is_disabled in enumerate([True, False, True, True], start=1):
        table = fleet.capture(capture_day).database().table()
        table.index("OFF_AGAIN", 2, is_disabled=is_disabled).index(
            "BACK_ON", 3, is_disabled=not is_disabled
        )
        table.index("IMAGINED", 4, is_hypothetical=True)
        if capture_day < 4:
            table.index("DROPPED", 5, is_disabled=True)
    assert collect_sorted_rows(
        lifecycle.find_inactive_indexes(fleet.export()),
        "index_name",
        "last_enabled",
        "dormant_since",
    ) == [
        ("IMAGINED", None, day(1)),
        ("OFF_AGAIN", day(2), day(3)),
    ]


def test_rollback_plan_ignores_reverted_changes(fleet):
    fleet.capture(1).database().table().index("UNDONE", 2).index("LOST", 3).index(
        "ALTERED", 4
    )
    fleet.capture(2).database().table().index("UNDONE", 2, "b").index("FLEETING", 6)
    fleet.capture(3).database().table().index("UNDONE", 2).index(
        "ALTERED", 4, "b"
    ).index("ADDED", 5)
    fleet.capture(4).database().table().index("UNSCRIPTED", filegroup_name=None)
    plan_df = changes.build_rollback_plan(fleet.export(), day(1))
    assert collect_sorted_rows(plan_df, "index_name", "plan_action", "capture_now") == [
        ("ADDED", "drop", day(3)),
        ("ALTERED", "replace", day(3)),
        ("LOST", "create", day(3)),
    ]


def test_lineage_follows_renamed_and_recreated_indexes_but_not_reused_ids(fleet):
    for capture_day, (name, index_id) in enumerate(
        [("A", 2), ("B", 2), ("B", 3), ("C", 3), ("STRANGER", 2)], start=1
    ):
        fleet.capture(capture_day).database().table().index(name, index_id)
    assert collect_sorted_rows(
        lifecycle.build_index_lineage(fleet.export()),
        "index_name",
        "index_id",
        "root_index_name",
        "lineage_size",
    ) == [
        ("A", 2, "A", 4),
        ("B", 2, "A", 4),
        ("B", 3, "A", 4),
        ("C", 3, "A", 4),
        ("STRANGER", 2, "STRANGER", 1),
    ]


def test_index_with_thousands_of_keys_covers_its_prefixes(fleet):
    columns = [f"c{i}" for i in range(3000)]
    table = fleet.capture(1).database().table(columns=columns)
    table.index("LONG", 2, columns).index("PREFIX", 3, columns[:2], columns[-1:]).index(
        "ELSEWHERE", 4, columns[1:3]
    )
    covered_df = redundancy.find_covered_indexes(fleet.export())
    assert collect_sorted_rows(
        covered_df, "index_name", "covering_index_name", "extra_keys"
    ) == [("PREFIX", "LONG", 2998)]


def test_covered_indexes_match_brute_force(fleet):
    rng = Random(3)
    table = fleet.capture(1).database().table()
    definitions = {}
    for index_id in range(2, 150):
        keys = rng.choice(["a", "ab", "abc", "ac", "b"])
        includes, predicate = set(rng.sample("bcdef", rng.randrange(4))), rng.choice(
            [None, None, "", "x"]
        )
        table.index(
            "IX",
            index_id,
            keys,
            sorted(includes),
            filter_definition=predicate,
            is_unique=index_id % 9 == 0,
        )
        definitions[index_id] = keys, includes, predicate
    expected = [
        (covered_id, covering_id)
        for (covered_id, (keys, includes, predicate)), (
            covering_id,
            covering,
        ) in product(definitions.items(), repeat=2)
        if covered_id % 9 and covering != definitions[covered_id]
        if covering[0].startswith(keys)
        and includes <= {*covering[0], *covering[1]}
        and covering[2] == predicate
    ]
    assert (
        collect_sorted_rows(
            redundancy.find_covered_indexes(fleet.export()),
            "index_id",
            "covering_index_id",
        )
        == expected
    )


def test_consolidation_widens_the_longest_index_and_drops_its_prefixes(fleet):
    shop = fleet.capture(1).database()
    orders = shop.table()
    orders.index("A", 2, "a", "bd", user_updates=7).index("AB", 3, "ab", "e").index(
        "ABC", 4, "abc", "e"
    )
    orders.index("UNIQUE_A", 5, "a", is_unique=True).index(
        "DESCENDING_A", 6, "a", descending="a"
    )
    orders.index("FILTERED_A", 7, "a", filter_definition="([a]>(0))").index(
        "KEY", 8, "abcd", is_primary_key=True
    )
    shop.table("Lines", 101).index("IDLE", 2, "ab").index("READ", 3, "ab", user_seeks=1)
    shop.table("Unread", 102, ["a", None]).index("A", 2).index(
        "UNNAMED_INCLUDE", 3, ["a"], [None]
    )
    plan_df = redundancy.build_consolidation_plan(fleet.export())
    assert collect_sorted_rows(
        plan_df,
        "table_name",
        "step_number",
        "plan_action",
        "index_name",
        "saved_updates",
    ) == [
        ("Lines", 1, "keep", "READ", 0),
        ("Lines", 2, "drop", "IDLE", 0),
        ("Orders", 1, "widen", "ABC", 0),
        ("Orders", 2, "drop", "A", 7),
        ("Orders", 3, "drop", "AB", 0),
    ]
    steps = {step.index_name: step for step in plan_df.collect()}
    assert (
        "[ABC] ON [dbo].[Orders] ([a] ASC, [b] ASC, [c] ASC) INCLUDE ([e], [d])WITH"
        in steps["ABC"].statement
    )
    assert steps["ABC"].statement.endswith("DROP_EXISTING = ON) ON [PRIMARY];")
    assert steps["ABC"].undo_statement == steps["ABC"].statement.replace(", [d]", "")
    assert steps["A"].statement == "DROP INDEX [A] ON [Shop].[dbo].[Orders]"
    assert (
        "INDEX [A] ON [dbo].[Orders] ([a] ASC) INCLUDE ([b], [d])"
        in steps["A"].undo_statement
    )
    assert steps["READ"].statement is None


def test_consolidation_preserves_coverage_and_leaves_no_redundant_indexes(fleet):
    rng = Random(4)
    database = fleet.capture(1).database()
    indexes = {}
    for object_id in range(25):
        table = database.table(f"it's] {object_id}", object_id)
        for index_id in range(2, 10):
            indexes[object_id, index_id] = {
                "keys": "".join(rng.sample("abc", rng.randint(1, 3))),
                "includes": rng.sample("def", rng.randint(0, 2)),
                "filter_definition": rng.choice([None, None, None, "([a]>(0))"]),
                "is_unique": rng.random() < 0.2,
            }
            table.index(
                f"IX{index_id}",
                index_id,
                user_seeks=rng.randrange(3),
                **indexes[object_id, index_id],
            )
    for rows in fleet.rows.values():
        rows += rng.sample(rows, len(rows) // 3)
    steps = {
        (step.object_id, step.index_id): step
        for step in redundancy.build_consolidation_plan(fleet.export()).collect()
    }
    dropped_keys = {key for key, step in steps.items() if step.plan_action == "drop"}

    def can_replace(retained_key: tuple, candidate_key: tuple) -> bool:
        retained = indexes[retained_key]
        candidate = indexes[candidate_key]
        same_table_and_filter = (
            retained_key[0] == candidate_key[0]
            and retained["filter_definition"] == candidate["filter_definition"]
        )
        return (
            retained_key != candidate_key
            and same_table_and_filter
            and retained["keys"].startswith(candidate["keys"])
            and not candidate["is_unique"]
        )

    for key in dropped_keys:
        retained_key = (key[0], steps[key].kept_index_id)
        missing_includes = set(indexes[key]["includes"]) - set(
            indexes[retained_key]["includes"]
        )
        assert retained_key not in dropped_keys and can_replace(retained_key, key)
        assert all(
            f"[{column}]" in steps[retained_key].statement
            for column in missing_includes
        )
    assert dropped_keys
    assert not [
        pair
        for pair in product(indexes.keys() - dropped_keys, repeat=2)
        if can_replace(*pair)
    ]


def test_databases_sharing_half_their_tables_are_clustered_transitively(fleet):
    for server_id, table_names in enumerate(["abc", "BCD", "cde", "axy"], start=1):
        database = fleet.capture(1, server=server_id).database(f"Customer{server_id}")
        for object_id, name in enumerate(table_names):
            database.table(name, object_id)
    result_rows = collect_sorted_rows(
        cluster_similar_databases(fleet.export()),
        "server_id",
        "family_server_id",
        "family_size",
    )
    assert result_rows == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1)]


def test_index_is_reported_missing_only_if_most_table_copies_have_it(fleet):
    for server_id, index_names in enumerate(["AB", "AB", "A", "C"], start=1):
        table = (
            fleet.capture(1, server=server_id)
            .database("shop" if server_id > 1 else "SHOP")
            .table()
        )
        for index_id, name in enumerate(index_names, start=2):
            table.index(name, index_id, keys={3: "b", 4: "c"}.get(server_id, "a"))
    (missing_index,) = find_missing_indexes(fleet.export()).collect()
    assert (
        missing_index.server_id,
        missing_index.index_name,
        missing_index.copies,
        missing_index.table_copies,
    ) == (4, "A", 3, 4)
    assert "INDEX [A] ON [dbo].[Orders] ([a] ASC)" in missing_index.usual_statement


def test_index_is_not_reported_missing_if_equivalent_or_conflicting_index_exists(fleet):
    for server_id in (1, 2, 3):
        fleet.capture(1, server=server_id).database().table().index("PK", 1, "a").index(
            "IX", 2, "b", "c"
        )
    fleet.capture(1, server=4).database().table().index("OTHER_PK", 1, "d").index(
        "RENAMED", 2, "b", "c"
    )
    fleet.capture(1, server=5).database().table().index(None, 0, "").index(
        "NARROWER", 2, "b"
    )
    assert collect_sorted_rows(
        find_missing_indexes(fleet.export()), "server_id", "index_name"
    ) == [(5, "IX"), (5, "PK")]


def test_table_growth_sums_pages_across_indexes_without_double_counting_rows(fleet):
    for capture_day, row_count in [(1, 100), (2, 9000), (5, 500)]:
        partitions = [{"row_count": row_count, "used_page_count": 128 * capture_day}]
        fleet.capture(capture_day).database().table().index(
            "PK", 1, partitions=partitions
        ).index(partitions=partitions)
    growth_df = costs.compute_table_growth(fleet.export())
    assert collect_sorted_rows(
        growth_df, "row_count", "size_mb", "rows_per_day", "mb_per_day"
    ) == [(500, 10, 100.0, 2.0)]


def test_file_is_not_oversized_if_previously_full_or_forecast_to_fill(fleet):
    for capture_day in (1, 2, 3):
        database = fleet.capture(capture_day).database()
        for file_id, used_mb in enumerate(
            [10, 90 if capture_day == 2 else 10, 10 + capture_day]
        ):
            database.file(100 * 128, used_mb * 128, file_id)
    exports = fleet.export()
    oversized_df = capacity.oversized_files(file_history(exports), exports.captures())
    assert collect_sorted_rows(oversized_df, "file_id", "spare_mb") == [(0, 90.0)]


def test_file_is_not_oversized_if_it_grew_after_filling_up(fleet):
    for capture_day, size_mb in [(1, 10), (2, 100), (3, 100)]:
        fleet.capture(capture_day).database().file(size_mb * 128, 9 * 128, 1).file(
            100 * 128, 9 * 128, 2
        )
    exports = fleet.export()
    assert collect_sorted_rows(
        capacity.oversized_files(file_history(exports), exports.captures()), "file_id"
    ) == [(2,)]


def test_finds_closed_and_ongoing_capture_gaps(fleet):
    for server_id, capture_day in [(1, 1), (1, 1.5), (1, 4), (1, 5), (2, 2)]:
        fleet.capture(capture_day, server=server_id)
    assert collect_sorted_rows(
        servers.find_capture_gaps(fleet.export().captures())
    ) == [
        (1, day(2).date(), day(3).date(), 2, False),
        (2, day(3).date(), day(5).date(), 3, True),
    ]


def test_low_space_episodes_end_when_file_grows_or_space_is_freed(fleet):
    readings = [
        (1000, 950),
        (1000, None),
        (1000, 990),
        (2000, 990),
        (2000, 1900),
        (2000, 1800),
        (2000, 2000),
    ]
    for capture_day, (size_pages, used_pages) in enumerate(readings, start=1):
        fleet.capture(capture_day).database().file(size_pages, used_pages)
    episodes_df = storage.low_space_episodes(file_history(fleet.export()))
    assert collect_sorted_rows(
        episodes_df, "started_at", "ended_at", "captures", "outcome"
    ) == [
        (day(1), day(4), 2, "grown"),
        (day(5), day(6), 1, "freed"),
        (day(7), None, 1, "open"),
    ]


def test_forecast_and_pregrow_plan_for_linear_growth(fleet):
    for capture_day in (1, 2, 4):
        fleet.capture(capture_day).database().file(
            100 * 128, (52 + 2 * capture_day) * 128
        )
    exports = fleet.export()
    file_history_df = file_history(exports)
    assert capacity.forecast(file_history_df).select(
        "used_mb_per_day", "days_until_full"
    ).first() == pytest.approx((2, 20))
    plan_df = capacity.pregrow_plan(file_history_df, exports.captures())
    assert plan_df.select("target_size_mb", "days_until_low").first() == pytest.approx(
        (120 / 0.9, 15)
    )


def simulate_autogrowth(
    size_pages: int,
    used_pages: int,
    growth: int,
    is_percent_growth: bool | None,
    max_pages: int,
) -> tuple[int, int]:
    """Return the autogrowth event count and final size in pages when a file's used space doubles."""
    event_count = 0
    while (
        size_pages < 2 * used_pages
        and growth > 0
        and (max_pages < 0 or size_pages < max_pages)
    ):
        size_pages += -(-size_pages * growth // 100) if is_percent_growth else growth
        size_pages = min(size_pages, max_pages) if max_pages > 0 else size_pages
        event_count = event_count + 1
    return event_count, size_pages


def test_autogrowth_projection_matches_iterative_simulation(fleet):
    cases = list(
        product(
            [1, 99, 1000],
            [0, 50, 500, 60_000],
            [0, 1, 10, 300],
            [True, False, None],
            [-1, 0, 99, 1100],
        )
    )
    database = fleet.capture(1).database()
    for file_id, (
        size_pages,
        used_pages,
        growth,
        is_percent_growth,
        max_pages,
    ) in enumerate(cases):
        database.file(
            size_pages,
            used_pages,
            file_id,
            growth=growth,
            is_percent_growth=is_percent_growth,
            max_size=max_pages,
        )
    projection_df = capacity.autogrowth_projection(
        fleet.export().clean("database_files")
    )
    expected = [
        (file_id, *simulate_autogrowth(*case)) for file_id, case in enumerate(cases)
    ]
    assert (
        collect_sorted_rows(projection_df, "file_id", "growth_events", "final_pages")
        == expected
    )


def test_unread_tables_exclude_tables_read_through_dropped_index(fleet):
    database_before = fleet.capture(1).database()
    database_after = fleet.capture(3, started=2).database()
    database_before.table("Orders").index("PK", 1).index("DROPPED", 2, user_lookups=1)
    database_before.table("Audit", 101).index(
        "PK", 1, user_updates=5, last_user_update=day(0.5)
    )
    database_after.table("Orders").index("PK", 1)
    database_after.table("Audit", 101).index("PK", 1).index("IX", 2)
    fleet.capture(4, is_complete=False).database().table("Audit", 101).index(
        "PK", 1, user_scans=1
    )
    unread_df = costs.find_unread_tables(fleet.export())
    assert collect_sorted_rows(
        unread_df, "table_name", "first_seen", "last_written"
    ) == [("Audit", day(1), day(0.5))]
    assert collect_sorted_rows(unread_df, "secondary_indexes", "row_count") == [
        (1, 100)
    ]
