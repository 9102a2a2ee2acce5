"""Tests of the named queries on two small synthetic fleets, comparing full rows with hand-computed results."""

from datetime import date
from decimal import Decimal

import pytest

from fleetgauge.plans import catalog, changes, design, storage, usage
from tests.comparison import assert_same_rows, collect_sorted_rows
from tests.fleets import Fleet, day


def statement(name: str, key_column: str) -> str:
    """Build the CREATE statement for a basic nonclustered index on the Orders table."""
    return (
        f"IF NOT EXISTS(SELECT * FROM sys.indexes WHERE object_id = object_id('dbo.Orders') AND NAME ='{name}') "
        f"BEGIN CREATE NONCLUSTERED INDEX [{name}] ON [dbo].[Orders] ([{key_column}] ASC) "
        "WITH (PAD_INDEX = OFF, ALLOW_PAGE_LOCKS = ON, ALLOW_ROW_LOCKS = ON, STATISTICS_NORECOMPUTE = OFF, "
        "IGNORE_DUP_KEY = OFF, SORT_IN_TEMPDB = ON, FILLFACTOR =100) ON [PRIMARY]; "
        f"PRINT 'CREATED dbo.Orders.{name}' END;"
    )


@pytest.fixture(scope="module")
def nine_nights(spark, tmp_path_factory) -> str:
    """Export one table from day 1 (a Thursday) to day 9, with a server restart 12 hours before the day 6 capture.

    The clustered index is read 10 times a day, but 110 times on day 9. IX_A is written once a night and read on days
    1 and 5 only; its key differs on day 3. IX_B exists on days 4 and 5. IX_C is created on day 5 and is never read.
    """
    fleet = Fleet(spark, tmp_path_factory.mktemp("nine_nights"))
    for capture_day, scans in enumerate([10, 20, 30, 40, 50, 5, 15, 25, 135], start=1):
        start_day, updates = (
            (0, capture_day) if capture_day <= 5 else (5.5, capture_day - 5)
        )
        table = (
            fleet.capture(capture_day, start_day)
            .database()
            .table()
            .index("PK", 1, user_scans=scans)
        )
        seeks = {1: 4, 2: 4, 3: 4, 4: 4, 5: 7}.get(capture_day, 0)
        table.index(
            "IX_A",
            2,
            "b" if capture_day == 3 else "a",
            user_seeks=seeks,
            user_updates=updates,
        )
        if capture_day in (4, 5):
            table.index("IX_B", 3, "c")
        if capture_day >= 5:
            table.index("IX_C", 4, "d", user_updates=3)
    return fleet.export().folder


def test_server_uptimes(spark, nine_nights):
    assert collect_sorted_rows(catalog.server_uptimes(spark, nine_nights)) == [
        (1, day(0), 5, day(1), day(5), day(5.5), 12.0, False),
        (1, day(5.5), 4, day(6), day(9), None, None, True),
    ]


def test_reverted_index_definition_creates_new_version(spark, nine_nights):
    index_key = (1, 5, "dbo", "Orders", "IX_A")
    ddl_on_a = statement("IX_A", "a")
    ddl_on_b = statement("IX_A", "b")
    assert collect_sorted_rows(
        changes.index_definition_history(spark, nine_nights).where(
            "index_name = 'IX_A'"
        )
    ) == [
        (*index_key, 1, day(1), day(3), day(2), None, ddl_on_a),
        (*index_key, 2, day(3), day(4), day(3), ddl_on_a, ddl_on_b),
        (*index_key, 3, day(4), None, day(9), ddl_on_b, ddl_on_a),
    ]


def test_dropped_index_can_be_recovered(spark, nine_nights):
    assert collect_sorted_rows(changes.dropped_index_recovery(spark, nine_nights)) == [
        (1, 5, 100, "IX_B", "dbo", "Orders", day(5), True, statement("IX_B", "c"))
    ]


def test_change_impact_excludes_capture_that_detected_change(spark, nine_nights):
    expected = [
        (1, 5, 100, 3, day(4), "created", 3, 5, 10.0, 145 / 4.5),
        (1, 5, 100, 3, day(6), "dropped", 5, 3, 10.0, 130 / 3),
        (1, 5, 100, 4, day(5), "created", 4, 4, 10.0, 135 / 3.5),
    ]
    assert_same_rows(
        changes.index_change_impact(spark, nine_nights).collect(), expected
    )


def test_usage_spike_baseline_is_trailing_median(spark, nine_nights):
    assert collect_sorted_rows(usage.index_usage_spikes(spark, nine_nights)) == [
        (1, 5, 100, 1, day(9), 110.0, 10.0, 11.0)
    ]


def test_weekly_usage_starts_on_monday_and_excludes_gap_before_restart(
    spark, nine_nights
):
    expected = [
        (1, 5, 100, 2, date(2024, 1, 29), 4, 4, 4.0, 1.0, None),
        (1, 5, 100, 2, date(2024, 2, 5), 3, 5, 4.5, 3 / 4.5, 3 / 4.5),
    ]
    assert_same_rows(
        usage.weekly_index_usage(spark, nine_nights).where("index_id = 2").collect(),
        expected,
    )


def test_idle_streaks_continue_across_restart(spark, nine_nights):
    assert collect_sorted_rows(usage.index_idle_streaks(spark, nine_nights)) == [
        (1, 5, 100, 2, day(2), day(4), 3, 3, day(5)),
        (1, 5, 100, 2, day(6), day(9), 4, 4, None),
        (1, 5, 100, 4, day(5), day(9), 5, 6, None),
    ]


def test_top_indexes(spark, nine_nights):
    assert collect_sorted_rows(usage.top_indexes_by_usage(spark, nine_nights)) == [
        (1, "reads", 1, 5, 100, 1, "PK", 185, 185 / 192),
        (1, "reads", 2, 5, 100, 2, "IX_A", 7, 7 / 192),
        (1, "writes", 1, 5, 100, 2, "IX_A", 9, 0.6),
        (1, "writes", 2, 5, 100, 4, "IX_C", 6, 0.4),
    ]


def test_never_read_indexes_excludes_index_read_before_restart(spark, nine_nights):
    assert collect_sorted_rows(usage.never_read_indexes(spark, nine_nights)) == [
        (1, 5, 100, 4, "IX_C", False, day(5), 5, 2, 6)
    ]


@pytest.fixture(scope="module")
def three_servers(spark, tmp_path_factory) -> str:
    """Export three servers' copies of a table on day 31 (March 2), plus server 1's file history from day 23.

    Server 1's data file is captured at 10, 20, 15 and 30 MB, and moves to another drive before the third capture.
    """
    fleet = Fleet(spark, tmp_path_factory.mktemp("three_servers"))
    for capture_day, size_mb, used_mb, drive in [
        (23, 10, 5, "D"),
        (28, 20, None, "D"),
        (29, 15, 7, "e"),
        (31, 30, 8, "e"),
    ]:
        database = (
            fleet.capture(capture_day)
            .database()
            .file(128 * size_mb, used_mb and 128 * used_mb, path=f"{drive}:\\data")
        )
    database.file(
        256,
        128,
        2,
        "/logs/shop",
        type_desc="LOG",
        growth=10,
        is_percent_growth=True,
        max_size=270,
    )
    partitions = [
        {"row_count": 30},
        {"row_count": None},
        {"row_count": 90, "data_compression": 2},
    ]
    table = database.table().index(
        None, 0, "", partitions=partitions, user_scans=6, user_updates=1
    )
    table.index("IX_A", 2, user_seeks=1, user_updates=8).index(
        "IX_SAME", 3, is_unique=True, user_lookups=2
    )
    fleet.capture(31, server=2).database("SHOP").table().index("IX_A", user_seeks=5)
    fleet.capture(31, server=3).database("shop").table().index(
        "IX_A", keys="b", user_seeks=2, user_updates=8
    )
    return fleet.export().folder


def test_duplicate_indexes_keeps_unique_index(spark, three_servers):
    assert collect_sorted_rows(design.duplicate_indexes(spark, three_servers)) == [
        (1, 5, 100, 2, "IX_A", 3, "IX_SAME")
    ]


def test_partition_skew(spark, three_servers):
    assert collect_sorted_rows(design.partition_skew(spark, three_servers)) == [
        (1, 5, 100, 0, 3, 1, 120, 3, 0.75, True)
    ]


def test_reclaimable_space_is_compared_with_data_files_only(spark, three_servers):
    assert collect_sorted_rows(design.reclaimable_space(spark, three_servers)) == [
        (1, 5, "Shop", 1, 8, Decimal("7.53"), 8, 22, 7.53 / 8)
    ]


def test_definition_drift_flags_copy_with_different_key(spark, three_servers):
    assert collect_sorted_rows(design.index_definition_drift(spark, three_servers)) == [
        (
            3,
            5,
            100,
            2,
            "shop",
            "dbo",
            "Orders",
            "IX_A",
            3,
            2,
            statement("IX_A", "b"),
            statement("IX_A", "a"),
        )
    ]


def test_read_write_ratio_of_exactly_one_quarter_is_not_classified_as_rare(
    spark, three_servers
):
    assert collect_sorted_rows(design.fleet_index_verdicts(spark, three_servers)) == [
        ("dbo", "Orders", "IX_A", 3, 1, 8, 16, "somewhere")
    ]


def test_table_profile_counts_usage_once_and_pages_per_partition(spark, three_servers):
    assert collect_sorted_rows(
        design.table_read_write_profile(spark, three_servers).where("server_id < 3")
    ) == [
        (1, 5, 100, "dbo", "Orders", True, 2, 1, 6, 2, 9, 8, 120, 3000, 2000),
        (2, 5, 100, "dbo", "Orders", False, 1, 5, 0, 0, 0, 0, 0, 0, 1000),
    ]


def test_database_space_breakdown(spark, three_servers):
    assert collect_sorted_rows(
        storage.database_space_breakdown(spark, three_servers)
    ) == [
        (1, day(23), 5, 1280, 0, 0, 640, 640, 0),
        (1, day(28), 5, 2560, 0, 0, None, None, 0),
        (1, day(29), 5, 1920, 0, 0, 896, 1024, 0),
        (
            1,
            day(31),
            5,
            3840,
            3 * 936 + 2 * 36,
            3 * 64 + 2 * 964,
            1024 - 5000,
            2816,
            256,
        ),
    ]


def test_file_growth_does_not_forward_fill_null_used_space(spark, three_servers):
    assert collect_sorted_rows(storage.file_growth_history(spark, three_servers)) == [
        (1, 5, 1, day(23), 10, 5, None, None, None, None),
        (1, 5, 1, day(28), 20, None, day(23), 10, None, "grew"),
        (1, 5, 1, day(29), 15, 7, day(28), -5, None, "shrank"),
        (1, 5, 1, day(31), 30, 8, day(29), 15, 1, "grew"),
        (1, 5, 2, day(31), 2, 1, None, None, None, None),
    ]


def test_file_growth_is_attributed_to_month_of_later_capture(spark, three_servers):
    assert collect_sorted_rows(storage.file_growth_by_month(spark, three_servers)) == [
        (1, 5, "LOG", date(2024, 3, 1), 0, 0, 0, 0, 0),
        (1, 5, "ROWS", date(2024, 2, 1), 1, 1, 10, 5, 1),
        (1, 5, "ROWS", date(2024, 3, 1), 1, 0, 15, 0, 0),
    ]


def test_file_move_creates_new_settings_version(spark, three_servers):
    assert collect_sorted_rows(
        storage.file_setting_history(spark, three_servers).where("file_id = 1")
    ) == [
        (
            1,
            5,
            1,
            1,
            "data",
            "D:\\data",
            False,
            "By 64 MB - Unrestricted",
            day(23),
            day(29),
            day(28),
        ),
        (
            1,
            5,
            1,
            2,
            "data",
            "e:\\data",
            False,
            "By 64 MB - Unrestricted",
            day(29),
            None,
            day(31),
        ),
    ]


def test_volume_growth(spark, three_servers):
    assert collect_sorted_rows(storage.volume_growth(spark, three_servers)) == [
        (1, "/logs", day(31), day(31), 1, 2, 2, None),
        (1, "d:", day(23), day(28), 1, 10, 20, 2.0),
        (1, "e:", day(29), day(31), 1, 15, 30, 7.5),
    ]


def test_daily_storage_forward_fills_days_without_capture(spark, three_servers):
    assert collect_sorted_rows(storage.daily_storage_series(spark, three_servers)) == [
        (1, day(23).date(), day(23), False, 1, 10, 5, None),
        *(
            (1, day(gap_day).date(), day(23), True, 1, 10, 5, None)
            for gap_day in range(24, 28)
        ),
        (1, day(28).date(), day(28), False, 1, 20, None, None),
        (1, day(29).date(), day(29), False, 1, 15, 7, None),
        (1, day(30).date(), day(29), True, 1, 15, 7, 5),
        (1, day(31).date(), day(31), False, 2, 32, 9, 22),
    ]


def test_max_size_caps_last_growth_increment(spark, three_servers):
    assert collect_sorted_rows(storage.file_growth_headroom(spark, three_servers)) == [
        (1, 5, 1, 3840, 2816, "unlimited", 8192, None),
        (1, 5, 2, 256, 128, "last_step", 14, 14),
    ]
