"""Compare operators on condensed rows with per-capture results computed in plain Python."""

from datetime import datetime
from random import Random

import pytest

from fleetgauge.history.records import index_history
from fleetgauge.operators import joins
from fleetgauge.operators.presence import (
    BLOCK_SIZE,
    condense,
    first_or_null_per_snapshot,
    first_per_snapshot,
    collect_per_snapshot,
    join_per_snapshot,
    split_consecutive_runs,
    anti_join_per_snapshot,
)
from fleetgauge.sources.counts import TableStats
from fleetgauge.sources.timeline import Timeline
from tests.comparison import collect_sorted_rows
from tests.fleets import day

# Enough captures for two full blocks and a partial one. The last capture is incomplete, and the server restarts once.
CAPTURE_TIMES = [day(i / 2) for i in range(2 * BLOCK_SIZE + 6)]
COMPLETE_CAPTURE_TIMES = CAPTURE_TIMES[:-1]
RESTART_TIME = CAPTURE_TIMES[BLOCK_SIZE + 10]


def get_server_start_time(captured_at: datetime) -> datetime:
    """Return the most recent server start time as of `captured_at`."""
    return RESTART_TIME if captured_at >= RESTART_TIME else day(-1)


@pytest.fixture(
    params=[len(CAPTURE_TIMES), joins.MAX_BROADCAST_ROWS + 1],
    ids=["broadcast", "shuffled"],
)
def timeline(spark, request) -> Timeline:
    """Build a timeline of the complete captures, with every input row duplicated."""
    rows = [
        (1, captured_at, get_server_start_time(captured_at))
        for captured_at in COMPLETE_CAPTURE_TIMES * 2
    ]
    schema = (
        "server_id bigint, captured_at timestamp_ntz, server_start_time timestamp_ntz"
    )
    return Timeline(
        spark.createDataFrame(rows, schema), TableStats(rows=request.param, servers=1)
    )


def generate_snapshots(seed: int) -> set[tuple]:
    """Generate (captured_at, key, slot, value) rows whose values occasionally change, revert, become null or go missing."""
    rng, rows = Random(seed), set()
    for key in range(3):
        for slot in range(3):
            value = "a"
            for captured_at in CAPTURE_TIMES:
                value = (
                    rng.choice(["a", "b", None, "absent", "absent"])
                    if rng.random() < 0.1
                    else value
                )
                rows |= (
                    set() if value == "absent" else {(captured_at, key, slot, value)}
                )
    return rows


@pytest.fixture
def condensed(spark, timeline):
    """Return a function that duplicates and condenses snapshot rows, optionally prefixing the slot and value columns."""

    def condense_snapshots(rows: set[tuple], prefix: str = ""):
        schema = f"server_id bigint, captured_at timestamp_ntz, key int, {prefix}slot int, {prefix}value string"
        return timeline.condense(
            spark.createDataFrame([(1, *row) for row in rows] * 2, schema)
        )

    return condense_snapshots


def assert_expands_to(
    timeline: Timeline, condensed_df, columns: list[str], expected: list[tuple]
) -> None:
    """Assert that the condensed rows expand to exactly the expected rows of the complete captures."""
    actual = timeline.expand(condensed_df).select("captured_at", *columns).collect()
    assert sorted(map(repr, map(tuple, actual))) == sorted(
        repr(row) for row in expected if row[0] in COMPLETE_CAPTURE_TIMES
    )


def test_condense_drops_only_duplicates_and_incomplete_captures(timeline, condensed):
    condensed_df = condensed(generate_snapshots(1))
    assert_expands_to(
        timeline, condensed_df, ["key", "slot", "value"], list(generate_snapshots(1))
    )
    assert condensed_df.count() < len(generate_snapshots(1)) / 10


def test_join_matches_only_rows_from_same_capture(timeline, condensed):
    left = generate_snapshots(2)
    right = generate_snapshots(3)
    joined_df = join_per_snapshot(
        condensed(left), condensed(right, "other_"), ["server_id", "key"]
    )
    expected = [
        (*row, *other[2:]) for row in left for other in right if row[:2] == other[:2]
    ]
    assert_expands_to(
        timeline,
        joined_df,
        ["key", "slot", "value", "other_slot", "other_value"],
        expected,
    )


def test_anti_join_returns_unmatched_rows_per_capture(timeline, condensed):
    left = generate_snapshots(7)
    right = {other for other in generate_snapshots(8) if other[1] > 0}
    right_keys_df = condense(condensed(right), without=["value"])
    right_keys = {other[:3] for other in right}
    unmatched_df = anti_join_per_snapshot(
        condensed(left), right_keys_df, ["server_id", "key", "slot"]
    )
    assert_expands_to(
        timeline,
        unmatched_df,
        ["key", "slot", "value"],
        [row for row in left if row[:3] not in right_keys],
    )


def test_collect_aggregates_rows_per_capture(timeline, condensed):
    rows = generate_snapshots(4)
    parts = {part for part in generate_snapshots(5) if part[1] > 0}
    join_keys = ["server_id", "key"]
    joined_df = join_per_snapshot(
        condensed(rows),
        collect_per_snapshot(condensed(parts, "part_"), join_keys, "parts"),
        join_keys,
        "left",
    )
    slots_df = joined_df.selectExpr("*", "coalesce(parts.part_slot, array()) AS slots")
    expected = [
        (*row, sorted(part[2] for part in parts if part[:2] == row[:2])) for row in rows
    ]
    assert_expands_to(timeline, slots_df, ["key", "slot", "value", "slots"], expected)


def test_first_row_is_selected_per_capture(timeline, condensed):
    rows = generate_snapshots(6)
    expected = [
        row
        for row in rows
        if row[2] == min(other[2] for other in rows if other[:2] == row[:2])
    ]
    first_df = first_per_snapshot(condensed(rows), ["server_id", "key"], "slot")
    assert_expands_to(timeline, first_df, ["key", "slot", "value"], expected)


def test_first_or_null_returns_nulls_for_key_missing_from_capture(timeline, condensed):
    rows = generate_snapshots(9)
    first_df = first_or_null_per_snapshot(
        condensed(rows), ["server_id", "key"], ["slot"], ["slot"]
    )
    keys = [(captured_at, key) for captured_at in CAPTURE_TIMES for key in range(3)]
    expected = [
        (*key, min((row[2] for row in rows if row[:2] == key), default=None))
        for key in keys
    ]
    assert None in {slot for _, _, slot in expected}
    assert_expands_to(timeline, first_df, ["key", "slot"], expected)


def test_runs_split_at_gaps_block_boundaries_and_restarts(timeline, condensed):
    capture_indices = [0, 1, 3, *range(BLOCK_SIZE - 2, len(CAPTURE_TIMES))]
    runs = timeline.dated(
        split_consecutive_runs(
            condensed({(CAPTURE_TIMES[i], 0, 0, "a") for i in capture_indices})
        ),
        by_uptime=True,
    )
    starts = [0, 3, BLOCK_SIZE - 2, BLOCK_SIZE, BLOCK_SIZE + 10, 2 * BLOCK_SIZE]
    ends = [
        1,
        3,
        BLOCK_SIZE - 1,
        BLOCK_SIZE + 9,
        2 * BLOCK_SIZE - 1,
        len(COMPLETE_CAPTURE_TIMES) - 1,
    ]
    expected = [
        (
            CAPTURE_TIMES[start],
            CAPTURE_TIMES[end],
            get_server_start_time(CAPTURE_TIMES[start]),
        )
        for start, end in zip(starts, ends)
    ]
    assert (
        collect_sorted_rows(runs, "first_seen", "last_seen", "server_start_time")
        == expected
    )


def test_history_row_spans_multiple_blocks(fleet):
    for capture_day in range(1, 2 * BLOCK_SIZE + 2):
        keys = "ab" if capture_day == BLOCK_SIZE + 1 else "a"
        fleet.capture(capture_day).database().table().index(
            keys=keys, user_seeks=capture_day
        )
    columns = [
        "index_metrics_checks",
        "user_seeks",
        "date_initially_checked",
        "date_last_checked",
    ]
    assert collect_sorted_rows(index_history(fleet.export()), *columns) == [
        (1, BLOCK_SIZE + 1, day(BLOCK_SIZE + 1), day(BLOCK_SIZE + 1)),
        (2 * BLOCK_SIZE, 2 * BLOCK_SIZE + 1, day(1), day(2 * BLOCK_SIZE + 1)),
    ]
