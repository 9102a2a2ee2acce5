"""Tests that incremental lifetime totals match a full recompute without reading older weekly partitions."""

from pathlib import Path
from random import Random
from shutil import rmtree

import pytest

from fleetgauge.history import editions, reports
from fleetgauge.history.records import merge_history
from fleetgauge.history.tables import INDEX_HISTORY, compact
from fleetgauge.history.totals import carry_forward, running_totals
from fleetgauge.sources.store import Snapshot, Store
from tests.comparison import get_physical_plan, collect_sorted_rows
from tests.fleets import day

REPORT = "index_usage_with_totals"
SERVERS = range(4)


def check(
    server_id: int,
    start_day: float,
    check_day: float,
    seeks: int | None,
    index: str = "IX_A",
) -> dict:
    """Build the history row for a single index metrics check."""
    return {
        **{
            "server_id": server_id,
            "index_name": index,
            "index_hash": f"{server_id}:{index}",
            "user_seeks": seeks,
        },
        **{
            "server_start_time": day(start_day),
            "date_initially_checked": day(check_day),
            "date_last_checked": day(check_day),
        },
        "index_metrics_checks": 1,
    }


class TotalsHarness:
    """An index history in two buckets, and editions that follow it on request."""

    def __init__(self, spark, base_dir: Path):
        self.spark = spark
        self.editions = Store(spark, str(base_dir / "reports"))
        self.store = Store(spark, str(base_dir / "store"), buckets=2)

    def load(self, *checks: dict) -> None:
        """Upsert check rows into the index history."""
        updates_df = merge_history(
            self.spark.createDataFrame(list(checks), INDEX_HISTORY.schema.ddl).coalesce(
                1
            )
        )
        with self.store.change() as transaction:
            transaction.upsert(
                INDEX_HISTORY, updates_df, merge_history, outline=updates_df
            )

    def refresh(self, snapshot: Snapshot | None = None) -> None:
        """Refresh the materialized reports from a history snapshot, defaulting to the latest."""
        self.source = snapshot or self.store.snapshot()
        editions.refresh(self.editions, self.source)

    def checked(self, *columns: str) -> list[tuple]:
        """Assert that the materialized report matches a full recompute, then collect the given columns."""
        actual_df = self.spark.sql(
            editions.report_sql(self.editions.snapshot(), REPORT)
        )
        expected_df = reports.usage_with_totals(self.source.read(INDEX_HISTORY))
        assert actual_df.dtypes == expected_df.dtypes and collect_sorted_rows(
            actual_df
        ) == collect_sorted_rows(expected_df)
        return collect_sorted_rows(actual_df, *columns)


@pytest.fixture
def totals(spark, tmp_path, monkeypatch) -> TotalsHarness:
    """Return a harness whose servers restart weekly, with ten index seeks in each of four uptime periods."""
    monkeypatch.setattr(
        editions, "KEPT_REPORTS", {REPORT: editions.KEPT_REPORTS[REPORT]}
    )
    harness = TotalsHarness(spark, tmp_path)
    harness.load(
        *(
            check(server_id, start_day, start_day + 1, 10)
            for server_id in SERVERS
            for start_day in (5, 12, 19, 26)
        )
    )
    harness.refresh()
    return harness


def test_nightly_fleet_refresh_skips_earlier_weekly_partitions(totals, opened_folders):
    totals.load(*(check(server_id, 26, 28, 15) for server_id in SERVERS))
    opened_folders.clear()
    totals.refresh()
    weeks = {
        folder.partition("=")[2][:10]
        for folder in opened_folders
        if folder.startswith(INDEX_HISTORY.name)
    }
    assert weeks == {"2024-02-26"}
    assert (
        totals.checked("user_seeks", "total_user_seeks", "total_index_metrics_checks")
        == [(15, 45, 5)] * 4
    )


def test_totals_handle_decreasing_null_and_max_long_counters(totals):
    totals.load(
        check(0, 26, 28, 7, "Lost"),
        check(0, 26, 28, 2**63 - 2, "Huge"),
        check(0, 26, 28, 7, "Zero"),
    )
    totals.refresh()
    totals.load(
        check(0, 26, 29, None, "Lost"),
        check(0, 26, 29, 2**63 - 1, "Huge"),
        check(0, 26, 29, 0, "Zero"),
    )
    totals.refresh()
    seeks_by_index = dict(totals.checked("index_name", "total_user_seeks"))
    assert seeks_by_index == {"IX_A": 40, "Lost": None, "Huge": 2**63 - 1, "Zero": 0}


def test_incremental_totals_handle_late_data_skipped_refreshes_and_compaction(totals):
    rng = Random(1)

    def make_random_check() -> dict:
        start_day = rng.choice([12, 19, 26, 33, 40])
        seeks = rng.choice([None, rng.randrange(100)])
        index = rng.choice(["IX_A", "IX_B"])
        return check(
            rng.choice(SERVERS), start_day, start_day + 9 * rng.random(), seeks, index
        )

    for step in range(4):
        totals.load(*(make_random_check() for _ in range(12)))
        if step == 1:
            compact(totals.store)
        else:
            totals.refresh()
            totals.checked()


@pytest.mark.parametrize("keeps_the_folder", [False, True], ids=["removed", "emptied"])
def test_totals_are_recomputed_when_replaced_folders_were_vacuumed(
    totals, keeps_the_folder
):
    totals.load(check(0, 26, 28, 15))
    (replaced_dir,) = map(Path, totals.store.unused_folders(keep_versions=1))
    rmtree(replaced_dir)
    if keeps_the_folder:
        replaced_dir.mkdir()
    totals.refresh()
    assert totals.checked("total_user_seeks") == [(40,), (40,), (40,), (45,)]


def test_totals_are_recomputed_for_earlier_snapshot_or_different_store(
    spark, tmp_path, totals
):
    earlier_snapshot = totals.source
    totals.load(check(0, 33, 34, 1), check(0, 33, 34, 1, "IX_New"))
    totals.refresh()
    totals.refresh(earlier_snapshot)
    assert totals.checked("total_user_seeks") == [(40,)] * 4

    totals.store = Store(spark, str(tmp_path / "other"), buckets=2)
    totals.load(check(0, 5, 6, 1))
    totals.load(check(0, 12, 13, 2))
    totals.refresh()
    assert totals.checked("total_user_seeks") == [(3,)]


def test_missing_incremental_state_is_backfilled_in_every_bucket(
    spark, tmp_path, totals, monkeypatch
):
    totals.editions = Store(spark, str(tmp_path / "plain"))
    with monkeypatch.context() as patch:
        patch.setitem(
            editions.KEPT_REPORTS,
            REPORT,
            editions.MaterializedReport(reports.usage_with_totals),
        )
        totals.refresh()
    for server_ids, check_day in [([0], 28), (SERVERS, 29)]:
        totals.load(
            *(check(server_id, 26, check_day, check_day) for server_id in server_ids)
        )
        totals.refresh()
    assert totals.checked("total_user_seeks") == [(59,)] * 4


@pytest.fixture
def two_versions(spark, tmp_path) -> list:
    """Return two checks of one index in the same uptime period, each read from its own Parquet dataset."""
    for name, check_day in [("earlier", 1), ("later", 2)]:
        spark.createDataFrame(
            [check(1, 0, check_day, check_day)], INDEX_HISTORY.schema.ddl
        ).write.parquet(str(tmp_path / name))
    return [spark.read.parquet(str(tmp_path / name)) for name in ("earlier", "later")]


@pytest.mark.parametrize("reduce_rows", [merge_history, running_totals])
def test_history_rows_are_sorted_once(two_versions, reduce_rows):
    earlier_df, later_df = two_versions
    reduced_df = reduce_rows(earlier_df.union(later_df))
    assert get_physical_plan(reduced_df).count("Sort [") == 1
    assert collect_sorted_rows(
        reduced_df, "date_initially_checked", "date_last_checked"
    ) == [(day(1), day(2))]


def test_scan_of_replaced_rows_prunes_statement_columns(two_versions, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    earlier_df, later_df = two_versions
    merged_df = merge_history(earlier_df.union(later_df)).localCheckpoint()
    totals_df = carry_forward(
        running_totals(earlier_df).localCheckpoint(), earlier_df, merged_df
    )
    (scan,) = [
        line
        for line in get_physical_plan(totals_df).splitlines()
        if "FileScan" in line and "/earlier" in line
    ]
    _, read_schema = scan.split("ReadSchema:")
    assert "user_seeks" in read_schema and "statement" not in read_schema
    assert collect_sorted_rows(totals_df) == collect_sorted_rows(
        running_totals(merged_df)
    )
