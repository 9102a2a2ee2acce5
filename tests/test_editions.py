"""Tests that published reports refresh incrementally by bucket and always match a full rebuild."""

from pathlib import Path

import pytest

from fleetgauge.history import editions, loads
from fleetgauge.history.publishing import (
    REPORTS,
    loading,
    publish_in_catalog,
    build_standard_report,
    unpublish,
    find_unused_report_folders,
)
from fleetgauge.history.tables import compact
from fleetgauge.sources.store import Snapshot, Store, StoreError
from tests.comparison import collect_sorted_rows
from tests.fleets import Fleet

# With four buckets, server 7 shares its bucket with some, but not all, of these servers.
SERVERS = range(12)
UPTIME_REPORTS = {
    name for name, report in editions.KEPT_REPORTS.items() if report.of_uptime
}


class PublishedStoreHarness:
    """Test harness for a published store, seeded with a day 1 capture for every server."""

    def __init__(self, spark, folder: Path):
        self.fleet = Fleet(spark, folder / "exports")
        self.store = Store(spark, str(folder / "store"), buckets=4)
        self.editions = Store(spark, str(folder / "reports"))
        self.database = f"editions_{abs(hash(folder))}"
        publish_in_catalog(self.store, self.database, self.editions.path)
        for server in SERVERS:
            self.capture(1, server)
        self.load()

    def capture(self, day_num: float, server: int) -> None:
        """Add a capture with one file and one rarely used index."""
        self.fleet.capture(day_num, server=server).database().file(
            128 * int(day_num)
        ).table().index(user_updates=int(day_num))

    def load(self) -> dict[str, set[int]]:
        """Load pending captures and return the rewritten buckets for each report that changed."""
        before = self.editions.snapshot()
        with loading(self.store) as transaction:
            loads.stage_fleet(transaction, self.fleet.export())
        after = self.editions.snapshot()
        return {
            name: buckets
            for name in REPORTS
            if (buckets := get_rewritten_buckets(before, after, name))
        }

    def shown(self, name: str, *columns: str) -> list[tuple]:
        """Read a report's catalog view from a new Spark session and return its sorted rows."""
        return collect_sorted_rows(
            self.store.spark.newSession().table(f"{self.database}.{name}"), *columns
        )

    def assert_equals_a_full_rebuild(self) -> None:
        """Assert that every view matches its report recomputed from the entire store."""
        for name in REPORTS:
            assert self.shown(name) == collect_sorted_rows(
                build_standard_report(self.store.snapshot(), name)
            ), name


def get_rewritten_buckets(before: Snapshot, after: Snapshot, name: str) -> set[int]:
    old_folders, new_folders = (
        snapshot.folders_by_bucket(after.table(name)) for snapshot in (before, after)
    )
    return {
        bucket
        for bucket in old_folders.keys() | new_folders.keys()
        if old_folders.get(bucket) != new_folders.get(bucket)
    }


@pytest.fixture
def published(spark, tmp_path) -> PublishedStoreHarness:
    return PublishedStoreHarness(spark, tmp_path)


def test_single_server_load_reads_and_rewrites_only_its_bucket(
    published, opened_folders
):
    published.capture(2, server=7)
    opened_folders.clear()
    rewritten_buckets = published.load()
    (bucket,) = rewritten_buckets["current_file_sizes"]
    assert rewritten_buckets == dict.fromkeys(REPORTS, {bucket})
    bucketed_tables = ("index_history", "latest_files", "current_uptimes")
    assert {
        int(folder[-1])
        for folder in opened_folders
        if folder.startswith(bucketed_tables)
    } == {bucket}
    published.assert_equals_a_full_rebuild()

    superseded_folders = [
        Path(folder)
        for folder in find_unused_report_folders(published.store, keep_versions=1)
    ]
    assert {folder.parts[-3] for folder in superseded_folders} == {
        *REPORTS,
        "current_uptimes",
    }
    assert all(
        folder.is_dir() and folder.name.endswith(f"_{bucket}")
        for folder in superseded_folders
    )


def test_captures_without_history_rows_expire_scripts_and_close_uptimes(published):
    published.fleet.capture(5.75, server=7)
    assert published.load() == {}
    assert len(published.shown("index_scripts")) == len(SERVERS)

    published.fleet.capture(6, started=5.875, server=7)
    rewritten_buckets = published.load()
    assert rewritten_buckets.keys() == UPTIME_REPORTS and all(
        len(buckets) == 1 for buckets in rewritten_buckets.values()
    )
    assert published.shown("index_scripts") == []
    assert published.shown("active_index_metrics", "server_id") == [
        (server,) for server in SERVERS if server != 7
    ]
    published.assert_equals_a_full_rebuild()


def test_failed_refresh_leaves_views_unchanged_and_recovers_after_compaction(
    published, monkeypatch
):
    original_rebuild = editions._rebuild
    initial_rows = published.shown("active_index_metrics")

    def fail_on_index_scripts(transaction, source, name, restarted):
        if name == "index_scripts":
            raise InterruptedError
        original_rebuild(transaction, source, name, restarted)

    published.capture(2, server=7)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(editions, "_rebuild", fail_on_index_scripts)
        published.load()
    assert published.shown("active_index_metrics") == initial_rows
    compact(published.store)
    assert published.load().keys() == REPORTS.keys()
    assert published.shown("active_index_metrics") != initial_rows
    published.assert_equals_a_full_rebuild()
    versions = published.editions.versions()
    assert published.load() == {} and published.editions.versions() == versions


def test_reports_are_rebucketed_when_store_bucket_count_changes(published):
    compact(published.store, buckets=3)
    published.capture(2, server=7)
    assert published.load().keys() == REPORTS.keys()
    assert (
        published.store.snapshot().buckets == published.editions.snapshot().buckets == 3
    )
    check_counts = published.shown(
        "active_index_metrics", "server_id", "index_metrics_checks"
    )
    assert check_counts == [(server, 2 if server == 7 else 1) for server in SERVERS]
    published.assert_equals_a_full_rebuild()


def test_folders_referenced_by_stale_view_are_not_listed_as_unused(
    published, monkeypatch
):
    def fail_before_view_swap(*_):
        raise InterruptedError

    published.capture(2, server=7)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(editions, "report_sql", fail_before_view_swap)
        published.load()
    superseded_folders = published.editions.unused_folders(keep_versions=1)
    assert {Path(folder).parts[-3] for folder in superseded_folders} == {
        *REPORTS,
        "current_uptimes",
    }
    (unreferenced_folder,) = find_unused_report_folders(
        published.store, keep_versions=1
    )
    assert Path(unreferenced_folder).parts[-3] == "current_uptimes"
    published.load()
    assert (
        find_unused_report_folders(published.store, keep_versions=1)
        == superseded_folders
    )


def test_unpublished_reports_are_not_refreshed_until_republished(spark, published):
    unpublish(published.store, published.database)
    published.capture(2, server=7)
    assert published.load() == {}
    assert not any(
        spark.catalog.tableExists(f"{published.database}.{name}") for name in REPORTS
    )
    with pytest.raises(StoreError, match="not published"):
        unpublish(published.store, published.database)
    publish_in_catalog(published.store, published.database, published.editions.path)
    published.assert_equals_a_full_rebuild()


def test_reports_cannot_share_store_folder(store):
    with pytest.raises(StoreError, match="folder of their own"):
        publish_in_catalog(store, "nowhere", f"{store.path}/")
