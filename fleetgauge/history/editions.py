"""The standard reports as materialized tables, refreshed incrementally by bucket.

Each report row depends on a single server, so a report bucket depends only on the same bucket of its source. Reports
live in a separate store with the same bucketing as the history store. Each report records a digest of the source
folders that each bucket was built from, and a refresh rebuilds the buckets whose digest changed. This metadata is
committed with the rows, so the next refresh catches up after a failed or skipped one.

A nightly load of the whole fleet makes every bucket stale, so no report may require scanning all weeks of a bucket.
Reports on current uptimes read only the weeks since those uptimes began, and lifetime totals are updated incrementally
from the changed folders.

There are two dependencies outside the source table. A restart ends the current uptime without changing a history row,
so the report store also tracks each server's uptime. Scripts expire relative to the latest capture of the whole fleet,
so they are stored regardless of age and filtered at read time.
"""

import json
from collections.abc import Callable, Collection
from dataclasses import dataclass, replace
from functools import partial
from hashlib import sha1
from typing import Any

from pyspark.sql import DataFrame

from fleetgauge.history import reports, totals
from fleetgauge.history.tables import INDEX_HISTORY, LATEST_FILES, LOADED_CAPTURES
from fleetgauge.keys import UPTIME_KEY
from fleetgauge.session import run_concurrently
from fleetgauge.sources.exports import newest_captures
from fleetgauge.sources.filesystem import Folder
from fleetgauge.sources.schemas import TableSchema
from fleetgauge.sources.scratch import scratch_scope
from fleetgauge.sources.store import Transaction, Snapshot, Store, StoredTable

# Each server's latest loaded capture, which identifies its current uptime.
CURRENT_UPTIMES = StoredTable(
    "current_uptimes",
    TableSchema(
        "server_id bigint, captured_at timestamp_ntz, server_start_time timestamp_ntz",
        ["server_id"],
    ),
    by_server=True,
)


@dataclass(frozen=True)
class MaterializedReport:
    """Definition of a report built from a source table, plus the current uptimes if ``of_uptime`` is set.

    ``expires_by`` names a hidden column used to filter out expired rows at read time. ``bookkeeping`` lists the hidden
    columns needed for incremental refresh: ``carry_forward`` takes the stored rows and the rows since removed from and
    added to the source, and returns the same result as a full ``build``.
    """

    build: Callable[..., DataFrame]
    source: StoredTable = INDEX_HISTORY
    of_uptime: bool = False
    expires_by: str | None = None
    carry_forward: Callable[[DataFrame, DataFrame, DataFrame], DataFrame] | None = None
    bookkeeping: Collection[str] = ()


KEPT_REPORTS = {
    "index_usage_with_totals": MaterializedReport(
        totals.running_totals,
        carry_forward=totals.carry_forward,
        bookkeeping=totals.INTERNAL_COLUMNS,
    ),
    "active_index_metrics": MaterializedReport(reports.active_metrics, of_uptime=True),
    "active_index_details": MaterializedReport(reports.active_details, of_uptime=True),
    "rarely_used_indexes": MaterializedReport(reports.rarely_used, of_uptime=True),
    "index_scripts": MaterializedReport(
        reports.dated_scripts, of_uptime=True, expires_by="date_last_checked"
    ),
    "current_file_sizes": MaterializedReport(reports.file_sizes, LATEST_FILES),
}


def refresh(report_store: Store, source: Snapshot) -> Snapshot:
    """Refresh the materialized reports from a history snapshot in one commit, and return the resulting snapshot.

    Reports built from a store with different bucketing are rebuilt from scratch.
    """
    report_snapshot = report_store.snapshot()
    reusable_tables = (
        report_snapshot.tables if report_snapshot.buckets == source.buckets else {}
    )
    change = Transaction(
        replace(report_snapshot, tables=reusable_tables, first_buckets=source.buckets)
    )
    with scratch_scope():
        restarted = _refresh_current_uptimes(change, source)
        run_concurrently(
            source.spark,
            *(
                partial(_rebuild, change, source, name, restarted)
                for name in KEPT_REPORTS
            ),
        )
    change.commit()
    return change.after


def report_sql(report_snapshot: Snapshot, name: str) -> str:
    """Build a report's SQL query, pinned to the folders of one snapshot so that it never mixes versions."""
    table = report_snapshot.table(name)
    expires_by = KEPT_REPORTS[name].expires_by
    hidden_columns = {expires_by, *KEPT_REPORTS[name].bookkeeping}
    types = {
        column: dtype
        for column, dtype in table.schema.types.items()
        if column not in hidden_columns
    }
    if not (folders := sorted(report_snapshot.folders(table))):
        return f"SELECT {', '.join(f'CAST(NULL AS {dtype}) AS {column}' for column, dtype in types.items())} WHERE false"
    path_glob = f"{Folder(report_snapshot.spark, report_snapshot.path).uri}/{{{','.join(folders)}}}".replace(
        "`", "``"
    )
    query = f"SELECT {', '.join(types)} FROM parquet.`{path_glob}`"
    if expires_by:
        newest_capture = report_snapshot.note(CURRENT_UPTIMES)["newest_capture"]
        query += f" WHERE {expires_by} > TIMESTAMP_NTZ '{newest_capture}' - INTERVAL {reports.FRESHNESS_DAYS} DAYS"
    return query


def _refresh_current_uptimes(change: Transaction, source: Snapshot) -> set[int]:
    """Apply the captures loaded since the last refresh, and return the buckets in which an uptime changed."""
    metadata = change.before.note(CURRENT_UPTIMES)
    processed = set(metadata.get("folders", ()))
    loaded = source.folders(LOADED_CAPTURES).keys()
    if processed == loaded:
        return set()
    # Processed folders are missing only if the source was compacted or is a different store.
    is_append_only = processed <= loaded
    captures = source.read_folders(
        LOADED_CAPTURES, loaded - processed if is_append_only else loaded
    )
    latest_per_server = newest_captures(captures.select(CURRENT_UPTIMES.schema.columns))
    if is_append_only:
        change.upsert(
            CURRENT_UPTIMES, latest_per_server, newest_captures, outline=captures
        )
    else:
        change.replace(CURRENT_UPTIMES, latest_per_server)

    before, after = (
        uptimes.select(UPTIME_KEY) for uptimes in change.compare(CURRENT_UPTIMES)
    )
    changed_uptimes = before.union(after).groupBy(UPTIME_KEY).count().where("count = 1")
    restarted, (newest_capture,) = run_concurrently(
        source.spark,
        lambda: change.after.cells_of(CURRENT_UPTIMES, changed_uptimes),
        captures.selectExpr("string(max(captured_at))").first,
    )
    if processed and is_append_only:
        newest_capture = max(newest_capture, metadata["newest_capture"])
    change.note(CURRENT_UPTIMES, folders=sorted(loaded), newest_capture=newest_capture)
    return {partition.bucket for partition in restarted}


def _rebuild(
    change: Transaction, source: Snapshot, name: str, restarted: Collection[int]
) -> None:
    """Rebuild a report's stale buckets. Reports on current uptimes read only the weeks since those uptimes began."""
    report = KEPT_REPORTS[name]

    def build_rows(buckets: Collection[int]) -> DataFrame:
        if not report.of_uptime:
            return report.build(
                source.read(report.source, source.cells_in(report.source, buckets))
            )
        uptimes = change.after.read(
            CURRENT_UPTIMES, change.after.cells_in(CURRENT_UPTIMES, buckets)
        )
        partitions = source.cells_for_keys(report.source, uptimes) if buckets else ()
        return report.build(source.read(report.source, partitions), uptimes)

    schema_ddl = ", ".join(
        f"{column} {dtype}" for column, dtype in build_rows(()).dtypes
    )
    table = StoredTable(name, TableSchema(schema_ddl), by_server=True)
    metadata, digests = change.before.note(table), _compute_bucket_digests(
        source, report, table
    )
    stale_buckets = {
        int(bucket)
        for bucket, _ in digests.items() ^ metadata.get("built_from", {}).items()
    }
    if stale_buckets := stale_buckets.union(restarted if report.of_uptime else ()):
        base_folders = (
            _get_incremental_base_folders(
                source, report, table, metadata, stale_buckets
            )
            if report.carry_forward
            else {}
        )
        rows = build_rows(stale_buckets - base_folders.keys())
        if base_folders:
            stored = change.before.read(
                table, change.before.cells_in(table, base_folders)
            )
            rows = rows.unionByName(
                report.carry_forward(
                    stored, *_read_changes_since(source, report.source, base_folders)
                )
            )
        change.replace(table, rows, change.before.cells_in(table, stale_buckets))
        metadata = {"built_from": digests, "source_version": source.version}
    change.note(table, **metadata)


def _compute_bucket_digests(
    source: Snapshot, report: MaterializedReport, table: StoredTable
) -> dict[str, str]:
    """Compute a digest of the report schema and the source folders for each bucket."""
    return {
        str(bucket): sha1(json.dumps([table.schema.ddl, folders]).encode()).hexdigest()
        for bucket, folders in source.folders_by_bucket(report.source).items()
    }


def _get_incremental_base_folders(
    source: Snapshot,
    report: MaterializedReport,
    table: StoredTable,
    metadata: dict[str, Any],
    stale_buckets: Collection[int],
) -> dict[int, list[str]]:
    """Map each stale bucket that can be refreshed incrementally to the source folders it was last built from.

    A bucket needs a full rebuild instead if it was built from another store or a later version, if all its folders
    were rewritten, or if its replaced folders have since been fully or partly deleted.
    """
    store = Store(source.spark, source.path)
    root = Folder(source.spark, source.path)
    if (
        version := metadata.get("source_version")
    ) not in store.versions() or version > source.version:
        return {}
    base_snapshot = store.snapshot(version)
    digests = _compute_bucket_digests(base_snapshot, report, table)
    base_sizes = base_snapshot.folders(report.source)
    current_folders = source.folders(report.source)

    def is_intact(folder: str) -> bool:
        return folder in current_folders or (
            root.exists(folder) and root.size(folder) == base_sizes[folder]
        )

    return {
        bucket: folders
        for bucket, folders in base_snapshot.folders_by_bucket(report.source).items()
        if bucket in stale_buckets
        and digests[str(bucket)] == metadata["built_from"].get(str(bucket))
        and not current_folders.keys().isdisjoint(folders)
        and all(map(is_intact, folders))
    }


def _read_changes_since(
    source: Snapshot, table: StoredTable, base_folders: dict[int, list[str]]
) -> tuple[DataFrame, DataFrame]:
    """Return the rows removed from and added to the given buckets, relative to ``base_folders``."""
    current_folders = source.folders_by_bucket(table)
    old, new = (
        {folder for bucket in base_folders for folder in by_bucket[bucket]}
        for by_bucket in (base_folders, current_folders)
    )
    return source.read_folders(table, old - new), source.read_folders(table, new - old)
