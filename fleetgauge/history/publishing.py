"""Publish the standard reports under stable SQL names, for readers without access to raw exports.

Reports are published once. Every load then goes through ``loading``, which refreshes them after its commit.
Each view is pinned to the files of one version, so it never mixes old and new history. Temporary views compute their
report at read time. Persistent views read the materialized reports (see ``editions``), where a load rewrites only the
buckets it affects.
"""

import json
import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from hashlib import sha1

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.history import editions, reports
from fleetgauge.history.latest import latest_files, init_latest_files
from fleetgauge.history.tables import FILE_HISTORY, INDEX_HISTORY, LOADED_CAPTURES
from fleetgauge.sources.filesystem import Folder
from fleetgauge.sources.store import (
    Transaction,
    Snapshot,
    Store,
    StoredTable,
    StoreError,
)

# Maps each report's SQL name to its builder function and its inputs (stored tables or views of the store).
REPORTS = {
    "index_usage_with_totals": (reports.usage_with_totals, INDEX_HISTORY),
    "active_index_metrics": (reports.active_metrics, INDEX_HISTORY, LOADED_CAPTURES),
    "active_index_details": (reports.active_details, INDEX_HISTORY, LOADED_CAPTURES),
    "rarely_used_indexes": (reports.rarely_used, INDEX_HISTORY, LOADED_CAPTURES),
    "index_scripts": (reports.scripts, INDEX_HISTORY, LOADED_CAPTURES),
    "current_file_sizes": (reports.file_sizes, latest_files),
}

# Session config key holding the path of the store that backs the session's temporary views.
_SESSION_STORE_CONF_KEY = "spark.fleetgauge.publishedStore"

# Store subfolder with one small file for each time reports were published to or unpublished from a catalog database.
_PUBLICATIONS_FOLDER = "_publications"


def read_source(
    snapshot: Snapshot, source: StoredTable | Callable[[Snapshot], DataFrame]
) -> DataFrame:
    """Read a stored table or a view of the store."""
    return (
        snapshot.read(source) if isinstance(source, StoredTable) else source(snapshot)
    )


def build_standard_report(snapshot: Snapshot, name: str) -> DataFrame:
    """Build the named report from a store snapshot."""
    build_report, *sources = REPORTS[name]
    return build_report(*(read_source(snapshot, source) for source in sources))


def init_report_tables(store: Store) -> None:
    """Create the reports' source tables if they do not exist. Existing data is preserved."""
    with store.change() as change:
        change.create(INDEX_HISTORY, FILE_HISTORY)
        init_latest_files(change)


def publish_in_session(store: Store) -> list[str]:
    """Initialize the store if needed and register the reports as temporary views, refreshed by this session's loads.

    Returns the view names.
    """
    init_report_tables(store)
    store.spark.conf.set(_SESSION_STORE_CONF_KEY, store.path)
    _refresh_temp_views(store.snapshot())
    return list(REPORTS)


def publish_in_catalog(store: Store, database: str, report_folder: str) -> list[str]:
    """Materialize the reports under ``report_folder`` and create persistent views over them in a catalog database.

    Readers need access to that folder only. The store records the publication, so loads from any job refresh the views.
    """
    root = Folder(store.spark, store.path)
    if Folder(store.spark, report_folder).uri == root.uri:
        raise StoreError(f"the reports need a folder of their own, not {store.path}")
    init_report_tables(store)
    _refresh_catalog_views(store.snapshot(), database, report_folder)
    if _read_publications(root).get(database) != report_folder:
        _record_publication(root, database, report_folder)
    return [f"{database}.{name}" for name in REPORTS]


def unpublish(store: Store, database: str) -> None:
    """Drop the report views from a catalog database and stop loads from refreshing them.

    The report folder is retained, so republishing there only has to catch up on the intervening loads.
    """
    root = Folder(store.spark, store.path)
    if database not in _read_publications(root):
        raise StoreError(f"{store.path} is not published in {database}")
    for view in _list_existing_views(store.spark, database):
        store.spark.sql(f"DROP VIEW {view}")
    _record_publication(root, database, None)


def find_unused_report_folders(store: Store, keep_versions: int = 7) -> list[str]:
    """Return the published report folders referenced by neither the latest ``keep_versions`` versions nor any view.

    A view lags behind the materialized reports for as long as jobs fail, or cannot reach the catalog, before updating it.
    """
    spark = store.spark
    publications = _read_publications(Folder(store.spark, store.path))
    views = [
        view
        for database in publications
        for view in _list_existing_views(spark, database)
    ]
    referenced_folders = {
        name
        for view in views
        for name in re.split("[{,}]", spark.sql(f"SHOW CREATE TABLE {view}").first()[0])
    }
    return [
        unused_folder
        for report_store in (
            Store(spark, folder) for folder in sorted(set(publications.values()))
        )
        for unused_folder in report_store.unused_folders(keep_versions)
        if unused_folder.removeprefix(f"{report_store.path}/") not in referenced_folders
    ]


@contextmanager
def loading(store: Store) -> Iterator[Transaction]:
    """Open a transaction on the history store and refresh the published reports after it commits.

    If a job fails between the commit and the refresh, the next load catches up, even if it has no new data.
    """
    publications = _read_publications(Folder(store.spark, store.path))
    with store.change() as change:
        yield change
        if publications:
            init_latest_files(change)
    if store.spark.conf.get(_SESSION_STORE_CONF_KEY, None) == store.path:
        _refresh_temp_views(change.after)
    for database, report_folder in publications.items():
        _refresh_catalog_views(change.after, database, report_folder)


def _read_publications(root: Folder) -> dict[str, str]:
    """Return the latest report folder for each catalog database in which the store is still published."""
    entries = (
        json.loads(root.read_text(f"{_PUBLICATIONS_FOLDER}/{name}"))
        for name in root.children(_PUBLICATIONS_FOLDER)
    )
    latest_folders = {
        database: report_folder
        for entry in entries
        for database, report_folder in entry.items()
    }
    return {
        database: report_folder
        for database, report_folder in latest_folders.items()
        if report_folder
    }


def _record_publication(root: Folder, database: str, report_folder: str | None) -> None:
    sequence_number = len(root.children(_PUBLICATIONS_FOLDER))
    root.write_text(
        f"{_PUBLICATIONS_FOLDER}/{sequence_number:04d}.json",
        json.dumps({database: report_folder}),
    )


def _list_existing_views(spark: SparkSession, database: str) -> list[str]:
    return list(
        filter(
            spark.catalog.tableExists,
            (f"{_quote_identifier(database)}.{name}" for name in REPORTS),
        )
    )


def _refresh_temp_views(snapshot: Snapshot) -> None:
    for name in REPORTS:
        build_standard_report(snapshot, name).createOrReplaceTempView(name)


def _refresh_catalog_views(
    snapshot: Snapshot, database: str, report_folder: str
) -> None:
    """Refresh the materialized reports, then replace outdated views. A view's comment holds a digest of its query."""
    spark = snapshot.spark
    report_snapshot = editions.refresh(Store(spark, report_folder), snapshot)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    for name in REPORTS:
        view = f"{_quote_identifier(database)}.{name}"
        query = editions.report_sql(report_snapshot, name)
        view_comment = f"edition {sha1(query.encode()).hexdigest()}"
        if not (
            spark.catalog.tableExists(view)
            and spark.catalog.getTable(view).description == view_comment
        ):
            spark.sql(
                f"CREATE OR REPLACE VIEW {view} COMMENT '{view_comment}' AS {query}"
            )


def _quote_identifier(identifier: str) -> str:
    return "`" + identifier.replace("`", "``") + "`"
