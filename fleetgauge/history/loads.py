"""Load captures into a store.

Each load is a single transaction that atomically commits the rows, their quarantine entries and the record of what was
loaded. Loads are idempotent: they skip whatever is already recorded, so they can be repeated, given the same capture
again, or retried after a failure. If the captures are missing a table, a column or a required value, the load raises an
``ExportError`` and stores nothing. To load a subset of captures, pass ``exports.of_captures(...)``.
"""

import logging
from collections.abc import Callable, Collection, Iterator
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.catalog import databases as catalog
from fleetgauge.functions.times import timestamp_ntz_literal
from fleetgauge.history import change_log, records
from fleetgauge.history.latest import upsert_latest_files
from fleetgauge.history.publishing import loading
from fleetgauge.history.tables import (
    FILE_HISTORY,
    LOADED_FILE_DATABASES,
    INDEX_HISTORY,
    LOADED_INDEX_DATABASES,
    LOADED_CAPTURES,
    QUARANTINE,
    UNMATCHED_REQUESTS,
)
from fleetgauge.keys import CAPTURE_KEY, CAPTURED_DATABASE_KEY, DATABASE_KEY
from fleetgauge.operators.joins import count_broadcast_parts, join_large
from fleetgauge.session import run_concurrently
from fleetgauge.sources.counts import TableStats
from fleetgauge.sources.drift import (
    WriteAction,
    get_validated_writes,
    validate_and_write,
    run_validated_loads,
)
from fleetgauge.sources.exports import Exports
from fleetgauge.sources.schemas import CAPTURED_TABLES
from fleetgauge.sources.store import Transaction, Snapshot, Store, StoredTable

log = logging.getLogger(__name__)

# The export tables that each history is loaded from.
FILE_SOURCE_TABLES = [
    "server_info",
    "server_databases",
    "database_files",
    "master_files",
]
INDEX_SOURCE_TABLES = [
    table
    for table in CAPTURED_TABLES
    if table not in ("database_files", "master_files")
]

# Selects the captured databases to load; see ``catalog.databases``.
DatabaseSelector = Callable[[Exports], DataFrame]


def load_all_indexes(
    store: Store, exports: Exports, exclude: Collection[str] = ()
) -> None:
    """Upsert the default index types of every online user database whose name is not excluded."""
    with loading(store) as change:
        stage_all_indexes(change, exports, exclude)


def load_database_indexes(
    store: Store,
    exports: Exports,
    database_name: str,
    index_types: str = "ALL",
    server_id: int | None = None,
) -> None:
    """Upsert the selected index types of databases named ``database_name``, on one server or all servers."""
    with loading(store) as change:
        stage_indexes(
            change,
            _filter_by_server(exports, server_id),
            partial(_resolve_named_databases, name=database_name, selector=index_types),
        )


def load_requested_indexes(
    store: Store, exports: Exports, requests: DataFrame
) -> DataFrame:
    """Upsert the databases and index types listed in ``load_requests`` rows, and return the unmatched requests."""
    return _load_requested(stage_indexes, store, exports, requests)


def load_all_files(store: Store, exports: Exports) -> None:
    """Append the files of every online database."""
    with loading(store) as change:
        stage_all_files(change, exports)


def load_database_files(
    store: Store, exports: Exports, database_name: str, server_id: int | None = None
) -> None:
    """Append the files of databases named ``database_name``, on one server or all servers."""
    with loading(store) as change:
        stage_files(
            change,
            _filter_by_server(exports, server_id),
            partial(_resolve_named_databases, name=database_name, selector="ALL"),
        )


def load_requested_files(
    store: Store, exports: Exports, requests: DataFrame
) -> DataFrame:
    """Append the files of the databases listed in ``load_requests`` rows, and return the unmatched requests."""
    return _load_requested(stage_files, store, exports, requests)


def backfill_indexes(
    store: Store, exports: Exports, steps: int = 1, exclude: Collection[str] = ()
) -> Iterator[int]:
    """Load the pending captures in equal time ranges, yielding the store's version after each.

    Each step scans its own range and commits separately, so interrupting a long backfill loses at most one step.
    ``steps`` is increased if a step would have too many captures to broadcast, which would force a shuffle of every
    catalog table. Captures count as pending if earlier loads excluded a database that this one does not.
    """
    if steps < 1:
        raise ValueError(f"a backfill takes at least one step, not {steps}")
    exports = exports.for_load(INDEX_SOURCE_TABLES)
    pending = find_pending_captures(store.snapshot(), exports, "index", exclude)
    capture_count, _, first, last, _ = TableStats.of(pending)
    if not capture_count:
        return
    steps = max(steps, count_broadcast_parts(capture_count))
    for step in range(steps):
        start, end = (
            timestamp_ntz_literal(first + (last - first) * bound / steps)
            for bound in (step, step + 1)
        )
        load_all_indexes(
            store,
            exports.of_captures(
                pending.where(F.col("captured_at").between(start, end))
            ),
            exclude,
        )
        yield store.snapshot().version


def get_index_load_progress(snapshot: Snapshot) -> DataFrame:
    """Summarize index loads per database: completed captures, and the resulting history rows and checks."""
    capture_stats = (
        snapshot.read(LOADED_INDEX_DATABASES)
        .groupBy(DATABASE_KEY)
        .agg(
            F.count_distinct("captured_at").alias("captures_completed"),
            F.max("captured_at").alias("last_completed"),
        )
    )
    history_stats = (
        snapshot.read(INDEX_HISTORY)
        .groupBy(DATABASE_KEY)
        .agg(
            F.count("*").alias("history_rows"),
            F.sum("index_metrics_checks").alias("total_checks"),
        )
    )
    return join_large(capture_stats, history_stats, DATABASE_KEY, "left").fillna(
        0, ["history_rows", "total_checks"]
    )


def find_pending_captures(
    snapshot: Snapshot,
    exports: Exports,
    history_name: str,
    exclude: Collection[str] = (),
    is_whole: bool = True,
) -> DataFrame:
    """Return the complete captures that are not fully loaded into the ``index`` or ``file`` history.

    A capture is fully loaded once a fleet load has processed it with no exclusions beyond ``exclude``.
    With ``is_whole=False``, return only the captures that have not been loaded at all.
    """
    loaded = _read_export_days(snapshot, LOADED_CAPTURES, exports).where(
        F.col("history_name") == history_name
    )
    if is_whole:
        extra_exclusions = F.array_except(
            F.coalesce("excluded", _to_lowercase_array([])),
            _to_lowercase_array(exclude),
        )
        loaded = loaded.where(F.col("is_whole") & (F.size(extra_exclusions) == 0))
    return exports.captures().join(loaded, CAPTURE_KEY, "anti")


def claim_database_captures(
    change: Transaction, exports: Exports, databases: DataFrame
) -> DataFrame:
    """Mark the pending index types of captured databases as loaded in this transaction, and return those rows."""
    loaded = (
        _read_export_days(change.before, LOADED_INDEX_DATABASES, exports)
        .groupBy(CAPTURED_DATABASE_KEY)
        .agg(F.flatten(F.collect_set("index_types")).alias("loaded_types"))
    )
    pending = (
        join_large(
            exports.cleaned(databases, CAPTURED_DATABASE_KEY),
            loaded,
            CAPTURED_DATABASE_KEY,
            "left",
        )
        .withColumn(
            "index_types",
            F.coalesce(F.array_except("index_types", "loaded_types"), "index_types"),
        )
        .where(F.size("index_types") > 0)
    )
    return change.append(
        LOADED_INDEX_DATABASES, catalog.with_last_restore(pending, exports)
    )


def stage_indexes(
    change: Transaction, exports: Exports, select: DatabaseSelector
) -> None:
    """Upsert the ``index_types`` of the selected databases in an existing transaction."""
    exports = exports.for_load(INDEX_SOURCE_TABLES).refreshed()
    validate_and_write(
        exports,
        INDEX_SOURCE_TABLES,
        lambda: _merge_indexes(change, exports, select(exports), may_be_few=True),
        lambda: _record_captures(change, exports, "index", is_whole=False),
    )


def stage_files(
    change: Transaction, exports: Exports, select: DatabaseSelector
) -> None:
    """Append the files of the selected databases in an existing transaction."""
    exports = _filter_pending_captures(
        change, exports.for_load(FILE_SOURCE_TABLES), "file"
    )
    change.create(FILE_HISTORY)

    def append_selected_files() -> None:
        claimed_databases = change.append(
            LOADED_FILE_DATABASES,
            exports.cleaned(
                _find_unloaded_databases(change, exports, select), CAPTURED_DATABASE_KEY
            ),
        )
        if change.changed_cells(LOADED_FILE_DATABASES):
            pruned_exports = _prune_exports(exports, claimed_databases, may_be_few=True)
            databases = join_large(
                catalog.get_all_databases(pruned_exports),
                claimed_databases,
                CAPTURED_DATABASE_KEY,
                "semi",
            )
            _append_files(change, pruned_exports, databases)

    validate_and_write(
        exports,
        FILE_SOURCE_TABLES,
        append_selected_files,
        lambda: _record_captures(change, exports, "file", is_whole=False),
    )


def stage_all_indexes(
    change: Transaction, exports: Exports, exclude: Collection[str] = ()
) -> None:
    """Run the fleet index load in an existing transaction, and update the change log if the store has one.

    Even when given all captures, it reads only the pending databases on days with pending captures.
    """
    run_validated_loads(
        exports.spark,
        *_plan_index_loads(change, exports.for_load(INDEX_SOURCE_TABLES), exclude),
    )


def stage_all_files(change: Transaction, exports: Exports) -> None:
    """Run the fleet file load in an existing transaction, reading only the days with new captures."""
    run_validated_loads(
        exports.spark,
        partial(_plan_file_writes, change, exports.for_load(FILE_SOURCE_TABLES)),
    )


def stage_fleet(
    change: Transaction, exports: Exports, exclude: Collection[str] = ()
) -> None:
    """Both of the fleet's loads as part of a larger change. ``exclude`` leaves out only rows of the index history.

    Damage to the sources of either stops both before they write.
    """
    exports = exports.for_load(CAPTURED_TABLES)
    run_validated_loads(
        exports.spark,
        *_plan_index_loads(change, exports, exclude),
        partial(_plan_file_writes, change, exports),
    )


def _plan_index_loads(
    change: Transaction, offered: Exports, exclude: Collection[str]
) -> list[Callable[[], list[WriteAction]]]:
    change.create(INDEX_HISTORY)
    change_log_loads = (
        [partial(change_log.log_writes, change, offered)]
        if change_log.has_change_log(change.after)
        else []
    )
    return [partial(_plan_index_writes, change, offered, exclude), *change_log_loads]


def _plan_index_writes(
    change: Transaction, offered: Exports, exclude: Collection[str]
) -> list[WriteAction]:
    pending = _filter_pending_captures(change, offered, "index", exclude)
    databases = catalog.get_online_user_databases(pending, exclude)
    is_initial_load = not change.before.has(LOADED_INDEX_DATABASES)
    return get_validated_writes(
        pending,
        INDEX_SOURCE_TABLES,
        lambda: _merge_indexes(
            change, pending, databases, may_be_few=not is_initial_load
        ),
        lambda: _record_captures(change, pending, "index", exclude),
    )


def _plan_file_writes(change: Transaction, offered: Exports) -> list[WriteAction]:
    pending = _filter_pending_captures(change, offered, "file")
    change.create(FILE_HISTORY)
    return get_validated_writes(
        pending,
        FILE_SOURCE_TABLES,
        lambda: _append_files(
            change,
            pending,
            _find_unloaded_databases(change, pending, catalog.online_databases),
        ),
        lambda: _record_captures(change, pending, "file"),
    )


def _merge_indexes(
    change: Transaction, exports: Exports, databases: DataFrame, may_be_few: bool
) -> None:
    change.create(INDEX_HISTORY)
    claimed_databases = claim_database_captures(change, exports, databases)
    if not change.changed_cells(LOADED_INDEX_DATABASES):
        return
    pruned_exports = _prune_exports(exports, claimed_databases, may_be_few)

    def upsert_history() -> None:
        # A capture takes precedence over a server's own check with the same timestamp.
        rows = records.index_history(
            pruned_exports.by_bucket(), claimed_databases
        ).withColumn("precedence", F.lit(1))
        change.upsert(
            INDEX_HISTORY,
            rows,
            records.merge_history,
            outline=exports.with_uptime(claimed_databases),
        )

    run_concurrently(
        exports.spark,
        upsert_history,
        lambda: change.append(
            QUARANTINE, records.find_rejected_indexes(pruned_exports, claimed_databases)
        ),
    )


def _append_files(change: Transaction, exports: Exports, databases: DataFrame) -> None:
    validated_files = records.validate_files(exports, databases).withColumn(
        "load_run", F.lit(change.after.version)
    )
    upsert_latest_files(
        change,
        change.route(
            validated_files, FILE_HISTORY, QUARANTINE, F.col("null_columns").isNotNull()
        ),
    )


def _prune_exports(exports: Exports, databases: DataFrame, may_be_few: bool) -> Exports:
    """Prune export scans to the given captured databases.

    Checking for a small set of IDs triggers a Spark job, so that check runs only if ``may_be_few`` is set.
    """
    return (
        exports.pin(databases.select(DATABASE_KEY)) if may_be_few else exports
    ).focus(databases.select(CAPTURED_DATABASE_KEY))


def _filter_pending_captures(
    change: Transaction,
    exports: Exports,
    history_name: str,
    exclude: Collection[str] = (),
) -> Exports:
    """Filter the exports to captures that no fleet load has fully loaded into the given history."""
    if not change.before.cells_on(LOADED_CAPTURES, exports.days):
        return exports.refreshed()
    return exports.of_captures(
        find_pending_captures(change.before, exports, history_name, exclude)
    )


def _find_unloaded_databases(
    change: Transaction, exports: Exports, select: DatabaseSelector
) -> DataFrame:
    """Return the selected databases whose files have not been loaded by a per-database load or an import."""
    return join_large(
        select(exports),
        _read_export_days(change.before, LOADED_FILE_DATABASES, exports),
        CAPTURED_DATABASE_KEY,
        "anti",
    )


def _read_export_days(
    snapshot: Snapshot, table: StoredTable, exports: Exports
) -> DataFrame:
    return snapshot.read(table, snapshot.cells_on(table, exports.days))


def _to_lowercase_array(names: Collection[str]) -> Column:
    return F.array(*(F.lower(F.lit(name)) for name in names)).cast("array<string>")


def _record_captures(
    change: Transaction,
    exports: Exports,
    history_name: str,
    exclude: Collection[str] = (),
    is_whole: bool = True,
) -> None:
    pending = find_pending_captures(
        change.before, exports, history_name, exclude, is_whole
    )
    load_scope = {
        "history_name": F.lit(history_name),
        "is_whole": F.lit(is_whole),
        "excluded": _to_lowercase_array(exclude),
    }
    change.append(LOADED_CAPTURES, pending.withColumns(load_scope))


def _filter_by_server(exports: Exports, server_id: int | None) -> Exports:
    return (
        exports if server_id is None else exports.where("server_id", f"= {server_id:d}")
    )


def _resolve_named_databases(exports: Exports, name: str, selector: str) -> DataFrame:
    databases = catalog.get_databases_by_name(exports, name, selector)
    if exports.cleaned(databases, CAPTURED_DATABASE_KEY).isEmpty():
        log.warning("none of the captures to load has a database named %r", name)
    return databases


def _load_requested(
    stage: Callable[[Transaction, Exports, DatabaseSelector], None],
    store: Store,
    exports: Exports,
    requests: DataFrame,
) -> DataFrame:
    with loading(store) as change:
        run_concurrently(
            store.spark,
            lambda: stage(
                change, exports, partial(catalog.requested_databases, requests=requests)
            ),
            lambda: change.replace(
                UNMATCHED_REQUESTS,
                catalog.find_unmatched_requests(exports.refreshed(), requests),
            ),
        )
    if change.after.folders(UNMATCHED_REQUESTS):
        log.warning(
            "some load requests match no database; see table %s",
            UNMATCHED_REQUESTS.name,
        )
    return change.after.read(UNMATCHED_REQUESTS)
