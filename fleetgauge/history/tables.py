"""Table definitions for the history store."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple, Self

from fleetgauge.catalog.observations import FLAG_COLUMNS
from fleetgauge.keys import FILE_KEY, INDEX_KEY, INDEX_NAME_COLUMNS
from fleetgauge.session import run_concurrently
from fleetgauge.sources.schemas import (
    EXPORT_SCHEMAS,
    SYSTEM_COUNTERS,
    SYSTEM_TIMES,
    USER_COUNTERS,
    USER_TIMES,
    TableSchema,
    build_columns_ddl,
)
from fleetgauge.sources.store import Store, StoredTable

# One row per index identity and uptime. Rows that are still being captured move to the latest weekly partition while
# the rest stay in place, so a nightly upsert leaves most of the history untouched. A check never precedes its server's
# start time, so earlier partitions are pruned.
INDEX_HISTORY = StoredTable(
    "index_history",
    TableSchema(
        f"""server_id bigint not null, database_id bigint not null, database_name string not null,
        schema_name string not null, table_name string, index_name string, index_id bigint not null,
        index_type string, partition_number int, row_count bigint, {build_columns_ddl(USER_COUNTERS, "bigint")},
        index_size_mb decimal(18,2), index_metrics_checks int not null, {build_columns_ddl(USER_TIMES, "timestamp_ntz")},
        {build_columns_ddl(SYSTEM_COUNTERS, "bigint")}, {build_columns_ddl(SYSTEM_TIMES, "timestamp_ntz")}, {build_columns_ddl(FLAG_COLUMNS, "boolean")},
        fill_factor smallint not null, has_filter boolean, filter_definition string,
        date_initially_checked timestamp_ntz not null, date_last_checked timestamp_ntz not null,
        server_start_time timestamp_ntz not null, drop_statement string, create_statement string, index_hash string""",
        ["index_hash", "server_start_time"],
    ),
    "date_last_checked",
    by_server=True,
    not_before="server_start_time",
)

# One immutable row per file and capture. ``load_run`` is the store version that added the row.
FILE_HISTORY = StoredTable(
    "file_history",
    TableSchema(
        """server_id bigint not null, database_id bigint not null, database_name string, file_id bigint not null,
        file_name string not null, file_type string, file_location string not null, current_state string,
        is_read_only boolean not null, current_size_mb decimal(10,2), space_used_mb decimal(10,2),
        percent_used decimal(10,2), free_space_mb decimal(10,2), percent_free decimal(10,2), auto_growth string,
        capture_date timestamp_ntz not null, load_run int""",
        [*FILE_KEY, "capture_date"],
    ),
    "capture_date",
)

# The latest history row for each file, updated in the same commits as the history, so that the cost of querying
# current sizes does not grow with the history.
LATEST_FILES = StoredTable(
    "latest_files",
    TableSchema(FILE_HISTORY.schema.definition, FILE_KEY),
    by_server=True,
)

# The captures loaded into each history, either for all databases except those in ``excluded`` (``is_whole``) or for
# explicitly named databases only.
LOADED_CAPTURES = StoredTable(
    "loaded_captures",
    TableSchema(
        """history_name string, is_whole boolean, server_id bigint, captured_at timestamp_ntz,
        server_start_time timestamp_ntz, excluded array<string>"""
    ),
    "captured_at",
)

# Index load progress: the index types already loaded from each captured database.
LOADED_INDEX_DATABASES = StoredTable(
    "index_visits",
    TableSchema(
        """server_id bigint, captured_at timestamp_ntz, database_id bigint, database_name string,
        last_restored timestamp_ntz, index_types array<string>"""
    ),
    "captured_at",
)

# Captured databases whose files were loaded by database name or imported, rather than as part of a full capture.
LOADED_FILE_DATABASES = StoredTable(
    "file_visits",
    TableSchema("server_id bigint, captured_at timestamp_ntz, database_id bigint"),
    "captured_at",
)

# One entry per imported legacy index history row, with its assigned index hash and the check count imported so far.
IMPORTED_ROWS = StoredTable(
    "imported_rows",
    TableSchema(
        "server_id bigint, own_row string, index_hash string, checks_imported int",
        ["own_row"],
    ),
    by_server=True,
)

# Legacy rows rejected during import.
REJECTED_IMPORTS = StoredTable(
    "rejected_imports",
    TableSchema(f"{INDEX_HISTORY.schema.ddl}, null_columns string"),
    "date_last_checked",
)
REJECTED_FILE_IMPORTS = StoredTable(
    "rejected_file_imports",
    TableSchema(f"{FILE_HISTORY.schema.ddl}, null_columns string"),
    "capture_date",
)

# Source rows that violate a NOT NULL constraint of a history table.
QUARANTINE = StoredTable(
    "quarantine",
    TableSchema(
        """history_name string, server_id bigint, captured_at timestamp_ntz, database_id bigint, object_id bigint,
        index_id bigint, file_id bigint, null_columns string"""
    ),
    "captured_at",
)

# Requests that matched no database in the latest request-based load.
UNMATCHED_REQUESTS = StoredTable("unmatched_requests", EXPORT_SCHEMAS["load_requests"])

# Per-server load statistics for each scheduled run.
COLLECTION_RUNS = StoredTable(
    "collection_runs",
    TableSchema(
        """run_time timestamp_ntz, server_id bigint, captures_loaded bigint, newest_capture timestamp_ntz,
        index_rows_inserted bigint, index_rows_updated bigint, file_rows_appended bigint"""
    ),
    "run_time",
)

# The captures already recorded in the change log.
LOGGED_CAPTURES = StoredTable(
    "logged_captures",
    TableSchema(
        "server_id bigint, captured_at timestamp_ntz, server_start_time timestamp_ntz"
    ),
    "captured_at",
    by_server=True,
)


class ChangeLog(NamedTuple):
    """Tables for one change type: append-only ``entries``, and ``heads``, the latest entry per index, used by loads."""

    entries: StoredTable
    heads: StoredTable

    @classmethod
    def of(cls, name: str, state_fields: Mapping[str, str]) -> Self:
        """Define the change log tables from a mapping of tracked field names to data types."""
        state_type = f"struct<{','.join(f'{field}:{data_type}' for field, data_type in state_fields.items())}>"
        head_ddl = f"{build_columns_ddl(INDEX_KEY, 'bigint')}, captured_at timestamp_ntz, after {state_type}"
        entry_schema = TableSchema(
            f"{head_ddl}, previous_capture timestamp_ntz, before {state_type}"
        )
        return cls(
            StoredTable(f"{name}_log", entry_schema, "captured_at", by_server=True),
            StoredTable(
                f"{name}_heads", TableSchema(head_ddl, INDEX_KEY), by_server=True
            ),
        )


# Counters change nightly and definitions rarely, so separate logs avoid storing DDL with every counter change.
DEFINITION_COLUMNS = [*INDEX_NAME_COLUMNS, "create_statement"]
DEFINITION_LOG = ChangeLog.of("definition", dict.fromkeys(DEFINITION_COLUMNS, "string"))
COUNTER_LOG = ChangeLog.of("counter", dict.fromkeys(USER_COUNTERS, "bigint"))

_GROWING_TABLES = [
    INDEX_HISTORY,
    FILE_HISTORY,
    LOADED_CAPTURES,
    LOADED_INDEX_DATABASES,
    LOADED_FILE_DATABASES,
    QUARANTINE,
    COLLECTION_RUNS,
]
_GROWING_TABLES += [LOGGED_CAPTURES, DEFINITION_LOG.entries, COUNTER_LOG.entries]
_OTHER_TABLES = [
    LATEST_FILES,
    IMPORTED_ROWS,
    REJECTED_IMPORTS,
    REJECTED_FILE_IMPORTS,
    UNMATCHED_REQUESTS,
]
_OTHER_TABLES += [DEFINITION_LOG.heads, COUNTER_LOG.heads]


def compact(store: Store, buckets: int | None = None) -> None:
    """Compact the small files left by frequent loads. Rows are unchanged, and already compact partitions are skipped.

    Pass ``buckets`` to also raise the bucket count as the fleet grows. This rewrites every bucketed table.
    """
    with store.change() as txn:
        if buckets is not None:
            txn.rebucket(buckets, _GROWING_TABLES + _OTHER_TABLES)
        run_concurrently(
            store.spark, *(partial(txn.compact, table) for table in _GROWING_TABLES)
        )
