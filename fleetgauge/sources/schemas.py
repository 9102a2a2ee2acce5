"""Declared schemas of the tables that servers export. Nothing is ever inferred."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from fleetgauge.keys import (
    CAPTURE_KEY,
    CAPTURED_DATABASE_KEY,
    CAPTURED_FILE_KEY,
    CAPTURED_INDEX_KEY,
    CAPTURED_TABLE_KEY,
)


@dataclass(frozen=True)
class TableSchema:
    """A table's columns, as ``name type [not null]`` separated by commas, and the columns that identify a row."""

    definition: str
    key: Sequence[str] = ()

    @property
    def _fields(self) -> list[list[str]]:
        return [
            field.split() for field in " ".join(self.definition.split()).split(", ")
        ]

    @property
    def types(self) -> dict[str, str]:
        """The type of each column, in order."""
        return {name: data_type for name, data_type, *_ in self._fields}

    @property
    def columns(self) -> list[str]:
        """The column names, in order."""
        return list(self.types)

    @property
    def required(self) -> list[str]:
        """The columns that may not be null."""
        return [name for name, _, *constraint in self._fields if constraint]

    @property
    def ddl(self) -> str:
        """The schema for a reader, which cannot enforce ``not null``."""
        return ", ".join(
            f"{name} {data_type}" for name, data_type in self.types.items()
        )

    def problems(self, actual_types: Mapping[str, str]) -> dict[str, str]:
        """In words, what is wrong with each column that a table lacks or has with another type."""
        return {
            name: f"should be {declared} but is {actual_types.get(name, 'missing')}"
            for name, declared in self.types.items()
            if actual_types.get(name) != declared
        }


OPERATIONS = ["seek", "scan", "lookup", "update"]
USER_COUNTERS = [f"user_{operation}s" for operation in OPERATIONS]
SYSTEM_COUNTERS = [f"system_{operation}s" for operation in OPERATIONS]
USER_TIMES = [f"last_user_{operation}" for operation in OPERATIONS]
SYSTEM_TIMES = [f"last_system_{operation}" for operation in OPERATIONS]


def build_columns_ddl(names: Sequence[str], data_type: str) -> str:
    """The definitions of several columns of one type."""
    return ", ".join(f"{name} {data_type}" for name in names)


_CAPTURE_DDL = "server_id bigint not null, captured_at timestamp_ntz not null"
_DATABASE_DDL = f"{_CAPTURE_DDL}, database_id bigint not null"
_FILE_DDL = f"{_DATABASE_DDL}, file_id bigint not null"
_TABLE_DDL = f"{_DATABASE_DDL}, object_id bigint not null"
_INDEX_DDL = f"{_TABLE_DDL}, index_id bigint not null"

EXPORT_SCHEMAS = {
    "server_info": TableSchema(
        f"{_CAPTURE_DDL}, server_start_time timestamp_ntz not null, exported_at timestamp_ntz not null",
        CAPTURE_KEY,
    ),
    "server_databases": TableSchema(
        f"""{_DATABASE_DDL}, database_name string not null, state_code int, source_database_id bigint,
        create_date timestamp_ntz not null""",
        CAPTURED_DATABASE_KEY,
    ),
    "restore_history": TableSchema(
        f"{_CAPTURE_DDL}, destination_database_name string, restore_date timestamp_ntz",
        [*CAPTURE_KEY, "destination_database_name", "restore_date"],
    ),
    "db_objects": TableSchema(
        f"{_TABLE_DDL}, schema_name string, object_name string, is_user_table boolean, is_ms_shipped boolean not null",
        CAPTURED_TABLE_KEY,
    ),
    "table_columns": TableSchema(
        f"{_TABLE_DDL}, column_id bigint not null, column_name string",
        [*CAPTURED_TABLE_KEY, "column_id"],
    ),
    "db_indexes": TableSchema(
        f"""{_INDEX_DDL}, index_name string, type_code int not null, type_desc string, filegroup_name string,
        is_unique boolean, is_unique_constraint boolean, is_primary_key boolean, is_disabled boolean,
        is_hypothetical boolean, is_padded boolean, ignore_dup_key boolean, allow_row_locks boolean,
        allow_page_locks boolean, fill_factor smallint not null, has_filter boolean, filter_definition string,
        compression_delay int, is_statistics boolean""",
        CAPTURED_INDEX_KEY,
    ),
    "index_columns": TableSchema(
        f"""{_INDEX_DDL}, index_column_id bigint not null, column_id bigint not null, key_ordinal int not null,
        is_descending_key boolean, is_included_column boolean""",
        [*CAPTURED_INDEX_KEY, "index_column_id"],
    ),
    "index_partitions": TableSchema(
        f"""{_INDEX_DDL}, partition_id bigint not null, partition_number int not null, data_compression int not null,
        data_compression_desc string, row_count bigint, used_page_count bigint, in_row_data_page_count bigint,
        lob_used_page_count bigint, row_overflow_used_page_count bigint""",
        [*CAPTURED_INDEX_KEY, "partition_id"],
    ),
    "index_usage": TableSchema(
        f"""{_INDEX_DDL}, {build_columns_ddl(USER_COUNTERS + SYSTEM_COUNTERS, "bigint not null")},
        {build_columns_ddl(USER_TIMES + SYSTEM_TIMES, "timestamp_ntz")}""",
        CAPTURED_INDEX_KEY,
    ),
    "database_files": TableSchema(
        f"""{_FILE_DDL}, file_name string, type_desc string, state_desc string, is_read_only boolean not null,
        growth bigint not null, is_percent_growth boolean, max_size bigint not null, size_pages bigint not null,
        space_used bigint""",
        CAPTURED_FILE_KEY,
    ),
    "master_files": TableSchema(
        f"{_FILE_DDL}, physical_name string", CAPTURED_FILE_KEY
    ),
    "load_requests": TableSchema(
        "request_id bigint not null, server_id bigint not null, database_name string, index_types string",
        ["request_id"],
    ),
}

CAPTURED_TABLES = [
    table for table, schema in EXPORT_SCHEMAS.items() if "captured_at" in schema.columns
]
