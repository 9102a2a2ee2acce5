"""Builders for creating small synthetic fleets row by row."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

from fleetgauge.sources.exports import Exports
from fleetgauge.sources.schemas import EXPORT_SCHEMAS, SYSTEM_COUNTERS, USER_COUNTERS

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "smallint": pa.int16(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Index type names, indexed by type code.
INDEX_TYPES = [
    "HEAP",
    "CLUSTERED",
    "NONCLUSTERED",
    "XML",
    "SPATIAL",
    "CLUSTERED COLUMNSTORE",
    "NONCLUSTERED COLUMNSTORE",
    "NONCLUSTERED HASH",
]

# Default column values per table. Unlisted boolean columns default to false and all others to null.
DEFAULTS = {
    "server_databases": {"state_code": 0, "create_date": datetime(2023, 1, 1)},
    "db_objects": {"schema_name": "dbo", "is_user_table": True},
    "db_indexes": {
        "filegroup_name": "PRIMARY",
        "allow_row_locks": True,
        "allow_page_locks": True,
        "fill_factor": 0,
    },
    "index_partitions": {
        "data_compression": 0,
        "data_compression_desc": "NONE",
        "row_count": 100,
        "used_page_count": 1000,
        "in_row_data_page_count": 900,
        "lob_used_page_count": 30,
        "row_overflow_used_page_count": 6,
    },
    "index_usage": dict.fromkeys(USER_COUNTERS + SYSTEM_COUNTERS, 0),
    "database_files": {
        "file_name": "data",
        "type_desc": "ROWS",
        "growth": 8192,
        "max_size": -1,
    },
}


def day(day_number: float) -> datetime:
    """Convert a day number to a timestamp. Day 1 is 2024-02-01; numbers may be fractional or outside the month."""
    return datetime(2024, 1, 31) + timedelta(days=day_number)


class Fleet:
    """Builder that buffers export table rows until ``export`` appends them to a directory."""

    def __init__(self, spark: SparkSession, export_dir: Path):
        self.exports = Exports(spark, str(export_dir))
        self.rows: dict[str, list[dict]] = {table: [] for table in EXPORT_SCHEMAS}

    def add(self, table: str, *overrides: dict) -> None:
        """Add a row built from the defaults and the given overrides. Later overrides take precedence."""
        column_types = EXPORT_SCHEMAS[table].types
        row = {
            name: False if dtype == "boolean" else None
            for name, dtype in column_types.items()
        }
        for values in (DEFAULTS.get(table, {}), *overrides):
            row.update(values)
        assert row.keys() == column_types.keys(), f"unknown columns for {table}"
        self.rows[table].append(row)

    def add_folder(self, export_dir: Path | str) -> None:
        """Add all rows from another export directory."""
        for table, rows in self.rows.items():
            rows += pq.read_table(Path(export_dir, f"{table}.parquet")).to_pylist()

    def capture(
        self,
        captured: float,
        started: float = 0,
        server: int = 1,
        exported: float | None = None,
        is_complete: bool = True,
    ) -> "Capture":
        """Start building a capture. Times are given as day numbers (see ``day``)."""
        key = {"server_id": server, "captured_at": day(captured)}
        if is_complete:
            self.add(
                "server_info",
                key,
                {
                    "server_start_time": day(started),
                    "exported_at": day(exported or captured),
                },
            )
        return Capture(self, key)

    def request(
        self,
        database_name: str | None,
        index_types: str | None = "ALL",
        server: int = 1,
    ) -> None:
        """Add a load request."""
        ids = {"request_id": -len(self.rows["load_requests"]), "server_id": server}
        self.add(
            "load_requests",
            ids,
            {"database_name": database_name, "index_types": index_types},
        )

    def export(self, by_day: bool = False) -> Exports:
        """Flush the buffered rows to one new Parquet file per table, or per day partition if ``by_day`` is set."""
        for table, rows in self.rows.items():
            schema = pa.schema(
                {
                    name: ARROW_TYPES[dtype]
                    for name, dtype in EXPORT_SCHEMAS[table].types.items()
                }
            )
            partitions = {"": rows}
            if by_day and "captured_at" in schema.names:
                partitions = {}
                for row in rows:
                    partitions.setdefault(
                        f"capture_day={row['captured_at'].date()}", []
                    ).append(row)
            Path(self.exports.path(table)).mkdir(parents=True, exist_ok=True)
            for name, partition_rows in partitions.items():
                partition_dir = Path(self.exports.path(table), name)
                partition_dir.mkdir(exist_ok=True)
                pq.write_table(
                    pa.Table.from_pylist(partition_rows, schema),
                    partition_dir / f"{uuid4().hex}.parquet",
                )
            rows.clear()
        return Exports(self.exports.spark, self.exports.folder)


@dataclass
class Capture:
    """Builder for a single export from one server."""

    fleet: Fleet
    key: dict

    def database(
        self, name: str = "Shop", database_id: int = 5, **values
    ) -> "Database":
        """Add a database."""
        key = {**self.key, "database_id": database_id}
        self.fleet.add("server_databases", key, {"database_name": name}, values)
        return Database(self.fleet, key)

    def restore(self, name: str | None, restore_date: datetime | None) -> "Capture":
        """Add an entry to the restore history."""
        self.fleet.add(
            "restore_history",
            self.key,
            {"destination_database_name": name, "restore_date": restore_date},
        )
        return self


@dataclass
class Database:
    """Builder for a database within a capture."""

    fleet: Fleet
    key: dict

    def table(
        self,
        name: str | None = "Orders",
        object_id: int = 100,
        columns: Sequence[str] = "abcdef",
        **values,
    ) -> "Table":
        """Add a table and its columns."""
        key = {**self.key, "object_id": object_id}
        self.fleet.add("db_objects", key, {"object_name": name}, values)
        for column_id, column_name in enumerate(columns):
            self.fleet.add(
                "table_columns",
                key,
                {"column_id": column_id, "column_name": column_name},
            )
        return Table(self.fleet, key, list(columns))

    def file(
        self,
        size: int = 1280,
        used: int | None = 320,
        file_id: int = 1,
        path: str | None = r"D:\data.mdf",
        **values,
    ) -> "Database":
        """Add a database file and its physical path. Sizes are in pages."""
        key = {**self.key, "file_id": file_id}
        self.fleet.add(
            "database_files", key, {"size_pages": size, "space_used": used}, values
        )
        self.fleet.add("master_files", key, {"physical_name": path})
        return self


@dataclass
class Table:
    """Builder for a table within a capture."""

    fleet: Fleet
    key: dict
    columns: list[str]

    def index(
        self,
        name: str | None = "IX_A",
        index_id: int = 2,
        keys: Sequence[str] = "a",
        includes: Sequence[str] = "",
        descending: Sequence[str] = "",
        partitions: Sequence[dict] = ({},),
        **values,
    ) -> "Table":
        """Add an index with its columns and partitions, plus a usage row if ``values`` contains a usage counter."""
        key = {**self.key, "index_id": index_id}
        usage = {
            column: values.pop(column)
            for column in EXPORT_SCHEMAS["index_usage"].columns
            if column in values
        }
        type_desc = INDEX_TYPES[values.setdefault("type_code", min(index_id, 2))]
        values.setdefault("has_filter", values.get("filter_definition") is not None)
        self.fleet.add(
            "db_indexes", key, {"index_name": name, "type_desc": type_desc}, values
        )
        for position, column in enumerate([*keys, *includes], start=1):
            index_column = {
                "index_column_id": (
                    position if position > len(keys) else len(keys) + 1 - position
                ),
                "column_id": self.columns.index(column),
                "key_ordinal": 0 if position > len(keys) else position,
                "is_descending_key": column in list(descending),
                "is_included_column": position > len(keys),
            }
            self.fleet.add("index_columns", key, index_column)
        for number, partition in enumerate(partitions, start=1):
            self.fleet.add(
                "index_partitions",
                key,
                {"partition_id": number, "partition_number": number},
                partition,
            )
        if usage:
            self.fleet.add("index_usage", key, usage)
        return self
