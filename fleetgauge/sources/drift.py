"""Detect schema drift and missing required values in exports, across all capture days.

A reader with an explicit schema fills missing columns with nulls, and a load would store a null counter as zero. Every
load therefore validates all of its captures and fails before writing if any are invalid. Validation is cheap on valid
data: Parquet stores a null count for each column chunk, so the null check reads little more than the footers and the
capture timestamps.
"""

from collections.abc import Callable, Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.keys import CAPTURE_KEY
from fleetgauge.session import run_concurrently
from fleetgauge.sources.exports import (
    Exports,
    Fault,
    raise_on_faults,
    find_schema_faults,
)
from fleetgauge.sources.schemas import EXPORT_SCHEMAS

WriteAction = Callable[[], object]


def get_validated_writes(
    exports: Exports, tables: Sequence[str], *writes: WriteAction
) -> list[WriteAction]:
    """Validate the captures and return the write actions. Raise ``ExportError`` on any fault.

    If there are no captures, skip validation and return an empty list.
    """
    if not exports.has_captures():
        return []
    raise_on_faults(faults(exports, tables), exports.folder)
    return list(writes)


def validate_and_write(
    exports: Exports, tables: Sequence[str], *writes: WriteAction
) -> None:
    """Run the write actions after validation passes, so a rejected load only incurs the cost of validation."""
    run_concurrently(exports.spark, *get_validated_writes(exports, tables, *writes))


def run_validated_loads(
    spark: SparkSession, *loads: Callable[[], list[WriteAction]]
) -> None:
    """Collect and run each load's validated writes. Nothing is written unless every load passes validation."""
    run_concurrently(
        spark,
        *(write for writes in run_concurrently(spark, *loads) for write in writes),
    )


def faults(exports: Exports, tables: Sequence[str]) -> list[Fault]:
    """Return the faults that would fail a load. Schemas are checked first, as reading values requires a valid one."""
    return find_column_faults(exports, tables) or find_null_faults(exports, tables)


def find_column_faults(exports: Exports, tables: Sequence[str]) -> list[Fault]:
    """Find missing columns and type mismatches in partitioned tables on any capture day."""
    checks = [
        partial(_find_table_column_faults, exports, table)
        for table in tables
        if exports.is_partitioned(table)
    ]
    return [
        fault
        for table_faults in run_concurrently(exports.spark, *checks)
        for fault in table_faults
    ]


def find_null_faults(exports: Exports, tables: Sequence[str]) -> list[Fault]:
    """Find required columns that are null in any row, or missing from any file, of the selected captures.

    Rows from incomplete or unselected captures are ignored. A row with a null capture key could belong to any capture,
    so it is reported. The captures are only broadcast if there are invalid rows to join them to.
    """
    nulls_df = reduce(
        DataFrame.union, (_find_required_nulls(exports, table) for table in tables)
    )
    null_counts_df = nulls_df.groupBy("table", "column", *CAPTURE_KEY).count()
    if null_counts_df.isEmpty():
        return []
    in_scope_df = exports.with_uptime(null_counts_df, "left").where(
        "server_start_time IS NOT NULL OR server_id IS NULL OR captured_at IS NULL OR table = 'server_info'"
    )
    summary_df = in_scope_df.groupBy("table", "column").agg(
        F.sum("count"), F.min(F.to_date("captured_at"))
    )
    return [
        Fault(
            table,
            column,
            f"is null or missing in {row_count} rows"
            + (f", first on {day}" if day else ""),
        )
        for table, column, row_count, day in sorted(summary_df.collect())
    ]


def enforce_not_null(df: DataFrame, table: str) -> DataFrame:
    """Add an assertion that fails the scan on the first null in a required column. Used to validate streams."""
    columns = EXPORT_SCHEMAS[table].required
    first_null_column = F.coalesce(
        *(F.when(F.isnull(name), f"{table}.{name}") for name in columns)
    )
    message = F.concat(
        first_null_column,
        F.lit(" is null or missing in "),
        F.col("_metadata.file_path"),
    )
    return df.where(F.assert_true(first_null_column.isNull(), message).isNull())


def _find_table_column_faults(exports: Exports, table: str) -> list[Fault]:
    """Return the earliest schema fault for each column, ignoring days whose rows all belong to other captures."""
    by_column: dict[str, Fault] = {}
    for day in exports.capture_days():
        new_faults = [
            fault
            for fault in find_schema_faults(table, exports.stored_types(table, day))
            if fault.column not in by_column
        ]
        has_key_fault = any(fault.column in CAPTURE_KEY for fault in new_faults)
        if has_key_fault or (
            new_faults and not replace(exports, days=[day]).complete(table).isEmpty()
        ):
            by_column.update(
                {
                    fault.column: fault._replace(problem=f"{fault.problem} on {day}")
                    for fault in new_faults
                }
            )
    return list(by_column.values())


def _find_required_nulls(exports: Exports, table: str) -> DataFrame:
    """Return the ``table``, ``column`` and capture key for each null in a required column.

    Spark cannot push a ``timestamp_ntz`` predicate down to Parquet, or any compound predicate that contains one, so
    those columns are checked in a separate scan.
    """
    schema, scans = EXPORT_SCHEMAS[table], []
    df = exports.captures() if table == "server_info" else exports.scan(table)
    for is_timestamp in (False, True):
        columns = [
            name
            for name in schema.required
            if (schema.types[name] == "timestamp_ntz") == is_timestamp
        ]
        null_exprs = ", ".join(
            f"if({name} IS NULL, '{name}', NULL)" for name in columns
        )
        invalid_df = df.where(" OR ".join(f"{name} IS NULL" for name in columns))
        scans.append(
            invalid_df.selectExpr(
                f"'{table}' table",
                f"explode(array_compact(array({null_exprs}))) column",
                *CAPTURE_KEY,
            )
        )
    return reduce(DataFrame.union, scans)
