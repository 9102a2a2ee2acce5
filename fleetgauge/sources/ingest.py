"""Ingest CSV, JSON Lines or Parquet exports into the typed landing tables that ``Exports`` reads.

Landing tables are partitioned by capture day and optionally bucketed; see ``layout``. Ingest ``server_info`` last,
because its rows mark captures as complete.
"""

from functools import reduce
from operator import and_
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.keys import CAPTURE_KEY
from fleetgauge.operators.joins import anti_join_null_safe
from fleetgauge.operators.ranking import has_skewed_key, drop_duplicate_rows
from fleetgauge.session import run_concurrently
from fleetgauge.sources import layout
from fleetgauge.sources.exports import (
    ExportError,
    Exports,
    raise_on_faults,
    find_schema_faults,
)
from fleetgauge.sources.filesystem import Folder
from fleetgauge.sources.layout import BUCKETED_TABLES, CAPTURE_DAY
from fleetgauge.sources.schemas import CAPTURED_TABLES, EXPORT_SCHEMAS
from fleetgauge.sources.scratch import materialize

# RFC 4180 in UTF-8: a header row, quotes escaped by doubling, multiline quoted values and no whitespace trimming.
CSV_DIALECT = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

UNREADABLE_LINES = "unreadable_lines"

# Target Parquet size per bucket, and therefore per task, summed across all catalog tables.
BUCKET_BYTES = 64 * 1024 * 1024


def _has_required_values(table: str) -> Column:
    return reduce(
        and_, (F.col(name).isNotNull() for name in EXPORT_SCHEMAS[table].required)
    )


def read_csv(
    spark: SparkSession, table: str, path: str, crlf: bool = False
) -> DataFrame:
    """Read an export table from CSV, treating an empty field as null and ``""`` as the empty string.

    Lines end with LF, or with CRLF if ``crlf`` is set. A header that does not match the schema, a malformed row or
    a missing required value fails the job.
    """
    schema = EXPORT_SCHEMAS[table]
    first_col, second_col, *_ = schema.columns
    options = {
        "enforceSchema": "false",
        "columnNameOfCorruptRecord": "_damage",
        # Spark reads the null marker as null even when quoted, so use a sentinel that appears in no export.
        "nullValue": uuid4().hex,
        # With CRLF as the separator, the parser would normalize CRLF inside values to LF. Split on CR instead,
        # which leaves the LF at the start of the next line's first field, a numeric column.
        "lineSep": "\r" if crlf else "\n",
    }
    ddl = schema.ddl.replace(f"{first_col} bigint", f"{first_col} string")
    raw_df = (
        spark.read.schema(f"{ddl}, _damage string")
        .options(**CSV_DIALECT, **options)
        .csv(path)
    )
    is_trailing_lf = F.col(first_col).eqNullSafe("\n") & F.col(second_col).isNull()
    df = raw_df.where(~is_trailing_lf).withColumn(
        first_col, F.col(first_col).try_cast("bigint")
    )
    error = F.concat(
        F.lit(f"a {table} row is malformed or lacks a required value in "),
        F.col("_metadata.file_path"),
    )
    validated = F.when(
        F.col("_damage").isNull() & _has_required_values(table), F.col(first_col)
    ).otherwise(F.raise_error(error))
    return df.withColumn(first_col, validated).select(schema.columns)


def read_json(spark: SparkSession, table: str, path: str) -> DataFrame:
    """Read an export table from JSON Lines. For invalid records, ``unreadable`` holds the raw line and source file."""
    schema = EXPORT_SCHEMAS[table]
    parsed = F.from_json(
        "value",
        f"{schema.ddl}, _damage string",
        {"columnNameOfCorruptRecord": "_damage"},
    )
    lines_df = spark.read.text(path).where(F.col("value").rlike(r"\S"))
    df = lines_df.select(
        "value",
        F.col("_metadata.file_path").alias("source_file"),
        F.inline(F.array(parsed)),
    )
    is_valid = (
        F.col("_damage").isNull()
        & _has_required_values(table)
        & F.btrim("value", F.lit(" \t")).endswith("}")
    )
    corrupt_record = F.struct(
        F.lit(table).alias("table_name"), "source_file", F.col("value").alias("line")
    )
    return df.select(
        *schema.columns, F.when(~is_valid, corrupt_record).alias("unreadable")
    )


def ingest_csv(
    landing: Exports, table: str, path: str, crlf: bool = False
) -> DataFrame:
    """Ingest CSV files and return the landing table. Nothing is written if any file is rejected."""
    rows = read_csv(landing.spark, table, path, crlf)
    # Appending to an existing table takes two passes, so materialize the rows to avoid repeating the expensive parse.
    append_new_rows(landing, table, materialize(rows) if landing.has(table) else rows)
    return landing.raw(table)


def ingest_json(landing: Exports, table: str, path: str) -> DataFrame:
    """Ingest JSON Lines files and return the landing table.

    Invalid lines are quarantined verbatim in the ``unreadable_lines`` table in the same folder.
    """
    parsed_df = materialize(read_json(landing.spark, table, path))
    invalid_df = parsed_df.where("unreadable IS NOT NULL").select("unreadable.*")
    run_concurrently(
        landing.spark,
        lambda: append_new_rows(
            landing, table, parsed_df.where("unreadable IS NULL").drop("unreadable")
        ),
        lambda: _quarantine_lines(landing, invalid_df),
    )
    return landing.raw(table)


def ingest_parquet(landing: Exports, table: str, path: str) -> DataFrame:
    """Ingest Parquet files and return the landing table. Extra columns are ignored."""
    rows = landing.spark.read.parquet(path)
    schema = EXPORT_SCHEMAS[table]
    raise_on_faults(find_schema_faults(table, dict(rows.dtypes)), path)
    append_new_rows(landing, table, rows.select(schema.columns))
    return landing.raw(table)


def estimate_bucket_count(source: Exports) -> int:
    """Estimate a bucket count from catalog size and default parallelism, capped at the shuffle partition count.

    Each bucket adds one file per catalog table per day, however few rows it holds.
    """
    spark = source.spark
    folder = Folder(source.spark, source.folder)
    total_bytes = sum(
        folder.size(f"{table}.parquet")
        for table in BUCKETED_TABLES
        if source.has(table)
    )
    target_buckets = max(
        -(-total_bytes // BUCKET_BYTES), spark.sparkContext.defaultParallelism
    )
    return min(target_buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))


def init_landing_buckets(landing: Exports, buckets: int) -> None:
    """Set a landing folder's bucket count. This must be done before its first catalog table is ingested."""
    folder = Folder(landing.spark, landing.folder)
    if (current_buckets := layout.get_bucket_count(folder)) == buckets:
        return
    if current_buckets or buckets < 1 or any(map(landing.has, BUCKETED_TABLES)):
        raise ExportError(
            f"the catalogs in {landing.folder} have {current_buckets or 'no'} buckets and cannot get {buckets}"
        )
    layout.set_bucket_count(folder, buckets)


def append_new_rows(landing: Exports, table: str, rows: DataFrame) -> None:
    """Deduplicate rows and append those not already in the landing table, making ingestion idempotent.

    An existing unpartitioned table stays unpartitioned, since Spark cannot read a mix of both layouts.
    """
    key = EXPORT_SCHEMAS[table].key
    stored_types = landing.stored_types(table)
    is_captured = table in CAPTURED_TABLES
    buckets = (
        layout.get_bucket_count(Folder(landing.spark, landing.folder))
        if table in BUCKETED_TABLES
        else None
    )
    # Bucketed writes already deduplicate within each bucket, so an extra shuffle only pays off for skewed keys.
    new_df = (
        rows
        if buckets and not has_skewed_key(rows, key)
        else drop_duplicate_rows(rows, key)
    )
    if stored_types:
        existing = (
            landing.focus(rows.select(CAPTURE_KEY).distinct())
            if is_captured
            else landing
        )
        new_df = anti_join_null_safe(new_df, existing.raw(table), key)
    if buckets:
        layout.append_to_buckets(new_df, table, landing.path(table), buckets)
        return
    partition_cols = (
        [CAPTURE_DAY]
        if is_captured and (CAPTURE_DAY in stored_types or not stored_types)
        else []
    )
    if partition_cols:
        new_df = new_df.withColumn(CAPTURE_DAY, F.to_date("captured_at")).hint(
            "rebalance", CAPTURE_DAY
        )
    new_df.sortWithinPartitions(*partition_cols, *key).write.mode("append").partitionBy(
        partition_cols
    ).parquet(landing.path(table))


def _quarantine_lines(landing: Exports, lines_df: DataFrame) -> None:
    path = landing.path(UNREADABLE_LINES)
    new_df = lines_df.distinct()
    if landing.has(UNREADABLE_LINES):
        new_df = anti_join_null_safe(
            new_df,
            landing.spark.read.schema(lines_df.schema).parquet(path),
            lines_df.columns,
        )
    new_df.write.mode("append").parquet(path)


def with_completeness(df: DataFrame, exports: Exports) -> DataFrame:
    """Add an ``is_complete`` column indicating whether each row's capture is complete in ``exports``.

    The flag is not persisted, because the ``server_info`` completion marker may arrive after the row.
    """
    joined_df = exports.with_uptime(df, "left")
    return joined_df.selectExpr(
        *df.columns, "server_start_time IS NOT NULL AS is_complete"
    )
