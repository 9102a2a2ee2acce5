"""Storage layout for landing tables: partitioned by capture day and optionally bucketed.

A capture's metadata for one user table is spread across six catalog tables. Bucketing all of them by the table key
co-locates those rows in the same bucket, so loads can join them without a shuffle. Spark only reads bucketing metadata
from its own catalog, so the tables are registered there on demand and no persistent metastore is required. They remain
plain Parquet for all other readers.
"""

from collections.abc import Sequence
from datetime import date
from hashlib import sha1

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.keys import TABLE_KEY
from fleetgauge.operators.ranking import drop_duplicate_rows
from fleetgauge.sources.filesystem import Folder
from fleetgauge.sources.schemas import EXPORT_SCHEMAS

# Optional partition column. Spark cannot skip Parquet row groups on a timestamp_ntz column, so partition pruning is
# the only way to keep a nightly load from scanning the full history.
CAPTURE_DAY = "capture_day"

BUCKETED_TABLES = [
    table
    for table, schema in EXPORT_SCHEMAS.items()
    if set(TABLE_KEY) <= set(schema.columns)
]

# Metadata file that stores an export folder's bucket count.
_BUCKETS_FILE = "_buckets"

# By default, Spark shuffles unless both sides are partitioned by all join keys. The bucket columns are only a subset.
_ALL_KEYS_SETTING = "spark.sql.requireAllClusterKeysForCoPartition"


def get_latest_partition(table_folder: Folder) -> str | None:
    """Return the folder name of a table's latest day partition, or None if it has no partitions."""
    return table_folder.last_match(f"{CAPTURE_DAY}=*")


def get_bucket_count(export_folder: Folder) -> int | None:
    """Return the bucket count for a folder's catalog tables, or None if they are not bucketed."""
    return (
        int(export_folder.read_text(_BUCKETS_FILE))
        if export_folder.exists(_BUCKETS_FILE)
        else None
    )


def set_bucket_count(export_folder: Folder, buckets: int) -> None:
    """Store the bucket count for a folder that does not have one yet."""
    export_folder.write_text(_BUCKETS_FILE, str(buckets))


def read_day_partitions(
    spark: SparkSession,
    table: str,
    path: str,
    days: Sequence[date] | None,
    buckets: int | None = None,
) -> DataFrame:
    """Read an export table. If it is partitioned, list and read only the partitions in ``days``, or all if None."""
    folder = Folder(spark, path)
    reader = spark.read.schema(EXPORT_SCHEMAS[table].ddl)
    if not (latest_partition := get_latest_partition(folder)):
        return _filter_to_days(reader.parquet(path), days)
    if days is not None:
        days = [day for day in days if folder.exists(f"{CAPTURE_DAY}={day}")]
        if not days:
            return reader.parquet(f"{path}/{latest_partition}").limit(0)
    if buckets and table in BUCKETED_TABLES:
        return _filter_to_days(
            spark.table(_register_external_table(spark, table, folder, buckets, days)),
            days,
        )
    partition_paths = (
        [path] if days is None else [f"{path}/{CAPTURE_DAY}={day}" for day in days]
    )
    return reader.option("basePath", path).parquet(*partition_paths).drop(CAPTURE_DAY)


def append_to_buckets(df: DataFrame, table: str, path: str, buckets: int) -> None:
    """Deduplicate rows by key and append them to a bucketed table, writing one sorted file per day and bucket.

    This needs only one shuffle: duplicates share a bucket, and deduplication produces the sort order the files require.
    """
    schema = EXPORT_SCHEMAS[table]
    spark = df.sparkSession
    dated_df = df.select(*schema.columns, F.to_date("captured_at").alias(CAPTURE_DAY))
    deduped_df = drop_duplicate_rows(
        dated_df.repartition(buckets, *TABLE_KEY), [CAPTURE_DAY, *schema.key]
    )
    deduped_df.write.insertInto(
        _register_external_table(spark, table, Folder(spark, path), buckets, days=[])
    )


def create_bucketed_join_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same config that lets joins reuse bucket partitioning. ``spark`` is not modified."""
    session = spark.newSession()
    for name, value in {**spark.conf.getAll, _ALL_KEYS_SETTING: "false"}.items():
        if session.conf.get(name, None) != value and session.conf.isModifiable(name):
            session.conf.set(name, value)
    return session


def _filter_to_days(df: DataFrame, days: Sequence[date] | None) -> DataFrame:
    if days is not None and CAPTURE_DAY in df.columns:
        df = df.where(F.col(CAPTURE_DAY).isin(list(days)))
    return df.drop(CAPTURE_DAY)


def _register_external_table(
    spark: SparkSession,
    table: str,
    folder: Folder,
    buckets: int,
    days: Sequence[date] | None,
) -> str:
    """Register a folder as an external table with the partitions in ``days`` (all if None) and return its name."""
    schema = EXPORT_SCHEMAS[table]
    location = folder.uri.replace("\\", "\\\\").replace("'", "\\'")
    name = f"default.fleetgauge_{table}_{sha1(f'{buckets} {location}'.encode()).hexdigest()[:12]}"
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {name} ({schema.ddl}, {CAPTURE_DAY} date) USING parquet
        PARTITIONED BY ({CAPTURE_DAY}) CLUSTERED BY ({", ".join(TABLE_KEY)}) SORTED BY ({", ".join(schema.key)})
        INTO {buckets} BUCKETS LOCATION '{location}'"""
    )
    if days is None:
        spark.catalog.recoverPartitions(name)
    elif days:
        partition_specs = " ".join(
            f"PARTITION ({CAPTURE_DAY} = '{day}')" for day in days
        )
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}")
    return name
