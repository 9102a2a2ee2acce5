"""A versioned store of Parquet tables with atomic multi-table commits.

Each transaction writes to new folders, one per table and partition. A partition (``cell``) holds one week of one
server bucket. The commit renames a small JSON manifest into place, listing the folders of the new version. Readers
see only listed folders, so a failed job has no visible effect, and data is never overwritten or deleted. A store
supports one writer at a time.
"""

import json
import logging
from collections import Counter
from collections.abc import Callable, Collection, Iterator
from contextlib import contextmanager
from copy import deepcopy
from dataclasses import dataclass, replace
from datetime import date, datetime, timedelta
from typing import Any, NamedTuple, NotRequired, TypedDict
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.functions.times import week_of
from fleetgauge.operators.joins import join_large
from fleetgauge.operators.membership import build_batch_filter, split
from fleetgauge.sources.filesystem import Folder
from fleetgauge.sources.schemas import TableSchema
from fleetgauge.sources.scratch import materialize, create_scratch_folder, scratch_scope

log = logging.getLogger(__name__)

# Below this size, rewriting all candidate partitions of an upsert is cheaper than finding the affected ones.
SMALL_TABLE_BYTES = 64 * 1024 * 1024

# Spark config key for a new store's bucket count. If unset, the count is derived from the shuffle partition count.
BUCKETS_SETTING = "spark.fleetgauge.serverBuckets"
PARTITIONS_PER_BUCKET = 32
MAX_DEFAULT_BUCKETS = 128

# Week partition value for rows without a timestamp. It sorts after every date.
UNDATED = "undated"

_VERSIONS = "_versions"
_STAGING_PREFIX = "aside-"


class StoreError(RuntimeError):
    """Raised when an operation conflicts with the state of the store."""


class StorePartition(NamedTuple):
    """A (week, bucket) partition: the unit in which a table is read and rewritten."""

    week: str
    bucket: int


@dataclass(frozen=True)
class StoredTable:
    """A table partitioned by the week of ``time_column``. Tables that receive updates are also bucketed ``by_server``.

    ``not_before`` names a timestamp key column that is a lower bound on a row's partition week, so key lookups can
    prune earlier weeks. This holds even with clock skew, because a row is partitioned by the later of its two
    timestamps.
    """

    name: str
    schema: TableSchema
    time_column: str | None = None
    by_server: bool = False
    not_before: str | None = None


def _parse_partition(folder: str) -> StorePartition:
    week, _, bucket = folder.rpartition("=")[2].partition("_")
    return StorePartition(week, int(bucket or 0))


def _filter_folders_by_partition(
    folders: Collection[str], partitions: Collection[StorePartition] | None
) -> list[str]:
    return [
        folder
        for folder in folders
        if partitions is None or _parse_partition(folder) in partitions
    ]


def _get_week_start(time: date | datetime) -> str:
    return (time - timedelta(days=time.weekday())).isoformat()[:10]


class TableEntry(TypedDict):
    """A table's manifest entry: its schema, the store's bucket count, folder sizes in bytes and optional metadata."""

    schema: str
    buckets: int
    folders: dict[str, int]
    note: NotRequired[dict[str, Any]]


@dataclass(frozen=True)
class Snapshot:
    """A view of a store at one version."""

    spark: SparkSession
    path: str
    version: int
    tables: dict[str, TableEntry]
    first_buckets: int | None = None

    def has(self, table: StoredTable) -> bool:
        """Return whether the table exists, even if it is empty."""
        return table.name in self.tables

    def note(self, table: StoredTable) -> dict[str, Any]:
        """Return the custom metadata most recently recorded for the table."""
        return self.tables.get(table.name, {}).get("note", {})

    def table(self, name: str) -> StoredTable:
        """Look up a table by name, using the schema recorded in this version."""
        if name not in self.tables:
            raise StoreError(
                f"{self.path} has no table {name}; it has {', '.join(sorted(self.tables)) or 'none'}"
            )
        return StoredTable(name, TableSchema(self.tables[name]["schema"]))

    def folders(self, table: StoredTable) -> dict[str, int]:
        """Return the table's folders and their sizes in bytes."""
        return self.tables.get(table.name, {}).get("folders", {})

    def folders_by_bucket(self, table: StoredTable) -> dict[int, list[str]]:
        """Return the sorted folders of each non-empty bucket. Folders are immutable, so equal lists imply equal data."""
        by_bucket = {}
        for folder in sorted(self.folders(table)):
            by_bucket.setdefault(_parse_partition(folder).bucket, []).append(folder)
        return by_bucket

    @property
    def buckets(self) -> int:
        """The number of server buckets, set by the store's first transaction and changed only by ``rebucket``."""
        if self.tables:
            return max(entry.get("buckets", 1) for entry in list(self.tables.values()))
        default_buckets = (
            int(self.spark.conf.get("spark.sql.shuffle.partitions"))
            // PARTITIONS_PER_BUCKET
        )
        configured_buckets = self.first_buckets or self.spark.conf.get(
            BUCKETS_SETTING, None
        )
        return max(
            int(configured_buckets or min(default_buckets, MAX_DEFAULT_BUCKETS)), 1
        )

    def cell(self, table: StoredTable) -> Column:
        """Return the expression for the ``cell`` partition column."""
        week_start = week_of(table.time_column) if table.time_column else F.lit(None)
        if table.not_before:
            week_start = F.when(
                week_start.isNotNull(),
                F.greatest(week_start, week_of(table.not_before)),
            )
        return F.concat_ws(
            "_",
            F.coalesce(week_start.cast("string"), F.lit(UNDATED)),
            self._bucket(table),
        ).alias("cell")

    def cells(
        self,
        table: StoredTable,
        since: datetime | None = None,
        until: datetime | None = None,
    ) -> set[StorePartition]:
        """Return the table's partitions, optionally limited to those that overlap a time range."""
        first_week = _get_week_start(since) if since else ""
        last_week = _get_week_start(until) if until else UNDATED
        return {
            partition
            for partition in map(_parse_partition, self.folders(table))
            if first_week <= partition.week <= last_week
        }

    def cells_on(
        self, table: StoredTable, days: Collection[date] | None
    ) -> set[StorePartition]:
        """Return the table's partitions for the weeks containing ``days``, or all partitions if ``days`` is None."""
        weeks = set(map(_get_week_start, days or ()))
        return {
            partition
            for partition in self.cells(table)
            if days is None or partition.week in weeks
        }

    def cells_in(
        self, table: StoredTable, buckets: Collection[int]
    ) -> set[StorePartition]:
        """Return the table's partitions in the given buckets."""
        return {
            partition for partition in self.cells(table) if partition.bucket in buckets
        }

    def cells_of(self, table: StoredTable, rows: DataFrame) -> set[StorePartition]:
        """Return the partitions that ``rows`` belong to."""
        return {
            _parse_partition(row.cell)
            for row in rows.select(self.cell(table)).distinct().collect()
        }

    def cells_of_servers(
        self, table: StoredTable, rows: DataFrame, since: str | None = None
    ) -> set[StorePartition]:
        """Return the partitions in the buckets of the servers in ``rows``, without scanning the table.

        If ``since`` names a timestamp column, prune the weeks before its minimum value in each bucket.
        """
        partitions = self.cells(table)
        if len(partitions) < 2 and self.buckets == 1:
            return partitions
        min_week = F.min(week_of(since)).cast("string") if since else F.lit("")
        first_weeks = dict(
            map(
                tuple,
                rows.groupBy(self._bucket(table).alias("bucket"))
                .agg(min_week)
                .collect(),
            )
        )
        return {
            p
            for p in partitions
            if p.bucket in first_weeks and p.week >= (first_weeks[p.bucket] or "")
        }

    def cells_for_keys(
        self, table: StoredTable, rows: DataFrame
    ) -> set[StorePartition]:
        """Return the partitions that may contain the keys in ``rows``, without scanning the table."""
        if table.time_column in table.schema.key:
            return self.cells_of(table, rows) & self.cells(table)
        return self.cells_of_servers(table, rows, table.not_before)

    def read(
        self, table: StoredTable, partitions: Collection[StorePartition] | None = None
    ) -> DataFrame:
        """Read the whole table or the given partitions. A missing table is read as empty."""
        return self.read_folders(
            table, _filter_folders_by_partition(self.folders(table), partitions)
        )

    def read_folders(self, table: StoredTable, folders: Collection[str]) -> DataFrame:
        """Read the given folders. If there are none, return an empty relation so Spark can optimize joins away."""
        if not folders:
            columns = (
                f"CAST(NULL AS {data_type}) AS {name}"
                for name, data_type in table.schema.types.items()
            )
            return self.spark.range(1).selectExpr(*columns).limit(0)
        return self.spark.read.schema(table.schema.ddl).parquet(
            *(f"{self.path}/{folder}" for folder in folders)
        )

    def _bucket(self, table: StoredTable) -> Column:
        return (
            F.pmod(F.xxhash64(F.col("server_id").cast("long")), F.lit(self.buckets))
            if table.by_server
            else F.lit(0)
        )


class Transaction:
    """The uncommitted next version of a store. Threads may share it for independent writes."""

    def __init__(self, before: Snapshot):
        self.before = before
        self.after = replace(
            before, version=before.version + 1, tables=deepcopy(before.tables)
        )
        self._root = Folder(before.spark, before.path)

    def create(self, *tables: StoredTable) -> None:
        """Create missing tables. Existing tables keep their rows, and their schemas may only gain trailing columns."""
        for table in tables:
            new_entry = TableEntry(
                schema=table.schema.ddl, buckets=self.after.buckets, folders={}
            )
            entry = self.after.tables.setdefault(table.name, new_entry)
            if not f"{table.schema.ddl},".startswith(f"{entry['schema']},"):
                raise StoreError(
                    f"{table.name} in {self._root.path} has another schema: {entry['schema']}"
                )
            entry["schema"] = table.schema.ddl

    def note(self, table: StoredTable, **metadata: Any) -> None:
        """Set a table's JSON-serializable metadata, such as its lineage. It is committed together with the rows."""
        self.create(table)
        self.after.tables[table.name]["note"] = metadata

    def append(
        self, table: StoredTable, rows: DataFrame, unchanged: DataFrame | None = None
    ) -> DataFrame:
        """Append rows, conforming them to the table's column order and types, and return the written rows.

        Rows are first rebalanced by partition if there are multiple buckets. ``unchanged`` rows come directly from
        the table, so they are included in the write without a shuffle.
        """
        partition_col = self.after.cell(table)
        target = self._new_write(table)
        typed_rows = rows.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in table.schema.types.items()
            )
        )
        output_rows = typed_rows.select("*", partition_col)
        if table.by_server and self.after.buckets > 1:
            output_rows = output_rows.hint("rebalance", "cell")
        if unchanged is not None:
            output_rows = output_rows.unionByName(unchanged.select("*", partition_col))
        output_rows.write.partitionBy("cell").parquet(f"{self._root.path}/{target}")
        return self._list_written(table, target)

    def route(
        self,
        rows: DataFrame,
        table: StoredTable,
        side_table: StoredTable,
        side_condition: Column,
    ) -> DataFrame:
        """Append each row to one of two tables in a single pass, and return the rows written to ``table``.

        ``rows`` must have the columns of both tables; readers of each table see only its own. Rows matching
        ``side_condition`` go to ``side_table``, whose folders are moved into place after the write, so it should be
        the smaller output.
        """
        target = self._new_write(table)
        side_target = self._new_write(side_table)
        types = {**table.schema.types, **side_table.schema.types}
        side_partition_col = F.concat(
            F.lit(_STAGING_PREFIX), self.after.cell(side_table)
        )
        routed_rows = rows.withColumn(
            "cell",
            F.when(side_condition, side_partition_col).otherwise(
                self.after.cell(table)
            ),
        )
        typed_rows = routed_rows.selectExpr(
            *(
                f"CAST({name} AS {data_type}) AS {name}"
                for name, data_type in types.items()
            ),
            "cell",
        )
        typed_rows.write.partitionBy("cell").parquet(f"{self._root.path}/{target}")
        for name in self._root.children(target):
            if name.startswith(f"cell={_STAGING_PREFIX}"):
                self._root.move(
                    f"{target}/{name}",
                    f"{side_target}/{name.replace(_STAGING_PREFIX, '')}",
                )
        self._list_written(side_table, side_target)
        return self._list_written(table, target)

    def replace(
        self,
        table: StoredTable,
        rows: DataFrame,
        partitions: Collection[StorePartition] | None = None,
        unchanged: DataFrame | None = None,
    ) -> None:
        """Overwrite the whole table or the given partitions with ``rows``."""
        current_folders = self.after.folders(table)
        for folder in _filter_folders_by_partition(current_folders, partitions):
            del current_folders[folder]
        self.append(table, rows, unchanged)

    def upsert(
        self,
        table: StoredTable,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame],
        outline: DataFrame | None = None,
    ) -> None:
        """Upsert rows that have unique keys. ``merge_fn`` reduces existing and new rows to one row per key.

        Key lookups are pruned to the buckets of ``rows``, starting at the week of each bucket's earliest
        ``not_before``. ``outline`` is an optional, cheaper DataFrame to prune with; it must cover at least the
        servers and timestamps in ``rows``. Only partitions that contain a matching key are rewritten, and their other
        rows bypass the merge. Extra columns in ``rows`` are passed to ``merge_fn`` and are null for existing rows.
        """
        is_materialized = outline is None and not self._is_small(table)
        key_columns = list(table.schema.key)
        if is_materialized:
            outline = rows = materialize(rows)
        partitions = self.after.cells(table)
        if partitions and outline is not None:
            partitions = self.after.cells_for_keys(table, outline)
        existing_rows = self.after.read(table, partitions)
        unchanged = None
        if not self._is_small(table, partitions):
            rows = rows if is_materialized else materialize(rows)
            key_filter = build_batch_filter(rows, key_columns)
            candidate_rows, _ = split(existing_rows, key_filter)
            partitions = self.after.cells_of(
                table, join_large(candidate_rows, rows, key_columns, "semi")
            )
            existing_rows, unchanged = split(
                self.after.read(table, partitions), key_filter
            )
        merged_rows = (
            merge_fn(rows.unionByName(existing_rows, allowMissingColumns=True))
            if partitions
            else rows
        )
        self.replace(table, merged_rows, partitions, unchanged)

    def compact(self, table: StoredTable) -> None:
        """Compact partitions that span multiple writes, sorting by key to enable data skipping."""
        write_counts = Counter(map(_parse_partition, self.after.folders(table)))
        if partitions := {
            partition for partition, count in write_counts.items() if count > 1
        }:
            sorted_rows = self.after.read(table, partitions).sort(
                self.after.cell(table), *table.schema.key
            )
            self.replace(table, sorted_rows.limit(0), partitions, unchanged=sorted_rows)

    def rebucket(self, buckets: int, tables: Collection[StoredTable]) -> None:
        """Redistribute servers across a new number of buckets. ``tables`` must include every table in the store."""
        if buckets < 1:
            raise StoreError(f"a store needs at least one bucket, not {buckets}")
        if unlisted_tables := ", ".join(
            sorted(self.after.tables.keys() - {table.name for table in tables})
        ):
            raise StoreError(
                f"{self._root.path} cannot get other buckets, because it holds {unlisted_tables}"
            )
        if buckets == self.after.buckets:
            return
        for entry in self.after.tables.values():
            entry["buckets"] = buckets
        for table in tables:
            if table.by_server and self.after.folders(table):
                self.replace(table, self.after.read(table))

    def changed_cells(self, table: StoredTable) -> set[StorePartition]:
        """Return the table's partitions that this transaction has modified."""
        return set(
            map(
                _parse_partition,
                self.before.folders(table).keys() ^ self.after.folders(table).keys(),
            )
        )

    def compare(self, table: StoredTable) -> tuple[DataFrame, DataFrame]:
        """Return the rows in the folders that this transaction removed and added, as ``(removed, added)``."""
        old_folders = self.before.folders(table).keys()
        new_folders = self.after.folders(table).keys()
        return self.before.read_folders(
            table, old_folders - new_folders
        ), self.after.read_folders(table, new_folders - old_folders)

    def derive(
        self,
        table: StoredTable,
        source: StoredTable,
        transform_fn: Callable[[DataFrame], DataFrame],
        affected_keys: DataFrame | None = None,
    ) -> None:
        """Incrementally refresh a derived table, rebuilding each changed partition from the same one in ``source``.

        If ``affected_keys`` is given, rows with other keys can be carried over without being recomputed.
        """
        partitions = self.changed_cells(source)
        rows = self.after.read(source, partitions)
        unchanged = None
        if affected_keys is not None and not self._is_small(source):
            key_filter = build_batch_filter(affected_keys, affected_keys.columns)
            rows, _ = split(rows, key_filter)
            _, unchanged = split(self.after.read(table, partitions), key_filter)
        self.replace(table, transform_fn(rows), partitions, unchanged)

    def commit(self) -> None:
        """Publish the new version to readers. This is a no-op if nothing changed."""
        if self.after.tables == self.before.tables:
            return
        temp_manifest = f"{_VERSIONS}/{uuid4().hex}.draft"
        self._root.write_text(temp_manifest, json.dumps(self.after.tables, indent=1))
        if not self._root.rename_if_free(
            temp_manifest, f"{_VERSIONS}/{self.after.version:08d}.json"
        ):
            raise StoreError(
                f"another job changed {self._root.path} meanwhile; run this one again"
            )
        log.info("committed version %d of %s", self.after.version, self._root.path)

    def _is_small(
        self, table: StoredTable, partitions: Collection[StorePartition] | None = None
    ) -> bool:
        sizes = self.after.folders(table)
        return (
            sum(
                sizes[folder]
                for folder in _filter_folders_by_partition(sizes, partitions)
            )
            <= SMALL_TABLE_BYTES
        )

    def _new_write(self, table: StoredTable) -> str:
        self.create(table)
        return f"{table.name}/{self.after.version:08d}-{uuid4().hex[:12]}"

    def _list_written(self, table: StoredTable, target: str) -> DataFrame:
        folders = [
            f"{target}/{name}"
            for name in self._root.children(target)
            if name.startswith("cell=")
        ]
        self.after.folders(table).update(
            {folder: self._root.size(folder) for folder in folders}
        )
        return self.after.read_folders(table, folders)


class Store:
    """A store rooted at ``path``. If it does not exist, the first transaction creates it, using ``buckets`` if given."""

    def __init__(self, spark: SparkSession, path: str, buckets: int | None = None):
        self.spark = spark
        self._buckets = buckets
        self._root = Folder(spark, path)
        self.path = self._root.path

    def versions(self) -> list[int]:
        """Return the committed versions, oldest first."""
        return [
            int(name.removesuffix(".json"))
            for name in self._root.children(_VERSIONS)
            if name.endswith(".json")
        ]

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, defaulting to the latest. Version 0 is the empty store."""
        committed_versions = self.versions()
        version = max(committed_versions, default=0) if version is None else version
        if version and version not in committed_versions:
            raise StoreError(f"{self.path} has no version {version}")
        tables = (
            json.loads(self._root.read_text(f"{_VERSIONS}/{version:08d}.json"))
            if version
            else {}
        )
        return Snapshot(self.spark, self.path, version, tables, self._buckets)

    def read(self, table: StoredTable) -> DataFrame:
        """Read a table from the latest snapshot. Later commits do not affect the result."""
        return self.snapshot().read(table)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits when the block exits without an error.

        Scratch tables created in the block are removed on exit, so they do not accumulate in long-running jobs.
        """
        transaction = Transaction(self.snapshot())
        with scratch_scope():
            yield transaction
        transaction.commit()

    def unused_folders(self, keep_versions: int = 7) -> list[str]:
        """List data folders that no retained version references. They are safe to delete while no job is writing."""
        retained_snapshots = [
            self.snapshot(version)
            for version in self.versions()[-max(keep_versions, 1) :]
        ]
        referenced_folders = {
            folder
            for snapshot in retained_snapshots
            for entry in snapshot.tables.values()
            for folder in entry["folders"]
        }
        write_paths = [
            f"{table}/{name}"
            for table in self.snapshot().tables
            for name in self._root.children(table)
        ]
        folders = [
            f"{path}/{name}"
            for path in write_paths
            for name in self._root.children(path)
            if "=" in name
        ]
        return [
            f"{self.path}/{folder}"
            for folder in folders
            if folder not in referenced_folders
        ]


def create_scratch_store(spark: SparkSession, buckets: int | None = None) -> Store:
    """Create an empty temporary store that lasts until its ``scratch_scope`` or the application ends."""
    return Store(spark, create_scratch_folder(spark, "store"), buckets)
