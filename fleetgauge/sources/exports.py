"""Read and validate the tables exported by a fleet's servers.

A capture is a single export from one server. Its ``server_info`` row is written last and acts as a completion
marker. Any row may have been delivered more than once.
"""

import logging
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import cached_property, partial
from typing import NamedTuple, Self

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetgauge.keys import CAPTURE_KEY
from fleetgauge.operators.joins import fits_broadcast, join_lookup
from fleetgauge.operators.membership import ExactKeyFilter, KeyFilter, build_key_filter
from fleetgauge.operators.ranking import (
    first_per_group,
    has_skewed_key,
    drop_duplicate_rows,
)
from fleetgauge.session import run_concurrently
from fleetgauge.sources import layout
from fleetgauge.sources.counts import TableStats
from fleetgauge.sources.filesystem import Folder
from fleetgauge.sources.layout import CAPTURE_DAY
from fleetgauge.sources.schemas import EXPORT_SCHEMAS
from fleetgauge.sources.scratch import materialize
from fleetgauge.sources.sieve import CaptureBitmapFilter
from fleetgauge.sources.timeline import Timeline

log = logging.getLogger(__name__)

# Maximum number of IDs to push down into scans as literals.
MAX_PUSHED_IDS = 100


class Fault(NamedTuple):
    """A validation failure for an export table or one of its columns."""

    table: str
    column: str | None
    problem: str

    @property
    def subject(self) -> str:
        """The affected table or column, such as ``index_usage.user_seeks``."""
        return f"{self.table}.{self.column}" if self.column else f"table {self.table}"


class ExportError(ValueError):
    """Raised when an export is missing or does not match its schema. ``faults`` holds structured details."""

    def __init__(self, message: str, faults: Sequence[Fault] = ()):
        super().__init__(message)
        self.faults = list(faults)


def raise_on_faults(faults: Iterable[Fault], location: str) -> None:
    """Raise an ``ExportError`` listing all faults, if there are any."""
    if faults := list(faults):
        details = "; ".join(f"{fault.subject} {fault.problem}" for fault in faults)
        raise ExportError(f"unusable exports in {location}: {details}", faults)


def find_schema_faults(table: str, stored_types: Mapping[str, str]) -> list[Fault]:
    """Find missing columns and type mismatches in a stored schema. An empty schema (no files) has no faults."""
    problems = EXPORT_SCHEMAS[table].problems(stored_types) if stored_types else {}
    return [Fault(table, column, problem) for column, problem in problems.items()]


class CountedRows(NamedTuple):
    """A narrow DataFrame and the statistics that determine whether it can be broadcast."""

    rows: DataFrame
    counts: TableStats


def newest_captures(captures: DataFrame) -> DataFrame:
    """Return the latest capture by ``captured_at`` for each server or finer scope (see ``get_scope_columns``)."""
    return first_per_group(captures, get_scope_columns(captures), F.desc("captured_at"))


def get_scope_columns(captures: DataFrame) -> list[str]:
    """Return the columns that define a capture's scope: the server, plus the database and index type if present."""
    return [
        name
        for name in ("server_id", "database_id", "index_type")
        if name in captures.columns
    ]


def filter_to_latest_capture(
    df: DataFrame, time_column: str, captures: DataFrame
) -> DataFrame:
    """Keep rows whose ``time_column`` matches the latest capture in their scope, i.e. objects that still exist."""
    latest_df = newest_captures(captures).selectExpr(
        *get_scope_columns(captures), f"captured_at AS {time_column}"
    )
    return df.join(latest_df, latest_df.columns, "semi")


def validate_table_schema(spark: SparkSession, table: str, path: str) -> None:
    """Raise ``ExportError`` if files exist at ``path`` and do not match the export table's schema."""
    raise_on_faults(find_schema_faults(table, _read_stored_types(spark, path)), path)


def _read_stored_types(
    spark: SparkSession, path: str, day: date | None = None
) -> dict[str, str]:
    folder = Folder(spark, path)
    partition = f"{CAPTURE_DAY}={day}" if day else layout.get_latest_partition(folder)
    if not folder.exists(partition or ""):
        return {}
    reader = spark.read.option("basePath", path) if partition else spark.read
    try:
        return dict(reader.parquet(f"{path}/{partition or ''}").dtypes)
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        return {}


@dataclass(frozen=True, eq=False)
class Exports:
    """Reader for a folder containing one Parquet file or folder, ``<table>.parquet``, per export table.

    Create an instance from a session and a folder. It snapshots the complete captures on first use, so a job has a
    consistent view while new captures arrive. Call ``refreshed`` to take a new snapshot.

    Cleaning costs a shuffle or a join, so request only what the job needs: ``raw`` does no cleaning, ``distinct``
    deduplicates, ``complete`` drops incomplete captures and ``clean`` does both. ``timeline.condense`` also does both
    and is the cheapest option for slowly changing columns.

    ``of_captures``, ``where``, ``focus`` and ``restrict`` return filtered copies. In these, ``chosen`` replaces
    ``server_info``, and scans are limited to the partitions in ``days``, the time range ``since`` to ``until``, and
    rows matching ``conditions`` and the last applicable entry in ``key_filters``. Each filter applies only to tables
    that have its columns. If there are too many chosen captures for a key filter, a bitmap filter (``sieve``) is used.
    """

    spark: SparkSession
    folder: str
    chosen: CountedRows | None = None
    key_filters: tuple[KeyFilter, ...] = ()
    conditions: tuple[tuple[str, str], ...] = ()
    sieve: CaptureBitmapFilter | None = None
    since: datetime | None = None
    until: datetime | None = None
    days: Sequence[date] | None = None
    checked: frozenset[str] = frozenset()
    buckets: int | None = None

    def path(self, table: str) -> str:
        """Return the path to a table."""
        return f"{self.folder}/{table}.parquet"

    def has(self, table: str) -> bool:
        """Return whether a table exists in the folder."""
        return Folder(self.spark, self.folder).exists(f"{table}.parquet")

    def is_partitioned(self, table: str) -> bool:
        """Return whether a table is partitioned by capture day."""
        return (
            layout.get_latest_partition(Folder(self.spark, self.path(table)))
            is not None
        )

    def stored_types(self, table: str, day: date | None = None) -> dict[str, str]:
        """Return the on-disk column types, or an empty dict if there are no files.

        For a partitioned table, read the partition for ``day``, defaulting to the latest.
        """
        return _read_stored_types(self.spark, self.path(table), day)

    def check(self, *tables: str, newest_day: bool = True) -> Self:
        """Validate tables, raising an ``ExportError`` that lists every missing table, missing column and type mismatch.

        A reader with an explicit schema would silently fill missing columns with nulls. This inspects one file per
        table, and checks a partitioned table's schema only if ``newest_day`` is set; ``drift`` validates everything a
        load reads. Returns a copy that skips these tables in later checks.
        """
        unchecked = [table for table in tables if table not in self.checked]
        results = run_concurrently(
            self.spark,
            *(partial(self._faults, table, newest_day) for table in unchecked),
        )
        raise_on_faults(
            (fault for table_faults in results for fault in table_faults), self.folder
        )
        return replace(self, checked=self.checked.union(tables))

    def for_load(self, tables: Sequence[str]) -> Self:
        """Run the checks that do not depend on which days a load reads. ``drift.validate_and_write`` runs the rest."""
        return self.check(*tables, newest_day=False)

    def scan(self, table: str) -> DataFrame:
        """Scan a table with partition pruning and ``conditions`` applied, without filtering rows by capture."""
        schema = EXPORT_SCHEMAS[table]
        days = self.days if "captured_at" in schema.columns else None
        df = layout.read_day_partitions(
            self.spark, table, self.path(table), days, self.buckets
        )
        for column, condition in self.conditions:
            if column in schema.columns:
                df = df.where(f"{column} {condition}")
        return df

    def raw(self, table: str, allow_floods: bool = True) -> DataFrame:
        """Read a table as delivered, including duplicates and rows from incomplete captures.

        Deduplication is free after a shuffle on a coarser key, but a heavily duplicated row would skew that shuffle
        onto one task. Such callers must pass ``allow_floods=False`` so that a skewed table is deduplicated first.
        """
        schema = EXPORT_SCHEMAS[table]
        df = self.scan(table)
        if self.since and "captured_at" in schema.columns:
            df = df.where(
                f"captured_at BETWEEN TIMESTAMP_NTZ '{self.since}' AND TIMESTAMP_NTZ '{self.until}'"
            )
        if not allow_floods and not self.buckets:
            if table not in self._floods:
                self._floods[table] = has_skewed_key(df, schema.key)
            if self._floods[table]:
                df = drop_duplicate_rows(df, schema.key)
        if self.sieve and "captured_at" in schema.columns:
            df = self.sieve.apply(df)
        for key_filter in reversed(self.key_filters):
            if set(key_filter.columns) <= set(schema.columns):
                return key_filter.among(df)
        return df

    def catalog(self, table: str) -> DataFrame:
        """Read a table for ``timeline.condense`` with a ``next_key``, which shuffles first when few rows repeat."""
        return self.raw(table, allow_floods=self.timeline.repeats)

    def distinct(self, table: str) -> DataFrame:
        """Read and deduplicate a table, for joining to rows already limited to complete captures."""
        return drop_duplicate_rows(self.raw(table), EXPORT_SCHEMAS[table].key)

    def complete(self, table: str, allow_floods: bool = True) -> DataFrame:
        """Read a table's rows from complete captures, including duplicates."""
        return self._join_captures(
            self.raw(table, allow_floods), self._server_info.select(CAPTURE_KEY), "semi"
        )

    def clean(self, table: str) -> DataFrame:
        """Read a table's deduplicated rows from complete captures."""
        return self.cleaned(self.raw(table), EXPORT_SCHEMAS[table].key)

    def cleaned(self, df: DataFrame, key: Sequence[str]) -> DataFrame:
        """Deduplicate a DataFrame by ``key`` and keep only rows from complete captures.

        This uses an inner join because Spark would push a semi join below the shuffle that redistributes the rows.
        """
        return self._join_captures(
            drop_duplicate_rows(df, key), self.captures().select(CAPTURE_KEY)
        )

    def captures(self) -> DataFrame:
        """Return one ``server_info`` row per complete capture."""
        return self.chosen.rows if self.chosen else self._server_info.distinct()

    def has_captures(self) -> bool:
        """Return whether there is at least one complete capture."""
        return self._counts.rows > 0

    def with_uptime(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Keep rows from complete captures and add ``server_start_time``, which identifies their uptime period.

        With ``how="left"``, unmatched rows are kept with a null ``server_start_time``.
        """
        return self._join_captures(
            df, self.captures().select(*CAPTURE_KEY, "server_start_time"), how
        )

    @cached_property
    def timeline(self) -> Timeline:
        """The complete captures in order, for processing catalogs once per version rather than once per capture."""
        return Timeline(
            self._server_info.select(*CAPTURE_KEY, "server_start_time"),
            self._counts,
            bool(self.buckets),
        )

    def by_bucket(self) -> Self:
        """Return a copy that uses bucketed joins for catalog tables, or ``self`` if they are not bucketed.

        Per-index operations then need no shuffle and run with one task per bucket.
        """
        buckets = layout.get_bucket_count(Folder(self.spark, self.folder))
        return (
            replace(
                self,
                spark=layout.create_bucketed_join_session(self.spark),
                buckets=buckets,
            )
            if buckets
            else self
        )

    def refreshed(self) -> Self:
        """Return a copy with a new snapshot of the complete captures. Subsequent reads include all of their rows."""
        snapshot = replace(self)
        log.info("%d captures are announced in %s", snapshot._counts.rows, self.folder)
        return snapshot

    def capture_days(self) -> list[date]:
        """Return the sorted dates of the complete captures."""
        return self._counts.days

    def of_captures(self, captures: DataFrame) -> Self:
        """Return a copy that treats only the given ``server_info`` rows as complete captures."""
        selected_df = materialize(captures.distinct())
        stats = TableStats.of(selected_df)
        key_filter = (
            ExactKeyFilter(selected_df.select(CAPTURE_KEY), stats.rows)
            if fits_broadcast(stats.rows)
            else None
        )
        bitmap_filter = (
            None if key_filter else CaptureBitmapFilter.of(selected_df, stats)
        )
        return replace(
            self._narrowed(key_filter, stats),
            chosen=CountedRows(selected_df, stats),
            sieve=bitmap_filter,
        )

    def newest(self) -> Self:
        """Return a copy limited to each server's latest capture."""
        return self.of_captures(newest_captures(self._server_info))

    def current_uptimes(self) -> Self:
        """Return a copy limited to the captures since each server's last restart."""
        latest_start_time = F.max_by("server_start_time", "captured_at").over(
            Window.partitionBy("server_id")
        )
        flagged_df = self._server_info.withColumn(
            "is_current", F.col("server_start_time") == latest_start_time
        )
        return self.of_captures(flagged_df.where("is_current").drop("is_current"))

    def where(self, column: str, condition: str) -> Self:
        """Push a SQL predicate, such as ``> 1``, down into the scan of every table that has the column."""
        return replace(self, conditions=(*self.conditions, (column, condition)))

    def pin(self, ids_df: DataFrame) -> Self:
        """Push down an ``IN`` predicate for each low-cardinality ID column to enable file skipping.

        Like ``focus``, this is only an optimization.
        """

        def collect_distinct_ids(column: str) -> list[int]:
            return sorted(
                value
                for (value,) in ids_df.select(column)
                .dropna()
                .distinct()
                .take(MAX_PUSHED_IDS + 1)
            )

        filtered = self
        id_lists = run_concurrently(
            self.spark,
            *(partial(collect_distinct_ids, column) for column in ids_df.columns),
        )
        for column, values in zip(ids_df.columns, id_lists):
            if 0 < len(values) <= MAX_PUSHED_IDS:
                filtered = filtered.where(column, f"IN ({', '.join(map(str, values))})")
        return filtered

    def focus(self, keys_df: DataFrame) -> Self:
        """Prefilter scans by the given keys. This is a best-effort optimization; callers must not rely on it to filter.

        The keys' dates are used for partition pruning, and a filter from ``build_key_filter`` drops nearly all
        unmatched rows before any shuffle. The caller's joins drop the remaining unmatched rows, or all of them if
        there are too many keys to build a filter.
        """
        stats = TableStats.of(keys_df)
        return self._narrowed(build_key_filter(keys_df, stats.rows), stats)

    def restrict(self, keys_df: DataFrame) -> Self:
        """Prefilter scans like ``focus``, falling back to a shuffle join if there are too many keys.

        This is worthwhile when the next step shuffles on the same keys.
        """
        stats = TableStats.of(keys_df)
        return self._narrowed(
            build_key_filter(keys_df, stats.rows)
            or ExactKeyFilter(keys_df, stats.rows),
            stats,
        )

    @cached_property
    def _floods(self) -> dict[str, bool]:
        return {}

    @cached_property
    def _server_info(self) -> DataFrame:
        return self.chosen.rows if self.chosen else self.raw("server_info")

    @cached_property
    def _counts(self) -> TableStats:
        return self.chosen.counts if self.chosen else TableStats.of(self._server_info)

    def _join_captures(
        self, df: DataFrame, captures: DataFrame, how: str = "inner"
    ) -> DataFrame:
        return join_lookup(df, captures, self._counts.rows, CAPTURE_KEY, how)

    def _narrowed(self, key_filter: KeyFilter | None, stats: TableStats) -> Self:
        new_filters = (key_filter,) if key_filter else ()
        time_bounds = {
            name: getattr(stats, name) or getattr(self, name)
            for name in ("since", "until", "days")
        }
        return replace(self, key_filters=self.key_filters + new_filters, **time_bounds)

    def _faults(self, table: str, newest_day: bool) -> list[Fault]:
        if not self.has(table):
            return [Fault(table, None, "is missing")]
        return (
            find_schema_faults(table, self.stored_types(table))
            if newest_day or not self.is_partitioned(table)
            else []
        )
