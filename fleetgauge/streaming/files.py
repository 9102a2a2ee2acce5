"""Monitor file space from the ``database_files`` and ``master_files`` streams without waiting for complete captures."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetgauge.functions.space import free_pages
from fleetgauge.keys import CAPTURED_FILE_KEY, FILE_KEY
from fleetgauge.operators.joins import join_large, anti_join_null_safe
from fleetgauge.operators.membership import split_by_batch_keys
from fleetgauge.operators.ranking import first_per_group
from fleetgauge.operators.series import deduplicate_series, time_ordered_window
from fleetgauge.sources.exports import Exports
from fleetgauge.sources.schemas import TableSchema, build_columns_ddl
from fleetgauge.sources.scratch import materialize
from fleetgauge.sources.store import Transaction, Store, StoredTable
from fleetgauge.streaming.feeds import create_store_writer

_FILE_KEY_DDL = build_columns_ddl(FILE_KEY, "bigint")

CURRENT_FILE_SPACE = StoredTable(
    "current_file_space",
    TableSchema(
        f"""{_FILE_KEY_DDL}, captured_at timestamp_ntz, file_name string, size_pages bigint, space_used bigint,
        free_pages bigint, peak_space_used bigint""",
        FILE_KEY,
    ),
    "captured_at",
    by_server=True,
)

# A step pairs a file reading with the next one. It is partitioned by the next reading's week, or undated until then.
# A new reading can only affect a step that ends after it or is still open, so earlier weeks are never read again.
FILE_SIZE_STEPS = StoredTable(
    "file_size_steps",
    TableSchema(
        f"{_FILE_KEY_DDL}, captured_at timestamp_ntz, size_pages bigint, next_capture timestamp_ntz, next_pages bigint",
        CAPTURED_FILE_KEY,
    ),
    "next_capture",
    by_server=True,
    not_before="captured_at",
)
FILE_GROWTH_EVENTS = StoredTable(
    "file_growth_events",
    TableSchema(
        f"""{_FILE_KEY_DDL}, captured_at timestamp_ntz, previous_capture timestamp_ntz, previous_pages bigint,
        size_pages bigint, grown_pages bigint"""
    ),
    "captured_at",
    by_server=True,
)

# Join state for each captured file: its sizes, its path, or both. Complete pairs are retained only if space is low.
FILE_PAIRS = StoredTable(
    "file_pairs",
    TableSchema(
        f"""{_FILE_KEY_DDL}, captured_at timestamp_ntz, size_pages bigint, free_pages bigint, has_path boolean,
        file_location string, has_room boolean""",
        CAPTURED_FILE_KEY,
    ),
    "captured_at",
    by_server=True,
)
LOW_SPACE_ALERTS = StoredTable(
    "low_space_alerts",
    TableSchema(
        f"""{_FILE_KEY_DDL}, alert_day date, first_low_at timestamp_ntz, size_pages bigint, free_pages bigint,
        file_location string"""
    ),
    "alert_day",
    by_server=True,
)


def _get_latest_file_space(readings: DataFrame) -> DataFrame:
    latest = readings.groupBy(FILE_KEY).agg(
        F.max(F.struct("captured_at", "file_name", "size_pages", "space_used")).alias(
            "latest"
        ),
        F.max("peak_space_used").alias("peak_space_used"),
    )
    return latest.select(*FILE_KEY, "latest.*", "peak_space_used").withColumn(
        "free_pages", free_pages()
    )


def current_space_writer(files: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain each file's latest size and peak usage. Late rows can raise the peak but never overwrite newer data."""

    def process_batch(transaction: Transaction, changed_files: DataFrame) -> None:
        transaction.upsert(CURRENT_FILE_SPACE, changed_files, _get_latest_file_space)

    latest = _get_latest_file_space(
        files.withColumn("peak_space_used", F.col("space_used"))
    )
    return create_store_writer(latest, store, process_batch).outputMode("update")


def _build_growth_events(steps: DataFrame) -> DataFrame:
    return steps.where("next_pages > size_pages").selectExpr(
        *FILE_KEY,
        "next_capture AS captured_at",
        "captured_at AS previous_capture",
        "size_pages AS previous_pages",
        "next_pages AS size_pages",
        "next_pages - size_pages AS grown_pages",
    )


def _keep_earliest_next_capture(steps: DataFrame) -> DataFrame:
    """Deduplicate steps by keeping the earliest ``next_capture``, since new readings can only move it earlier."""
    return first_per_group(steps, CAPTURED_FILE_KEY, F.asc_nulls_last("next_capture"))


def growth_events_writer(files: DataFrame, store: Store) -> DataStreamWriter:
    """Maintain one event per file size increase. A late reading between two others corrects or removes their event.

    Each micro-batch sorts the readings of only the files it contains, and upserts the new or changed steps.
    """

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        new_readings = materialize(
            batch.select(*CAPTURED_FILE_KEY, "size_pages").distinct()
        )
        if new_readings.isEmpty():
            return
        partitions = transaction.before.cells_for_keys(FILE_SIZE_STEPS, new_readings)
        existing_steps, _ = split_by_batch_keys(
            transaction.before.read(FILE_SIZE_STEPS, partitions), new_readings, FILE_KEY
        )
        steps = deduplicate_series(
            existing_steps.select(new_readings.columns).union(new_readings), FILE_KEY
        ).select(
            *new_readings.columns,
            F.lead("captured_at")
            .over(time_ordered_window(FILE_KEY))
            .alias("next_capture"),
            F.lead("size_pages")
            .over(time_ordered_window(FILE_KEY))
            .alias("next_pages"),
        )
        transaction.upsert(
            FILE_SIZE_STEPS,
            anti_join_null_safe(steps, existing_steps, existing_steps.columns),
            _keep_earliest_next_capture,
        )
        transaction.derive(
            FILE_GROWTH_EVENTS,
            FILE_SIZE_STEPS,
            _build_growth_events,
            new_readings.select(FILE_KEY),
        )

    return create_store_writer(files, store, process_batch)


def _merge_partial_pairs(halves: DataFrame) -> DataFrame:
    aggregations = [
        F.max(name).alias(name)
        for name in FILE_PAIRS.schema.columns
        if name not in CAPTURED_FILE_KEY
    ]
    return (
        halves.groupBy(CAPTURED_FILE_KEY)
        .agg(*aggregations)
        .where("(has_path AND has_room) IS NOT TRUE")
    )


def _build_low_space_alerts(pairs: DataFrame) -> DataFrame:
    low_space_files = pairs.where("has_path AND size_pages IS NOT NULL").withColumn(
        "alert_day", F.to_date("captured_at")
    )
    return first_per_group(
        low_space_files, [*FILE_KEY, "alert_day"], "captured_at"
    ).withColumnRenamed("captured_at", "first_low_at")


def _build_partial_pairs(
    files: DataFrame, paths: DataFrame, min_percent_free: float
) -> DataFrame:
    """Union the size and path records as partial ``FILE_PAIRS`` rows."""
    is_low_space = (F.col("size_pages") > 0) & (
        free_pages() * 100 < F.col("size_pages") * min_percent_free
    )
    sizes = files.select(
        *CAPTURED_FILE_KEY,
        F.when(is_low_space, F.col("size_pages")).alias("size_pages"),
        F.when(is_low_space, free_pages()).alias("free_pages"),
        (~is_low_space.eqNullSafe(True)).alias("has_room"),
    )
    locations = paths.selectExpr(
        *CAPTURED_FILE_KEY, "true AS has_path", "physical_name AS file_location"
    )
    return sizes.unionByName(locations, allowMissingColumns=True)


def _delete_resolved_pairs(
    transaction: Transaction,
    stored_pairs: DataFrame,
    exports: Exports,
    min_percent_free: float,
) -> None:
    """Delete partial pairs that are complete in the exports and have enough free space. Only their days are read."""
    pending_keys = stored_pairs.where("size_pages IS NULL").select(CAPTURED_FILE_KEY)
    if pending_keys.isEmpty():
        return
    pruned_exports = exports.focus(pending_keys)
    partial_pairs = _build_partial_pairs(
        pruned_exports.raw("database_files"),
        pruned_exports.raw("master_files"),
        min_percent_free,
    )
    pairs = partial_pairs.groupBy(CAPTURED_FILE_KEY).agg(
        *(F.max(name).alias(name) for name in ("has_path", "has_room"))
    )
    resolved_pairs = materialize(
        join_large(
            pairs.where("has_path AND has_room"),
            pending_keys,
            CAPTURED_FILE_KEY,
            "semi",
        )
    )
    if not resolved_pairs.isEmpty():
        transaction.upsert(
            FILE_PAIRS, resolved_pairs, _merge_partial_pairs, outline=resolved_pairs
        )


def _run_weekly_cleanup(
    transaction: Transaction, exports: Exports, min_percent_free: float
) -> None:
    """When ``FILE_PAIRS`` reaches a new week, delete resolved pairs from the folders written since the last cleanup."""
    last_cleanup = transaction.before.note(FILE_PAIRS)
    latest_week = max(
        (partition.week for partition in transaction.after.cells(FILE_PAIRS)),
        default="",
    )
    if latest_week > last_cleanup.get("week", ""):
        # A store's first batch cannot contain redeliveries from earlier batches.
        if transaction.before.has(FILE_PAIRS):
            new_folders = transaction.after.folders(
                FILE_PAIRS
            ).keys() - last_cleanup.get("folders", ())
            _delete_resolved_pairs(
                transaction,
                transaction.after.read_folders(FILE_PAIRS, new_folders),
                exports,
                min_percent_free,
            )
        transaction.note(
            FILE_PAIRS,
            week=latest_week,
            folders=sorted(transaction.after.folders(FILE_PAIRS)),
        )


def low_space_alerts_writer(
    files: DataFrame,
    paths: DataFrame,
    store: Store,
    min_percent_free: float = 10,
    exports: Exports | None = None,
) -> DataStreamWriter:
    """Maintain one low-space alert per file and day, raised once both its size and path records have arrived.

    Complete pairs with enough free space are evicted from the join state, so a redelivered record stays unmatched.
    If the source ``exports`` are given, these orphaned records are cleaned up weekly. A record whose counterpart has
    not yet arrived is retained indefinitely.
    """

    def process_batch(transaction: Transaction, batch: DataFrame) -> None:
        transaction.upsert(
            FILE_PAIRS, _merge_partial_pairs(batch), _merge_partial_pairs
        )
        transaction.derive(
            LOW_SPACE_ALERTS,
            FILE_PAIRS,
            _build_low_space_alerts,
            batch.select(FILE_KEY),
        )
        if exports:
            _run_weekly_cleanup(transaction, exports, min_percent_free)

    return create_store_writer(
        _build_partial_pairs(files, paths, min_percent_free), store, process_batch
    )
