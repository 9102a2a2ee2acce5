"""Running usage totals per index, across restarts, from a stream of ``index_usage`` rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetgauge.keys import CAPTURE_KEY, INDEX_KEY
from fleetgauge.operators.membership import split_by_batch_keys
from fleetgauge.operators.ranking import first_per_group
from fleetgauge.session import run_concurrently
from fleetgauge.sources.exports import Exports
from fleetgauge.sources.schemas import USER_COUNTERS, TableSchema, build_columns_ddl
from fleetgauge.sources.scratch import materialize
from fleetgauge.sources.store import StorePartition, Transaction, Store, StoredTable
from fleetgauge.streaming.feeds import create_store_writer

_TOTAL_COLUMNS = [*(f"total_{name}" for name in USER_COUNTERS), "uptimes"]
_READING_DDL = f"{build_columns_ddl(INDEX_KEY, 'bigint')}, captured_at timestamp_ntz, {build_columns_ddl(USER_COUNTERS, 'bigint')}"

# Buffered readings whose capture has no server_info row yet, and their capture keys. Each batch rescans only the keys.
WAITING_USAGE = StoredTable(
    "waiting_usage", TableSchema(_READING_DDL), "captured_at", by_server=True
)
WAITING_CAPTURES = StoredTable(
    "waiting_captures",
    TableSchema("server_id bigint, captured_at timestamp_ntz"),
    "captured_at",
    by_server=True,
)

# The latest reading per index and uptime period.
UPTIME_USAGE = StoredTable(
    "uptime_usage",
    TableSchema(
        f"{_READING_DDL}, server_start_time timestamp_ntz",
        [*INDEX_KEY, "server_start_time"],
    ),
    "captured_at",
    by_server=True,
    not_before="server_start_time",
)
LIFETIME_USAGE = StoredTable(
    "lifetime_usage",
    TableSchema(
        f"{build_columns_ddl(INDEX_KEY + _TOTAL_COLUMNS, 'bigint')}, last_capture timestamp_ntz",
        INDEX_KEY,
    ),
    "last_capture",
    by_server=True,
)


def lifetime_usage_writer(
    usage: DataFrame, store: Store, exports: Exports
) -> DataStreamWriter:
    """Return a writer that sums each index's user counters over the latest reading of each uptime period.

    Totals are updated incrementally from changes to the per-uptime readings, so past uptimes are not re-aggregated.
    """

    def stage_batch(txn: Transaction, batch_df: DataFrame) -> None:
        current_exports = exports.check("server_info").refreshed()
        snapshot = txn.before
        completed_captures = snapshot.read(WAITING_CAPTURES).join(
            current_exports.captures(), CAPTURE_KEY, "semi"
        )
        ready_partitions = snapshot.cells_of(WAITING_USAGE, completed_captures)
        candidates = snapshot.read(WAITING_USAGE, ready_partitions).union(
            batch_df.select(WAITING_USAGE.schema.columns)
        )
        readings = current_exports.with_uptime(candidates, "left")
        pending = readings.where("server_start_time IS NULL")
        ready = readings.where("server_start_time IS NOT NULL")
        run_concurrently(
            store.spark,
            lambda: _buffer_pending_readings(txn, pending, ready_partitions),
            lambda: _upsert_usage_totals(txn, ready),
        )

    return create_store_writer(usage, store, stage_batch)


def _buffer_pending_readings(
    txn: Transaction, readings: DataFrame, partitions: set[StorePartition]
) -> None:
    txn.replace(WAITING_USAGE, readings, partitions)
    _, written = txn.compare(WAITING_USAGE)
    txn.replace(WAITING_CAPTURES, written.select(CAPTURE_KEY).distinct(), partitions)


def _upsert_usage_totals(txn: Transaction, readings: DataFrame) -> None:
    latest = materialize(_get_latest_per_uptime(readings))
    txn.upsert(UPTIME_USAGE, latest, _get_latest_per_uptime)
    before, after = txn.compare(UPTIME_USAGE)
    signed_readings = before.withColumn("sign", F.lit(-1)).union(
        after.withColumn("sign", F.lit(1))
    )
    affected_readings, _ = split_by_batch_keys(signed_readings, latest, INDEX_KEY)
    txn.upsert(LIFETIME_USAGE, _compute_usage_deltas(affected_readings), _sum_totals)


def _get_latest_per_uptime(readings: DataFrame) -> DataFrame:
    return first_per_group(readings, UPTIME_USAGE.schema.key, F.desc("captured_at"))


def _sum_totals(totals: DataFrame) -> DataFrame:
    sums = [F.sum(name).alias(name) for name in _TOTAL_COLUMNS]
    return totals.groupBy(INDEX_KEY).agg(
        *sums, F.max("last_capture").alias("last_capture")
    )


def _compute_usage_deltas(signed_readings: DataFrame) -> DataFrame:
    """Compute the change in each index's totals: new readings (``sign`` 1) minus those they replace (``sign`` -1)."""
    net_counts = (
        signed_readings.repartition(*INDEX_KEY)
        .groupBy(UPTIME_USAGE.schema.columns)
        .agg(F.sum("sign").alias("uptimes"))
    )
    changed = net_counts.where("uptimes != 0")
    deltas = {f"total_{name}": F.col(name) * F.col("uptimes") for name in USER_COUNTERS}
    return _sum_totals(
        changed.withColumns({**deltas, "last_capture": F.col("captured_at")})
    )
