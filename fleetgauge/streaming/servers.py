"""Track server restarts and collection health from a stream of ``server_info`` rows."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from fleetgauge.analyses.servers import collection_health
from fleetgauge.keys import UPTIME_KEY
from fleetgauge.operators.joins import join_large, anti_join_null_safe
from fleetgauge.operators.series import time_ordered_window
from fleetgauge.sources.schemas import EXPORT_SCHEMAS, TableSchema
from fleetgauge.sources.scratch import materialize
from fleetgauge.sources.store import Transaction, Store, StoredTable
from fleetgauge.streaming.feeds import create_store_writer

_UPTIME_SCHEMA = TableSchema(
    """server_id bigint, server_start_time timestamp_ntz, previous_start_time timestamp_ntz,
    first_capture timestamp_ntz, noticed_at timestamp_ntz""",
    UPTIME_KEY,
)

# All uptime periods, and the subset with a predecessor. A server's first uptime does not count as an observed restart.
KNOWN_UPTIMES = StoredTable("known_uptimes", _UPTIME_SCHEMA, "server_start_time")
RESTART_EVENTS = StoredTable("restart_events", _UPTIME_SCHEMA, "server_start_time")

ANNOUNCED_CAPTURES = StoredTable(
    "announced_captures", EXPORT_SCHEMAS["server_info"], "captured_at"
)
COLLECTION_HEALTH = StoredTable(
    "collection_health",
    TableSchema(
        "capture_day date, captures bigint, servers bigint, late_captures bigint, max_delay_hours double"
    ),
    "capture_day",
)


def restart_events_writer(announcements: DataFrame, store: Store) -> DataStreamWriter:
    """Return a writer that maintains one event per observed restart.

    A late-arriving capture from an unknown uptime period corrects the following period's event. Each micro-batch
    sorts only the uptimes of its own servers and upserts the new or changed rows.
    """
    uptimes = announcements.groupBy(UPTIME_KEY).agg(
        F.min("captured_at").alias("first_capture"),
        F.min("exported_at").alias("noticed_at"),
    )

    def stage_batch(txn: Transaction, batch_df: DataFrame) -> None:
        incoming = materialize(batch_df)
        existing = join_large(
            txn.before.read(KNOWN_UPTIMES), incoming, ["server_id"], "semi"
        )
        previous_start = F.lag("server_start_time").over(
            time_ordered_window(["server_id"], "server_start_time")
        )
        merged = _merge_uptimes(
            existing.unionByName(incoming, allowMissingColumns=True)
        )
        changed = anti_join_null_safe(
            merged.withColumn("previous_start_time", previous_start),
            existing,
            existing.columns,
        )
        txn.upsert(KNOWN_UPTIMES, changed, _merge_uptimes)
        txn.derive(
            RESTART_EVENTS,
            KNOWN_UPTIMES,
            lambda rows: rows.dropna(subset="previous_start_time"),
        )

    return create_store_writer(uptimes, store, stage_batch).outputMode("update")


def _merge_uptimes(rows: DataFrame) -> DataFrame:
    """Aggregate to one row per uptime period.

    Additional captures can only make the first-seen timestamps earlier and the previous start time later.
    """
    first_seen_aggs = [
        F.min(name).alias(name) for name in ("first_capture", "noticed_at")
    ]
    return rows.groupBy(UPTIME_KEY).agg(
        F.max("previous_start_time").alias("previous_start_time"), *first_seen_aggs
    )


def collection_health_writer(
    announcements: DataFrame, store: Store, late_hours: float = 24
) -> DataStreamWriter:
    """Return a writer that maintains the number of reporting servers and their export delays per capture day."""

    def stage_batch(txn: Transaction, batch_df: DataFrame) -> None:
        txn.upsert(ANNOUNCED_CAPTURES, batch_df.distinct(), DataFrame.distinct)
        txn.derive(
            COLLECTION_HEALTH,
            ANNOUNCED_CAPTURES,
            partial(collection_health, late_hours=late_hours),
        )

    return create_store_writer(announcements, store, stage_batch)
