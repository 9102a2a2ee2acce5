"""Read exports as streams and run streaming jobs on them."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetgauge.history.publishing import loading
from fleetgauge.sources.drift import enforce_not_null
from fleetgauge.sources.exports import validate_table_schema
from fleetgauge.sources.schemas import EXPORT_SCHEMAS
from fleetgauge.sources.store import Transaction, Store


def read_export_stream(
    spark: SparkSession,
    table: str,
    folder: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream an export table's Parquet files from a folder and its partition subfolders.

    Existing files are validated against the table's schema. If a later file is missing a required column or value,
    the job fails before that micro-batch is committed; fix the file in place and restart the job.
    """
    validate_table_schema(spark, table, folder)
    reader = spark.readStream.schema(EXPORT_SCHEMAS[table].ddl).option(
        "recursiveFileLookup", True
    )
    rows = (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    ).parquet(folder)
    return enforce_not_null(rows, table)


def create_store_writer(
    stream: DataFrame,
    store: Store,
    process_batch: Callable[[Transaction, DataFrame], None],
) -> DataStreamWriter:
    """Create a writer that calls ``process_batch`` on each micro-batch within a single store transaction."""

    def write_batch(batch: DataFrame, _batch_id: int) -> None:
        with loading(store) as transaction:
            process_batch(transaction, batch)

    return stream.writeStream.foreachBatch(write_batch)


def start(
    writer: DataStreamWriter, checkpoint_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Start or resume a query from its checkpoint. Without a ``trigger_interval``, it stops once it has caught up."""
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger).start()
    )


def run_available_now(writer: DataStreamWriter, checkpoint_dir: str) -> None:
    """Process all data that has arrived since the checkpoint, then stop."""
    start(writer, checkpoint_dir).awaitTermination()
