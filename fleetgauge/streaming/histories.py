"""Streaming writers that update the index and file histories from ``server_info`` rows, one per completed capture."""

from collections.abc import Callable, Collection
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from fleetgauge.history.loads import stage_all_files, stage_all_indexes, stage_fleet
from fleetgauge.sources.exports import Exports
from fleetgauge.sources.store import Transaction, Store
from fleetgauge.streaming.feeds import create_store_writer


def index_history_writer(
    announcements: DataFrame,
    store: Store,
    exports: Exports,
    exclude: Collection[str] = (),
) -> DataStreamWriter:
    """Merge the indexes of each announced capture into the index history, once."""
    return _create_load_writer(
        announcements, store, exports, partial(stage_all_indexes, exclude=exclude)
    )


def file_history_writer(
    announcements: DataFrame, store: Store, exports: Exports
) -> DataStreamWriter:
    """Return a writer that appends each announced capture's files to the file history exactly once."""
    return _create_load_writer(announcements, store, exports, stage_all_files)


def both_histories_writer(
    announcements: DataFrame,
    store: Store,
    exports: Exports,
    exclude: Collection[str] = (),
) -> DataStreamWriter:
    """Return a single writer for both histories, since two jobs cannot write to the same store concurrently."""
    return _create_load_writer(
        announcements, store, exports, partial(stage_fleet, exclude=exclude)
    )


def _create_load_writer(
    announcements: DataFrame,
    store: Store,
    exports: Exports,
    load_fn: Callable[[Transaction, Exports], None],
) -> DataStreamWriter:
    return create_store_writer(
        announcements,
        store,
        lambda txn, batch_df: load_fn(txn, exports.of_captures(batch_df)),
    )
