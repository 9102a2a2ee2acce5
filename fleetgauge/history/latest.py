"""The latest row per file, materialized alongside the file history so that readers need not rank the full history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.history.tables import FILE_HISTORY, LATEST_FILES
from fleetgauge.keys import FILE_KEY
from fleetgauge.operators.ranking import first_per_group
from fleetgauge.sources.store import Transaction, Snapshot


def latest_files(snapshot: Snapshot) -> DataFrame:
    """Return the latest history row per file, computing it from the history if it is not materialized yet."""
    return (
        snapshot.read(LATEST_FILES)
        if snapshot.has(LATEST_FILES)
        else _get_latest_per_file(snapshot.read(FILE_HISTORY))
    )


def init_latest_files(change: Transaction) -> None:
    """Build ``LATEST_FILES`` from the full history if the table does not exist."""
    if not change.after.has(LATEST_FILES) and change.after.folders(FILE_HISTORY):
        change.append(LATEST_FILES, latest_files(change.after))
    change.create(LATEST_FILES)


def upsert_latest_files(change: Transaction, appended: DataFrame) -> None:
    """Upsert the rows that a transaction appended to the history. Late-arriving rows never overwrite newer ones."""
    if change.after.has(LATEST_FILES) and change.changed_cells(FILE_HISTORY):
        change.upsert(
            LATEST_FILES,
            _get_latest_per_file(appended),
            _get_latest_per_file,
            outline=appended,
        )
    init_latest_files(change)


def _get_latest_per_file(rows: DataFrame) -> DataFrame:
    return first_per_group(rows, FILE_KEY, F.desc("capture_date"))
