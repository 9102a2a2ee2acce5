"""Per-capture database file metadata and space metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.catalog.databases import select_database_names
from fleetgauge.functions.space import format_autogrowth, build_space_columns
from fleetgauge.keys import CAPTURED_FILE_KEY, DATABASE_KEY, FILE_KEY
from fleetgauge.operators.presence import join_per_snapshot, split_consecutive_runs
from fleetgauge.operators.ranking import first_per_group
from fleetgauge.operators.series import join_as_of
from fleetgauge.sources.exports import Exports


def compute_file_space(exports: Exports) -> DataFrame:
    """Compute size, used space and free space per file and capture, in megabytes and percent."""
    space_columns = build_space_columns()
    return (
        exports.clean("database_files")
        .withColumns(space_columns)
        .select(*CAPTURED_FILE_KEY, *space_columns)
    )


def get_autogrowth_settings(exports: Exports) -> DataFrame:
    """Return each file's latest growth increment and size limit as readable text, including dropped files."""
    latest_files = first_per_group(
        exports.complete("database_files"), FILE_KEY, F.desc("captured_at")
    )
    return latest_files.select(
        *FILE_KEY, "file_name", "captured_at", format_autogrowth().alias("auto_growth")
    )


def get_files_with_location(exports: Exports, databases: DataFrame) -> DataFrame:
    """Return the files of the given per-capture ``databases``, with ``database_name`` and ``file_location``.

    Paths come from the server-wide ``master_files``, because a replica's ``database_files`` reports the primary's
    paths. Names and paths rarely change, so an as-of join matches each reading to the version valid at capture time.
    Each version lists its complete captures, so readings need no separate completeness join and are shuffled only
    once, regardless of fleet size. That shuffle partitions by file, which downstream per-file windows can reuse.
    """
    timeline = exports.timeline
    paths = timeline.condense(exports.raw("master_files"))
    database_names = timeline.condense(select_database_names(databases))
    location_versions = timeline.dated(
        split_consecutive_runs(join_per_snapshot(paths, database_names, DATABASE_KEY))
    ).drop("block", "seen", "last_seen")
    return (
        join_as_of(
            exports.raw("database_files", allow_floods=False),
            location_versions,
            FILE_KEY,
            since="first_seen",
        )
        .where("array_contains(seen_at, captured_at)")
        .withColumnsRenamed(
            {
                "type_desc": "file_type",
                "state_desc": "current_state",
                "physical_name": "file_location",
            }
        )
    )


def compute_file_metrics(files: DataFrame) -> DataFrame:
    """Convert per-capture file rows to the history format, adding space metrics and a readable autogrowth setting."""
    files_with_metrics = files.withColumns(
        {**build_space_columns(), "auto_growth": format_autogrowth()}
    )
    return files_with_metrics.withColumnRenamed("captured_at", "capture_date")
