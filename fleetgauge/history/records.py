"""History rows as pure functions of exports: what the loads store, and what they reject."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.catalog.databases import online_databases
from fleetgauge.catalog.files import get_files_with_location, compute_file_metrics
from fleetgauge.catalog.observations import (
    SETTING_COLUMNS,
    SIZE_COLUMNS,
    STATEMENT_COLUMNS,
    USAGE_COLUMNS,
    get_fleet_database_captures,
    identify_partitions,
    identify_partitions_with_readings,
    is_selected_type,
    with_size_and_usage,
    build_reading_key,
    with_usage,
)
from fleetgauge.history.tables import FILE_HISTORY, INDEX_HISTORY, QUARANTINE
from fleetgauge.keys import (
    CAPTURED_DATABASE_KEY,
    CAPTURED_FILE_KEY,
    CAPTURED_INDEX_KEY,
    CAPTURED_TABLE_KEY,
    DATABASE_KEY,
    INDEX_NAME_COLUMNS,
)
from fleetgauge.operators.joins import join_large
from fleetgauge.operators.ranking import first_per_group
from fleetgauge.sources.exports import Exports
from fleetgauge.sources.scratch import materialize

HISTORY_KEY = INDEX_HISTORY.schema.key
FILE_METRIC_COLUMNS = [
    name for name in FILE_HISTORY.schema.columns if name != "load_run"
]

_FIRST_CHECK_COLUMNS = [
    *DATABASE_KEY,
    "database_name",
    *INDEX_NAME_COLUMNS,
    "index_id",
    "index_type",
    "partition_number",
    *STATEMENT_COLUMNS,
]
_LAST_CHECK_COLUMNS = [*SIZE_COLUMNS, *USAGE_COLUMNS, *SETTING_COLUMNS]

# The required columns of each history that an export may leave null.
_REQUIRED_INDEX_COLUMNS = ["schema_name"]
_REQUIRED_FILE_COLUMNS = ["file_name", "file_location"]


def merge_history(rows: DataFrame) -> DataFrame:
    """Reduce index history rows to one per identity and uptime, whatever their order.

    Counters run on within an uptime, so the last check overwrites them, even with a null or a lower value. Of checks
    at the same moment, that with the greatest ``precedence`` counts, if the rows have such a column; null is 0.
    Checks add up, so no capture may be in two of the rows.
    """
    order = (
        "struct(date_last_checked, zeroifnull(precedence))"
        if "precedence" in rows.columns
        else "date_last_checked"
    )
    # A key has few rows, so merging some ahead of the shuffle would only sort all of them twice.
    return _aggregate_checks(
        rows.repartition(*HISTORY_KEY), _LAST_CHECK_COLUMNS, order=order
    ).selectExpr(*INDEX_HISTORY.schema.columns)


def _aggregate_checks(
    rows: DataFrame,
    overwritten: Sequence[str],
    *partitioning: str,
    order: str = "date_last_checked",
) -> DataFrame:
    """Structs are packed ahead of the aggregate, which then copies them as bytes rather than field by field."""
    packed = rows.withColumns(
        {"first": F.struct(*_FIRST_CHECK_COLUMNS), "last": F.struct(*overwritten)}
    )
    folded = packed.groupBy(*partitioning, *HISTORY_KEY).agg(
        F.expr("min_by(first, date_initially_checked) AS first"),
        F.expr(f"max_by(last, {order}) AS last"),
        F.expr("int(sum(index_metrics_checks)) AS index_metrics_checks"),
        F.expr("min(date_initially_checked) AS date_initially_checked"),
        F.expr("max(date_last_checked) AS date_last_checked"),
    )
    return folded.select("*", "first.*", "last.*").drop("first", "last")


def with_merge_action(before: DataFrame, after: DataFrame) -> DataFrame:
    """The later of two index histories, with each row's ``checks_before`` and what happened to it since."""
    earlier = before.select(
        *HISTORY_KEY, F.col("index_metrics_checks").alias("checks_before")
    )
    checks_before = F.col("checks_before")
    action = (
        F.when(checks_before.isNull(), "inserted")
        .when(checks_before < F.col("index_metrics_checks"), "updated")
        .otherwise("unchanged")
    )
    return join_large(after, earlier, HISTORY_KEY, "left").select(
        *after.columns,
        F.zeroifnull(checks_before).alias("checks_before"),
        action.alias("merge_action"),
    )


def _with_check_stats(versions: DataFrame, exports: Exports) -> DataFrame:
    return exports.timeline.dated(versions, by_uptime=True).selectExpr(
        "*",
        "size(seen_at) AS index_metrics_checks",
        "first_seen AS date_initially_checked",
        "last_seen AS date_last_checked",
        "last_seen AS captured_at",
    )


def get_first_checks(exports: Exports) -> DataFrame:
    """What each row of the fleet's ``index_history`` is described by, with the ``last_restored`` behind its hash."""
    versions = exports.timeline.dated(
        identify_partitions(exports, get_fleet_database_captures(exports)),
        by_uptime=True,
    )
    return first_per_group(versions, HISTORY_KEY, "first_seen").select(
        *HISTORY_KEY, *_FIRST_CHECK_COLUMNS, "last_restored"
    )


def build_index_history_without_metrics(
    exports: Exports, visits: DataFrame | None = None
) -> DataFrame:
    """The ``index_history`` without sizes and usage, in whose place ``reading`` points to each row's last check."""
    versions = identify_partitions(
        exports, get_fleet_database_captures(exports) if visits is None else visits
    )
    return _aggregate_checks(
        _with_check_stats(versions, exports).withColumn("reading", build_reading_key()),
        [*SETTING_COLUMNS, "reading"],
    )


def build_index_history_without_sizes(exports: Exports) -> DataFrame:
    """The fleet's ``index_history`` with usage but without sizes, for which no page count need be read."""
    rows = build_index_history_without_metrics(exports)
    return with_usage(
        rows.select("*", "reading.captured_at", "reading.object_id"), exports
    )


def index_history(exports: Exports, visits: DataFrame | None = None) -> DataFrame:
    """The index history of some visits, by default those of a fleet load, without storing it.

    Each check overwrites the one before, so sizes and usage matter for a row's last check only. If that leaves
    out most readings, the rows are written down first, so that the other readings can be dropped early.
    """
    visits = get_fleet_database_captures(exports) if visits is None else visits
    if exports.timeline.repeats:
        rows = materialize(build_index_history_without_metrics(exports, visits))
        rows = with_size_and_usage(
            rows, exports.restrict(rows.select("reading.*").select(CAPTURED_INDEX_KEY))
        )
    else:
        rows = _aggregate_checks(
            _with_check_stats(
                identify_partitions_with_readings(exports, visits), exports
            ),
            _LAST_CHECK_COLUMNS,
            "lane",
        )
    return rows.selectExpr(*INDEX_HISTORY.schema.columns)


def file_history(exports: Exports, databases: DataFrame | None = None) -> DataFrame:
    """The file history of some captured databases, by default the online ones, without storing it."""
    files = get_files_with_location(
        exports, online_databases(exports) if databases is None else databases
    )
    return compute_file_metrics(files.dropna(subset=_REQUIRED_FILE_COLUMNS)).select(
        FILE_METRIC_COLUMNS
    )


def validate_files(exports: Exports, databases: DataFrame) -> DataFrame:
    """The ``file_history`` and the ``rejected_files`` together, in one scan. Only the latter have ``null_columns``."""
    reasons = F.nullif(null_columns(_REQUIRED_FILE_COLUMNS), F.lit(""))
    return compute_file_metrics(
        get_files_with_location(exports, databases)
    ).withColumns(
        {
            "null_columns": reasons,
            "history_name": F.when(reasons.isNotNull(), "file"),
            "captured_at": F.when(reasons.isNotNull(), F.col("capture_date")),
            **dict.fromkeys(["object_id", "index_id"], F.lit(None)),
        }
    )


def null_columns(required: Sequence[str]) -> Column:
    """The required columns that are null in a row, separated by commas; empty if the row is fine."""
    return F.concat_ws(",", *(F.when(F.col(name).isNull(), name) for name in required))


def find_rejected_indexes(exports: Exports, databases: DataFrame) -> DataFrame:
    """Quarantine entries for the selected indexes of some captured databases. Only suspect rows are shuffled."""
    suspects = exports.complete("db_objects").where(
        "is_user_table AND schema_name IS NULL"
    )
    tables = join_large(
        suspects.distinct(), databases.distinct(), CAPTURED_DATABASE_KEY
    )
    indexes = join_large(
        exports.focus(suspects.select(CAPTURED_TABLE_KEY)).raw("db_indexes"),
        tables,
        CAPTURED_TABLE_KEY,
    )
    return _build_quarantine_entries(
        indexes.where(is_selected_type()), "index", _REQUIRED_INDEX_COLUMNS
    )


def find_rejected_files(exports: Exports, databases: DataFrame) -> DataFrame:
    """Quarantine entries for the files of some captured databases. Only suspect rows are shuffled."""
    nameless = (
        exports.raw("database_files")
        .where("file_name IS NULL")
        .select(CAPTURED_FILE_KEY)
    )
    pathless = (
        exports.raw("master_files")
        .where("physical_name IS NULL")
        .select(CAPTURED_FILE_KEY)
    )
    suspects = exports.restrict(nameless.union(pathless))
    paths = suspects.distinct("master_files").withColumnRenamed(
        "physical_name", "file_location"
    )
    files = join_large(suspects.complete("database_files"), paths, CAPTURED_FILE_KEY)
    return _build_quarantine_entries(
        join_large(files, databases, CAPTURED_DATABASE_KEY, "semi"),
        "file",
        _REQUIRED_FILE_COLUMNS,
    )


def _build_quarantine_entries(
    rows: DataFrame, history_name: str, required: Sequence[str]
) -> DataFrame:
    entries = rows.withColumns(
        {"history_name": F.lit(history_name), "null_columns": null_columns(required)}
    )
    other_ids = {
        name: F.lit(None).cast("long")
        for name in QUARANTINE.schema.columns
        if name not in entries.columns
    }
    return (
        entries.where("null_columns != ''")
        .withColumns(other_ids)
        .select(QUARANTINE.schema.columns)
        .distinct()
    )
