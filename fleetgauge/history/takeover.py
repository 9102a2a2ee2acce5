"""Import the legacy history tables maintained by individual servers.

Legacy tables have the history columns under different names. File rows can be stored as is. Index rows have hashes
that are incompatible with this store, so each is assigned the identity of the matching captured index. New captures
then update the imported rows, and lifetime totals include the legacy data.
"""

import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.catalog.observations import STATEMENT_COLUMNS
from fleetgauge.history.latest import upsert_latest_files
from fleetgauge.history.loads import INDEX_SOURCE_TABLES
from fleetgauge.history.publishing import loading
from fleetgauge.history.records import (
    FILE_METRIC_COLUMNS,
    HISTORY_KEY,
    get_first_checks,
    merge_history,
    null_columns,
)
from fleetgauge.history.tables import (
    FILE_HISTORY,
    LOADED_FILE_DATABASES,
    IMPORTED_ROWS,
    INDEX_HISTORY,
    REJECTED_FILE_IMPORTS,
    REJECTED_IMPORTS,
)
from fleetgauge.keys import DATABASE_KEY, INDEX_NAME_COLUMNS
from fleetgauge.operators.joins import join_large, anti_join_null_safe
from fleetgauge.operators.ranking import first_per_group, drop_duplicate_rows
from fleetgauge.session import run_concurrently
from fleetgauge.sources.exports import ExportError, Exports
from fleetgauge.sources.schemas import TableSchema
from fleetgauge.sources.scratch import materialize
from fleetgauge.sources.store import Transaction, Store, StoredTable

log = logging.getLogger(__name__)

# Legacy column names match the history column names, ignoring case and underscores, except for these.
LEGACY_COLUMN_NAMES = {
    "row_count": "Rows",
    "filter_definition": "Filter",
    "server_start_time": "SQLServerStartTime",
    "index_hash": "Hash",
}

# Alternative names for the hash and row ID columns in an exported legacy table.
LEGACY_HASH_COLUMN = "legacy_hash"
ROW_ID_COLUMN_NAMES = ["ID", "row_id"]

# XML escape sequences found in the column names of legacy DDL, mapped to their replacements.
XML_ESCAPES = {"&lt;": "<", "&gt;": ">", "&#x0D;": ""}

# Split a CREATE statement into four groups: prefix through the table name, first column list, optional INCLUDE list
# and suffix.
_IDENTIFIER_PATTERN = r"\[(?:[^\]]++|\]\])*+\]"
_COLUMN_PATTERN = rf"{_IDENTIFIER_PATTERN}(?: ASC| DESC)?"
_COLUMN_LIST_PATTERN = rf"\(((?:{_COLUMN_PATTERN}(?:, )?)++)\)"
_STATEMENT_PARTS_PATTERN = rf"(?s)\A(.*? INDEX {_IDENTIFIER_PATTERN} ON {_IDENTIFIER_PATTERN}\.{_IDENTIFIER_PATTERN}) {_COLUMN_LIST_PATTERN} (?:INCLUDE {_COLUMN_LIST_PATTERN})?(.*)"

_ATTRIBUTE_COLUMNS = [
    *DATABASE_KEY,
    "database_name",
    *INDEX_NAME_COLUMNS,
    "index_id",
    "index_type",
    "partition_number",
]

# The ``described`` struct determines a match. Its hash comes first so that sorts compare numbers instead of strings.
_MATCH_KEY = ["described_hash", "described"]


def import_legacy_indexes(
    store: Store, exports: Exports, legacy_rows: DataFrame
) -> None:
    """Merge servers' own history rows, each with a ``server_id`` added, into the index history.

    Tables may come in parts, again, corrected or in a later state: each row's newest copy counts, and each of its
    checks once. Rows that break a not-null rule go to ``rejected_imports``, with a warning. A server's own checks add
    to those of captures, so the order of import and loads is free.
    """
    exports, schema = exports.check(*INDEX_SOURCE_TABLES), INDEX_HISTORY.schema
    with loading(store) as txn:
        conformed = conform_to_schema(
            legacy_rows, schema, _get_legacy_row_id(legacy_rows).alias("own_number")
        )
        validated = materialize(
            conformed.withColumn("null_columns", null_columns(schema.required))
        )
        run_concurrently(
            store.spark,
            lambda: _upsert_legacy_rows(
                txn, exports, validated.where("null_columns = ''")
            ),
            lambda: _quarantine_invalid_rows(
                txn, REJECTED_IMPORTS, validated, schema.columns
            ),
        )


def import_legacy_files(store: Store, legacy_rows: DataFrame) -> None:
    """Append legacy rows, which must include a ``server_id``, to the file history, skipping those already stored.

    Rows that violate a NOT NULL constraint go to ``rejected_file_imports``.
    """
    schema = FILE_HISTORY.schema
    with loading(store) as txn:
        conformed = conform_to_schema(
            legacy_rows.withColumn("load_run", F.lit(txn.after.version)), schema
        )
        validated = materialize(
            conformed.withColumn("null_columns", null_columns(schema.required))
        )
        valid_rows = validated.where("null_columns = ''")
        existing_rows = txn.before.read(
            FILE_HISTORY, txn.before.cells_of(FILE_HISTORY, valid_rows)
        )
        new_rows = join_large(
            drop_duplicate_rows(valid_rows, schema.key),
            existing_rows,
            schema.key,
            "anti",
        )
        appended = txn.append(FILE_HISTORY, new_rows)
        database_captures = appended.selectExpr(
            *DATABASE_KEY, "capture_date AS captured_at"
        ).distinct()
        run_concurrently(
            store.spark,
            lambda: txn.append(LOADED_FILE_DATABASES, database_captures),
            lambda: upsert_latest_files(txn, appended),
            lambda: _quarantine_invalid_rows(
                txn, REJECTED_FILE_IMPORTS, validated, FILE_METRIC_COLUMNS
            ),
        )


def conform_to_schema(
    legacy_rows: DataFrame, schema: TableSchema, *extra_columns: Column
) -> DataFrame:
    """Rename, reorder and cast legacy columns to match a history schema. Legacy hashes are hex-encoded."""
    renamed = legacy_rows.withColumnRenamed(LEGACY_HASH_COLUMN, "index_hash")
    source_columns = {
        name: _find_column(renamed, name, LEGACY_COLUMN_NAMES.get(name, name))
        for name in schema.columns
    }
    if missing := [name for name, source in source_columns.items() if source is None]:
        raise ExportError(f"the history tables have no column for {', '.join(missing)}")
    conversions = {"index_hash": F.hex, "index_metrics_checks": F.zeroifnull}
    cast_columns = (
        conversions.get(name, F.col)(source_columns[name]).cast(data_type).alias(name)
        for name, data_type in schema.types.items()
    )
    return renamed.select(*cast_columns, *extra_columns)


def assign_index_hash(rows: DataFrame, exports: Exports) -> DataFrame:
    """Assign an ``index_hash`` to conformed rows that have ``own_row`` and ``own_number``. Rows may share a hash.

    A row with a legacy hash gets the hash and DDL of a captured index with the same IDs, names, type, partition and
    normalized DDL, provided its database was not restored after the row's last check. If several match, the most
    recently restored is used. Other rows get a fallback identity built from the server ID and legacy hash or row ID.
    """
    identity = F.struct("last_restored", "index_hash", *STATEMENT_COLUMNS).alias(
        "identity"
    )
    captured = (
        _with_match_key(get_first_checks(exports))
        .groupBy(_MATCH_KEY)
        .agg(F.collect_set(identity).alias("identities"))
    )
    as_of_identity = F.expr(
        "array_max(filter(identities, identity -> identity.last_restored <= date_last_checked))"
    )
    match = F.col("match")
    fallback_id = F.coalesce(
        F.lower("index_hash"), F.col("own_number").cast("string"), "own_row"
    )
    return (
        join_large(_with_match_key(rows), captured, _MATCH_KEY, "left")
        .withColumn("match", F.when(F.col("index_hash").isNotNull(), as_of_identity))
        .withColumns(
            {
                name: F.when(match.isNull(), F.col(name)).otherwise(match[name])
                for name in STATEMENT_COLUMNS
            }
        )
        .withColumn(
            "index_hash",
            F.coalesce(match["index_hash"], F.concat_ws(":", "server_id", fallback_id)),
        )
        .select(rows.columns)
    )


def _upsert_legacy_rows(txn: Transaction, exports: Exports, rows: DataFrame) -> None:
    """Upsert the rows and checks added since earlier imports. Previously imported rows keep their assigned hash."""
    latest = first_per_group(
        rows.withColumn("own_row", _build_legacy_row_key()),
        ["own_row"],
        F.desc("date_last_checked"),
    )
    imported = txn.before.read(
        IMPORTED_ROWS, txn.before.cells_of_servers(IMPORTED_ROWS, rows)
    )
    imported = imported.selectExpr("own_row", "index_hash AS given", "checks_imported")
    joined = join_large(latest, imported, ["own_row"], "left")
    pending_rows = materialize(
        joined.where(
            "checks_imported IS NULL OR checks_imported < index_metrics_checks"
        )
    )
    if pending_rows.isEmpty():
        return
    rekeyed = assign_index_hash(
        pending_rows,
        exports.refreshed().focus(pending_rows.select("server_id").distinct()),
    )
    rekeyed = materialize(
        rekeyed.withColumn("index_hash", F.coalesce("given", "index_hash"))
    )
    check_count = F.col("index_metrics_checks")
    history_updates = _aggregate_by_history_key(
        rekeyed.withColumn(
            "index_metrics_checks", check_count - F.zeroifnull("checks_imported")
        )
    )
    entries = rekeyed.withColumn("checks_imported", check_count).select(
        IMPORTED_ROWS.schema.columns
    )
    run_concurrently(
        exports.spark,
        lambda: txn.upsert(INDEX_HISTORY, history_updates, merge_history),
        lambda: txn.upsert(IMPORTED_ROWS, entries, _get_latest_imports),
    )


def _aggregate_by_history_key(rows: DataFrame) -> DataFrame:
    """Keep the last checked row per index identity and uptime, summing check counts. Ties go to the highest row ID.

    The result has a negative ``precedence``, so a capture with the same timestamp takes priority when merged.
    """
    latest_first_window = Window.partitionBy(*HISTORY_KEY).orderBy(
        F.desc("date_last_checked"), F.desc("own_number")
    )
    unbounded_window = latest_first_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    aggregates = {
        "index_metrics_checks": F.sum("index_metrics_checks")
        .over(unbounded_window)
        .cast("int"),
        "date_initially_checked": F.min("date_initially_checked").over(
            unbounded_window
        ),
    }
    latest = rows.withColumns(
        {**aggregates, "place": F.row_number().over(latest_first_window)}
    ).where("place = 1")
    return latest.select(*INDEX_HISTORY.schema.columns, F.lit(-1).alias("precedence"))


def _get_latest_imports(entries: DataFrame) -> DataFrame:
    return first_per_group(entries, ["own_row"], F.desc("checks_imported"))


def _build_legacy_row_key() -> Column:
    """Build a key that identifies a legacy row across snapshots of its table, using the row ID if it was exported.

    Otherwise the key follows the server's merge logic: it merges on hash and start time, and inserts a new row at
    every check when the hash is null.
    """
    null_hash_key = F.when(
        F.col("index_hash").isNull(),
        F.struct(*_ATTRIBUTE_COLUMNS, "date_initially_checked"),
    )
    natural_key = F.struct(
        "index_hash", "server_start_time", "create_statement", null_hash_key
    )
    return F.sha1(
        F.to_json(
            F.struct(
                "server_id",
                "own_number",
                F.when(F.col("own_number").isNull(), natural_key),
            )
        )
    )


def _quarantine_invalid_rows(
    txn: Transaction, table: StoredTable, validated: DataFrame, dedup_columns: list[str]
) -> None:
    invalid_rows = (
        validated.where("null_columns != ''").select(table.schema.columns).distinct()
    )
    txn.append(
        table, anti_join_null_safe(invalid_rows, txn.before.read(table), dedup_columns)
    )
    if txn.changed_cells(table):
        log.warning(
            "some rows break a not-null rule and were not imported; see table %s",
            table.name,
        )


def _get_legacy_row_id(legacy_rows: DataFrame) -> Column:
    name = _find_column(legacy_rows, *ROW_ID_COLUMN_NAMES)
    return (F.col(name) if name else F.lit(None)).cast("long")


def _find_column(legacy_rows: DataFrame, *names: str) -> str | None:
    """Return the first column matching any of ``names``, ignoring case and underscores, or None."""
    return next(
        (
            column
            for column in legacy_rows.columns
            if _normalize_column_name(column) in map(_normalize_column_name, names)
        ),
        None,
    )


def _normalize_column_name(name: str) -> str:
    return name.replace("_", "").lower()


def _with_match_key(indexes: DataFrame) -> DataFrame:
    """Add the ``_MATCH_KEY`` columns. DDL column lists are sorted because legacy statements use catalog order."""
    prefix, *column_lists, suffix = (F.get("parts", i) for i in range(4))
    sorted_lists = [
        F.array_join(
            F.sort_array(F.regexp_extract_all(columns, F.lit(_COLUMN_PATTERN), 0)), ", "
        )
        for columns in column_lists
    ]
    normalized_ddl = F.when(
        suffix.isNotNull(), F.concat_ws("\n", prefix, *sorted_lists, suffix)
    ).otherwise(prefix)
    return (
        indexes.withColumn(
            "parts", _normalize_statement_parts(F.col("create_statement"))
        )
        .withColumn(
            "described", F.struct(*_ATTRIBUTE_COLUMNS, normalized_ddl.alias("wording"))
        )
        .withColumn("described_hash", F.xxhash64("described"))
    )


def _normalize_statement_parts(statement: Column) -> Column:
    """Normalize a statement and split it into the ``_STATEMENT_PARTS_PATTERN`` groups, or keep it whole if unmatched.

    Legacy DDL XML-escapes column names, replaces non-ASCII characters with ``?`` and leaves apostrophes unescaped.
    """
    normalized = F.regexp_replace(
        F.regexp_replace(statement, r"['\r\n]", ""), "&(?:amp;)++", "&"
    )
    for escaped, character in XML_ESCAPES.items():
        normalized = F.replace(normalized, F.lit(escaped), F.lit(character))
    normalized = F.regexp_replace(normalized, r"[^\x00-\x7F]", "?")
    return F.split(
        F.regexp_replace(normalized, _STATEMENT_PARTS_PATTERN, "$1\n$2\n$3\n$4"), "\n"
    )
