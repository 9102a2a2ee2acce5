"""Select the databases to load and determine when each was last restored.

The selection functions return raw ``server_databases`` rows, including duplicates and rows from incomplete captures.
Condensing removes both at no extra cost; callers that do not condense use ``Exports.cleaned``.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.selectors import DEFAULT_INDEX_TYPES, parse_type_selector
from fleetgauge.keys import CAPTURE_KEY, CAPTURED_DATABASE_KEY
from fleetgauge.operators.joins import join_large
from fleetgauge.operators.ranking import has_skewed_key, numbered, numbered_by_window
from fleetgauge.sources.exports import Exports

ONLINE_STATE = 0
MAX_SYSTEM_DATABASE_ID = 4

_NAME_JOIN_KEY = ["server_id", "folded_name"]


def _with_normalized_name(df: DataFrame, name: str = "database_name") -> DataFrame:
    """Add a lowercase ``folded_name`` for case-insensitive matching. Whitespace is not trimmed."""
    return df.withColumn("folded_name", F.lower(name))


def _matches_database_name(*names: str) -> Column:
    return (
        F.lower("database_name").isin([F.lower(F.lit(name)) for name in names])
        if names
        else F.lit(False)
    )


def _is_user_database(exclude: Collection[str]) -> Column:
    return (F.col("database_id") > MAX_SYSTEM_DATABASE_ID) & ~_matches_database_name(
        *exclude
    )


def get_all_databases(exports: Exports) -> DataFrame:
    """Return all databases, regardless of state."""
    return exports.raw("server_databases")


def online_databases(exports: Exports) -> DataFrame:
    """Return online, non-snapshot databases for the fleet file load, including system databases."""
    return get_all_databases(exports).where(
        (F.col("state_code") == ONLINE_STATE) & F.col("source_database_id").isNull()
    )


def get_online_user_databases(
    exports: Exports, exclude: Collection[str] = ()
) -> DataFrame:
    """Return online user databases for the fleet index load, with the default ``index_types``."""
    return (
        online_databases(exports)
        .where(_is_user_database(exclude))
        .withColumn("index_types", F.lit(DEFAULT_INDEX_TYPES))
    )


def get_databases_by_name(
    exports: Exports, name: str, selector: str = "ALL"
) -> DataFrame:
    """Return databases matching ``name``, regardless of state, with the selected ``index_types``."""
    return (
        get_all_databases(exports)
        .where(_matches_database_name(name))
        .withColumn("index_types", parse_type_selector(F.lit(selector)))
    )


def requested_databases(exports: Exports, requests: DataFrame) -> DataFrame:
    """Return databases named in any request, regardless of state, with the union of their requested ``index_types``."""
    requested_types = (
        _with_normalized_name(requests)
        .select(
            *_NAME_JOIN_KEY,
            F.explode_outer(parse_type_selector("index_types")).alias("index_type"),
        )
        .groupBy(_NAME_JOIN_KEY)
        .agg(F.collect_set("index_type").alias("index_types"))
    )
    return join_large(
        _with_normalized_name(get_all_databases(exports)),
        requested_types,
        _NAME_JOIN_KEY,
    ).drop("folded_name")


def select_database_names(databases: DataFrame) -> DataFrame:
    """Select only the key and name columns, so that a restart does not create a new version when condensing."""
    return databases.select(*CAPTURED_DATABASE_KEY, "database_name")


def find_unmatched_requests(exports: Exports, requests: DataFrame) -> DataFrame:
    """Return requests whose database name has no match on their server in any complete capture."""
    known_names = (
        _with_normalized_name(exports.complete("server_databases"))
        .select(_NAME_JOIN_KEY)
        .distinct()
    )
    return join_large(
        _with_normalized_name(requests), known_names, _NAME_JOIN_KEY, "anti"
    ).select(requests.columns)


def explode_requested_types(requests: DataFrame) -> DataFrame:
    """Explode each request into one row per index type matched by its selector."""
    index_type = F.explode(parse_type_selector("index_types")).alias("index_type")
    return requests.select("request_id", "server_id", "database_name", index_type)


def build_worklist(exports: Exports, exclude: Collection[str] = ()) -> DataFrame:
    """Assign each online database its position in the file load and the index load, ordered by name.

    If a capture has too many databases for one task, row numbering is split across tasks to handle the skew.
    """
    add_row_number = (
        numbered
        if has_skewed_key(online_databases(exports), CAPTURE_KEY)
        else numbered_by_window
    )
    databases = _with_normalized_name(
        exports.cleaned(
            select_database_names(online_databases(exports)), CAPTURED_DATABASE_KEY
        )
    )
    sort_columns = ["folded_name", "database_id"]
    ranked_databases = add_row_number(
        databases, CAPTURE_KEY, sort_columns, "place"
    ).withColumn("has_indexes_loaded", _is_user_database(exclude))
    return add_row_number(
        ranked_databases,
        [*CAPTURE_KEY, "has_indexes_loaded"],
        sort_columns,
        "place_in_kind",
    ).selectExpr(
        *CAPTURED_DATABASE_KEY,
        "database_name",
        "int(place) AS file_position",
        "int(if(has_indexes_loaded, place_in_kind, NULL)) AS index_position",
    )


def with_last_restore(databases: DataFrame, exports: Exports) -> DataFrame:
    """Add ``last_restored`` and ``was_restored``. A null or missing restore date falls back to the creation date."""
    join_key = [*CAPTURE_KEY, "folded_name"]
    restores = (
        _with_normalized_name(
            exports.raw("restore_history"), "destination_database_name"
        )
        .groupBy(join_key)
        .agg(
            F.max("restore_date").alias("newest"),
            F.bool_and(F.col("restore_date").isNotNull()).alias("all_dated"),
        )
    )
    last_restored = F.when(F.col("all_dated"), F.col("newest")).otherwise(
        F.greatest("newest", "create_date")
    )
    return join_large(
        _with_normalized_name(databases), restores, join_key, "left"
    ).select(
        *databases.columns,
        last_restored.alias("last_restored"),
        F.col("all_dated").isNotNull().alias("was_restored"),
    )
