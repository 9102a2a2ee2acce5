"""Compare copies of an application's databases across the fleet. Expects one capture per server.

An application may run on most of the fleet, so copies are only counted, never collected or joined pairwise.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.catalog.databases import get_all_databases, select_database_names
from fleetgauge.catalog.definitions import (
    CLUSTERED,
    CLUSTERED_COLUMNSTORE,
    get_table_indexes,
    with_create_statement,
)
from fleetgauge.catalog.observations import with_usage
from fleetgauge.functions.indexes import is_droppable, is_rarely_read, sum_user_reads
from fleetgauge.functions.text import quote_identifier
from fleetgauge.keys import DATABASE_KEY, INDEX_KEY, INDEX_NAME_COLUMNS, TABLE_KEY
from fleetgauge.operators.joins import join_skewed, join_large
from fleetgauge.operators.similarity import cluster_sets
from fleetgauge.sources.exports import Exports
from fleetgauge.sources.scratch import materialize

# Tables and indexes are matched by name. Only the database name is compared case-insensitively.
_TABLE_MATCH_KEY = ["folded_name", "schema_name", "table_name"]
_INDEX_MATCH_KEY = [*_TABLE_MATCH_KEY, "index_name"]


def _get_index_copies(exports: Exports, *extra_columns: Column) -> DataFrame:
    """Return all indexes and heaps of user tables, with their ``create_statement`` where available."""
    indexes = with_create_statement(
        get_table_indexes(exports, select_database_names(get_all_databases(exports))),
        exports,
    )
    copies = materialize(
        indexes.select(
            *INDEX_KEY,
            "database_name",
            *INDEX_NAME_COLUMNS,
            "create_statement",
            *extra_columns,
        )
    )
    return copies.withColumn("folded_name", F.lower("database_name"))


def _get_most_common_definitions(copies: DataFrame) -> DataFrame:
    """Return each index's most common CREATE statement (``usual_statement``) and its count (``usual_copies``).

    The ``copies`` column counts all copies with a non-null statement.
    """
    most_common = F.min(F.struct(-F.col("count"), "create_statement"))[
        "create_statement"
    ]
    return (
        copies.dropna(subset="create_statement")
        .groupBy(*_INDEX_MATCH_KEY, "create_statement")
        .count()
        .groupBy(_INDEX_MATCH_KEY)
        .agg(
            F.sum("count").alias("copies"),
            F.max("count").alias("usual_copies"),
            most_common.alias("usual_statement"),
        )
    )


def detect_definition_drift(exports: Exports) -> DataFrame:
    """Find index copies whose CREATE statement differs from the most common one for that index."""
    copies = _get_index_copies(exports)
    inconsistent_indexes = _get_most_common_definitions(copies).where(
        "usual_copies < copies"
    )
    drifted = join_skewed(copies, inconsistent_indexes, _INDEX_MATCH_KEY).where(
        "create_statement != usual_statement"
    )
    return drifted.select(
        *INDEX_KEY,
        "database_name",
        *INDEX_NAME_COLUMNS,
        "copies",
        "usual_copies",
        "create_statement",
        "usual_statement",
    )


def _build_index_signature() -> Column:
    """Build a name-independent index signature. Clustered indexes all match because a table can have only one."""
    signature = F.to_json(
        F.struct("type_code", "key_columns", "included_columns", "filter_definition")
    )
    return F.when(
        F.col("type_code").isin(CLUSTERED, CLUSTERED_COLUMNSTORE), "clustered"
    ).otherwise(signature)


def find_missing_indexes(exports: Exports) -> DataFrame:
    """Find table copies that lack an index present on most copies, along with the statement to create it.

    An index is not missing if the table has one with the same name or the same columns and filter, or if both are
    clustered. Only indexes on a majority of copies are expected, so the result is smaller than the total index count.
    """
    copies = _get_index_copies(exports, _build_index_signature().alias("role"))
    tables = copies.select(*TABLE_KEY, "database_name", *_TABLE_MATCH_KEY).distinct()
    table_counts = tables.groupBy(_TABLE_MATCH_KEY).agg(
        F.count("*").alias("table_copies")
    )
    deduplicated = copies.groupBy(*TABLE_KEY, *_INDEX_MATCH_KEY).agg(
        F.min("create_statement").alias("create_statement")
    )
    index_counts = join_skewed(
        _get_most_common_definitions(deduplicated), table_counts, _TABLE_MATCH_KEY
    )
    signatures = copies.groupBy(F.col("create_statement").alias("usual_statement")).agg(
        F.min("role").alias("role")
    )
    majority_indexes = index_counts.where(
        "copies < table_copies AND copies * 2 > table_copies"
    )
    missing = join_skewed(
        tables,
        join_large(majority_indexes, signatures, ["usual_statement"]),
        _TABLE_MATCH_KEY,
    )
    for match_column in ("index_name", "role"):
        missing = join_large(missing, copies, [*TABLE_KEY, match_column], "anti")
    return missing.select(
        *TABLE_KEY,
        "database_name",
        *INDEX_NAME_COLUMNS,
        "table_copies",
        "copies",
        "usual_statement",
    )


def classify_fleet_index_usage(exports: Exports) -> DataFrame:
    """Classify each droppable index found in multiple databases as rarely used everywhere, somewhere or nowhere."""
    droppable = (
        get_table_indexes(exports)
        .where(is_droppable())
        .dropna(subset=INDEX_NAME_COLUMNS)
    )
    copies = with_usage(exports.timeline.expand(droppable), exports)
    rarely_used_count = F.col("rarely_used_copies")
    category = (
        F.when(rarely_used_count == F.col("copies"), "everywhere")
        .when(rarely_used_count > 0, "somewhere")
        .otherwise("nowhere")
    )
    totals = copies.groupBy(INDEX_NAME_COLUMNS).agg(
        F.count("*").alias("copies"),
        F.count_if(is_rarely_read()).alias("rarely_used_copies"),
        F.sum(sum_user_reads()).alias("read_count"),
        F.sum("user_updates").alias("write_count"),
    )
    return totals.where("copies > 1").withColumn("rarely_used", category)


def cluster_similar_databases(
    exports: Exports, min_similarity: float = 0.5
) -> DataFrame:
    """Cluster databases transitively, linking pairs whose table sets have a similarity of ``min_similarity`` or more."""
    qualified_name = F.concat(
        quote_identifier(F.lower("schema_name")),
        F.lit("."),
        quote_identifier(F.lower("object_name")),
    )
    tables = (
        exports.complete("db_objects")
        .where(
            "is_user_table AND NOT is_ms_shipped AND schema_name IS NOT NULL AND object_name IS NOT NULL"
        )
        .select(F.struct(*DATABASE_KEY).alias("set_id"), qualified_name.alias("item"))
        .distinct()
    )
    members = materialize(
        cluster_sets(tables, Fraction(min_similarity).limit_denominator())
    )
    clusters = members.groupBy("cluster").agg(
        F.min("set_id").alias("head"), F.count("*").alias("family_size")
    )
    representative_columns = [
        F.col(f"head.{name}").alias(f"family_{name}") for name in DATABASE_KEY
    ]
    assignments = join_skewed(members, clusters, ["cluster"])
    return assignments.select(
        "set_id.*",
        F.col("size").alias("table_count"),
        *representative_columns,
        "family_size",
    )
