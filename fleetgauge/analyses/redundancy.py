"""Detect duplicate, covered and mergeable indexes within a table. Expects one capture per server."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fleetgauge.catalog.databases import (
    select_database_names,
    get_online_user_databases,
)
from fleetgauge.catalog.definitions import CLUSTERED, NONCLUSTERED, get_scripted_indexes
from fleetgauge.catalog.observations import with_usage
from fleetgauge.functions.indexes import is_droppable, is_enabled, sum_user_reads
from fleetgauge.functions.statements import (
    build_unguarded_create_statement,
    drop_statement,
)
from fleetgauge.functions.text import quote_identifier, render_template
from fleetgauge.keys import (
    CAPTURED_INDEX_KEY,
    CAPTURED_TABLE_KEY,
    INDEX_KEY,
    INDEX_NAME_COLUMNS,
    TABLE_KEY,
)
from fleetgauge.operators.joins import join_skewed, join_large
from fleetgauge.operators.ranking import first_per_group
from fleetgauge.sources.exports import Exports
from fleetgauge.sources.scratch import materialize

_SHAPE_KEY = [*TABLE_KEY, "shape"]
_ACCESS_PATH_KEY = [*TABLE_KEY, "access"]
_FEATURE_KEY = [*TABLE_KEY, "feature"]
_MERGE_TARGET_KEY = [*TABLE_KEY, "kept_index_id"]


def _with_shape(
    indexes: DataFrame, index_columns: DataFrame, *aggregates: Column
) -> DataFrame:
    """Filter to indexes with key columns and add a ``shape`` struct: ordered keys, included columns and filter."""
    is_included = F.col("is_included_column")
    key = F.struct(
        "column_id", F.col("is_descending_key").eqNullSafe(True).alias("descending")
    )
    sortable_key = F.when(
        ~is_included & (F.col("key_ordinal") > 0),
        F.struct("key_ordinal", "index_column_id", "key"),
    )
    column_lists = (
        index_columns.withColumn("key", key)
        .groupBy(CAPTURED_INDEX_KEY)
        .agg(
            F.sort_array(F.collect_set(sortable_key))["key"].alias("keys"),
            F.sort_array(F.collect_set(F.when(is_included, F.col("column_id")))).alias(
                "includes"
            ),
            *aggregates,
        )
    )
    indexes_with_keys = join_large(
        indexes, column_lists.where(F.size("keys") > 0), CAPTURED_INDEX_KEY
    )
    return indexes_with_keys.withColumn(
        "shape", F.struct("keys", "includes", "filter_definition")
    )


def _get_rowstore_shapes(exports: Exports) -> DataFrame:
    indexes = exports.clean("db_indexes").where(
        F.col("type_code").isin(CLUSTERED, NONCLUSTERED) & is_enabled()
    )
    index_shapes = _with_shape(indexes, exports.raw("index_columns"))
    return materialize(
        index_shapes.select(
            *INDEX_KEY,
            "index_name",
            "type_code",
            "is_unique",
            "is_primary_key",
            "shape",
        )
    )


def _build_access_path(keys: Column) -> Column:
    """Build a struct of the leading keys and filter used by an index seek. The struct makes joins null-safe."""
    return F.struct(keys.alias("keys"), "shape.filter_definition")


def _with_access_path(shapes: DataFrame) -> DataFrame:
    return shapes.withColumn("access", _build_access_path(F.col("shape.keys")))


def _explode_prefix_access_paths(shapes: DataFrame) -> DataFrame:
    """Explode each shape into one row per key prefix, so that prefix matching can use an equi-join.

    Only prefix lengths equal to some index's key count can match. Skipping the rest limits fan-out for very long keys.
    """
    key_counts = shapes.agg(F.collect_set(F.size("shape.keys"))).scalar()
    prefixes = shapes.withColumn("key_counts", key_counts).selectExpr(
        *shapes.columns,
        "explode(filter(key_counts, length -> length <= size(shape.keys))) AS prefix_length",
    )
    return prefixes.withColumn(
        "access", _build_access_path(F.slice("shape.keys", 1, F.col("prefix_length")))
    )


def find_duplicate_indexes(exports: Exports) -> DataFrame:
    """Find duplicate indexes by shape, each with the index to retain: primary key first, then unique, then oldest."""
    indexes = _get_rowstore_shapes(exports)
    priority_order = [
        ~F.col(flag).eqNullSafe(True) for flag in ("is_primary_key", "is_unique")
    ]
    retained_indexes = first_per_group(
        indexes, _SHAPE_KEY, *priority_order, "index_id"
    ).select(
        *_SHAPE_KEY,
        F.col("index_id").alias("keeper_index_id"),
        F.col("index_name").alias("keeper_index_name"),
    )
    duplicates = join_skewed(indexes, retained_indexes, _SHAPE_KEY).where(
        "index_id != keeper_index_id"
    )
    return duplicates.select(
        *INDEX_KEY, "index_name", "keeper_index_id", "keeper_index_name"
    )


def find_covered_indexes(exports: Exports) -> DataFrame:
    """Pair each non-unique nonclustered index with the wider indexes that cover it.

    A covering index has the same leading keys and filter, and contains all the included columns. Only distinct
    shapes are compared, so exact duplicates are never paired with each other.
    """
    indexes = _get_rowstore_shapes(exports)
    is_nonunique_secondary = (F.col("type_code") == NONCLUSTERED) & ~F.col("is_unique")
    shapes = indexes.groupBy(_SHAPE_KEY).agg(
        F.min("index_id").alias("shape_id"),
        F.bool_or(is_nonunique_secondary).alias("is_plain"),
    )
    covered_indexes = join_skewed(
        indexes.where(is_nonunique_secondary),
        _find_covering_shapes(materialize(shapes)),
        _SHAPE_KEY,
    )
    covering_indexes = indexes.selectExpr(
        *TABLE_KEY,
        "shape AS wide",
        "index_id AS covering_index_id",
        "index_name AS covering_index_name",
    )
    extra_keys = (F.size("wide.keys") - F.size("shape.keys")).alias("extra_keys")
    return join_large(covered_indexes, covering_indexes, [*TABLE_KEY, "wide"]).select(
        *INDEX_KEY, "covering_index_id", "index_name", "covering_index_name", extra_keys
    )


def _find_covering_shapes(shapes: DataFrame) -> DataFrame:
    """Pair each non-unique nonclustered ``shape`` with every other shape that covers it, returned as ``wide``.

    A covering shape must provide every feature of the covered shape, so joining on the least frequent one finds all
    candidates. This avoids pairing all shapes that merely share leading keys.
    """
    provided_column_ids = F.array_union(
        "shape.keys.column_id",
        F.array_append("shape.includes", F.lit(None).cast("long")),
    )
    provided_features = _explode_features(
        _explode_prefix_access_paths(shapes), provided_column_ids
    ).withColumnRenamed("shape_id", "wide_id")
    required_features = _explode_features(
        _with_access_path(shapes.where("is_plain")), F.col("shape.includes")
    )
    feature_counts = join_skewed(
        required_features, provided_features.groupBy(_FEATURE_KEY).count(), _FEATURE_KEY
    )
    rarest_features = first_per_group(
        feature_counts, [*TABLE_KEY, "shape_id"], "count", "feature"
    )
    candidates = join_large(rarest_features, provided_features, _FEATURE_KEY).where(
        "shape_id != wide_id"
    )
    covering_shapes = shapes.selectExpr(
        *TABLE_KEY, "shape_id AS wide_id", "shape AS wide"
    )
    pairs = join_large(
        join_large(candidates, shapes, [*TABLE_KEY, "shape_id"]),
        covering_shapes,
        [*TABLE_KEY, "wide_id"],
    )
    return pairs.where(
        """shape.keys = slice(wide.keys, 1, size(shape.keys))
        AND shape.filter_definition <=> wide.filter_definition
        AND size(array_except(shape.includes, concat(wide.keys.column_id, wide.includes))) = 0"""
    ).select(*_SHAPE_KEY, "wide")


def _explode_features(shapes: DataFrame, column_ids: Column) -> DataFrame:
    """Return one narrow row per shape and ``feature``: a hashed ``access`` path and a column ID (null if none)."""
    hashed_paths = shapes.withColumn(
        "access", F.struct(F.size("access.keys"), F.xxhash64("access"))
    )
    exploded = hashed_paths.withColumn("column_id", F.explode_outer(column_ids))
    return exploded.select(
        *TABLE_KEY, "shape_id", F.struct("access", "column_id").alias("feature")
    )


def build_consolidation_plan(exports: Exports) -> DataFrame:
    """Build a plan that merges each table's secondary indexes to serve the same reads with fewer writes.

    Each index merges into the index with the most keys that has the same leading keys and filter. Ties are broken by
    uniqueness, then read count. Step 1 is to ``keep`` the target or ``widen`` it with the merged indexes' included
    columns; later steps ``drop`` the merged indexes. Each change has a statement and a rollback statement. Unique
    indexes are never dropped, and constraints and indexes with incomplete definitions are excluded.
    """
    indexes = _get_mergeable_indexes(exports)
    priority_order = (
        F.desc(F.size("shape.keys")),
        F.desc("is_unique"),
        F.desc("read_count"),
        "index_id",
    )
    targets = first_per_group(
        _explode_prefix_access_paths(indexes), _ACCESS_PATH_KEY, *priority_order
    ).select(
        *_ACCESS_PATH_KEY,
        F.col("index_id").alias("kept_index_id"),
        F.col("shape").alias("kept"),
    )
    redundant_indexes = materialize(
        join_skewed(_with_access_path(indexes), targets, _ACCESS_PATH_KEY).where(
            "NOT is_unique AND index_id != kept_index_id"
        )
    )
    drop_steps = redundant_indexes.withColumns(
        {
            "step_number": F.row_number().over(
                Window.partitionBy(_MERGE_TARGET_KEY).orderBy("index_id")
            )
            + 1,
            "plan_action": F.lit("drop"),
            "saved_updates": F.col("user_updates"),
            "statement": drop_statement(),
            "undo_statement": F.col("create_statement"),
        }
    )
    step_columns = [
        "step_number",
        "plan_action",
        "index_id",
        "database_name",
        *INDEX_NAME_COLUMNS,
    ]
    output_columns = [
        *_MERGE_TARGET_KEY,
        *step_columns,
        "read_count",
        "saved_updates",
        "statement",
        "undo_statement",
    ]
    return (
        _build_merge_target_steps(indexes, redundant_indexes)
        .select(output_columns)
        .union(drop_steps.select(output_columns))
    )


def _get_mergeable_indexes(exports: Exports) -> DataFrame:
    is_eligible = (
        (F.col("type_code") == NONCLUSTERED)
        & ~F.col("is_unique_constraint")
        & F.col("is_unique").isNotNull()
    )
    has_known_filter = F.col("has_filter") == F.col("filter_definition").isNotNull()
    scripted = get_scripted_indexes(
        exports, select_database_names(get_online_user_databases(exports))
    )
    indexes = with_usage(
        exports.timeline.expand(
            scripted.where(is_droppable() & is_eligible & has_known_filter)
        ),
        exports,
    )
    join_key = [*CAPTURED_TABLE_KEY, "column_id"]
    index_columns = join_large(
        exports.raw("index_columns"),
        exports.distinct("table_columns"),
        join_key,
        "left",
    )
    included_column = F.when(
        F.col("is_included_column"),
        F.struct("column_id", quote_identifier("column_name").alias("text")),
    )
    index_shapes = _with_shape(
        indexes,
        index_columns,
        F.collect_set(included_column).alias("named_includes"),
        F.bool_and(
            F.col("column_name").isNotNull() & F.col("is_included_column").isNotNull()
        ).alias("is_known"),
    )
    candidates = materialize(index_shapes.withColumn("read_count", sum_user_reads()))
    return candidates.where("is_known AND create_statement IS NOT NULL")


def _build_merge_target_steps(
    indexes: DataFrame, redundant_indexes: DataFrame
) -> DataFrame:
    """Build step 1 for each merge target: keep it, or rebuild it in place to add missing included columns."""
    is_in_target = F.array_contains(
        F.concat("kept.keys.column_id", "kept.includes"), F.col("include.column_id")
    )
    missing_includes = (
        redundant_indexes.withColumn("include", F.explode_outer("named_includes"))
        .groupBy(_MERGE_TARGET_KEY)
        .agg(
            F.sort_array(F.collect_set(F.when(~is_in_target, F.col("include"))))[
                "text"
            ].alias("added")
        )
    )
    needs_rebuild = F.size("added") > 0
    return (
        join_large(
            indexes.withColumn("kept_index_id", F.col("index_id")),
            missing_includes,
            _MERGE_TARGET_KEY,
        )
        .withColumn(
            "index_options", render_template("{index_options}, DROP_EXISTING = ON")
        )
        .withColumn(
            "undo_statement", F.when(needs_rebuild, build_unguarded_create_statement())
        )
        .withColumn("included_columns", F.concat_ws(", ", "included_columns", "added"))
        .withColumns(
            {
                "step_number": F.lit(1),
                "plan_action": F.when(needs_rebuild, "widen").otherwise("keep"),
                "saved_updates": F.lit(0).cast("long"),
                "statement": F.when(needs_rebuild, build_unguarded_create_statement()),
            }
        )
    )
