"""Build index definitions: table metadata, column lists, storage options and DDL statements.

A definition spans five catalog tables and rarely changes between nightly captures. Each table is therefore condensed
on read (see ``operators.presence``), so joins and DDL rendering run once per definition version. Functions return
condensed rows unless documented as "per capture"; ``exports.timeline`` expands condensed rows back to that grain.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.catalog.databases import get_all_databases, select_database_names
from fleetgauge.catalog.partitions import with_compression
from fleetgauge.functions.statements import (
    create_statement,
    drop_statement,
    format_storage_options,
)
from fleetgauge.functions.text import quote_identifier
from fleetgauge.keys import (
    CAPTURED_INDEX_KEY,
    DATABASE_KEY,
    INDEX_KEY,
    INDEX_NAME_COLUMNS,
    TABLE_KEY,
)
from fleetgauge.operators.presence import collect_per_snapshot, join_per_snapshot
from fleetgauge.sources.exports import Exports

HEAP = 0
CLUSTERED = 1
NONCLUSTERED = 2
CLUSTERED_COLUMNSTORE = 5

# Created by SQL Server tooling, but reported as a user table.
DIAGRAM_TABLE = "sysdiagrams"


def get_table_indexes(
    exports: Exports, databases: DataFrame | None = None
) -> DataFrame:
    """Return the indexes and heaps of user tables, joined with their table metadata.

    If per-capture ``databases`` rows are given, filter to those databases and include their columns. They are joined
    through the narrow object catalog to avoid shuffling wide rows by database.
    """
    condense = exports.timeline.condense
    objects = (
        exports.catalog("db_objects")
        .where("is_user_table")
        .withColumnRenamed("object_name", "table_name")
    )
    if databases is None:
        tables = condense(objects, next_key=TABLE_KEY)
    else:
        tables = join_per_snapshot(condense(objects), condense(databases), DATABASE_KEY)
    return join_per_snapshot(
        condense(exports.catalog("db_indexes"), next_key=TABLE_KEY), tables, TABLE_KEY
    )


def has_column_lists() -> Column:
    """Check whether column lists apply: the index is not a heap, and not both a primary key and a unique constraint."""
    return F.expr(
        f"type_code > {HEAP} AND NOT (is_primary_key AND is_unique_constraint)"
    )


def with_column_lists(indexes: DataFrame, exports: Exports) -> DataFrame:
    """Add ``key_columns`` like ``[a] ASC, [b] DESC`` and ``included_columns`` like ``[c], [d]``; null if empty."""
    condense = exports.timeline.condense
    join_key = [*TABLE_KEY, "column_id"]
    column_names = condense(
        exports.catalog("table_columns").where("column_name IS NOT NULL"),
        next_key=join_key,
    )
    quoted_name = quote_identifier("column_name")
    is_included = F.col("is_included_column")
    entry_exprs = {
        "key_columns": F.when(
            ~is_included,
            F.concat(quoted_name, F.expr("if(is_descending_key, ' DESC', ' ASC')")),
        ),
        "included_columns": F.when(is_included, quoted_name),
    }
    index_columns = (
        join_per_snapshot(
            condense(exports.catalog("index_columns"), next_key=join_key),
            column_names,
            join_key,
        )
        .withColumns(entry_exprs)
        .selectExpr(
            *INDEX_KEY, "block", "key_ordinal", "index_column_id", *entry_exprs, "seen"
        )
    )
    column_lists = collect_per_snapshot(index_columns, INDEX_KEY, "members").selectExpr(
        "* EXCEPT (members)",
        *(
            f"nullif(array_join(members.{list_name}, ', '), '') AS {list_name}"
            for list_name in entry_exprs
        ),
    )
    indexes_with_lists = join_per_snapshot(indexes, column_lists, INDEX_KEY, "left")
    return indexes_with_lists.withColumns(
        {
            list_name: F.when(has_column_lists(), F.col(list_name))
            for list_name in entry_exprs
        }
    )


def is_user_created_table() -> Column:
    """Check whether a table was created by a user rather than by SQL Server or its tooling."""
    return ~F.col("is_ms_shipped") & ~F.col("table_name").rlike(
        rf"(?i)\A{DIAGRAM_TABLE}\z"
    )


def is_scriptable() -> Column:
    """Check whether an index can be scripted: not a heap, with a filegroup and partition, on a user-created table."""
    has_index_storage = F.expr(
        f"type_code > {HEAP} AND filegroup_name IS NOT NULL AND data_compression IS NOT NULL"
    )
    return has_index_storage & is_user_created_table()


def with_index_options(indexes: DataFrame, exports: Exports) -> DataFrame:
    """Add ``index_options`` to the output of ``get_table_indexes``; null for an index that cannot be scripted."""
    return with_compression(indexes, exports).withColumn(
        "index_options", F.when(is_scriptable(), format_storage_options())
    )


def with_create_statement(indexes: DataFrame, exports: Exports) -> DataFrame:
    """Add options, column lists and ``create_statement``, which is null if any of its components is null.

    The DDL is rendered incrementally after each join. Rendering it all at once generates a method too large for the
    JIT compiler.
    """
    return with_column_lists(with_index_options(indexes, exports), exports).withColumn(
        "create_statement", create_statement()
    )


def get_scripted_indexes(
    exports: Exports, databases: DataFrame | None = None
) -> DataFrame:
    """Return the scriptable indexes from ``get_table_indexes``, with their ``create_statement``."""
    return with_create_statement(get_table_indexes(exports, databases), exports).where(
        is_scriptable()
    )


def get_named_statements(exports: Exports) -> DataFrame:
    """Return the names and CREATE statements of all index versions with a non-null statement."""
    scripted = get_scripted_indexes(exports).select(
        *INDEX_KEY, *INDEX_NAME_COLUMNS, "create_statement", "block", "seen"
    )
    return scripted.where("create_statement IS NOT NULL")


def get_column_lists(exports: Exports) -> DataFrame:
    """Return the key and included columns of each index on a user table, per capture."""
    indexes_with_lists = with_column_lists(
        get_table_indexes(exports).where(has_column_lists()), exports
    )
    return exports.timeline.expand(indexes_with_lists).select(
        *CAPTURED_INDEX_KEY, "key_columns", "included_columns"
    )


def options(exports: Exports) -> DataFrame:
    """Return the storage options of each scriptable index, per capture."""
    scriptable = with_index_options(get_table_indexes(exports), exports).where(
        is_scriptable()
    )
    return exports.timeline.expand(scriptable).select(
        *CAPTURED_INDEX_KEY, "index_options"
    )


def build_create_statements(exports: Exports) -> DataFrame:
    """Build the guarded CREATE statement for each scriptable index, per capture."""
    return exports.timeline.expand(get_scripted_indexes(exports)).select(
        *CAPTURED_INDEX_KEY, *INDEX_NAME_COLUMNS, "create_statement"
    )


def build_drop_statements(exports: Exports) -> DataFrame:
    """Return each index on a user table, per capture, with a DROP statement for secondary indexes."""
    indexes = get_table_indexes(
        exports, select_database_names(get_all_databases(exports))
    )
    per_capture = exports.timeline.expand(
        indexes.withColumn("drop_statement", drop_statement())
    )
    return per_capture.select(
        *CAPTURED_INDEX_KEY, "database_name", *INDEX_NAME_COLUMNS, "drop_statement"
    )
