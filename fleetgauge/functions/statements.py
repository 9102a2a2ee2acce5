"""Generate CREATE INDEX and DROP INDEX statements. The DDL is for manual review and is never executed here."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.text import (
    quote_identifier,
    render_template,
    text_or_empty,
    remove_line_breaks,
    escape_string_literal,
)

COLUMNSTORE_TYPES = ["CLUSTERED COLUMNSTORE", "NONCLUSTERED COLUMNSTORE"]

# DDL templates. Whitespace matters because the CREATE statement is an input to ``index_hash``.
ROWSTORE_OPTIONS_TEMPLATE = (
    "PAD_INDEX = {is_padded}, ALLOW_PAGE_LOCKS = {allow_page_locks}, ALLOW_ROW_LOCKS = {allow_row_locks}, "
    "STATISTICS_NORECOMPUTE = {is_statistics}, IGNORE_DUP_KEY = {ignore_dup_key}, "
    "{compression}SORT_IN_TEMPDB = ON, FILLFACTOR ={fill_percent}"
)
ROWSTORE_COMPRESSION_TEMPLATE = "DATA_COMPRESSION={data_compression_desc}, "
COLUMNSTORE_OPTIONS_TEMPLATE = (
    "DATA_COMPRESSION={data_compression_desc}, COMPRESSION_DELAY = {compression_delay}"
)
CREATE_INDEX_TEMPLATE = "CREATE {unique}{type_desc} INDEX {index} ON {schema}.{table} {columns}WITH ({index_options}) ON {filegroup};"
IF_NOT_EXISTS_TEMPLATE = (
    "IF NOT EXISTS(SELECT * FROM sys.indexes WHERE object_id = object_id('{table}') AND NAME ='{index}') "
    "BEGIN {statement} PRINT 'CREATED {table}.{index}' END;"
)
DROP_INDEX_TEMPLATE = "DROP INDEX {index} ON {database}.{schema}.{table}"

BOOLEAN_OPTIONS = [
    "is_padded",
    "allow_page_locks",
    "allow_row_locks",
    "is_statistics",
    "ignore_dup_key",
]


def _is_columnstore() -> Column:
    return F.col("type_desc").isin(COLUMNSTORE_TYPES)


def _build_quoted_identifiers() -> dict[str, Column]:
    return {
        part: quote_identifier(f"{part}_name") for part in ("schema", "table", "index")
    }


def format_storage_options() -> Column:
    """Format an index's WITH options from its settings and the compression of its first partition."""
    rowstore_options = render_template(
        ROWSTORE_OPTIONS_TEMPLATE,
        compression=text_or_empty(
            F.col("data_compression") != 0,
            render_template(ROWSTORE_COMPRESSION_TEMPLATE),
        ),
        fill_percent=F.coalesce(F.nullifzero("fill_factor"), F.lit(100)),
        **{
            name: F.when(F.col(name), "ON").otherwise("OFF") for name in BOOLEAN_OPTIONS
        },
    )
    return F.when(
        _is_columnstore(), render_template(COLUMNSTORE_OPTIONS_TEMPLATE)
    ).when(~_is_columnstore(), rowstore_options)


def build_unguarded_create_statement() -> Column:
    """Build CREATE INDEX using ``index_options``. Columnstore indexes list their included columns and omit filters."""
    is_filtered = F.col("has_filter") & (F.trim("filter_definition") != "")
    rowstore_columns = F.concat(
        render_template("({key_columns}) "),
        text_or_empty(
            F.col("included_columns").isNotNull(),
            render_template("INCLUDE ({included_columns})"),
        ),
        text_or_empty(is_filtered, render_template("WHERE {filter_definition}")),
    )
    return render_template(
        CREATE_INDEX_TEMPLATE,
        unique=text_or_empty(F.col("is_unique"), "UNIQUE "),
        columns=F.when(
            _is_columnstore(), render_template("({included_columns}) ")
        ).otherwise(rowstore_columns),
        filegroup=quote_identifier("filegroup_name"),
        **_build_quoted_identifiers(),
    )


def create_statement() -> Column:
    """Build a single-line CREATE INDEX guarded by IF NOT EXISTS; null if any required field is null."""
    guarded_statement = render_template(
        IF_NOT_EXISTS_TEMPLATE,
        statement=build_unguarded_create_statement(),
        table=escape_string_literal(render_template("{schema_name}.{table_name}")),
        index=escape_string_literal("index_name"),
    )
    return remove_line_breaks(guarded_statement)


def drop_statement() -> Column:
    """Build DROP INDEX for a secondary index; null for a heap or clustered index, which stores the table itself."""
    return F.when(
        F.col("index_id") > 1,
        render_template(
            DROP_INDEX_TEMPLATE,
            database=quote_identifier("database_name"),
            **_build_quoted_identifiers(),
        ),
    )
