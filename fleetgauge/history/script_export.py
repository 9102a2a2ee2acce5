"""Export ordered DDL scripts that re-create or drop all current indexes of each database.

The export is a single Parquet table sorted by database. One file per database would produce millions of small files
across a fleet, put a very large database in a single task, and require escaping database names for use in paths.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetgauge.operators.ranking import numbered
from fleetgauge.sources.schemas import TableSchema

SCRIPT_KINDS = ["create", "drop"]

_SCRIPT_KEY = ["server_id", "database_name", "script_kind"]
_SORT_COLUMNS = ["table_name", "index_name", "schema_name", "index_type"]
_SCHEMA = TableSchema(
    "server_id bigint, database_name string, script_kind string, statement_number bigint, statement_text string",
    [*_SCRIPT_KEY, "statement_number"],
)


def export_scripts(scripts: DataFrame, export_dir: str) -> DataFrame:
    """Write the scripts report's statements to a new directory, numbered within each script, and read them back."""
    statements = scripts.withColumnsRenamed(
        {f"{kind}_statement": kind for kind in SCRIPT_KINDS}
    ).unpivot(
        ["server_id", "database_name", *_SORT_COLUMNS],
        SCRIPT_KINDS,
        "script_kind",
        "statement_text",
    )
    numbered_statements = numbered(
        statements.dropna(subset="statement_text"),
        _SCRIPT_KEY,
        _SORT_COLUMNS,
        "statement_number",
    )
    numbered_statements.select(_SCHEMA.columns).sort(*_SCHEMA.key).write.parquet(
        export_dir
    )
    return scripts.sparkSession.read.schema(_SCHEMA.ddl).parquet(export_dir)


def fetch_script(
    spark: SparkSession,
    export_dir: str,
    server_id: int,
    database_name: str,
    script_kind: str,
) -> DataFrame:
    """Read one database's ``create`` or ``drop`` script in statement order, using Parquet statistics to skip data."""
    statements = spark.read.schema(_SCHEMA.ddl).parquet(export_dir)
    for column, value in zip(_SCRIPT_KEY, (server_id, database_name, script_kind)):
        statements = statements.where(F.col(column) == value)
    return statements.select("statement_number", "statement_text").sort(
        "statement_number"
    )
