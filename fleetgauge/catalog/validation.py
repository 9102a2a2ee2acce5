"""Referential integrity checks on raw exports, reporting rows that the loads would silently drop."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.keys import CAPTURE_KEY
from fleetgauge.operators.presence import anti_join_per_snapshot
from fleetgauge.sources.counts import TableStats
from fleetgauge.sources.exports import Exports
from fleetgauge.sources.schemas import EXPORT_SCHEMAS
from fleetgauge.sources.scratch import materialize
from fleetgauge.sources.timeline import Timeline

# Check name -> (child table, parent table). Every child row should match a parent row on the parent's id columns.
REFERENTIAL_CHECKS = {
    "incomplete_capture": ("server_databases", "server_info"),
    "object_without_database": ("db_objects", "server_databases"),
    "index_without_object": ("db_indexes", "db_objects"),
    "usage_without_index": ("index_usage", "db_indexes"),
    "partition_without_index": ("index_partitions", "db_indexes"),
    "member_without_column": ("index_columns", "table_columns"),
    "file_without_database": ("database_files", "server_databases"),
    "file_without_path": ("database_files", "master_files"),
}


def check_referential_integrity(exports: Exports) -> DataFrame:
    """Count distinct orphaned rows per capture and check. Raise an error if a table has an invalid schema.

    Keys repeat across captures, so they are condensed and each is looked up once for all of its captures.
    """
    tables = sorted({table for pair in REFERENTIAL_CHECKS.values() for table in pair})
    exports.check(*tables)
    keys_by_table = {
        table: exports.raw(table).selectExpr("captured_at", *_get_id_columns(table))
        for table in tables
    }
    timeline = _build_timeline(
        [keys_by_table[table] for table in dict(REFERENTIAL_CHECKS.values())]
    )
    condensed_keys = {
        table: timeline.condense(df) for table, df in keys_by_table.items()
    }

    def find_orphans(check_name: str) -> DataFrame:
        child_table, parent_table = REFERENTIAL_CHECKS[check_name]
        orphans = anti_join_per_snapshot(
            condensed_keys[child_table],
            condensed_keys[parent_table],
            _get_id_columns(parent_table),
        )
        return orphans.select(
            "server_id", "block", "seen", F.lit(check_name).alias("check_name")
        )

    all_orphans = timeline.expand(
        reduce(DataFrame.union, map(find_orphans, REFERENTIAL_CHECKS))
    )
    return all_orphans.groupBy(*CAPTURE_KEY, "check_name").agg(
        F.count("*").alias("bad_rows")
    )


def _get_id_columns(table: str) -> list[str]:
    """Return the table's primary and foreign key columns, excluding ``captured_at``."""
    key_columns = {
        name for schema in EXPORT_SCHEMAS.values() for name in schema.key
    } - {"captured_at"}
    return [name for name in EXPORT_SCHEMAS[table].columns if name in key_columns]


def _build_timeline(tables: list[DataFrame]) -> Timeline:
    """Build a timeline of all captures that appear in any of the tables, including incomplete captures."""
    captures = materialize(
        reduce(DataFrame.union, (df.select(CAPTURE_KEY) for df in tables)).distinct()
    )
    return Timeline(captures, TableStats.of(captures))
