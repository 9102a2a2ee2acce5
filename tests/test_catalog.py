"""Tests for the DDL statements, sizes, observations and identity hashes derived from a single capture."""

import hashlib
from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fleetgauge.catalog import databases
from fleetgauge.catalog.observations import build_fleet_observations
from fleetgauge.catalog.validation import check_referential_integrity
from fleetgauge.sources.exports import ExportError, Exports
from tests.comparison import collect_sorted_rows
from tests.fleets import Fleet

COLUMNSTORE = {"data_compression": 3, "data_compression_desc": "COLUMNSTORE"}
PAGE = {"data_compression": 2, "data_compression_desc": "PAGE"}


@pytest.fixture(scope="module")
def observed(spark, tmp_path_factory) -> dict[str, list]:
    """Return the observations for a capture with many index types, grouped by index name."""
    fleet = Fleet(spark, tmp_path_factory.mktemp("catalog"))
    capture = fleet.capture(1)
    shop = capture.database()
    orders = shop.table()
    orders.index(None, 0, keys="")
    orders.index("PK", 1, is_primary_key=True, is_unique=True)
    orders.index(
        "IX_A",
        2,
        "ab",
        "c",
        descending="b",
        filter_definition="([a]>(0))",
        user_seeks=7,
    )
    orders.index(
        "CS", 3, "", "ab", type_code=6, compression_delay=0, partitions=[COLUMNSTORE]
    )
    orders.index("SPLIT", 4, partitions=[{"row_count": 60, **PAGE}, {"row_count": 40}])
    orders.index("IMAGINED", 5, partitions=[], is_hypothetical=True)
    orders.index("UNPLACED", 6, filegroup_name=None)
    orders.index("XML", 7, type_code=3)
    shop.table("it's]", 101, ["x]y"]).index("d'I]\r\nX", keys=["x]y"])
    shop.table("c", 102, schema_name="ab").index("SEAM", filegroup_name=None)
    shop.table("bc", 103, schema_name="a").index("SEAM", filegroup_name=None)
    shop.table("Twin", 105).index("TWIN", user_seeks=2)
    shop.table("Twin", 104).index("TWIN", user_seeks=1)
    shop.table("SysDiagrams", 106).index("DIAGRAM")
    shop.table("View", 107, is_user_table=False).index("ON_VIEW")
    capture.database("Other", 6).table().index("UNUSED", 2)
    rows_by_index_name = {}
    for row in (
        build_fleet_observations(fleet.export()).sort("partition_number").collect()
    ):
        rows_by_index_name.setdefault(row.index_name, []).append(row)
    return rows_by_index_name


def test_rowstore_create_and_drop_statements(observed):
    (index,) = observed["IX_A"]
    assert index.create_statement == (
        "IF NOT EXISTS(SELECT * FROM sys.indexes WHERE object_id = object_id('dbo.Orders') AND NAME ='IX_A') "
        "BEGIN CREATE NONCLUSTERED INDEX [IX_A] ON [dbo].[Orders] ([a] ASC, [b] DESC) INCLUDE ([c])WHERE ([a]>(0))"
        "WITH (PAD_INDEX = OFF, ALLOW_PAGE_LOCKS = ON, ALLOW_ROW_LOCKS = ON, STATISTICS_NORECOMPUTE = OFF, "
        "IGNORE_DUP_KEY = OFF, SORT_IN_TEMPDB = ON, FILLFACTOR =100) ON [PRIMARY]; PRINT 'CREATED dbo.Orders.IX_A' END;"
    )
    assert index.drop_statement == "DROP INDEX [IX_A] ON [Shop].[dbo].[Orders]"


def test_columnstore_ddl_lists_included_columns(observed):
    assert (
        "CREATE NONCLUSTERED COLUMNSTORE INDEX [CS] ON [dbo].[Orders] ([a], [b]) "
        "WITH (DATA_COMPRESSION=COLUMNSTORE, COMPRESSION_DELAY = 0) ON [PRIMARY];"
    ) in observed["CS"][0].create_statement


def test_escapes_names_in_string_literals_and_identifiers(observed):
    (index,) = observed["d'I]\r\nX"]
    assert "object_id('dbo.it''s]') AND NAME ='d''I]X')" in index.create_statement
    assert "INDEX [d'I]]X] ON [dbo].[it's]]] ([x]]y] ASC)" in index.create_statement
    assert index.drop_statement == "DROP INDEX [d'I]]\r\nX] ON [Shop].[dbo].[it's]]]"


def test_ddl_is_generated_only_for_eligible_indexes(observed):
    assert {
        name for name, rows in observed.items() if rows[0].drop_statement is None
    } == {None, "PK"}
    names_without_create = {
        name for name, rows in observed.items() if rows[0].create_statement is None
    }
    assert names_without_create == {None, "IMAGINED", "UNPLACED", "SEAM", "DIAGRAM"}


def test_observations_exclude_views_and_unselected_index_types(observed):
    assert not {"ON_VIEW", "XML"} & observed.keys()


def test_index_size_excludes_data_pages(observed):
    sizes = {
        name: observed[name][0].index_size_mb for name in ("PK", "IX_A", "IMAGINED")
    }
    assert sizes == {
        "PK": Decimal("0.50"),
        "IX_A": Decimal("7.53"),
        "IMAGINED": Decimal("0.00"),
    }
    assert observed["IMAGINED"][0].partition_number is None


def test_partitions_use_total_row_count_and_first_partition_compression(observed):
    assert [(row.partition_number, row.row_count) for row in observed["SPLIT"]] == [
        (1, 100),
        (2, 100),
    ]
    assert all(
        "DATA_COMPRESSION=PAGE, SORT_IN_TEMPDB" in row.create_statement
        for row in observed["SPLIT"]
    )


def test_usage_is_not_joined_across_databases(observed):
    assert (observed["IX_A"][0].user_seeks, observed["UNUSED"][0].user_seeks) == (7, 0)


def test_heap_index_hash_matches_expected_sha1(observed):
    fields = [
        "1",
        "5",
        "Shop",
        "dbo",
        "Orders",
        "0",
        "\x1e",
        "NA",
        "1",
        "2023-01-01 00:00:00.000000",
    ]
    assert (
        observed[None][0].index_hash
        == hashlib.sha1("\x1f".join(fields).encode()).hexdigest()
    )


def test_index_hash_delimits_fields_to_avoid_collisions(observed):
    assert len({row.index_hash for row in observed["SEAM"]}) == 2


def test_duplicate_table_names_resolve_to_lowest_object_id(observed):
    assert [(row.object_id, row.user_seeks) for row in observed["TWIN"]] == [(104, 1)]


def test_last_restore(fleet):
    capture = fleet.capture(1)
    for database_id, name in enumerate(
        ["Never", "Twice", "Undated", "Before creation"], start=5
    ):
        capture.database(name, database_id)
    capture.restore("never ", datetime(2023, 9, 9)).restore(None, datetime(2023, 9, 9))
    capture.restore("TWICE", datetime(2023, 1, 5)).restore(
        "twice", datetime(2023, 6, 5)
    )
    capture.restore("Undated", None).restore("Undated", datetime(2022, 1, 1))
    capture.restore("Before creation", datetime(2022, 1, 1))
    exports = fleet.export()
    last_restore_df = databases.with_last_restore(
        databases.get_all_databases(exports), exports
    )
    assert collect_sorted_rows(
        last_restore_df, "database_id", "last_restored", "was_restored"
    ) == [
        (5, datetime(2023, 1, 1), False),
        (6, datetime(2023, 6, 5), True),
        (7, datetime(2023, 1, 1), True),
        (8, datetime(2022, 1, 1), True),
    ]


def test_worklist_skips_ineligible_databases_for_each_load(fleet):
    capture = fleet.capture(1)
    capture.database("master", 1)
    capture.database("Zoo", 5)
    capture.database("archive", 6)
    capture.database("Books", 7)
    capture.database("Offline", 8, state_code=6)
    capture.database("Snapshot", 9, source_database_id=5)
    worklist_df = databases.build_worklist(fleet.export(), exclude=["BOOKS"])
    assert collect_sorted_rows(
        worklist_df, "file_position", "database_name", "index_position"
    ) == [
        (1, "archive", 1),
        (2, "Books", None),
        (3, "master", None),
        (4, "Zoo", 2),
    ]


def test_validation_counts_distinct_orphans(fleet):
    fleet.capture(1).database().file().table().index(user_seeks=1)
    fleet.capture(2, is_complete=False).database()
    fleet.rows["db_indexes"].clear()
    fleet.rows["index_usage"] *= 3
    assert collect_sorted_rows(
        check_referential_integrity(fleet.export()), "check_name", "bad_rows"
    ) == [
        ("incomplete_capture", 1),
        ("partition_without_index", 1),
        ("usage_without_index", 1),
    ]


def test_export_validation_reports_all_schema_errors(spark, tmp_path):
    pq.write_table(pa.table({"server_id": ["one"]}), tmp_path / "server_info.parquet")
    with pytest.raises(ExportError) as exc_info:
        Exports(spark, str(tmp_path)).check("server_info", "db_objects")
    assert "server_info.server_id should be bigint but is string" in str(exc_info.value)
    assert "server_info.exported_at should be timestamp_ntz but is missing" in str(
        exc_info.value
    )
    assert "table db_objects is missing" in str(exc_info.value)
