"""Tests for importing servers' legacy history tables and extending them with later captures."""

import pytest

from fleetgauge.history import loads, reports
from fleetgauge.history.tables import (
    FILE_HISTORY,
    INDEX_HISTORY,
    REJECTED_FILE_IMPORTS,
    REJECTED_IMPORTS,
)
from fleetgauge.history.takeover import (
    LEGACY_COLUMN_NAMES,
    conform_to_schema,
    assign_index_hash,
    import_legacy_files,
    import_legacy_indexes,
)
from fleetgauge.plans.loads import import_existing_history
from fleetgauge.plans.specifications import build_reference_sql
from fleetgauge.sources.exports import ExportError
from fleetgauge.sources.store import Store
from tests.comparison import (
    assert_same_rows,
    connect_duckdb,
    get_physical_plan,
    collect_sorted_rows,
)
from tests.fleets import Fleet, day

# The server's legacy DDL for the captured index: an unescaped apostrophe, an XML escape and keys in catalog order.
LEGACY_CREATE_STATEMENT = (
    "IF NOT EXISTS(SELECT * FROM sys.indexes WHERE object_id = object_id('dbo.it's') AND NAME ='IX_A') "
    "BEGIN CREATE NONCLUSTERED INDEX [IX_A] ON [dbo].[it's] ([b] ASC, [R&amp;D] ASC) "
    "WITH (PAD_INDEX = OFF, ALLOW_PAGE_LOCKS = ON, ALLOW_ROW_LOCKS = ON, STATISTICS_NORECOMPUTE = OFF, "
    "IGNORE_DUP_KEY = OFF, SORT_IN_TEMPDB = ON, FILLFACTOR =100) ON [PRIMARY]; PRINT 'CREATED dbo.it's.IX_A' END;"
)


def build_legacy_row(
    start_day: float, last_checked_day: float, seeks: int, **overrides
) -> dict:
    """Build a legacy index history row with a default check count of three."""
    return {
        **{
            "server_id": 1,
            "database_id": 5,
            "database_name": "Shop",
            "schema_name": "dbo",
            "table_name": "it's",
        },
        **{
            "index_name": "IX_A",
            "index_id": 2,
            "partition_number": 1,
            "fill_factor": 0,
            "is_disabled": 0,
        },
        **{
            "server_start_time": day(start_day),
            "date_initially_checked": day(start_day),
            "index_metrics_checks": 3,
        },
        **{
            "date_last_checked": day(last_checked_day),
            "user_seeks": seeks,
            "create_statement": LEGACY_CREATE_STATEMENT,
        },
        **{"index_type": "NONCLUSTERED", "index_hash": b"\x01", **overrides},
    }


def build_legacy_table(spark, *rows: dict):
    """Build a DataFrame with the legacy column names and types (integer flags and binary hashes)."""
    schema = INDEX_HISTORY.schema.ddl.replace("boolean", "int").replace(
        "index_hash string", "index_hash binary"
    )
    df = spark.createDataFrame(list(rows), schema)
    return df.toDF(
        *(
            LEGACY_COLUMN_NAMES.get(name, name.title().replace("_", ""))
            for name in df.columns
        )
    )


@pytest.fixture(scope="module")
def taken_over(spark, tmp_path_factory) -> Store:
    """Return a store with a database restored on day -15, legacy history up to day 4 and captures on days 5 and 6."""
    folder = tmp_path_factory.mktemp("takeover")
    fleet = Fleet(spark, folder / "exports")
    store = Store(spark, str(folder / "store"))
    for capture_day in (5, 6):
        table = (
            fleet.capture(capture_day)
            .restore("Shop", day(-15))
            .database()
            .table("it's", columns=["R&D", "b"])
        )
        table.index(keys=["R&D", "b"], user_seeks=capture_day * 10)
    legacy_df = build_legacy_table(
        spark,
        build_legacy_row(0, 4, seeks=40),
        build_legacy_row(0, 4, seeks=40),
        build_legacy_row(-10, -1, seeks=500),
        build_legacy_row(
            -10,
            -5,
            seeks=7,
            create_statement=LEGACY_CREATE_STATEMENT.replace("=100", "=80"),
        ),
        build_legacy_row(-30, -20, seeks=8, index_hash=b"\x02"),
        build_legacy_row(-30, -25, seeks=9, index_hash=b"\x03"),
        build_legacy_row(-40, -35, seeks=1, schema_name=None),
    )
    exports = fleet.export()
    import_legacy_indexes(store, exports, legacy_df)
    loads.load_all_indexes(store, exports)
    import_legacy_indexes(store, exports, legacy_df)
    return store


def test_captures_update_imported_row_for_current_uptime(taken_over):
    current_df = taken_over.read(INDEX_HISTORY).where("user_seeks = 60")
    assert collect_sorted_rows(
        current_df, "index_metrics_checks", "date_initially_checked"
    ) == [(5, day(0))]


def test_totals_include_legacy_rows_but_reset_on_redefinition_or_restore(taken_over):
    totals_df = reports.usage_with_totals(taken_over.read(INDEX_HISTORY))
    assert collect_sorted_rows(
        totals_df, "total_user_seeks", "total_index_metrics_checks"
    ) == [(7, 3), (8, 3), (9, 3), (560, 8)]


def test_invalid_row_is_stored_with_rejection_reason(taken_over):
    assert collect_sorted_rows(
        taken_over.read(REJECTED_IMPORTS), "user_seeks", "null_columns"
    ) == [(1, "schema_name")]


def test_import_is_idempotent(taken_over):
    assert taken_over.versions() == [1, 2]


def test_import_handles_corrections_partial_tables_and_multiple_row_versions(
    spark, fleet, store, caplog
):
    def import_and_collect(*rows: dict) -> list[tuple]:
        import_legacy_indexes(store, exports, build_legacy_table(spark, *rows))
        return collect_sorted_rows(
            store.read(INDEX_HISTORY), "user_seeks", "index_metrics_checks"
        )

    exports = fleet.export()
    assert import_and_collect(build_legacy_row(0, 4, seeks=40, schema_name=None)) == []
    assert REJECTED_IMPORTS.name in caplog.text
    assert import_and_collect(
        build_legacy_row(0, 4, seeks=40),
        build_legacy_row(0, 2, seeks=20, index_metrics_checks=1),
    ) == [(40, 3)]
    assert import_and_collect(
        build_legacy_row(-10, -1, seeks=7),
        build_legacy_row(0, 6, seeks=60, index_metrics_checks=5),
    ) == [(7, 3), (60, 5)]


def test_sample_fleet_legacy_checks_and_captures_are_each_counted_once(spark, samples):
    folder = str(samples / "sf0.01")
    history = import_existing_history(spark, folder).collect()
    with connect_duckdb(folder) as connection:
        connection.read_parquet(f"{folder}/legacy_index_history.parquet").create_view(
            "own"
        )
        connection.sql("FROM own").create_view("legacy_index_history")
        assert_same_rows(
            history,
            connection.sql(build_reference_sql("continued_index_history")).fetchall(),
        )
        legacy_checks = connection.sql(
            "SELECT max(index_metrics_checks) FROM own GROUP BY server_id, row_id"
        ).fetchall()
        capture_checks = connection.sql(
            f"SELECT index_hash, server_start_time, index_metrics_checks FROM ({build_reference_sql('index_history')})"
        ).fetchall()
    assert sum(row.checks_before for row in history) == sum(
        checks for (checks,) in legacy_checks
    )
    added_checks = [
        (
            row.index_hash,
            row.server_start_time,
            row.index_metrics_checks - row.checks_before,
        )
        for row in history
    ]
    assert sorted(row for row in added_checks if row[2]) == sorted(capture_checks)
    active_uptimes = {
        (row.server_id, row.server_start_time)
        for row in history
        if row.merge_action == "updated"
    }
    imported_rows = [
        row
        for row in history
        if row.checks_before
        and (row.server_id, row.server_start_time) in active_uptimes
    ]
    assert sum(row.merge_action == "updated" for row in imported_rows) > 0.8 * len(
        imported_rows
    )


def test_match_requires_same_definition_and_prefers_capture_on_tie(spark, fleet, store):
    table = fleet.capture(5).database().table("it's", columns=["R&D", "b", "😀é"])
    table.index(keys=["R&D", "b"], includes=["😀é"], user_seeks=50)
    statement = LEGACY_CREATE_STATEMENT.replace(") WITH", ") INCLUDE ([??])\r\nWITH")
    swapped_statement = statement.replace("[b] ASC", "[??] ASC").replace(
        "([??])", "([b])"
    )
    legacy_df = build_legacy_table(
        spark,
        build_legacy_row(0, 5, seeks=40, create_statement=statement),
        build_legacy_row(
            -9, -8, seeks=1, create_statement=swapped_statement, index_hash=b"\xab"
        ),
        build_legacy_row(
            -9,
            -8,
            seeks=2,
            create_statement=statement,
            index_type="XML",
            index_hash=b"\xcd",
        ),
    )
    import_legacy_indexes(store, fleet.export(), legacy_df)
    loads.load_all_indexes(store, fleet.exports)
    swapped_row, xml_row, merged_row = collect_sorted_rows(
        store.read(INDEX_HISTORY), "user_seeks", "index_metrics_checks", "index_hash"
    )
    assert (swapped_row, xml_row, merged_row[:2]) == (
        (1, 3, "1:ab"),
        (2, 3, "1:cd"),
        (50, 4),
    )


def test_schema_error_lists_missing_columns(spark):
    with pytest.raises(ExportError, match="row_count, user_seeks"):
        conform_to_schema(
            build_legacy_table(spark).drop("Rows", "UserSeeks"), INDEX_HISTORY.schema
        )


def test_legacy_file_rows_are_merged_without_duplicates(spark, fleet, store):
    base_row = {
        "server_id": 1,
        "database_id": 5,
        "file_id": 1,
        "file_location": "D:",
        "is_read_only": 0,
    }
    days_and_names = [(-9, "own"), (-9, "own"), (-8, None), (1, "also captured")]
    schema = FILE_HISTORY.schema.ddl.replace("boolean", "int").replace("load_run", "id")
    legacy_df = spark.createDataFrame(
        [
            {**base_row, "capture_date": day(capture_day), "file_name": name}
            for capture_day, name in days_and_names
        ],
        schema,
    )
    fleet.capture(1).database().file()
    loads.load_all_files(store, fleet.export())
    for _ in range(2):
        import_legacy_files(
            store,
            legacy_df.toDF(
                *(name.title().replace("_", "") for name in legacy_df.columns)
            ),
        )
    assert collect_sorted_rows(
        store.read(FILE_HISTORY), "capture_date", "file_name"
    ) == [(day(-9), "own"), (day(1), "data")]
    assert collect_sorted_rows(
        store.read(REJECTED_FILE_IMPORTS), "capture_date", "null_columns"
    ) == [(day(-8), "file_name")]
    assert store.versions() == [1, 2]


def test_statements_are_parsed_once_per_join_side(spark, fleet):
    fleet.capture(5).database().table("it's", columns=["R&D", "b"]).index(
        keys=["R&D", "b"]
    )
    legacy_df = conform_to_schema(
        build_legacy_table(spark, build_legacy_row(0, 4, seeks=40)),
        INDEX_HISTORY.schema,
    )
    rekeyed_df = assign_index_hash(
        legacy_df.selectExpr("*", "'first' AS own_row", "1L AS own_number"),
        fleet.export(),
    )
    assert get_physical_plan(rekeyed_df, "formatted").count("(?:INCLUDE ") == 2
    ((statement,),) = collect_sorted_rows(rekeyed_df, "create_statement")
    assert "([R&D] ASC, [b] ASC)" in statement
