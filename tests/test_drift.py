"""Schema drift tests: a missing column or required value in any daily partition fails the load that needs it.

All corrupt data in this module is synthetic.
"""

from collections.abc import Callable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fleetgauge.cli import main
from fleetgauge.history import loads
from fleetgauge.history.change_log import log_changes, init_change_log
from fleetgauge.history.nightly import collect
from fleetgauge.history.tables import FILE_HISTORY, INDEX_HISTORY
from fleetgauge.sources import drift
from fleetgauge.sources.exports import ExportError, Exports
from fleetgauge.sources.schemas import CAPTURED_TABLES, EXPORT_SCHEMAS
from fleetgauge.streaming.feeds import run_available_now, read_export_stream
from fleetgauge.streaming.usage import LIFETIME_USAGE, lifetime_usage_writer
from tests.comparison import collect_sorted_rows
from tests.fleets import day


def corrupt_last_file(
    exports: Exports,
    table: str,
    day_num: int,
    transform: Callable[[pa.Table], pa.Table],
) -> Callable[[], None]:
    """Apply ``transform`` to the last file in a daily partition and return a function that restores the file."""
    file_path = max(
        Path(exports.path(table), f"capture_day={day(day_num).date()}").iterdir()
    )
    original_table = pq.ParquetFile(file_path).read()
    pq.write_table(transform(original_table), file_path)
    return lambda: pq.write_table(original_table, file_path)


def make_null_transform(*columns: str) -> Callable[[pa.Table], pa.Table]:
    def nullify_columns(arrow_table: pa.Table) -> pa.Table:
        null_arrays = {
            name: pa.nulls(len(arrow_table), arrow_table[name].type) for name in columns
        }
        return pa.table(
            {
                name: null_arrays.get(name, arrow_table[name])
                for name in arrow_table.column_names
            }
        )

    return nullify_columns


@pytest.fixture
def exports(fleet) -> Exports:
    """Return valid exports for days 1 to 3, partitioned by day."""
    for day_num in (1, 2, 3):
        fleet.capture(day_num).restore("Shop", day(-1)).database().file().table().index(
            user_seeks=day_num
        )
    return fleet.export(by_day=True)


def get_fault_subjects(exports: Exports) -> set[str]:
    return {fault.subject for fault in drift.faults(exports, CAPTURED_TABLES)}


def test_missing_column_in_older_partition_blocks_commit_until_repaired(exports, store):
    restore_file = corrupt_last_file(
        exports,
        "index_usage",
        2,
        lambda arrow_table: arrow_table.drop_columns("user_seeks"),
    )
    collect(store, exports, day(1))
    with pytest.raises(
        ExportError,
        match="index_usage.user_seeks should be bigint but is missing on 2024-02-02",
    ):
        collect(store, exports, day(9))
    assert store.versions() == [1]
    restore_file()
    corrupt_last_file(exports, "index_usage", 1, make_null_transform("user_seeks"))
    collect(store, exports, day(9))
    assert collect_sorted_rows(
        store.read(INDEX_HISTORY), "user_seeks", "index_metrics_checks"
    ) == [(3, 3)]
    assert store.read(FILE_HISTORY).count() == 3


def test_null_in_required_column_fails_every_load_type(exports, store):
    corrupt_last_file(exports, "database_files", 2, make_null_transform("size_pages"))
    corrupt_last_file(exports, "index_usage", 2, make_null_transform("user_updates"))
    for column, load_fn, *args in [
        ("database_files.size_pages", loads.load_all_files),
        ("database_files.size_pages", loads.load_database_files, "Shop"),
        ("index_usage.user_updates", loads.load_all_indexes),
        ("index_usage.user_updates", loads.load_database_indexes, "Shop"),
        ("index_usage.user_updates", log_changes),
    ]:
        with pytest.raises(
            ExportError,
            match=f"{column} is null or missing in 1 rows, first on 2024-02-02",
        ):
            load_fn(store, exports, *args)
    assert store.versions() == []


def test_every_required_column_of_every_table_is_checked(exports):
    assert get_fault_subjects(exports) == set()
    expected = set()
    for table in CAPTURED_TABLES:
        server_id, captured_at, *other_columns = EXPORT_SCHEMAS[table].required
        if table == "server_info":
            corrupt_last_file(
                exports,
                table,
                3,
                make_null_transform(server_id, captured_at, *other_columns),
            )
        else:
            corrupt_last_file(exports, table, 1, make_null_transform(*other_columns))
            corrupt_last_file(
                exports, table, 2, make_null_transform(server_id, captured_at)
            )
        expected |= {
            f"{table}.{column}" for column in (server_id, captured_at, *other_columns)
        }
    assert get_fault_subjects(exports.refreshed()) == expected


def test_detects_column_missing_from_one_file_in_partition(fleet, exports):
    fleet.capture(2, server=2).database().table().index(user_seeks=1)
    fleet.export(by_day=True)
    corrupt_last_file(
        exports,
        "index_usage",
        2,
        lambda arrow_table: arrow_table.drop_columns("user_scans"),
    )
    assert get_fault_subjects(exports) == {"index_usage.user_scans"}


def test_reports_type_mismatch_and_missing_nullable_column(exports):
    corrupt_last_file(
        exports,
        "database_files",
        1,
        lambda arrow_table: arrow_table.drop_columns("space_used"),
    )
    corrupt_last_file(
        exports,
        "db_indexes",
        2,
        lambda arrow_table: arrow_table.drop_columns("type_code").append_column(
            "type_code", [["2"]]
        ),
    )
    with pytest.raises(
        SystemExit,
        match="type_code should be int but is string on 2024-02-02.*space_used .* missing",
    ):
        main(["check-exports", exports.folder])


def test_ignores_reordered_columns_and_corruption_in_incomplete_captures(
    fleet, exports
):
    fleet.capture(4, server=2)
    fleet.capture(4, is_complete=False).database().file().table().index(user_seeks=4)
    fleet.export(by_day=True)
    corrupt_last_file(
        exports,
        "index_usage",
        4,
        lambda arrow_table: arrow_table.drop_columns("user_seeks"),
    )
    corrupt_last_file(exports, "database_files", 4, make_null_transform("size_pages"))
    corrupt_last_file(
        exports,
        "index_usage",
        2,
        lambda arrow_table: arrow_table.select(
            arrow_table.column_names[::-1]
        ).append_column("new", [[1]]),
    )
    assert get_fault_subjects(exports) == set()


def test_null_export_time_fails_instead_of_deferring_capture(exports, store):
    corrupt_last_file(exports, "server_info", 2, make_null_transform("exported_at"))
    with pytest.raises(ExportError, match="server_info.exported_at"):
        collect(store, exports, day(0))


def test_stream_fails_on_corrupt_file_and_resumes_after_repair(
    spark, exports, store, tmp_path
):
    def run_stream() -> None:
        usage_df = read_export_stream(spark, "index_usage", exports.path("index_usage"))
        run_available_now(
            lifetime_usage_writer(usage_df, store, exports),
            str(tmp_path / "checkpoint"),
        )

    restore_file = corrupt_last_file(
        exports,
        "index_usage",
        2,
        lambda arrow_table: arrow_table.drop_columns("user_seeks"),
    )
    with pytest.raises(
        StreamingQueryException,
        match="index_usage.user_seeks is null or missing in .*2024-02-02",
    ):
        run_stream()
    assert store.versions() == []
    restore_file()
    run_stream()
    assert collect_sorted_rows(store.read(LIFETIME_USAGE), "total_user_seeks") == [(3,)]


def test_null_checks_are_pushed_down_to_skip_valid_files(exports):
    null_counts_df = (
        drift._find_required_nulls(exports, "index_usage").groupBy("column").count()
    )
    assert null_counts_df.collect() == []
    leaf_nodes = (
        null_counts_df._jdf.queryExecution().executedPlan().inputPlan().collectLeaves()
    )
    pushed_filters = [
        leaf_nodes.apply(i).metadata().apply("PushedFilters")
        for i in range(leaf_nodes.size())
    ]
    (counter_filters,) = (
        filters for filters in pushed_filters if "IsNull(user_seeks)" in filters
    )
    assert "captured_at" not in counter_filters


@pytest.mark.parametrize(
    ("table", "column"),
    [("index_usage", "user_seeks"), ("database_files", "size_pages")],
)
def test_rejected_run_writes_no_history_or_change_log(
    fleet, store, tmp_path, table, column
):
    fleet.capture(1).database().file().table().index(user_seeks=1)
    exports = fleet.export(by_day=True)

    def nullify_column(arrow_table: pa.Table) -> pa.Table:
        return arrow_table.drop_columns(column).append_column(
            column, pa.nulls(len(arrow_table), arrow_table[column].type)
        )

    corrupt_last_file(exports, table, 1, nullify_column)
    init_change_log(store)
    with pytest.raises(ExportError, match=f"{table}.{column}"):
        collect(store, exports, day(3))
    assert [folder.name for folder in (tmp_path / "store").iterdir()] == ["_versions"]
