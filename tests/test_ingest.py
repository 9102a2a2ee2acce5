"""Tests that text exports are ingested with the correct schema, without data loss or duplicates."""

import json
from datetime import datetime
from pathlib import Path

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from fleetgauge.history import loads
from fleetgauge.history.nightly import run_collection
from fleetgauge.history.tables import FILE_HISTORY, INDEX_HISTORY
from fleetgauge.sources.exports import ExportError, Exports
from fleetgauge.sources.ingest import (
    UNREADABLE_LINES,
    ingest_csv,
    ingest_json,
    ingest_parquet,
    read_csv,
    with_completeness,
)
from fleetgauge.sources.schemas import CAPTURED_TABLES
from tests.comparison import collect_sorted_rows
from tests.fleets import day

HEADER = "server_id,captured_at,database_id,file_id,physical_name"

# This timestamp falls in the DST gap, so it does not exist in the tests' time zone.
CAPTURED_AT = datetime(2024, 3, 10, 2, 30, 0, 123456)

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " a ",
    '"',
    '""',
    "a,b",
    "\\",
    '\\"',
    "\r",
    "\n",
    "a\r\nb",
    "#",
    "null",
    "\\N",
    "📦",
]


@pytest.fixture
def landing(spark, tmp_path) -> Exports:
    """Return an empty landing zone for ingested tables."""
    return Exports(spark, str(tmp_path / "landed"))


def write_lines(path: Path, *lines: str, end: str = "\n") -> str:
    """Write a UTF-8 file without newline translation and return its path."""
    path.write_bytes("".join(line + end for line in lines).encode())
    return str(path)


def build_csv_line(file_id: int, physical_name: str | None) -> str:
    """Serialize a ``master_files`` row as CSV."""
    field = (
        "" if physical_name is None else '"' + physical_name.replace('"', '""') + '"'
    )
    return f"1,{CAPTURED_AT},5,{file_id},{field}"


def build_json_line(file_id: int, **overrides) -> str:
    """Serialize a ``master_files`` row as JSON."""
    return json.dumps(
        {
            "server_id": 1,
            "captured_at": str(CAPTURED_AT),
            "database_id": 5,
            "file_id": file_id,
            **overrides,
        }
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"], ids=["lf", "crlf"])
@settings(max_examples=4, deadline=None, database=None)
@given(texts=st.lists(st.none() | st.text(' ,"\\\r\n\t#aé'), min_size=100))
@example(texts=[*EDGE_CASE_TEXTS, "x" * 100_000])
def test_csv_round_trip_preserves_arbitrary_text(
    spark, tmp_path_factory, line_end, texts
):
    lines = [build_csv_line(file_id, text) for file_id, text in enumerate(texts)]
    path = write_lines(
        tmp_path_factory.mktemp("csv") / "a.csv", HEADER, *lines, end=line_end
    )
    expected = [
        (1, CAPTURED_AT, 5, file_id, text) for file_id, text in enumerate(texts)
    ]
    assert (
        collect_sorted_rows(
            read_csv(spark, "master_files", path, crlf=line_end == "\r\n")
        )
        == expected
    )


def test_deduplicates_within_and_across_batches(landing, tmp_path):
    first_path = write_lines(
        tmp_path / "a.csv",
        HEADER,
        build_csv_line(1, "a"),
        build_csv_line(1, "a"),
        build_csv_line(2, None),
    )
    second_path = write_lines(
        tmp_path / "b.csv", HEADER, build_csv_line(2, None), build_csv_line(3, "")
    )
    ingest_csv(landing, "master_files", first_path)
    ingested_df = ingest_csv(landing, "master_files", second_path)
    assert collect_sorted_rows(ingested_df, "file_id", "physical_name") == [
        (1, "a"),
        (2, None),
        (3, ""),
    ]


def test_ingest_is_idempotent_with_nullable_key_columns(landing, tmp_path):
    header = "server_id,captured_at,destination_database_name,restore_date"
    path = write_lines(
        tmp_path / "a.csv", header, f"1,{CAPTURED_AT},,", f"1,{CAPTURED_AT},Shop,"
    )
    ingest_csv(landing, "restore_history", path)
    assert ingest_csv(landing, "restore_history", path).count() == 2


# These files are synthetic and deliberately malformed.
@pytest.mark.parametrize(
    ("lines", "complaint"),
    [
        (
            [
                HEADER.replace("database_id,file_id", "file_id,database_id"),
                build_csv_line(1, "a"),
            ],
            "header",
        ),
        ([HEADER + ",extra", build_csv_line(1, "a") + ",x"], "header"),
        ([HEADER.removesuffix(",physical_name"), f"1,{CAPTURED_AT},5,1"], "header"),
        ([HEADER, "1,yesterday,5,1,a"], "malformed"),
        ([HEADER, f"one,{CAPTURED_AT},5,1,a"], "malformed"),
        ([HEADER, build_csv_line(1, "a") + ",x"], "malformed"),
        ([HEADER + "\r", build_csv_line(1, "a") + "\r"], "header"),
        ([HEADER, f"1,{CAPTURED_AT},5,,a"], "lacks a required value"),
    ],
)
def test_one_invalid_csv_file_fails_entire_batch(landing, tmp_path, lines, complaint):
    write_lines(tmp_path / "good.csv", HEADER, build_csv_line(1, "a"))
    write_lines(tmp_path / "other.csv", *lines)
    with pytest.raises(Exception, match=complaint):
        ingest_csv(landing, "master_files", str(tmp_path / "*.csv"))
    assert not landing.has("master_files")


def test_malformed_json_lines_are_quarantined_verbatim(landing, tmp_path):
    # These lines are synthetic and deliberately malformed.
    malformed_lines = [
        build_json_line(3, physical_name="cut")[:-6],
        build_json_line(4)[:-1],
        build_json_line(5) + build_json_line(6)[:20],
        build_json_line(7, database_id=None),
        build_json_line(8, captured_at="yesterday"),
        build_json_line(2**63),
        f"[{build_json_line(9)}]",
        " not json ",
    ]
    valid_lines = [
        build_json_line(1, physical_name="a\r\n📦"),
        build_json_line(2**63 - 1),
        build_json_line(2**63 - 1) + " ",
        "",
    ]
    path = write_lines(tmp_path / "a.json", *malformed_lines, *valid_lines)
    for _ in range(2):
        ingested_df = ingest_json(landing, "master_files", path)
        assert collect_sorted_rows(ingested_df) == [
            (1, CAPTURED_AT, 5, 1, "a\r\n📦"),
            (1, CAPTURED_AT, 5, 2**63 - 1, None),
        ]
        quarantined_df = landing.spark.read.parquet(landing.path(UNREADABLE_LINES))
        assert collect_sorted_rows(quarantined_df, "table_name", "line") == [
            ("master_files", line) for line in sorted(malformed_lines)
        ]


@pytest.mark.parametrize("is_scheduled", [True, False], ids=["nightly", "by hand"])
def test_incremental_load_of_ingested_tables_reads_only_new_partitions(
    spark, fleet, landing, store, is_scheduled
):
    for day_num in (1, 2):
        fleet.capture(day_num).restore("Shop", day(0)).database().file().table().index(
            user_seeks=day_num
        )
    source_exports = fleet.export()
    for table in CAPTURED_TABLES:
        ingest_parquet(landing, table, source_exports.path(table))
    run_collection(spark, landing.folder, store.path, day(1))
    # A manual load also checks for previously excluded databases, which requires a full scan of two small tables.
    full_scan_tables = (
        {"server_info"}
        if is_scheduled
        else {"server_info", "server_databases", "restore_history"}
    )
    # Deliberately overwrite the first day's files with invalid bytes so that any attempt to read them fails.
    for table in set(CAPTURED_TABLES) - full_scan_tables:
        (first_day_file,) = Path(landing.path(table)).glob("*=2024-02-01/*.parquet")
        first_day_file.write_bytes(b"not Parquet")
    if is_scheduled:
        run_collection(spark, landing.folder, store.path, day(2))
    else:
        loads.load_all_indexes(store, landing)
        loads.load_all_files(store, landing)
    assert collect_sorted_rows(
        store.read(INDEX_HISTORY), "user_seeks", "index_metrics_checks"
    ) == [(2, 2)]
    assert store.read(FILE_HISTORY).count() == 2


def test_empty_ingested_table_passes_validation(landing, tmp_path):
    assert ingest_csv(
        landing, "master_files", write_lines(tmp_path / "a.csv", HEADER)
    ).isEmpty()
    landing.check("master_files")


def test_detects_column_missing_only_from_latest_partition(landing, tmp_path):
    ingested_df = ingest_csv(
        landing,
        "master_files",
        write_lines(tmp_path / "a.csv", HEADER, build_csv_line(1, "a")),
    )
    landing.check("master_files")
    ingested_df.drop("physical_name").write.parquet(
        f"{landing.path('master_files')}/capture_day=2024-03-11"
    )
    with pytest.raises(
        ExportError, match="master_files.physical_name should be string but is missing"
    ):
        landing.check("master_files")


def test_unpartitioned_table_keeps_its_layout(fleet, tmp_path):
    fleet.capture(1).database().file(file_id=1)
    ingested_df = ingest_csv(
        fleet.export(),
        "master_files",
        write_lines(tmp_path / "a.csv", HEADER, build_csv_line(2, "a")),
    )
    assert collect_sorted_rows(ingested_df, "file_id") == [(1,), (2,)]


def test_rejects_parquet_with_mismatched_schema(fleet, landing):
    with pytest.raises(
        ExportError, match="physical_name should be string but is missing"
    ):
        ingest_parquet(landing, "master_files", fleet.export().path("database_files"))


def test_flags_rows_by_capture_completeness(fleet):
    fleet.capture(1).database().file(file_id=1)
    fleet.capture(2, is_complete=False).database().file(file_id=2)
    exports = fleet.export()
    flagged_df = with_completeness(exports.raw("master_files"), exports)
    assert collect_sorted_rows(flagged_df, "file_id", "is_complete") == [
        (1, True),
        (2, False),
    ]
