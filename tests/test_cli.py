"""End-to-end CLI tests, from loading exports to generating reports and scripts."""

import pytest

from fleetgauge.cli import main
from fleetgauge.history.tables import FILE_HISTORY, INDEX_HISTORY
from fleetgauge.streaming.servers import COLLECTION_HEALTH
from tests.comparison import collect_sorted_rows


def test_nightly_run_feeds_report_and_scripts(spark, fleet, store, tmp_path, capsys):
    fleet.capture(1).database().file().table().index("IX_B", 2, user_seeks=1).index(
        "IX_A", 3
    )
    report_path = str(tmp_path / "report")
    scripts_path = str(tmp_path / "scripts")
    main(
        ["nightly", fleet.export().folder, store.path, "--run-time", "2024-02-02 06:00"]
    )
    main(["report", "rarely_used_indexes", store.path, "--output", report_path])
    main(["export-scripts", store.path, scripts_path])
    assert "index_rows_inserted" in capsys.readouterr().out
    assert collect_sorted_rows(spark.read.parquet(report_path), "index_name") == [
        ("IX_A",)
    ]
    main(["print-script", scripts_path, "1", "Shop", "drop"])
    assert capsys.readouterr().out.splitlines() == [
        "DROP INDEX [IX_A] ON [Shop].[dbo].[Orders]",
        "DROP INDEX [IX_B] ON [Shop].[dbo].[Orders]",
    ]


def test_published_reports_refresh_after_nightly_streaming_and_single_database_loads(
    spark, fleet, store, tmp_path
):
    def collect_published_rows() -> list[tuple]:
        return collect_sorted_rows(
            spark.newSession().sql(
                "SELECT database_name, user_seeks FROM followed.active_index_metrics"
            )
        )

    def export_capture(day_num: int) -> str:
        capture = fleet.capture(day_num)
        for database_id, name in enumerate(["Crm", "Shop"], start=5):
            capture.database(name, database_id).table().index(user_seeks=day_num)
        return fleet.export().folder

    main(["publish", store.path, "followed", str(tmp_path / "reports")])
    assert collect_published_rows() == []
    main(["nightly", export_capture(1), store.path])
    assert collect_published_rows() == [("Crm", 1), ("Shop", 1)]
    main(
        [
            "stream",
            "index-history",
            export_capture(2),
            store.path,
            str(tmp_path / "checkpoint"),
            "--exclude",
            "CRM",
        ]
    )
    assert collect_published_rows() == [("Crm", 1), ("Shop", 2)]
    main(["load-indexes", export_capture(3), store.path, "--database", "crm"])
    assert collect_published_rows() == [("Crm", 3), ("Shop", 2)]
    assert len(list(tmp_path.glob("reports/active_index_metrics/*"))) == 3
    assert not list(tmp_path.glob("reports/current_file_sizes/*"))


def test_point_in_time_report_reads_change_log(spark, fleet, store, tmp_path):
    for day_num in (1, 2):
        fleet.capture(day_num).database().table().index(user_seeks=5 * day_num)
    main(["log-changes", fleet.export().folder, store.path])
    as_of_args = ["--parameters", '{"point_in_time": "2024-02-01"}']
    main(
        [
            "report",
            "indexes_as_of",
            store.path,
            *as_of_args,
            "--output",
            str(tmp_path / "then"),
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "then")), "index_name", "user_seeks"
    ) == [("IX_A", 5)]


def test_rollback_plan_requires_point_in_time(tmp_path):
    with pytest.raises(SystemExit, match="needs the parameter point_in_time"):
        main(["query", "index_rollback_plan", str(tmp_path)])


def test_loads_single_database(fleet, store):
    capture = fleet.capture(1)
    capture.database().file().table().index("PK", 1).index("IX", 2)
    capture.database("Other", 6).file().table().index("OTHER", 1)
    folder = fleet.export().folder
    main(
        [
            "load-indexes",
            folder,
            store.path,
            "--database",
            "shop",
            "--types",
            "ALL,-NONCLUSTERED",
        ]
    )
    main(["load-files", folder, store.path, "--database", "shop"])
    assert collect_sorted_rows(store.read(INDEX_HISTORY), "index_name") == [("PK",)]
    assert collect_sorted_rows(store.read(FILE_HISTORY), "database_name") == [("Shop",)]


def test_stream_reads_ingested_files(store, tmp_path):
    source_path = tmp_path / "server_info.csv"
    landing_path = str(tmp_path / "landed")
    source_path.write_text(
        "server_id,captured_at,server_start_time,exported_at\n1,2024-02-01,2024-01-01,2024-02-03\n"
    )
    main(["ingest", "csv", "server_info", str(source_path), landing_path])
    main(
        [
            "stream",
            "collection-health",
            landing_path,
            store.path,
            str(tmp_path / "checkpoint"),
        ]
    )
    assert collect_sorted_rows(
        store.read(COLLECTION_HEALTH), "captures", "max_delay_hours"
    ) == [(1, 48.0)]


def test_named_query_accepts_parameters(spark, fleet, tmp_path, capsys):
    fleet.capture(1).database().file(size=1000, used=400)
    output_path = str(tmp_path / "result")
    main(
        [
            "query",
            "autogrowth_projection",
            fleet.export().folder,
            "--parameters",
            '{"factor": 3}',
            "--output",
            output_path,
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(output_path), "target_pages", "growth_events"
    ) == [(1200, 1)]
    main(["queries"])
    assert "autogrowth_projection: The autogrowths" in capsys.readouterr().out


@pytest.mark.parametrize("command", ["query", "report"])
def test_unknown_parameter_error_lists_valid_parameters(tmp_path, command):
    with pytest.raises(
        SystemExit, match="no parameter percent; it has min_percent_free"
    ):
        main(
            [
                command,
                "low_space_episodes",
                str(tmp_path),
                "--parameters",
                '{"percent": 5}',
            ]
        )


def test_spark_settings_can_be_overridden(spark, store, configure):
    configure({"spark.sql.ui.explainMode": "simple"})
    main(["--set", "spark.sql.ui.explainMode=formatted", "unused-folders", store.path])
    assert spark.conf.get("spark.sql.ui.explainMode") == "formatted"


def test_missing_exports_exit_with_error_message(store, tmp_path):
    with pytest.raises(SystemExit, match="table server_info is missing"):
        main(["load-files", str(tmp_path), store.path])


def test_compacted_store_supports_reports_and_time_travel(
    spark, fleet, store, tmp_path
):
    for day_num in (1, 2):
        fleet.capture(day_num).database().file(1280, 512 * day_num)
        main(["load-files", fleet.export().folder, store.path])
    main(["compact", store.path])
    forecast_path = str(tmp_path / "forecast")
    first_version_path = str(tmp_path / "first")
    parameters = ["--parameters", '{"min_percent_free": 30}']
    main(
        [
            "report",
            "file_capacity_forecast",
            store.path,
            *parameters,
            "--output",
            forecast_path,
        ]
    )
    main(
        [
            "report",
            "file_history",
            store.path,
            "--version",
            "1",
            "--output",
            first_version_path,
        ]
    )
    assert collect_sorted_rows(
        spark.read.parquet(forecast_path), "used_mb_per_day", "low_space"
    ) == [(4.0, True)]
    assert (
        spark.read.parquet(first_version_path).count()
        == len(store.snapshot().folders(FILE_HISTORY))
        == 1
    )
    with pytest.raises(SystemExit, match="no table files; it has file_history"):
        main(["report", "files", store.path])
    with pytest.raises(SystemExit, match="no version 9"):
        main(["report", "file_history", store.path, "--version", "9"])
