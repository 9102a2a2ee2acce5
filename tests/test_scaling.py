"""Tests that query plans scale to a large fleet."""

import re

import pytest
from pyspark.sql import functions as F

from fleetgauge.analyses import redundancy
from fleetgauge.catalog.databases import get_all_databases
from fleetgauge.catalog.definitions import get_table_indexes
from fleetgauge.history.records import (
    index_history,
    build_index_history_without_metrics,
)
from fleetgauge.operators import joins, ranking
from fleetgauge.plans import catalog, design, named_queries, reports, storage, usage
from fleetgauge.plans.specifications import build_reference_sql
from fleetgauge.sources import timeline
from fleetgauge.sources.exports import Exports
from tests.comparison import (
    assert_matches_sql,
    get_max_row_metric,
    get_physical_plan,
    collect_sorted_rows,
)

# The JVM does not JIT-compile methods larger than this.
MAX_COMPILED_METHOD_BYTES = 8000

# Lower the AQE thresholds so that a key with a few thousand rows counts as skewed.
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
}


def test_skewed_key_is_split_when_joined_to_its_own_aggregate(spark, configure):
    configure(LOW_SKEW_THRESHOLD_CONF)
    skewed_df = spark.range(0, 20_000, numPartitions=8).withColumn(
        "key", F.least("id", F.lit(20))
    )
    joined_df = joins.join_skewed(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.collect()) == 20_000
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.fixture
def giant(fleet, configure) -> Exports:
    """Return exports for one server with a single database of 100,000 tables."""
    configure({**LOW_SKEW_THRESHOLD_CONF, "spark.sql.files.maxPartitionBytes": "1m"})
    fleet.capture(1).database().table(object_id=0).index()
    exports = fleet.export()
    for table in ("db_objects", "db_indexes"):
        extra_df = exports.raw(table).withColumn(
            "object_id", F.expr("explode(sequence(1L, 99999L))")
        )
        extra_df.repartition(4).write.mode("append").parquet(exports.path(table))
    return exports


def test_large_database_uses_skew_join(giant):
    indexes_df = get_table_indexes(giant, get_all_databases(giant)).select(
        "database_name"
    )
    assert len(indexes_df.collect()) == 100_000
    assert "skew=true" in get_physical_plan(indexes_df)


def test_large_server_uses_skew_join_when_captures_exceed_broadcast_limit(
    giant, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    tables_df = giant.timeline.condense(giant.raw("db_objects")).select("seen")
    assert len(tables_df.collect()) == 100_000
    assert "skew=true" in get_physical_plan(tables_df)


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("index_usage_trend", "index_usage"),
        ("file_growth_history", "database_files"),
        ("index_partition_sizes", "index_partitions"),
        ("index_create_statements", "index_columns"),
    ],
)
def test_heavily_duplicated_rows_are_deduplicated_before_shuffle(
    spark, fleet, name, table
):
    fleet.capture(1).database().file().table(columns="a").index(user_seeks=3)
    exports = fleet.export()
    duplicates_df = exports.raw(table).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), F.lit(2 * ranking.SKEW_THRESHOLD_ROWS)))
    )
    duplicates_df.drop("copy").write.mode("append").parquet(exports.path(table))
    fleet.capture(2).database().file(2560).table(columns="a").index(user_seeks=5)
    exports = fleet.export()
    assert exports.raw(table, allow_floods=False).count() == 2
    result_df = named_queries()[name](spark, exports.folder)
    assert assert_matches_sql(result_df, build_reference_sql(name), exports.folder) == 2
    assert 0 < get_max_row_metric(result_df, "shuffleRecordsWritten") < 10


def test_databases_of_skewed_capture_are_ranked_in_slices(spark, fleet):
    fleet.capture(1).database("Tenant", 0)
    exports = fleet.export()
    ids = F.explode(
        F.sequence(F.lit(1).cast("long"), F.lit(3 * ranking.SKEW_THRESHOLD_ROWS // 2))
    )
    extra_df = exports.raw("server_databases").withColumn("database_id", ids)
    named_df = extra_df.withColumn(
        "database_name",
        F.expr("concat(if(database_id % 2 = 0, 'T', 't'), database_id % 1001)"),
    )
    named_df.write.mode("append").parquet(exports.path("server_databases"))
    worklist_df = catalog.database_worklist(spark, exports.folder)
    assert (
        assert_matches_sql(
            worklist_df, build_reference_sql("database_worklist"), exports.folder
        )
        > ranking.SKEW_THRESHOLD_ROWS
    )
    assert "_slice" in get_physical_plan(worklist_df)


def test_few_duplicates_do_not_add_a_shuffle(fleet):
    for _ in range(3):
        fleet.capture(1).database().file()
        exports = fleet.export()
    files_df = exports.raw("database_files", allow_floods=False)
    assert files_df.count() == 3
    assert "Exchange" not in get_physical_plan(files_df)


def test_shared_index_keys_do_not_cause_join_explosion(fleet):
    unique_columns = [f"c{i}" for i in range(2000)]
    table = (
        fleet.capture(1).database().table(columns=["key", "shared", *unique_columns])
    )
    for index_id, column in enumerate(unique_columns, start=3):
        table.index(column, index_id, ["key"], ["shared", column])
    table.index("WIDE", 2, ["key", "c7"], ["shared", "c9"])
    covered_df = redundancy.find_covered_indexes(fleet.export()).select(
        "index_name", "covering_index_name"
    )
    assert collect_sorted_rows(covered_df) == [("c7", "WIDE"), ("c9", "WIDE")]
    assert get_max_row_metric(covered_df, "numOutputRows") < 5 * len(unique_columns)


def test_scans_push_down_time_filter_and_prune_columns(spark, mixed_folder, configure):
    configure({"spark.sql.maxMetadataStringLength": "10000"})
    plan = get_physical_plan(design.fleet_index_verdicts(spark, mixed_folder))
    (scan,) = [
        line
        for line in plan.splitlines()
        if "FileScan" in line and "index_usage.parquet" in line
    ]
    assert "GreaterThanOrEqual(captured_at" in scan
    assert "user_seeks" in scan and "system_seeks" not in scan


def test_usage_trend_shuffles_indexes_once(spark, mixed_folder):
    shuffles = re.findall(
        r"Exchange hashpartitioning\(.*",
        get_physical_plan(usage.index_usage_trend(spark, mixed_folder)),
    )
    assert len([shuffle for shuffle in shuffles if "index_id" in shuffle]) == 1


def test_index_versions_are_identified_and_aggregated_with_one_shuffle(
    spark, mixed_folder
):
    plan = get_physical_plan(
        build_index_history_without_metrics(Exports(spark, mixed_folder))
    )
    assert plan.count("Exchange hashpartitioning(index_hash") == 1


def test_usage_totals_use_one_shuffle_and_at_most_one_broadcast(spark, mixed_folder):
    totals_df = reports.index_usage_with_totals(spark, mixed_folder)
    totals_df.collect()
    final_plan, _ = get_physical_plan(totals_df).split("== Initial Plan ==")
    assert final_plan.count("Exchange hashpartitioning(index_hash") == 1
    assert final_plan.count("- BroadcastExchange") <= 1


def test_catalogs_are_partially_aggregated_before_first_shuffle(spark, mixed_folder):
    stages = get_physical_plan(
        catalog.index_create_statements(spark, mixed_folder)
    ).split("Exchange")
    scan_stages = [
        stage
        for stage in stages
        if re.search(r"FileScan parquet \[[^]]*object_id", stage)
    ]
    assert len(scan_stages) == 5
    assert all("partial_bit_or" in stage for stage in scan_stages)


def test_file_readings_are_shuffled_once(spark, mixed_folder):
    plan = get_physical_plan(storage.file_growth_history(spark, mixed_folder))
    plan_above_scan, scan = plan.split("FileScan parquet")[:2]
    assert "size_pages" in scan
    assert plan_above_scan.count("Exchange") == 1


@pytest.mark.parametrize(
    "query",
    [catalog.index_observations, reports.index_scripts, design.reclaimable_space],
)
def test_generated_code_stays_below_jit_limit(spark, mixed_folder, configure, query):
    configure({"spark.sql.adaptive.enabled": "false"})
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)",
        get_physical_plan(query(spark, mixed_folder), "codegen"),
    )
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


@pytest.mark.parametrize(
    "name",
    ["rarely_used_indexes", "dropped_index_recovery", "table_read_write_profile"],
)
def test_results_match_with_broadcast_disabled(
    spark, mixed_folder, configure, monkeypatch, name
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
    result_df = named_queries()[name](spark, mixed_folder)
    assert_matches_sql(result_df, build_reference_sql(name), mixed_folder)
    assert "Broadcast" not in get_physical_plan(result_df)


def test_older_captures_are_prefiltered_when_latest_captures_exceed_broadcast_limit(
    spark, fleet, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 40)
    num_servers = 300
    for server in range(1, num_servers + 1):
        for capture_day in range(1, min(server, 20) + 1):
            fleet.capture(capture_day, server=server).database().file(128 * capture_day)
    exports = fleet.export()
    assert exports.newest().sieve.words.count() <= joins.MAX_BROADCAST_ROWS
    result_df = storage.file_growth_headroom(spark, exports.folder)
    assert (
        assert_matches_sql(
            result_df, build_reference_sql("file_growth_headroom"), exports.folder
        )
        == num_servers
    )
    assert get_max_row_metric(result_df, "shuffleRecordsWritten") < 1.5 * num_servers


@pytest.mark.parametrize(
    "name",
    [
        "database_lifecycle_events",
        "file_setting_history",
        "index_definition_history",
        "index_lifecycle_events",
        "index_lineage",
        "index_rollback_plan",
        "index_usage_with_totals",
    ],
)
def test_results_match_when_history_spans_many_blocks(
    spark, mixed_folder, monkeypatch, name
):
    monkeypatch.setattr(timeline, "BLOCK_SIZE", 3)
    assert (
        assert_matches_sql(
            named_queries()[name](spark, mixed_folder),
            build_reference_sql(name),
            mixed_folder,
        )
        > 0
    )


def test_single_night_plan_produces_same_history(spark, mixed_folder, monkeypatch):
    monkeypatch.setattr(timeline, "MIN_REPEATS", 1000)
    history_df = index_history(Exports(spark, mixed_folder))
    assert "table_columns" in str(history_df.inputFiles())
    assert (
        assert_matches_sql(
            history_df, build_reference_sql("index_history"), mixed_folder
        )
        > 0
    )


def test_single_night_plan_avoids_shuffling_statements_and_stays_below_jit_limit(
    spark, mixed_folder, monkeypatch, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    monkeypatch.setattr(timeline, "MIN_REPEATS", 1000)
    history_df = index_history(Exports(spark, mixed_folder))
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput.*", get_physical_plan(history_df, "formatted")
    )
    assert shuffle_inputs and not re.search(
        "statement|index_hash", "".join(shuffle_inputs)
    )
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_physical_plan(history_df, "codegen")
    )
    assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES


def test_empty_capture_selection_returns_no_rows(spark, mixed_folder):
    exports = Exports(spark, mixed_folder)
    assert (
        exports.of_captures(exports.captures().limit(0)).clean("db_indexes").isEmpty()
    )


@pytest.mark.parametrize("narrow", [Exports.focus, Exports.restrict])
def test_large_filter_key_set_is_neither_broadcast_nor_shuffled(giant, narrow):
    keys_df = (
        giant.raw("db_objects")
        .where("object_id < 30000")
        .select("server_id", "captured_at", "object_id")
    )
    indexes_df = narrow(giant, keys_df).raw("db_indexes")
    assert indexes_df.where("object_id < 30000").count() == 30_000
    assert indexes_df.count() < 33_000
    assert "db_objects" not in str(indexes_df.inputFiles())
    assert "Exchange hashpartitioning" not in get_physical_plan(indexes_df)
