"""Tests that named queries expressible in SQL match the reference schema and rows and use scalable plans."""

from pathlib import Path

import pytest

from fleetgauge.history.change_log import init_change_log
from fleetgauge.history.loads import stage_fleet
from fleetgauge.plans import named_queries
from fleetgauge.plans.changes import ROLLBACK_POINT
from fleetgauge.plans.specifications import (
    LAST_DELIVERY_READINGS_SQL,
    REPORT_READINGS_SQL,
    build_reference_sql,
)
from fleetgauge.plans.stored import STORE_QUERIES, query_store
from fleetgauge.sources.exports import Exports
from fleetgauge.sources.store import Snapshot, Store
from tests.comparison import assert_matches_sql, get_physical_plan

# For queries that write data, the reference SQL is named after the stored result.
STORED_RESULTS = {
    "load_all_index_metrics": "index_history",
    "load_index_metrics": "requested_index_history",
    "load_all_file_metrics": "file_history",
    "load_file_metrics": "requested_file_history",
    "merge_index_metrics": "merged_index_history",
    "append_file_metrics": "appended_file_history",
    "compact_file_history": "appended_file_history",
    "nightly_collection_run": "collection_runs",
    "quarantine_history_rows": "quarantined_rows",
    "export_index_scripts": "numbered_statements",
    "publish_reports": "report_sizes",
    "published_usage_totals": "index_usage_with_totals",
    "catch_up_excluded_databases": "history_with_exclusions",
    "stored_file_sizes": "current_file_sizes",
    "load_bucketed_exports": "index_history",
    "logged_usage_trend": "index_usage_trend",
    "logged_definition_history": "index_definition_history",
}
READINGS_SQL_BY_QUERY = {
    "reports_follow_loads": REPORT_READINGS_SQL,
    "refresh_published_reports": LAST_DELIVERY_READINGS_SQL,
}
PROPERTY_TESTED_QUERIES = {
    "approx_file_fullness_quantiles",
    "approx_weekly_indexes_read",
    "forecast_index_reads",
    "import_existing_history",
    "index_consolidation_plan",
    "index_workload_clusters",
    "predict_file_growth",
}
UNSCALABLE_OPERATORS = ["CartesianProduct", "NestedLoopJoin", "EvalPython"]


@pytest.mark.parametrize(
    "name", [name for name in named_queries() if name not in PROPERTY_TESTED_QUERIES]
)
def test_query_matches_reference_sql(spark, mixed_folder, written_plans, name):
    result_df = named_queries()[name](spark, mixed_folder)
    sql = READINGS_SQL_BY_QUERY.get(name) or build_reference_sql(
        STORED_RESULTS.get(name, name)
    )
    assert assert_matches_sql(result_df, sql, mixed_folder) > 0
    plans = "".join([*written_plans, get_physical_plan(result_df)])
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plans]


@pytest.fixture(scope="module")
def loaded(spark, mixed_folder, tmp_path_factory) -> Snapshot:
    """Return a store snapshot with the index history, file history and change log of all captures."""
    store = Store(spark, str(tmp_path_factory.mktemp("loaded")))
    init_change_log(store)
    with store.change() as txn:
        stage_fleet(txn, Exports(spark, mixed_folder))
    return txn.after


@pytest.mark.parametrize("name", STORE_QUERIES)
def test_store_query_matches_reference_sql_on_exports(loaded, mixed_folder, name):
    parameters = {"point_in_time": ROLLBACK_POINT} if name == "indexes_as_of" else {}
    assert (
        assert_matches_sql(
            query_store(loaded, name, **parameters),
            build_reference_sql(name),
            mixed_folder,
        )
        > 0
    )


def test_every_query_is_documented():
    query_docs = (Path(__file__).parents[1] / "docs" / "queries.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in named_queries() if f"| `{name}` |" not in query_docs] == []
