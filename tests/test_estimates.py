"""Tests that sketches stay within their error bounds and models beat their baselines on holdout data."""

from datetime import timedelta

import numpy as np
import pytest

from fleetgauge.plans import storage, usage
from tests.comparison import assert_same_rows, connect_duckdb, collect_sorted_rows

PREDICTIONS = {
    storage.predict_file_growth: "did_grow",
    usage.forecast_index_reads: "actual_rate",
}


@pytest.fixture(params=["large", "awkward"])
def folder(request, samples, mixed_folder) -> str:
    """Return the path to a dataset large enough to make sketches approximate, or to a small one of edge cases."""
    return str(samples / "sf0.1") if request.param == "large" else mixed_folder


def test_fullness_quantile_rank_error_is_within_half_a_percent(spark, folder):
    exact_result = connect_duckdb(folder).sql(
        """SELECT captured_at::DATE, type_desc, list(space_used / size_pages)
        FROM (SELECT DISTINCT * FROM database_files) SEMI JOIN server_info USING (server_id, captured_at)
        WHERE size_pages > 0 AND space_used IS NOT NULL GROUP BY ALL"""
    )
    groups = {
        (capture_day, file_type): np.array(values)
        for capture_day, file_type, values in exact_result.fetchall()
    }
    estimates = storage.approx_file_fullness_quantiles(spark, folder).collect()
    assert len(estimates) == len(groups)
    for row in estimates:
        values = groups[row.capture_day, row.file_type]
        assert row.readings == len(values)
        for quantile, estimate in [(0.5, row.p50), (0.9, row.p90), (0.99, row.p99)]:
            assert estimate in values
            assert (values < estimate).sum() <= (quantile + 0.005) * len(values) + 1
            assert (values <= estimate).sum() >= (quantile - 0.005) * len(values) - 1


def test_approx_distinct_index_counts_are_within_five_percent(spark, folder):
    exact_result = connect_duckdb(folder).sql(
        """SELECT date_trunc('week', read_at)::DATE AS week_start, server_id,
                  count(DISTINCT (server_id, database_id, object_id, index_id))
        FROM (SELECT *, unnest([last_user_seek, last_user_scan, last_user_lookup]) AS read_at
              FROM index_usage SEMI JOIN server_info USING (server_id, captured_at))
        WHERE read_at IS NOT NULL GROUP BY GROUPING SETS ((week_start, server_id), (week_start))"""
    )
    exact_counts = {
        (week, server): count for week, server, count in exact_result.fetchall()
    }
    estimates = usage.approx_weekly_indexes_read(spark, folder).collect()
    assert {
        (week, server): count for week, server, count in estimates
    } == pytest.approx(exact_counts, rel=0.05, abs=3)


@pytest.mark.parametrize(("sample", "least_area"), [("sf0.01", 0.7), ("sf0.1", 0.85)])
def test_file_growth_model_meets_minimum_auc(spark, samples, sample, least_area):
    predictions_pdf = storage.predict_file_growth(
        spark, str(samples / sample)
    ).toPandas()
    positive_scores, negative_scores = (
        predictions_pdf.growth_probability[predictions_pdf.did_grow == label].to_numpy()
        for label in (True, False)
    )
    roc_auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
    assert predictions_pdf.growth_probability.between(0, 1).all()
    assert roc_auc >= least_area


def test_forecast_beats_last_rate_baseline(spark, samples):
    forecast_pdf = usage.forecast_index_reads(spark, str(samples / "sf0.01")).toPandas()
    log_rates = np.log1p(forecast_pdf[["last_rate", "predicted_rate"]])
    msle = (log_rates.sub(np.log1p(forecast_pdf.actual_rate), axis=0) ** 2).mean()
    assert msle.predicted_rate <= 0.9 * msle.last_rate


@pytest.mark.parametrize("query", PREDICTIONS)
def test_holdout_data_does_not_leak_into_predictions(spark, mixed_folder, fleet, query):
    fleet.add_folder(mixed_folder)
    cutoff = max(row["captured_at"] for row in fleet.rows["server_info"]) - timedelta(
        days=7
    )
    for table, column in [
        ("database_files", "size_pages"),
        ("index_usage", "user_seeks"),
    ]:
        for row in fleet.rows[table]:
            if row["captured_at"] > cutoff:
                row[column] = row[column] * 3 + 1000
    original_df = query(spark, mixed_folder)
    perturbed_df = query(spark, fleet.export().folder)
    label_column = PREDICTIONS[query]
    assert collect_sorted_rows(original_df, label_column) != collect_sorted_rows(
        perturbed_df, label_column
    )
    assert_same_rows(
        perturbed_df.drop(label_column).collect(),
        original_df.drop(label_column).collect(),
    )
    assert all(0 <= row[-1] < np.inf for row in original_df.collect())


@pytest.mark.parametrize(
    "capture_days", [[1, 9], [1, 2, 9, 10, 18]], ids=["no examples", "one outcome"]
)
@pytest.mark.parametrize("query", PREDICTIONS)
def test_degenerate_training_data_still_yields_predictions(
    spark, fleet, query, capture_days
):
    for day_num in capture_days:
        fleet.capture(day_num).database().file(used=None).table().index()
    ((*_, prediction),) = query(spark, fleet.export().folder).collect()
    assert prediction == pytest.approx(0)


def test_workload_clusters_are_compact_and_converged(spark, samples):
    clusters_pdf = usage.index_workload_clusters(
        spark, str(samples / "sf0.01")
    ).toPandas()
    features = clusters_pdf.filter(like="_level")
    centroids = features.groupby(clusters_pdf.cluster_id).mean()
    assigned_sq_dist = (
        (features.to_numpy() - centroids.loc[clusters_pdf.cluster_id].to_numpy()) ** 2
    ).sum(axis=1)
    nearest_sq_dist = (
        ((features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .min(axis=1)
    )
    assert set(clusters_pdf.cluster_id) <= set(range(6))
    assert np.isclose(assigned_sq_dist, nearest_sq_dist).mean() >= 0.95
    assert (
        assigned_sq_dist.sum()
        <= ((features - features.mean()) ** 2).to_numpy().sum() / 2
    )


def test_workload_levels_are_log_daily_rates_since_restart(spark, fleet):
    fleet.capture(2).database().table().index(
        "BUSY", 2, user_seeks=18, user_scans=-5
    ).index("A", 3).index("B", 4)
    fleet.capture(2, started=2, server=2).database().table().index("JUST_STARTED")
    clusters_df = usage.index_workload_clusters(spark, fleet.export().folder)
    busy_row, idle_row_a, idle_row_b = collect_sorted_rows(
        clusters_df, "index_id", "seek_level", "scan_level", "cluster_id"
    )
    assert busy_row[1:3] == pytest.approx((np.log(10), 0))
    assert idle_row_a[1:] == idle_row_b[1:]
    assert idle_row_a[3] != busy_row[3]


def test_small_skewed_dataset_leaves_no_empty_clusters(spark, fleet):
    table = fleet.capture(1).database().table()
    for index_id, seeks in enumerate(
        [0, 10**12, 10**12 + 10**9, 10**6, 10**6 + 10**4, 10**6 + 10**5], start=2
    ):
        table.index(f"IX_{index_id}", index_id, user_seeks=seeks)
    clusters_df = usage.index_workload_clusters(spark, fleet.export().folder)
    assert collect_sorted_rows(clusters_df, "cluster_id") == [
        (cluster_id,) for cluster_id in range(6)
    ]


@pytest.mark.parametrize(
    "query", [storage.predict_file_growth, usage.forecast_index_reads]
)
def test_forecast_warns_on_insufficient_training_data(spark, fleet, caplog, query):
    for day_num in (1, 9):
        fleet.capture(day_num).database().file().table().index(user_seeks=day_num)
    assert query(spark, fleet.export().folder).count() == 1
    assert "too short a time to learn" in caplog.text
