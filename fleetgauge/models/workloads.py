"""Cluster a fleet's indexes by usage profile."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.functions.times import days_between
from fleetgauge.keys import INDEX_KEY
from fleetgauge.sources.schemas import OPERATIONS
from fleetgauge.sources.scratch import materialize

# MLlib fails if initialization samples fewer than k centers. One step per cluster plus this margin prevents that.
EXTRA_INIT_STEPS = 2


def cluster_workloads(
    readings: DataFrame, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Run k-means on one counter reading per index, using the logs of its four daily rates since the server restart.

    Duplicate points, such as all idle indexes, are collapsed into one training point weighted by their count.
    """
    uptime_days = days_between("server_start_time", "captured_at")
    log_rates = {
        f"{name}_level": F.log1p(F.greatest(f"user_{name}s", F.lit(0)) / uptime_days)
        for name in OPERATIONS
    }
    indexes = materialize(
        readings.where("captured_at > server_start_time")
        .withColumns(log_rates)
        .select(*INDEX_KEY, *log_rates)
    )
    points = indexes.groupBy(*log_rates).count()
    point_count = points.count()
    if min(num_clusters, point_count) < 2:
        return indexes.withColumn("cluster_id", F.lit(0))
    k_means = KMeans(
        k=min(num_clusters, point_count),
        initMode="k-means||",
        initSteps=num_clusters + EXTRA_INIT_STEPS,
        maxIter=50,
        tol=0.01,
        seed=seed,
        weightCol="count",
        predictionCol="cluster_id",
    )
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=list(log_rates), outputCol="features"),
            k_means,
        ]
    ).fit(points)
    return model.transform(indexes).drop("features")
