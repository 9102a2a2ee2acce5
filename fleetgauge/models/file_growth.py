"""Predict which database files will grow within a week."""

import logging

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetgauge.analyses.capacity import can_grow
from fleetgauge.keys import FILE_KEY
from fleetgauge.models.holdout import Holdout
from fleetgauge.operators.series import deduplicate_series, time_ordered_window
from fleetgauge.sources.exports import Exports

log = logging.getLogger(__name__)


def predict_growth(exports: Exports, horizon_days: int = 7) -> DataFrame:
    """Return each file's predicted growth probability and actual outcome for the held-out last ``horizon_days``.

    Fits a logistic regression on how soon a file would fill at its recent and long-term rates, and how often it
    has grown before. If the history is too short to train on, falls back to the mean of two recent growth indicators.
    """
    holdout = Holdout(FILE_KEY, horizon_days)
    files = exports.complete("database_files", allow_floods=False)
    readings = deduplicate_series(holdout.with_day(files, exports.captures()), FILE_KEY)
    readings = _with_reading_deltas(readings, holdout).withColumn(
        "later_pages", holdout.held_out(F.max, "size_pages")
    )
    label = F.when(
        F.count("*").over(holdout.horizon()) > 1,
        _max_size_in_horizon(holdout) > F.col("size_pages"),
    )
    passthrough_cols = ["captured_at", "size_pages", "later_pages"]
    training, latest = holdout.examples(
        readings, _build_features(holdout), label, passthrough_cols
    )
    if training.isEmpty():
        log.warning(
            "the captures span too short a time to learn file growth from; a rule of thumb stands in"
        )
        scored = latest.withColumn(
            "growth_probability", (F.col("fills_recent") + F.col("grew_recent")) / 2
        )
    else:
        model = LogisticRegression(
            family="binomial", regParam=0.01, maxIter=20, tol=1e-3
        ).fit(training)
        scored = model.transform(latest).withColumn(
            "growth_probability", vector_to_array("probability")[1]
        )
    return scored.where("later_pages IS NOT NULL").select(
        *FILE_KEY,
        F.col("captured_at").alias("last_capture"),
        "size_pages",
        (F.col("later_pages") > F.col("size_pages")).alias("did_grow"),
        "growth_probability",
    )


def _max_size_in_horizon(holdout: Holdout) -> Column:
    return F.max("size_pages").over(holdout.horizon())


def _with_reading_deltas(readings: DataFrame, holdout: Holdout) -> DataFrame:
    """Add forward-filled used space and flags for whether the file grew since the previous reading and can grow."""
    return readings.withColumns(
        {
            "used": F.last("space_used", ignorenulls=True)
            .over(holdout.past())
            .cast("double"),
            "grew": F.col("size_pages")
            > F.lag("size_pages").over(time_ordered_window(FILE_KEY, "day")),
            "can_grow": can_grow(),
        }
    )


def _log_ratio(needed_pages: Column, free_pages: Column) -> Column:
    """Return the log ratio of needed to free pages, scaled to [-1, 1] with tanh to limit the effect of outliers."""
    return F.tanh(
        F.log(
            (F.greatest(needed_pages, F.lit(0)) + 1)
            / (F.greatest(free_pages, F.lit(0)) + 1)
        )
        / 2
    )


def _build_features(holdout: Holdout) -> dict[str, Column]:
    size, used = F.col("size_pages"), F.col("used")
    features = {
        "is_growable": F.lit(True),
        "is_log": F.col("type_desc") == "LOG",
        "is_unmeasured": used.isNull(),
        "fullness": F.tanh(F.try_divide(used, size)),
    }
    for name, window in {
        "recent": holdout.past(holdout.horizon_days),
        "ever": holdout.past(),
    }.items():
        needed_pages = F.regr_slope("used", "day").over(window) * holdout.horizon_days
        used_stddev = F.stddev_pop("used").over(window)
        features[f"pressure_{name}"] = _log_ratio(needed_pages, size - used)
        features[f"fills_{name}"] = needed_pages > size - used
        features[f"swing_{name}"] = _log_ratio(
            used_stddev * 2, size - F.avg("used").over(window)
        )
        features[f"grew_{name}"] = F.bool_or("grew").over(window)
        features[f"growth_rate_{name}"] = F.sqrt(
            F.avg(F.col("grew").cast("int")).over(window)
        )
    return {
        name: F.zeroifnull(F.when(F.col("can_grow"), feature.cast("double")))
        for name, feature in features.items()
    }
