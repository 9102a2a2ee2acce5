"""Forecast each index's read rate for the coming week."""

import logging

from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from fleetgauge.keys import INDEX_KEY
from fleetgauge.models.holdout import Holdout

log = logging.getLogger(__name__)

# Cap on log reads per day that keeps forecasts finite. No counter can increase faster than this.
MAX_LOG_RATE = 70.0


def forecast_reads(
    usage: DataFrame, captures: DataFrame, horizon_days: int = 7
) -> DataFrame:
    """Forecast each index's daily reads for the held-out last ``horizon_days``, alongside its last and actual rates.

    Rates span many orders of magnitude, so a single fleet-wide ridge regression is fitted on log rates. It combines
    several lookback windows to smooth out day-of-week effects and spikes. If the history is too short to train on,
    falls back to the index's rate over its full history.
    """
    holdout = Holdout(INDEX_KEY, horizon_days)
    rates = holdout.with_day(
        usage.where("interval_days > 0 AND read_count >= 0"), captures
    )
    actual_rate = holdout.held_out(F.sum, "read_count") / holdout.held_out(
        F.sum, "interval_days"
    )
    rates = rates.withColumns(
        {"last_rate": F.col("reads_per_day"), "actual_rate": actual_rate}
    )
    training, latest = holdout.examples(
        rates,
        _build_features(holdout),
        _future_log_read_rate(holdout),
        ["last_rate", "actual_rate"],
    )
    if training.isEmpty():
        log.warning(
            "the captures span too short a time to learn index reads from; past rates stand in"
        )
        scored = latest.withColumn("prediction", F.col("level_ever"))
    else:
        scored = (
            LinearRegression(solver="normal", regParam=0.03)
            .fit(training)
            .transform(latest)
        )
    predicted_rate = F.expm1(
        F.least(F.greatest("prediction", F.lit(0.0)), F.lit(MAX_LOG_RATE))
    )
    with_actuals = scored.where("actual_rate IS NOT NULL")
    return with_actuals.select(
        *INDEX_KEY, "last_rate", "actual_rate", predicted_rate.alias("predicted_rate")
    )


def _level(window: WindowSpec) -> Column:
    return F.log1p(
        F.sum("read_count").over(window) / F.sum("interval_days").over(window)
    )


def _future_log_read_rate(holdout: Holdout) -> Column:
    reads, days = (
        F.sum(name).over(holdout.horizon()) - F.col(name)
        for name in ("read_count", "interval_days")
    )
    return F.log1p(F.try_divide(reads, days))


def _build_features(holdout: Holdout) -> dict[str, Column]:
    log_rate = F.log1p("reads_per_day")
    recent = holdout.past(holdout.horizon_days)
    extended = holdout.past(2 * holdout.horizon_days)
    all_time = holdout.past()
    return {
        "level_last": log_rate,
        "level_days": _level(holdout.past(3)),
        "level_recent": _level(recent),
        "level_longer": _level(extended),
        "level_ever": _level(all_time),
        "typical_recent": F.avg(log_rate).over(recent),
        "typical_ever": F.avg(log_rate).over(all_time),
        "peak_recent": F.max(log_rate).over(recent),
    }
