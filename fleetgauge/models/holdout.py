"""Time-based train/test split that holds out the latest days of each time series."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetgauge.functions.times import days, days_between
from fleetgauge.operators.series import time_ordered_window
from fleetgauge.sources.scratch import materialize


@dataclass(frozen=True)
class Holdout:
    """Splits the series of each ``key`` at a cutoff, ``horizon_days`` before the fleet's last capture."""

    key: Sequence[str]
    horizon_days: int

    def with_day(self, df: DataFrame, captures: DataFrame) -> DataFrame:
        """Add ``cutoff`` and ``day``, the number of days since the cutoff. Rows with ``day > 0`` are held out."""
        cutoff = captures.agg(F.max("captured_at")).scalar() - days(self.horizon_days)
        return df.withColumn("cutoff", cutoff).withColumn(
            "day", days_between("cutoff", "captured_at")
        )

    def past(self, lookback_days: int | None = None) -> WindowSpec:
        """Return a trailing window of ``lookback_days`` (unbounded if None) that includes the current row."""
        start = Window.unboundedPreceding if lookback_days is None else -lookback_days
        return time_ordered_window(self.key, "day").rangeBetween(
            start, Window.currentRow
        )

    def horizon(self) -> WindowSpec:
        """Return a forward-looking window of ``horizon_days`` that includes the current row."""
        return time_ordered_window(self.key, "day").rangeBetween(
            Window.currentRow, self.horizon_days
        )

    def held_out(self, agg_func: Callable[[Column], Column], column: str) -> Column:
        """Aggregate a column over each series' held-out rows, or return null if it has none. For evaluation only."""
        return agg_func(F.when(F.col("day") > 0, F.col(column))).over(
            Window.partitionBy(*self.key)
        )

    def examples(
        self,
        df: DataFrame,
        features: Mapping[str, Column],
        label: Column,
        passthrough_cols: Sequence[str],
    ) -> tuple[DataFrame, DataFrame]:
        """Return the training rows, whose horizon ends by the cutoff, and each series' latest row up to it for scoring.

        Held-out rows are removed first, so they cannot leak into feature or label windows.
        """
        is_last = F.lead("day").over(time_ordered_window(self.key, "day")).isNull()
        is_training_row = (F.col("day") <= -self.horizon_days) & F.col(
            "label"
        ).isNotNull()
        featurized = df.where("day <= 0").withColumns(
            {**features, "label": label.cast("double"), "is_last": is_last}
        )
        eligible = featurized.where(is_training_row | F.col("is_last"))
        materialized = materialize(
            eligible.select(
                *self.key, *passthrough_cols, *features, "day", "label", "is_last"
            )
        )
        assembled = VectorAssembler(
            inputCols=list(features), outputCol="features"
        ).transform(materialized)
        return assembled.where(is_training_row), assembled.where("is_last")
