"""Time series operators per entity, such as an index or file. A series has one row per capture at any fleet size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fleetgauge.operators.ranking import first_per_group, drop_duplicate_rows


def time_ordered_window(
    key: Sequence[str], time_col: Column | str = "captured_at"
) -> WindowSpec:
    """Return a window partitioned by ``key`` and ordered by ``time_col``."""
    return Window.partitionBy(*key).orderBy(time_col)


def deduplicate_series(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key and capture time, with a shuffle and sort that ``time_ordered_window(key)`` can reuse."""
    return drop_duplicate_rows(df.repartition(*key), [*key, "captured_at"])


def join_as_of(
    df: DataFrame, states: DataFrame, key: Sequence[str], since: str
) -> DataFrame:
    """As-of join each row to its key's latest state whose ``since`` column is at or before the capture time.

    Duplicates and rows before a key's first state are dropped. The tables are unioned and forward-filled in time
    order instead of joined, with a shuffle and sort that ``time_ordered_window(key)`` can reuse.
    """
    state = F.struct(*(name for name in states.columns if name not in key)).alias(
        "state"
    )
    unioned = df.unionByName(
        states.select(*key, F.col(since).alias("captured_at"), state),
        allowMissingColumns=True,
    )
    states_first_window = Window.partitionBy(*key).orderBy("captured_at", "is_row")
    current_state = F.last("state", ignorenulls=True).over(
        states_first_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    previous_capture_time = F.lag(F.expr("if(is_row, captured_at, NULL)")).over(
        states_first_window
    )
    return (
        unioned.withColumn("is_row", F.col("state").isNull())
        .withColumns({"state": current_state, "previous_row": previous_capture_time})
        .where(
            "is_row AND state IS NOT NULL AND captured_at IS DISTINCT FROM previous_row"
        )
        .selectExpr(*df.columns, "state.*")
    )


def get_latest_values(
    df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the slowly changing ``columns`` from each key's latest capture. Only their distinct values are sorted."""
    distinct_values = df.groupBy(*key, *columns).agg(
        F.max("captured_at").alias("captured_at")
    )
    return first_per_group(distinct_values, key, F.desc("captured_at")).drop(
        "captured_at"
    )


def aggregate_runs(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    state_cols: Sequence[str],
    *aggregates: Column,
    until: str | None = None
) -> DataFrame:
    """Aggregate each maximal run of a key's consecutive rows with equal ``state_cols`` (gaps and islands).

    Returns the key, state columns and aggregates, plus a 1-based ``run_number``, the run's ``first_time`` and
    ``last_time``, and ``next_time``, the start of the following run. If rows represent intervals rather than
    points in time, ``until`` names their end time column.
    """
    current_state = F.struct(*state_cols)
    is_run_start = ~current_state.eqNullSafe(
        F.lag(current_state).over(time_ordered_window(key, time_col))
    )
    return (
        df.withColumn("starts_run", is_run_start)
        .withColumn(
            "run_number",
            F.count_if("starts_run")
            .over(time_ordered_window(key, time_col))
            .cast("int"),
        )
        .groupBy(*key, "run_number", *state_cols)
        .agg(
            F.min(time_col).alias("first_time"),
            F.max(until or time_col).alias("last_time"),
            *aggregates
        )
        .withColumn(
            "next_time",
            F.lead("first_time").over(time_ordered_window(key, "run_number")),
        )
    )


def versions(
    df: DataFrame,
    key: Sequence[str],
    time_col: str,
    state_cols: Sequence[str],
    until: str | None = None,
) -> DataFrame:
    """Build the SCD Type 2 history of each key's state. Reverting to an earlier state starts a new version."""
    return aggregate_runs(
        df, key, time_col, state_cols, until=until
    ).withColumnsRenamed(
        {
            "run_number": "version_number",
            "first_time": "valid_from",
            "next_time": "valid_to",
            "last_time": "last_seen",
        }
    )
