"""Maintain lifetime usage totals incrementally, instead of recomputing them from the full history on each load.

A load removes rows from the index history and adds their merged versions. Totals are updated by subtracting the former
and adding the latter: the counting method of view maintenance (Gupta, Mumick and Subrahmanian, SIGMOD 1993). The other
columns need no subtraction, because uptimes are never deleted from the history and check date ranges only widen.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetgauge.history.reports import (
    LATEST_USAGE_COLUMNS,
    SUMMED_COLUMNS,
    USAGE_WITH_TOTALS_COLUMNS,
)

# State columns omitted from the report. The non-null counts reset a total to null once all its addends become null.
INTERNAL_COLUMNS = ("index_hash", *(f"{name}_addends" for name in SUMMED_COLUMNS))


def running_totals(history: DataFrame) -> DataFrame:
    """Return the rows of ``reports.usage_with_totals`` plus the ``INTERNAL_COLUMNS`` needed for incremental updates."""
    return _sum_by_identity(_to_signed_deltas(history, sign=1))


def carry_forward(
    totals: DataFrame, taken_out: DataFrame, put_in: DataFrame
) -> DataFrame:
    """Incrementally update ``running_totals`` after history rows are replaced or inserted.

    Every index identity and uptime in ``taken_out`` must also be in ``put_in``. Counters may decrease or become null,
    and a row that is identical in both inputs has no effect.
    """
    deltas = _to_signed_deltas(put_in, sign=1).unionByName(
        _to_signed_deltas(taken_out, sign=-1)
    )
    return _sum_by_identity(deltas.unionByName(totals.withColumn("sign", F.lit(0))))


def _to_signed_deltas(history: DataFrame, sign: int) -> DataFrame:
    """Convert each history row to a positive or negative delta for its index identity's totals.

    A removed row is never selected as the latest, so its name and statement columns are not read.
    """
    retained_columns = LATEST_USAGE_COLUMNS if sign > 0 else ["server_start_time"]
    return history.select(
        "index_hash",
        *(
            name if name in retained_columns else F.lit(None).alias(name)
            for name in LATEST_USAGE_COLUMNS
        ),
        *(
            (F.col(name).cast("long") * sign).alias(f"total_{name}")
            for name in SUMMED_COLUMNS
        ),
        *(
            (F.isnotnull(name).cast("long") * sign).alias(f"{name}_addends")
            for name in SUMMED_COLUMNS
        ),
        "date_initially_checked",
        "date_last_checked",
        F.lit(sign).alias("sign"),
    )


def _sum_by_identity(deltas: DataFrame) -> DataFrame:
    """Sum deltas per index identity. Decimals avoid overflow when a counter is added twice before being subtracted.

    Each identity has only a few deltas, spread across files, so they are shuffled first and sorted only once.
    """
    packed = deltas.withColumn("latest", F.struct(*LATEST_USAGE_COLUMNS)).repartition(
        "index_hash"
    )
    aggregated = packed.groupBy("index_hash").agg(
        F.max_by("latest", F.struct("server_start_time", "sign")).alias("latest"),
        *(
            F.sum(F.col(f"total_{name}").cast("decimal(19,0)")).alias(f"sum_{name}")
            for name in SUMMED_COLUMNS
        ),
        *(F.sum(f"{name}_addends").alias(f"{name}_addends") for name in SUMMED_COLUMNS),
        F.min("date_initially_checked").alias("date_initially_checked"),
        F.max("date_last_checked").alias("date_last_checked"),
    )
    total_exprs = (
        f"if({name}_addends > 0, bigint(sum_{name}), NULL) AS total_{name}"
        for name in SUMMED_COLUMNS
    )
    return aggregated.selectExpr("*", "latest.*", *total_exprs).select(
        *USAGE_WITH_TOTALS_COLUMNS, *INTERNAL_COLUMNS
    )
