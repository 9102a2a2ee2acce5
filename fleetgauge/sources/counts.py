"""Table statistics used to choose a join strategy."""

from datetime import date, datetime
from typing import NamedTuple, Self

from pyspark.sql import DataFrame


class TableStats(NamedTuple):
    """A table's row count, approximate server count and, if it has ``captured_at``, time range and distinct dates."""

    rows: int
    servers: int
    since: datetime | None = None
    until: datetime | None = None
    days: list[date] | None = None

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        """Compute statistics for a DataFrame. This triggers a Spark job."""
        time_exprs = [
            "min(captured_at)",
            "max(captured_at)",
            "sort_array(collect_set(date(captured_at)))",
        ]
        count_exprs = ["count(*)", "approx_count_distinct(server_id, 0.15)"]
        return cls(
            *df.selectExpr(
                *count_exprs, *(time_exprs if "captured_at" in df.columns else [])
            ).collect()[0]
        )
