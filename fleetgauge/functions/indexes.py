"""Column expressions for index identity, status and usage."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.times import format_timestamp_micros

RARE_READ_RATIO = Decimal("0.25")

# Identity hash inputs, in order; ``index_hash`` appends the generation. U+001F is the delimiter and U+001E marks a null.
_IDENTITY_FIELDS = [
    "server_id",
    "database_id",
    "database_name",
    "schema_name",
    "table_name",
    "index_id",
    "index_name",
    "coalesce(create_statement, 'NA')",
    "coalesce(partition_number, 0)",
]


def index_hash(generation: Column | None = None) -> Column:
    """Hash an index partition's identity. The hash survives restarts but changes on a move, redefinition or restore.

    ``generation`` is a string that distinguishes database incarnations. It defaults to ``last_restored``.
    """
    if generation is None:
        generation = format_timestamp_micros(F.col("last_restored"))
    fields = [
        F.expr(f"coalesce(string({field}), chr(30))") for field in _IDENTITY_FIELDS
    ]
    return F.sha1(F.concat_ws("\x1f", *fields, generation))


def is_enabled() -> Column:
    """Return whether the index is neither disabled nor hypothetical. As a filter, this drops rows with a null flag."""
    return ~F.col("is_disabled") & ~F.col("is_hypothetical")


def is_droppable() -> Column:
    """Return whether this is an enabled secondary index and not a primary key. It may still enforce uniqueness."""
    return (F.col("index_id") > 1) & ~F.col("is_primary_key") & is_enabled()


def sum_user_reads() -> Column:
    """Sum the seeks, scans and lookups from user queries."""
    return F.col("user_seeks") + F.col("user_scans") + F.col("user_lookups")


def compute_counter_increase(current: Column, previous: Column) -> Column:
    """Return the counter delta, or the current value if the counter decreased (was reset) or has no previous value."""
    return F.when(current >= previous, current - previous).otherwise(current)


def is_rarely_read(read_ratio: Decimal = RARE_READ_RATIO) -> Column:
    """Return whether the index has no reads or a read-to-write ratio strictly below ``read_ratio``."""
    return (sum_user_reads() == 0) | (
        sum_user_reads() < F.col("user_updates") * F.lit(read_ratio)
    )
