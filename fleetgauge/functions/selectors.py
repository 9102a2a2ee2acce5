"""Parse selectors such as ``ALL,-HEAP``, which specify the index types to collect."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fleetgauge.functions.text import remove_line_breaks

# ALL expands to the default types. Optional types are collected only when listed explicitly.
DEFAULT_INDEX_TYPES = [
    "HEAP",
    "CLUSTERED",
    "NONCLUSTERED",
    "CLUSTERED COLUMNSTORE",
    "NONCLUSTERED COLUMNSTORE",
]
OPTIONAL_INDEX_TYPES = ["XML", "SPATIAL"]


def parse_type_selector(selector: Column | str) -> Column:
    """Parse a selector into an array of index types. A leading hyphen excludes a type.

    Case, order, duplicates and unknown tokens are ignored, and underscores are treated as spaces.
    """
    normalized = F.upper(remove_line_breaks(F.coalesce(selector, F.lit(""))))
    tokens = F.transform(
        F.split(normalized, ","), lambda token: F.translate(F.trim(token), "_", " ")
    )

    def get_listed_types(prefix: str) -> Column:
        def is_listed(index_type: Column) -> Column:
            covered_by_all = index_type.isin(DEFAULT_INDEX_TYPES) & F.array_contains(
                tokens, f"{prefix}ALL"
            )
            return covered_by_all | F.array_contains(
                tokens, F.concat(F.lit(prefix), index_type)
            )

        return F.filter(F.lit(DEFAULT_INDEX_TYPES + OPTIONAL_INDEX_TYPES), is_listed)

    return F.array_except(get_listed_types(""), get_listed_types("-"))
