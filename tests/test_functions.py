"""Tests for column expressions against hand-computed expected values."""

from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fleetgauge.functions import times
from fleetgauge.functions.indexes import is_rarely_read
from fleetgauge.functions.selectors import DEFAULT_INDEX_TYPES, parse_type_selector
from fleetgauge.functions.space import (
    format_autogrowth,
    build_space_columns,
    extract_volume,
)
from fleetgauge.functions.text import quote_identifier, render_template


def evaluate(spark, expression, schema: str, inputs) -> list:
    """Evaluate an expression for each input row and return the results in order."""
    rows = [row if isinstance(row, tuple) else (row,) for row in inputs]
    return [
        row[0]
        for row in spark.createDataFrame(rows, schema).select(expression).collect()
    ]


def assert_cases(spark, expression, schema: str, cases: dict) -> None:
    """Assert that the expression returns the expected value for each input row in ``cases``."""
    assert dict(zip(cases, evaluate(spark, expression, schema, cases))) == cases


def test_space_metrics_are_rounded_once_and_null_when_not_computable(spark):
    metrics = F.array(
        *(metric.cast("string") for metric in build_space_columns().values())
    )
    cases = {
        (1280, 320): ["10.00", "2.50", "7.50", "25.00", "75.00"],
        (128, 16): ["1.00", "0.13", "0.88", "13.00", "87.50"],
        (1000, 333): ["7.81", "2.60", "5.21", "33.29", "66.70"],
        (128, 144): ["1.00", "1.13", "-0.13", "113.00", "-12.50"],
        (1024, None): ["8.00", None, None, None, None],
        (0, 0): ["0.00", "0.00", "0.00", None, None],
        (1, 12_800_000): ["0.01", "100000.00", "-99999.99", None, None],
        (12_800_000_000, 128): [None, "1.00", "99999999.00", None, "100.00"],
    }
    assert_cases(spark, metrics, "size_pages long, space_used long", cases)


def round_to_hundredths(value: Fraction) -> Decimal | None:
    """Round to two decimal places, half away from zero; return None if the result overflows DECIMAL(10, 2)."""
    hundredths = int(abs(value) * 100 + Fraction(1, 2))
    return (
        Decimal(hundredths if value >= 0 else -hundredths) / 100
        if hundredths < 10**10
        else None
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 10**12), st.integers(0, 10**12)),
        min_size=100,
        max_size=200,
    )
)
def test_percent_free_matches_exact_arithmetic(spark, files):
    actual = evaluate(
        spark,
        build_space_columns()["percent_free"],
        "size_pages long, space_used long",
        files,
    )
    assert actual == [
        round_to_hundredths(Fraction(100 * (size - used), size)) for size, used in files
    ]


def test_formats_autogrowth_description(spark):
    cases = {
        (False, 8192, -1): "By 64 MB - Unrestricted",
        (True, 10, 268435456): "By 10% - Restricted to 2048 GB",
        (False, 0, 0): "By 0 MB -DISABLED",
        (False, 64, 65536): "By 0 MB - Restricted to 0 GB",
        (None, 64, -1): "By  Unrestricted",
    }
    assert_cases(
        spark,
        format_autogrowth(),
        "is_percent_growth boolean, growth long, max_size long",
        cases,
    )


def test_extracts_volume_from_path(spark):
    cases = {
        r"D:\Data\a.mdf": "d:",
        r"\\NAS\Share\more\a.mdf": r"\\nas\share",
        r"\\NAS": r"\\nas",
        "/Vol1/db/a.mdf": "/vol1",
        "/a.mdf": "/a.mdf",
        r" D:\a.mdf": "other",
        r"1:\a.mdf": "other",
        "": "other",
    }
    assert_cases(spark, extract_volume("path"), "path string", cases)


def test_parses_index_type_selectors(spark):
    cases = {
        "ALL": DEFAULT_INDEX_TYPES,
        "ALL,-HEAP": DEFAULT_INDEX_TYPES[1:],
        "-heap,All,,": DEFAULT_INDEX_TYPES[1:],
        "ALL,- HEAP": DEFAULT_INDEX_TYPES,
        "CLUSTERED , NON\r\nCLUSTERED": ["CLUSTERED", "NONCLUSTERED"],
        "clustered_columnstore": ["CLUSTERED COLUMNSTORE"],
        "XML,SPATIAL,-ALL,XML": ["XML", "SPATIAL"],
        "HEAP,\tCLUSTERED": ["HEAP"],
        **dict.fromkeys(
            ["-HEAP", "-ALL", "HEAP,-HEAP", "SMALL", "HEAP;XML", "_HEAP", "", None], []
        ),
    }
    assert_cases(spark, parse_type_selector("selector"), "selector string", cases)


def test_rarely_read_requires_zero_reads_or_read_write_ratio_below_25_percent(spark):
    cases = {
        (8, 8, 8, 100): True,
        (9, 8, 8, 100): False,
        (0, 0, 0, 0): True,
        (1, 0, 0, 0): False,
    }
    cases[(2**60, 0, 0, 2**62 + 1)] = True
    schema = "user_seeks long, user_scans long, user_lookups long, user_updates long"
    assert_cases(spark, is_rarely_read(), schema, cases)


def test_template_renders_all_placeholders_or_returns_null(spark):
    rendered = render_template("DROP {quoted} -- {id}", quoted=quote_identifier("name"))
    assert_cases(
        spark,
        rendered,
        "name string, id int",
        {("a]b", 2): "DROP [a]]b] -- 2", (None, 2): None},
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York", "Pacific/Auckland"])
def test_timestamp_functions_are_independent_of_session_time_zone(
    spark, configure, zone
):
    configure({"spark.sql.session.timeZone": zone})
    timestamps_df = spark.range(1).select(
        times.timestamp_ntz_literal("2024-03-10 02:30:00").alias("early"),
        times.timestamp_ntz_literal("2024-03-10 08:30:00.25").alias("late"),
    )
    row = timestamps_df.select(
        times.format_timestamp_micros(F.col("early")),
        times.format_timestamp_micros(F.col("late") - times.days(1)),
        times.micros_between("early", "late"),
        times.week_of("early").cast("string"),
    ).first()
    assert tuple(row) == (
        "2024-03-10 02:30:00.000000",
        "2024-03-09 08:30:00.250000",
        21_600_250_000,
        "2024-03-04",
    )
