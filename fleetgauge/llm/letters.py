"""Text column expressions whose results are independent of Unicode version and locale."""

from string import ascii_lowercase, ascii_uppercase, whitespace

from pyspark.sql import Column
from pyspark.sql import functions as F


def lower_ascii(text: Column | str) -> Column:
    """Convert A-Z to lower case, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def strip_ascii_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing ASCII whitespace."""
    return F.btrim(text, F.lit(whitespace))
