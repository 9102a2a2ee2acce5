"""Column expressions for string templating, quoting and escaping."""

from string import Formatter

from pyspark.sql import Column
from pyspark.sql import functions as F


def render_template(template: str, **fields: Column) -> Column:
    """Substitute ``{name}`` placeholders from ``fields``, falling back to the column of the same name.

    The result is null if any substituted value is null, so a statement is never partially rendered.
    """
    parts = []
    for literal, name, _, _ in Formatter().parse(template):
        if literal:
            parts.append(F.lit(literal))
        if name:
            parts.append(
                (fields[name] if name in fields else F.col(name)).cast("string")
            )
    return F.concat(*parts)


def text_or_empty(condition: Column, text: Column | str) -> Column:
    """Return ``text`` if the condition is true, or an empty string if it is false or null."""
    return F.when(condition, text).otherwise("")


def quote_identifier(name: Column | str) -> Column:
    """Quote an identifier with square brackets: ``a]b`` becomes ``[a]]b]``."""
    return F.concat(F.lit("["), F.replace(name, F.lit("]"), F.lit("]]")), F.lit("]"))


def escape_string_literal(text: Column | str) -> Column:
    """Escape single quotes for use in a SQL string literal."""
    return F.replace(text, F.lit("'"), F.lit("''"))


def remove_line_breaks(text: Column | str) -> Column:
    """Remove carriage returns and line feeds."""
    return F.replace(F.replace(text, F.lit("\r")), F.lit("\n"))
