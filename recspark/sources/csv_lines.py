"""Typed parsing of interaction CSV exports, line by line, with quarantine of bad lines.

A CSV export binds fields by position to user_id, book_id, is_read, rating, is_reviewed. Exports can be
concatenated, so the header may repeat (also in an older spelling ending ``is_review``) and blank lines
occur. Each field is trimmed of spaces and one pair of double quotes; a field that is then an integer in
int range is that value, anything else (empty, hex text, a decimal such as ``4.0``) becomes null. Missing
trailing fields are null and fields beyond the fifth are ignored. No range check is applied to values.

Parsing is a pure column expression, so it runs inside whole-stage code generation, pushes no work to the
driver and splits across tasks like the scan itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.columns import INTERACTION_COLUMNS

# Accepted header lines: the current column names, and the older spelling of the last one.
HEADERS = (
    "user_id,book_id,is_read,rating,is_reviewed",
    "user_id,book_id,is_read,rating,is_review",
)

_INT_TEXT = r"^[+-]?[0-9]+$"


def clean_field(field: Column) -> Column:
    """Trim spaces, then remove one enclosing pair of double quotes."""
    t = F.trim(field)
    quoted = (F.length(t) >= 2) & t.startswith('"') & t.endswith('"')
    return F.when(quoted, F.substring(t, F.lit(2), F.length(t) - 2)).otherwise(t)


def int_field(field: Column) -> Column:
    """The cleaned field as an int, or null when it is not an integer in int range."""
    c = clean_field(field)
    return F.when(c.rlike(_INT_TEXT), c.try_cast("int"))


def is_skipped(line: Column) -> Column:
    """Blank lines and header lines carry no row."""
    t = F.trim(line)
    return (t == "") | t.isin(*HEADERS)


def _fields(line: Column) -> Column:
    return F.split(line, ",", -1)


def parse_lines(lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed five-int interaction rows from a DataFrame of CSV lines, one row per data line, after the columns to ``keep``."""
    fields = _fields(F.col(line_col))
    typed = [int_field(F.get(fields, i)).alias(name) for i, name in enumerate(INTERACTION_COLUMNS)]
    return lines.where(~is_skipped(F.col(line_col))).select(*keep, *typed)


def _is_bad_value(field: Column) -> Column:
    c = clean_field(field)
    return (c != "") & ~(c.rlike(_INT_TEXT) & c.try_cast("int").isNotNull())


def bad_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Data lines that do not parse cleanly, with a reason: 'field_count' or 'bad_value'.

    A line is bad when splitting on commas gives other than five fields, or when some field is non-empty
    after cleaning and not an integer in int range. Empty fields are nulls, not errors. The line is split
    once and each field checked once, inside a single array expression.
    """
    fields = _fields(F.col(line_col))
    reason = F.when(F.size(fields) != len(INTERACTION_COLUMNS), F.lit("field_count")).when(
        F.exists(fields, _is_bad_value), F.lit("bad_value")
    )
    return (
        lines.where(~is_skipped(F.col(line_col)))
        .withColumn("reason", reason)
        .where(F.col("reason").isNotNull())
    )


def check_header(first_line: str) -> None:
    """Raise ValueError unless the first line names the five columns in the declared order."""
    names = [f.strip().strip('"') for f in first_line.split(",")]
    expected = list(INTERACTION_COLUMNS)
    older = expected[:-1] + ["is_review"]
    if names != expected and names != older:
        raise ValueError(f"CSV header {names} does not match the declared columns {expected}")


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """The lines of CSV text files as a DataFrame with one ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")
