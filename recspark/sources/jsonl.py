"""JSON-lines review records: strict typed scan, quarantine of malformed lines and normalisation.

A line counts as a record when it is one complete JSON object. Where a key is repeated, its last value counts. A field is
kept only when its JSON type is the declared one (a string id, a boolean read flag, an integer rating, a string review
text), so that for example a rating written as the string "4" or a read flag written as 1 becomes null instead of being
coerced. Other fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.sources.schemas import LINES

# White space around a JSON value.
_SPACE = " \t\r\n"
# The standard's syntax, without the extensions that Spark's reader allows.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _is_blank(line: Column) -> Column:
    return F.btrim(line, F.lit(_SPACE)) == ""


def _is_object(line: Column) -> Column:
    """Whether the line is one complete JSON object.

    The parser ignores what follows a value. So the line is read as the first element of an array whose second one is
    the line's own digest, which no line can hold: text after the object would take that place.
    """
    digest = F.md5(line.cast("binary"))
    parts = F.from_json(F.concat(F.lit("["), line, F.lit(',"'), digest, F.lit('"]')), "array<string>", _STRICT)
    whole = (F.size(parts) == 2) & (F.get(parts, F.lit(1)) == digest)
    return F.coalesce(F.btrim(line, F.lit(_SPACE)).startswith("{") & whole, F.lit(False))


def _field(name: str, json_type: str, spark_type: str) -> Column:
    """The parsed field as ``spark_type`` when its JSON type is ``json_type``, else null."""
    value = F.col(f"_fields.{name}")
    return F.when(F.schema_of_variant(value) == json_type, F.try_variant_get(value, "$", spark_type)).alias(name)


def scan_records(
    lines: DataFrame, line_col: str = "line", keep: tuple[str, ...] = ("line_id",), more: tuple[str, ...] = ()
) -> DataFrame:
    """One row per line that is a complete JSON object, with the five declared review fields.

    ``keep`` names input columns copied through (the line id by default), ``more`` further text fields to read.
    """
    texts = ("review_text_incomplete", *more)
    names = ("user_id", "book_id", "is_read", "rating", *texts)
    fields = F.from_json(F.col(line_col), ", ".join(f"{name} variant" for name in names), _STRICT)
    return lines.where(_is_object(F.col(line_col))).withColumn("_fields", fields).select(
        *keep,
        _field("user_id", "STRING", "string"),
        _field("book_id", "STRING", "string"),
        _field("is_read", "BOOLEAN", "boolean"),
        _field("rating", "BIGINT", "int"),
        *[_field(name, "STRING", "string") for name in texts],
    )


_DATE = r"^(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) ([A-Z][a-z]{2} \d{2} \d{2}:\d{2}:\d{2} [+-]\d{4} \d{4})$"


def record_time(text: Column) -> Column:
    """The instant of a date such as 'Mon Aug 01 13:41:57 -0700 2016', whatever weekday it names.

    Null for a missing or impossible date and for one written in another way.
    """
    return F.try_to_timestamp(F.nullif(F.regexp_extract(text, _DATE, 1), F.lit("")), F.lit("MMM dd HH:mm:ss Z yyyy"))


def malformed_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lines that are not blank and are not one complete JSON object, with their input columns."""
    return lines.where(~_is_blank(F.col(line_col)) & ~_is_object(F.col(line_col)))


def normalize_records(records: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """The five interaction columns from parsed records.

    ``is_read`` becomes 1/0 (null stays null); ``is_reviewed`` is 1 when the review text has at least one
    character, white space included, and 0 when it is empty, null or missing.
    """
    return records.select(
        *keep,
        "user_id",
        "book_id",
        F.col("is_read").cast("int").alias("is_read"),
        F.col("rating"),
        F.when(F.length(F.col("review_text_incomplete")) > 0, F.lit(1)).otherwise(F.lit(0)).alias("is_reviewed"),
    )


def head_records(records: DataFrame, n: int, order: str = "line_id") -> DataFrame:
    """Exactly the first ``n`` records in ``order`` (all of them when fewer exist)."""
    if n < 0:
        raise ValueError("n must be non-negative")
    return records.orderBy(order).limit(n)


def read_line_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored table of raw lines (line_id, line)."""
    return spark.read.schema(LINES).parquet(path)
