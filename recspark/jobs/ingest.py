"""Jobs that convert raw exports into typed tables and quarantine what does not parse."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from recspark.columns import INTERACTION_COLUMNS
from recspark.jobs import tables
from recspark.session import scratch_path
from recspark.sources import csv_lines, jsonl
from recspark.sources.parquet import read_typed, write_overwrite
from recspark.sources.schemas import INTERACTIONS, INTERACTIONS_TEXT
from recspark.sources.versions import newest_version, write_version

HEAD_N = 100


# ---------------------------------------------------------------- CSV export to typed Parquet


def convert_csv(lines: DataFrame, target: str, order: str | None = "line_id") -> tuple[DataFrame, DataFrame]:
    """Convert CSV lines to the typed five-int table at ``target`` and quarantine bad lines beside it.

    The first line (in ``order`` when given) must be the header naming the five columns in the declared
    order. The typed table replaces whatever ``target`` held; the quarantined lines, with a reason, go
    to ``<target>_bad_lines``. Returns both tables as read back from storage.
    """
    first = (lines.orderBy(order) if order else lines).select("line").first()
    if first is None:
        raise ValueError("the CSV input is empty; it has no header line")
    csv_lines.check_header(first["line"])
    write_overwrite(csv_lines.parse_lines(lines), target)
    write_overwrite(csv_lines.bad_lines(lines), f"{target}_bad_lines")
    spark = lines.sparkSession
    return read_typed(spark, target), spark.read.parquet(f"{target}_bad_lines")


def convert_csv_files(spark: SparkSession, csv_path: str, target: str) -> DataFrame:
    """Convert CSV text files to the typed Parquet table at ``target``; returns the table read back."""
    lines = csv_lines.read_text_lines(spark, csv_path)
    typed, _ = convert_csv(lines, target, order=None)
    return typed


def csv_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV export converted to the typed table, written to a fresh folder and read back."""
    typed, _ = convert_csv(tables.shelf_csv(spark, data_dir), scratch_path(spark, "from-csv"))
    return typed


def csv_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The CSV lines quarantined by the conversion, with a reason, read back from beside the table."""
    _, bad = convert_csv(tables.shelf_csv(spark, data_dir), scratch_path(spark, "from-csv"))
    return bad.select("line_id", "line", "reason")


def merge_csv(lines: DataFrame, table: str, quarantine: str) -> DataFrame:
    """Bring the versioned table at ``table`` up to date with a newer CSV export, and return it as read back.

    For each user and book of the export, its last row (by ``line_id``) replaces all stored rows of the pair, nulls
    included, or is added where there are none. All other stored rows stay as they are, repeats and null ids included.
    Export rows without a user or book change nothing; their lines go to ``quarantine``, replacing what it held. Until the new
    version is written, readers get the one before. Merging an export again changes no rows.
    """
    spark, pair = lines.sparkSession, ["user_id", "book_id"]
    rows = csv_lines.parse_lines(lines, keep=("line_id", "line"))
    named = F.col("user_id").isNotNull() & F.col("book_id").isNotNull()
    write_overwrite(rows.where(~named).select("line_id", "line"), quarantine)
    values = [c for c in INTERACTION_COLUMNS if c not in pair]
    last = rows.where(named).groupBy(*pair).agg(F.max_by(F.struct(*values), "line_id").alias("last"))
    newer = last.select(*pair, "last.*").select(*INTERACTION_COLUMNS)
    stored = read_typed(spark, newest_version(spark, table))
    merged = stored.join(newer.select(*pair), pair, "left_anti").select(*INTERACTION_COLUMNS).unionAll(newer)
    return read_typed(spark, write_version(merged, table))


def merge_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """A copy of the interaction log, brought up to date with the CSV export."""
    table = scratch_path(spark, "merged-log")
    write_version(read_typed(spark, tables.path(data_dir, "shelf_log")), table)
    return merge_csv(tables.shelf_csv(spark, data_dir), table, scratch_path(spark, "unmatched-lines"))


def _field_sql(i: int) -> str:
    raw = f"trim(coalesce(string_split(line, ',')[{i}], ''), ' ')"
    clean = f"(CASE WHEN length({raw}) >= 2 AND starts_with({raw}, '\"') AND ends_with({raw}, '\"') THEN substr({raw}, 2, length({raw}) - 2) ELSE {raw} END)"
    return clean


def _int_sql(i: int) -> str:
    c = _field_sql(i)
    return f"(CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END)"


_DATA_LINES_SQL = """
SELECT * FROM shelf_csv
WHERE trim(line, ' ') <> ''
  AND trim(line, ' ') NOT IN ('user_id,book_id,is_read,rating,is_reviewed', 'user_id,book_id,is_read,rating,is_review')
"""

CSV_TO_PARQUET_SQL = f"""
SELECT {', '.join(f'{_int_sql(i + 1)} AS {c}' for i, c in enumerate(INTERACTION_COLUMNS))}
FROM ({_DATA_LINES_SQL})
"""

MERGE_EXPORT_SQL = f"""
WITH export AS (
  SELECT line_id, {", ".join(f"{_int_sql(i)} AS {c}" for i, c in enumerate(INTERACTION_COLUMNS, 1))} FROM ({_DATA_LINES_SQL})
), newer AS (
  SELECT * FROM export WHERE user_id IS NOT NULL AND book_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY user_id, book_id ORDER BY line_id DESC) = 1
)
SELECT user_id, book_id, is_read, rating, is_reviewed FROM newer
UNION ALL
SELECT user_id, book_id, is_read, rating, is_reviewed FROM shelf_log s
WHERE NOT EXISTS (FROM newer n WHERE n.user_id = s.user_id AND n.book_id = s.book_id)
"""


CSV_BAD_LINES_SQL = f"""
SELECT line_id, line,
       CASE WHEN len(string_split(line, ',')) <> 5 THEN 'field_count' ELSE 'bad_value' END AS reason
FROM ({_DATA_LINES_SQL})
WHERE len(string_split(line, ',')) <> 5
   OR {' OR '.join(f"({_field_sql(i + 1)} <> '' AND {_int_sql(i + 1)} IS NULL)" for i in range(5))}
"""


# ---------------------------------------------------------------- JSON-lines review records


def scanned_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return jsonl.scan_records(tables.review_json(spark, data_dir))


def normalized_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return jsonl.normalize_records(scanned_reviews(spark, data_dir))


def jsonl_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review records with the five declared fields; mistyped fields null, malformed lines skipped."""
    return scanned_reviews(spark, data_dir)


_GOOD_JSON_SQL = """
SELECT line_id, line FROM review_json
WHERE (CASE WHEN trim(line) <> '' AND json_valid(line) THEN json_type(line) END) = 'OBJECT'
  AND starts_with(trim(line), '{') AND ends_with(trim(line), '}')
"""


def _json_field_sql(name: str, types: tuple[str, ...], cast: str) -> str:
    kinds = ", ".join(f"'{t}'" for t in types)
    if cast == "VARCHAR":
        value = f"json_extract_string(line, '$.{name}')"
    else:
        value = f"TRY_CAST(json_extract(line, '$.{name}') AS {cast})"
    return f"CASE WHEN json_type(line, '$.{name}') IN ({kinds}) THEN {value} END AS {name}"


JSONL_SCAN_SQL = f"""
SELECT line_id,
       {_json_field_sql('user_id', ('VARCHAR',), 'VARCHAR')},
       {_json_field_sql('book_id', ('VARCHAR',), 'VARCHAR')},
       {_json_field_sql('is_read', ('BOOLEAN',), 'BOOLEAN')},
       {_json_field_sql('rating', ('UBIGINT', 'BIGINT'), 'INTEGER')},
       {_json_field_sql('review_text_incomplete', ('VARCHAR',), 'VARCHAR')}
FROM ({_GOOD_JSON_SQL})
"""


def jsonl_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 100 review records in line order."""
    return jsonl.head_records(scanned_reviews(spark, data_dir), HEAD_N)


JSONL_HEAD_SQL = f"SELECT * FROM ({JSONL_SCAN_SQL}) ORDER BY line_id LIMIT {HEAD_N}"


def quarantine_json(lines: DataFrame, target: str) -> DataFrame:
    """Write the malformed lines to their own folder (replacing it) and return them read back."""
    write_overwrite(jsonl.malformed_lines(lines).select("line_id", "line"), target)
    return lines.sparkSession.read.parquet(target)


def jsonl_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw review lines that are not one complete JSON object, quarantined and read back."""
    return quarantine_json(tables.review_json(spark, data_dir), scratch_path(spark, "json-bad-lines"))


JSONL_BAD_LINES_SQL = """
SELECT line_id, line FROM review_json
WHERE trim(line) <> ''
  AND NOT (coalesce((CASE WHEN json_valid(line) THEN json_type(line) END) = 'OBJECT', false)
           AND starts_with(trim(line), '{') AND ends_with(trim(line), '}'))
"""


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Review records as the five interaction columns (flags as 0/1, reviewed from non-empty text)."""
    return normalized_reviews(spark, data_dir)


NORMALIZE_RECORDS_SQL = f"""
SELECT line_id, user_id, book_id, CAST(is_read AS INTEGER) AS is_read, rating,
       CASE WHEN length(review_text_incomplete) > 0 THEN 1 ELSE 0 END AS is_reviewed
FROM ({JSONL_SCAN_SQL})
"""

_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in INTERACTION_COLUMNS])


# Quotes are doubled inside a quoted value, and only a line feed ends a row.
_CSV_FORMAT = {
    "header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "escape": '"', "lineSep": "\n",
}
# A file with line breaks inside values is read by one task, so files are kept small.
CSV_ROWS_PER_FILE = 1_000_000


def write_interaction_csv(df: DataFrame, target: str) -> None:
    """Write the five interaction columns as CSV with one header line a file, replacing ``target``.

    Values are written exactly, white space and line breaks included. A null is an empty field, empty text a quoted one.
    """
    (
        df.select(*INTERACTION_COLUMNS)
        .write.mode("overwrite")
        .options(**_CSV_FORMAT, nullValue="", emptyValue='""', maxRecordsPerFile=CSV_ROWS_PER_FILE)
        .csv(target)
    )


def read_interaction_csv(spark: SparkSession, path: str, schema: T.StructType = _TEXT_SCHEMA) -> DataFrame:
    """Read interaction CSV with a header, by default as five text columns; fields bind by position.

    An empty field is null and a quoted empty one is empty text. The reader tells them apart by a text that it puts in
    place of missing values; a new random one each time can't occur in the data.
    """
    missing = uuid.uuid4().hex
    return spark.read.schema(schema).options(**_CSV_FORMAT, multiLine=True, nullValue=missing, emptyValue="").csv(path)


def convert_jsonl_to_csv(lines: DataFrame, target: str) -> DataFrame:
    """Normalise raw review lines and write them as interaction CSV; returns the CSV read back."""
    records = jsonl.normalize_records(jsonl.scan_records(lines, keep=()), keep=())
    write_interaction_csv(records, target)
    return read_interaction_csv(lines.sparkSession, target)


def jsonl_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review file converted to interaction CSV, read back as text columns."""
    return convert_jsonl_to_csv(tables.review_json(spark, data_dir), scratch_path(spark, "reviews-csv"))


JSONL_TO_CSV_SQL = f"""
SELECT user_id, book_id,
       CAST(is_read AS VARCHAR) AS is_read, CAST(rating AS VARCHAR) AS rating, CAST(is_reviewed AS VARCHAR) AS is_reviewed
FROM ({NORMALIZE_RECORDS_SQL})
"""


def reviews_to_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The review file as a typed table with text ids, made from its interaction CSV and read back."""
    csv, target = scratch_path(spark, "reviews-csv"), scratch_path(spark, "reviews")
    convert_jsonl_to_csv(tables.review_json(spark, data_dir), csv)
    write_overwrite(read_interaction_csv(spark, csv, INTERACTIONS_TEXT), target)
    return read_typed(spark, target, INTERACTIONS_TEXT)


REVIEWS_TO_PARQUET_SQL = f"SELECT user_id, book_id, is_read, rating, is_reviewed FROM ({NORMALIZE_RECORDS_SQL})"


# ---------------------------------------------------------------- typed Parquet


def parquet_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The interaction log read with the declared five-int schema, after checking the stored schema."""
    return read_typed(spark, tables.path(data_dir, "shelf_log"), INTERACTIONS)


PARQUET_TYPED_SCAN_SQL = "SELECT user_id, book_id, is_read, rating, is_reviewed FROM shelf_log"
