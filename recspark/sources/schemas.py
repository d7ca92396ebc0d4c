"""Declared schemas of the tables the jobs read and write."""

from __future__ import annotations

from pyspark.sql import types as T

# Typed interaction log: five nullable ints, in this order.
INTERACTIONS = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("book_id", T.IntegerType()),
        T.StructField("is_read", T.IntegerType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("is_reviewed", T.IntegerType()),
    ]
)

# Indexed interactions with text ids, as the cross-validated experiment reads them.
INDEXED_TEXT = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("book_id", T.StringType()),
        T.StructField("is_read", T.IntegerType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("is_reviewed", T.IntegerType()),
        T.StructField("row_index", T.LongType()),
        T.StructField("book_id_index", T.IntegerType()),
        T.StructField("user_id_index", T.IntegerType()),
    ]
)

# Indexed interactions with int ids, as the index job writes them.
INDEXED = T.StructType(
    [
        T.StructField("user_id", T.IntegerType()),
        T.StructField("book_id", T.IntegerType()),
        T.StructField("is_read", T.IntegerType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("is_reviewed", T.IntegerType()),
        T.StructField("row_index", T.LongType()),
        T.StructField("book_id_index", T.IntegerType()),
        T.StructField("user_id_index", T.IntegerType()),
    ]
)

# Interactions with text ids, as review records and the CSV made of them hold them.
INTERACTIONS_TEXT = T.StructType(
    [
        T.StructField("user_id", T.StringType()),
        T.StructField("book_id", T.StringType()),
        T.StructField("is_read", T.IntegerType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("is_reviewed", T.IntegerType()),
    ]
)

# Raw line tables: one line of an export per row, in arrival order.
LINES = T.StructType([T.StructField("line_id", T.LongType(), False), T.StructField("line", T.StringType(), False)])

SCORE_ENTRY = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("reg_param", T.DoubleType()),
        T.StructField("score", T.DoubleType()),
    ]
)

# One record per finished tuning run.
RUN_HISTORY = T.StructType(
    [
        T.StructField("model_path", T.StringType()),
        T.StructField("data_path", T.StringType()),
        T.StructField("ranks", T.ArrayType(T.IntegerType())),
        T.StructField("reg_params", T.ArrayType(T.DoubleType())),
        T.StructField("scores", T.ArrayType(SCORE_ENTRY)),
        T.StructField("best_rank", T.IntegerType()),
        T.StructField("best_reg_param", T.DoubleType()),
        T.StructField("metric", T.StringType()),
        T.StructField("k", T.IntegerType()),
        T.StructField("test_score", T.DoubleType()),
        T.StructField("elapsed_seconds", T.DoubleType()),
        T.StructField("finished_at", T.TimestampType()),
    ]
)
