"""Item-side and coverage reports: how popular each book is and how much of a split is cold.

Popularity shows where the skew is (the few books that take a large share of all shelvings) and which
books form the long tail; cold-start coverage tells, before any model is fitted, how many held-out rows a
factor model cannot score because their user or book never occurs in training.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recspark.columns import DEFAULT, Columns
from recspark.plans.skew import DEFAULT_ROWS_PER_BUCKET, hot_keys, salted_join

# Rows that one task groups by book and user.
ROWS_PER_TASK = 1_000_000


def book_popularity(df: DataFrame, cols: Columns = DEFAULT) -> DataFrame:
    """Per non-null book: rows, distinct users, rated rows (rating > 0) and the mean of those ratings.

    Rows are first summed up for each pair of book and user, a key without heavy values, so a popular book's readers are
    counted by many tasks. Nearly every row is a pair of its own, so they are dealt out before any task groups them, and to
    more tasks the more rows there are. No task then holds more pairs in memory as the table grows.
    """
    rating = F.col(cols.rating)
    books = df.where(F.col(cols.item).isNotNull()).select(cols.item, cols.user, rating)
    tasks = -(-df.count() // ROWS_PER_TASK) or 1
    pairs = books.repartition(tasks, cols.item, cols.user).groupBy(cols.item, cols.user).agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count(F.when(rating > 0, True)).alias("_rated"),
        F.sum(F.when(rating > 0, rating)).alias("_sum"),
    )
    sums = pairs.groupBy(cols.item).agg(
        F.sum("_rows").alias("n_rows"),
        F.count(cols.user).alias("n_users"),
        F.sum("_rated").alias("n_rated"),
        F.sum("_sum").cast("double").alias("_sum"),
    )
    mean = F.when(F.col("n_rated") > 0, F.col("_sum") / F.col("n_rated")).alias("mean_rating")
    return sums.select(cols.item, "n_rows", "n_users", "n_rated", mean)


def cold_start_report(
    labelled: DataFrame, cols: Columns = DEFAULT, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET
) -> DataFrame:
    """Per held-out split: rows, and rows whose user, book or either has no rated training row.

    ``labelled`` carries a ``split`` column; training rows are those labelled 'train'. Rows with a null
    user or book count as cold on that side.
    """
    train = labelled.where(
        (F.col("split") == "train") & F.col(cols.user).isNotNull() & F.col(cols.item).isNotNull()
        & F.col(cols.rating).isNotNull()
    )
    known_users = train.groupBy(cols.user).agg(F.count(F.lit(1)).alias("_rows"))
    known_books = train.groupBy(cols.item).agg(F.count(F.lit(1)).alias("_rows"))
    held = labelled.where(F.col("split") != "train").select("split", cols.user, cols.item)
    tagged = salted_join(
        held, known_users.select(cols.user, F.lit(True).alias("_user_known")), [cols.user], "left",
        hot=hot_keys(known_users, [cols.user], "_rows", rows_per_bucket),
    )
    tagged = salted_join(
        tagged, known_books.select(cols.item, F.lit(True).alias("_book_known")), [cols.item], "left",
        hot=hot_keys(known_books, [cols.item], "_rows", rows_per_bucket),
    )
    user_cold = F.col("_user_known").isNull()
    book_cold = F.col("_book_known").isNull()
    return tagged.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count(F.when(user_cold, True)).alias("n_cold_user"),
        F.count(F.when(book_cold, True)).alias("n_cold_book"),
        F.count(F.when(user_cold | book_cold, True)).alias("n_cold"),
    )


def rating_distribution(labelled: DataFrame, cols: Columns = DEFAULT) -> DataFrame:
    """Rows per (split, rating value) and their share of the split's rows; rating 0 means unrated.

    Shows whether the split keeps the rating mix and how many rows carry no rating. The per-split
    totals come from a window over the aggregated table, which has one row per (split, rating value).
    """
    counts = labelled.groupBy("split", cols.rating).agg(F.count(F.lit(1)).alias("n_rows"))
    total = F.sum("n_rows").over(Window.partitionBy("split"))
    return counts.select("split", cols.rating, "n_rows", (F.col("n_rows") / total).alias("share"))
