"""Matrix factorisation with alternating least squares, on dense encoded ids.

The model is MLlib's explicit-feedback ALS with non-negative factors: the prediction for (user, item) is
the dot product of their factors, with no bias and no clipping, and regularisation is scaled by each
user's and item's rating count. Raw ids are first encoded with dense sorted dictionaries
(``recspark.operators.encoding``), which keeps ALS's hash blocking balanced and admits ids of any type;
the dictionaries are stored with the model so predictions come back with the raw ids.

Fits are reproducible: the seed and the block counts are fixed parameters. Rows whose user or item has
no factor (never seen in training, or null) are dropped when scoring.

MLlib reads all ratings of a user or item in one task. Where somebody has too many for that, ``recspark.operators.als`` solves
the same problem with them spread over several.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recspark.columns import DEFAULT, Columns
from recspark.operators import encoding
from recspark.operators.als import Factors, SpreadALS
from recspark.plans.rows import materialize
from recspark.plans.skew import DEFAULT_ROWS_PER_BUCKET, hot_keys, salted_join
from recspark.plans.stored import Stored, stored

# How many blocks ALS cuts users and items into. One task reads a block, so without the setting there is a block for so many
# rows, and at least the default number. The factors depend on it, so it never comes from the cluster: refits stay identical.
BLOCKS_SETTING, DEFAULT_BLOCKS, ROWS_PER_BLOCK = "spark.recspark.als.blocks", 10, 5_000_000

_U, _I = "_user_index", "_item_index"


@dataclass(frozen=True)
class ALSConfig:
    """Parameters of one fit."""

    rank: int = 5
    reg_param: float = 0.1
    max_iter: int = 5
    seed: int = 123
    blocks: int | None = None  # of users and of items; by default the session's setting BLOCKS_SETTING, else by rows
    checkpoint_interval: int = 10

    def validate(self) -> None:
        if self.rank < 1 or self.max_iter < 1 or (self.blocks is not None and self.blocks < 1):
            raise ValueError("rank, max_iter and blocks must be positive")
        if self.reg_param < 0:
            raise ValueError("reg_param must be non-negative")


@dataclass
class IdEncoder:
    """Dense sorted dictionaries of the user and item ids of a training set."""

    users: DataFrame  # (raw user id, _user_index, _rows)
    items: DataFrame  # (raw item id, _item_index, _rows)
    cols: Columns = DEFAULT
    _hot: dict = field(default_factory=dict, repr=False)  # what ``hot`` found, by side and budget
    _blocks: int | None = field(default=None, repr=False)  # what ``blocks`` found

    @classmethod
    def build(cls, train: DataFrame, cols: Columns = DEFAULT) -> IdEncoder:
        """Sorted dictionaries of the training ids. Sorting makes the dense ids, and with them ALS's
        seeded initial factors, independent of how the input is partitioned, so refits are identical."""
        rows = training_rows(train, cols)
        users = encoding.build_dictionary(rows, cols.user, _U)
        users = users.withColumn(_U, encoding.checked_int(F.col(_U), "user index"))
        items = encoding.build_dictionary(rows, cols.item, _I)
        items = items.withColumn(_I, encoding.checked_int(F.col(_I), "item index"))
        return cls(materialize(users), materialize(items), cols)

    @classmethod
    def of_indexed(cls, rows: DataFrame, cols: Columns = DEFAULT) -> IdEncoder:
        """The dictionaries that rows from ``already_encoded`` were numbered with, read off the rows themselves."""
        pairs = lambda key, index: rows.groupBy(key, index).agg(F.count(F.lit(1)).alias("_rows"))
        return cls(materialize(pairs(cols.user, _U)), materialize(pairs(cols.item, _I)), cols)

    def hot(self, index: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame | None:
        """The hot keys of one side, looked up once for all plans that score with it; None if there are none.

        Their number is bounded (``plans.skew``), so they are held as local rows.
        """
        if (index, rows_per_bucket) not in self._hot:
            found = hot_keys(self.users if index == _U else self.items, [index], "_rows", rows_per_bucket)
            rows = found.collect()
            self._hot[index, rows_per_bucket] = found.sparkSession.createDataFrame(rows, found.schema) if rows else None
        return self._hot[index, rows_per_bucket]

    def spread(self, index: str, rows_per_bucket: int) -> dict[int, int]:
        """The hot keys of one side and the number of buckets of each."""
        hot = self.hot(index, rows_per_bucket)
        return {key: buckets for key, buckets in hot.collect()} if hot is not None else {}

    def blocks(self) -> int:
        """Blocks for a fit on the rows behind the dictionaries."""
        if self._blocks is None:
            rows = self.users.agg(F.sum("_rows")).first()[0] or 0
            self._blocks = max(DEFAULT_BLOCKS, -(-rows // ROWS_PER_BLOCK))
        return self._blocks

    def encode(self, rows: DataFrame) -> DataFrame:
        """Rows whose user and item are both in the dictionaries, with their dense indexes attached."""
        c = self.cols
        out = encoding.apply_dictionary(rows, self.users, c.user, _U)
        return encoding.apply_dictionary(out, self.items, c.item, _I)

    def save(self, path: str) -> None:
        self.users.write.mode("overwrite").parquet(f"{path}/user_dictionary")
        self.items.write.mode("overwrite").parquet(f"{path}/item_dictionary")

    @classmethod
    def load(cls, spark: SparkSession, path: str, cols: Columns = DEFAULT) -> IdEncoder:
        return cls(spark.read.parquet(f"{path}/user_dictionary"), spark.read.parquet(f"{path}/item_dictionary"), cols)


@dataclass
class RatingModel:
    """A fitted ALS model with the id dictionaries it was trained under."""

    als: Factors
    encoder: IdEncoder

    def factors(self) -> DataFrame:
        """(side, id, features): one row per training user ('user') and item ('book')."""
        c = self.encoder.cols
        users = self.als.userFactors.join(self.encoder.users.select(c.user, F.col(_U).alias("id")), "id").select(
            F.lit("user").alias("side"), F.col(c.user).alias("id"), "features"
        )
        items = self.als.itemFactors.join(self.encoder.items.select(c.item, F.col(_I).alias("id")), "id").select(
            F.lit("book").alias("side"), F.col(c.item).alias("id"), "features"
        )
        return users.unionByName(items)

    def predict_encoded(self, encoded: DataFrame, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET) -> DataFrame:
        """Score rows that already carry dense indexes; the indexes are dropped from the result."""
        return score_encoded(encoded, self.als.userFactors, self.als.itemFactors, self.encoder, (), (), rows_per_bucket)

    def predict(self, rows: DataFrame) -> DataFrame:
        """``rows`` plus a float ``prediction``; rows whose user or item has no factor are dropped."""
        return self.predict_encoded(self.encoder.encode(rows))

    def save(self, path: str) -> None:
        """Save the model and its id dictionaries under ``path``, replacing an earlier model there."""
        self.als.save(f"{path}/als")
        self.encoder.save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str, cols: Columns = DEFAULT) -> RatingModel:
        """Load a model saved with ``save``."""
        return cls(Factors.load(spark, f"{path}/als"), IdEncoder.load(spark, path, cols))


def score_encoded(
    encoded: DataFrame,
    user_factors: DataFrame,
    item_factors: DataFrame,
    encoder: IdEncoder,
    user_tags: Sequence[str],
    item_tags: Sequence[str],
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
) -> DataFrame:
    """Score encoded rows with the factors (id, features) of one model, or of many at once.

    With many, the factor tables have columns that name their model. Rows meet user factors of the same
    ``user_tags``, then item factors of the same ``item_tags``; tags that only the user factors have are added to the rows.
    A popular item's rows spread over several tasks when they meet its factors, and so do a very active user's.
    """
    out = encoded
    for index, factors, tags in ((_U, user_factors, user_tags), (_I, item_factors, item_tags)):
        found = factors.withColumnsRenamed({"id": index, "features": f"{index}_factors"})
        out = salted_join(out, found, [*tags, index], hot=encoder.hot(index, rows_per_bucket))
    products = F.zip_with(f"{_U}_factors", f"{_I}_factors", lambda a, b: a * b)
    dot = F.aggregate(products, F.lit(0.0).cast("float"), lambda total, x: total + x)
    kept = [c for c in encoded.columns if c not in (_U, _I)]
    return out.select(*kept, *[t for t in item_tags if t not in kept], dot.alias(encoder.cols.prediction))


def already_encoded(rows: DataFrame, user_index: str, item_index: str) -> DataFrame:
    """Rows whose dense int indexes stand in the named columns, in the form that ``fit_encoded`` and scoring take."""
    return rows.withColumnsRenamed({user_index: _U, item_index: _I})


def training_rows(train: DataFrame, cols: Columns = DEFAULT) -> DataFrame:
    """Rows ALS can learn from: non-null user, item and rating. Every repeat counts as a rating."""
    return train.where(F.col(cols.user).isNotNull() & F.col(cols.item).isNotNull() & F.col(cols.rating).isNotNull())


def fit_encoded(encoded_train: DataFrame, encoder: IdEncoder, config: ALSConfig = ALSConfig()) -> RatingModel:
    """Fit on training rows already encoded by ``encoder`` (reuse one encoding across many fits)."""
    config.validate()
    cols = encoder.cols
    rows = encoded_train.select(_U, _I, F.col(cols.rating).cast("float").alias("_rating"))
    blocks = config.blocks or int(rows.sparkSession.conf.get(BLOCKS_SETTING, None) or encoder.blocks())
    # Whoever has a large part of a block's rows is spread over several.
    spread = tuple(encoder.spread(index, max(ROWS_PER_BLOCK // 4, 1)) for index in (_U, _I))
    als = (SpreadALS if any(spread) else ALS)(
        rank=config.rank,
        maxIter=config.max_iter,
        regParam=config.reg_param,
        numUserBlocks=blocks,
        numItemBlocks=blocks,
        implicitPrefs=False,
        nonnegative=True,
        seed=config.seed,
        checkpointInterval=config.checkpoint_interval,
        userCol=_U,
        itemCol=_I,
        ratingCol="_rating",
        coldStartStrategy="drop",
    )
    als.spread = spread
    fitted = als.fit(rows)
    return RatingModel(Factors(fitted.rank, fitted.userFactors, fitted.itemFactors), encoder)


def fit(train: DataFrame, config: ALSConfig = ALSConfig(), cols: Columns = DEFAULT) -> RatingModel:
    """Fit non-negative explicit ALS on the training rows, with ids encoded densely in key order."""
    config.validate()
    # The dictionaries and the encoding read the rows, and a fit reads them more than once.
    rows = Stored(training_rows(train, cols).select(cols.user, cols.item, cols.rating), "training-rows")
    encoder = IdEncoder.build(rows.frame, cols)
    encoded = stored(encoder.encode(rows.frame).select(_U, _I, cols.rating), "encoded-rows")
    rows.drop()
    return fit_encoded(encoded, encoder, config)
