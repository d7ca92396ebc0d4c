"""Seeded uniform values from an MD5 hash.

``u(salt, keys...)`` is the first 8 hex digits of the MD5 of the text ``seed:salt:key1:key2...``, read as an
unsigned integer and divided by 2^32. It lies in [0, 1), depends only on the row's keys, and so gives the
same samples and splits however the data is partitioned, on every rerun and in any SQL engine with MD5.
Each purpose uses its own salt so that, for example, a user sample is independent of the train/test split.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 123

# Salts, one per purpose.
SALT_SAMPLE = "sample"
SALT_SPLIT = "split"
SALT_FOLD = "fold"
SALT_HOLDOUT = "holdout"
SALT_SHUFFLE = "shuffle"

_TWO_POW_32 = 4294967296.0


def key_text(col: Column | str) -> Column:
    """A key as text for hashing; a null key is written as empty text."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.cast("string"), F.lit(""))


def _digest(salt: str, keys: tuple[Column | str, ...], seed: int) -> Column:
    parts = [F.lit(str(seed)), F.lit(salt)] + [key_text(k) for k in keys]
    return F.substring(F.md5(F.concat_ws(":", *parts)), 1, 8)


def seeded_uniform(salt: str, *keys: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """u(salt, keys): a value in [0, 1) from the MD5 of 'seed:salt:key1:key2...'."""
    return F.conv(_digest(salt, keys, seed), 16, 10).cast("bigint") / F.lit(_TWO_POW_32)


def seeded_below(share: float, salt: str, *keys: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Whether u(salt, keys) < ``share``, told from the hex digits, which sort like the numbers they write."""
    limit = math.ceil(share * _TWO_POW_32)
    if not 0 < limit < _TWO_POW_32:
        return F.lit(limit > 0)
    return _digest(salt, keys, seed) < F.lit(f"{limit:08x}")
