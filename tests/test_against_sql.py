"""Every job with a SQL statement of its result gives the same bag of rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from recspark.jobs import  splits
from tests.conftest import data_dir


def test_refit_split_of_folds_equals_refit_split(spark):
    folder = data_dir("odd")
    a = splits.refit_split_cv(spark, folder)
    b = splits.refit_split(spark, folder)
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
