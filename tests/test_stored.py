import os

from recspark.plans.stored import Stored, drop_stored, stored
from recspark.session import checkpoint_dir


def test_tables_go_when_dropped(spark):
    folder = checkpoint_dir(spark).removeprefix("file:")
    drop_stored(spark)
    before = set(os.listdir(folder)) if os.path.isdir(folder) else set()
    one = Stored(spark.range(5), "one")
    two = stored(spark.range(7), "two")
    assert one.frame.count() == 5 and two.count() == 7
    one.drop()
    one.drop()
    assert len(set(os.listdir(folder)) - before) == 1
    drop_stored(spark)
    assert set(os.listdir(folder)) == before
