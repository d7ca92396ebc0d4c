"""Session helpers: the shared scratch folder and the recommended Spark settings.

Intermediate tables that must survive the loss of an executor are written under the folder the session
names in ``spark.checkpoint.dir`` (or set with ``SparkContext.setCheckpointDir``). That folder must be on
storage every executor can reach; the library never falls back to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings that suit the operators here: adaptive execution re-plans joins at run time, splits skewed
# join partitions and coalesces small shuffle partitions.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
}


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; raises when none is configured."""
    sc = spark.sparkContext
    path = sc.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if path:
            sc.setCheckpointDir(path)
            path = sc.getCheckpointDir()
    if not path:
        raise RuntimeError(
            "No checkpoint folder is configured: set spark.checkpoint.dir (or call "
            "SparkContext.setCheckpointDir) to a folder every executor can reach"
        )
    return path


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared checkpoint folder for an intermediate or output table."""
    return f"{checkpoint_dir(spark).rstrip('/')}/recspark-{name}-{uuid.uuid4().hex}"


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the recommended runtime settings on a session."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
