"""recspark: recommendation analytics on large user-item interaction tables, built on Spark DataFrames.

The package is a set of functions from DataFrame to DataFrame:

- ``sources``: typed readers and writers for Parquet, CSV lines and JSON lines, with quarantine of bad input.
- ``operators``: activity filters, seeded sampling and splitting, id encoding, ranking and error metrics,
  a mean-rating stand-in predictor, matrix factorisation and tuning.
- ``plans``: skew-safe building blocks (salted joins, dense global numbering) that the operators share.
- ``streaming``: incremental ingest of arriving CSV and JSON-lines files with restart.
- ``jobs``: end-to-end jobs that read a folder of tables and return a result table.

The caller owns the SparkSession. Nothing is collected to the driver except small, bounded results
such as per-partition counts, a handful of scores or a configuration winner.
"""

from recspark.columns import Columns

__all__ = ["Columns"]
