"""End-to-end jobs over a folder of tables.

Every public job function takes ``(spark, data_dir)``: ``data_dir`` is a folder holding the tables as
``<name>.parquet`` (``shelf_log``, ``shelf_csv``, ``review_json``, ``tuning_runs``). Jobs that write
output place it in a fresh folder under the session's shared checkpoint folder and return what they read
back. Constants ending in ``_SQL`` state the same result as SQL over views named after the tables; the
test suite runs them in DuckDB and compares.
"""
