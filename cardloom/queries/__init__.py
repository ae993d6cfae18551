"""Predefined queries: functions that take ``(spark, data_dir)`` and return one flat DataFrame.

``data_dir`` holds the input tables as ``<table>.parquet``. A query that runs a job gives it a
new output directory in the shared workspace. Each module has a companion ``<module>_sql`` with
reference implementations in plain DuckDB SQL, and the tests compare their results.
"""
