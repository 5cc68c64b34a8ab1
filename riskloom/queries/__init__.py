"""Predefined analyses and jobs over a warehouse: a directory with one ``<table>.parquet`` per table.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Any output is written to a new
directory under ``spark.checkpoint.dir``. Each module has a companion ``<module>_sql`` with reference
DuckDB SQL for the queries that have exact results, which the tests compare against.
"""
