"""Batch jobs.

Each job is a function of ``(spark, data_dir)`` that returns a DataFrame. Jobs that write output also take an
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

A job module's companion ``<module>_sql.py`` holds equivalent reference queries in plain DuckDB SQL. The jobs
never run these queries; the tests use them to verify job output.
"""
