"""Predefined queries over a directory of tables. Each is a function of ``(spark, data_dir)``.

The directory holds ``manifests``, ``arrivals``, their raw forms ``manifest_lines`` and
``arrival_lines``, and the later deliveries ``manifest_updates`` and ``arrival_backfill``, each as
``NAME.parquet``. Queries that run a job give it a scratch directory and return its output.

Queries that can be expressed in SQL are paired with an equivalent DuckDB reference query. The tests
compare their results.
"""
