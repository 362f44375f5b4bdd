"""Predefined queries. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a directory containing the tables described by :class:`riskloom.plans.dataset.Dataset`.
It is treated as read-only; queries write any output to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``_sql`` module that defines the same results in DuckDB SQL, as an
independent reference implementation for the tests.
"""
