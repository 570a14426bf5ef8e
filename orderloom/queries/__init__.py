"""Predefined jobs over a directory of input tables, each a function of ``(spark, data_dir)``.

Jobs select the tables and default dates; the logic lives in ``plans``, ``streaming`` and
``learning``. Jobs that write tables take ``warehouse_dir`` and fall back to scratch space if it is omitted.

The ``.sql`` files next to the jobs are reference implementations in plain DuckDB SQL, not optimized for
scale. The tests compare each job with its reference SQL.
"""
