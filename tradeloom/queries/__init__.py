"""Predefined queries over a data folder, each a function of ``(spark, data_dir)``.

Monetary values are returned as ``double`` and integers as ``bigint``. Queries that write tables use a
new folder under ``spark.checkpoint.dir``, unless they accept an output path and one is provided.

Where a query can be expressed in plain SQL, a ``<NAME>_SQL`` constant next to it provides a straightforward
reference implementation in DuckDB's dialect. The tests validate each query against its reference SQL.
"""
