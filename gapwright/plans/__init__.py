"""Predefined queries over a folder of input tables.

Each query is a function ``(spark, folder) -> DataFrame``. Queries that depend on the run date also
take a ``lookback``. Queries that write tables also take a ``warehouse`` folder, which defaults to a
new folder under ``spark.checkpoint.dir``. Reports that take a ``warehouse`` read its prices,
members and changes instead of the input tables, so they reflect what the load jobs have written.

Each ``<topic>_sql`` module holds naive DuckDB SQL reference implementations of the queries in
``<topic>``, and the tests compare the two.
"""
