"""Keep the daily price history of a stock index complete, on Apache Spark.

``functions`` contains column expressions, ``operators`` and ``models`` contain DataFrame
transformations, ``sources`` reads and writes tables, ``jobs`` and ``streaming`` maintain a
warehouse, and ``plans`` composes them into queries over a folder of input tables.
"""
