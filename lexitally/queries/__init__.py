"""Predefined queries over a folder of tables. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that can be expressed in SQL have a matching ``*_SQL`` constant with a DuckDB reference query over
views named after the tables. The tests compare each query's result against its reference SQL.
"""
