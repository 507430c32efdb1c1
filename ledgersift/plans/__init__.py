"""Predefined queries over a warehouse directory. Each takes `(spark, warehouse)` and returns a DataFrame.

Companion `*_sql` modules define equivalent DuckDB SQL over views of the same tables.
The tests compare each query's output with its reference SQL.
"""
