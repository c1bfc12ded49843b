"""Predefined queries on the rental service's tables, each a function of `(spark, data_dir)`.

The `<NAME>_SQL` constant next to a query is its DuckDB SQL equivalent. It serves as a concise
specification of the expected result, and the tests compare the two.
"""
