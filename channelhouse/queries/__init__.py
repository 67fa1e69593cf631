"""Query entry points: each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` contains the input tables. Queries that write use a new scratch directory and read
their result back from it, so they can run at any time without touching production data. The
``sql`` directory contains equivalent DuckDB SQL definitions of the exact queries.
"""
