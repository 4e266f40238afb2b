"""Predefined queries over a data directory. Each is a function of `(spark, data_dir)`.

A data directory holds the shop's tables as `<name>.parquet` and is read-only; a query that runs a
job writes the job's outputs to scratch space. Where a result can be expressed in SQL, the constant
after the query holds a reference implementation in DuckDB SQL, written for clarity rather than
scale, and the tests compare the two.
"""
