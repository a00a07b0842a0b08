"""Predefined queries over a directory of Parquet tables. Each takes (spark, data_dir) and returns a DataFrame.

Queries that write data also take `output`, which defaults to a new directory under `spark.checkpoint.dir`.
Queries expressible in SQL are followed by a constant with the equivalent DuckDB SQL, and the tests compare the two.
"""
