"""Ready queries over a folder of landed tables.

Every query is a function ``f(spark, root, **params) -> DataFrame`` where
``root`` is the folder that holds the landed tables (``assortment.parquet``,
``scan_runs.parquet`` ...).  Modules keep, beside each query, a DuckDB SQL
statement that states the same result over the same tables; the test suite
compares the two.
"""
