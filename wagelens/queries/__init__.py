"""Predefined queries. Each takes a SparkSession and a data directory of ``<table>.parquet`` inputs.

Queries that write output use a new scratch directory under ``spark.checkpoint.dir``. Each module's
companion ``<module>_sql`` provides equivalent DuckDB SQL, where possible, as a reference for the tests.
"""
