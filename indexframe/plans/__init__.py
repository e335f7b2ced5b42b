"""Predefined queries over an archive: a directory of the Parquet tables in ``sources.tables``.

Every query takes a SparkSession and that directory and returns a DataFrame. Queries that also
write files take an ``output`` directory, which defaults to a new one in the shared scratch space.
The ``sql`` directory holds equivalent DuckDB queries that the tests use as a reference.
"""
