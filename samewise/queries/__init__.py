"""Predefined jobs over a dataset folder of papers, offers and graphs (see ``dataset``).

Each job takes a SparkSession and the folder path, and returns a DataFrame. Jobs that persist output
write to a new folder under ``spark.checkpoint.dir`` and log their report. Each module has a ``_sql``
counterpart with equivalent DuckDB queries, which the tests use as a reference implementation.
"""
