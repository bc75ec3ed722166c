"""Predefined queries that take a SparkSession and a data directory and return a DataFrame.

The data directory holds each input table as ``<name>.parquet``. Queries that write output use a new
working directory. To keep the output, call the job in `bidlens.plans` or `bidlens.streaming`.
"""
