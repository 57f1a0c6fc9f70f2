"""folio: Spark jobs for a library catalogue's bulk dump.

The package cleans the raw edition dump into a partitioned ORC layer, answers
catalogue reports over it, merges the change feed into a current catalogue
(in batch and as Structured Streaming jobs) and profiles the data's quality.

Every public job is a plain ``DataFrame -> DataFrame`` function or a
``run_*(spark, tables_dir)`` wrapper that reads the input tables from a folder
of Parquet files. The caller owns the ``SparkSession``.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
