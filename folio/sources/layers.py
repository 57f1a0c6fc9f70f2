"""The clean layer: ORC files partitioned by ``load_date``.

Writes go through Spark's file commit protocol. Task output is staged and
only a completed job publishes it, so a load that dies half way leaves the
layer as it was, and running it again yields exactly one copy of its day.

Two overwrite modes are offered:

* ``replace``: the load replaces the whole layer (static partition
  overwrite), the daily full-reload behaviour;
* ``partition``: the load replaces only the ``load_date`` partitions it
  writes (dynamic partition overwrite), so earlier days are kept as history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from folio.session import default_parallelism

PARTITION_COLUMN = "load_date"


def cap_partitions(df: DataFrame, max_files: int) -> DataFrame:
    """Merge partitions down to ``max_files`` without a shuffle; never adds any."""
    return df.coalesce(max_files)


def write_layer(df: DataFrame, path: str, mode: str = "replace", max_files: int | None = None,
                partition_column: str = PARTITION_COLUMN) -> None:
    """Write ``df`` as ORC partitioned by ``partition_column``.

    ``max_files`` (default: the cluster's default parallelism) caps the
    number of writer tasks with a ``coalesce``, which keeps the job a single
    narrow stage; each task writes one file per load date it holds.
    """
    if mode not in ("replace", "partition"):
        raise ValueError(f"mode must be 'replace' or 'partition', not {mode!r}")
    spark = df.sparkSession
    limit = max_files or default_parallelism(spark)
    (cap_partitions(df, limit).write
     .mode("overwrite")
     .option("partitionOverwriteMode", "static" if mode == "replace" else "dynamic")
     .partitionBy(partition_column)
     .orc(path))


def read_layer(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read every partition of an ORC layer; ``load_date`` comes back as a date.
    With ``schema``, a layer without rows can be read too."""
    return (spark.read.schema(schema) if schema else spark.read).orc(path)


def rows_per_load_date(layer: DataFrame) -> DataFrame:
    """One row per ``load_date`` with its row count."""
    return layer.groupBy(PARTITION_COLUMN).agg(F.count(F.lit(1)).alias("rows"))


def files_per_load_date(layer: DataFrame) -> DataFrame:
    """One row per ``load_date`` with its number of data files and rows.

    Files are counted from the scan's ``_metadata.file_path``, so the listing
    is distributed with the read itself.
    """
    return (layer.select(PARTITION_COLUMN, F.col("_metadata.file_path").alias("file"))
            .groupBy(PARTITION_COLUMN)
            .agg(F.count_distinct("file").alias("files"), F.count(F.lit(1)).alias("rows")))


def compact_layer(spark: SparkSession, path: str, max_files: int | None = None) -> None:
    """Rewrite each ``load_date`` partition of the layer into at most ``max_files`` files.

    Rows are spread over ``max_files`` buckets per day by a hash of their
    whole content (deterministic, so a retried task sends every row to the
    same bucket), shuffled so each bucket of a day lands in one task, and
    saved with a reliable checkpoint in the shared checkpoint folder. The
    checkpoint cuts the lineage to the files being replaced, after which the
    days are overwritten with dynamic partition overwrite. Rows, repeats
    included, are unchanged.
    """
    limit = max_files or default_parallelism(spark)
    layer = read_layer(spark, path)
    data_columns = [c for c in layer.columns if c != PARTITION_COLUMN]
    bucket = F.pmod(F.xxhash64(*data_columns), F.lit(limit))
    staged = (layer.repartition(F.col(PARTITION_COLUMN), bucket)
              .checkpoint(eager=True))
    (staged.write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(PARTITION_COLUMN)
     .orc(path))
