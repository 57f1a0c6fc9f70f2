"""Session-level helpers: where jobs may write and how tables are loaded."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the shared folder the cluster names for checkpoints.

    Jobs that must write intermediate or output tables (clean layers, report
    folders, streaming checkpoints) put them under this folder, which every
    executor can reach. It comes from ``spark.checkpoint.dir`` or from the
    folder set with ``SparkContext.setCheckpointDir``.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            path = None
    if not path:
        raise ValueError(
            "spark.checkpoint.dir is not set: jobs that write need a folder "
            "shared by the whole cluster"
        )
    return path.rstrip("/")


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared folder, for one run."""
    return f"{shared_dir(spark)}/folio/{name}-{uuid.uuid4().hex[:12]}"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of the catalogue dump by name."""
    return spark.read.parquet(table_path(tables_dir, name))


def default_parallelism(spark: SparkSession) -> int:
    """The cluster's default parallelism (total executor cores)."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.default.parallelism", "200"))


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


class RoundTable:
    """A table that a loop writes anew in every round.

    It lies in the shared folder, so a lost executor costs at most the round at work.
    The last two rounds are kept; earlier ones are removed, since nothing refers to them.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark, self.folder, self.rounds = spark, new_output_dir(spark, name), 0

    def write(self, df: DataFrame) -> DataFrame:
        """Store this round's rows and read them back."""
        path = f"{self.folder}/{self.rounds}"
        df.write.parquet(path)
        if self.rounds >= 2:
            _remove(self.spark, f"{self.folder}/{self.rounds - 2}")
        self.rounds += 1
        return self.spark.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    Used by iterative jobs to cut the lineage each round: one write job, no
    recomputation (an eager ``checkpoint()`` computes its input twice), and
    the table survives the loss of any executor.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def stored_meanwhile(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """:func:`materialize` for a large table that only the ``with`` block needs.

    It is removed at the end of the block, so what is built from it must be stored by then.
    """
    spark = df.sparkSession
    path = new_output_dir(spark, name)
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        _remove(spark, path)
