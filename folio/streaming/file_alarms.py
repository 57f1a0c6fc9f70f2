"""Alarms for change-feed files that stay incomplete.

The announcements of files and their lines are two streams. For each file, state keeps
the announcement and the arrival times of its lines, and a timer waits for the file's
deadline. Time goes on with whatever either stream brings (its slower one sets the pace),
so an alarm is raised even if nothing more comes from the file itself. Event times are
passed on as plain numbers, so that no line is dropped for being late: a file's row is
simply written anew, and the newest row counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery

from folio.operators.revisions import latest_by
from folio.session import new_output_dir, table_path
from folio.streaming.feed_stream import feed_line_stream, read_batches, run_query, write_batch

FILE_SCHEMA = "file_id bigint, file_name string, published_at timestamp, declared_lines bigint"
STATUS_SCHEMA = "file_id bigint, published_at bigint, declared_lines bigint, lines_in_time bigint, complete_at bigint, alarm boolean, passed boolean"
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
#: Spark keeps timers only in this store.
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


class FileWatch(StatefulProcessor):
    """Follows one file; all times are microseconds."""

    def __init__(self, max_wait: int):
        self.max_wait = max_wait

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.announced = handle.getValueState("announced", "published_at long, declared_lines long")
        self.arrivals = handle.getListState("arrivals", "arrived_at long")

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        for part in rows:
            arrived = part["at"][~part["announces"]]
            if len(arrived):
                self.arrivals.appendList([(int(at),) for at in arrived])
            for at, declared in part.loc[part["announces"], ["at", "declared_lines"]].itertuples(index=False):
                self.announced.update((int(at), int(declared)))
                self.handle.registerTimer((int(at) + self.max_wait) // 1000 + 1)
        yield self.status(key, passed=False)

    def handleExpiredTimer(self, key: tuple, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        yield self.status(key, passed=True)

    def close(self) -> None:
        pass

    def status(self, key: tuple, passed: bool) -> pd.DataFrame:
        """The file's row. Until the deadline, ``alarm`` is null for an incomplete file."""
        published = declared = in_time = complete = alarm = None
        if self.announced.exists():
            published, declared = self.announced.get()
            deadline = published + self.max_wait
            arrived = sorted(at for at, in self.arrivals.get())
            in_time = sum(at <= deadline for at in arrived)
            if declared <= 0:
                complete = published
            elif len(arrived) >= declared:
                complete = arrived[declared - 1]
            alarm = False if complete is not None and complete <= deadline else True if passed else None
        numbers = [key[0], published, declared, in_time, complete]
        return pd.DataFrame({
            **{name: pd.array([n], "Int64") for name, n in zip(["file_id", "published_at", "declared_lines", "lines_in_time", "complete_at"], numbers)},
            "alarm": pd.array([alarm], "boolean"), "passed": [passed]})


def file_stream(spark: SparkSession, path: str, base_path: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of file announcements from Parquet files under ``path``."""
    reader = spark.readStream.schema(FILE_SCHEMA)
    for name, value in (("basePath", base_path), ("maxFilesPerTrigger", max_files_per_trigger)):
        reader = reader.option(name, value) if value else reader
    return reader.parquet(path)


def incomplete_file_stream(files: DataFrame, lines: DataFrame, table: str, checkpoint: str, max_wait_hours: float = 4,
                           until_done: bool = True) -> StreamingQuery:
    """Keep a row for each file in ``table``, rewritten when lines come or its deadline passes.

    A file is late if fewer than its declared lines have arrived ``max_wait_hours`` after
    it was published. ``read_file_alarms`` reads the table.
    """
    spark = files.sparkSession
    announcements = (files.withWatermark("published_at", "0 seconds")
                     .select("file_id", F.unix_micros("published_at").alias("at"), F.coalesce("declared_lines", F.lit(0)).alias("declared_lines"),
                             F.lit(True).alias("announces")))
    arrivals = (lines.withWatermark("arrived_at", "0 seconds")
                .select("file_id", F.unix_micros("arrived_at").alias("at"), F.lit(0).cast("long").alias("declared_lines"), F.lit(False).alias("announces")))
    statuses = (announcements.unionByName(arrivals).where("file_id IS NOT NULL AND at IS NOT NULL").groupBy("file_id")
                .transformWithStateInPandas(FileWatch(int(max_wait_hours * 3_600_000_000)), STATUS_SCHEMA, "update", "eventTime"))
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return run_query(statuses.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
                         .foreachBatch(lambda batch, batch_id: write_batch(batch, table, batch_id)), until_done)
    finally:
        spark.conf.set(STATE_STORE, before)


def read_file_alarms(spark: SparkSession, table: str, ended: bool = False) -> DataFrame:
    """The newest row of every file: ``alarm`` is false if it was complete in time, true if
    not, and null while its deadline lies ahead.

    ``ended`` says that nothing more will come: then all deadlines count as passed, and
    lines whose file was never announced raise an alarm too.
    """
    rows = latest_by(read_batches(spark, table, f"{STATUS_SCHEMA}, batch_id bigint"), ["file_id"], ["batch_id", "passed"])
    alarm = F.coalesce("alarm", F.lit(True)) if ended else F.col("alarm")
    return rows.select("file_id", F.timestamp_micros("published_at").alias("published_at"), "declared_lines", "lines_in_time",
                       F.timestamp_micros("complete_at").alias("complete_at"), alarm.alias("alarm"))


def run_stream_incomplete_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every file of the stored change feed, replayed as two streams to their end."""
    root = new_output_dir(spark, "stream-files")
    files = file_stream(spark, table_path(tables_dir, "dump_files") + "*", tables_dir)
    lines = feed_line_stream(spark, table_path(tables_dir, "dump_lines") + "*", tables_dir)
    incomplete_file_stream(files, lines, f"{root}/table", f"{root}/checkpoint")
    return read_file_alarms(spark, f"{root}/table", ended=True)
