"""Daily runs of the change feed, with a log of what each did to the catalogue."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.operators.revisions import latest_by
from folio.plans.catalogue import apply_checked_lines, feed_candidates, snapshot_candidates, utc_day
from folio.session import materialize, new_output_dir, read_table
from folio.sources.feed import DELETE, checked_lines, feed_records

ORDER = ["revision", "is_feed", "last_modified", "arrived_at", "line_id"]


def daily_changes(state: DataFrame, records: DataFrame) -> DataFrame:
    """Keys ``added``, ``removed`` and ``updated`` by each ``run_day``'s records.

    The row without a day counts the live keys of ``state`` as added. Each key is first
    reduced to one version a day; what the catalogue holds after a day is the greatest
    version up to then.
    """
    narrow = ["key", *ORDER, "type"]
    versions = (state.select(*narrow, F.lit(None).cast("date").alias("run_day"))
                .unionByName(records.select(*narrow, utc_day("arrived_at").alias("run_day"))))
    days = Window.partitionBy("key").orderBy(F.asc_nulls_first("run_day"))
    held = F.max(F.struct(*ORDER, "type")).over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = (latest_by(versions, ["key", "run_day"], ORDER).withColumn("after", held)
            .withColumn("before", F.lag("after").over(days)))
    live = lambda version: F.col(version).isNotNull() & ~F.coalesce(F.col(version)["type"] == DELETE, F.lit(False))
    was, is_ = live("before"), live("after")
    return runs.groupBy("run_day").agg(
        F.count_if(is_ & ~was).alias("added"), F.count_if(was & ~is_).alias("removed"),
        F.count_if(was & is_ & (F.col("before.revision") != F.col("after.revision"))).alias("updated"))


def catch_up(state: DataFrame, lines: DataFrame, folder: str, log: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Merge all arrival days in ``lines`` into a catalogue, and log each as a run.

    One pass does any number of days, with the result that single runs in order of date
    would have. ``state`` is the edition snapshot (``snapshot_candidates``) or an earlier
    run's catalogue, and ``log`` that run's log, whose days keep their entry when they
    are repeated. Stores ``catalogue``, ``quarantine`` and ``log`` in ``folder``; returns
    the stored catalogue, deletions included, and the log. Lines without a time of
    arrival belong to no day and are left out.
    """
    checked = materialize(checked_lines(lines.where("arrived_at IS NOT NULL")), "checked-lines")
    catalogue = apply_checked_lines(state, checked, folder)
    arrived = (checked.groupBy(utc_day("arrived_at").alias("run_day"))
               .agg(F.count("*").alias("lines"), F.count("reason").alias("quarantined")))
    changes = daily_changes(state, feed_candidates(feed_records(checked)))
    total = lambda column: F.coalesce(F.sum(column), F.lit(0)).alias(column)
    so_far = Window.orderBy(F.asc_nulls_first("run_day"))  # one row a day
    runs = (arrived.unionByName(changes, allowMissingColumns=True).groupBy("run_day")
            .agg(*map(total, ("lines", "quarantined", "added", "removed", "updated")))
            .withColumn("catalogue_rows", F.sum(F.col("added") - F.col("removed")).over(so_far))
            .where("run_day IS NOT NULL"))
    if log is not None:
        runs = log.unionByName(runs.join(log, "run_day", "left_anti"))
    runs.write.parquet(f"{folder}/log")
    return catalogue, state.sparkSession.read.schema(runs.schema).parquet(f"{folder}/log")


def run_daily_feed_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catch up on the whole feed from the edition snapshot and read the log."""
    return catch_up(snapshot_candidates(read_table(spark, tables_dir, "book_records")),
                    read_table(spark, tables_dir, "dump_lines"), new_output_dir(spark, "daily"))[1]
