"""The monthly report, kept current while the change feed arrives."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.functions.dates import with_normalized_publish_date
from folio.operators.relational import credit_count
from folio.operators.revisions import latest_by
from folio.plans.catalogue import feed_candidates, snapshot_candidates, utc_day
from folio.plans.cleaning import MIN_PAGES, MIN_YEAR
from folio.plans.daily_runs import ORDER
from folio.plans.reports import FIRST_YEAR, LAST_YEAR
from folio.session import new_output_dir, read_table
from folio.sources.feed import DELETE, feed_records, parse_feed_lines

MONTH = ["publish_year", "publish_month"]


def _counted(candidates: DataFrame) -> DataFrame:
    """Each version with the month and the credits that it adds to the report; null for
    deletions and for records that the cleaning drops."""
    dated = with_normalized_publish_date(candidates.select("key", *ORDER, "type", "run_day", "title", "number_of_pages", "publish_date", "authors"))
    year = F.col("publish_year").try_cast("int")
    counts = (F.col("title").isNotNull() & (F.col("number_of_pages") > MIN_PAGES) & (year > MIN_YEAR) & year.between(FIRST_YEAR, LAST_YEAR)
              & ~F.coalesce(F.col("type") == DELETE, F.lit(False)))
    return dated.select("key", "run_day", *ORDER, *(F.when(counts, F.col(c)).alias(c) for c in MONTH), F.when(counts, credit_count()).alias("credits"))


def monthly_totals(state: DataFrame, records: DataFrame) -> DataFrame:
    """The totals of every month after each ``run_day`` that touches it.

    The rows without a day are the report of ``state`` itself. Only what a day changes is
    added up: an edition that moves to another month leaves the old one. ``authors_before``
    and ``books_before`` are the totals before that day.
    """
    versions = (state.withColumn("run_day", F.lit(None).cast("date"))
                .unionByName(records.withColumn("run_day", utc_day("arrived_at"))))
    days = Window.partitionBy("key").orderBy(F.asc_nulls_first("run_day"))
    held = F.max(F.struct(*ORDER, *MONTH, "credits")).over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    moves = (latest_by(_counted(versions), ["key", "run_day"], ORDER).withColumn("after", held).withColumn("before", F.lag("after").over(days)))
    part = lambda version, sign: F.struct(*(F.col(version)[c].alias(c) for c in MONTH), (F.col(version)["credits"] * sign).alias("credits"), F.lit(sign).alias("books"))
    changes = (moves.select("run_day", F.inline(F.array(part("before", -1), part("after", 1)))).where("publish_year IS NOT NULL")
               .groupBy("run_day", *MONTH).agg(F.sum("credits").alias("credits"), F.sum("books").alias("books")))
    so_far = Window.partitionBy(*MONTH).orderBy(F.asc_nulls_first("run_day"))  # one row a day and month
    totals = changes.withColumns({"authors": F.sum("credits").over(so_far), "books_now": F.sum("books").over(so_far)})
    # Months without credits are not in the report.
    shown = lambda value, credits: F.when(credits > 0, value).otherwise(0).cast("long")
    authors_before = F.col("authors") - F.col("credits")
    return totals.select("run_day", *MONTH, shown(F.col("authors"), F.col("authors")).alias("no_of_authors"),
                         shown(F.col("books_now"), F.col("authors")).alias("no_of_books_published"),
                         shown(authors_before, authors_before).alias("authors_before"),
                         shown(F.col("books_now") - F.col("books"), authors_before).alias("books_before"))


def report_after(totals: DataFrame, day: dt.date | str | None = None) -> DataFrame:
    """The whole monthly report as it was after the run of ``day``, or after the last one."""
    past = totals if day is None else totals.where(F.col("run_day").isNull() | (F.col("run_day") <= F.lit(day).cast("date")))
    return latest_by(past, MONTH, ["run_day"]).where("no_of_authors > 0").select(*MONTH, "no_of_authors", "no_of_books_published")


def keep_monthly_report(state: DataFrame, lines: DataFrame, folder: str) -> DataFrame:
    """Bring the monthly report up to date with all arrival days in ``lines``.

    ``state`` is the edition snapshot (``snapshot_candidates``) or a later stored catalogue.
    Stores ``<folder>/totals``, from which ``report_after`` reads the report as of any run,
    and ``<folder>/report``, the current one. Returns the log: one row per run and month
    whose report row changed, came or went. Lines that are in ``state`` already change nothing.
    """
    spark = lines.sparkSession
    records = feed_candidates(feed_records(parse_feed_lines(lines.where("arrived_at IS NOT NULL"))))
    totals = monthly_totals(state, records)
    totals.write.parquet(f"{folder}/totals")
    stored = spark.read.schema(totals.schema).parquet(f"{folder}/totals")
    report_after(stored).write.parquet(f"{folder}/report")
    changed = (F.col("no_of_authors") != F.col("authors_before")) | (F.col("no_of_books_published") != F.col("books_before"))
    return stored.where(F.col("run_day").isNotNull() & changed)


def run_monthly_report_upkeep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The log of the whole feed, from the edition snapshot on."""
    return keep_monthly_report(snapshot_candidates(read_table(spark, tables_dir, "book_records")),
                               read_table(spark, tables_dir, "dump_lines"), new_output_dir(spark, "monthly"))
