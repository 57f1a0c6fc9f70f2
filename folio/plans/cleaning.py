"""Raw edition dump to the clean layer, and the audits around it.

Rules, in order: the title is not null (empty text and ``'NULL'`` pass), the
page count is above 20 (null fails), the publish date is normalised and its
integer year is above 1950 (null dates and the ``1900-01-01`` fallback fail;
``9999`` passes). Every input column passes through unchanged; the clean
rows gain ``new_publish_date``, ``publish_year``, ``publish_month``,
``publish_day`` and ``load_date``. Nothing is deduplicated.

The whole job is one narrow stage: the two simple rules are pushed into the
Parquet/ORC scan and the date rule runs as native expressions.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.dates import with_normalized_publish_date
from folio.operators.relational import drop_nulls, filter_greater_than
from folio.session import read_table

MIN_PAGES = 20
MIN_YEAR = 1950


def load_date_value(run_date: dt.date | str | None) -> Column:
    """The load date as a date column: the given day, else today's date."""
    if run_date is None:
        return F.current_date()
    return F.lit(run_date).cast("date")


def clean_editions(raw: DataFrame, run_date: dt.date | str | None = None,
                   min_pages: int = MIN_PAGES, min_year: int = MIN_YEAR) -> DataFrame:
    """Apply the cleaning rules and add the date parts and ``load_date``."""
    df = drop_nulls(raw, "title")
    df = filter_greater_than(df, "number_of_pages", min_pages)
    df = with_normalized_publish_date(df)
    df = filter_greater_than(df, "publish_year", min_year)
    return df.withColumn("load_date", load_date_value(run_date))


def clean_rejects(raw: DataFrame, min_pages: int = MIN_PAGES, min_year: int = MIN_YEAR) -> DataFrame:
    """Raw rows the cleaning drops, each with the first rule it fails."""
    df = with_normalized_publish_date(raw)
    year = F.col("publish_year").try_cast("int")
    reason = (
        F.when(F.col("title").isNull(), F.lit("null_title"))
        .when(F.col("number_of_pages").isNull() | (F.col("number_of_pages") <= min_pages), F.lit("few_pages"))
        .when(year.isNull() | (year <= min_year), F.lit("early_or_bad_date"))
    )
    return (df.withColumn("reason", reason)
            .where(F.col("reason").isNotNull())
            .select("key", "revision", "title", "number_of_pages", "publish_date", "reason"))


def load_audit(raw: DataFrame, min_pages: int = MIN_PAGES, min_year: int = MIN_YEAR) -> DataFrame:
    """Rows left after each cleaning rule, from a single scan and aggregate.

    Each stage is a conditional count over the same rows, so the job reads
    the dump once and needs no shuffle beyond the final one-row merge.
    """
    df = with_normalized_publish_date(raw.select("title", "number_of_pages", "publish_date"))
    titled = F.col("title").isNotNull()
    paged = titled & (F.col("number_of_pages") > min_pages)
    dated = paged & (F.col("publish_year").try_cast("int") > min_year)
    counts = df.agg(
        F.count(F.lit(1)).alias("s1"),
        F.count_if(titled).alias("s2"),
        F.count_if(paged).alias("s3"),
        F.count_if(dated).alias("s4"),
    )
    names = ["input", "title_not_null", "pages_over_20", "year_over_1950"]
    stages = F.array(*[
        F.struct(F.lit(i + 1).alias("stage_no"), F.lit(name).alias("stage"), F.col(f"s{i + 1}").alias("rows"))
        for i, name in enumerate(names)
    ])
    return counts.select(F.inline(stages))


def normalize_publish_dates(raw: DataFrame) -> DataFrame:
    """Every input row with its normalised publish date and date parts."""
    return with_normalized_publish_date(raw.select("key", "publish_date"))


def run_clean_rows(spark: SparkSession, tables_dir: str, run_date: dt.date | str | None = None) -> DataFrame:
    """The clean rows of the edition dump, computed in memory (not stored)."""
    return clean_editions(read_table(spark, tables_dir, "book_records"), run_date)


def run_load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_audit(read_table(spark, tables_dir, "book_records"))


def run_normalize_publish_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalize_publish_dates(read_table(spark, tables_dir, "book_records"))
