"""Single steps of the cleaning and reporting jobs, runnable on their own.

Each ``run_*`` applies one building block to the edition table of
``tables_dir``, so a step can be inspected (or its plan explained) in
isolation from the job it belongs to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.dates import with_normalized_publish_date
from folio.operators.relational import (
    count_by,
    drop_nulls,
    filter_greater_than,
    filter_year_range,
    having_count,
    rows_at_max,
    semi_join_in,
    strip_key_prefix,
)
from folio.plans.cleaning import clean_editions, load_date_value, run_clean_rows
from folio.plans.pipeline import bind_table
from folio.session import default_parallelism, new_output_dir, read_table
from folio.sources.layers import cap_partitions, files_per_load_date, read_layer, write_layer

RUN_DATE = dt.date(2026, 12, 31)


def _books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "book_records")


def run_drop_nulls(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edition rows with a title (empty text and 'NULL' kept)."""
    return drop_nulls(_books(spark, tables_dir).select("key", "revision", "title"), "title")


def run_filter_greater_than(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edition rows with more than 20 pages (null page counts drop)."""
    return filter_greater_than(_books(spark, tables_dir).select("key", "revision", "number_of_pages"),
                               "number_of_pages", 20)


def run_filter_year_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edition rows whose normalised publication year lies in 1950-1970."""
    dated = with_normalized_publish_date(_books(spark, tables_dir).select("key", "revision", "publish_date"))
    return filter_year_range(dated, "publish_year", 1950, 1970)


def run_rows_at_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean row at the highest page count."""
    return rows_at_max(run_clean_rows(spark, tables_dir).select("key", "title", "number_of_pages"),
                       "number_of_pages")


def run_project_alias(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows projected and renamed."""
    return run_clean_rows(spark, tables_dir).select(
        F.col("key").alias("book_key"), F.col("publish_year").alias("year"), F.col("publish_month").alias("month"))


def run_add_load_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edition rows stamped with a fixed load date."""
    return _books(spark, tables_dir).select("key", "revision", load_date_value(RUN_DATE).alias("load_date"))


def run_semi_join_in(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows whose book key carries more than one author credit in total."""
    clean = run_clean_rows(spark, tables_dir).select("key", "title", F.col("authors.key").alias("author_keys"))
    qualifying = having_count(
        clean.where(F.col("key").isNotNull()).groupBy("key")
        .agg(F.sum(F.coalesce(F.size("author_keys"), F.lit(0))).alias("credits")), "credits", 1)
    return semi_join_in(clean, qualifying, "key").select("key", "title")


def run_count_by_composite_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean rows per publication year and month."""
    return count_by(run_clean_rows(spark, tables_dir), ["publish_year", "publish_month"], "books")


def run_global_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The highest page count among clean rows (null when there are none)."""
    return run_clean_rows(spark, tables_dir).agg(F.max("number_of_pages").alias("max_pages"))


def run_strip_key_prefix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Credited author keys with their first nine characters removed."""
    keys = _books(spark, tables_dir).select(F.explode("authors.key").alias("author_key")).distinct()
    return keys.select("author_key", strip_key_prefix(F.col("author_key")).alias("short_key"))


def run_cast_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Normalised publication years read as integers (unreadable text gives null)."""
    dated = with_normalized_publish_date(_books(spark, tables_dir).select("key", "publish_date"))
    return dated.select("key", "publish_year", F.col("publish_year").try_cast("int").alias("year"))


def run_array_struct_field(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each edition's author keys, taken from its array of author structs."""
    return _books(spark, tables_dir).select("key", F.col("authors.key").alias("author_keys"))


def run_temp_view(spark: SparkSession, tables_dir: str, view: str = "p_books_data") -> DataFrame:
    """The clean rows bound as a named view and read back through the catalogue."""
    bind_table(run_clean_rows(spark, tables_dir, RUN_DATE), view)
    return spark.table(view)


def run_cap_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Non-empty partitions and rows of the clean rows before and after capping."""
    limit = default_parallelism(spark)
    wide = clean_editions(_books(spark, tables_dir), RUN_DATE).repartition(limit * 2)

    def measure(df: DataFrame, stage: str) -> DataFrame:
        return (df.select(F.spark_partition_id().alias("part"))
                .agg(F.lit(stage).alias("stage"), F.count_distinct("part").alias("partitions"),
                     F.count(F.lit(1)).alias("rows")))

    return measure(wide, "before").unionByName(measure(cap_partitions(wide, limit), "after"))


def run_orc_partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store the clean layer and report its files and rows per load date."""
    path, clean = new_output_dir(spark, "orc-write"), clean_editions(_books(spark, tables_dir), RUN_DATE)
    write_layer(clean, path)
    return files_per_load_date(read_layer(spark, path, clean.schema))
