"""Genre, page-count and title statistics over the clean edition records.

Genre strings compare exactly (case, white space and the full stop matter)
and every occurrence counts, repeats within a row included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.plans import reports
from folio.plans.cleaning import run_clean_rows
from folio.sources.layers import PARTITION_COLUMN


def _genre_rows(clean: DataFrame, *keep: str) -> DataFrame:
    return clean.select(*keep, F.explode("genres").alias("genre"))


def genre_counts(clean: DataFrame) -> DataFrame:
    """Occurrences of each exact genre string."""
    return _genre_rows(clean).groupBy("genre").agg(F.count(F.lit(1)).alias("cnt"))


def pages_by_genre(clean: DataFrame) -> DataFrame:
    """Occurrences and page-count statistics per exact genre string."""
    return (_genre_rows(clean, "number_of_pages").groupBy("genre")
            .agg(F.count(F.lit(1)).alias("books"),
                 F.avg("number_of_pages").alias("avg_pages"),
                 F.min("number_of_pages").alias("min_pages"),
                 F.max("number_of_pages").alias("max_pages")))


def genre_year_trend(clean: DataFrame) -> DataFrame:
    """Genre occurrences per year and each genre's share of the year's occurrences.

    The share's denominator is a window over one year's genre counts (at most
    one row per distinct genre), computed after the counts are aggregated.
    """
    counts = (_genre_rows(clean, "publish_year").groupBy("publish_year", "genre")
              .agg(F.count(F.lit(1)).alias("books")))
    per_year = Window.partitionBy("publish_year")
    return counts.withColumn("share", F.col("books") / F.sum("books").over(per_year))


def approx_top_genres(clean: DataFrame, k: int = 10, max_items: int = 4096) -> DataFrame:
    """The ``k`` most frequent genre strings from a frequent-items sketch.

    Each task keeps a bounded sketch of at most ``max_items`` counters
    (``approx_top_k``); sketches merge in the final aggregate, so memory does
    not grow with the number of rows or distinct genres.
    """
    sketch = _genre_rows(clean).agg(F.expr(f"approx_top_k(genre, {k}, {max_items})").alias("top"))
    return (sketch.select(F.inline("top"))
            .select(F.col("item").alias("genre"), F.col("count").cast("double").alias("est_count")))


def title_word_counts(clean: DataFrame) -> DataFrame:
    """Word frequencies: titles lower-cased and split at non-letters and non-digits."""
    words = F.split(F.lower(F.col("title")), r"[^\p{L}\p{N}]+")
    return (clean.select(F.explode(words).alias("word")).where(F.col("word") != "")
            .groupBy("word").agg(F.count(F.lit(1)).alias("cnt")))


def median_pages_by_year(clean: DataFrame) -> DataFrame:
    """Exact median, minimum and maximum page count per publication year.

    ``median`` keeps a value-to-count map per group (partially aggregated),
    so its memory is bounded by the distinct page counts of a year.
    """
    return clean.groupBy("publish_year").agg(
        F.count(F.lit(1)).alias("books"),
        F.median("number_of_pages").cast("double").alias("median_pages"),
        F.min("number_of_pages").alias("min_pages"),
        F.max("number_of_pages").alias("max_pages"))


def approx_page_quantiles(clean: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate quartiles of page counts per year, with bounded memory.

    ``percentile_approx`` returns values present in the data with a rank
    error of about ``1/accuracy`` of the group size.
    """
    q = F.percentile_approx("number_of_pages", [0.25, 0.5, 0.75], accuracy)
    return (clean.groupBy("publish_year").agg(q.alias("q"))
            .select("publish_year", F.col("q")[0].alias("p25"), F.col("q")[1].alias("p50"),
                    F.col("q")[2].alias("p75")))


def sample_by_year(clean: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Keep each clean row independently with probability ``fraction``.

    A Bernoulli draw per row gives every year the same expected fraction, so
    the sample is stratified by year without listing the years first. The
    draw is a hash of the seed, the record's content and, among exact copies,
    the copy's number, so the same seed gives the same sample on any day and
    however the input is partitioned.
    """
    content = F.xxhash64(*(c for c in clean.columns if c != PARTITION_COLUMN))
    copies = clean.groupBy("key", "revision", "publish_year", content.alias("content")).agg(F.count("*").alias("copies"))
    draw = lambda copy: F.pmod(F.xxhash64(F.lit(seed), "content", copy), F.lit(1_000_000_007)) / 1_000_000_007
    kept = F.filter(F.sequence(F.lit(1).cast("long"), "copies"), lambda copy: draw(copy) < fraction)
    return copies.select("key", "revision", "publish_year", F.explode(kept)).drop("col")


def monthly_running_totals(monthly: DataFrame) -> DataFrame:
    """Running totals over the monthly report's rows in date order.

    The report has at most one row per month of its year range (252 rows for
    1950-1970), so one ordered window over it is cheap.
    """
    order = Window.orderBy("publish_year", "publish_month")
    running = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.select(
        "publish_year", "publish_month", "no_of_books_published",
        F.sum("no_of_books_published").over(running).alias("cumulative_books"),
        F.sum("no_of_authors").over(running).alias("cumulative_credits"),
        (F.col("no_of_books_published") - F.lag("no_of_books_published").over(order)).alias("books_change"),
    )


def run_genre_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_counts(run_clean_rows(spark, tables_dir))


def run_pages_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return pages_by_genre(run_clean_rows(spark, tables_dir))


def run_genre_year_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_year_trend(run_clean_rows(spark, tables_dir))


def run_approx_top_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_genres(run_clean_rows(spark, tables_dir))


def run_title_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_word_counts(run_clean_rows(spark, tables_dir))


def run_median_pages_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return median_pages_by_year(run_clean_rows(spark, tables_dir))


def run_approx_page_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_page_quantiles(run_clean_rows(spark, tables_dir))


def run_sample_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_by_year(run_clean_rows(spark, tables_dir))


def run_monthly_running_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_running_totals(reports.monthly_books_and_authors(run_clean_rows(spark, tables_dir)))
