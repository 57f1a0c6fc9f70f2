"""The catalogue reports over the clean layer.

Each report is a function of the clean ``DataFrame``, so the same code serves
the stored ORC layer (daily refresh) and an in-memory cleaning of the dump.
The ``run_*`` wrappers clean the dump of ``tables_dir`` in memory first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.operators.relational import (
    credit_count,
    explode_array,
    filter_year_range,
    having_count,
    rows_at_max,
    semi_join_in,
    strip_key_prefix,
    top_k_by_count,
)
from folio.plans.cleaning import run_clean_rows

TOP_K = 5
FIRST_YEAR, LAST_YEAR = 1950, 1970


def top_genres(clean: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most frequent exact genre strings; ties by string ascending."""
    genres = explode_array(clean, "genres", "genre")
    return top_k_by_count(genres, "genre", k).select(F.col("genre").alias("top_5_genres"))


def longest_books(clean: DataFrame) -> DataFrame:
    """Title of every clean row at the highest page count, ties and repeats kept."""
    return rows_at_max(clean.select("title", "number_of_pages"), "number_of_pages").select("title")


def published_between(clean: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Clean rows of a range of years. Years are text of four digits, so the range is
    also put as text, which a scan of the stored layer can use to skip data."""
    as_text = F.col("publish_year").between(f"{first_year:04d}", f"{last_year:04d}")
    return filter_year_range(clean.where(as_text), "publish_year", first_year, last_year)


def monthly_books_and_authors(clean: DataFrame, first_year: int = FIRST_YEAR,
                              last_year: int = LAST_YEAR) -> DataFrame:
    """Credits and rows per publication month in a year range, in date order.

    One scan and one aggregate: credits are summed as array sizes rather than
    counted after an ``explode``, and a month with no credits is dropped by a
    filter instead of joining two aggregates. Year-only dates land in month 01,
    so that group is hot; partial aggregation absorbs it before the shuffle.
    """
    rows = published_between(clean, first_year, last_year)
    per_month = rows.groupBy("publish_year", "publish_month").agg(
        F.sum(credit_count()).alias("no_of_authors"),
        F.count(F.lit(1)).alias("no_of_books_published"),
    )
    return (per_month.where(F.col("no_of_authors") > 0)
            .orderBy("publish_year", "publish_month"))


def monthly_counts_by_join(clean: DataFrame, first_year: int = FIRST_YEAR,
                           last_year: int = LAST_YEAR) -> DataFrame:
    """The monthly report as an inner join of a credit and a book aggregate.

    The same result as :func:`monthly_books_and_authors`, written the long
    way: credits counted after ``explode``, books counted separately, the two
    joined on year and month (a month without credits finds no partner).
    """
    rows = published_between(clean, first_year, last_year)
    credits = (explode_array(rows, "authors", "author", "publish_year", "publish_month")
               .groupBy("publish_year", "publish_month").agg(F.count(F.lit(1)).alias("no_of_authors")))
    books = rows.groupBy("publish_year", "publish_month").agg(F.count(F.lit(1)).alias("no_of_books_published"))
    return (credits.join(books, ["publish_year", "publish_month"], "inner")
            .select("publish_year", "publish_month", "no_of_authors", "no_of_books_published")
            .orderBy("publish_year", "publish_month"))


def yearly_author_credits(clean: DataFrame) -> DataFrame:
    """Credits per publication year, for years with more than one credit."""
    return (clean.groupBy("publish_year")
            .agg(F.sum(credit_count()).alias("no_of_authors_with_one_book"))
            .where(F.col("no_of_authors_with_one_book") > 1))


def coauthor_pair_counts(clean: DataFrame) -> DataFrame:
    """Credits per (book key, author key) for book keys holding more than one credit.

    One pass over the clean rows: credits are exploded and counted per
    (book key, author key), a partial aggregate, so repeats of a hot key
    collapse map-side. Per-key totals come from a second partial aggregate
    over those counts, and the qualifying keys (more than one credit in
    total, over all rows of the key) are joined back to the pair counts.
    That join has no broadcast hint because the key set grows with the data;
    adaptive execution broadcasts it at run time only when small and splits
    a skewed key. Author keys that are null form their own group.
    """
    pairs = (clean.where(F.col("key").isNotNull())
             .select("key", F.explode(F.col("authors.key")).alias("author_key"))
             .groupBy("key", "author_key").agg(F.count(F.lit(1)).alias("n")))
    qualifying = having_count(pairs.groupBy("key").agg(F.sum("n").alias("credits")), "credits", 1)
    return semi_join_in(pairs, qualifying, "key")


def top_by_total(pairs: DataFrame, value: str, k: int, total_col: str = "credits") -> DataFrame:
    """Sum ``n`` per ``value`` and keep the ``k`` largest; ties by value ascending."""
    totals = pairs.groupBy(value).agg(F.sum("n").alias(total_col))
    return totals.orderBy(F.col(total_col).desc(), F.col(value).asc_nulls_first()).limit(k)


def top_coauthors(clean: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` authors credited most on book keys holding more than one credit."""
    top = top_by_total(coauthor_pair_counts(clean), "author_key", k)
    return top.select(strip_key_prefix(F.col("author_key")).alias("top_5_co_authors"))


def top_coauthor_counts(clean: DataFrame, k: int = TOP_K) -> DataFrame:
    """Like :func:`top_coauthors` but with full keys, counts and rank 1..k."""
    top = top_by_total(coauthor_pair_counts(clean), "author_key", k)
    order = Window.orderBy(F.col("credits").desc(), F.col("author_key").asc_nulls_first())
    # The window sees at most k rows: the top-k has already been taken.
    return top.withColumn("rank", F.row_number().over(order)).select("rank", "author_key", "credits")


def run_top_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_genres(run_clean_rows(spark, tables_dir))


def run_longest_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return longest_books(run_clean_rows(spark, tables_dir))


def run_monthly_books_and_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_books_and_authors(run_clean_rows(spark, tables_dir))


def run_monthly_counts_by_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_counts_by_join(run_clean_rows(spark, tables_dir))


def run_yearly_author_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_author_credits(run_clean_rows(spark, tables_dir))


def run_top_coauthors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_coauthors(run_clean_rows(spark, tables_dir))


def run_report_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """First ``n`` rows of the monthly report in its order, values untruncated."""
    return monthly_books_and_authors(run_clean_rows(spark, tables_dir)).limit(n)
