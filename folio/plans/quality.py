"""Data-quality profiles and lookups over the edition, work and language tables."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from folio.functions.dates import add_date_shape, normalize_date, year_of
from folio.operators.revisions import latest_by
from folio.plans.catalogue import latest_revision_per_key
from folio.session import read_table


def field_completeness(books: DataFrame) -> DataFrame:
    """Per column: all rows, nulls and empties (blank text or empty arrays).

    One pass computes every column's counts in a single aggregate; the
    one-row result is then turned into one row per column.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for field in books.schema.fields:
        c = F.col(field.name)
        if isinstance(field.dataType, StringType):
            empty = F.regexp_replace(c, r"^\s+|\s+$", "") == ""
        elif isinstance(field.dataType, ArrayType):
            empty = F.size(c) == 0
        else:
            empty = F.lit(False)
        aggs += [F.count_if(c.isNull()).alias(f"n_{field.name}"),
                 F.count_if(F.coalesce(empty, F.lit(False))).alias(f"e_{field.name}")]
    row = books.agg(*aggs)
    stats = F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col("__rows").alias("rows"),
                 F.col(f"n_{f.name}").alias("nulls"), F.col(f"e_{f.name}").alias("empties"))
        for f in books.schema.fields
    ])
    return row.select(F.inline(stats))


def date_shape_profile(books: DataFrame) -> DataFrame:
    """Rows per publish-date shape: null, fallback, year, year_month, full."""
    return (add_date_shape(books.select("publish_date"), "publish_date", "shape")
            .groupBy("shape").agg(F.count(F.lit(1)).alias("rows")))


def isbn_digits(isbn: Column) -> Column:
    return F.regexp_replace(isbn, r"[-\s]", "")


def isbn13_valid(digits: Column) -> Column:
    """13 digits starting 978/979 whose 1,3,1,3... weighted sum is a multiple of 10."""
    weighted = F.aggregate(
        F.sequence(F.lit(0), F.lit(12)), F.lit(0),
        lambda acc, i: acc + F.substring(digits, i + 1, 1).cast("int") * F.when(i % 2 == 0, 1).otherwise(3))
    return F.coalesce(digits.rlike(r"^97[89][0-9]{10}$") & (weighted % 10 == 0), F.lit(False))


def isbn_check(books: DataFrame) -> DataFrame:
    """Every distinct (edition key, ISBN-13 text) with its digits and validity."""
    pairs = (books.select("key", F.explode("isbn_13").alias("isbn"))
             .where(F.col("isbn").isNotNull()).distinct())
    digits = isbn_digits(F.col("isbn"))
    return pairs.select("key", "isbn", digits.alias("isbn_digits"), isbn13_valid(digits).alias("valid"))


def valid_isbn_keys(books: DataFrame) -> DataFrame:
    """Distinct (valid ISBN digits, edition key) pairs."""
    return (isbn_check(books).where("valid")
            .select("isbn_digits", "key").distinct())


def isbn_shared_keys(books: DataFrame) -> DataFrame:
    """Valid ISBNs held by more than one edition key, with the sorted key list."""
    return (valid_isbn_keys(books).groupBy("isbn_digits")
            .agg(F.count(F.lit(1)).alias("keys"), F.array_sort(F.collect_list("key")).alias("key_list"))
            .where(F.col("keys") > 1))


def books_per_language(books: DataFrame, languages: DataFrame) -> DataFrame:
    """Current editions per language key, named from the lookup.

    Editions without any language key count once under a null key.
    """
    current = latest_revision_per_key(books, "languages")
    keys = F.array_distinct(F.filter(F.col("languages.key"), lambda x: x.isNotNull()))
    per_edition = current.select("key", F.explode_outer(keys).alias("language_key"))
    counts = per_edition.groupBy("language_key").agg(F.count(F.lit(1)).alias("books"))
    names = languages.select(F.col("key").alias("language_key"), "name")
    return (counts.join(names, "language_key", "left")
            .select("language_key", "name", "books"))


def publisher_counts(books: DataFrame) -> DataFrame:
    """Current editions per publisher name, white space tidied, case kept."""
    current = latest_revision_per_key(books, "publishers")
    tidy = F.trim(F.regexp_replace(F.col("publisher"), r"\s+", " "))
    return (current.select("key", F.explode("publishers").alias("publisher"))
            .select("key", tidy.alias("publisher"))
            .where(F.col("publisher").isNotNull() & (F.col("publisher") != ""))
            .distinct()
            .groupBy("publisher").agg(F.count(F.lit(1)).alias("editions")))


def format_counts(books: DataFrame) -> DataFrame:
    """Current editions per physical format, trimmed and lower-cased."""
    fmt = F.lower(F.regexp_replace(F.col("physical_format"), r"^\s+|\s+$", ""))
    return (latest_revision_per_key(books, "physical_format")
            .select(F.when(fmt != "", fmt).alias("format"))
            .groupBy("format").agg(F.count(F.lit(1)).alias("editions")))


def latest_work_records(works: DataFrame) -> DataFrame:
    return latest_by(works, ["key"], ["revision", "last_modified"])


def _edition_works(books: DataFrame) -> DataFrame:
    current = latest_revision_per_key(books, "publish_date", "works")
    return (current.select("key", "publish_date", F.explode("works.key").alias("work_key"))
            .where(F.col("work_key").isNotNull()))


def editions_per_work(books: DataFrame, works: DataFrame) -> DataFrame:
    """Distinct current editions per work key, with the work's title."""
    counts = (_edition_works(books).select("work_key", "key").distinct()
              .groupBy("work_key").agg(F.count(F.lit(1)).alias("editions")))
    titles = latest_work_records(works).select(F.col("key").alias("work_key"), "title")
    return counts.join(titles, "work_key", "left").select("work_key", "title", "editions")


def work_first_edition_year(books: DataFrame, works: DataFrame) -> DataFrame:
    """Each work's stated first year against the earliest year of its editions."""
    edition_years = (_edition_works(books)
                     .select("work_key", year_of(normalize_date(F.col("publish_date"))).alias("year"))
                     .groupBy("work_key").agg(F.min("year").alias("first_edition_year")))
    stated = latest_work_records(works).select(
        F.col("key").alias("work_key"),
        year_of(normalize_date(F.col("first_publish_date"))).alias("stated_year"))
    joined = edition_years.join(stated, "work_key", "full_outer")
    return joined.select(
        "work_key", F.col("first_edition_year").cast("int"), F.col("stated_year").cast("int"),
        (F.col("first_edition_year") == F.col("stated_year")).alias("agree"))


@F.pandas_udf(StringType())
def nfkc_lower(titles: pd.Series) -> pd.Series:
    """Unicode NFKC form, lower-cased (Spark has no built-in NFKC)."""
    return titles.map(lambda t: None if t is None else unicodedata.normalize("NFKC", t).lower())


def norm_title(title: Column) -> Column:
    """A title as it is compared with others, or null if it says nothing."""
    tidy = F.trim(F.regexp_replace(nfkc_lower(title), r"\s+", " "))
    return F.when(~tidy.isin("", "null"), tidy)


def title_duplicates(books: DataFrame) -> DataFrame:
    """Current editions sharing a normalised title and the same set of authors."""
    current = latest_revision_per_key(books, "title", "authors")
    authors = F.coalesce(
        F.array_sort(F.array_distinct(F.filter(F.col("authors.key"), lambda x: x.isNotNull()))),
        F.array().cast("array<string>"))
    keyed = (current.select("key", norm_title(F.col("title")).alias("norm_title"), authors.alias("authors"))
             .where(F.col("norm_title").isNotNull()))
    return (keyed.groupBy("norm_title", "authors")
            .agg(F.array_sort(F.collect_list("key")).alias("keys"), F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= 2))


def _books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "book_records")


def run_field_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return field_completeness(_books(spark, tables_dir))


def run_date_shape_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return date_shape_profile(_books(spark, tables_dir))


def run_isbn_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return isbn_check(_books(spark, tables_dir))


def run_isbn_shared_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return isbn_shared_keys(_books(spark, tables_dir))


def run_books_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return books_per_language(_books(spark, tables_dir), read_table(spark, tables_dir, "language_codes"))


def run_publisher_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publisher_counts(_books(spark, tables_dir))


def run_format_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return format_counts(_books(spark, tables_dir))


def run_editions_per_work(spark: SparkSession, tables_dir: str) -> DataFrame:
    return editions_per_work(_books(spark, tables_dir), read_table(spark, tables_dir, "work_records"))


def run_work_first_edition_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return work_first_edition_year(_books(spark, tables_dir), read_table(spark, tables_dir, "work_records"))


def run_title_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_duplicates(_books(spark, tables_dir))
