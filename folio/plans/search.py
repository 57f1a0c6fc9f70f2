"""Input of the catalogue's search index: one document per work."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.dates import normalize_date, year_of
from folio.operators.revisions import latest_by
from folio.plans.authors import latest_author_records, resolve_author_redirects
from folio.plans.catalogue import run_upsert_change_feed
from folio.plans.quality import isbn13_valid, isbn_digits
from folio.session import materialize, read_table


def _work_authors(works: DataFrame, author_records: DataFrame) -> DataFrame:
    """``work_key`` and its ``authors``, merged records replaced by those they lead to."""
    moved = (resolve_author_redirects(author_records).where("status = 'resolved'")
             .select("author_key", "target"))
    names = latest_author_records(author_records.select("key", "revision", "last_modified", "name")).select("key", "name")
    credited = (works.select("work_key", F.explode(F.col("authors.author.key")).alias("author_key"))
                .where(F.col("author_key").isNotNull()))
    return (credited.join(moved, "author_key", "left")
            .select("work_key", F.coalesce("target", "author_key").alias("key")).distinct()
            .join(names, "key", "left")
            .groupBy("work_key").agg(F.array_sort(F.collect_list(F.struct("key", "name"))).alias("authors")))


def work_search_documents(works: DataFrame, author_records: DataFrame, editions: DataFrame,
                          languages: DataFrame) -> DataFrame:
    """One document per work: title, authors, number of editions, first year, and the
    languages, ISBNs and subjects of the work and its editions.

    Values are made distinct as rows before they become lists, so a work with very many
    editions costs no more memory than its document.
    """
    works = latest_by(works.select("key", "revision", "last_modified", "title", "authors", "subjects"),
                      ["key"], ["revision", "last_modified"]).withColumnRenamed("key", "work_key")
    held = materialize(editions.select(F.explode(F.array_distinct("works.key")).alias("work_key"), "publish_date", "languages", "isbn_13", "subjects")
                       .where(F.col("work_key").isNotNull()), "work-editions")
    counts = held.groupBy("work_key").agg(F.count("*").alias("editions"), F.min(year_of(normalize_date(F.col("publish_date")))).cast("int").alias("first_year"))

    def values(rows: DataFrame, kind: str, column: Column) -> DataFrame:
        return rows.select("work_key", F.lit(kind).alias("kind"), column.alias("value"))

    spoken = (held.select("work_key", F.explode("languages.key").alias("key")).distinct()
              .join(languages.select("key", "name"), "key"))
    isbns = (held.select("work_key", F.explode("isbn_13").alias("isbn"))
             .select("work_key", isbn_digits(F.col("isbn")).alias("isbn")).where(isbn13_valid(F.col("isbn"))))
    facts = (values(spoken, "languages", F.col("name")).unionByName(values(isbns, "isbns", F.col("isbn")))
             .unionByName(values(held, "subjects", F.explode("subjects"))).unionByName(values(works, "subjects", F.explode("subjects")))
             .where(F.col("value").isNotNull()).distinct())
    kinds = ("languages", "isbns", "subjects")
    lists = facts.groupBy("work_key").agg(*(F.array_sort(F.collect_list(F.when(F.col("kind") == k, F.col("value")))).alias(k) for k in kinds))
    none = lambda column, kind: F.coalesce(column, F.array().cast(kind)).alias(column)
    return (works.select("work_key", "title").join(_work_authors(works, author_records), "work_key", "left")
            .join(counts, "work_key", "left").join(lists, "work_key", "left")
            .select("work_key", "title", none("authors", "array<struct<key:string,name:string>>"),
                    F.coalesce("editions", F.lit(0)).cast("long").alias("editions"), "first_year", *(none(k, "array<string>") for k in kinds)))


def run_work_search_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search documents of all works, with editions from the current catalogue."""
    works, authors, languages = (read_table(spark, tables_dir, t) for t in ("work_records", "author_records", "language_codes"))
    return work_search_documents(works, authors, run_upsert_change_feed(spark, tables_dir), languages)
