"""Author reports: credits, distinct authors, co-authorship and redirects.

A credit is one element of a clean row's ``authors`` array. Author keys look
like ``/authors/OL7A``; one corporate author is credited on about a tenth of
all rows, so every per-author step is an aggregate with a map-side partial
stage (a hot author costs one row per task before the shuffle), and joins
on author keys are left to adaptive execution, which splits skewed
partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.dates import FALLBACK_DATE, normalize_date
from folio.operators.graph import chain_ends
from folio.operators.relational import strip_key_prefix, top_k_by_count
from folio.operators.revisions import latest_by
from folio.plans import reports
from folio.plans.catalogue import latest_revision_per_key
from folio.plans.cleaning import run_clean_rows
from folio.session import read_table

REDIRECT = "/type/redirect"
AUTHOR = "/type/author"


def author_credits(clean: DataFrame) -> DataFrame:
    """One row per credit, in array order, with its 1-based position."""
    return clean.select(
        "key", "publish_year", "publish_month",
        F.posexplode(F.col("authors.key")).alias("pos", "author_key"),
    ).select("key", "publish_year", "publish_month", "author_key", (F.col("pos") + 1).cast("int").alias("position"))


def _book_authors(clean: DataFrame, year: bool = False) -> DataFrame:
    """Distinct non-null (book key, author key[, year]) pairs of credits."""
    cols = ["key"] + (["publish_year"] if year else [])
    return (clean.select(*cols, F.explode(F.col("authors.key")).alias("author_key"))
            .where(F.col("author_key").isNotNull()))


def yearly_distinct_authors(clean: DataFrame) -> DataFrame:
    """Distinct non-null author keys per publication year."""
    credits = clean.select("publish_year", F.explode(F.col("authors.key")).alias("author_key"))
    return (credits.where(F.col("author_key").isNotNull())
            .groupBy("publish_year").agg(F.count_distinct("author_key").alias("authors")))


def approx_distinct_authors_per_year(clean: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Distinct credited authors per year from HLL sketches of bounded size.

    Each task builds a sketch of ``2**lg_config_k`` registers per year and the
    sketches are merged; relative error is about ``1.04 / 2**(lg_config_k/2)``
    (under 1% here), and small counts are exact (list mode).
    """
    credits = clean.select("publish_year", F.explode(F.col("authors.key")).alias("author_key"))
    return (credits.where(F.col("author_key").isNotNull())
            .groupBy("publish_year")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("author_key", lg_config_k)).cast("double")
                 .alias("authors_est")))


def top_authors_by_books(clean: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` authors credited on the most distinct book keys."""
    pairs = _book_authors(clean).distinct()
    top = top_k_by_count(pairs, "author_key", k, "books")
    return top.select(strip_key_prefix(F.col("author_key")).alias("author"), "books")


def sorted_authors(author_keys: Column) -> Column:
    """Distinct non-null keys of one row's authors, ascending."""
    return F.array_sort(F.array_distinct(F.filter(author_keys, lambda x: x.isNotNull())))


def coauthor_pairs(clean: DataFrame) -> DataFrame:
    """Distinct books shared by each pair of authors (``author_a < author_b``).

    A row's pairs are written out one by one, an author with each that follows, so a
    long author list never stands in memory as a list of all its pairs.
    """
    lists = clean.select("key", sorted_authors(F.col("authors.key")).alias("authors"))
    firsts = lists.select("key", "authors", F.posexplode("authors").alias("i", "author_a"))
    following = F.slice("authors", F.col("i") + 2, F.size("authors"))
    pairs = firsts.select("key", "author_a", F.explode(following).alias("author_b"))
    return pairs.distinct().groupBy("author_a", "author_b").agg(F.count(F.lit(1)).alias("books"))


def latest_author_records(authors: DataFrame) -> DataFrame:
    """One row per author key: highest revision, then latest ``last_modified``."""
    return latest_by(authors, ["key"], ["revision", "last_modified"])


def top_coauthors_named(clean: DataFrame, author_records: DataFrame, k: int = 5) -> DataFrame:
    """The top co-authors with their credit counts and display names.

    The top list has at most ``k`` rows (a proven bound), so the author
    records are first semi-joined to it with a broadcast and only those
    records are reduced to their latest revision.
    """
    top = reports.top_coauthor_counts(clean, k)
    wanted = author_records.join(F.broadcast(top.select(F.col("author_key").alias("key"))), "key", "left_semi")
    latest = latest_author_records(wanted).select(
        F.col("key").alias("author_key"),
        F.when(F.col("type") != REDIRECT, F.trim(F.col("name"))).alias("name"))
    return (top.join(F.broadcast(latest), "author_key", "left")
            .select(F.col("rank").cast("int"), "author_key", "credits", "name")
            .orderBy("rank"))


def author_active_years(clean: DataFrame) -> DataFrame:
    """First and last publication year and distinct books of every credited author."""
    credits = _book_authors(clean, year=True)
    year = F.col("publish_year").try_cast("int")
    return credits.groupBy("author_key").agg(
        F.min(year).alias("first_year"), F.max(year).alias("last_year"),
        F.count_distinct("key").alias("books"))


def dangling_author_refs(books: DataFrame, author_records: DataFrame) -> DataFrame:
    """Author keys credited on editions that have no author record at all."""
    credited = (books.select("key", F.explode(F.col("authors.key")).alias("author_key"))
                .where(F.col("author_key").isNotNull()))
    known = author_records.select(F.col("key").alias("author_key")).distinct()
    return credited.groupBy("author_key").agg(F.count_distinct("key").alias("editions")).join(known, "author_key", "left_anti")


def redirected_credits(books: DataFrame, author_records: DataFrame) -> DataFrame:
    """Author keys on current editions whose latest author record is a redirect."""
    current = latest_revision_per_key(books, "authors")
    credited = (current.select("key", F.explode(F.col("authors.key")).alias("author_key"))
                .where(F.col("author_key").isNotNull()))
    redirects = (latest_author_records(author_records).where(F.col("type") == REDIRECT)
                 .select(F.col("key").alias("author_key"), "location"))
    return (credited.groupBy("author_key").agg(F.count_distinct("key").alias("editions"))
            .join(redirects, "author_key")
            .select("author_key", "location", "editions"))


def resolve_author_redirects(author_records: DataFrame) -> DataFrame:
    """Follow redirect chains to the author each redirect finally points to.

    A chain ends as ``resolved`` at a non-redirect author, as ``dangling`` at a key with
    no record (or a null location), and as ``cycle``, without a target, when it reaches
    a key that it has passed.
    """
    latest = latest_author_records(author_records).select("key", "type", "location")
    chains = chain_ends(latest.where(F.col("type") == REDIRECT).select(F.col("key").alias("id"), F.col("location").alias("next")))
    known = latest.where(F.col("type") != REDIRECT).select(F.col("key").alias("end"), F.lit("resolved").alias("found"))
    status = F.when(F.col("cyclic"), "cycle").otherwise(F.coalesce("found", F.lit("dangling")))
    return (chains.join(known, "end", "left")
            .select(F.col("id").alias("author_key"), F.col("end").alias("target"), F.col("hops").cast("int"), status.alias("status")))


def top_coauthors_resolved(clean: DataFrame, resolved: DataFrame, k: int = 5) -> DataFrame:
    """Top co-authors after replacing resolved redirect keys by their targets.

    Book keys qualify on their raw credit count, as in the plain report.
    """
    pairs = reports.coauthor_pair_counts(clean)
    mapping = (resolved.where(F.col("status") == "resolved")
               .select("author_key", F.col("target").alias("mapped")))
    mapped = (pairs.join(mapping, "author_key", "left")
              .select(F.coalesce(F.col("mapped"), F.col("author_key")).alias("author"), "n"))
    top = reports.top_by_total(mapped, "author", k)
    return top.select(strip_key_prefix(F.col("author")).alias("top_5_co_authors"))


def author_dates_normalized(author_records: DataFrame) -> DataFrame:
    """Authors' birth and death dates normalised, with life spans where both are known."""
    authors = author_records.where(F.col("type") == AUTHOR).select(
        "key", "revision", "birth_date", "death_date",
        normalize_date(F.col("birth_date")).alias("birth_iso"),
        normalize_date(F.col("death_date")).alias("death_iso"))
    known = ((F.col("birth_iso") != FALLBACK_DATE) & (F.col("death_iso") != FALLBACK_DATE))
    span = F.substring("death_iso", 1, 4).cast("int") - F.substring("birth_iso", 1, 4).cast("int")
    return authors.withColumn("lifespan_years", F.when(known, span).cast("int"))


def _authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "author_records")


def run_author_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return author_credits(run_clean_rows(spark, tables_dir))


def run_yearly_distinct_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return yearly_distinct_authors(run_clean_rows(spark, tables_dir))


def run_approx_distinct_authors_per_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_authors_per_year(run_clean_rows(spark, tables_dir))


def run_top_authors_by_books(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_authors_by_books(run_clean_rows(spark, tables_dir))


def run_coauthor_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coauthor_pairs(run_clean_rows(spark, tables_dir))


def run_top_coauthors_named(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_coauthors_named(run_clean_rows(spark, tables_dir), _authors(spark, tables_dir))


def run_author_active_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return author_active_years(run_clean_rows(spark, tables_dir))


def run_dangling_author_refs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dangling_author_refs(read_table(spark, tables_dir, "book_records"), _authors(spark, tables_dir))


def run_redirected_credits(spark: SparkSession, tables_dir: str) -> DataFrame:
    return redirected_credits(read_table(spark, tables_dir, "book_records"), _authors(spark, tables_dir))


def run_resolve_author_redirects(spark: SparkSession, tables_dir: str) -> DataFrame:
    return resolve_author_redirects(_authors(spark, tables_dir))


def run_top_coauthors_resolved(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_coauthors_resolved(run_clean_rows(spark, tables_dir),
                                  resolve_author_redirects(_authors(spark, tables_dir)))


def run_author_dates_normalized(spark: SparkSession, tables_dir: str) -> DataFrame:
    return author_dates_normalized(_authors(spark, tables_dir))
