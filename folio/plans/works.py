"""Works for the editions that belong to none yet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators.graph import connected_components
from folio.plans.authors import resolve_author_redirects
from folio.plans.catalogue import run_upsert_change_feed
from folio.plans.quality import latest_work_records, norm_title
from folio.session import materialize, new_output_dir, read_table


def _traits(records: DataFrame, author_keys: Column, merged: DataFrame) -> DataFrame:
    """Each record's ``title`` as it is compared, with each of its authors; records that
    lack either have no row. Authors merged into another count as that one."""
    listed = records.select("key", norm_title(F.col("title")).alias("title"), F.explode(author_keys).alias("author_key")).where("title IS NOT NULL AND author_key IS NOT NULL")
    return listed.join(merged, "author_key", "left").select("key", "title", F.coalesce("target", "author_key").alias("author")).distinct()


def assign_works(editions: DataFrame, works: DataFrame, authors: DataFrame, folder: str) -> DataFrame:
    """Give every edition without a work one, and store what follows from it.

    An edition gets the least existing work that has its title and one of its authors
    (``status`` ``existing``). Editions without such a work share a ``new`` one if their
    titles and an author agree, named by the least edition key; agreements chain. Without
    a title or author the status is ``unknown``. Returns ``key``, ``status``, ``work_key``
    and ``new_work``. ``<folder>/new_works`` gets a record for each new work, with the
    title and authors of the edition that names it; ``<folder>/catalogue`` is the
    catalogue with all works entered.
    """
    spark = editions.sparkSession
    has_work = F.coalesce(F.exists("works", lambda w: w["key"].isNotNull()), F.lit(False))
    merged = resolve_author_redirects(authors).where("status = 'resolved'").select("author_key", "target")
    pending = editions.where(~has_work).select("key", "title", "authors")
    traits = materialize(_traits(pending, F.col("authors.key"), merged), "edition-traits")
    # One row for each title and author, so that a popular pair isn't multiplied.
    known = _traits(latest_work_records(works), F.col("authors.author.key"), merged).groupBy("title", "author").agg(F.min("key").alias("work_key"))
    existing = materialize(traits.join(known, ["title", "author"]).groupBy("key").agg(F.min("work_key").alias("work_key")), "existing-works")
    rest = materialize(traits.join(existing, "key", "left_anti"), "unmatched-editions")
    least = rest.groupBy("title", "author").agg(F.min("key").alias("b"))
    groups = connected_components(rest.join(least, ["title", "author"]).select(F.col("key").alias("a"), "b"))
    new = (rest.select("key").distinct().join(groups.withColumnRenamed("id", "key"), "key", "left")
           .select("key", F.coalesce("component", "key").alias("new_work")))
    status = F.when(F.col("work_key").isNotNull(), "existing").when(F.col("new_work").isNotNull(), "new").otherwise("unknown")
    assigned = materialize(pending.select("key").join(existing, "key", "left").join(new, "key", "left")
                           .select("key", status.alias("status"), "work_key", "new_work"), "assigned-works")
    (pending.join(assigned.where("key = new_work").select("key"), "key", "left_semi").write.parquet(f"{folder}/new_works"))
    entered = F.array(F.struct(F.coalesce("work_key", "new_work").alias("key")))
    (editions.join(assigned.where("status != 'unknown'").drop("status"), "key", "left")
     .withColumn("works", F.when(F.coalesce("work_key", "new_work").isNotNull(), entered).otherwise(F.col("works")))
     .select(*editions.columns).write.parquet(f"{folder}/catalogue"))
    return assigned


def run_assign_works(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Works for the current catalogue's editions that have none."""
    return assign_works(run_upsert_change_feed(spark, tables_dir), read_table(spark, tables_dir, "work_records"),
                        read_table(spark, tables_dir, "author_records"), new_output_dir(spark, "assigned"))
