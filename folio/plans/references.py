"""Repair of the keys by which editions refer to authors, works and languages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.plans.authors import REDIRECT, latest_author_records, resolve_author_redirects
from folio.plans.catalogue import run_upsert_change_feed
from folio.session import materialize, new_output_dir, read_table

FIELDS = ["authors", "works", "languages"]


def valid_references(authors: DataFrame, works: DataFrame, languages: DataFrame) -> DataFrame:
    """What each key of a ``field`` stands for: ``ref`` itself, or for an author merged
    into another, that one. Keys that lead nowhere have no row."""
    known = lambda field, keys: keys.select(F.lit(field).alias("field"), F.col("key").alias("ref"), F.col("key").alias("target")).distinct()
    merged = resolve_author_redirects(authors).where("status = 'resolved'").select(F.lit("authors").alias("field"), F.col("author_key").alias("ref"), "target")
    return (known("authors", latest_author_records(authors).where(F.col("type") != REDIRECT)).unionByName(merged)
            .unionByName(known("works", works)).unionByName(known("languages", languages)))


def repair_references(editions: DataFrame, valid: DataFrame, folder: str) -> DataFrame:
    """Replace, take out and tidy the references of a catalogue with one row per key.

    Merged authors give way to their successors; references that are null or lead
    nowhere are taken out and stored in ``<folder>/broken`` with their edition and field;
    of equal ones the first stays. Null arrays stay null. The repaired catalogue, with all
    its columns and the numbers ``redirected``, ``broken`` and ``repeated``, is stored in
    ``<folder>/catalogue`` and returned. Repairing it again changes nothing.
    """
    listed = lambda field: F.coalesce(F.transform(field, lambda e, i: F.struct(F.lit(field).alias("field"), i.alias("place"), e["key"].alias("ref"))), F.array())
    references = editions.select("key", F.inline(F.concat(*map(listed, FIELDS))))
    judged = materialize(references.join(valid, ["field", "ref"], "left"), "references")
    judged.where("target IS NULL").select("key", "field", "place", "ref").write.parquet(f"{folder}/broken")

    def kept(field: str) -> F.Column:
        own = F.array_sort(F.collect_list(F.when((F.col("field") == field) & F.col("target").isNotNull(), F.struct("place", "target"))))
        return F.array_distinct(F.transform(own, lambda e: e["target"])).alias(f"new_{field}")

    tidied = judged.groupBy("key").agg(*map(kept, FIELDS), F.count("*").alias("before"), F.count_if(F.col("target").isNull()).alias("broken"),
                                       F.count_if(F.col("target") != F.col("ref")).alias("redirected"))
    left = sum((F.size(f"new_{field}") for field in FIELDS), F.lit(0))
    arrays = {field: F.when(F.size(field) > 0, F.transform(f"new_{field}", lambda key: F.struct(key.alias("key")))).otherwise(F.col(field)) for field in FIELDS}
    counts = {name: F.coalesce(value, F.lit(0)).cast("long") for name, value in
              {"redirected": F.col("redirected"), "broken": F.col("broken"), "repeated": F.col("before") - F.col("broken") - left}.items()}
    repaired = (editions.join(tidied, "key", "left").withColumns(counts).withColumns(arrays)
                .select(*editions.columns, *counts))
    repaired.write.parquet(f"{folder}/catalogue")
    return editions.sparkSession.read.schema(repaired.schema).parquet(f"{folder}/catalogue")


def run_repair_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current catalogue's repaired references."""
    valid = valid_references(*(read_table(spark, tables_dir, name) for name in ("author_records", "work_records", "language_codes")))
    repaired = repair_references(run_upsert_change_feed(spark, tables_dir), valid, new_output_dir(spark, "repaired"))
    return repaired.select("key", *FIELDS, "redirected", "broken", "repeated")
