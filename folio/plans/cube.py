"""Catalogue counts for every mix of year, language and genre, for dashboards."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.plans.cleaning import run_clean_rows

#: Columns that rows are split by, and their names in ``grouped_by``.
DIMENSIONS = {"publish_year": "year", "language": "language", "genre": "genre"}


def _values_or_null(values: Column) -> Column:
    """The distinct non-null values, or one null if there are none."""
    found = F.array_distinct(F.filter(values, lambda v: v.isNotNull()))
    return F.when(F.size(found) > 0, found).otherwise(F.array(F.lit(None).cast("string")))


def catalogue_cube(clean: DataFrame) -> DataFrame:
    """Distinct editions, works and authors per year, language and genre, with all subtotals.

    An edition falls under each of its languages combined with each of its genres.
    ``grouped_by`` names what a row is split by; the other dimensions are null there. Every
    key is first reduced to one row per combination it falls under, and only then counted,
    so that subtotals count it once and even the grand total is summed up by many tasks.
    """
    listed = lambda measure, keys: F.transform(keys, lambda k: F.struct(F.lit(measure).alias("measure"), k.alias("item")))
    no_keys = F.array().cast("array<string>")
    items = F.concat(listed("editions", F.array("key")), listed("works", F.coalesce("works.key", no_keys)), listed("authors", F.coalesce("authors.key", no_keys)))
    rows = (clean.select(F.col("publish_year").cast("int").alias("publish_year"), F.explode(_values_or_null(F.col("languages.key"))).alias("language"),
                         "genres", items.alias("items"))
            .select("publish_year", "language", F.explode(_values_or_null(F.col("genres"))).alias("genre"), "items")
            .select(*DIMENSIONS, F.inline("items")).distinct())
    sets = [[*chosen, "measure", "item"] for n in range(len(DIMENSIONS) + 1) for chosen in combinations(DIMENSIONS, n)]
    named = F.concat_ws(",", *(F.when(F.grouping(column) == 0, name) for column, name in DIMENSIONS.items()))
    distinct = rows.groupingSets(sets, *DIMENSIONS, "measure", "item").agg(named.alias("grouped_by"))
    count = lambda measure: F.count_if((F.col("measure") == measure) & F.col("item").isNotNull()).alias(measure)
    return (distinct.withColumn("grouped_by", F.when(F.col("grouped_by") == "", "total").otherwise(F.col("grouped_by")))
            .groupBy("grouped_by", *DIMENSIONS).agg(count("editions"), count("works"), count("authors")))


def run_catalogue_cube(spark: SparkSession, tables_dir: str) -> DataFrame:
    return catalogue_cube(run_clean_rows(spark, tables_dir))
