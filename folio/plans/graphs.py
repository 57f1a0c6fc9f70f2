"""Graph reports: co-author communities and centrality, edition clusters.

The co-author graph links two authors credited on the same clean row; its
edges come from each row's own author list. Edition clusters link editions
through shared items, a valid ISBN or a work key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators.graph import both_directions, connected_components, triangles, weighted_pagerank
from folio.plans.authors import coauthor_pairs, sorted_authors
from folio.plans.catalogue import latest_revision_per_key
from folio.plans.cleaning import run_clean_rows
from folio.plans.quality import valid_isbn_keys
from folio.session import materialize, read_table


def credited_authors(clean: DataFrame) -> DataFrame:
    """Distinct author keys (``id``) credited on clean rows."""
    return (clean.select(F.explode(F.col("authors.key")).alias("id"))
            .where(F.col("id").isNotNull()).distinct())


def _sized_components(members: DataFrame) -> DataFrame:
    sizes = members.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return members.join(sizes, "component").select("id", "component", "size")


def coauthor_components(clean: DataFrame) -> DataFrame:
    """Each credited author with its community (least member key) and its size.

    A row's authors are linked in a chain, each with the next, which connects them as
    well as all pairs would.
    """
    lists = clean.select(sorted_authors(F.col("authors.key")).alias("keys"))
    links = (lists.select("keys", F.posexplode("keys").alias("i", "a"))
             .select("a", F.get("keys", F.col("i") + 1).alias("b")).where(F.col("b").isNotNull()))
    members = (credited_authors(clean).join(connected_components(links), "id", "left")
               .select("id", F.coalesce("component", "id").alias("component")))
    return _sized_components(members).select(F.col("id").alias("author_key"), "component", "size")


def coauthor_rank(clean: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of every credited author in the co-author graph, weighted by shared books."""
    edges = both_directions(coauthor_pairs(clean).withColumnRenamed("books", "weight"), "author_a", "author_b")
    return weighted_pagerank(credited_authors(clean), edges, damping).select(F.col("id").alias("author_key"), "rank")


def coauthor_clustering(clean: DataFrame) -> DataFrame:
    """How many of each author's co-authors also work with each other.

    ``clustering`` is their share of all pairs of the author's ``coauthors``, and null
    with fewer than two.
    """
    edges = materialize(coauthor_pairs(clean).select(F.col("author_a").alias("a"), F.col("author_b").alias("b")), "coauthors")
    neighbours = both_directions(edges, "a", "b").groupBy(F.col("src").alias("id")).agg(F.count("*").alias("coauthors"))
    counted = credited_authors(clean).join(neighbours, "id", "left").join(triangles(edges), "id", "left").fillna(0, ["coauthors", "triangles"])
    pairs = F.col("coauthors") * (F.col("coauthors") - 1) / 2
    return counted.select(F.col("id").alias("author_key"), "coauthors", "triangles", F.when(pairs > 0, F.col("triangles") / pairs).alias("clustering"))


def edition_clusters(books: DataFrame) -> DataFrame:
    """Current editions linked through a shared valid ISBN or work key, grouped.

    Every edition of an item is linked with the item's least edition key, so a popular
    work never expands into all pairs of its editions.
    """
    current = latest_revision_per_key(books, "isbn_13", "works")
    isbn_items = valid_isbn_keys(current).select(F.concat(F.lit("isbn:"), "isbn_digits").alias("item"), "key")
    work_items = (current.select("key", F.explode("works.key").alias("w")).where(F.col("w").isNotNull())
                  .select(F.concat(F.lit("work:"), "w").alias("item"), "key"))
    memberships = materialize(isbn_items.unionByName(work_items), "memberships")
    least = memberships.groupBy("item").agg(F.min("key").alias("a"), F.max("key").alias("last")).where("a != last")
    links = memberships.join(least, "item").select("a", F.col("key").alias("b"))
    return (_sized_components(connected_components(links))
            .select(F.col("id").alias("key"), F.col("component").alias("cluster"), "size"))


def run_coauthor_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coauthor_components(run_clean_rows(spark, tables_dir))


def run_coauthor_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coauthor_rank(run_clean_rows(spark, tables_dir))


def run_coauthor_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    return coauthor_clustering(run_clean_rows(spark, tables_dir))


def run_edition_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return edition_clusters(read_table(spark, tables_dir, "book_records"))
