"""Find equal texts by radix partitioning from the first characters on.

All texts start in one group. Each round splits the groups by the next stretch of
characters; a document that is alone, or whose text has ended, is settled. Texts
are compared as they are, not by a digest. Groups are only counted, never gathered,
so a text with any number of copies costs no task more than others.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.text import ascii_lower
from folio.session import materialize, read_table

#: Characters compared in the first round, and how much longer each further stretch is.
FIRST_STRETCH, GROWTH = 64, 16


def text_sha256(text: Column) -> Column:
    """Digest of a text with A-Z lower-cased; null counts as empty."""
    return F.sha2(ascii_lower(F.coalesce(text, F.lit(""))), 256)


def find_copies(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal but for the case of A-Z.

    One row per document: ``doc_id``; ``keep_id``, the largest ``doc_id`` of its
    group, which stays; ``group_size``; ``kept``; ``text_sha256`` of the lower-cased
    text. A null text counts as empty, and empty texts are equal. Rows repeated under
    one ``doc_id`` are counted each and marked alike. Other columns are ignored.
    """
    name = F.struct("doc_id", "text_sha256")
    pending = docs.select("doc_id", text_sha256(F.col("text")).alias("text_sha256"), F.coalesce("text", F.lit("")).alias("rest")).withColumn("group", F.lit(0))
    stretch, settled = FIRST_STRETCH, []
    while True:
        rows = pending.withColumn("digit", ascii_lower(F.substring("rest", 1, stretch)))
        groups = rows.groupBy("group", "digit").agg(F.count("*").alias("group_size"), F.max(name).alias("last"))
        over = (F.col("group_size") == 1) | (F.char_length("digit") < stretch)
        split = materialize(rows.join(groups, ["group", "digit"])
                            .select("doc_id", "text_sha256", "group_size", F.col("last").alias("group"), over.alias("over"),
                                    F.when(~over, F.substring("rest", stretch + 1, 2**31 - 1)).alias("rest")), "radix")
        settled.append(split.where("over").drop("rest"))
        pending = split.where("NOT over").select("doc_id", "text_sha256", "rest", "group")
        if pending.isEmpty():
            break
        stretch *= GROWTH
    keep_id = F.col("group.doc_id")
    return (reduce(DataFrame.unionByName, settled)
            .select("doc_id", keep_id.alias("keep_id"), "group_size", F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row for each group of equal texts, all columns kept."""
    name = "key"
    while name in docs.columns:
        name += "_"
    key = lambda digest: F.concat_ws(":", F.col("doc_id").cast("string"), digest).alias(name)
    stay = find_copies(docs).where("kept").select(key(F.col("text_sha256")))
    return (docs.select("*", key(text_sha256(F.col("text")))).join(stay, name, "left_semi")
            .dropDuplicates([name]).select(*docs.columns))


def run_find_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Equal texts among all documents."""
    return find_copies(read_table(spark, tables_dir, "documents"))
