"""From raw documents to training sequences, in five stages.

Each stage takes ``(spark, docs, tables_dir)``. The result of each is written as
Parquet to the session's shared folder and read again by the next, so a lost executor
costs at most the stage at work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.llm.exact_dedup import drop_copies
from folio.llm.mixing import mix_sources
from folio.llm.near_dedup import drop_near_copies
from folio.llm.packing import pack_documents, tokenizer_path
from folio.llm.toxicity import learn_lexicon, toxicity_of
from folio.session import materialize, read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that score below 0.5, by a lexicon learnt from the labelled ones."""
    lexicon = learn_lexicon(docs, read_table(spark, tables_dir, "labels"))
    return docs.where(toxicity_of(F.col("text"), lexicon) < 0.5)


def drop_equal(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of equal texts."""
    return drop_copies(docs)


def drop_similar(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return drop_near_copies(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents in the order of the mix, small sources repeated to their weight.
    Each output file is one stretch of the mix."""
    place, used = ["mix_slot", "mix_offset", "doc_id"], ["doc_id", "text", "source"]
    # What else a document has travels in one column, so that its names can't clash.
    others = F.struct("doc_id", *(c for c in docs.columns if c not in used)).alias("others")
    mixed = mix_sources(docs.select(*used, others)).repartitionByRange(*place).sortWithinPartitions(*place)
    return mixed.select(*(c if c in used else F.col("others")[c].alias(c) for c in docs.columns))


def pack(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Pieces of documents with their token ids and places in sequences of 4096."""
    return pack_documents(docs, tokenizer_path("word_bpe_49k.json"), max_segments=4096)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact duplicates", drop_equal),
    ("near duplicates", drop_similar),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, tables_dir)
