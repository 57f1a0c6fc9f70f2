"""Draw documents so that their wording follows a target's distribution.

Every run of one or two words is a feature, hashed into a fixed number of buckets. A
bucket gains what the target uses it more often than the corpus does, and a document
weighs the mean gain of its features. Weights with Gumbel noise, highest first, are a
draw without replacement in proportion to the exponential of the weight.

Tasks read many texts at once: joined with separators, one pass of a pattern finds all
words, and the texts' offsets tell which runs would cross from one text into the next.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.session import materialize, read_table

BUCKETS = 10_000
#: Longest run of words that is a feature.
RUN_WORDS = 2
#: Documents with fewer words are never drawn.
LEAST_WORDS = 20
#: Bytes of text that are joined; a longer text is read alone.
JOINED_BYTES = 1 << 20

#: Words in lower-cased UTF-8: digits, letters and everything beyond ASCII.
_WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
_SEPARATOR = b"\n"


def _joined(texts: pd.Series) -> Iterator[list[bytes]]:
    """The texts as lower-cased UTF-8, in lists of bounded size."""
    group, size = [], 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass").lower()
        if group and size + len(data) > JOINED_BYTES:
            yield group
            group, size = [], 0
        group.append(data)
        size += len(data)
    if group:
        yield group


def features(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All features of the texts: the text each one stands in and its bucket; and the
    number of words of each text."""
    found = list(_WORD.finditer(_SEPARATOR.join(texts)))
    offsets = np.cumsum([0, *(len(t) + len(_SEPARATOR) for t in texts)])
    owner = np.searchsorted(offsets, np.fromiter(map(re.Match.start, found), np.int64, len(found)), side="right") - 1
    words = list(map(re.Match.group, found))
    hashes = list(map(crc32, words))
    owners, buckets = [owner], [np.array(hashes, np.int64) % BUCKETS]
    for n in range(1, RUN_WORDS):
        # The checksum of a run goes on from that of the run without its last word.
        hashes = list(map(crc32, words[n:], map(crc32, repeat(b" "), hashes)))
        within = owner[n:] == owner[:len(hashes)]
        owners.append(owner[n:][within])
        buckets.append(np.array(hashes, np.int64)[within] % BUCKETS)
    return np.concatenate(owners), np.concatenate(buckets), np.bincount(owner, minlength=len(texts))


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for texts in _joined(batch["text"]):
                total += np.bincount(features(texts)[1], minlength=BUCKETS)
        yield pd.DataFrame({"bucket": np.nonzero(total)[0], "n": total[total > 0]})

    counts = np.zeros(BUCKETS, np.int64)
    for bucket, n in docs.select("text").mapInPandas(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousand times the logarithm of how much likelier a bucket is in the target."""
    all_corpus, all_target = int(corpus.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1) * all_corpus / ((s + 1) * all_target)))
                     for s, t in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight`` of every document."""
    def weights(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for texts in _joined(batch["text"]):
                owner, bucket, words = features(texts)
                n = np.bincount(owner, minlength=len(texts))
                # Sums of whole numbers below 2**53 are exact in doubles.
                total = np.bincount(owner, gains[bucket], minlength=len(texts)).astype(np.int64)
                parts.append(np.stack([words, n, total // np.maximum(n, 1)]))
            found = np.concatenate(parts, axis=1) if parts else np.zeros((3, 0), np.int64)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": found[0], "n_features": found[1], "weight": found[2]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(weights, "doc_id long, n_words long, n_features long, weight long")


def importance_ranks(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """Weigh every document against ``target`` and draw ``percent`` of them.

    One row per row of ``docs``: ``doc_id``, ``n_features``, ``weight``, ``score`` (the
    weight with its noise, which depends on ``seed`` and ``doc_id`` alone) and ``rank``,
    from 1 for the highest score, null if not drawn. The share is taken of the documents
    with at least 20 words; equal scores go to the smaller ``doc_id``. Null and empty
    texts have no features and weight 0. A row without ``doc_id`` has no score and is
    never drawn. Repeated rows are weighed and drawn one by one. Other columns are ignored.
    """
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256), 1, 8), 16, 10).cast("double")
    scored = materialize(weigh(docs, gains).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296)))), "weights")
    eligible = (F.col("n_words") >= LEAST_WORDS) & F.col("score").isNotNull()
    # Scores are whole numbers within a few ten thousand, so their counts are a small table,
    # and the noise spreads the documents over them, so that none holds many.
    sizes = scored.where(eligible).groupBy("score").agg(F.count("*").alias("size"))
    above = sizes.select("score", (F.sum("size").over(Window.orderBy(F.desc("score"))) - F.col("size")).alias("above"))
    to_draw = percent * scored.where(F.col("n_words") >= LEAST_WORDS).count() // 100
    placed = scored.join(above, "score", "left").withColumn("near", eligible & (F.col("above") < to_draw))
    columns = ["doc_id", "n_features", "weight", "score"]
    place = F.col("above") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    drawn = placed.where("near").select(*columns, place.alias("rank"))
    return (drawn.withColumn("rank", F.when(F.col("rank") <= to_draw, F.col("rank")))
            .unionByName(placed.where("near IS NOT TRUE").select(*columns, F.lit(None).cast("long").alias("rank"))))


def draw_like(docs: DataFrame, target: DataFrame, percent: int = 25, seed: int = 7) -> DataFrame:
    """The documents drawn by ``importance_ranks``, with all their columns."""
    drawn = importance_ranks(docs, target, percent, seed).where("rank IS NOT NULL").select("doc_id")
    return docs.join(drawn, "doc_id", "left_semi").select(*docs.columns)


def run_draw_like_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents weighed against the benchmark's texts, a quarter of them drawn."""
    return importance_ranks(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
