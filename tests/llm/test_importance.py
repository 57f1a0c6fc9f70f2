"""Importance resampling against the same sums written text by text."""

import hashlib
import math
import re
import zlib
from collections import Counter

from pyspark.sql import functions as F

from folio.llm import importance
from folio.session import read_table
from tests.conftest import tables

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def plain_features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = words + [f"{a} {b}" for a, b in zip(words, words[1:])]
    return len(words), [zlib.crc32(r.encode()) % 10000 for r in runs]


def plain_draw(docs, target):
    corpus, wanted = Counter(), Counter()
    for _, text in docs:
        corpus.update(plain_features(text)[1])
    for text in target:
        wanted.update(plain_features(text)[1])
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    rows, eligible = {}, []
    for doc_id, text in docs:
        words, found = plain_features(text)
        gains = [math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10000) / ((corpus[b] + 1) * (t_all + 10000)))) for b in found]
        weight = sum(gains) // len(gains) if gains else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        rows[doc_id] = [len(found), weight, score, None]
        if words >= 20:
            eligible.append((-score, doc_id))
    for rank, (_, doc_id) in enumerate(sorted(eligible)[:25 * len(eligible) // 100], 1):
        rows[doc_id][3] = rank
    return {(doc_id, *row) for doc_id, row in rows.items()}


def test_ranks_match_a_plain_draw(spark):
    odd = [None, "", "...", "one", "ONE two", "É é ñandú 12", "word " * 300_000, "a\nb\x00c", "end", "begin"]
    documents = read_table(spark, tables("sf0.01"), "documents").select("doc_id", "text", F.lit(0).alias("score"), F.lit("").alias("rank"))
    documents = documents.unionByName(spark.createDataFrame([(i, t, 1, "r") for i, t in enumerate(odd, 10**6)], "doc_id long, text string, score int, rank string"))
    target = read_table(spark, tables("sf0.01"), "benchmark")
    found = importance.importance_ranks(documents, target)
    assert {f.dataType.simpleString() for f in found.schema} == {"bigint"}
    assert {tuple(r) for r in found.collect()} == plain_draw([(r.doc_id, r.text) for r in documents.collect()], [r.text for r in target.collect()])
    drawn = importance.draw_like(documents, target)
    assert drawn.columns == documents.columns and drawn.count() == found.where("rank > 0").count()


def test_ties_repeats_and_missing_ids(spark):
    """Made-up rows: one document ten times, and some without a number."""
    text = " ".join(f"w{i}" for i in range(30))
    documents = spark.createDataFrame([(1, text)] * 10 + [(None, text)] * 2 + [(2, "short")], "doc_id long, text string")
    found = importance.importance_ranks(documents, documents, percent=50).collect()
    assert len(found) == 13 and sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 7))
    assert all(r.doc_id == 1 for r in found if r["rank"])
    assert importance.importance_ranks(documents.where("false"), documents).count() == 0
    assert importance.importance_ranks(documents, documents.where("false")).count() == 13
