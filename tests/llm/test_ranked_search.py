"""Ranked search against a plain scan of all documents for every item."""

import math
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from folio.llm import ranked_search
from folio.session import read_table
from tests.conftest import tables

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_ranking(docs, items, top=20):
    found = [(doc_id, plain_terms(text)) for doc_id, text in docs]
    found = [(doc_id, len(t), Counter(t)) for doc_id, t in found if t]
    n_docs, n_terms = len(found), sum(n for _, n, _ in found)
    df = Counter(term for _, _, counts in found for term in counts)
    rows = set()
    for item_id, text in set(items):
        scores = []
        for doc_id, n, counts in found:
            m = 100 - 25 + (25 * n * n_docs) // n_terms
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * ((1000000000 * counts[t]) // (1000 * counts[t] + 12 * m))
                        for t in plain_terms(text) if t in counts)
            if score > 0 and doc_id is not None:
                scores.append((-score, doc_id))
        rows |= {(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)}
    return rows


ODD = [(5000, None), (5001, ""), (5002, " ,.!"), (5003, "É é ñandú"), (5004, "Tie tie TIE_tie"), (5005, "tie tie tie tie"), (5005, "tie tie tie tie"),
       (None, "tie without a number"), (5006, "long " * 200_000 + "tie")]


@pytest.mark.parametrize("cells", [1 << 21, 1 << 15])
def test_best_documents_match_a_plain_scan(spark, monkeypatch, cells):
    monkeypatch.setattr(ranked_search, "CELLS", cells)
    documents = read_table(spark, tables("sf0.01"), "documents").select("doc_id", "text", F.lit("x").alias("terms"), F.lit(1).alias("n"))
    documents = documents.unionByName(spark.createDataFrame([(*r, "y", 2) for r in ODD], "doc_id long, text string, terms string, n int"))
    items = read_table(spark, tables("sf0.01"), "benchmark").select("item_id", "text").union(
        spark.createDataFrame([(900, "tie"), (900, "tie"), (901, "É tie tie"), (902, None), (903, "unheardof")], "item_id long, text string"))
    found = [tuple(r) for r in ranked_search.best_documents(documents, items).collect()]
    assert len(found) == len(set(found))
    assert set(found) == plain_ranking([(r.doc_id, r.text) for r in documents.collect()], [tuple(r) for r in items.collect()])


def test_items_beyond_one_turn(spark, monkeypatch):
    monkeypatch.setattr(ranked_search, "ITEM_CHARS", 1000)
    documents, items = (read_table(spark, tables("sf0.001"), name) for name in ("documents", "benchmark"))
    found = {tuple(r) for r in ranked_search.best_documents(documents, items, top=3).collect()}
    assert found == plain_ranking([(r.doc_id, r.text) for r in documents.collect()], [(r.item_id, r.text) for r in items.collect()], top=3)


def test_empty_tables(spark):
    documents, items = (read_table(spark, tables("sf0.001"), name) for name in ("documents", "benchmark"))
    assert ranked_search.best_documents(documents.where("false"), items).count() == 0
    assert ranked_search.best_documents(documents, items.where("false")).count() == 0


def test_unpromising_batches_are_skipped():
    """Once better documents are known, the search stops at the top of the hierarchy."""
    root = ranked_search.item_hierarchy([(np.array([0]), np.array([10]))] * 20)
    ranking = ranked_search.Ranking(20, 2)
    ranking.search(root, np.full((1, 64), 9), np.arange(64))

    class Untouched(list):
        def __len__(self):
            raise AssertionError("went down for documents that can't win")

    ranking.search(replace(root, children=Untouched()), np.full((1, 64), 3), np.arange(64))
    assert (ranking.scores == 90).all() and (ranking.ids == [0, 1]).all()
    with pytest.raises(AssertionError):
        ranking.search(replace(root, children=Untouched()), np.full((1, 64), 10), np.arange(64))
