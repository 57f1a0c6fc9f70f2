"""Fingerprint groups against a comparison of all pairs."""

import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from folio.llm import simhash
from folio.session import read_table
from tests.conftest import tables


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_components(marks):
    """The least id that links lead to, for a dict of ids and fingerprints."""
    ids, bits = np.array(sorted(marks)), np.array([marks[i] for i in sorted(marks)], np.uint64)
    least = ids.copy()
    while True:
        before = least.copy()
        for i in range(len(ids)):
            near = np.bitwise_count(bits ^ bits[i]) <= 2
            least[near] = least[near].min()
        if (before == least).all():
            return dict(zip(ids.tolist(), least.tolist()))


@pytest.mark.parametrize("node", [1 << 19, 20])
def test_groups_match_all_pairs(spark, monkeypatch, node):
    monkeypatch.setattr(simhash, "NODE", node)
    odd = [None, "", " \t", "one", "ONE", "one two", "É é", "word " * 100_000, "a b c", "a b c d", "a  b\nc"]
    documents = read_table(spark, tables("sf0.001"), "documents").select("doc_id", "text", F.lit(0).alias("bits"), F.lit(0).alias("id"))
    documents = documents.unionByName(spark.createDataFrame([(i, t, 1, 1) for i, t in enumerate(odd, 10**6)], "doc_id long, text string, bits int, id int"))
    marks = {r.doc_id: plain_fingerprint(r.text) for r in documents.collect()}
    components = plain_components(marks)
    found = simhash.link_fingerprints(documents).collect()
    assert {tuple(r) for r in found} == {(i, f"{m:016x}", components[i]) for i, m in marks.items()} and len(found) == len(marks)


def test_one_crowd_of_close_fingerprints(spark, monkeypatch):
    """Two thousand fingerprints around one, and others far away: no link is lost, however
    often their nodes are split."""
    monkeypatch.setattr(simhash, "NODE", 100)
    rng = np.random.default_rng(3)
    near = {int(x) for x in (np.uint64(1) << rng.integers(0, 64, (3000, 4)).astype(np.uint64)).sum(axis=1, dtype=np.uint64)[:2000]}
    far = {int(x) for x in rng.integers(0, 2**64, 500, np.uint64)}
    marks = dict(enumerate(sorted(near | far)))
    rows = spark.createDataFrame([(i, m - (m >> 63 << 64)) for i, m in marks.items()], "id long, bits long")
    links = simhash._links(simhash._node_pairs(rows))
    groups = {r.id: r.component for r in simhash.connected_components(links).collect()}
    assert {i: groups.get(i, i) for i in marks} == plain_components(marks)


def test_missing_ids_and_empty_table(spark):
    documents = spark.createDataFrame([(None, "same text here"), (4, "same text here"), (4, "same text here"), (None, "alone it is")], "doc_id long, text string")
    found = simhash.link_fingerprints(documents)
    assert sorted((r.component_id or 0) for r in found.collect()) == [0, 4, 4, 4]
    assert simhash.link_fingerprints(documents.where("false")).count() == 0
