"""Graph jobs against plain-Python versions on the smallest tables."""

import itertools
from collections import defaultdict

import numpy as np
import pytest

from folio.operators.graph import both_directions, chain_ends, weighted_pagerank
from folio.plans import graphs
from folio.plans.catalogue import latest_revision_per_key
from folio.plans.cleaning import run_clean_rows
from folio.plans.quality import isbn_check
from folio.session import read_table
from tests.conftest import tables


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for n in nodes:
        groups[find(n)].append(n)
    return {n: (min(g), len(g)) for g in groups.values() for n in g}


@pytest.fixture(scope="module")
def clean_rows(spark):
    return run_clean_rows(spark, tables("sf0.001")).select("key", "authors").collect()


def _coauthor_graph(clean_rows):
    nodes, weights = set(), defaultdict(set)
    for r in clean_rows:
        keys = sorted({a.key for a in (r.authors or []) if a.key is not None})
        nodes.update(keys)
        for a, b in itertools.combinations(keys, 2):
            weights[(a, b)].add(r.key)
    return nodes, {e: len(ks) for e, ks in weights.items()}


def test_coauthor_components(spark, clean_rows):
    nodes, weights = _coauthor_graph(clean_rows)
    want = union_find(nodes, weights)
    got = {r.author_key: (r.component, r.size)
           for r in graphs.run_coauthor_components(spark, tables("sf0.001")).collect()}
    assert got == want


def test_coauthor_rank(spark, clean_rows):
    nodes, weights = _coauthor_graph(clean_rows)
    order = sorted(nodes)
    index = {n: i for i, n in enumerate(order)}
    n = len(order)
    w = np.zeros((n, n))
    for (a, b), c in weights.items():
        w[index[a], index[b]] = w[index[b], index[a]] = c
    out = w.sum(axis=1)
    rank = np.full(n, 1.0 / n)
    for _ in range(500):
        dangling = rank[out == 0].sum()
        share = np.divide(rank, out, out=np.zeros(n), where=out > 0)
        rank = 0.15 / n + 0.85 * (w.T @ share + dangling / n)
    got = {r.author_key: r.rank for r in graphs.run_coauthor_rank(spark, tables("sf0.001")).collect()}
    assert set(got) == set(order)
    for node, value in got.items():
        assert abs(value - rank[index[node]]) <= 1e-6 * rank[index[node]]


def test_ranks_of_small_groups_take_few_rounds(spark):
    """Stars have ranks that swing from round to round when they are only passed on."""
    edges = [(10 * star, 10 * star + leaf, leaf) for star in range(6) for leaf in range(1, star + 2)]
    nodes = sorted({n for edge in edges for n in edge[:2]} | {998, 999})  # two without edges
    both = both_directions(spark.createDataFrame(edges, "src long, dst long, weight long"))
    got = {r.id: r.rank for r in weighted_pagerank(spark.createDataFrame([(n,) for n in nodes], "id long"), both, max_rounds=30).collect()}
    total, want = defaultdict(int), dict.fromkeys(nodes, 1 / len(nodes))
    for a, b, w in edges:
        total[a], total[b] = total[a] + w, total[b] + w
    for _ in range(300):
        spread = sum(want[n] for n in nodes if n not in total)
        following = dict.fromkeys(nodes, (0.15 + 0.85 * spread) / len(nodes))
        for a, b, w in edges:
            following[a] += 0.85 * want[b] * w / total[b]
            following[b] += 0.85 * want[a] * w / total[a]
        want = following
    assert got.keys() == want.keys() and all(abs(got[n] - want[n]) <= 1e-7 * want[n] for n in nodes)
    alone = weighted_pagerank(spark.createDataFrame([(1,), (2,)], "id long"), both.where("false")).collect()
    assert [r.rank for r in alone] == [0.5, 0.5]


def test_edition_clusters(spark):
    books = read_table(spark, tables("sf0.001"), "book_records")
    current = latest_revision_per_key(books).select("key", "works").collect()
    valid = isbn_check(latest_revision_per_key(books)).where("valid").select("key", "isbn_digits").collect()
    holders = defaultdict(set)
    for r in current:
        for w in r.works or []:
            if w.key is not None:
                holders["work:" + w.key].add(r.key)
    for r in valid:
        holders["isbn:" + r.isbn_digits].add(r.key)
    edges = [(a, b) for ks in holders.values() if len(ks) > 1 for a, b in itertools.pairwise(sorted(ks))]
    linked = {k for e in edges for k in e}
    want = union_find(linked, edges)
    got = {r.key: (r.cluster, r.size) for r in graphs.run_edition_clusters(spark, tables("sf0.001")).collect()}
    assert got == want


def test_chain_ends_of_long_chains_and_cycles(spark):
    following = {i: i + 1 for i in range(40)}  # ends at 40
    following |= {100: 100, 101: 100, 200: 201, 201: 202, 202: 200, 210: 211, 211: 212, 212: 201, 300: None, 301: 300}
    want = {}
    for start in following:
        at, seen = following[start], [start]
        while at in following and at not in seen:
            seen.append(at)
            at = following[at]
        want[start] = (None, len(seen), True) if at in seen else (at, len(seen), False)
    links = spark.createDataFrame(list(following.items()), "id long, next long")
    assert {r.id: (r.end, r.hops, r.cyclic) for r in chain_ends(links).collect()} == want
    assert chain_ends(links.where("false")).count() == 0
