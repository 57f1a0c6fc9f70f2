"""Find near-duplicate texts with chosen paths through random trees.

A text is the set of its five-word shingles. In each tree a set follows the path of
its least tokens under that tree's random orders: sets that share most shingles tend
to go the same way. Where few sets are left on a path, all of them are compared by
their signatures; where many are, they branch again, unless they are so alike that
branches would part links and not much else: then blocks of them are compared.
Independent trees make up for pairs that one tree parts. What the signatures suggest is confirmed on the full sets:
first the surest pairs that hold a group together, then, only where one of them falls
through, every other pair between the groups it should have joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.operators.graph import connected_components
from folio.session import materialize, read_table, stored_meanwhile

SHINGLE_WORDS = 5
#: Least similarity of a link, in percent of the union.
SIMILARITY = 75
#: Random orders of the tokens; the signature has the least token under each.
ORDERS = 128
#: A pair of similarity 0.75 misses the same branch of all trees once in 4**12 times.
TREES = 12
#: Branches after which whatever is left on a path is compared.
LEVELS = 9
#: Sets on one path that are compared with each other.
NODE = 1024
#: Average similarity of the sets on a path from which they don't branch on.
ALIKE = 0.4
#: Sets that every part of a larger node is compared with.
GUIDES = 16
#: Share of equal signature values from which a pair is confirmed on the full sets.
#: Pairs of similarity 0.75 fall below it about once in 100,000 times.
SUSPECT = 0.58
#: A node is compared as a whole if it has so many doubtful pairs for each set.
CROWDED = 4

_ODD = np.random.default_rng(7).integers(1, 2**63, 2 * ORDERS + SHINGLE_WORDS + 1, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: str) -> np.ndarray:
    """Distinct 64-bit hashes of a text's shingles, sorted. With fewer than five words
    the whole text is one shingle; without words there is none. A-Z is lower-cased,
    and words stand between ASCII white space."""
    data = _LOWER[np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)]
    gaps = np.concatenate(([True], _SPACE[data], [True]))
    starts, ends = np.nonzero(gaps[:-1] & ~gaps[1:])[0], np.nonzero(~gaps[:-1] & gaps[1:])[0]
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    offset = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data)))) if starts[0] == 0 else None
    if offset is None:
        data, ends, starts = data[starts[0]:], ends - starts[0], starts - starts[0]
        offset = np.arange(len(data)) - np.repeat(starts, np.diff(np.append(starts, len(data))))
    # A word's hash is the sum of its scrambled (position, byte) pairs.
    letters = _mixed(offset.astype(np.uint64) * np.uint64(256) + data + np.uint64(1))
    letters[_SPACE[data]] = 0
    words = _mixed(np.add.reduceat(letters, starts) + lengths.astype(np.uint64))
    n = min(SHINGLE_WORDS, len(words))
    found = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        found = _mixed(found * _ODD[-1] + words[i:len(words) - n + 1 + i])
    return np.unique(found)


def signature(tokens: np.ndarray) -> np.ndarray:
    """The least token under each random order, as 32-bit values."""
    least = np.full(ORDERS, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(tokens), 2048):
        least = np.minimum(least, (tokens[i:i + 2048, None] * _ODD[:ORDERS] ^ _ODD[ORDERS:2 * ORDERS]).min(axis=0))
    return (_mixed(least) >> np.uint64(32)).astype(np.uint32)


def _sketched(docs: DataFrame) -> DataFrame:
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sets = [shingles(t) for t in batch["text"]]
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_shingles": [len(s) for s in sets],
                "content": [np.array([s.sum(), _mixed(s).sum()]).tobytes() if len(s) else None for s in sets],
                "signature": [signature(s).tobytes() if len(s) else None for s in sets]})

    return docs.mapInPandas(sketch, "doc_id long, n_shingles long, content binary, signature binary")


def _token(position: Column | int) -> Column:
    """The signature's value at ``position``, as bytes."""
    return F.substring(F.col("signature"), 4 * position + 1, F.lit(4))


def _alike(large: DataFrame) -> DataFrame:
    """Nodes ``(tree, path)`` whose sets are alike: two random ones have equal values at so
    many of the signature's places that no tree branches by."""
    places = range(LEVELS * TREES, ORDERS)
    values = large.select("tree", "path", "size", F.posexplode(F.array(*(_token(F.lit(p)) for p in places))).alias("place", "value"))
    share = F.count("*") / F.first("size")
    return (values.groupBy("tree", "path", "place", "value").agg((share * share).alias("equal"))
            .groupBy("tree", "path").agg(F.sum("equal").alias("equal")).where(F.col("equal") >= ALIKE * len(places)).select("tree", "path"))


def _nodes(sets: DataFrame) -> tuple[DataFrame, DataFrame | None]:
    """Which sets to compare: rows ``(id, tree, path, node, first)``. A node above ``NODE`` is compared in
    parts, which share some guides. ``first`` marks the first branches of one tree, which
    hold every set once, guides aside. A large node also branches on, or else it is among
    the second result's rows ``(id, tree, path)``, and all its parts have yet to meet.
    """
    rows = sets.select("id", F.posexplode(F.array(*(_token(F.lit(t)) for t in range(TREES)))).alias("tree", "path"))
    found, whole = [], []
    for level in range(1, LEVELS + 1):
        sizes = rows.groupBy("tree", "path").agg(F.count("*").alias("size")).where("size > 1")
        placed = materialize(rows.join(sizes, ["tree", "path"]), "branches")
        parts = F.ceil(F.col("size") / NODE)
        found.append(placed.select("id", "tree", "path", F.pmod(F.xxhash64("id", "tree"), parts).alias("part")))
        large = placed.where(F.col("size") > NODE)
        if large.isEmpty():
            break
        found.append(large.groupBy("tree", "path", "size", F.pmod(F.xxhash64("id"), F.lit(GUIDES)).alias("guide"))
                     .agg(F.min_by("id", F.xxhash64("id", "tree")).alias("id"))
                     .select("id", "tree", "path", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part")))
        if level == LEVELS:
            whole.append(large.select("id", "tree", "path"))
            break
        large = large.join(sets.select("id", "signature"), "id")
        alike = materialize(_alike(large), "alike")
        whole.append(placed.join(alike, ["tree", "path"], "left_semi").select("id", "tree", "path"))
        rows = (large.join(alike, ["tree", "path"], "left_anti")
                .select("id", "tree", F.concat("path", _token(F.col("tree") + level * TREES)).alias("path")))
    nodes = reduce(DataFrame.unionByName, found).select(
        "id", "tree", "path", F.xxhash64("tree", "path", "part").alias("node"), ((F.col("tree") == 0) & (F.length("path") == 4)).alias("first"))
    return nodes, reduce(DataFrame.unionByName, whole) if whole else None


def _meetings(whole: DataFrame, named: DataFrame) -> DataFrame:
    """Rows ``(id, node)`` in which any two sets of a large node meet whose groups are still
    apart. Small groups share blocks of about ``NODE`` sets, a larger one has blocks of its
    own, and two blocks make a node unless they hold one and the same group."""
    node = ["tree", "path"]
    placed = whole.join(named, "id")
    groups = placed.groupBy(*node, "component").agg(F.count("*").alias("own"))
    small = F.col("own") <= NODE
    apart = (groups.groupBy(*node).agg(F.sum(F.when(small, F.col("own"))).alias("shared"), F.count("*").alias("groups"))
             .where("groups > 1").drop("groups"))
    part = F.when(small, F.pmod(F.xxhash64("component"), F.ceil(F.col("shared") / NODE))).otherwise(
        F.pmod(F.xxhash64("id"), F.ceil(F.col("own") / NODE)))
    group = F.when(~small, F.col("component"))
    placed = materialize(placed.join(groups.join(apart, node), [*node, "component"])
                         .select("id", *node, group.alias("group"), F.xxhash64(group, part).alias("block")), "blocks")
    blocks = placed.select(*node, "group", "block").distinct()
    pairs = (blocks.join(blocks.select(*node, F.col("group").alias("other_group"), F.col("block").alias("other")), node)
             .where("block <= other AND (group = other_group) IS NOT TRUE"))
    sides = pairs.select(*node, F.xxhash64(*node, "block", "other").alias("node"), F.explode(F.array_distinct(F.array("block", "other"))).alias("block"))
    return placed.join(sides, [*node, "block"]).select("id", "node")


def _strongest(equal: np.ndarray, groups: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs that join the groups of a node most surely: a spanning forest."""
    n = len(equal)
    best, via, waiting, pairs = np.zeros(n, int), np.zeros(n, int), np.ones(n, bool), []
    while waiting.any():
        i = int(np.argmax(np.where(waiting, best, -1)))
        if best[i] >= SUSPECT * ORDERS:
            pairs.append((via[i], i))
        own = np.nonzero(groups == groups[i])[0]
        waiting[own] = False
        most = equal[own].max(axis=0)
        nearer = most > best
        best[nearer], via[nearer] = most[nearer], own[equal[own][:, nearer].argmax(axis=0)]
    found = np.array(pairs, int).reshape(-1, 2)
    return found[:, 0], found[:, 1]


def _candidates(nodes: DataFrame, sets: DataFrame, groups: DataFrame, every: bool) -> DataFrame:
    """Pairs ``(a, b)`` whose signatures suggest a link between two groups. ``sets``
    has ``id`` and ``signature``, ``groups`` has ``id`` and ``component``. Either the surest pairs that join
    what is in a node, or ``every`` one. Where those are many more than the node's
    sets, its sets come instead, as rows with ``a = b`` and their ``node``."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [np.zeros((3, 0), int)]
            for node, ids, groups, signatures in zip(batch["node"], batch["ids"], batch["groups"], batch["signatures"]):
                ids, once = np.unique(ids, return_index=True)  # a guide may be in its own part
                groups, signatures = groups[once], signatures[once]
                equal = np.zeros((len(ids), len(ids)), np.uint8)
                for column in np.frombuffer(b"".join(signatures), np.uint32).reshape(len(ids), ORDERS).T:
                    equal += column[:, None] == column
                equal[groups[:, None] == groups] = 0
                a, b = np.nonzero(np.triu(equal >= SUSPECT * ORDERS)) if every else _strongest(equal, groups)
                crowded = len(a) > CROWDED * len(ids)
                if crowded:
                    a = b = np.union1d(a, b)
                found.append(np.array([np.minimum(ids[a], ids[b]), np.maximum(ids[a], ids[b]), np.full(len(a), node if crowded else 0)]))
            yield pd.DataFrame(np.concatenate(found, axis=1).T, columns=["a", "b", "node"]).drop_duplicates()

    members = (nodes.join(groups.join(sets.select("id", "signature"), "id"), "id").groupBy("node").agg(F.collect_list(F.struct("id", "component", "signature")).alias("m"))
               .where(F.size(F.array_distinct("m.component")) > 1))
    return (members.select("node", F.col("m.id").alias("ids"), F.col("m.component").alias("groups"), F.col("m.signature").alias("signatures"))
            .mapInPandas(compare, "a long, b long, node long").distinct())


def _full_sets(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``id`` and ``tokens``, the whole set, of the documents in ``ids``."""
    def full(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "tokens": [shingles(t).tobytes() for t in batch["text"]]})

    return docs.withColumnRenamed("doc_id", "id").join(ids, "id", "left_semi").mapInPandas(full, "id long, tokens binary").dropDuplicates(["id"])


def _shared(tokens: list[bytes]) -> np.ndarray:
    """How many tokens each two of the sets have in common (and zero or more for a set with
    itself), as products of 0/1 matrices for some thousand tokens at a time."""
    everything = np.frombuffer(b"".join(tokens), np.uint64)
    order = np.argsort(everything)
    owner = np.repeat(np.arange(len(tokens)), [len(t) // 8 for t in tokens])[order]
    starts = np.nonzero(np.diff(everything[order], prepend=everything[order[:1]] + np.uint64(1)))[0]
    counts = np.diff(np.append(starts, len(order)))
    owner, counts = owner[np.repeat(counts > 1, counts)], counts[counts > 1]
    ends, both = np.append(0, np.cumsum(counts)), np.zeros((len(tokens), len(tokens)), np.float32)
    for i in range(0, len(counts), 4096):
        some = counts[i:i + 4096]
        held = np.zeros((len(tokens), len(some)), np.float32)
        held[owner[ends[i]:ends[i + len(some)]], np.repeat(np.arange(len(some)), some)] = 1
        both += held @ held.T
    return both


def _links_in_crowds(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between the groups of each crowded node, found on the full sets. Once two
    groups are linked, they are one."""
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            links = []
            for ids, groups, tokens in zip(batch["ids"], batch["groups"], batch["tokens"]):
                groups, sizes, both = groups.copy(), np.array([len(t) // 8 for t in tokens]), _shared(list(tokens))
                for i in range(len(ids)):
                    near = np.nonzero((100 * both[i] >= SIMILARITY * (sizes + sizes[i] - both[i])) & (groups != groups[i]))[0]
                    for j in near[np.unique(groups[near], return_index=True)[1]]:
                        links.append((ids[i], ids[j]))
                        groups[groups == groups[j]] = groups[i]
            yield pd.DataFrame(links, columns=["a", "b"], dtype=int)

    return (members.join(sets, "id").groupBy("node").agg(F.collect_set(F.struct("id", "component", "tokens")).alias("m"))
            .select(F.col("m.id").alias("ids"), F.col("m.component").alias("groups"), F.col("m.tokens").alias("tokens"))
            .mapInPandas(compare, "a long, b long"))


def _confirmed(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs whose full sets are similar enough."""
    def similar(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keep = []
            for x, y in zip(batch["x"], batch["y"]):
                x, y = np.frombuffer(x, np.uint64), np.frombuffer(y, np.uint64)
                both = len(np.intersect1d(x, y, assume_unique=True))
                keep.append(100 * both >= SIMILARITY * (len(x) + len(y) - both))
            yield batch.loc[keep, ["a", "b"]]

    side = lambda end, tokens: sets.select(F.col("id").alias(end), F.col("tokens").alias(tokens))
    return pairs.join(side("a", "x"), "a").join(side("b", "y"), "b").mapInPandas(similar, "a long, b long")


def _merged(groups: DataFrame, links: DataFrame) -> DataFrame:
    """``groups``, rows ``(id, component)``, after ``links`` have joined them. Each group
    counts as one node, so that few steps lead from end to end."""
    end = lambda name: groups.select(F.col("id").alias(name), F.col("component").alias(f"group_{name}"))
    between = links.join(end("a"), "a").join(end("b"), "b").select(F.col("group_a").alias("a"), F.col("group_b").alias("b"))
    joined = connected_components(between).toDF("component", "smallest")
    return groups.join(joined, "component", "left").select("id", F.coalesce("smallest", "component").alias("component"))


def find_near_copies(docs: DataFrame) -> DataFrame:
    """Link documents that share 75 % of their shingles, and name the linked groups.

    One row per document: ``doc_id``; ``n_shingles``; ``component_id``, the smallest
    ``doc_id`` that links lead to; ``kept``, whether that is the document itself. Null
    and empty texts have no shingles and link with nothing. Texts with equal sets are
    one set in the search, however many they are. Rows repeated under one ``doc_id``
    each give the same row; a null ``doc_id`` stands alone. Other columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    with stored_meanwhile(_sketched(docs), "sketches") as sketched:
        sets = materialize(sketched.where("content IS NOT NULL AND doc_id IS NOT NULL").groupBy("content")
                           .agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")), "distinct-sets")
        counted = materialize(sketched.select("doc_id", "n_shingles", "content"), "set-sizes")
    nodes, whole = _nodes(sets)
    nodes = materialize(nodes, "nodes")
    ends, found = F.explode(F.array("a", "b")).alias("id"), []

    def joined(groups: DataFrame, some: DataFrame) -> DataFrame:
        """``groups`` after the surest links within ``some`` nodes have joined them."""
        pairs = materialize(_candidates(some, sets, groups, every=False).select("a", "b"), "surest-pairs")
        with stored_meanwhile(_full_sets(docs, pairs.select(ends)), "sets") as full:
            links = materialize(_confirmed(pairs, full), "links")
        found.append((pairs, links))
        return materialize(_merged(groups, links), "groups")

    # What the first branches link is one group for all others, so that a large group of
    # near copies has about one pair for each set, not one for each tree and level.
    named = joined(sets.select("id", F.col("id").alias("component")), nodes.where("first"))
    named = joined(named, nodes.where("NOT first"))
    if whole is not None:
        meetings = materialize(_meetings(whole, named), "meetings")
        named = joined(named, meetings)
        # Whatever is still apart in these nodes meets there, so their parts are done with.
        parted = whole.select("tree", "path").distinct()
        nodes = nodes.join(parted, ["tree", "path"], "left_anti").select("id", "node").unionByName(meetings)
    pairs, links = (reduce(DataFrame.unionByName, parts) for parts in zip(*found))
    # Where a pair fell through, others may still link the two groups.
    failed = pairs.join(links, ["a", "b"], "left_anti").select(ends)
    open_groups = named.join(failed, "id", "left_semi").select("component").distinct()
    rest = materialize(_candidates(nodes, sets, named.join(open_groups, "component", "left_semi"), every=True).join(pairs, ["a", "b"], "left_anti"), "other-pairs")
    crowds = rest.where("a = b").select(F.col("a").alias("id"), "node").join(named, "id")
    with stored_meanwhile(_full_sets(docs, rest.select(ends)), "sets") as full:
        links = materialize(_confirmed(rest.where("a < b").select("a", "b").distinct(), full).unionByName(_links_in_crowds(crowds, full)), "links")
    named = sets.select("id", "content").join(_merged(named, links), "id").select("content", "component")
    component = F.coalesce("component", "doc_id")
    return (counted.join(named, "content", "left")
            .select("doc_id", "n_shingles", component.alias("component_id"), component.eqNullSafe(F.col("doc_id")).alias("kept")))


def drop_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one document for each linked group, all columns kept."""
    gone = find_near_copies(docs).where("NOT kept").select("doc_id")
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)


def run_find_near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups among all documents."""
    return find_near_copies(read_table(spark, tables_dir, "documents"))
