"""Find near-duplicate texts by 64-bit fingerprints that differ in few bits.

The distinct fingerprints form a binary trie, bit by bit from the highest. The join of
the trie with itself goes down pairs of nodes together: a pair adds up the bits in which
its two paths differ and is given up as soon as they are too many. Spark walks the upper
part: each fingerprint is sent to the few node pairs it still belongs to, and pairs that
hold many fingerprints are split further, however many lie close together. Tasks walk
the lower part of one pair at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from folio.operators.graph import connected_components
from folio.session import materialize, read_table

SHINGLE_WORDS = 3
SEED = 42
#: Fingerprints that differ in at most so many bits are linked.
BUDGET = 2
#: Bits by which Spark goes down the trie at first, so that many tasks have work.
FIRST = 6
#: A pair of trie nodes with more fingerprints, a few dozen megabytes, is split further,
#: so many bits at once.
NODE, STEP = 1 << 19, 3
#: Node pairs that a task walks at once, and fingerprint pairs at which it compares.
WALKED, COMPARED = 1 << 15, 64


def fingerprint(text: str | None) -> int:
    """The bits that are set in more than half of the shingles' hashes, as a signed long.

    Words stand between ASCII white space, with A-Z lower-cased. Fewer than three words
    are one shingle, and no words give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    data, n = b" ".join(words), min(SHINGLE_WORDS, len(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.append(0, ends[:-1] + 1)
    hashes = [xxh64_intdigest(data[a:b], SEED) for a, b in zip(starts[:len(words) - n + 1].tolist(), ends[n - 1:].tolist())]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(np.array(hashes[i:i + (1 << 16)], ">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed long, of every row."""
    def of_texts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"], "bits": np.array([fingerprint(t) for t in batch["text"]], np.int64)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(of_texts, "doc_id long, bits long")


def _flips(first: int, last: int) -> list[int]:
    """All ways to flip at most ``BUDGET`` of the bits from ``first`` up to ``last``,
    counted from the highest, as signed longs."""
    ways = (sum(1 << (63 - i) for i in chosen) for n in range(BUDGET + 1) for chosen in combinations(range(first, last), n))
    return [w - (1 << 64) if w >> 63 else w for w in ways]


def _node_pairs(marks: DataFrame) -> DataFrame:
    """Send each fingerprint to the node pairs it belongs to.

    A pair at some ``depth`` is named by ``flips``, the bits in which its two paths
    differ, and ``path``, the smaller of them; both keep their place in the 64 bits.
    Returns rows ``(depth, flips, path, bits, id)``.
    """
    depth, following = 0, FIRST
    rows = marks.select(F.lit(0).cast("long").alias("flips"), F.lit(0).cast("long").alias("path"), "bits", "id")
    done = []
    while True:
        own = F.col("bits").bitwiseAND(F.lit(-1 << (64 - following)).cast("long"))
        rows = materialize(
            rows.withColumn("more", F.explode(F.array(*map(F.lit, _flips(depth, following))).cast("array<long>")))
            .select(F.col("flips").bitwiseOR(F.col("more")).alias("flips"), "bits", "id")
            .where(F.bit_count("flips") <= BUDGET)
            .select("flips", F.least(own, own.bitwiseXOR(F.col("flips"))).alias("path"), "bits", "id"), "trie-nodes")
        depth = following
        large = materialize(rows.groupBy("flips", "path").agg(F.count("*").alias("size")).where(F.col("size") > NODE), "large-trie-nodes")
        whole = depth == 64 or large.isEmpty()
        done.append((rows if whole else rows.join(large, ["flips", "path"], "left_anti"))
                    .select(F.lit(depth).alias("depth"), "flips", "path", "bits", "id"))
        if whole:
            return reduce(DataFrame.unionByName, done)
        rows, following = rows.join(large, ["flips", "path"], "left_semi"), min(64, depth + STEP)


def close_pairs(bits: np.ndarray, depth: int, flips: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Walk one node pair of the trie down to its linked fingerprints.

    ``bits`` are sorted, distinct unsigned fingerprints of both nodes. Yields arrays of
    positions, each linked pair once.
    """
    if flips:
        rest = np.uint64(64 - depth)
        middle = np.searchsorted(bits, bits[-1] >> rest << rest)
        whole = [0, middle, middle, len(bits)]
    else:
        whole = [0, len(bits), 0, len(bits)]
    waiting = [(depth, np.array([[*whole, flips.bit_count()]], np.int64))]
    while waiting:
        depth, pairs = waiting.pop()
        if len(pairs) > WALKED:
            waiting += [(depth, pairs[i:i + WALKED]) for i in range(0, len(pairs), WALKED)]
            continue
        a, a_end, b, b_end, _ = pairs.T
        small = (a_end - a) * (b_end - b) <= COMPARED
        if depth == 64:
            small[:] = True
        if small.any():
            yield from _compared(bits, pairs[small])
            pairs = pairs[~small]
        if not len(pairs):
            continue
        a, a_end, b, b_end, differ = pairs.T
        bit = np.uint64(1) << np.uint64(63 - depth)
        # Where the ones of each node begin.
        ones = np.append(0, np.cumsum((bits & bit) != 0))
        a_one, b_one = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        same = a == b
        children = np.concatenate([
            np.stack([a, a_one, b, b_one, differ], axis=1), np.stack([a_one, a_end, b_one, b_end, differ], axis=1),
            np.stack([a, a_one, b_one, b_end, differ + 1], axis=1), np.stack([a_one, a_end, b, b_one, differ + 1], axis=1)[~same]])
        alive = (children[:, 0] < children[:, 1]) & (children[:, 2] < children[:, 3]) & (children[:, 4] <= BUDGET)
        waiting.append((depth + 1, children[alive]))


def _compared(bits: np.ndarray, pairs: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Compare the fingerprints of small node pairs one by one."""
    a, a_end, b, b_end, _ = pairs.T
    width, counts = b_end - b, (a_end - a) * (b_end - b)
    which = np.repeat(np.arange(len(pairs)), counts)
    place = np.arange(len(which)) - np.repeat(np.cumsum(counts) - counts, counts)
    x, y = a[which] + place // width[which], b[which] + place % width[which]
    near = (x != y) & (np.bitwise_count(bits[x] ^ bits[y]) <= BUDGET) & ((a != b)[which] | (x < y))
    yield x[near], y[near]


def _joined(roots: np.ndarray, x: np.ndarray, y: np.ndarray) -> None:
    """Enter links into ``roots``, which leads each position to the least one of its group."""
    while True:
        x, y = roots[x], roots[y]
        apart = x != y
        if not apart.any():
            return
        x, y = x[apart], y[apart]
        np.minimum.at(roots, np.maximum(x, y), np.minimum(x, y))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def _links(placed: DataFrame) -> DataFrame:
    """Links ``(a, b)`` of ids that hold together all close fingerprints of each node pair."""
    def walk(key: tuple, members: pd.DataFrame) -> pd.DataFrame:
        depth, flips, _ = (int(k) for k in key)
        members = members.assign(order=members["bits"].to_numpy(np.int64).view(np.uint64)).sort_values("order")
        roots, ids = np.arange(len(members)), members["id"].to_numpy()
        for x, y in close_pairs(members["order"].to_numpy(), depth, flips % (1 << 64)):
            _joined(roots, x, y)
        linked = np.nonzero(roots != np.arange(len(roots)))[0]
        return pd.DataFrame({"a": ids[linked], "b": ids[roots[linked]]})

    return placed.groupBy("depth", "flips", "path").applyInPandas(walk, "a long, b long")


def link_fingerprints(docs: DataFrame) -> DataFrame:
    """Link documents whose fingerprints differ in at most two bits.

    One row per row of ``docs``: ``doc_id``; ``fingerprint``, 16 hexadecimal digits; and
    ``component_id``, the smallest ``doc_id`` that links lead to. Null and empty texts
    have fingerprint 0 and are linked like any other. Equal fingerprints are one in the
    search, however many documents have them. A row without ``doc_id`` joins the group
    of its fingerprint but links no others. Other columns are ignored.
    """
    marked = materialize(fingerprints(docs), "fingerprints")
    marks = materialize(marked.where("doc_id IS NOT NULL").groupBy("bits").agg(F.min("doc_id").alias("id")), "distinct-fingerprints")
    groups = connected_components(materialize(_links(_node_pairs(marks)), "fingerprint-links"))
    named = marks.join(groups, "id", "left").select("bits", F.coalesce("component", "id").alias("component_id"))
    return (marked.join(named, "bits", "left")
            .select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id"))


def run_link_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents with close fingerprints, over all documents."""
    return link_fingerprints(read_table(spark, tables_dir, "documents"))
