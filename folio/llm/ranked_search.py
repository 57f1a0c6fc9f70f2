"""Find the documents that match each text of a query set best, by shared terms.

Documents and items each form a hierarchy whose nodes hold, for every term, the highest
value among their members. The search goes down pairs of nodes together. The product of
two nodes' maxima is as much as any of their pairs can score, so where that is below the
weakest place still kept by the node's items, the whole batch of documents is skipped.

A term weighs more the fewer documents have it, and counts less the more often a document
repeats it and the longer that is. All scores are whole numbers, so they are exact.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.session import materialize, read_table

TOP = 20
#: Characters of items that are searched at once; more are searched in turns.
ITEM_CHARS = 1 << 20
#: Members of a node in either hierarchy.
FAN = 8
#: Documents in one hierarchy, and the cells of its table of terms.
BATCH, CELLS = FAN**3, 1 << 21

#: Lower-cases A-Z and makes a space of every other ASCII character but digits and letters.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())


def terms(text: str | None) -> list[bytes]:
    """The maximal runs of letters, digits and characters beyond ASCII, as UTF-8."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


@dataclass
class ItemNode:
    """A batch of items: the terms they hold and the highest weight of each."""

    terms: np.ndarray
    weights: np.ndarray
    items: np.ndarray
    children: list[ItemNode]


def item_hierarchy(vectors: list[tuple[np.ndarray, np.ndarray]]) -> ItemNode:
    """Join items, given as sorted terms and their weights, into nodes of ``FAN`` members.
    Items that share their rarest term stand together."""
    order = sorted(range(len(vectors)), key=lambda i: int(vectors[i][0][np.argmax(vectors[i][1])]) if len(vectors[i][0]) else -1)
    nodes = [ItemNode(*vectors[i], np.array([i]), []) for i in order]
    while len(nodes) > 1:
        nodes = [_parent(nodes[i:i + FAN]) for i in range(0, len(nodes), FAN)]
    return nodes[0]


def _parent(children: list[ItemNode]) -> ItemNode:
    held, place = np.unique(np.concatenate([c.terms for c in children]), return_inverse=True)
    highest = np.zeros(len(held), np.int64)
    np.maximum.at(highest, place, np.concatenate([c.weights for c in children]))
    return ItemNode(held, highest, np.concatenate([c.items for c in children]), children)


class Ranking:
    """The best documents so far of each item: highest score first, then smallest id."""

    def __init__(self, items: int, top: int):
        self.scores, self.ids = np.zeros((items, top), np.int64), np.full((items, top), np.iinfo(np.int64).max)

    def add(self, item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = np.append(self.scores[item], scores), np.append(self.ids[item], ids)
        best = np.lexsort((ids, -scores))[:self.scores.shape[1]]
        self.scores[item], self.ids[item] = scores[best], ids[best]

    def search(self, root: ItemNode, values: np.ndarray, ids: np.ndarray) -> None:
        """Enter the documents ``ids``, whose ``values`` have one row for each term and
        one column for each document."""
        levels = [values]
        while levels[-1].shape[1] > 1:
            levels.append(np.maximum.reduceat(levels[-1], np.arange(0, levels[-1].shape[1], FAN), axis=1))
        waiting = [(root, len(levels) - 1, np.array([0]))]
        while waiting:
            node, level, nodes = waiting.pop()
            most = node.weights @ levels[level][node.terms[:, None], nodes]
            # An equal score can still win by its smaller id.
            hopeful = (most > 0) & (most >= self.scores[node.items, -1].min())
            nodes, most = nodes[hopeful], most[hopeful]
            if not len(nodes):
                continue
            if level == 0 and not node.children:
                self.add(node.items[0], most, ids[nodes])
                continue
            if level:
                nodes = (nodes[:, None] * FAN + np.arange(FAN)).ravel()
                level -= 1
                nodes = nodes[nodes < levels[level].shape[1]]
            waiting += [(child, level, nodes) for child in node.children or [node]]


def _similar_first(values: np.ndarray) -> np.ndarray:
    """An order of the documents that keeps those with the same terms together: halved
    again and again by which of two unlike documents they are nearer to."""
    groups = [np.arange(values.shape[1])]
    while len(groups[0]) > FAN:
        halves = []
        for group in groups:
            own = values[:, group].astype(np.float32)
            first = own[:, np.argmax(own.sum(axis=0))] @ own
            nearer = np.argsort(first - own[:, np.argmin(first)] @ own, kind="stable")
            halves += [group[nearer[:len(group) // 2]], group[nearer[len(group) // 2:]]]
        groups = halves
    return np.concatenate(groups)


def _term_counts(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """Per document with terms: ``doc_id``, ``n`` terms in all, and ``terms`` of the
    vocabulary with their ``counts``."""
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                found = terms(text)
                if found:
                    known = np.array([i for i in map(vocabulary.get, found) if i is not None], np.int32)
                    rows.append((doc_id, len(found), *np.unique(known, return_counts=True)))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "counts"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(count, "doc_id long, n long, terms array<int>, counts array<int>")


def _search(docs: DataFrame, items: list[tuple], top: int) -> DataFrame:
    """The best documents for a bounded number of items ``(item_id, text)``."""
    found = [terms(text) for _, text in items]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*found)))}
    counted = materialize(_term_counts(docs, vocabulary), "document-terms")
    n_docs, n_terms = counted.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.full(len(vocabulary), math.floor(1000 * math.log(2 * n_docs + 2)), np.int64)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    vectors = []
    for words in found:
        held, counts = np.unique(np.array([vocabulary[w] for w in words], np.int64), return_counts=True)
        vectors.append((held, weights[held] * counts))
    size = max(1, min(BATCH, CELLS // max(1, len(vocabulary))))

    def rank(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        root, ranking = item_hierarchy(vectors), Ranking(len(vectors), top)
        for batch in batches:
            for i in range(0, len(batch), size):
                part = batch.iloc[i:i + size]
                held, times = np.concatenate(part["terms"].to_numpy()).astype(np.int64), np.concatenate(part["counts"].to_numpy()).astype(np.int64)
                owner = np.repeat(np.arange(len(part)), part["terms"].map(len))
                length = 100 - 25 + (25 * part["n"].to_numpy() * n_docs) // n_terms
                values = np.zeros((len(vocabulary), len(part)), np.int64)
                values[held, owner] = 1_000_000_000 * times // (1000 * times + 12 * length[owner])
                order = _similar_first(values)
                ranking.search(root, values[:, order], part["doc_id"].to_numpy()[order])
        item, place = np.nonzero(ranking.scores > 0)
        yield pd.DataFrame({"item": item, "doc_id": ranking.ids[item, place], "score": ranking.scores[item, place]})

    place = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc_id"))
    best = (counted.where("doc_id IS NOT NULL AND size(terms) > 0").mapInPandas(rank, "item long, doc_id long, score long")
            .withColumn("rank", place).where(F.col("rank") <= top))
    names = docs.sparkSession.createDataFrame([(i, item_id) for i, (item_id, _) in enumerate(items)], "item long, item_id long")
    return best.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def best_documents(docs: DataFrame, items: DataFrame, top: int = TOP) -> DataFrame:
    """The ``top`` highest-scoring documents for each item.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``; other
    columns are ignored. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.
    Equal scores go to the smaller ``doc_id``; documents that share no term with an item,
    or only terms that all documents have, are left out, so an item can have fewer rows or
    none. Null and empty texts have no terms. Equal items are one item. A document given
    in several rows is ranked with each of them; one without ``doc_id`` only counts for
    the weights of terms.
    """
    items = materialize(items.select(F.col("item_id").cast("long"), "text").where("text != ''").distinct(), "items")
    turns = 1 + (items.agg(F.sum(F.length("text"))).first()[0] or 0) // ITEM_CHARS
    found = docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for turn in range(turns):
        part = [tuple(row) for row in items.where(F.pmod(F.xxhash64("text"), F.lit(turns)) == turn).collect()]
        if part:
            found = found.unionByName(_search(docs, part, top))
    return found


def run_best_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 best documents for each benchmark item, out of all documents."""
    return best_documents(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
