"""Exact search for the vectors with the largest inner products.

Vectors are grouped by their nearest pivot, as in a Voronoi diagram, and each group is
summed up by its pivot and radius. A query is first compared with the vectors of its own
group. Its results then bound what a vector elsewhere must reach to matter, and the query
is sent only to groups that may hold such a vector.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.session import materialize, read_table

#: Vectors and queries that are compared at once in a task.
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 1024
#: Lanes over which a cell's blocks of vectors are spread. Each lane gets the cell's
#: queries, so that a large cell keeps many tasks at work.
LANES = 16


def _matrix(rows: pd.Series) -> np.ndarray:
    return np.stack(rows.to_numpy()).astype(float)


def _nearest_pivot(x: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.argmin((pivots ** 2).sum(1) - 2 * x @ pivots.T, axis=1)


def _best_pairs(scores: np.ndarray, needed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and column of the ``k`` best scores of each row that reach what it ``needed``;
    equal ones from left to right."""
    if not np.isfinite(needed).all():
        k_th = max(0, scores.shape[1] - k)
        needed = np.maximum(needed, np.partition(scores, k_th, axis=1)[:, k_th])
    row, column = np.nonzero((scores >= needed[:, None]) & (scores > -np.inf))
    order = np.lexsort((column, -scores[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    return row[place < k], column[place < k]


def _solve(queries: DataFrame, vectors: DataFrame, k: int) -> DataFrame:
    """The ``k`` best vectors of each query in every pair of blocks of a cell."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for q_ids, needed, q, ids, x in zip(batch["query_ids"], batch["needed"], batch["queries"], batch["ids"], batch["vectors"]):
                scores = np.frombuffer(q).reshape(len(q_ids), -1) @ np.frombuffer(x).reshape(len(ids), -1).T
                own = np.minimum(np.searchsorted(ids, q_ids), len(ids) - 1)
                same = np.nonzero(ids[own] == q_ids)[0]
                scores[same, own[same]] = -np.inf
                row, column = _best_pairs(scores, np.asarray(needed, float), k)
                yield pd.DataFrame({"query_id": q_ids[row], "vec_id": ids[column], "score": scores[row, column].astype("int64")})

    vectors = vectors.select("cell", "ids", "vectors", F.pmod("part", F.lit(LANES)).alias("lane"))
    lanes = vectors.select("cell", "lane").distinct()  # at most LANES for each pivot
    pairs = (queries.select("cell", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), "needed")
             .join(F.broadcast(lanes), "cell").join(vectors, ["cell", "lane"]))
    found = (pairs.select("query_ids", "needed", "queries", "ids", "vectors")
             .mapInPandas(compare, "query_id long, vec_id long, score long"))
    return _ranked(found, k)


def _ranked(found: DataFrame, k: int) -> DataFrame:
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def _blocks(rows: DataFrame, size: int) -> DataFrame:
    """Rows ``(cell, vec_id, vector, needed)`` packed into blocks of about ``size`` in
    each cell, by ``vec_id``."""
    parts = rows.groupBy("cell").agg(F.ceil(F.count("*") / size).cast("int").alias("parts"))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values("vec_id")
        return pd.DataFrame({"cell": group["cell"].iloc[:1], "part": group["part"].iloc[:1], "ids": [group["vec_id"].to_numpy()],
                             "needed": [group["needed"].to_numpy()], "vectors": [_matrix(group["vector"]).tobytes()]})

    return (rows.join(F.broadcast(parts), "cell").withColumn("part", F.pmod(F.xxhash64("vec_id"), "parts"))
            .select("cell", "part", "vec_id", "needed", "vector").groupBy("cell", "part")
            .applyInPandas(pack, "cell int, part int, ids array<bigint>, needed array<double>, vectors binary"))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, pivots: int = 64) -> DataFrame:
    """For each query the ``k`` vectors with the largest inner product.

    Both inputs have ``vec_id`` (long) and ``vector``, an array of whole numbers as
    doubles, of one length and below 2**20 or so, so that sums are exact. A query is
    not its own neighbour. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; equal scores go to the smaller ``vec_id``; a query with fewer than ``k``
    others gets them all. Rows repeated under one ``vec_id`` count once. Null vectors
    take no part. The pivots are a fixed number of rows, whatever the table's size;
    they change the work, never the result.
    """
    clean = lambda df: df.where("vec_id IS NOT NULL AND vector IS NOT NULL").select("vec_id", "vector").dropDuplicates(["vec_id"])
    vectors, queries = clean(vectors), clean(queries)
    chosen = [r["vector"] for r in vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()]
    if not chosen:
        return vectors.select(F.col("vec_id").alias("query_id"), F.lit(1).alias("rank"), "vec_id", F.lit(0).cast("long").alias("score"))
    centres = np.array(chosen, float).reshape(len(chosen), -1)

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                x = _matrix(batch["vector"])
                cell = _nearest_pivot(x, centres)
                batch["cell"], batch["radius"] = cell, np.linalg.norm(x - centres[cell], axis=1)
                yield batch

    in_cells = "vec_id long, vector array<double>, cell int, radius double"
    anything = F.lit(float("-inf")).alias("needed")
    data = materialize(vectors.mapInPandas(assign, in_cells), "vectors")
    asked = materialize(queries.mapInPandas(assign, in_cells), "queries")
    blocks = materialize(_blocks(data.select("cell", "vec_id", "vector", anything), BLOCK_VECTORS), "vector-blocks")
    near = materialize(_solve(_blocks(asked.select("cell", "vec_id", "vector", anything), BLOCK_QUERIES), blocks, k), "near")

    summaries = data.groupBy("cell").agg(F.max("radius").alias("radius")).collect()  # at most one for each pivot
    cells, radius = np.array([s["cell"] for s in summaries], int), np.array([s["radius"] for s in summaries], float)
    reached = near.where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").cast("double").alias("needed"))

    def replicate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Send a query to each other cell whose vectors may beat its results."""
        for batch in batches:
            for i in range(0, len(batch), BLOCK_QUERIES):
                part = batch.iloc[i:i + BLOCK_QUERIES]
                x, needed = _matrix(part["vector"]), part["needed"].to_numpy()
                most = x @ centres[cells].T + np.linalg.norm(x, axis=1)[:, None] * radius
                row, cell = np.nonzero((most + 1e-9 * np.abs(most) + 1e-6 >= needed[:, None]) & (part["cell"].to_numpy()[:, None] != cells))
                yield part.iloc[row][["vec_id", "vector", "needed"]].assign(cell=cells[cell])

    sent = (asked.join(reached, "vec_id", "left").select("vec_id", "vector", "cell", F.coalesce("needed", anything).alias("needed"))
            .mapInPandas(replicate, "vec_id long, vector array<double>, needed double, cell int"))
    far = _solve(_blocks(materialize(sent, "sent-queries"), BLOCK_QUERIES), blocks, k)
    return _ranked(near.unionByName(far).drop("rank"), k).select("query_id", "rank", "vec_id", "score")


def run_nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest of all embeddings for every fiftieth, on a grid of 1/256."""
    rows = (read_table(spark, tables_dir, "embeddings")
            .where(F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
            .select("vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double")).alias("vector")))
    return nearest_vectors(rows, rows.where("vec_id % 50 = 0"))
