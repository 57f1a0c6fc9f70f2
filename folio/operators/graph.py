"""Graph algorithms as iterated joins and aggregates over edge DataFrames.

Each round is a few equi-joins and partial aggregates, so a hub node (one author on a
tenth of all books) is reduced map-side before the shuffle, and adaptive execution
splits the hub's skewed join partition. What a round leaves is stored in the shared
folder, which keeps plans short and makes each round restartable after executor loss.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from folio.session import RoundTable, materialize


def both_directions(edges: DataFrame, a: str = "src", b: str = "dst") -> DataFrame:
    """Each undirected edge as two directed rows ``(src, dst)``; extra columns kept."""
    extra = [c for c in edges.columns if c not in (a, b)]
    forward = edges.select(F.col(a).alias("src"), F.col(b).alias("dst"), *extra)
    backward = edges.select(F.col(b).alias("src"), F.col(a).alias("dst"), *extra)
    return forward.unionByName(backward)


def _all_stars(edges: DataFrame) -> bool:
    """Whether every ``u`` has a single ``v``, which points nowhere itself."""
    ends = edges.select(F.explode(F.array(F.struct(F.col("u").alias("id"), F.lit(1).alias("out")), F.struct(F.col("v").alias("id"), F.lit(0).alias("out")))).alias("e"))
    nodes = ends.groupBy("e.id").agg(F.sum("e.out").alias("out"), F.min("e.out").alias("least"))
    return not nodes.agg(F.bool_or((F.col("out") > 1) | ((F.col("out") > 0) & (F.col("least") == 0)))).first()[0]


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id leads to.

    ``links`` has ``a`` and ``b``. Each round points every node's larger neighbours,
    then its smaller ones, to the smallest, until each points to one that points nowhere.
    The number of rounds grows with the logarithm of the longest chain, and nothing but
    aggregates and joins on ids is needed. Returns ``id`` and ``component`` for every id in ``links``.
    """
    table = RoundTable(links.sparkSession, "components")
    edges = table.write(links.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).where("u != v").distinct())
    while not _all_stars(edges):
        both = both_directions(edges, "u", "v").toDF("u", "v")
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = (large.join(least, "u").where("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .unionByName(least.select("u", F.col("m").alias("v"))).distinct())
        edges = table.write(small)
    return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())


def triangles(edges: DataFrame) -> DataFrame:
    """In how many triangles each node stands.

    ``edges`` has each undirected edge once, as ``a`` and ``b`` with ``a < b``. An edge is
    directed from the node with fewer neighbours to the one with more, so that no node
    has more than the square root of twice the edges going out, hubs hardly any; only
    those are paired. Returns ``id`` and ``triangles`` for nodes that stand in any.
    """
    degrees = both_directions(edges, "a", "b").groupBy("src").agg(F.count("*").alias("degree"))
    end = lambda name: degrees.select(F.col("src").alias(name), F.struct("degree", F.col("src").alias("id")).alias(f"{name}_place"))
    low, high = F.least("a_place", "b_place"), F.greatest("a_place", "b_place")
    directed = materialize(edges.join(end("a"), "a").join(end("b"), "b").select(low["id"].alias("low"), high["id"].alias("high")), "directed-edges")
    x, y = directed.withColumnRenamed("high", "a"), directed.withColumnRenamed("high", "b")
    closed = x.join(y, "low").where("a < b").join(edges, ["a", "b"])
    return closed.select(F.explode(F.array("low", "a", "b")).alias("id")).groupBy("id").agg(F.count("*").alias("triangles"))


def chain_ends(links: DataFrame) -> DataFrame:
    """Where each chain of pointers leads, by pointer doubling.

    ``links`` has a distinct ``id`` and the ``next`` one it points to. Every round
    doubles the links that a row has followed, so the number of rounds grows with the
    logarithm of the longest chain. Returns ``id``; ``end``, the first one on its way
    that points nowhere; ``hops``, the links followed; and ``cyclic``. A chain that runs
    into a cycle has a null ``end``, and ``hops`` up to the first id seen again.
    """
    links = materialize(links.select("id", "next"), "chain-links")
    table, before = RoundTable(links.sparkSession, "chains"), None
    ways = links.select("id", F.col("next").alias("end"), F.lit(1).cast("long").alias("hops"))
    while True:
        onward = ways.select(F.col("id").alias("end"), F.col("end").alias("further"), F.col("hops").alias("more"))
        goes_on = F.col("more").isNotNull()
        ways = table.write(ways.join(onward, "end", "left")
                           .select("id", F.when(goes_on, F.col("further")).otherwise(F.col("end")).alias("end"),
                                   (F.col("hops") + F.coalesce("more", F.lit(0))).alias("hops"), goes_on.alias("open")))
        still_open = ways.where("open").agg(F.count("*"), F.count_distinct("end")).first()
        # Each round ends some chain, or brings some to fewer places, until only cycles are left.
        if still_open[0] == 0 or still_open == before:
            break
        before = still_open
    ended = ways.where("NOT open").select("id", "end", "hops", F.lit(False).alias("cyclic"))
    if still_open[0] == 0:
        return ended
    on_cycle = materialize(ways.where("open").select(F.col("end").alias("id")).distinct(), "cycles")
    groups = connected_components(links.join(on_cycle, "id", "left_semi").toDF("a", "b"))
    named = on_cycle.join(groups, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
    lengths = named.join(named.groupBy("component").agg(F.count("*").alias("length")), "component").select("id", "length")
    leading_in = links.join(ways.where("open"), "id", "left_semi").join(on_cycle, "id", "left_anti")
    around = (chain_ends(leading_in).select("id", "end", "hops")
              .unionByName(on_cycle.select("id", F.col("id").alias("end"), F.lit(0).cast("long").alias("hops")))
              .join(lengths.withColumnRenamed("id", "end"), "end"))
    return ended.unionByName(around.select("id", F.lit(None).cast(links.schema["id"].dataType).alias("end"),
                                           (F.col("hops") + F.col("length")).alias("hops"), F.lit(True).alias("cyclic")))


def weighted_pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85,
                      tolerance: float = 1e-8, max_rounds: int = 1000) -> DataFrame:
    """PageRank on a weighted undirected graph, by conjugate gradients.

    ``nodes`` has ``id``; ``edges`` has ``src``, ``dst``, ``weight`` in both directions, and
    none from a node to itself. A node passes its rank to its neighbours in proportion to
    edge weight; nodes without edges spread theirs evenly over all nodes. What is spread
    evenly only scales the ranks, so each node starts from 1 and the sum is made 1 at the end.

    Since edges have no direction, the equations are symmetric once each node is weighed by
    its edges. Conjugate gradients then need a fraction of a power iteration's rounds,
    above all where small groups of nodes stand apart. They end when every rank fits its
    neighbours' ranks within ``tolerance``, relative. Only numbers go from node to node,
    and the edges stay where they are: they are dealt out once and kept on disk, and a
    lost part is made again from the stored edges. Returns ``(id, rank)``.
    """
    spark = nodes.sparkSession
    weights = edges.groupBy(F.col("src").alias("id")).agg(F.sum("weight").alias("total"))
    named = materialize(nodes.join(weights, "id", "left").select("id", "total", F.monotonically_increasing_id().alias("node")), "graph-nodes")
    linked = named.where("total IS NOT NULL")
    end = lambda name: linked.select(F.col("id").alias(name), F.col("node").alias(f"{name}_node"))
    # A node's row to itself has its total weight, and carries along what the node knows.
    passing = materialize(edges.join(end("src"), "src").join(end("dst"), "dst")
                          .select(F.col("src_node").alias("src"), F.col("dst_node").alias("dst"), F.col("weight").cast("double").alias("weight"))
                          .unionByName(linked.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.col("total").cast("double").alias("weight"))), "graph-edges")
    dealt = (passing.repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "src")
             .sortWithinPartitions("src").persist(StorageLevel.DISK_ONLY))
    own, table = F.col("src") == F.col("dst"), RoundTable(spark, "ranks")
    # The ranks so far, what they lack to fit, and how to change them, for each unit of weight.
    # Any direction will do, so short numbers tell it, which halves what is sent.
    per_weight = lambda way: (way / F.col("total")).cast("float").alias("push")
    way = F.col("push").cast("double") * F.col("total")
    state = linked.select("node", F.lit(0.0).alias("value"), F.lit(1.0).alias("lack"), per_weight(F.lit(1.0)), F.col("total").cast("double").alias("total"))
    try:
        for _ in range(max_rounds):
            carried = [F.max(F.when(own, F.col(c))).alias(c) for c in ("value", "lack", "push", "total")]
            spread = (dealt.join(state.withColumnRenamed("node", "src"), "src").groupBy(F.col("dst").alias("node"))
                      .agg(F.sum(F.when(~own, F.col("weight") * F.col("push"))).alias("inflow"), *carried))
            stored = table.write(spread.select("node", "value", "lack", "push", "total", (way - damping * F.col("inflow")).alias("effect")))
            unfit, ahead, along, across, effect = stored.agg(
                F.bool_or(F.abs("lack") > tolerance * F.col("value")), F.sum(F.col("lack") * F.col("push")), F.sum(F.col("effect") * F.col("push")),
                F.sum(F.col("lack") * F.col("effect") / F.col("total")), F.sum(F.col("effect") * F.col("effect") / F.col("total"))).first()
            if not unfit:
                break
            step = ahead / along
            turn = (step * effect - across) / along
            left = F.col("lack") - step * F.col("effect")
            state = stored.select("node", (F.col("value") + step * way).alias("value"), left.alias("lack"), per_weight(left + turn * way), "total")
        else:
            raise RuntimeError(f"ranks still change after {max_rounds} rounds")
    finally:
        dealt.unpersist()
    values = named.join(stored.select("node", "value"), "node", "left").select("id", F.coalesce("value", F.lit(1.0)).alias("value"))
    return values.select("id", (F.col("value") / values.select(F.sum("value")).scalar()).alias("rank"))
