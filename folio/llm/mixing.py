"""Interleave sources so that every stretch of the mix has the target weights.

Each source is cut into blocks of text. In a period of the mix, block ``j`` of a
source with ``p`` of ``n`` slots may start at slot ``floor(j n / p)`` and is due by
``ceil((j + 1) n / p)``. Each slot goes to the started block that is due first, so at
no point is a source a whole block ahead of these slots or behind them.

A weight is seldom a whole number of slots. What is left of each source, and all of
those that get less than one slot, lies side by side in shared slots, a fixed length of
text from each in every period. So weights hold exactly, for any number of sources.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from folio.session import materialize, read_table

#: Owner of the slots that sources share. Names of sources are empty or begin with "=".
SHARED = "shared"
#: Shares this near to a whole number of slots are whole.
NEARLY = 1e-9
#: Groups of sources whose parts of the shared slots are summed up apart.
GROUPS = 1024


def schedule_period(parts: Column, n: Column) -> Column:
    """Index of the source in each of the ``n`` slots of one period, where source
    ``i`` gets ``parts[i]`` slots: earliest deadline first."""

    def next_slot(state: Column, slot: Column) -> Column:
        done = state["done"]
        share = lambda blocks, i: blocks * n / F.get(parts, i)
        open_ = F.filter(F.sequence(F.lit(0), F.size(parts) - 1),
                         lambda i: (F.get(done, i) < F.get(parts, i)) & (F.floor(share(F.get(done, i), i)) <= slot))
        chosen = F.array_min(F.transform(open_, lambda i: F.struct(F.ceil(share(F.get(done, i) + 1, i)).alias("due"), i.alias("source"))))["source"]
        return F.struct(F.transform(done, lambda d, i: d + (i == chosen).cast("int")).alias("done"),
                        F.concat(state["order"], F.array(chosen)).alias("order"))

    start = F.struct(F.transform(parts, lambda p: F.lit(0)).alias("done"), F.array().cast("array<int>").alias("order"))
    return F.aggregate(F.sequence(F.lit(0), n - 1), start, next_slot, lambda state: state["order"])


def _plan(weighted: DataFrame, block_chars: int, period: int) -> tuple[DataFrame, DataFrame]:
    """What each source gives to a period, and who has which slot of it.

    ``weighted`` has ``_source``, ``_total`` (characters) and ``_weight``. The sources
    stay rows; only those with slots of their own, at most ``period``, meet in one.
    """
    weighted = materialize(weighted, "source-weights")
    length = F.greatest(F.ceil(F.sum("_weight") * F.max(F.col("_total") / F.col("_weight")) / block_chars - 1e-6), F.lit(1))
    whole = weighted.agg(F.sum("_weight").alias("_sum"), length.alias("_length")).withColumn("_period", F.least(F.lit(period), "_length"))
    exact = F.col("_period") * F.col("_weight") / F.col("_sum")
    rest = exact - F.col("_parts")
    shares = materialize(weighted.crossJoin(F.broadcast(whole)).withColumn("_parts", F.floor(exact + NEARLY).cast("int"))
                         .withColumn("_rest", F.when((rest > NEARLY) | (F.col("_parts") == 0), rest).otherwise(0.0))
                         .withColumn("_group", F.pmod(F.xxhash64("_source"), F.lit(GROUPS)))
                         .select("_source", "_total", "_length", "_period", "_parts", "_rest", "_group"), "source-shares")

    earlier = lambda window: F.coalesce(F.sum("_rest").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    groups = shares.groupBy("_group").agg(F.sum("_rest").alias("_rest")).select("_group", earlier(Window.partitionBy().orderBy("_group")).alias("_ahead"))
    shared = F.when(F.sum("_rest") > 0, F.greatest(F.round(F.sum("_rest")), F.lit(1))).otherwise(0).cast("int")
    both = shares.agg(shared.alias("_shared"))
    sources = (shares.withColumn("_lead", earlier(Window.partitionBy("_group").orderBy("_source")))
               .join(F.broadcast(groups), "_group").withColumn("_lead", F.col("_ahead") + F.col("_lead"))
               .crossJoin(F.broadcast(both)).drop("_group", "_ahead"))

    owner = lambda name, parts: F.struct(F.col(name).alias("name") if name == "_source" else F.lit(name).alias("name"), F.col(parts).alias("parts"))
    owners = (shares.where("_parts > 0").agg(F.array_sort(F.collect_list(owner("_source", "_parts"))).alias("own")).crossJoin(both)
              .select(F.filter(F.concat("own", F.array(owner(SHARED, "_shared"))), lambda o: o["parts"] > 0).alias("owners")))
    parts = F.transform("owners", lambda o: o["parts"])
    slots = F.aggregate(parts, F.lit(0), lambda a, p: a + p)
    order = materialize(owners.where(F.size("owners") > 0).select("owners", slots.alias("_slots"), schedule_period(parts, slots).alias("order")), "mix-order")
    return (materialize(sources, "mix-sources"),
            order.select("owners", "_slots", F.posexplode("order").alias("_slot", "i")).withColumn("_owner", F.get("owners", "i")["name"])
            .select("_owner", "_slots", "_slot", (F.row_number().over(Window.partitionBy("_owner").orderBy("_slot")) - 1).alias("_index")))


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, flatten: float = 0.9,
                block_chars: int = 16_384, period: int = 1000) -> DataFrame:
    """Order documents into a mix that holds each source at its target weight.

    ``weights`` gives each source's share of the text; without it, shares follow the
    sources' sizes to the power ``flatten``, which lifts small ones a little. The mix
    is long enough for every document to come at least once; sources that run out
    earlier start again. The weights hold in every ``period`` slots. The columns of
    ``docs`` are kept, and added are ``mix_epoch`` (earlier rounds of the source),
    ``mix_slot`` (the place in the mix of the block that has the document) and
    ``mix_offset`` (the document's place in its source). A null source is a source of
    its own, null and empty texts take a place without length, repeated rows each
    count. With ``weights``, each source must have one above zero.

    Documents are put in order within ranges of their ids' hashes, not within whole
    sources, so a source of any size is spread over many tasks.
    """
    docs = docs.drop("mix_epoch", "mix_slot", "mix_offset")
    columns = docs.columns
    docs = docs.toDF(*(c if c in ("doc_id", "source", "text") else f"other{i}" for i, c in enumerate(columns)))  # no clash with what follows
    named = lambda source: F.coalesce(F.concat(F.lit("="), source), F.lit(""))  # null has a name too
    size = F.coalesce(F.char_length("text"), F.lit(0)).cast("long")
    sizes = docs.select(named(F.col("source")).alias("_source"), "doc_id", size.alias("_chars"))
    ranges = max(1, sizes.count().bit_length() // 2)
    place = F.xxhash64("doc_id")
    stretch = F.shiftrightunsigned(place, 64 - ranges)
    before = Window.partitionBy("_source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (sizes.groupBy("_source", stretch.alias("_range")).agg(F.sum("_chars").alias("_chars"))
              .select("_source", "_range", F.coalesce(F.sum("_chars").over(before), F.lit(0)).alias("_before")))

    total = sizes.groupBy("_source").agg(F.greatest(F.sum("_chars"), F.lit(1)).alias("_total"))
    if weights is None:
        weight = F.pow("_total", F.lit(flatten))
    else:
        if min(weights.values(), default=1) <= 0:
            raise ValueError("weights must be above zero")
        given = F.create_map(*(x for source, share in weights.items() for x in (named(F.lit(source)), F.lit(float(share)))))
        weight = F.coalesce(given[F.col("_source")], F.raise_error(F.concat(F.lit("no weight for source "), F.col("_source"))).cast("double"))
    sources, slots = _plan(total.withColumn("_weight", weight), block_chars, period)

    up_to = Window.partitionBy("_source", "_range").orderBy("_place", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ordered = (docs.withColumns({"_source": named(F.col("source")), "_place": place, "_range": stretch, "_chars": size})
               .withColumn("_within", F.sum("_chars").over(up_to) - F.col("_chars")))
    placed = (ordered.join(starts, ["_source", "_range"])
              .withColumn("mix_offset", F.col("_before") + F.col("_within"))
              .join(sources, "_source"))
    # A document stands for its whole length, so it counts at a point inside, elsewhere for each source:
    # else the first documents of all small sources would come at once.
    point = F.col("mix_offset") + F.pmod(F.xxhash64(F.lit("point"), "_source"), F.lit(1 << 20)) / (1 << 20) * F.col("_chars")
    # In blocks: what a source gives to a period, and how far into its period a document is.
    given = F.col("_parts") + F.col("_rest")
    rounds = F.ceil((given * F.col("_length") / F.col("_period") * block_chars - point) / F.col("_total") - NEARLY)
    reached = (point + F.col("mix_epoch") * F.col("_total")) / block_chars
    into = F.greatest(reached - F.col("_nth") * given, F.lit(0.0))
    own = (into < F.col("_parts")) | (F.col("_rest") == 0)
    index = F.when(own, F.least(F.floor(into), F.col("_parts") - 1)).otherwise(F.least(F.floor(F.col("_lead") + into - F.col("_parts")), F.col("_shared") - 1))
    slot = F.col("_nth") * F.col("_slots") + F.col("_slot")
    return (placed.withColumn("mix_epoch", F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(rounds, F.lit(1)) - 1)))
            .withColumn("_nth", F.floor(reached / given))
            .withColumns({"_owner": F.when(own, F.col("_source")).otherwise(SHARED), "_index": index.cast("int")})
            .join(F.broadcast(slots), ["_owner", "_index"])
            .where((slot < F.col("_length")) | (F.col("mix_epoch") == 0))
            .withColumn("mix_slot", slot % F.col("_length"))  # first rounds that would come behind the end fill up the beginning
            .select(*docs.columns, "mix_epoch", "mix_slot", "mix_offset").toDF(*columns, "mix_epoch", "mix_slot", "mix_offset"))


def run_mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The place of every document in a mix of all sources."""
    return mix_sources(read_table(spark, tables_dir, "documents")).select("doc_id", "source", "mix_epoch", "mix_slot", "mix_offset")
