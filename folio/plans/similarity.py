"""Near-duplicate titles, author records to merge and frequent subject combinations.

None of these jobs compares everything with everything. Title pairs come from equal
titles less a word, author pairs from equal names, and subject combinations grow inside
each work's own (short) subject list.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.dates import normalize_date, year_of
from folio.operators.revisions import latest_by
from folio.plans.catalogue import latest_revision_per_key
from folio.plans.quality import nfkc_lower
from folio.session import materialize, read_table

#: Letters from which on names meet through shared thirds.
LONG_NAME = 40
WORD_SPLIT = r"[^\p{L}\p{N}]+"


def title_words(title: Column) -> Column:
    """Distinct lower-cased words of a title, split at non-letters and non-digits."""
    words = F.split(F.lower(title), WORD_SPLIT)
    return F.array_distinct(F.filter(words, lambda w: w != ""))


def _title_keys(titles: DataFrame, num: int, den: int) -> DataFrame:
    """Keys by which similar titles meet: rows ``(meets, key, size, whole)``.

    Titles of x and y words with a similarity of ``num/den`` differ in at most
    ``(x + y) (den - num) / (den + num)`` words. Words are dealt into so many parts, by a
    hash, that one part differs in a single word at most: it is the same in both titles,
    or one title's ``whole`` part is the other's without a word. Up to 8 words that part is
    the title itself, so that hardly any titles meet but similar ones.
    """
    size = F.size("words")
    parts = lambda other: F.floor((size + other) * (den - num) / (2 * (den + num))) + 1
    spread = F.sequence(parts(F.ceil(size * num / den)), parts(F.floor(size * den / num)))
    dealt = (titles.select("key", "author_key", "words", size.alias("size"), F.explode(spread).alias("parts"))
             .select("*", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)).alias("part")))
    own = dealt.withColumn("words", F.filter("words", lambda w: F.pmod(F.xxhash64(w), F.col("parts")) == F.col("part")))
    fewer = F.when((F.col("size") - 1) * den >= F.col("size") * num, F.transform("words", lambda w: F.array_remove("words", w)))
    kept = F.concat(F.array("words"), F.coalesce(fewer, F.array().cast("array<array<string>>")))
    return (own.select("key", "author_key", "size", "parts", "part", F.posexplode(kept).alias("left_out", "kept"))
            .select(F.xxhash64("author_key", "parts", "part", "kept").alias("meets"), "key", "size", (F.col("left_out") == 0).alias("whole")))


def title_candidates(titles: DataFrame, num: int, den: int) -> DataFrame:
    """Pairs ``(key_a, key_b)`` of titles to compare, some more than once. No pair with a
    similarity of ``num/den`` is missing."""
    keys = _title_keys(titles, num, den)
    a, b = keys.where("whole").alias("a"), keys.alias("b")
    once = (F.col("a.key") < F.col("b.key")) | (~F.col("b.whole") & (F.col("a.key") != F.col("b.key")))
    return (a.join(b, (F.col("a.meets") == F.col("b.meets")) & once
                   & (F.col("a.size") * den >= F.col("b.size") * num) & (F.col("b.size") * den >= F.col("a.size") * num))
            .select(F.least("a.key", "b.key").alias("key_a"), F.greatest("a.key", "b.key").alias("key_b")))


def near_duplicate_titles(books: DataFrame, num: int = 4, den: int = 5, min_words: int = 3) -> DataFrame:
    """Pairs of current editions by the same first author with similar titles.

    Two editions pair up when their title word sets have a Jaccard similarity of at
    least ``num/den`` (0.8). Titles meet through what is left of them without a word
    (:func:`title_candidates`), which misses no pair; the exact similarity then decides.
    """
    current = latest_revision_per_key(books, "title", "authors")
    titles = materialize(current.select("key", F.try_element_at(F.col("authors"), F.lit(1))["key"].alias("author_key"),
                                        F.array_sort(title_words(F.col("title"))).alias("words"))
                         .where(F.col("author_key").isNotNull() & (F.size("words") >= min_words)), "title-words")
    side = lambda end: titles.select(F.col("key").alias(f"key_{end}"), F.col("author_key").alias(f"author_{end}"), F.col("words").alias(f"words_{end}"))
    shared, union = F.size(F.array_intersect("words_a", "words_b")), F.size(F.array_union("words_a", "words_b"))
    return (title_candidates(titles, num, den).join(side("a"), "key_a").join(side("b"), "key_b")
            .where((F.col("author_a") == F.col("author_b")) & (shared * den >= union * num))
            .select("key_a", "key_b", F.col("author_a").alias("author_key"), (shared / union).alias("similarity")).distinct())


def subject_itemsets(works: DataFrame, min_support: float = 0.005, max_size: int = 3) -> DataFrame:
    """Sets of one to three subjects held by at least ``min_support`` of all works.

    Apriori over DataFrames: a work's sets of each size grow from its frequent smaller
    ones by one of its later frequent subjects, so no set is counted whose beginning is
    already too rare.
    """
    current = latest_by(works.select("key", "revision", "last_modified", "subjects"), ["key"], ["revision", "last_modified"])
    subjects = F.array_distinct(F.filter(F.coalesce("subjects", F.array().cast("array<string>")), lambda s: s.isNotNull()))
    baskets = materialize(current.select("key", subjects.alias("items")), "baskets")
    total = baskets.count()

    def frequent(rows: DataFrame) -> DataFrame:
        counts = rows.groupBy("items").agg(F.count(F.lit(1)).alias("support"))
        return materialize(counts.where(F.col("support") >= min_support * total), "frequent-sets")

    single = baskets.select("key", F.explode("items").alias("item"))
    results = [frequent(single.select(F.array("item").alias("items")))]
    rest = (single.join(results[0].select(F.col("items")[0].alias("item")), "item")
            .groupBy("key").agg(F.array_sort(F.collect_list("item")).alias("rest")))
    sets = rest.select(F.array().cast("array<string>").alias("items"), "rest")
    for size in range(1, max_size + 1):
        sets = (sets.select("items", "rest", F.posexplode("rest").alias("i", "item"))
                .select(F.array_append("items", F.col("item")).alias("items"), F.slice("rest", F.col("i") + 2, F.size("rest")).alias("rest")))
        if size > 1:
            results.append(frequent(sets))
            sets = sets.join(results[-1].select("items"), "items", "left_semi")
    return (reduce(DataFrame.unionByName, results)
            .select("items", "support", (F.col("support") / F.lit(float(total))).alias("share")))


def author_merge_candidates(authors: DataFrame) -> DataFrame:
    """Pairs of author records that probably describe the same person.

    Two records pair up when any of their names have the same words, in any order and
    case, unless their birth years are known and differ. Records meet only through an
    equal name.
    """
    latest = latest_by(authors, ["key"], ["revision", "last_modified"]).where(F.col("type") == "/type/author")
    names = F.concat(F.array("name", "personal_name"), F.coalesce("alternate_names", F.array().cast("array<string>")))
    words = F.filter(F.split(nfkc_lower(F.col("name")), r"(?U)[\s,.]+"), lambda w: w != "")
    named = materialize(latest.select("key", year_of(normalize_date(F.col("birth_date"))).alias("born"), F.explode(names).alias("name"))
                        .where(F.col("name").isNotNull())
                        .select("key", "born", F.array_sort(words).alias("words")).where(F.size("words") > 0).distinct(), "author-names")
    a, b = named.alias("a"), named.alias("b")
    same_year = F.col("a.born") == F.col("b.born")
    return (a.join(b, (F.col("a.words") == F.col("b.words")) & (F.col("a.key") < F.col("b.key")))
            .where(F.coalesce(same_year, F.lit(True)))
            .select(F.col("a.key").alias("author_a"), F.col("b.key").alias("author_b"), F.coalesce(same_year, F.lit(False)).alias("same_birth_year"))
            .distinct())


def _without_one(text: Column) -> Column:
    """The text with each of its characters left out in turn."""
    return F.transform(F.sequence(F.lit(1), F.length(text)), lambda i: F.concat(F.substring(text, F.lit(1), i - 1), F.substring(text, i + 1, F.length(text))))


def _third_keys(text: Column) -> Column:
    """Thirds that a text shares with any text at most two edits away.

    Two edits leave one third of the other text whole, moved by two places at most. So
    for every length that the other can have, each third is cut out at every such place.
    """
    cuts = F.array(*(F.struct(F.lit(longer).alias("longer"), F.lit(third).alias("third"), F.lit(moved).alias("moved"))
                     for longer in range(-2, 3) for third in range(3) for moved in range(-2, 3)))

    def key(cut: Column) -> Column:
        length = F.length(text) + cut["longer"]
        start, end = F.floor(cut["third"] * length / 3), F.floor((cut["third"] + 1) * length / 3)
        place = start + cut["moved"] + 1
        return F.when(place >= 1, F.concat_ws("|", length, cut["third"], F.substring(text, place.cast("int"), (end - start).cast("int"))))

    return F.filter(F.transform(cuts, key), lambda k: k.isNotNull())


def author_name_typos(authors: DataFrame) -> DataFrame:
    """Pairs of author records whose names are one or two typing errors apart.

    Names at most two edits apart become equal once up to two letters are left out of
    each, so names meet only through what is left of them. From ``LONG_NAME`` letters on
    there would be too many such remainders, and names meet through a third that both have.
    Each distinct name is compared once, however many records bear it.
    """
    latest = latest_by(authors, ["key"], ["revision", "last_modified"]).where(F.col("type") == "/type/author")
    tidy = F.trim(F.regexp_replace(nfkc_lower(F.col("name")), r"(?U)\s+", " "))
    named = materialize(latest.select("key", year_of(normalize_date(F.col("birth_date"))).alias("born"), tidy.alias("name")).where("name != ''"), "typed-names")
    names = named.select("name").distinct()
    fewer = _without_one(F.col("name"))
    remainders = F.array_distinct(F.concat(F.array("name"), fewer, F.flatten(F.transform(fewer, _without_one))))
    # Names of about LONG_NAME letters have keys of both kinds, so they meet longer and shorter ones.
    keys = materialize(names.where(F.length("name") <= LONG_NAME + 2).select("name", F.explode(remainders).alias("meets"))
                       .unionByName(names.where(F.length("name") > LONG_NAME).select("name", F.explode(_third_keys(F.col("name"))).alias("meets")))
                       .select("name", F.xxhash64("meets").alias("meets")), "name-keys")
    a, b = keys.withColumnRenamed("name", "a"), keys.withColumnRenamed("name", "b")
    pairs = (a.join(b, "meets").where("a < b").select("a", "b").distinct()
             .withColumn("edits", F.levenshtein("a", "b", 2)).where("edits > 0"))
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"), "edits"))
    side = lambda name, key, born: named.select(F.col("name").alias(name), F.col("key").alias(key), F.col("born").alias(born))
    return (both.join(side("a", "author_a", "born_a"), "a").join(side("b", "author_b", "born_b"), "b").where("author_a < author_b")
            .select("author_a", "author_b", "edits", (F.col("born_a") == F.col("born_b")).alias("same_birth_year")))


def run_author_name_typos(spark: SparkSession, tables_dir: str) -> DataFrame:
    return author_name_typos(read_table(spark, tables_dir, "author_records"))


def run_author_merge_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return author_merge_candidates(read_table(spark, tables_dir, "author_records"))


def run_near_duplicate_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return near_duplicate_titles(read_table(spark, tables_dir, "book_records"))


def run_subject_itemsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subject_itemsets(read_table(spark, tables_dir, "work_records"))
