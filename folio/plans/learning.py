"""Models learned from the catalogue: a genre classifier and a page-count estimator.

Both train with Spark ML on the executors (no data is collected to the
driver) and hold out the editions whose key digits end in 0, so accuracy
can be checked on editions the model never saw.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import (
    HashingTF,
    IDF,
    IndexToString,
    RegexTokenizer,
    StringIndexer,
    VectorAssembler,
)
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.functions.dates import normalize_date, year_of
from folio.plans.catalogue import latest_revision_per_key
from folio.session import materialize, read_table

TOKEN_SPLIT = r"[^\p{L}\p{N}]+"
#: Parts of the training editions that are described by the others.
FOLDS = 5


def held_out(key: Column) -> Column:
    """Editions whose key digits, read as a number, are divisible by 10."""
    return F.regexp_replace(key, "[^0-9]", "").endswith("0")


def genre_label(genres: Column) -> Column:
    """First genre, trimmed, lower-cased, one trailing full stop removed; null if none."""
    first = F.lower(F.trim(F.try_element_at(genres, F.lit(1))))
    label = F.regexp_replace(first, r"\.$", "")
    return F.when(label != "", label)


def bounded(rows: DataFrame, most: int) -> DataFrame:
    """``rows``, or about ``most`` of them, picked by a hash of their keys."""
    share = min(1.0, most / max(1, rows.count()))
    return rows.where(F.pmod(F.xxhash64(F.lit("picked"), "key"), F.lit(1 << 20)) < share * (1 << 20))


def genre_classifier(books: DataFrame, num_features: int = 1 << 14, max_training_rows: int = 1_000_000) -> DataFrame:
    """Predict each held-out or unlabeled edition's main genre from its words.

    Features are hashed term frequencies (IDF-weighted) of the title,
    subtitle and subject headings; the model is a multinomial logistic
    regression. The hashed space is kept small because the model holds one
    coefficient per (label, feature) and every training task returns a
    gradient of that size. It learns from about ``max_training_rows`` labelled editions
    at most, which bounds the labels too. Predictions are always labels seen in training.
    """
    current = latest_revision_per_key(books, "title", "subtitle", "subjects", "genres")
    text = F.concat_ws(" ", F.coalesce("title", F.lit("")), F.coalesce("subtitle", F.lit("")),
                       F.concat_ws(" ", F.coalesce("subjects", F.array().cast("array<string>"))))
    label = genre_label(F.col("genres"))
    data = materialize(current.select("key", text.alias("text"), label.alias("label_text"),
                                      (held_out(F.col("key")) & label.isNotNull()).alias("held_out")), "genre-texts")
    train = bounded(data.where(F.col("label_text").isNotNull() & ~F.col("held_out")), max_training_rows)
    score = data.where(F.col("held_out") | F.col("label_text").isNull())
    indexer = StringIndexer(inputCol="label_text", outputCol="label", handleInvalid="skip")
    pipeline = Pipeline(stages=[
        indexer,
        RegexTokenizer(inputCol="text", outputCol="tokens", pattern=TOKEN_SPLIT, toLowercase=True),
        HashingTF(inputCol="tokens", outputCol="tf", numFeatures=num_features),
        IDF(inputCol="tf", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])
    model = pipeline.fit(train)
    labels = model.stages[0].labelsArray[0]
    scored = model.transform(score.withColumn("label_text", F.lit(None).cast("string")).select(
        "key", "text", "held_out", F.lit(labels[0]).alias("label_text")))
    to_text = IndexToString(inputCol="prediction", outputCol="predicted", labels=labels)
    return to_text.transform(scored).select("key", "held_out", "predicted")


def page_features(current: DataFrame) -> DataFrame:
    """What an edition tells about its length: numbers, and lists of ``terms`` by kind."""
    year = year_of(normalize_date(F.col("publish_date")))
    lower = lambda text: F.lower(F.regexp_replace(text, r"^\s+|\s+$", ""))
    one = lambda value: F.array_compact(F.array(value))
    return current.select(
        "key", "number_of_pages",
        F.coalesce(year, F.lit(0)).cast("double").alias("year"),
        *(F.coalesce(F.length(c), F.lit(0)).cast("double").alias(f"{c}_length") for c in ("title", "notes")),
        *(F.coalesce(F.size(c), F.lit(0)).cast("double").alias(f"n_{c}") for c in ("subjects", "genres", "authors", "publishers", "isbn_13")),
        F.col("revision").cast("double").alias("revision"),
        F.struct(
            one(lower(F.col("physical_format"))).alias("format"),
            one(F.try_element_at(F.col("languages"), F.lit(1))["key"]).alias("language"),
            one(genre_label(F.col("genres"))).alias("first_genre"),
            _tidy_list(F.col("genres"), lambda g: F.regexp_replace(F.lower(F.trim(g)), r"\.$", "")).alias("genre"),
            _tidy_list(F.col("subjects"), lambda x: F.trim(F.split(x, " -- ").getItem(0))).alias("subject"),
            F.array_distinct(F.filter(F.split(F.lower(F.coalesce("title", F.lit(""))), TOKEN_SPLIT), lambda w: w != "")).alias("word"),
        ).alias("terms"),
    )


def _tidy_list(values: Column, tidy) -> Column:
    """Distinct tidied non-null elements of an array column; empty when null."""
    cleaned = F.transform(F.filter(F.coalesce(values, F.array().cast("array<string>")), lambda x: x.isNotNull()),
                          tidy)
    return F.array_distinct(cleaned)


def term_effects(data: DataFrame, kinds: list[str], caution: float = 20.0) -> DataFrame:
    """For each ``key``, how long editions with its terms usually are: one column per kind.

    ``data`` has ``key``, ``terms``, ``size`` (null where it isn't known) and ``fold``. A
    term's effect is the mean size of the editions that have it, drawn towards the mean of
    all as if ``caution`` average ones were added. Editions of a fold don't count for the
    effects that this fold sees, so none is described by its own size. Every term
    counts, however rare or many they are, since effects are rows and not a vocabulary.
    """
    mean = F.lit(data.agg(F.coalesce(F.avg("size"), F.lit(0.0))).first()[0])

    def tagged(kind: str) -> Column:
        return F.transform(F.col("terms")[kind], lambda term: F.struct(F.lit(kind).alias("kind"), term.alias("term")))

    terms = (data.select("key", "fold", "size", F.explode(F.flatten(F.array(*map(tagged, kinds)))).alias("t"))
             .select("key", "fold", "size", "t.*"))
    known = (terms.where("size IS NOT NULL").groupBy("kind", "term")
             .agg(*(f(F.when(F.col("fold") == i, F.col("size"))).alias(f"{name}{i}") for name, f in (("sum", F.sum), ("n", F.count)) for i in range(FOLDS)))
             .select("kind", "term", *(F.array(*(F.coalesce(f"{name}{i}", F.lit(0)) for i in range(FOLDS))).alias(name) for name in ("sum", "n"))))
    others = lambda name: F.aggregate(name, F.lit(0.0), lambda total, x: total + x) - F.get(name, F.col("fold"))
    effect = F.coalesce((others("sum") + caution * mean) / (others("n") + caution), mean)
    found = terms.join(known, ["kind", "term"], "left").withColumn("effect", effect)
    by_kind = found.groupBy("key").agg(*(F.avg(F.when(F.col("kind") == kind, F.col("effect"))).alias(kind) for kind in kinds))
    return data.select("key").join(by_kind, "key", "left").select("key", *(F.coalesce(kind, mean).alias(kind) for kind in kinds))


def page_count_imputation(books: DataFrame, low: int = 21, high: int = 5000, max_training_rows: int = 1_000_000) -> DataFrame:
    """Estimate page counts of held-out editions and of editions without a usable one.

    Gradient-boosted trees on an edition's numbers and on the usual length of editions
    that share its format, language, genres, subject headings and title words. The
    target is the page count when it lies in ``[low, high]``; other values count as
    missing. The trees learn from about ``max_training_rows`` editions at most, picked
    by a hash of their keys; the usual lengths come from all.
    """
    target = F.when(F.col("number_of_pages").between(low, high), F.col("number_of_pages").cast("double"))
    feats = page_features(latest_revision_per_key(books)).withColumn("target", target)
    learnt = F.col("target").isNotNull() & ~held_out(F.col("key"))
    data = materialize(feats.withColumns({
        "held_out": held_out(F.col("key")) & F.col("target").isNotNull(),
        "size": F.when(learnt, F.log("target")),
        "fold": F.pmod(F.xxhash64("key"), F.lit(FOLDS)).cast("int")}), "page-features")
    kinds = data.schema["terms"].dataType.names
    numbers = [f.name for f in data.schema if f.dataType.simpleString() == "double" and f.name not in ("target", "size")]
    described = materialize(VectorAssembler(inputCols=numbers + kinds, outputCol="features").transform(
        data.drop("terms").join(term_effects(data, kinds), "key")).select("key", "held_out", "size", "target", "features"), "page-vectors")
    train = bounded(described.where("size IS NOT NULL"), max_training_rows)
    model = GBTRegressor(featuresCol="features", labelCol="target", maxIter=120, maxDepth=6, lossType="absolute", seed=11).fit(train)
    return (model.transform(described.where("size IS NULL"))
            .select("key", "held_out", F.greatest(F.col("prediction"), F.lit(1.0)).alias("predicted_pages")))


def run_genre_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_classifier(read_table(spark, tables_dir, "book_records"))


def run_page_count_imputation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_count_imputation(read_table(spark, tables_dir, "book_records"))
