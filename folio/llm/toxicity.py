"""Score texts for toxicity with a weighted lexicon.

Letters that look alike and digits that stand for letters are folded first. The
lexicon's terms, weighted by how much more often toxic texts have them, are found by
one Aho-Corasick automaton; phrases in which a term is harmless cancel it. The sum
is set in relation to the text's length.
"""

from __future__ import annotations

import re
import unicodedata
from bisect import bisect_right
from collections.abc import Collection, Iterator
from dataclasses import dataclass
from itertools import accumulate

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.session import read_table

#: Digits and signs that stand for letters.
SUBSTITUTES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
#: Cyrillic and Greek letters that look like Latin ones.
LOOKALIKES = dict(zip("авекмнорстухіјѕԁԛԝαβεικνορτυχ", "abekmhopctyxijsdqwabeiknoptux"))
FOLD = str.maketrans(SUBSTITUTES | LOOKALIKES)
#: Lengths of the word beginnings that may become terms.
STEMS = (4, 6)
WORD_BREAK = re.compile(r"[\W_]+")


def folded(text: str) -> str:
    """Lower-cased words, with stand-ins replaced, between single spaces."""
    text = text.lower()
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    return f" {WORD_BREAK.sub(' ', text.translate(FOLD)).strip()} "


def terms_of(text: str) -> Iterator[str]:
    """What a folded text offers to the lexicon: its words, and the beginnings of
    longer ones, which hold for all their endings. The space in front, and behind a
    whole word, belongs to the term."""
    for word in set(text.split()):
        yield f" {word} "
        for length in STEMS:
            if len(word) > length:
                yield f" {word[:length]}"


@dataclass(frozen=True)
class Lexicon:
    """``terms`` and their weights; ``exceptions`` are phrases in which no term counts;
    a text scores 0.5 where its density is ``threshold``."""

    terms: dict[str, float]
    exceptions: Collection[str]
    threshold: float = 1.0
    steepness: float = 4.0

    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for words, weight in {**self.terms, **dict.fromkeys(self.exceptions)}.items():
            found.add_word(words, (len(words), weight))
        found.make_automaton()
        return found

    def score(self, density: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-self.steepness * (np.log(density + 1e-6) - np.log(self.threshold))))


def weight_in(text: str, automaton: ahocorasick.Automaton) -> float:
    """Sum of the weights of all terms in a folded text that lie in no exception."""
    terms, exceptions = [], []
    for end, (length, weight) in automaton.iter(text) if len(automaton) else ():
        (exceptions if weight is None else terms).append((end - length, end, weight))
    exceptions.sort(key=lambda span: span[0])
    starts, reached = [span[0] for span in exceptions], [0, *accumulate((span[1] for span in exceptions), max)]
    return sum(weight for start, end, weight in terms if reached[bisect_right(starts, start)] < end)


def density(text: str, automaton: ahocorasick.Automaton) -> float:
    """Weight of the terms in a text for each root of its number of words. (A plain
    ratio would let a long text hide what a short one may not say.)"""
    text = folded(text)
    return weight_in(text, automaton) / max(1, text.count(" ") - 1) ** 0.5


def learn_lexicon(docs: DataFrame, labels: DataFrame, max_texts: int = 10_000, min_texts: int = 3) -> Lexicon:
    """Learn a lexicon from labelled texts.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1). At most ``max_texts`` texts of
    each label are read, picked by a hash of their ids, and equal texts count once. A
    term is a word, or the beginning of one, that at least ``min_texts`` toxic texts
    have, and more often than others by a factor of e**2. A pair of words with a term is
    an exception if texts that aren't toxic have it more often. A document with both
    labels counts as toxic. Without labels of both kinds the lexicon is empty.
    """
    labels = labels.where("doc_id IS NOT NULL AND toxic IN (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    picked = [labels.where(F.col("toxic") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_texts).select("doc_id", "toxic")
              for value in (0, 1)]
    texts = (docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(picked[0].unionByName(picked[1])), "doc_id")
             .groupBy(F.xxhash64("text").alias("key")).agg(F.max("toxic").alias("toxic"), F.first("text").alias("text")).persist())
    size = {r["toxic"]: r["count"] for r in texts.groupBy("toxic").count().collect()}
    if len(size) < 2:
        texts.unpersist()
        return Lexicon({}, ())

    def counted(extract, least: int) -> pd.DataFrame:
        def each(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for batch in batches:
                yield pd.DataFrame([(w, y) for t, y in zip(batch["text"], batch["toxic"]) for w in set(extract(folded(t)))], columns=["words", "toxic"])

        counts = (texts.select("text", "toxic").mapInPandas(each, "words string, toxic int").groupBy("words")
                  .agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")))
        lift = F.log((F.col("toxic") + 0.5) / size[1]) - F.log((F.col("clean") + 0.5) / size[0])
        return counts.where(F.greatest("toxic", "clean") >= least).withColumn("weight", lift)

    terms = counted(terms_of, min_texts).where(F.col("toxic") >= min_texts).where("weight > 2")
    terms = {r["words"]: r["weight"] * min(1.0, r["toxic"] / (0.002 * size[1])) for r in terms.collect()}

    def pairs(text: str) -> Iterator[str]:
        """Pairs of neighbouring words with a term in one of them."""
        words = text.split()
        weighty = [" " + w + " " in terms or any(f" {w[:n]}" in terms for n in STEMS if len(w) > n) for w in words]
        return (f" {a} {b} " for a, b, x, y in zip(words, words[1:], weighty, weighty[1:]) if x or y)

    exceptions = {r["words"] for r in counted(pairs, min_texts).where("weight < 0").select("words").collect()}
    lexicon = Lexicon(terms, exceptions)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = lexicon.automaton()
        for batch in batches:
            yield pd.DataFrame({"density": [density(t, automaton) for t in batch["text"]], "toxic": batch["toxic"]})

    seen = texts.select("text", "toxic").mapInPandas(measure, "density double, toxic int").toPandas().sort_values("density")
    texts.unpersist()
    return Lexicon(terms, exceptions, _best_cut(seen["density"].to_numpy(), seen["toxic"].to_numpy()))


def _best_cut(values: np.ndarray, toxic: np.ndarray) -> float:
    """The value that splits sorted ``values`` with the fewest errors, both labels
    counting alike."""
    share = np.where(toxic == 1, 1 / max(1, toxic.sum()), -1 / max(1, (1 - toxic).sum()))
    last = np.append(np.nonzero(np.diff(values))[0], len(values) - 1)
    missed = np.cumsum(share)[last]
    best = last[int(np.argmin(missed))]
    above = values[best + 1] if best + 1 < len(values) else values[best] + 1.0
    return float(np.sqrt(max(values[best], 1e-3) * max(above, 1e-3)))


def toxicity_of(text: Column, lexicon: Lexicon) -> Column:
    """Toxicity (0 to 1) of every whole text. Null and empty texts score as texts
    without a term."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = lexicon.automaton()
        for texts in batches:
            yield pd.Series(lexicon.score(np.array([density(t, automaton) for t in texts], float)))

    return score(F.coalesce(text, F.lit("")))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with ``toxicity``, in place of any column of that name."""
    return docs.withColumn("toxicity", toxicity_of(F.col("text"), lexicon))


#: A fifth of all documents, whose labels are only used to measure the result.
HELD_OUT = "crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 5 = 0"


def run_score_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of all documents, learnt from the labels that aren't held out."""
    docs = read_table(spark, tables_dir, "documents")
    lexicon = learn_lexicon(docs, read_table(spark, tables_dir, "labels").where(f"NOT ({HELD_OUT})"))
    return (score_toxicity(docs, lexicon)
            .select("doc_id", F.expr(HELD_OUT).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted")))
