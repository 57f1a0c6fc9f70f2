"""Remove sentences and lines that an earlier document already has."""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.session import materialize, read_table

#: A unit ends at a line break, or at white space behind a full stop, ``!`` or ``?``.
UNIT = re.compile(r"\S(?:[^\n]*?[.!?](?=\s)|[^\n]*)")


def units(text: str, min_words: int) -> Iterator[tuple[int, int, bytes]]:
    """``(start, end, digest)`` of the units of a text, compared without regard to
    case and white space. A short unit says little by itself, so its digest covers
    the units behind it too, until there are ``min_words``; at the end of a text
    it has none."""
    found = [(m.start(), m.end(), m[0].lower().split()) for m in UNIT.finditer(text)]
    for i, (start, end, words) in enumerate(found):
        following = i + 1
        while len(words) < min_words and following < len(found):
            words = words + found[following][2]
            following += 1
        if len(words) >= min_words:
            yield start, end, blake2b(" ".join(words).encode("utf-8", "surrogatepass"), digest_size=16).digest()


def remove_repeats(docs: DataFrame, min_words: int = 8) -> DataFrame:
    """Keep each unit of text where it occurs first, by ``doc_id`` and position.

    One row per document: ``doc_id``; ``text`` without the repeats; ``kept`` and
    ``removed``, arrays of ``(start, end)`` in characters of the original text. Null
    and empty texts come out empty. Rows repeated under one ``doc_id`` with the same
    text count as one document, so each comes out alike. Other columns are ignored.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("text_key", F.xxhash64("text"))
    doc_id = docs.schema["doc_id"].dataType.simpleString()

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.iloc[i:i + 500]
                rows = [(d, k, *u) for d, k, t in zip(part["doc_id"], part["text_key"], part["text"]) for u in units(t, min_words)]
                yield pd.DataFrame(rows, columns=["doc_id", "text_key", "start", "end", "digest"])

    found = keyed.mapInPandas(cut, f"doc_id {doc_id}, text_key long, start int, end int, digest binary")
    place = F.struct("doc_id", "text_key", "start")
    # Stored, so that the join is planned by its own size and a frequent unit can be split.
    first = materialize(found.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("last"))
                        .where("first != last").select("digest", "first"), "repeated-units")
    repeats = (found.join(first, "digest").where(~place.eqNullSafe(F.col("first")))
               .groupBy("doc_id", "text_key").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("removed")))

    def without(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            kept = [_gaps(len(t), removed) for t, removed in zip(batch["text"], batch["removed"])]
            batch["text"] = ["".join(t[k["start"]:k["end"]] for k in ks) for t, ks in zip(batch["text"], kept)]
            batch["kept"] = kept
            yield batch[["doc_id", "text", "kept", "removed"]]

    spans = "array<struct<start:int,end:int>>"
    same = keyed["doc_id"].eqNullSafe(repeats["doc_id"]) & (keyed["text_key"] == repeats["text_key"])
    return (keyed.join(repeats, same, "left")
            .select(keyed["doc_id"], "text", F.coalesce("removed", F.array().cast(spans)).alias("removed"))
            .mapInPandas(without, f"doc_id {doc_id}, text string, kept {spans}, removed {spans}"))


def _gaps(length: int, removed: list) -> list[dict]:
    """What ``removed`` leaves of a text."""
    kept, position = [], 0
    for span in removed:
        if span["start"] > position:
            kept.append({"start": position, "end": span["start"]})
        position = span["end"]
    if position < length:
        kept.append({"start": position, "end": length})
    return kept


def run_remove_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the sentences and lines that earlier ones have."""
    return remove_repeats(read_table(spark, tables_dir, "documents"))
