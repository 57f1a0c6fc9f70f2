"""Packing: ids as the tokenizer gives them, every token placed once, limits kept."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from folio.llm.packing import WordEncoder, pack_documents, run_pack_documents, tokenizer_path
from folio.session import read_table
from tests.conftest import tables

VOCABULARY = tokenizer_path("word_bpe_49k.json")
ODD = ["", " ", "\n\n", "It's 2024, isn't it?", "naïve Straße ÀÉ", "a\tb\x0bc\x85d\xa0e", "İstanbul ΣΑΣ", "é ́x", "<|endoftext|> x<|a", "漢字 한글 🙂👍", "\xad\xa0\x7f", "x" * 5000]


def test_word_ids_join_to_the_tokenizers_ids(spark):
    texts = ODD + [r.text for r in read_table(spark, tables("sf0.001"), "documents").select("text").collect()]
    expected = [x.ids for x in Tokenizer.from_file(VOCABULARY).encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in WordEncoder(VOCABULARY).encode(texts)] == expected


@pytest.mark.parametrize("limits", [{}, {"max_tokens": 64, "max_segments": 3, "max_loss_tokens": 40}])
def test_every_token_is_placed_once_within_the_limits(spark, limits):
    rows = [(i, t, "a question", None) for i, t in enumerate([*ODD, None, "same words", "same words"])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, prompt string, ids string")
    pieces = pack_documents(docs, VOCABULARY, prompt="prompt", **limits).toPandas()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    encoded = lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
    for doc_id, text, prompt, _ in rows:
        own = pieces[pieces.doc_id == doc_id].sort_values("start")
        ids = encoded(prompt) + encoded(text) + [2]
        assert np.frombuffer(b"".join(own.ids), "<u4").tolist() == ids
        assert own.start.tolist() == [0, *own.length.cumsum()[:-1]] and set(own.doc_tokens) == {len(ids)}
        assert own.loss_tokens.sum() == len(ids) - len(encoded(prompt))
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *sequence.length.cumsum()[:-1]]
        assert sequence.length.sum() <= limits.get("max_tokens", 4096)
        assert len(sequence) <= limits.get("max_segments", 256)
        assert sequence.loss_tokens.sum() <= limits.get("max_loss_tokens", 4096)


def test_little_padding_and_empty_tables(spark):
    docs = read_table(spark, tables("sf0.001"), "documents")
    sizes = pack_documents(docs, VOCABULARY).groupBy("sequence_id").agg(F.sum("length").alias("n")).toPandas().n
    assert all(n & (n - 1) == 0 for n in sizes)
    assert pack_documents(docs.limit(0), VOCABULARY).count() == 0


def test_short_documents_leave_little_padding(spark, tmp_path):
    """Three tokens and an end mark each: far more documents than 256 fit a sequence."""
    spark.range(8000).select(F.col("id").alias("doc_id"), F.lit("a b c").alias("text")).coalesce(1).write.parquet(f"{tmp_path}/documents.parquet")
    sequences = run_pack_documents(spark, str(tmp_path)).groupBy("sequence_id").agg(F.sum("length").alias("used")).toPandas().used
    padded = [4096 if used & (used - 1) else used for used in sequences.astype(int)]
    assert sequences.sum() == 32000 and sum(padded) < 1.01 * 32000
