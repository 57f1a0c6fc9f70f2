"""Pack tokenised documents into training sequences of a fixed length.

Every task packs the documents of its own partition, so no text is shuffled. A
sequence is a bin with three limits: tokens, segments and tokens that bear loss.
The next document for a bin is the one whose demands have the largest dot product
with what the bin has left; when none fits whole, one is cut to fill the gap.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.session import read_table

END_OF_DOCUMENT = 2
#: Documents that wait in a task for a fitting place.
WAITING = 512
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED_WORDS = 500_000


#: Byte-level vocabularies write a byte that isn't a printable Latin-1 character as one
#: of the characters from 256 on.
BYTE_SYMBOLS = {b: 256 + i for i, b in enumerate(b for b in range(256) if not (33 <= b <= 126 or 161 <= b <= 255 and b != 173))}


class WordEncoder:
    """Ids of whole texts, joined from the ids of their words.

    The vocabulary drops white space and never merges across it, nor from a run of
    letters into what stands beside it. So each run is encoded once, and each word's
    ids are kept for the texts to come.
    """

    #: The runs that the vocabulary's rules split a word into.
    RUNS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
    #: Latin words, where lower-casing is the same in every library. Others are
    #: encoded whole, as are the vocabulary's special marks (``<|...|>``).
    LATIN = regex.compile("[!-~\xa1-\u012f]*")

    def __init__(self, tokenizer_file: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.words: dict[str, bytes] = {}
        self.runs: dict[str, bytes] = {}

    def encode(self, texts: list[str]) -> list[bytes]:
        """Little-endian unsigned 32-bit ids of each text."""
        if len(self.words) > REMEMBERED_WORDS:
            self.words, self.runs = {}, {}
        words = [t.replace("\n", " ").split(" ") for t in texts]
        for word in {w for ws in words for w in ws} - self.words.keys():
            self.words[word] = self._ids(word)
        return [b"".join(map(self.words.__getitem__, ws)) for ws in words]

    def _ids(self, word: str) -> bytes:
        if "<|" in word or not (word.isascii() and word.isprintable() or self.LATIN.fullmatch(word)):
            return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
        word = word.lower()
        found = b""
        for run in (word,) if word.isalpha() else self.RUNS.findall(word):
            ids = self.runs.get(run)
            if ids is None:
                symbols = run if run.isascii() else run.encode().decode("latin-1").translate(BYTE_SYMBOLS)
                ids = self.runs[run] = b"".join(t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(symbols))
            found += ids
        return found


@lru_cache(maxsize=1)
def word_encoder(tokenizer_file: str) -> WordEncoder:
    """The encoder of this Python worker, which later tasks find warm."""
    return WordEncoder(tokenizer_file)


class Packer:
    """Documents that wait for a place, and the sequences made so far."""

    def __init__(self, max_tokens: int, max_segments: int, max_loss_tokens: int, first_sequence: int):
        self.limits = np.array([max_tokens, max_segments, max_loss_tokens], float)
        self.max_tokens, self.sequence = max_tokens, first_sequence
        self.documents: list[tuple] = []  # (doc_id, ids, first token that bears loss)
        self.start = np.zeros(0, int)  # first token that has no place yet
        self.length = np.zeros(0, int)
        self.loss_from = np.zeros(0, int)
        self.pieces: list[tuple] = []

    def add(self, documents: list[tuple]) -> None:
        self.documents += documents
        n = len(documents)
        self.start = np.append(self.start, np.zeros(n, int))
        self.length = np.append(self.length, [len(ids) // 4 for _, ids, _ in documents])
        self.loss_from = np.append(self.loss_from, [x for _, _, x in documents])

    def pack(self, keep: int) -> None:
        """Fill sequences until at most ``keep`` documents wait. At the end of the
        input, when less than a sequence is left, sequences get the length of a
        power of two, which needs no padding."""
        while len(self.documents) > keep:
            left = int((self.length - self.start).sum())
            self._fill(self.max_tokens if left >= self.max_tokens else 1 << (left.bit_length() - 1))

    def _fill(self, capacity: int) -> None:
        room = np.array([capacity, *self.limits[1:]])
        offset = 0
        while room.min() >= 0 and room[0] and room[1] and self.documents:
            tokens = self.length - self.start
            loss = self.length - np.maximum(self.start, self.loss_from)
            fits = (tokens <= room[0]) & (loss <= room[2])
            value = tokens * room[0] / self.limits[0] ** 2 + room[1] / self.limits[1] ** 2 + loss * room[2] / self.limits[2] ** 2
            i = int(np.argmax(np.where(fits, value, -1.0))) if fits.any() else int(np.argmax(tokens))
            prompt = max(0, int(self.loss_from[i] - self.start[i]))
            take = int(min(tokens[i], room[0], prompt + room[2]))
            if not take:
                break
            borne = max(0, take - prompt)
            doc_id, ids, _ = self.documents[i]
            a = int(self.start[i])
            self.pieces.append((doc_id, a, take, ids[4 * a:4 * (a + take)], borne, int(self.length[i]), self.sequence, offset))
            offset += take
            room -= (take, 1, borne)
            self.start[i] += take
            if self.start[i] == self.length[i]:
                self._forget(i)
        self.sequence += 1

    def _forget(self, i: int) -> None:
        self.documents[i] = self.documents[-1]
        self.documents.pop()
        for name in ("start", "length", "loss_from"):
            values = getattr(self, name)
            values[i] = values[-1]
            setattr(self, name, values[:-1])


def pack_documents(docs: DataFrame, tokenizer_file: str, max_tokens: int = 4096, max_segments: int = 256,
                   max_loss_tokens: int | None = None, prompt: str | None = None) -> DataFrame:
    """Place every token of every document in a training sequence.

    A document is the ids of its text, then an end mark. With ``prompt``, the text
    in that column comes first and bears no loss, as in instruction data. One row
    per piece: ``doc_id``, ``start`` and ``length`` (tokens of the document),
    ``ids`` (little-endian unsigned 32-bit), ``loss_tokens``, ``doc_tokens``,
    ``sequence_id`` and ``offset`` in that sequence. No token is dropped: a document
    that doesn't fit is cut. Null and empty texts are the end mark alone; repeated
    rows are packed each for itself; an empty table gives no rows. Sequence ids
    follow from the input's partitions, so ``docs`` should be a stored table.
    """
    max_loss_tokens = max_loss_tokens or max_tokens
    if min(max_tokens, max_segments, max_loss_tokens) < 1:
        raise ValueError("every limit must be at least 1")
    end = np.array([END_OF_DOCUMENT], "<u4").tobytes()
    columns = ["doc_id", "start", "length", "ids", "loss_tokens", "doc_tokens", "sequence_id", "offset"]

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = word_encoder(tokenizer_file)
        packer = Packer(max_tokens, max_segments, max_loss_tokens, TaskContext.get().partitionId() << 40)

        def placed() -> pd.DataFrame:
            pieces, packer.pieces = packer.pieces, []
            return pd.DataFrame(pieces, columns=columns)

        for batch in batches:
            for i in range(0, len(batch), WAITING):
                part = batch.iloc[i:i + WAITING]
                prompts, texts = encoder.encode(list(part["prompt"])), encoder.encode(list(part["text"]))
                packer.add([(d, p + t + end, len(p) // 4) for d, p, t in zip(part["doc_id"], prompts, texts)])
                packer.pack(WAITING)
                yield placed()
        packer.pack(0)
        yield placed()

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    text = lambda column: F.coalesce(F.col(column), F.lit(""))
    return (docs.select("doc_id", text("text").alias("text"), (text(prompt) if prompt else F.lit("")).alias("prompt"))
            .mapInPandas(pack, f"doc_id {doc_id}, start long, length long, ids binary, loss_tokens long, doc_tokens long, sequence_id long, offset long"))


def tokenizer_path(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def run_pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, however many stand in one, with
    a checksum in place of each piece's ids."""
    return (pack_documents(read_table(spark, tables_dir, "documents"), tokenizer_path("word_bpe_49k.json"), max_segments=4096)
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset", "loss_tokens"))
