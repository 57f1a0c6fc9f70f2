"""Count the tokens of texts under a unigram vocabulary, word by word in a trie.

The best split of a word into pieces is found by dynamic programming from left to
right. The best score of a prefix doesn't depend on what follows, so words that
begin alike share it: each task keeps its distinct words in a trie whose nodes hold
the score and the token count of the prefix they spell.
"""

from __future__ import annotations

import math
import os
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from folio.session import read_table

#: Marks the beginning of a word in the vocabulary.
WORD_START = "▁"
#: Nodes and words that a worker keeps before it starts afresh.
MAX_NODES, MAX_WORDS = 1_000_000, 500_000
#: Texts whose words are counted together.
GROUP = 256


def unigram_vocabulary(model_file: str) -> dict[str, float]:
    """Log-probabilities of a vocabulary file's pieces.

    The file ranks its pieces by frequency but has no probabilities; by Zipf's law
    the piece of rank r gets a share in proportion to 1 / r.
    """
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=model_file)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    total = math.log(sum(1 / r for r in range(1, len(pieces) + 1)))
    return {piece: -math.log(r) - total for r, piece in enumerate(pieces, 1)}


class WordTrie:
    """Distinct words with their token counts, prefixes computed once.

    Node ``n`` has the best score and count of its prefix in ``score[n]`` and
    ``count[n]``; ``child`` leads on by node and character. A character outside the
    vocabulary counts one token for each of its bytes.
    """

    def __init__(self, vocabulary: dict[str, float]):
        self.vocabulary = vocabulary
        lengths = defaultdict(set)
        for piece in vocabulary:
            lengths[piece[-2:]].add(len(piece))
        #: Lengths of the pieces that end in two given characters.
        self.lengths = {ending: tuple(sorted(found)) for ending, found in lengths.items()}
        self.unknown = min(vocabulary.values()) - 10.0
        self.known: dict[str, int] = {}
        self.clear()

    def clear(self) -> None:
        self.known.clear()
        self.child: dict[tuple[int, str], int] = {}
        self.score, self.count = [0.0], [0]

    def tokens(self, word: str) -> int:
        """Insert ``word`` and return its token count."""
        word = WORD_START + word
        path, node, child = [0], 0, self.child
        for end, char in enumerate(word, 1):
            key = (node, char)
            node = child.get(key)
            if node is None:
                node = child[key] = self._extend(word, end, path)
            path.append(node)
        return self.count[node]

    def _extend(self, word: str, end: int, path: list[int]) -> int:
        """Add the node of ``word[:end]``, whose last piece begins at one of the
        prefixes in ``path``. Equal scores go to fewer tokens."""
        char, before = word[end - 1], path[-1]
        score, count = self.score, self.count
        value = self.vocabulary.get(char)
        if value is None:
            size = len(char.encode("utf-8", "surrogatepass"))
            best, fewest = score[before] + size * self.unknown, count[before] + size
        else:
            best, fewest = score[before] + value, count[before] + 1
        for length in self.lengths.get(word[end - 2:end], ()) if end > 1 else ():
            if length > end:
                break
            value = self.vocabulary.get(word[end - length:end])
            if value is not None:
                node = path[end - length]
                total = score[node] + value
                if total > best or total == best and count[node] + 1 < fewest:
                    best, fewest = total, count[node] + 1
        score.append(best)
        count.append(fewest)
        return len(score) - 1


@lru_cache(maxsize=1)
def word_trie(model_file: str) -> WordTrie:
    """The trie of this Python worker, which later tasks find filled."""
    return WordTrie(unigram_vocabulary(model_file))


def count_tokens(docs: DataFrame, model_file: str) -> DataFrame:
    """Words and tokens of every text.

    Returns ``doc_id``, ``n_words`` (parts between white space) and ``n_tokens``. A
    null or empty text has none of either; repeated rows each give a row; other
    columns are ignored. Words of any length count in full.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        trie = word_trie(model_file)
        known = trie.known
        for batch in batches:
            words, tokens = [], []
            for i in range(0, len(batch), GROUP):
                texts = [t.split() for t in batch["text"].iloc[i:i + GROUP]]
                if len(known) > MAX_WORDS or len(trie.score) > MAX_NODES:
                    trie.clear()
                for word in {w for t in texts for w in t} - known.keys():
                    known[word] = trie.tokens(word)
                words += map(len, texts)
                tokens += (sum(map(known.__getitem__, t)) for t in texts)
            yield pd.DataFrame({"doc_id": batch["doc_id"], "n_words": words, "n_tokens": tokens})

    doc_id = docs.schema["doc_id"].dataType.simpleString()
    return (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
            .mapInPandas(count, f"doc_id {doc_id}, n_words long, n_tokens long"))


def run_count_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts of all documents under a vocabulary of 32,000 pieces."""
    return count_tokens(read_table(spark, tables_dir, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
