"""Greedy word-piece lengths in linear time.

A trie over the vocabulary gets a failure link per node: when no further
letter fits, the pieces matched so far are known in number, and the link
leads to the node for the rest.  A word's length in pieces is then the sum of
these precomputed numbers along one pass over its letters; the pieces
themselves are never built.
"""

from __future__ import annotations

import os
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from vitrine.sources.tables import read_table

WORD_START = "▁"
CACHED_WORDS = 500_000


class PieceCounter(dict):
    """Word to its number of longest-match pieces; 0 if a rest matches no piece.

    As a dict it keeps what it has counted, and counts a missing word when
    asked for it.
    """

    def __init__(self, pieces: list[str]):
        super().__init__()
        self._next: list[dict[str, int]] = [{}]
        whole = {0}
        for piece in pieces:
            node = 0
            for letter in piece:
                if letter not in self._next[node]:
                    self._next[node][letter] = len(self._next)
                    self._next.append({})
                node = self._next[node][letter]
            whole.add(node)
        self._fail: list[int | None] = [None] * len(self._next)
        self._popped = [0] * len(self._next)
        queue = [0]
        for parent in queue:  # breadth first; grows while it is read
            for letter, node in self._next[parent].items():
                queue.append(node)
                if node in whole:
                    self._fail[node], self._popped[node] = 0, 1
                    continue
                back, popped = self._fail[parent], self._popped[parent]
                while back is not None and letter not in self._next[back]:
                    back, popped = self._fail[back], popped + self._popped[back]
                if back is not None:
                    self._fail[node], self._popped[node] = self._next[back][letter], popped

    def __missing__(self, word: str) -> int:
        node, pieces = 0, 0
        for letter in WORD_START + word:
            while letter not in self._next[node]:
                if self._fail[node] is None:
                    return self.setdefault(word, 0)
                pieces, node = pieces + self._popped[node], self._fail[node]
            node = self._next[node][letter]
        while node:
            if self._fail[node] is None:
                return self.setdefault(word, 0)
            pieces, node = pieces + self._popped[node], self._fail[node]
        return self.setdefault(word, pieces)


def read_pieces(model_file: str) -> list[str]:
    """The ordinary pieces of a vocabulary file, without control and byte entries."""
    model = SentencePieceProcessor(model_file=model_file)
    return [model.id_to_piece(i) for i in range(model.get_piece_size())
            if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]


@lru_cache(maxsize=2)
def _counter(pieces: tuple[str, ...]) -> PieceCounter:
    return PieceCounter(list(pieces))


def count_pieces(docs: DataFrame, pieces: list[str], id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_words, n_tokens, n_unknown)`` for every row.

    Words lie between white space.  A word that the vocabulary cannot spell is
    one unknown token.  Null, empty and blank texts have no words; repeated
    rows count each; an empty table gives none.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tuple(pieces))

    def run(batches):
        counter = _counter(shared.value)
        for batch in batches:
            rows = []
            for value in batch.column(1).to_pylist():
                counts = [counter[w] for w in (value or "").split()]
                unknown = counts.count(0)
                rows.append((len(counts), sum(counts) + unknown, unknown))
                if len(counter) > CACHED_WORDS:
                    counter.clear()
            columns = [pa.array([r[i] for r in rows], pa.int64()) for i in range(3)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_words", "n_tokens", "n_unknown"])
    source = docs.select(F.col(id_col).alias("doc_id"), F.col(text).cast("string").alias("text"))
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(run, f"doc_id {kind}, n_words long, n_tokens long, n_unknown long")


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words and word pieces of every document."""
    pieces = read_pieces(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_pieces(read_table(spark, tables_dir, "documents"), pieces)
