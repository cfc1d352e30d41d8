"""Toxic documents by compression distance.

Two zstandard dictionaries are made from labelled documents: one of windows
typical of toxic text, one of windows typical of ordinary text.  A window
that the toxic dictionary compresses further counts as evidence, and a
logistic curve fitted on the labelled documents turns the evidence into a
score.  A window is one word and its mirror image, since zstandard finds
nothing to save in a single short word.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text import pinned, split_words
from vitrine.session import materialize
from vitrine.sources.tables import read_table

CACHED_WINDOWS = 500_000
Model = tuple[bytes, bytes, float, tuple[float, ...]]


class Scorer(dict):
    """Word to the share of its window that the toxic dictionary saves over the ordinary one."""

    def __init__(self, toxic: bytes, ordinary: bytes):
        super().__init__()
        self._toxic, self._ordinary = (zstandard.ZstdCompressor(
            level=9, write_content_size=False, write_dict_id=False,
            dict_data=zstandard.ZstdCompressionDict(d, dict_type=zstandard.DICT_TYPE_RAWCONTENT))
            for d in (toxic, ordinary))

    def __missing__(self, word: str) -> float:
        window = _window(word)
        saved = len(self._ordinary.compress(window)) - len(self._toxic.compress(window))
        return self.setdefault(word, saved / len(window))

    def evidence(self, text: str | None, margin: float) -> tuple[float, float]:
        """How many windows speak for toxic text: log count and share."""
        words = (text or "").lower().split()
        if len(self) > CACHED_WINDOWS:
            self.clear()
        hits = sum(self[w] >= margin for w in words)
        return float(np.log1p(hits)), hits / max(1, len(words))


def _window(word: str) -> bytes:
    return f" {word} {word[::-1]} ".encode()


@lru_cache(maxsize=2)
def _scorer(toxic: bytes, ordinary: bytes) -> Scorer:
    return Scorer(toxic, ordinary)


def _evidence(docs: DataFrame, toxic: bytes, ordinary: bytes, margin: float, weights=None) -> DataFrame:
    """Count and share for each row of ``(doc_id, text)``, or its score given weights."""
    shared = docs.sparkSession.sparkContext.broadcast((toxic, ordinary))

    def run(batches):
        scorer = _scorer(*shared.value)
        for batch in batches:
            rows = np.array([scorer.evidence(t, margin) for t in batch.column(1).to_pylist()]).reshape(-1, 2)
            if weights is not None:
                rows[:, 0] = 1 / (1 + np.exp(-(rows @ np.array(weights[:2]) + weights[2])))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows[:, 0]), pa.array(rows[:, 1])],
                                             ["doc_id", "x", "share"])
    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc_id {kind}, x double, share double")


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Newton steps with a slight pull to zero."""
    x, w = np.column_stack([x, np.ones(len(x))]), np.zeros(x.shape[1] + 1)
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(len(w))
        w += np.linalg.solve(hessian, x.T @ (y - p) - 1e-2 * w)
    return tuple(float(v) for v in w)


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, min_share: float = 0.015,
          ratio: float = 4.0, dictionary_size: int = 32_768) -> Model:
    """Fit on at most ``max_rows`` labelled documents; ``labels`` are (doc_id, toxic).

    A word is typical of a class if ``min_share`` of its documents use it,
    ``ratio`` times as often as the other class.  Without labels of both
    kinds every score is the share of toxic labels.
    """
    chosen = labels.where("toxic is not null and doc_id is not null").orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows)
    rows = materialize(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "toxic"))
    sizes = {r.toxic: r["count"] for r in rows.groupBy("toxic").count().collect()}
    n_toxic, n_ordinary = sizes.get(1, 0), sizes.get(0, 0)
    if not n_toxic or not n_ordinary:
        rate = min(max(n_toxic / max(1, n_toxic + n_ordinary), 1e-3), 1 - 1e-3)
        return b" " * 8, b" " * 8, 1.0, (0.0, 0.0, float(np.log(rate / (1 - rate))))
    least = max(3, min_share * n_toxic)
    counts = (rows.select("toxic", F.explode(F.array_distinct(pinned(split_words(F.lower("text"))))).alias("word"))
              .groupBy("word").agg(F.sum(F.col("toxic").cast("long")).alias("a"), F.count("*").alias("n"))
              .where((F.col("a") >= least) | (F.col("n") >= min_share * n_ordinary)).collect())
    typical = [r for r in counts if r.a >= least and r.a / n_toxic > ratio * (r.n - r.a + 1) / n_ordinary]
    common = sorted(set(counts) - set(typical), key=lambda r: (r.n, r.word))
    toxic = b"".join(_window(r.word) for r in sorted(typical, key=lambda r: (r.a, r.word)))[-dictionary_size:].rjust(8)
    ordinary = b"".join(_window(r.word) for r in common)[-dictionary_size:].rjust(8)
    best = None
    for margin in (0.25, 0.35, 0.45, 0.55):
        found = _evidence(rows.select("doc_id", "text"), toxic, ordinary, margin).join(rows.select("doc_id", "toxic"), "doc_id")
        data = np.array([(r.x, r.share, r.toxic) for r in found.select("x", "share", "toxic").collect()])
        weights = _logistic(data[:, :2], data[:, 2])
        p = 1 / (1 + np.exp(-(data[:, :2] @ np.array(weights[:2]) + weights[2])))
        loss = -np.mean(np.log(np.clip(np.where(data[:, 2] == 1, p, 1 - p), 1e-9, 1)))
        if best is None or loss < best[0]:
            best = loss, (toxic, ordinary, margin, weights)
    return best[1]


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``(doc_id, score)`` for every row; null and empty texts score as texts without evidence."""
    toxic, ordinary, margin, weights = model
    return _evidence(docs.select("doc_id", F.col("text").cast("string")), toxic, ordinary, margin, weights).select(
        "doc_id", F.col("x").alias("score"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document; a fifth of the ids is never learned from."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs = read_table(spark, tables_dir, "documents")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").where(~held_out)
    return score(docs, train(docs, labels)).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"))
