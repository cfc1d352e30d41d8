"""Cross-entropy difference between a target and a background language model.

Both models give the probability of every word and of every pair of adjacent
words in the whole corpus.  A document's score is the mean, over its words and
pairs, of target loss minus background loss: the lower, the more it reads like
the target.

Words and pairs are 64-bit hashes, dealt by value to groups of bounded size.
Their number follows the corpus, and nothing but totals reaches the driver.
"""

from __future__ import annotations

from hashlib import blake2b
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text import split_words
from vitrine.session import shuffle_partitions
from vitrine.sources.tables import read_table

#: ``doc`` is twice the row's place in its block, plus one in target documents.
GRAM = np.dtype([("key", "<u8"), ("doc", "<u4"), ("n", "<u4")])
#: Characters of text whose n-grams are worked on at once: in a block of rows, and in a group.
BLOCK, GROUP = 4_000_000, 16_000_000


def _pack(grams: np.ndarray) -> bytes:
    """Compressed byte by byte of all items, which is small as the keys are sorted."""
    return zstandard.compress(grams.view(np.uint8).reshape(-1, GRAM.itemsize).T.tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(zstandard.decompress(packed) if packed else b"", np.uint8).reshape(GRAM.itemsize, -1).T).view(GRAM)[:, 0]


def _count(texts: list[str | None], target: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words per text, and the words and pairs of each text with their counts, by key."""
    words = [(t or "").lower().split() for t in texts]
    sizes = np.array([len(w) for w in words], np.int64)
    coded = pa.array(list(chain.from_iterable(words)), pa.large_string()).dictionary_encode()
    hashes = np.array([int.from_bytes(blake2b(w.encode(), digest_size=8).digest(), "little")
                       for w in coded.dictionary.to_pylist()], np.uint64)
    word = hashes[coded.indices.to_numpy()]
    before = np.roll(word, 1)
    before[(np.cumsum(sizes) - sizes)[sizes > 0]] = 1
    key = np.concatenate([word, before * np.uint64(0x9E3779B97F4A7C15) + word])
    doc = np.tile(np.repeat(np.arange(len(texts)) * 2 + target, sizes), 2)
    order = np.argsort(key, kind="stable")
    key, doc = key[order], doc[order]
    first = np.flatnonzero(np.r_[True, (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])][:len(key)])
    grams = np.empty(len(first), GRAM)
    grams["key"], grams["doc"], grams["n"] = key[first], doc[first], np.diff(np.r_[first, len(key)])
    return sizes, grams


def _blocks(batch: pa.RecordBatch):
    """``batch`` in slices of about ``BLOCK`` characters, one row at least."""
    ends, start = np.cumsum([len(t or "") for t in batch.column("text").to_pylist()]), 0
    while start < len(ends):
        done = ends[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(ends, done + BLOCK, "right")))
        yield batch.slice(start, end - start)
        start = end


def score(docs: DataFrame, target: DataFrame, smoothing: float = 20.0) -> DataFrame:
    """``(doc_id, n_tokens, score)`` for every row; texts without words score 0.

    All of ``docs`` make the background, those whose ``doc_id`` is in
    ``target`` the target.  A document's own words count in neither model when it
    is scored, so its own label does not move its score.  Each word or pair counts as seen ``smoothing`` more
    times, in the target as often as its share of the corpus.
    """
    docs = docs.select("doc_id", F.col("text").cast("string").alias("text"))
    marks = target.select("doc_id").distinct().withColumn("target", F.lit(True))
    sizes = docs.select("doc_id", F.size(split_words(F.col("text"))).alias("n"), F.length("text").alias("chars"))
    total = sizes.join(marks, "doc_id", "left").agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("target"), F.col("n"))).alias("m"), F.sum("chars").alias("chars")).first()
    share = ((total.m or 0) + 1) / ((total.n or 0) + 1)
    groups = max(shuffle_partitions(docs.sparkSession), (total.chars or 0) // GROUP)
    kind = docs.schema["doc_id"].dataType.simpleString()
    edges = np.array([(g << 64) // groups for g in range(groups)], np.uint64)

    def deal(batches):
        for block in chain.from_iterable(map(_blocks, batches)):
            ids, first = block.column("doc_id"), block.column("row")[0].as_py()
            sizes, grams = _count(block.column("text").to_pylist(), np.array(block.column("target").to_pylist(), np.int64))
            cuts = np.r_[np.searchsorted(grams["key"], edges), len(grams)]
            own = first % groups
            full = [g for g in range(groups) if cuts[g] < cuts[g + 1] or g == own]
            yield pa.RecordBatch.from_arrays([
                pa.array(full, pa.int32()), pa.array([first] * len(full), pa.int64()),
                pa.array([_pack(grams[cuts[g]:cuts[g + 1]]) if cuts[g] < cuts[g + 1] else b"" for g in full], pa.binary()),
                pa.array([ids.to_pylist() if g == own else [] for g in full], pa.list_(ids.type)),
                pa.array([sizes if g == own else [] for g in full], pa.list_(pa.int64()))],
                ["part", "first", "grams", "ids", "sizes"])

    def weigh(table: pa.Table) -> pa.Table:
        packs = [_unpack(p) for p in table["grams"].to_pylist()]
        grams = np.concatenate(packs)
        _, place = np.unique(grams["key"], return_inverse=True)
        n = np.bincount(place, grams["n"])
        m = np.bincount(place, grams["n"] * (grams["doc"] & 1))
        # a text is not judged by models that know it: its own counts are left out
        n, m = n[place] - grams["n"], m[place] - grams["n"] * (grams["doc"] & 1)
        loss = np.log((n + smoothing) * share) - np.log(m + smoothing * share)
        ends, sums = np.cumsum([len(p) for p in packs]), []
        for end, pack in zip(ends, packs):
            sums.append(np.bincount(pack["doc"] >> 1, pack["n"] * loss[end - len(pack):end]))
        seen = [np.flatnonzero(np.bincount(p["doc"] >> 1)) for p in packs]
        return pa.table({"part": table["part"], "first": table["first"], "ids": table["ids"], "sizes": table["sizes"],
                         "docs": pa.array([d.astype("<u4").tobytes() for d in seen], pa.binary()),
                         "sums": pa.array([s[d].tobytes() for s, d in zip(sums, seen)], pa.binary())})

    def gather(table: pa.Table) -> pa.Table:
        table = table.sort_by("part")
        ids, sizes = (table[c].combine_chunks().flatten() for c in ("ids", "sizes"))
        docs, sums = (np.frombuffer(b"".join(table[c].to_pylist()), kind) for c, kind in (("docs", "<u4"), ("sums", "<f8")))
        losses = np.bincount(docs, sums, len(ids))
        return pa.table({"doc_id": ids, "n_tokens": sizes, "score": losses / np.maximum(2 * sizes.to_numpy(), 1)})

    marked = docs.join(marks.hint("shuffle_hash"), "doc_id", "left").select(
        "doc_id", "text", F.coalesce("target", F.lit(False)).alias("target"), F.monotonically_increasing_id().alias("row"))
    dealt = marked.mapInArrow(deal, f"part int, first long, grams binary, ids array<{kind}>, sizes array<long>")
    sums = dealt.groupBy("part").applyInArrow(
        weigh, f"part int, first long, ids array<{kind}>, sizes array<long>, docs binary, sums binary")
    return sums.groupBy("first").applyInArrow(gather, f"doc_id {kind}, n_tokens long, score double")


def target_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each document reads like those labelled as good."""
    docs = read_table(spark, tables_dir, "documents")
    return score(docs, read_table(spark, tables_dir, "labels").where("quality = 1"))
