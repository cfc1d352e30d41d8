"""Near-duplicate documents by SimHash.

Documents get 64-bit fingerprints; two fingerprints link when at most three
bits differ, so at least five of their eight bytes are equal.  Of the five,
three lie in the same half of the fingerprint.  The inverted index therefore
files each distinct fingerprint under every three byte positions of a half
(eight entries), and only fingerprints that share an entry are compared: the
shared positional bytes of a pair are tallied, pairs with fewer than five are
dropped, and the rest are verified bit by bit.

Comparing a block of an index entry yields a spanning forest of its links,
never all pairs, and entries of any size are cut into blocks of bounded size
that meet each other in separate tasks.
"""

from __future__ import annotations

from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.components import connect
from vitrine.session import materialize
from vitrine.sources.tables import read_table

SEED = 42
#: Fingerprints in one side of a block comparison.
BLOCK = 2048
_HALVES = ((0, 1, 2, 3), (4, 5, 6, 7))


def simhash(text: bytes, shingle: int = 3) -> int:
    """Majority bits over the XXH64 values of the text's word shingles; 0 without words."""
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(words[i:] for i in range(min(shingle, len(words)))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, runs), repeat(SEED)), np.uint64)
    bits = np.zeros(64, np.int64)
    for start in range(0, len(hashes), 65536):
        part = hashes[start:start + 65536].view(np.uint8).reshape(-1, 8)
        bits += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """``(doc_id, fp)`` for every row, with the fingerprint as a signed long."""
    def run(batches):
        for batch in batches:
            values = [simhash(t or b"", shingle) for t in batch.column(1).cast(pa.binary()).to_pylist()]
            fps = pa.array(np.array(values, np.uint64).view(np.int64))
            yield pa.RecordBatch.from_arrays([batch.column(0), fps], ["doc_id", "fp"])
    source = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return source.mapInArrow(run, "doc_id long, fp long")


def _index_masks(max_bits: int) -> list[int]:
    """Byte masks such that fingerprints within ``max_bits`` agree under one of them."""
    if not 0 <= max_bits <= 3:
        raise ValueError("the byte index guarantees links of up to 3 bits")
    triples = [[b for b in half if b != left_out] for half in _HALVES for left_out in half]
    return [reduce(lambda m, b: m | 0xFF << 8 * b, bytes_, 0) for bytes_ in triples]


def _forest(fps: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect whatever ``fps`` links, one fewer than members per group."""
    left, links = np.arange(len(fps)), []
    while len(left):
        root, queue, left = left[0], [left[0]], left[1:]
        while queue and len(left):
            differing = fps[left] ^ fps[queue.pop()]
            shared = (differing.view(np.uint8).reshape(-1, 8) == 0).sum(axis=1)
            near = shared >= 8 - max_bits
            near[near] = np.bitwise_count(differing[near]) <= max_bits
            found, left = left[near], left[~near]
            queue.extend(found)
            links.extend((int(i), int(root)) for i in found)
    return links


def fingerprint_links(fps: DataFrame, max_bits: int = 3) -> DataFrame:
    """``(a, b)``: links between the ids of distinct fingerprints ``(fp, id)``."""
    masks = [m - (1 << 64) if m >> 63 else m for m in _index_masks(max_bits)]
    entries = fps.select("fp", "id", F.explode(F.array(*[
        F.struct(F.lit(i).alias("at"), F.col("fp").bitwiseAND(F.lit(m)).alias("bytes"))
        for i, m in enumerate(masks)])).alias("key"))
    sizes = entries.groupBy("key").count().where("count > 1").withColumn(
        "blocks", F.ceil(F.col("count") / BLOCK).cast("int")).drop("count")
    block = F.pmod(F.xxhash64("fp"), F.col("blocks")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda other: F.struct(
        F.least(block, other).alias("x"), F.greatest(block, other).alias("y")))
    groups = (entries.join(sizes, "key").select("key", "fp", "id", F.explode(meets).alias("meet"))
              .groupBy("key", "meet").agg(F.collect_list(F.struct("fp", "id")).alias("members"))
              .where(F.size("members") > 1).select("members"))

    def run(batches):
        for batch in batches:
            pairs = []
            for members in batch.column(0):
                flat = members.values
                ids, values = flat.field("id").to_numpy(), flat.field("fp").to_numpy().view(np.uint64)
                pairs += [(int(ids[i]), int(ids[j])) for i, j in _forest(values, max_bits)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([p[0] for p in pairs], pa.int64()), pa.array([p[1] for p in pairs], pa.int64())], ["a", "b"])
    return groups.mapInArrow(run, "a long, b long").distinct()


def near_groups(docs: DataFrame, id_col: str = "doc_id", text: str = "text", shingle: int = 3,
                max_bits: int = 3) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links.  Null, empty and
    blank texts have fingerprint 0 and link like any other; repeated rows and
    repeated ids give a row each; rows with a null id get a fingerprint and a
    component only through others that have one.  An empty table gives none.
    """
    marked = materialize(fingerprints(docs, id_col, text, shingle))
    distinct = materialize(marked.groupBy("fp").agg(F.min("doc_id").alias("id")))
    links = fingerprint_links(distinct.where("id is not null"), max_bits)
    roots = connect(links)
    labelled = distinct.join(roots, distinct["id"] == roots["node"], "left").select(
        "fp", F.coalesce("root", "id").alias("component_id"))
    return marked.join(labelled, "fp").select("doc_id", "fp", "component_id")


def keep_one_per_group(docs: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``docs`` with the smallest id of each group of near-duplicates, one row for an id.

    A row without an id cannot stand for its group and goes.
    """
    keepers = (near_groups(docs, shingle=shingle, max_bits=max_bits)
               .where("doc_id = component_id").select(F.col("doc_id").alias("_keeper_")))
    return (docs.join(keepers.distinct(), docs["doc_id"] == F.col("_keeper_"), "left_semi")
            .dropDuplicates(["doc_id"]))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of near-duplicates of every document."""
    groups = near_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")
