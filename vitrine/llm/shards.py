"""Token sequences in training order, written as fixed-stride shards.

Texts become sequences of a fixed number of tokens.  Sequence ``i`` of ``n``
belongs at slot ``permute(i, n)``: a keyed Feistel network over the next
power of four, applied again until the value falls below ``n``.  Any slot can
be computed, or inverted, without a table.  Shard ``k`` holds the slots from
``k * per_shard`` on, in order, as records of equal size, so a trainer reads
files front to back and resumes at any slot by one seek.

Records are unsigned 16-bit ids, padded, and one closing newline byte.  They
are written through Spark's own text writer, so shards can live on any
storage that Spark reaches and a lost task leaves no half-written file.
"""

from __future__ import annotations

import base64
import os
import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import checkpoint_dir
from vitrine.sources.tables import read_table

#: How the rank files split a text into words.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
ROUNDS = 4


def _mix(half: np.ndarray, key: int, turn: int, mask: int) -> np.ndarray:
    x = half + np.uint64((key * 2 + 1) * (turn + 1) * 0x9E3779B97F4A7C15 % 2 ** 64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (x ^ (x >> np.uint64(31))) & np.uint64(mask)


def permute(index: np.ndarray, n: int, key: int, inverse: bool = False) -> np.ndarray:
    """A bijection of ``0 .. n-1``, the same for every caller with the same key."""
    half = max(1, (max(n - 1, 1).bit_length() + 1) // 2)
    mask, bits = (1 << half) - 1, np.uint64(half)
    out, walking = index.astype(np.uint64), np.ones(len(index), bool)
    while walking.any():
        left, right = out[walking] >> bits, out[walking] & np.uint64(mask)
        for turn in reversed(range(ROUNDS)) if inverse else range(ROUNDS):
            if inverse:
                left, right = right ^ _mix(left, key, turn, mask), left
            else:
                left, right = right, left ^ _mix(right, key, turn, mask)
        out[walking] = left << bits | right
        walking[walking] = out[walking] >= n
    return out.astype(np.int64)


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tiktoken.Encoding:
    pairs = (line.split() for line in ranks.splitlines() if line)
    table = {base64.b64decode(token): int(rank) for token, rank in pairs}
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table,
                             special_tokens={"<|endoftext|>": max(table.values()) + 1})


def _sequences(ranks: bytes, length: int, batches) -> Iterator[tuple[list, list[int], list[np.ndarray]]]:
    """Ids, part numbers and token arrays, a few hundred documents at a time."""
    encoding = _encoding(ranks)
    end = encoding.max_token_value
    if end >= 2 ** 16:
        raise ValueError("token ids must fit 16 bits")
    for batch in batches:
        for start in range(0, batch.num_rows, 256):
            ids, parts, rows = [], [], []
            part = batch.slice(start, 256)
            for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist()):
                tokens = np.append(encoding.encode_to_numpy(text or "", disallowed_special=()), end).astype("<u2")
                for at in range(0, len(tokens), length):
                    ids.append(doc_id)
                    parts.append(at // length)
                    rows.append(tokens[at:at + length])
            yield ids, parts, rows


def write_shards(docs: DataFrame, ranks_file: str, out_dir: str, length: int = 512, per_shard: int = 65_536,
                 key: int = 1, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """Write all documents as shards under ``out_dir``; return where each sequence went.

    Shards go to ``records``, and ``index`` keeps each sequence's document.  The result has ``doc_id, part, slot, shard, record, n_tokens``.  Each text ends
    with one end-of-text id, so null and empty texts take a sequence of that
    id alone; the same id pads.  Repeated rows are written each.  An empty
    table writes no shard.  Numbering takes two passes over the input, which
    must deal its rows to partitions alike both times, as a table read from
    files does.
    """
    spark = docs.sparkSession
    with open(ranks_file, "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    source = docs.select(F.col(id_col).cast("long"), F.col(text).cast("string"))

    def number(batches):
        task, at = TaskContext.get().partitionId(), 0
        for ids, parts, rows in _sequences(ranks.value, length, batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(parts, pa.int32()), pa.array([len(r) for r in rows], pa.int32()),
                 pa.array([task] * len(ids), pa.int32()), pa.array(range(at, at + len(ids)), pa.int64())],
                ["doc_id", "part", "n_tokens", "task", "at"])
            at += len(ids)

    layout = "doc_id long, part int, n_tokens int, task int, at long"
    source.mapInArrow(number, layout).write.parquet(f"{out_dir}/index")
    index = spark.read.schema(layout).parquet(f"{out_dir}/index")
    counts = {r.task: r["count"] for r in index.groupBy("task").count().collect()}  # one row a partition
    total, first = 0, {}
    for task in sorted(counts):
        first[task], total = total, total + counts[task]

    def place(batches):
        encoding_end = _encoding(ranks.value).max_token_value
        task = TaskContext.get().partitionId()
        at, stop = first.get(task, 0), first.get(task, 0) + counts.get(task, 0)
        for ids, parts, rows in _sequences(ranks.value, length, batches):
            if at + len(ids) > stop:
                raise RuntimeError("the input changed between numbering and writing")
            slots = permute(np.arange(at, at + len(ids)), total, key)
            at += len(ids)
            block = np.full((len(rows), length), encoding_end, "<u2")
            for i, row in enumerate(rows):
                block[i, :len(row)] = row
            yield pa.RecordBatch.from_arrays(
                [pa.array(slots, pa.int64()), pa.array([r.tobytes() for r in block], pa.binary())], ["slot", "tokens"])
        if at != stop:
            raise RuntimeError("the input changed between numbering and writing")

    shard = F.floor(F.col("slot") / per_shard).cast("int")
    (source.mapInArrow(place, "slot long, tokens binary").withColumn("shard", shard)
     .repartitionById(max(1, -(-total // per_shard)), "shard").sortWithinPartitions("shard", "slot")
     .select(F.col("tokens").cast("string").alias("value"), "shard")
     .write.partitionBy("shard").option("lineSep", "\n").text(f"{out_dir}/records"))

    def locate(batches):
        for batch in batches:
            starts = np.array([first[t] for t in batch.column(3).to_pylist()], np.int64)
            slots = permute(starts + batch.column(4).to_numpy(), total, key)
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(slots)], ["doc_id", "part", "n_tokens", "slot"])
    return (index.mapInArrow(locate, "doc_id long, part int, n_tokens int, slot long")
            .select("doc_id", "part", "slot", shard.alias("shard"), (F.col("slot") % per_shard).alias("record"), "n_tokens"))


def read_records(data: bytes, length: int) -> np.ndarray:
    """The records of a shard's bytes, one row of ids each."""
    return np.frombuffer(data, np.dtype([("ids", "<u2", (length,)), ("end", "u1")]))["ids"]


def training_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every document into shards in a new shared folder; return each sequence's place."""
    out_dir = f"{checkpoint_dir(spark)}/shards-{uuid.uuid4()}"
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return write_shards(read_table(spark, tables_dir, "documents"), ranks, out_dir)
