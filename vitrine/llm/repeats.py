"""Removal of passages that an earlier document already has.

Every window of ``width`` consecutive words gets a Rabin-Karp hash.  A window
is repeated when the same words also start in a document with a smaller id;
overlapping repeated windows merge into maximal intervals, whose words go.

Neighbouring windows are not shuffled one by one.  Each has an anchor, the
least hash of the short word runs within it, which depends on its words alone.
Windows that share an anchor travel as one row, so there is about one row for
every twenty words, however large the corpus, and equal windows meet in the
same partition.  Windows repeated within one task's input are settled there,
so a passage that millions of documents share arrives once per task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.arrays import run_starts
from vitrine.llm.text import sha256_text
from vitrine.session import shuffle_partitions
from vitrine.sources.tables import read_table

WIDTH = 50
#: Words in the runs that serve as anchors.
ANCHOR = 8
#: Windows gathered before a task settles and sends them.
GATHERED = 1_000_000
#: Words of a text hashed at a time.
SLICE = 1 << 20
#: Bytes kept of a window's hash; windows are compared only below a common 64-bit anchor.
KEPT = 6
_BASE = 0x9E3779B97F4A7C15 | 1
_ROWS = "place long, doc_id long, text_id long, start int, size int, hashes binary"
_SPANS = "doc_id long, text_id long, start int, size int"


def _powers(base: int, count: int) -> np.ndarray:
    out = np.full(count, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = (_powers(b, SLICE) for b in (_BASE, pow(_BASE, -1, 1 << 64)))


def rolling(words: np.ndarray, width: int) -> np.ndarray:
    """Rabin-Karp hashes, modulo 2**64, of all runs of ``width`` word hashes."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(words * _UP[:len(words)], dtype=np.uint64)])
    return (sums[width:] - sums[:-width]) * _DOWN[:len(words) - width + 1]


def word_hashes(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def _windows(words: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and anchor of each window; ``words`` has at least ``width``."""
    short = min(ANCHOR, width)
    runs = rolling(words, short)
    runs = (runs ^ runs >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    anchors = np.lib.stride_tricks.sliding_window_view(runs, width - short + 1).min(axis=1)
    return rolling(words, width), anchors


def _repeated(doc: np.ndarray, *same: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Marks of the entries that equal one of a smaller document in all of
    ``same``, and of one entry for each distinct content."""
    order = np.lexsort((doc, *same))
    first = run_starts(*(s[order] for s in same))
    least = np.repeat(doc[order][first], np.diff(np.append(first, len(doc))))
    later, least_one = np.zeros(len(doc), bool), np.zeros(len(doc), bool)
    later[order] = doc[order] > least
    least_one[order[first]] = True
    return later, least_one


def _as_rows(texts: list[tuple[int, int]], parts: list[tuple[int, int, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    """Settle the gathered windows among themselves and pack the rest by anchor."""
    sizes = [len(hashes) for _, _, hashes, _ in parts]
    text = np.repeat([p[0] for p in parts], sizes)
    start = np.concatenate([np.arange(p[1], p[1] + n) for p, n in zip(parts, sizes)])
    hashes, anchors = (np.concatenate([p[i] for p in parts]) for i in (2, 3))
    doc_ids, text_ids = np.array(texts, np.int64).T
    later, _ = _repeated(doc_ids[text], hashes, anchors)
    # settled windows have no content to compare: they go wherever their text sends them
    place = np.where(later, text_ids[text].view(np.uint64), anchors)
    first = run_starts(text, start - np.arange(len(start)), place, later)
    size = np.diff(np.append(first, len(start)))
    content = hashes[~later].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :KEPT].tobytes()
    ends = np.concatenate([[0], np.cumsum(np.where(later[first], 0, size))]) * KEPT
    packed = pa.Array.from_buffers(pa.binary(), len(first), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(content)])
    return pa.RecordBatch.from_arrays(
        [pa.array(place[first].view(np.int64)), pa.array(doc_ids[text[first]]), pa.array(text_ids[text[first]]),
         pa.array(start[first].astype(np.int32)), pa.array(size.astype(np.int32)), packed],
        ["place", "doc_id", "text_id", "start", "size", "hashes"])


def _hash_windows(width: int):
    def run(batches):
        texts, parts, gathered = [], [], 0
        for batch in batches:
            for doc_id, text_id, text in zip(*(batch.column(i).to_pylist() for i in range(3))):
                words = text.split()
                for at in range(0, len(words) - width + 1, SLICE - width + 1):
                    part = word_hashes(words[at:at + SLICE])
                    parts.append((len(texts), at, *_windows(part, width)))
                    gathered += len(part)
                texts.append((doc_id, text_id))
                if gathered >= GATHERED:
                    yield _as_rows(texts, parts)
                    texts, parts, gathered = [], [], 0
        if parts:
            yield _as_rows(texts, parts)
    return run


def _compare(batches):
    """Repeated windows among rows sorted by place and document.  The place
    that a batch ends in may go on in the next: its contents stay known."""
    known = (np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    for batch in batches:
        if not batch.num_rows:
            continue
        place, doc, text, start, size = (batch.column(i).to_numpy() for i in range(5))
        packed = batch.column(5)
        lengths = pc.binary_length(packed).to_numpy() // KEPT
        content = np.zeros((lengths.sum(), 8), np.uint8)
        content[:, :KEPT] = np.frombuffer(b"".join(packed.to_pylist()), np.uint8).reshape(-1, KEPT)
        row = np.repeat(np.arange(len(place)), lengths)
        first = np.cumsum(lengths) - lengths
        at = start[row] + np.arange(len(row)) - first[row]
        old = len(known[0])
        hashes, places, docs = (np.concatenate(x) for x in zip(known, (content.view("<u8").ravel(), place[row], doc[row])))
        later, least = _repeated(docs, hashes, places)
        last = least & (places == place[-1])
        known = (hashes[last], places[last], docs[last])
        hit = np.flatnonzero(later[old:])
        joined = run_starts(row[hit], at[hit] - np.arange(len(hit)))
        settled = np.flatnonzero(lengths == 0)
        rows = np.concatenate([row[hit[joined]], settled])
        yield pa.RecordBatch.from_arrays(
            [pa.array(doc[rows]), pa.array(text[rows]),
             pa.array(np.concatenate([at[hit[joined]], start[settled]]).astype(np.int32)),
             pa.array(np.concatenate([np.diff(np.append(joined, len(hit))), size[settled]]).astype(np.int32))],
            ["doc_id", "text_id", "start", "size"])


def _with_text_id(docs: DataFrame, id_col: str, text: str) -> DataFrame:
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(F.col(text).cast("string")).alias("text_id"),
                       F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("text"))


def repeated_windows(docs: DataFrame, id_col: str = "doc_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """``(doc_id, text_id, start, size)``: ``size`` successive windows, the first
    at word ``start``, that also start in a document with a smaller id."""
    source = _with_text_id(docs, id_col, text).where("doc_id is not null")
    rows = source.mapInArrow(_hash_windows(width), _ROWS)
    dealt = (rows.repartition(shuffle_partitions(docs.sparkSession), "place")
             .sortWithinPartitions("place", "doc_id"))
    return dealt.mapInArrow(_compare, _SPANS)


def _remove(width: int):
    def run(batches):
        for batch in batches:
            kept, counts, removed = [], [], []
            for text, spans in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                words = text.split()
                gone = np.zeros(len(words) + 1, np.int32)
                if spans:
                    starts, sizes = np.array([(s["start"], s["size"]) for s in spans]).T
                    np.add.at(gone, starts, 1)
                    np.add.at(gone, starts + sizes + width - 1, -1)
                stays = np.cumsum(gone[:-1]) == 0
                kept.append(b" ".join(words if stays.all() else [words[i] for i in np.flatnonzero(stays)]))
                counts.append(len(words))
                removed.append(len(words) - int(stays.sum()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(kept, pa.binary()).view(pa.string()), pa.array(counts, pa.int64()),
                 pa.array(removed, pa.int64())], ["doc_id", "kept_text", "n_words", "n_removed"])
    return run


def remove_repeats(docs: DataFrame, id_col: str = "doc_id", text: str = "text", width: int = WIDTH) -> DataFrame:
    """``(doc_id, kept_text, n_words, n_removed)`` for every row of ``docs``.

    ``kept_text`` has the words that stay, joined by one space.  Words are
    whatever stands between ASCII white space, unchanged.  Texts shorter than
    ``width`` words lose none; null, empty and blank texts have no words.  Rows
    that share an id do not count as repeats of each other, only as repeats of
    smaller ids; a row with a null id keeps all its words and takes none from
    others.  An empty table gives an empty one.  Other columns are ignored.
    """
    spans = (repeated_windows(docs, id_col, text, width).groupBy("doc_id", "text_id")
             .agg(F.collect_list(F.struct("start", "size")).alias("spans")))
    source = _with_text_id(docs, id_col, text)
    joined = source.join(spans, ["doc_id", "text_id"], "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(_remove(width), "doc_id long, kept_text string, n_words long, n_removed long")


def substring_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every document, how many repeat an earlier document, and a digest of the rest."""
    cleaned = remove_repeats(read_table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_words", "n_removed", sha256_text(F.col("kept_text")).alias("kept_sha256"))
