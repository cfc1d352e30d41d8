"""Collocations: phrases of two or three words that occur far more often
together than their parts would suggest.

Each task counts phrases in a HAT-trie.  Its upper part is a shallow trie
over word ids; below hang hash containers that map the rest of a phrase to
its count.  A container that grows too large bursts: it is split by its next
word.  When the trie as a whole is full, its subtrees are written out as
sorted runs, one for each prefix partition, and counting starts anew.  The
runs of a partition are merged, after which every phrase that starts with the
same two words has its exact count in one place.
"""

from __future__ import annotations

from collections import defaultdict
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.arrays import run_starts
from vitrine.operators.topk import top_k_per_group
from vitrine.session import materialize, shuffle_partitions
from vitrine.sources.tables import read_table

#: Phrases in a trie before its subtrees are written out.
FULL = 1_000_000
#: Entries of a container before it is split by its next word.
BURST = 8192
#: Bytes of text split, and words counted, at a time.
SLICE, AT_ONCE = 1 << 20, 1 << 17
_BREAK = b"."
#: Lower-cases A to Z; a tab becomes a space, and the marks that end a piece become full stops.
_PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t,;:!?\n\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz .........")
_LOW = (1 << 32) - 1
_RUN = {"lang": pa.string(), "part": pa.int32(), "words": pa.binary(), "first": pa.list_(pa.int32()),
        "second": pa.list_(pa.int32()), "third": pa.list_(pa.int32()), "times": pa.list_(pa.int64())}
_RUNS = ("lang string, part int, words binary, first array<int>, second array<int>, third array<int>, "
         "times array<long>")
_COUNTS = "lang string, size int, phrase binary, times long"


class Vocabulary(dict):
    """Word to id, from 1; the mark between pieces is 0."""

    def __init__(self):
        super().__init__({_BREAK: 0})

    def __missing__(self, word: bytes) -> int:
        return self.setdefault(word, len(self))


class PhraseTrie:
    """Counts of single words and of runs of two and three.

    A phrase of two words is the start of one of three, whose third id is 0
    where a piece ends."""

    def __init__(self):
        self.vocabulary = Vocabulary()
        self.boxes: defaultdict[int, dict[int, int]] = defaultdict(dict)
        self.single = np.zeros(1, np.int64)
        self.burst = np.zeros(1, bool)
        self.waiting: list[int] = []
        self.held = 0

    def read(self, text: bytes) -> None:
        """Count the phrases of one text."""
        for part in _slices(text.translate(_PLAIN)):
            self.waiting += map(self.vocabulary.__getitem__, part.replace(_BREAK, b" . ").split())
            if len(self.waiting) > AT_ONCE:
                self.count()
        self.waiting += (0, 0)

    def __len__(self) -> int:
        return self.held + len(self.waiting)

    def count(self) -> None:
        """Count the phrases that start anywhere but at the last two words read."""
        ids, more = np.array(self.waiting, np.int64), len(self.vocabulary) - len(self.single)
        self.single, self.burst = np.pad(self.single, (0, more)), np.pad(self.burst, (0, more))
        first, second, third = ids[:-2], ids[1:-1], ids[2:]
        self.single += np.bincount(first, minlength=len(self.single))
        pair = (first > 0) & (second > 0)
        first, second, third = first[pair], second[pair], third[pair]
        split, boxes = self.burst[first], self.boxes
        top, rest = np.where(split, first << 32 | second, first), np.where(split, third, second << 32 | third)
        for name, key in zip(top.tolist(), rest.tolist()):
            box = boxes[name]
            box[key] = box.get(key, 0) + 1
        for name in [n for n, box in boxes.items() if len(box) > BURST and n >> 32 == 0]:
            self.burst[name] = True
            for key, times in boxes.pop(name).items():
                boxes[name << 32 | key >> 32][key & _LOW] = times
        self.held = len(self.vocabulary) + sum(map(len, boxes.values()))
        self.waiting = self.waiting[-2:]

    def entries(self) -> tuple[np.ndarray, ...]:
        """First, second and third word id and count of everything in the trie."""
        boxes = self.boxes.values()
        top = np.repeat(np.fromiter(self.boxes, np.int64, len(boxes)), np.fromiter(map(len, boxes), np.int64, len(boxes)))
        rest = np.fromiter(chain.from_iterable(boxes), np.int64, len(top))
        times = np.fromiter(chain.from_iterable(b.values() for b in boxes), np.int64, len(top))
        self.single[0] = 0
        words, split = np.flatnonzero(self.single), top >> 32 > 0
        none = np.zeros(len(words), np.int64)
        return (np.concatenate([words, np.where(split, top >> 32, top)]),
                np.concatenate([none, np.where(split, top & _LOW, rest >> 32)]),
                np.concatenate([none, rest & _LOW]), np.concatenate([self.single[words], times]))


def _slices(text: bytes):
    """``text`` in slices that end at a space or a full stop."""
    start = 0
    while len(text) - start > SLICE:
        cut = max(text.rfind(mark, start, start + SLICE) for mark in (b" ", _BREAK))
        if cut < 0:  # within a very long word
            cut = min((at for mark in (b" ", _BREAK) if (at := text.find(mark, start)) >= 0), default=len(text))
        yield text[start:cut + 1]
        start = cut + 1
    yield text[start:]


def _sorted_runs(lang: str, trie: PhraseTrie, parts: int):
    """The trie's subtrees, one sorted run for each prefix partition they belong to."""
    trie.count()
    words = np.array([b"", *list(trie.vocabulary)[1:]], object)  # the empty word stands for none
    marks = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    first, second, third, times = trie.entries()
    part = ((marks[first] * np.uint64(31) ^ marks[second]) % np.uint64(parts)).astype(np.int32)
    order = np.lexsort((third, second, first, part))
    first, second, third, times, part = (c[order] for c in (first, second, third, times, part))
    cuts = np.append(run_starts(part), len(part))
    for start, end in zip(cuts[:-1], cuts[1:]):
        used, ids = np.unique(np.concatenate([c[start:end] for c in (first, second, third)]), return_inverse=True)
        row = (lang, part[start], b" ".join(words[used]), *ids.reshape(3, -1).astype(np.int32), times[start:end])
        yield pa.RecordBatch.from_arrays([pa.array([value], kind) for value, kind in zip(row, _RUN.values())], list(_RUN))


def _count(parts: int):
    def run(batches):
        tries: dict[str, PhraseTrie] = {}
        held = 0
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                trie = tries.setdefault(lang, PhraseTrie())
                held -= len(trie)
                trie.read(text)
                held += len(trie)
                if held > FULL:
                    for lang, trie in tries.items():
                        yield from _sorted_runs(lang, trie, parts)
                    tries, held = {}, 0
        for lang, trie in tries.items():
            yield from _sorted_runs(lang, trie, parts)
    return run


def _merge(min_count: int):
    """Add up the runs of one prefix partition; keep phrases that are frequent enough."""
    def run(key, table):
        table = table.combine_chunks()
        columns = {name: table[name].chunk(0) for name in list(_RUN)[2:]}
        words = pc.split_pattern(columns["words"], " ")
        coded = words.flatten().dictionary_encode()
        names, ids = coded.dictionary, coded.indices.to_numpy()
        none = pc.index(names, pa.scalar(b"", pa.binary())).as_py()
        sizes = pc.list_value_length(words).to_numpy()
        begin = np.repeat(np.cumsum(sizes) - sizes, pc.list_value_length(columns["times"]).to_numpy())
        first, second, third = (ids[begin + columns[c].flatten().to_numpy()] for c in ("first", "second", "third"))
        order = np.lexsort((third, second, first))
        first, second, third = first[order], second[order], third[order]
        times = columns["times"].flatten().to_numpy()[order]
        out = [(0, names.take(pa.array([none])), np.array([times[second == none].sum()]))]
        for size, same in ((1, (first, second)), (2, (first, second)), (3, (first, second, third))):
            starts = run_starts(*same)
            total = np.add.reduceat(times, starts)
            whole = (second[starts] == none) if size == 1 else (same[-1][starts] != none) & (second[starts] != none)
            kept = whole & (total >= min_count)
            words = [names.take(pa.array(c[starts[kept]])) for c in (first, second, third)[:size]]
            out.append((size, pc.binary_join_element_wise(*words, pa.scalar(b" ", pa.binary())), total[kept]))
        return pa.table({
            "lang": pa.array([key[0].as_py()] * sum(len(o[2]) for o in out), pa.string()),
            "size": np.concatenate([np.full(len(o[2]), o[0], np.int32) for o in out]),
            "phrase": pa.chunked_array([o[1] for o in out], pa.binary()),
            "times": np.concatenate([o[2] for o in out]).astype(np.int64)})
    return run


def count_phrases(docs: DataFrame, min_count: int = 10, lang: str = "lang", text: str = "text") -> DataFrame:
    """``(lang, size, phrase, times)``: exact counts of all phrases of one to three
    words found at least ``min_count`` times, and of all words together as
    parts to be added up under size 0."""
    source = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                         F.coalesce(F.col(text).cast("string"), F.lit("")).cast("binary").alias("text"))
    runs = source.mapInArrow(_count(shuffle_partitions(docs.sparkSession)), _RUNS)
    counts = runs.groupBy("lang", "part").applyInArrow(_merge(min_count), _COUNTS)
    return counts.withColumn("phrase", F.col("phrase").cast("string"))


def collocations(docs: DataFrame, min_count: int = 10, absorbed_percent: int = 50, limit: int = 2000,
                 lang: str = "lang", text: str = "text") -> DataFrame:
    """``(lang, rank, phrase, a, l, r, n, score)``: the strongest phrases of each language.

    A phrase occurs ``a`` times.  Of its cuts into two parts, which occur ``l``
    and ``r`` times, the one with the lowest ``a * a / (l * r)`` counts; the
    score is a million times that, rounded down.  ``n`` is the language's number
    of words.  A phrase goes if a longer one that holds it is found at least
    ``absorbed_percent`` percent as often.  Equal scores rank by ``a``, then by
    the phrase's bytes.

    Phrases do not cross ``. , ; : ! ?`` or line breaks; A to Z count as lower
    case.  A null language is ``und``; null and empty texts have no words;
    repeated rows count each; an empty table gives no rows; other columns are
    ignored.
    """
    counts = materialize(count_phrases(docs, min_count, lang, text))
    known = counts.where("size > 0").select("lang", "phrase", "times")
    words = F.split("phrase", " ")
    cuts = (counts.where("size > 1").select("lang", "size", "phrase", F.col("times").alias("a"), words.alias("words"))
            .withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("size") - 1))))
    part = F.array_join(F.slice("words", F.lit(1), F.col("cut")), " ")
    rest = F.array_join(F.slice("words", F.col("cut") + 1, F.col("size")), " ")
    sides = (cuts.withColumns({"left": part, "right": rest})
             .join(known.select("lang", F.col("phrase").alias("left"), F.col("times").alias("l")), ["lang", "left"])
             .join(known.select("lang", F.col("phrase").alias("right"), F.col("times").alias("r")), ["lang", "right"]))
    exact = {c: F.col(c).cast("decimal(15,0)") for c in "alr"}
    sides = sides.withColumn("score", F.call_function("div", exact["a"] * exact["a"] * F.lit(1_000_000).cast("decimal(7,0)"),
                                                      exact["l"] * exact["r"]))
    scored = (sides.groupBy("lang", "phrase", "size", "a").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best"))
              .select("lang", "phrase", "size", "a", "best.l", "best.r", "best.score"))
    within = F.array(*[F.array_join(F.slice(words, i, 2), " ") for i in (1, 2)])
    longer = (counts.where("size = 3").select("lang", F.explode(within).alias("phrase"), "times")
              .groupBy("lang", "phrase").agg(F.max("times").alias("longest")))
    free = scored.join(longer, ["lang", "phrase"], "left").where(
        F.col("longest").isNull() | (100 * F.col("longest") < absorbed_percent * F.col("a")))
    first = top_k_per_group(free.drop("longest", "size"), ["lang"], [F.desc("score"), F.desc("a"), "phrase"], limit,
                            salt_col="phrase")
    totals = counts.where("size = 0").groupBy("lang").agg(F.sum("times").alias("n"))
    return first.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest phrases of each language over all documents."""
    return collocations(read_table(spark, tables_dir, "documents"))
