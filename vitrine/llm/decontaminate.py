"""Benchmark passages inside documents, found by winnowing.

A passage counts when ``window`` consecutive words of a benchmark item occur
in a document.  Of every ``window`` words the smallest hash of its
``gram``-word runs is kept, in items and documents alike, so any shared
passage shares a kept hash.  Joining the kept hashes leaves few documents;
in these each hit is extended to whole windows and verified.  An item shorter
than the window has no guaranteed hash, so its whole text is looked for.
Everything is DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text import lower_ascii, pinned, sha256_text
from vitrine.session import materialize
from vitrine.sources.tables import read_table

WINDOW, GRAM = 13, 5
#: Rows of two or three numbers that a broadcast may hold; larger sides are shuffled.
BROADCAST_ROWS = 500_000
_GAPS = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


def _words(text: Column) -> Column:
    return F.array_remove(F.split(lower_ascii(F.coalesce(text, F.lit(""))), _GAPS), "")


def _runs(words: Column, width: int) -> Column:
    """The hash of each run of ``width`` words; none if there are fewer words."""
    hashes = F.transform(words, lambda w, i: F.xxhash64(F.lit(width), w, *[F.get(words, i + k) for k in range(1, width)]))
    return F.slice(hashes, 1, F.greatest(F.size(words) - (width - 1), F.lit(0)))


def _kept(grams: Column) -> Column:
    """The smallest hash in every ``WINDOW`` words, once each."""
    width = WINDOW - GRAM + 1
    smallest = F.transform(grams, lambda _, i: F.when(i <= F.size(grams) - width, F.array_min(F.slice(grams, i + 1, width))))
    return F.array_distinct(F.array_compact(smallest))


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def benchmark_hits(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``(key, n_hit, item_ids)`` for documents ``(key, text)`` that hold a window of ``items``.

    ``items`` are ``(item_id, text)``; ``item_ids`` are strings in string order.
    """
    items = materialize(items.select(F.col("item_id").cast("string"), pinned(_words(F.col("text"))).alias("w")).where("size(w) > 0"))
    widths = sorted(r[0] for r in items.select(F.least(F.size("w"), F.lit(WINDOW))).distinct().collect())
    short = [w for w in widths if w < WINDOW]

    def fingerprints(df: DataFrame, whole_only: bool) -> DataFrame:
        """Kept hashes, and for short items the hashes of runs as long as the item."""
        df = df.withColumn("g", pinned(_runs(F.col("w"), GRAM))) if WINDOW in widths else df.withColumn(
            "g", F.array().cast("array<bigint>"))
        exact = [F.when(F.size("w") == n, _runs(F.col("w"), n)).otherwise(F.array().cast("array<bigint>"))
                 if whole_only else F.array_distinct(_runs(F.col("w"), n)) for n in short]
        return df.withColumn("f", pinned(F.concat(_kept(F.col("g")), *exact)))

    known = materialize(fingerprints(items, True).select(F.explode("f").alias("f")).distinct())
    found = (fingerprints(docs.select("key", pinned(_words(F.col("text"))).alias("w")), False)
             .select("key", F.explode("f").alias("f")).join(_small(known), "f", "left_semi").select("key"))
    suspects = materialize(found.distinct())

    def windows(df: DataFrame, of_items: bool) -> DataFrame:
        """One row for each run that can be a whole window."""
        def tagged(n: int) -> Column:
            runs = _runs(F.col("w"), n)
            runs = F.when(F.size("w") == n, runs) if of_items and n < WINDOW else runs
            return F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("start"), F.lit(n).alias("width")))
        runs = [tagged(n) for n in widths]
        runs = [F.coalesce(r, F.array().cast("array<struct<h:bigint,start:int,width:int>>")) for r in runs]
        runs = F.concat(*runs) if runs else F.array().cast("array<struct<h:bigint,start:int,width:int>>")
        return df.withColumn("w", pinned(runs)).withColumn("r", F.explode("w")).drop("w")

    item_windows = materialize(windows(items, True).select("item_id", F.col("r.h").alias("h")).distinct())
    checked = windows(docs.join(_small(suspects), "key", "left_semi").select("key", pinned(_words(F.col("text"))).alias("w")), False)
    hits = checked.select("key", "r.*").join(_small(item_windows), "h")

    def cover(acc, x):
        end = F.greatest(acc["end"], x["start"] + x["width"])
        return F.struct((acc["n"] + end - F.greatest(acc["end"], F.least(x["start"], end))).alias("n"), end.alias("end"))
    spans = F.sort_array(F.collect_set(F.struct("start", "width")))
    return (hits.groupBy("key").agg(spans.alias("spans"), F.sort_array(F.collect_set("item_id")).alias("item_ids"))
            .select("key", F.aggregate("spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), cover,
                                       lambda a: a["n"]).cast("long").alias("n_hit"), "item_ids"))


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.withColumn("_key_", F.xxhash64("doc_id", "text"))


def contamination(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``doc_id, n_words, n_hit, item_ids, contaminated`` for every row of ``docs``.

    A document is contaminated when at least a twentieth of its words lie in
    benchmark windows.  Null and wordless texts, in either table, match
    nothing; repeated rows get equal results; empty tables are fine.
    """
    docs = _keyed(docs.select("doc_id", "text"))
    hits = materialize(benchmark_hits(docs.select(F.col("_key_").alias("key"), "text"), items))
    n_words = F.size(_words(F.col("text"))).cast("long")
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    return (docs.select("doc_id", "_key_", n_words.alias("n_words"))
            .join(_small(hits), F.col("_key_") == F.col("key"), "left")
            .select("doc_id", "n_words", n_hit.alias("n_hit"),
                    F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
                    ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated")))


def drop_contaminated(docs: DataFrame, items: DataFrame) -> DataFrame:
    """``docs`` without contaminated documents."""
    hits = materialize(benchmark_hits(_keyed(docs).select(F.col("_key_").alias("key"), "text"), items))
    hits = hits.select(F.col("key").alias("_hit_key_"), F.col("n_hit").alias("_n_hit_"))
    joined = _keyed(docs).join(_small(hits), F.col("_key_") == F.col("_hit_key_"), "left")
    clean = F.when(F.col("_n_hit_").isNull(), True).otherwise(20 * F.col("_n_hit_") < F.size(_words(F.col("text"))))
    return joined.where(clean).drop("_key_", "_hit_key_", "_n_hit_")


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words and items found in every document."""
    found = contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        sha256_text(F.array_join("item_ids", ",")).alias("items_sha256"), "contaminated")
