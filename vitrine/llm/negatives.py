"""Hard negatives: for an anchor and one of its positives, the best-scoring
vectors of other labels whose score lies in a window below the positive's.

Scores are integer inner products.  Every vector keeps its angles to a few
reference directions.  By the triangle inequality on the sphere, two vectors
whose angles to a reference are s and t lie between |s - t| and s + t apart,
which bounds their cosine and, times their norms, their score.  A block of
vectors is cut into windows of one label and similar angles, and only windows
whose bounds overlap what an anchor looks for are scored.

Anchors meet all vectors in blocks: each task holds one block of each side.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.llm.arrays import run_starts
from vitrine.session import materialize, shuffle_partitions
from vitrine.sources.tables import read_table

#: Reference directions.  More of them give tighter bounds; the result does not depend on them.
REFERENCES = 16
#: Vectors of one side in a task, and the least that are worth a task of their own.
BLOCK, SMALL_BLOCK = 32_768, 4096
#: Vectors in a window, and searches scored at a time.
WINDOW, AT_ONCE = 256, 4096
_NONE = -2 ** 62


def integer_vectors(vectors: DataFrame, id_col: str, embedding: str, label: Column) -> DataFrame:
    """``(id, label, vector)`` with components ``floor(256 * x)``; rows with a null
    label or vector, or a component that is null or not finite, take no part."""
    values = F.col(embedding).cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.where(finite & label.isNotNull())
            .select(F.col(id_col).cast("long").alias("id"), label.cast("long").alias("label"),
                    F.transform(values, lambda x: F.floor(x * 256)).alias("vector")))


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists as rows, with zeros after the shorter ones."""
    sizes, flat = pc.list_value_length(column).to_numpy(), column.flatten().to_numpy()
    out = np.zeros((len(column), width), flat.dtype)
    out[np.arange(width) < sizes[:, None]] = flat
    return out


def _with_angles(vectors: DataFrame, width: int) -> DataFrame:
    """Add the angle of each vector to each reference direction."""
    def run(batches):
        directions = np.random.default_rng(0).standard_normal((width, REFERENCES))
        directions /= np.linalg.norm(directions, axis=0)
        for batch in batches:
            values = _matrix(batch.column(2), width).astype(float)
            norms = np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1)
            angles = np.arccos(np.clip(values @ directions / norms, -1, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(angles), pa.list_(pa.float64()))],
                                             ["id", "label", "vector", "angles"])
    return vectors.mapInArrow(run, "id long, label long, vector array<long>, angles array<double>")


class _Windows:
    """A block of vectors, cut into windows of one label and similar angles."""

    def __init__(self, table: pa.Table, width: int):
        ids, labels = table["id"].to_numpy(), table["label"].to_numpy()
        values, angles = (_matrix(table[c].combine_chunks(), n) for c, n in (("vector", width), ("angles", REFERENCES)))
        near = angles.argmin(axis=1)
        order = np.lexsort((angles.min(axis=1), near, labels))
        first = run_starts(labels[order])
        place = np.arange(len(ids)) - np.repeat(first, np.diff(np.append(first, len(ids))))
        self.starts = np.union1d(first, np.flatnonzero(place % WINDOW == 0))
        window = np.repeat(np.arange(len(self.starts)), np.diff(np.append(self.starts, len(ids))))
        order = order[np.lexsort((ids[order], window))]  # equal scores are taken by id
        self.ids, self.labels, self.values = ids[order], labels[order], values[order]
        norms = np.linalg.norm(self.values.astype(float), axis=1)
        self.norms = [least.reduceat(norms, self.starts) for least in (np.minimum, np.maximum)]
        self.angles = [least.reduceat(angles[order], self.starts) for least in (np.minimum, np.maximum)]

    def bounds(self, window: int, angles: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score that the window can have with each search, rounded outwards."""
        least, most = (a[window] for a in self.angles)
        apart = np.maximum(np.maximum(angles - most, least - angles).max(axis=1), 0)
        within = np.minimum(np.minimum(angles + most, 2 * np.pi - angles - least).min(axis=1), np.pi)
        short, long = (n[window] for n in self.norms)
        low, high = np.cos(within), np.cos(apart)
        slack = 1 + 1e-6 * norms * long
        return (norms * low * np.where(low > 0, short, long) - slack,
                norms * high * np.where(high > 0, long, short) + slack)


def _products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products; floating point is exact, and faster, while sums stay below 2**53."""
    if float(np.abs(left).max(initial=0)) * float(np.abs(right).max(initial=0)) * left.shape[1] < 2 ** 53:
        return (left.astype(float) @ right.astype(float).T).astype(np.int64)
    return left @ right.T


def _search(width: int, same_label: bool, limit: int):
    def run(searches, vectors):
        if not searches.num_rows or not vectors.num_rows:
            return pa.table({c: pa.array([], pa.int64()) for c in ("search", "goal", "other", "score")})
        block = _Windows(vectors, width)
        number, ids, labels = (searches[c].to_numpy() for c in ("search", "id", "label"))
        values, angles = (_matrix(searches[c].combine_chunks(), n) for c, n in (("vector", width), ("angles", REFERENCES)))
        norms = np.linalg.norm(values.astype(float), axis=1)
        goals = pc.max(pc.list_value_length(searches["lows"])).as_py()
        given = np.arange(goals) < pc.list_value_length(searches["lows"]).to_numpy()[:, None]
        lows, highs = (_matrix(searches[c].combine_chunks(), goals) for c in ("lows", "highs"))
        lows[~given], highs[~given] = 1, 0
        best, others = np.full((len(ids), goals, limit), _NONE), np.zeros((len(ids), goals, limit), np.int64)
        for window, (start, end) in enumerate(zip(block.starts, np.append(block.starts[1:], len(block.ids)))):
            least, most = block.bounds(window, angles, norms)
            wanted = (lows <= highs) & (np.maximum(lows, best[:, :, -1]) <= most[:, None]) & (highs >= least[:, None])
            chosen = np.flatnonzero(wanted.any(axis=1) & ((labels == block.labels[start]) == same_label))
            for some in np.array_split(chosen, len(chosen) // AT_ONCE + 1):
                scores = _products(values[some], block.values[start:end])
                scores[ids[some][:, None] == block.ids[start:end]] = _NONE
                for goal in range(goals):
                    fits = (scores >= lows[some, goal][:, None]) & (scores <= highs[some, goal][:, None])
                    found = np.where(fits, scores, _NONE)
                    better = np.flatnonzero(found.max(axis=1, initial=_NONE) >= np.maximum(best[some, goal, -1], _NONE + 1))
                    rows, found = some[better], found[better]
                    first = np.argsort(-found, axis=1, kind="stable")[:, :limit]
                    both = np.hstack([best[rows, goal], np.take_along_axis(found, first, 1)])
                    names = np.hstack([others[rows, goal], block.ids[start:end][first]])
                    order = np.lexsort((names, -both), axis=1)[:, :limit]
                    best[rows, goal] = np.take_along_axis(both, order, 1)
                    others[rows, goal] = np.take_along_axis(names, order, 1)
        at = np.nonzero(best > _NONE)
        return pa.table({"search": number[at[0]], "goal": at[1], "other": others[at], "score": best[at]})
    return run


def best_matches(searches: DataFrame, vectors: DataFrame, width: int, blocks: tuple[int, int], same_label: bool,
                 limit: int) -> DataFrame:
    """``(search, goal, rank, other, score)``: the first ``limit`` vectors by score, then
    id, for each goal of each search.

    A goal is a range of scores, given by ``lows`` and ``highs``; only vectors of
    the search's label count, or only those of other labels.  A vector never
    matches its own id.  ``blocks`` says into how many blocks each side is cut."""
    def dealt(rows, own, across, count, name):
        others = F.explode(F.sequence(F.lit(0), F.lit(count - 1))).alias(across)
        return rows.select("*", F.pmod(F.xxhash64(name), F.lit(own[1])).cast("int").alias(own[0]), others)
    left = dealt(searches, ("a", blocks[0]), "b", blocks[1], "search").groupBy("a", "b")
    right = dealt(vectors, ("b", blocks[1]), "a", blocks[0], "number").groupBy("a", "b")
    found = left.cogroup(right).applyInArrow(_search(width, same_label, limit), "search long, goal long, other long, score long")
    rank = F.row_number().over(Window.partitionBy("search", "goal").orderBy(F.desc("score"), "other"))
    return found.withColumn("rank", rank).where(F.col("rank") <= limit)


def hard_negatives(vectors: DataFrame, is_anchor: Column, label: Column | None = None, positives: int = 5,
                   negatives: int = 10, percent: tuple[int, int] = (30, 90), id_col: str = "vec_id",
                   embedding: str = "embedding") -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    An anchor's positives are the ``positives`` best other vectors of its label.
    For each, the ``negatives`` best vectors of other labels are returned whose
    score is within ``percent`` of the positive's.  Equal scores go by id.
    ``is_anchor`` is a condition on ``id_col``.

    Rows without a label, or with a vector that is null or has a null or
    non-finite component, take no part.  Shorter vectors count as if zeros
    followed; an empty one scores 0.  A repeated row counts again, as anchor and
    as match; rows that share an id do not match each other.  Scores must fit 64
    bits.  An empty table gives no rows; other columns are ignored.
    """
    spark = vectors.sparkSession
    whole = integer_vectors(vectors, id_col, embedding, F.col("label") if label is None else label)
    anchor = whole.select("*", F.col("id").alias(id_col)).withColumn("anchor", F.coalesce(is_anchor, F.lit(False)))
    size = anchor.agg(F.count("*").alias("n"), F.count_if("anchor").alias("anchors"), F.max(F.size("vector")).alias("width")).first()
    width, parts = max(size["width"] or 0, 1), shuffle_partitions(spark)
    blocks = (-(-size["anchors"] // BLOCK) or 1, max(-(-size["n"] // BLOCK), min(parts, -(-size["n"] // SMALL_BLOCK)), 1))
    stored = materialize(_with_angles(whole, width).withColumn("number", F.monotonically_increasing_id()))
    anchors = stored.withColumn(id_col, F.col("id")).where(is_anchor).select(  # aliased, as they meet the table they come from
        F.col("number").alias("search"), *[F.col(c).alias(c) for c in ("id", "label", "vector", "angles")])
    anything = anchors.withColumns({"lows": F.array(F.lit(_NONE + 1)), "highs": F.array(F.lit(-_NONE))})
    near = materialize(best_matches(anything, stored, width, blocks, True, positives)
                       .select("search", (F.col("rank") - 1).cast("long").alias("goal"), F.col("other").alias("positive_id"),
                               F.col("score").alias("positive_score")))
    # a negative score has no window: its lower end would lie above its upper one
    share = "positive_score div 100 * {0} + (positive_score % 100 * {0} + {1}) div 100"
    low = F.when(F.col("positive_score") < 0, 1).otherwise(F.expr(share.format(percent[0], 99)))
    high = F.when(F.col("positive_score") < 0, 0).otherwise(F.expr(share.format(percent[1], 0)))
    goals = (near.groupBy("search").agg(F.array_sort(F.collect_list(F.struct("goal", low.cast("long").alias("low"),
                                                                              high.cast("long").alias("high")))).alias("goals"))
             .select("search", F.col("goals.low").alias("lows"), F.col("goals.high").alias("highs")))
    found = best_matches(anchors.join(goals, "search"), stored, width, blocks, False, negatives)
    return (found.join(near, ["search", "goal"]).join(anchors.select("search", F.col("id").alias("anchor_id")), "search")
            .select("anchor_id", "positive_id", F.col("rank").cast("int"), F.col("other").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))


def mined_negatives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hard negatives for every hundredth vector, with every seventh label moved on by one."""
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 100 == 0, moved)
