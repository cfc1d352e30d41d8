"""De-duplication by aggregation, never by an arbitrary survivor.

All survivors are chosen by an explicit order column (``_seq`` by default)
with ``min_by``/``max_by`` aggregates.  Aggregates combine partially on the
map side, so a key holding a large share of the rows does not end up as one
huge task the way a window partition would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import strip


def _struct_of(df: DataFrame, exclude=()):
    return F.struct(*[F.col(c) for c in df.columns if c not in exclude])


def exact_duplicates(df: DataFrame, order_col: str = "_seq", cols: list[str] | None = None) -> DataFrame:
    """Every row plus ``kept_seq``: the smallest order value among rows equal
    to it in ``cols`` (default all but the order column), nulls equal."""
    cols = cols or [c for c in df.columns if c != order_col]
    keep = df.groupBy(*cols).agg(F.min(order_col).alias("kept_seq"))
    keep = keep.select(*[F.col(c).alias(f"_k_{i}") for i, c in enumerate(cols)], "kept_seq")
    cond = [F.col(c).eqNullSafe(F.col(f"_k_{i}")) for i, c in enumerate(cols)]
    return df.join(keep, cond, "inner").select(*df.columns, "kept_seq")


def dedup_exact(df: DataFrame, order_col: str = "_seq", cols: list[str] | None = None) -> DataFrame:
    """Keep the first row (by ``order_col``) of each group of equal rows."""
    cols = cols or [c for c in df.columns if c != order_col]
    return df.groupBy(*cols).agg(F.min(order_col).alias(order_col)).select(*df.columns)


def first_by_key(df: DataFrame, key, order_col: str = "_seq", keep: str = "first") -> DataFrame:
    """One row per key: the first (or last) by ``order_col``.  ``key`` may be a
    column name or an expression; it is grouped as ``_key``."""
    kcol = F.col(key) if isinstance(key, str) else key
    pick = F.min_by if keep == "first" else F.max_by
    rec = _struct_of(df)
    out = (df.withColumn("_key", kcol).groupBy("_key")
           .agg(pick(rec, F.col(order_col)).alias("_r")))
    return out.select("_r.*")


def stripped_key(c: str):
    return strip(F.col(c))


def drop_dominated(df: DataFrame, keys: list[str], time_col: str, tie_col: str) -> DataFrame:
    """Delete a row when another row with the same keys is strictly earlier,
    or equally early with a smaller ``tie_col``.  Comparisons with null are
    not true, so rows with a null time and full ties survive; repeats stay.

    Written as an aggregate rather than a self-join: a row is dominated iff
    its time exceeds the group's minimum time, or equals it while its
    tie value exceeds the smallest tie value among the rows at that minimum.
    """
    mins = df.groupBy(*keys).agg(F.min(time_col).alias("_t0"))
    at_min = (df.join(mins, keys).where(F.col(time_col) == F.col("_t0"))
              .groupBy(*keys).agg(F.min(tie_col).alias("_g0")))
    j = df.join(mins, keys, "left").join(at_min, keys, "left")
    t, t0, g, g0 = F.col(time_col), F.col("_t0"), F.col(tie_col), F.col("_g0")
    dominated = F.coalesce(t > t0, F.lit(False)) | F.coalesce((t == t0) & (g > g0), F.lit(False))
    return j.where(~dominated).select(*df.columns)
