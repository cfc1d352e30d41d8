"""Top-k rows per group without routing a whole hot group through one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SALT_BUCKETS = 64


def top_k_per_group(df: DataFrame, group_cols: list[str], order_cols: list, k: int,
                    rank_col: str = "rank", salt_col: str | None = None) -> DataFrame:
    """The first ``k`` rows of each group in ``order_cols``, ranked 1..k.

    Two stages: rows are first ranked within (group, salt) sub-groups, where
    the salt spreads a hot group over many tasks, and only each sub-group's
    top k survive; the survivors (at most ``k * SALT_BUCKETS`` per group)
    are ranked again.  ``order_cols`` must give a total order.
    """
    salt = F.pmod(F.xxhash64(F.col(salt_col) if salt_col else F.struct(*[F.col(c) for c in df.columns])),
                  F.lit(SALT_BUCKETS))
    salted = df.withColumn("_salt", salt)
    w1 = Window.partitionBy(*group_cols, "_salt").orderBy(*order_cols)
    stage1 = salted.withColumn("_r1", F.row_number().over(w1)).where(F.col("_r1") <= k).drop("_r1", "_salt")
    w2 = Window.partitionBy(*group_cols).orderBy(*order_cols)
    return stage1.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)
