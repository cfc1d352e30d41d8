"""Joins on a key that may hold a large share of all rows.

A shuffle sends all rows of one key to one task.  Here the rows of frequent
keys are spread over several numbered copies of the key, and the other side's
rows of those keys are repeated once per copy.  Nothing is broadcast but the
list of frequent keys, which cannot be long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import shuffle_partitions


def frequent_keys(df: DataFrame, key: str, parts: int) -> DataFrame:
    """``(key, _copies)`` for keys with more than a ``parts``-th of all rows, so at
    most ``parts`` of them; ``_copies`` brings each copy down to such a share."""
    counts = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    total = df.agg(F.count(F.lit(1)).alias("_total"))
    return counts.join(F.broadcast(total), F.col("_n") * parts > F.col("_total")).select(
        key, F.ceil(F.col("_n") * parts / F.col("_total")).cast("int").alias("_copies"))


def join_spread(many: DataFrame, few: DataFrame, key: str, spread_by: list[str], how: str = "inner",
                parts: int | None = None) -> DataFrame:
    """``many`` joined with ``few`` on ``key``, inner or left.

    ``spread_by`` are columns of ``many`` that tell its rows apart.  Null keys
    match nothing."""
    if how not in ("inner", "left"):
        raise ValueError(f"only inner and left joins can repeat the other side, not {how}")
    hot = F.broadcast(frequent_keys(many, key, parts or shuffle_partitions(many.sparkSession)))
    copies = F.coalesce("_copies", F.lit(1))
    spread = many.join(hot, key, "left").withColumn("_copy", F.pmod(F.xxhash64(*spread_by), copies).cast("int"))
    repeated = few.join(hot, key, "left").withColumn("_copy", F.explode(F.sequence(F.lit(0), copies - 1)))
    return spread.drop("_copies").join(repeated.drop("_copies"), [key, "_copy"], how).drop("_copy")
