"""Gap-free ids in a global order without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one
task.  Instead the rows are range-partitioned on the order key and sorted
within partitions; each row's position inside its partition comes from
``monotonically_increasing_id`` (whose low 33 bits count rows within the
task); per-partition counts - one small row per partition - give the
offsets by a running sum, joined back by broadcast.  The ranged data is
checkpointed first because range bounds are sampled: both passes must see
the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import in_ranges, materialize, shuffle_partitions


INTEGRAL = {"tinyint", "smallint", "int", "bigint"}


def _part(key: str, parts) -> Column:
    """Which of ``parts`` ranges of equal width between ``_ids_lo`` and ``_ids_hi`` holds the key."""
    width = (F.col("_ids_hi") - F.col("_ids_lo") + 1).cast("double")
    return F.floor((F.col(key) - F.col("_ids_lo")).cast("double") * parts / width).cast("int")


def value_buckets(df: DataFrame, groups: list[str], key: str, n: int) -> DataFrame:
    """Add ``_ids_a`` and ``_ids_b``, which deal the rows of each group to buckets in key order.

    Each group is first cut into ``n`` ranges of equal width.  A range with more
    than its share of the rows is cut again between its own least and greatest
    key, so a key far from all others does not leave them in one bucket.
    Buckets are a pure function of the data: nothing is sampled, and nothing
    needs to be materialised.
    """
    bounds = [F.min(key).alias("_ids_lo"), F.max(key).alias("_ids_hi")]
    whole = F.broadcast(df.groupBy(*groups).agg(*bounds, F.count(F.lit(1)).alias("_ids_all")))
    ranges = df.join(whole, groups) if groups else df.join(whole, how="inner", on=F.lit(True))
    ranges = ranges.withColumn("_ids_a", _part(key, n)).drop("_ids_lo", "_ids_hi")
    crowds = ranges.groupBy(*groups, "_ids_a").agg(*bounds, F.count(F.lit(1)).alias("_ids_size"))
    parts = F.ceil(F.col("_ids_size") * n / F.col("_ids_all"))
    return (ranges.join(F.broadcast(crowds), [*groups, "_ids_a"]).withColumn("_ids_b", _part(key, parts))
            .drop("_ids_lo", "_ids_hi", "_ids_all", "_ids_size"))


def _value_bucket_ids(df: DataFrame, groups: list[str], key: str, start, id_col: str, n: int) -> DataFrame:
    """Ids for an order of (small group columns..., unique integer key).

    A window per bucket (see ``value_buckets``) numbers the rows, and a running
    sum over the per-bucket counts (one row per bucket) gives the offsets.
    """
    tagged = value_buckets(df, groups, key, n)
    keys = [*groups, "_ids_a", "_ids_b"]
    counts = tagged.groupBy(*keys).agg(F.count(F.lit(1)).alias("_ids_n"))
    w = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, F.coalesce(F.sum("_ids_n").over(w), F.lit(0)).alias("_ids_off"))
    rn = F.row_number().over(Window.partitionBy(*keys).orderBy(key))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (tagged.join(F.broadcast(offsets), keys)
            .withColumn(id_col, (start_col + F.col("_ids_off") + rn - 1).cast("bigint"))
            .drop("_ids_a", "_ids_b", "_ids_off"))


def assign_ids(df: DataFrame, order: list, start=1, id_col: str = "id",
               num_partitions: int | None = None, small_groups: int = 0) -> DataFrame:
    """Add ``id_col``: ``start``, ``start + 1``, ... in ``order``.

    When the order is a unique integer column, optionally preceded by
    ``small_groups`` columns with few distinct values (such as a source
    number), ids come from value buckets with no checkpoint.  Any other
    order uses sampled range partitioning on a checkpointed copy.

    ``start`` may be an int or a one-row DataFrame column value resolved by
    the caller (for "current maximum + 1").  The order must be total (end it
    with a unique column) for the ids to be repeatable.
    """
    dtypes = dict(df.dtypes)
    if (all(isinstance(c, str) for c in order) and len(order) == small_groups + 1
            and dtypes.get(order[-1]) in INTEGRAL):
        n = num_partitions or shuffle_partitions(df.sparkSession)
        return _value_bucket_ids(df, list(order[:-1]), order[-1], start, id_col, n)
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    ranged = (in_ranges(df, order_cols, num_partitions)
              .sortWithinPartitions(*order_cols)
              .withColumn("_ids_pid", F.spark_partition_id())
              .withColumn("_ids_mono", F.monotonically_increasing_id()))
    ranged = materialize(ranged)
    counts = ranged.groupBy("_ids_pid").agg(F.count(F.lit(1)).alias("_ids_n"))
    w = Window.orderBy("_ids_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_ids_pid", F.coalesce(F.sum("_ids_n").over(w), F.lit(0)).alias("_ids_off"))
    local = F.col("_ids_mono") - F.shiftleft(F.col("_ids_pid").cast("bigint"), 33)
    start_col = start if isinstance(start, Column) else F.lit(start)
    out = (ranged.join(F.broadcast(offsets), "_ids_pid")
           .withColumn(id_col, (start_col + F.col("_ids_off") + local).cast("bigint"))
           .drop("_ids_pid", "_ids_mono", "_ids_off"))
    return out
