"""Ordered scans per key that stay balanced when one key is very hot.

"The previous row of the same key" is a sequential notion.  A window
partitioned by the key would put every row of a hot key (say a third of the
table) into one task.  Here the rows are range-partitioned on
``(key, order...)``, so a hot key is cut into several contiguous slices.
Inside a slice an ordinary window does the work; the first row of each slice
then takes its predecessor from the slices before it.  Only a slice's last key can
go on in the next slice, so one row per slice tells all that is needed, however
many keys there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.session import in_ranges, materialize


def _ranged(df: DataFrame, key: str, order: list[str], num_partitions: int | None):
    cols = [F.col(key)] + [F.col(c) for c in order]
    r = (in_ranges(df, cols, num_partitions).sortWithinPartitions(*cols)
         .withColumn("_scan_pid", F.spark_partition_id()))
    return materialize(r)


def carried_over(ranged: DataFrame, key: str, order: list[str], value: Column, name: str) -> DataFrame:
    """The last non-null ``value`` that the first key of a slice has in earlier
    slices, as ``name``; at most one row per slice of ``ranged``."""
    row = F.struct(F.col(key).alias("_key"), value.alias("_value"))
    slices = ranged.groupBy("_scan_pid").agg(
        F.min(key).alias(key), F.max_by(row, F.when(value.isNotNull(), F.struct(key, *order))).alias("_tail"))
    slices = materialize(slices)
    tails = slices.select(F.col("_scan_pid").alias("_from"), "_tail.*")
    found = slices.join(F.broadcast(tails), (F.col(key) == F.col("_key")) & (F.col("_from") < F.col("_scan_pid")))
    return found.groupBy("_scan_pid", key).agg(F.max_by("_value", "_from").alias(name))


def with_previous(df: DataFrame, key: str, order: list[str], value_cols: list[str],
                  prefix: str = "prev_", num_partitions: int | None = None) -> DataFrame:
    """Add ``prev_<c>`` for each value column: the value on the previous row
    of the same key in ``order`` (null on the key's first row), plus
    ``_is_first`` marking that first row.  ``order`` must be total."""
    r = _ranged(df, key, order, num_partitions)
    w = Window.partitionBy("_scan_pid", key).orderBy(*order)
    vals = F.struct(*[F.col(c) for c in value_cols])
    inner = r.withColumn("_scan_prev", F.lag(vals).over(w)) \
             .withColumn("_scan_rn", F.row_number().over(w))
    carry = carried_over(r, key, order, vals, "_carry")
    j = inner.join(F.broadcast(carry), ["_scan_pid", key], "left")
    prev = F.when(F.col("_scan_rn") == 1, F.col("_carry")).otherwise(F.col("_scan_prev"))
    out = j.withColumn("_scan_p", prev).withColumn("_is_first", F.col("_scan_p").isNull())
    for c in value_cols:
        out = out.withColumn(prefix + c, F.col("_scan_p")[c])
    return out.drop("_scan_pid", "_scan_prev", "_scan_rn", "_carry", "_scan_p")


def with_last_non_null(df: DataFrame, key: str, order: list[str], value_col: str,
                       out_col: str, num_partitions: int | None = None) -> DataFrame:
    """Add ``out_col``: the last non-null ``value_col`` of the same key at or
    before each row in ``order`` (an as-of lookup within the key)."""
    r = _ranged(df, key, order, num_partitions)
    w = (Window.partitionBy("_scan_pid", key).orderBy(*order)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    inner = r.withColumn("_scan_in", F.last(F.col(value_col), ignorenulls=True).over(w))
    carry = carried_over(r, key, order, F.col(value_col), "_carry")
    out = inner.join(F.broadcast(carry), ["_scan_pid", key], "left")
    return (out.withColumn(out_col, F.coalesce(F.col("_scan_in"), F.col("_carry")))
            .drop("_scan_pid", "_scan_in", "_carry"))
