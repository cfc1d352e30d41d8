"""Ordered cleaning steps that record which step removed each row.

A cleaning profile is a list of steps.  Running it does not drop rows; it
adds ``_drop_step``: the number of the first step the row fails (null for
rows that survive).  The cleaned table and the funnel report are then two
cheap views of the same annotated frame, so their counts always agree.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vitrine.functions.text import is_blank


@dataclass
class Step:
    name: str
    fails: Callable[[], Column] | None = None          # predicate step
    first_by: Callable[[], Column] | None = None       # keep first row per key
    prepare: Callable[[DataFrame], DataFrame] | None = None
    kinds: list = field(default_factory=list)


def exact_duplicates_step() -> Step:
    """Drop rows equal to an earlier row in all raw (unstripped) columns."""
    return Step("exact_duplicates", kinds=["exact"])


def run_steps(df: DataFrame, steps: list[Step], order_col: str = "_seq") -> DataFrame:
    """Add one boolean failure column per step and ``_drop_step``, the first
    failed step.  Flags are independent columns so the plan stays linear in
    the number of steps; key steps only consider rows that passed all
    earlier steps."""
    raw_cols = [c for c in df.columns if c != order_col]
    out = df
    flags: list[str] = []
    for i, step in enumerate(steps, start=1):
        if step.prepare is not None:
            out = step.prepare(out)
        flag = f"_fail{i}"
        alive = ~F.greatest(*[F.col(f) for f in flags]) if len(flags) > 1 else (
            ~F.col(flags[0]) if flags else F.lit(True))
        if "exact" in step.kinds or step.first_by is not None:
            if "exact" in step.kinds:
                # first row of every group equal in all raw columns (nulls equal)
                keep = df.groupBy(*raw_cols).agg(F.min(order_col).alias("_keep_seq"))
            else:
                keyed = out.where(alive).withColumn("_step_key", step.first_by())
                keep = (keyed.where(~is_blank(F.col("_step_key")))
                        .groupBy("_step_key").agg(F.min(order_col).alias("_keep_seq")))
            keep = keep.select("_keep_seq")
            out = (out.join(keep, out[order_col] == keep["_keep_seq"], "left")
                   .withColumn(flag, F.col("_keep_seq").isNull()).drop("_keep_seq"))
        else:
            out = out.withColumn(flag, F.coalesce(step.fails(), F.lit(True)))
        flags.append(flag)
    drop = None
    for i, f in enumerate(flags, start=1):
        drop = F.when(F.col(f), F.lit(i)) if drop is None else drop.when(F.col(f), F.lit(i))
    return out.withColumn("_drop_step", drop.cast("int")).drop(*flags)


def funnel(annotated: DataFrame, steps: list[Step], source: str, cleaned: DataFrame | None = None,
           id_col: str = "id") -> DataFrame:
    """Rows left and removed after each step (step 0 is the input), plus the
    cleaned table's id range on every row.  Everything after the first
    aggregate works on a table with one row per step."""
    spark = annotated.sparkSession
    counts = annotated.groupBy("_drop_step").agg(F.count(F.lit(1)).alias("n"))
    names = spark.createDataFrame(
        [(0, "input")] + [(i, s.name) for i, s in enumerate(steps, start=1)],
        "step int, step_name string")
    total = counts.agg(F.sum("n").alias("total"))
    removed = counts.where(F.col("_drop_step").isNotNull()).select(F.col("_drop_step").alias("step"), "n")
    if cleaned is not None:
        rng = cleaned.agg(F.min(id_col).alias("first_id"), F.max(id_col).alias("last_id"))
    else:
        rng = spark.createDataFrame([(None, None)], "first_id bigint, last_id bigint")
    one = F.lit(1).alias("_one")
    t = (names.join(removed, "step", "left").select("*", one)
         .join(F.broadcast(total.select("*", one)), "_one")
         .join(F.broadcast(rng.select("*", one)), "_one"))
    w = Window.orderBy("step").rowsBetween(Window.unboundedPreceding, 0)
    t = t.withColumn("rows_removed", F.coalesce(F.col("n"), F.lit(0)).cast("bigint"))
    t = t.withColumn("rows_left", (F.coalesce(F.col("total"), F.lit(0)) - F.sum("rows_removed").over(w)).cast("bigint"))
    return t.select(F.lit(source).alias("source"), "step", "step_name", "rows_left", "rows_removed",
                    F.col("first_id").cast("bigint"), F.col("last_id").cast("bigint"))
