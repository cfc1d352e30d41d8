"""Batching texts for a translation service.

``pack_by_chars`` is the greedy rule "a text joins the open batch unless the
batch is non-empty and, with one separator, would pass the budget" - that
is, a new batch opens when ``open_size + cost > budget``.  Greedy packing is a
sequential scan, but its state is just the open batch's size, a number in
``0..budget+1``.  Each range partition therefore summarises itself as a
function from incoming state to (outgoing state, batches opened), computed
for all incoming states at once with numpy until the trajectories merge.
The driver chains those small summaries in partition order - one row per
partition - and a second pass numbers each partition's texts from its true
incoming state.  The result equals a single sequential pass exactly.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import materialize, shuffle_partitions

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _summarise(costs: np.ndarray, budget: int):
    """Runs ``(first_state, last_state, opened, final)`` of the partition's
    transfer function over incoming states ``0..budget`` (every open size at
    or above the budget behaves alike, so states are capped there)."""
    cap = budget
    s = np.arange(cap + 1, dtype=np.int64)
    opened = np.zeros(cap + 1, dtype=np.int64)
    i = 0
    n = len(costs)
    while i < n and not (s == s[0]).all():
        c = int(costs[i])
        brk = (s > 0) & (s + c > budget)
        opened += brk
        s = np.minimum(np.where(brk, c, s + c), cap)
        i += 1
    if i < n:
        state, extra = int(s[0]), 0
        for c in costs[i:]:
            c = int(c)
            if state > 0 and state + c > budget:
                extra += 1
                state = c
            else:
                state += c
            state = min(state, cap)
        s = np.full(cap + 1, state, dtype=np.int64)
        opened = opened + extra
    runs = []
    start = 0
    for k in range(1, cap + 2):
        if k == cap + 1 or opened[k] != opened[start] or s[k] != s[start]:
            runs.append((start, k - 1, int(opened[start]), int(s[start])))
            start = k
    return runs


def pack_by_chars(df: DataFrame, order_col: str, cost_col: str, budget: int = 5500,
                  batch_col: str = "batch", num_partitions: int | None = None) -> DataFrame:
    """Add ``batch_col``: greedy batch number (from 0) in ``order_col`` order."""
    n = num_partitions or shuffle_partitions(df.sparkSession)
    ranged = materialize(df.select(order_col, cost_col).repartitionByRange(n, order_col)
                         .sortWithinPartitions(order_col).withColumn("_pk_pid", F.spark_partition_id()))

    def summarise(batches):
        import pandas as pd
        costs, pid = [], None
        for pdf in batches:
            if len(pdf):
                pid = int(pdf["_pk_pid"].iloc[0])
                costs.append(pdf[cost_col].to_numpy())
        if pid is None:
            return
        runs = _summarise(np.concatenate(costs), budget)
        yield pd.DataFrame({"pid": [pid], "runs": [[list(r) for r in runs]]})

    rows = ranged.mapInPandas(summarise, "pid int, runs array<array<bigint>>").collect()
    chain, state, offset = {}, 0, 0
    for row in sorted(rows, key=lambda r: r["pid"]):
        chain[row["pid"]] = (state, offset)
        for lo, hi, opened, final in row["runs"]:
            if lo <= min(state, budget) <= hi:
                offset += opened
                state = final
                break
    starts = df.sparkSession.createDataFrame(
        [(p, s, o) for p, (s, o) in chain.items()], "_pk_pid int, _pk_state bigint, _pk_offset bigint")

    def number(batches):
        import pandas as pd
        state = opens = None
        for pdf in batches:
            if not len(pdf):
                continue
            if state is None:
                state, opens = int(pdf["_pk_state"].iloc[0]), int(pdf["_pk_offset"].iloc[0])
            out = np.empty(len(pdf), dtype=np.int64)
            for k, c in enumerate(pdf[cost_col].to_numpy()):
                c = int(c)
                if state > 0 and state + c > budget:
                    opens += 1
                    state = c
                else:
                    state += c
                state = min(state, budget)
                out[k] = opens
            yield pd.DataFrame({order_col: pdf[order_col], cost_col: pdf[cost_col], batch_col: out})

    # The broadcast join streams each sorted range partition through one task
    # in order, so the second pass continues the state across Arrow batches.
    tagged = ranged.join(F.broadcast(starts), "_pk_pid")
    schema = f"{order_col} {dict(df.dtypes)[order_col]}, {cost_col} {dict(df.dtypes)[cost_col]}, {batch_col} bigint"
    return tagged.mapInPandas(number, schema)


def pack_by_rows(df: DataFrame, order_col: str, size: int = 100, block_col: str = "block") -> DataFrame:
    """Blocks of ``size`` consecutive rows in ``order_col`` order."""
    from vitrine.operators.ids import assign_ids
    numbered = assign_ids(df, [order_col], 0, "_pk_n")
    return numbered.withColumn(block_col, F.floor(F.col("_pk_n") / size).cast("bigint")).drop("_pk_n")

