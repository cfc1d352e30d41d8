import math
import os
import random

from pyspark.sql import functions as F

from vitrine.llm import negatives


def plain(rows, anchor, positives=5, limit=10):
    """Every anchor against every row."""
    rows = [(i, [math.floor(256 * x) for x in v], label) for i, v, label in rows
            if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for i, v, label in rows:
        if i % anchor:
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), j, other) for j, w, other in rows if j != i)
        for p, j, _ in [r for r in scored if r[2] == label][:positives]:
            fits = [(n, k) for n, k, other in scored if other != label and 30 * -p <= 100 * -n <= 90 * -p][:limit]
            out += [(i, j, rank, k, -p, -n) for rank, (n, k) in enumerate(fits, 1)]
    return sorted(out)


def found(table):
    return sorted(tuple(r) for r in table.collect())


def test_equals_all_pairs(spark, monkeypatch):
    draw = random.Random(4)
    rows = [(i, [draw.gauss(draw.randint(0, 2) - 1, 0.5) for _ in range(6)], draw.randint(0, 3)) for i in range(300)]
    rows += [(i, rows[0][1], 1) for i in range(300, 340)] + [(340, rows[0][1], None), (341, None, 1), (350, [], 2)]
    rows += [(342, [1.0, None], 1), (343, [math.nan] * 6, 1), (344, [math.inf] * 6, 1), (345, [1.0, 2.0], 1), (360, [0.0] * 6, 0)]
    rows += rows[:20] + [(370, [1e6] * 6, 1), (371, [9e5] * 6, 1), (372, [6e5] * 6, 2)]
    table = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, label int, score int")
    for window, block in ((256, 4096), (8, 40)):
        monkeypatch.setattr(negatives, "WINDOW", window)
        monkeypatch.setattr(negatives, "SMALL_BLOCK", block)
        monkeypatch.setattr(negatives, "BLOCK", max(block // 4, 10))
        assert found(negatives.hard_negatives(table, F.col("vec_id") % 10 == 0)) == plain(rows, 10)


def test_bounds_hold_every_score():
    import numpy as np
    import pyarrow as pa
    rng = np.random.default_rng(1)
    values = rng.integers(-300, 300, (500, 8))
    angles = rng.standard_normal((8, negatives.REFERENCES))
    angles = np.arccos(np.clip(values @ (angles / np.linalg.norm(angles, axis=0)) / np.linalg.norm(values, axis=1)[:, None], -1, 1))
    table = pa.table({"id": np.arange(500), "label": np.arange(500) % 2, "vector": list(values), "angles": list(angles)})
    block = negatives._Windows(table, 8)
    norms = np.linalg.norm(values, axis=1)
    for window, (start, end) in enumerate(zip(block.starts, np.append(block.starts[1:], 500))):
        least, most = block.bounds(window, angles, norms)
        scores = values @ block.values[start:end].T
        assert (scores >= least[:, None]).all() and (scores <= most[:, None]).all()


def test_whole_table_and_empty_table(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    rows = [(r.vec_id, r.embedding, (r.label + 1) % 10 if r.vec_id % 7 == 0 else r.label)
            for r in spark.read.parquet(f"{tables}/embeddings.parquet").collect()]
    assert found(negatives.mined_negatives(spark, tables)) == plain(rows, 100) != []
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>, label int")
    assert negatives.hard_negatives(empty, F.col("vec_id") % 100 == 0).count() == 0
