"""Scans of keys that reach over several slices."""

from vitrine.operators.ids import assign_ids
from vitrine.operators.scan import carried_over, with_last_non_null, with_previous


def rows(spark):
    # key 7 has half of all rows, and a value in every 40th of them
    return spark.range(400).selectExpr("if(id % 2 = 0, 7, id) k", "id o", "if(id % 80 = 0, id, null) v")


def test_one_row_per_slice_is_carried(spark):
    ranged = rows(spark).selectExpr("*", "cast((if(k < 7, 0, if(k = 7, 1 + o div 100, 6))) as int) _scan_pid")
    carried = carried_over(ranged, "k", ["o"], ranged["v"], "c")
    assert {tuple(r) for r in carried.collect()} == {(2, 7, 80), (3, 7, 160), (4, 7, 240)}


def test_keys_over_several_slices(spark):
    want, last, value = {}, {}, {}
    for k, o, v in sorted(map(tuple, rows(spark).collect())):
        value[k] = value.get(k) if v is None else v
        want[o] = (last.get(k), k not in last, value[k])
        last[k] = o
    previous = {r.o: (r.prev_o, r["_is_first"]) for r in with_previous(rows(spark), "k", ["o"], ["o"], num_partitions=9).collect()}
    filled = {r.o: r.filled for r in with_last_non_null(rows(spark), "k", ["o"], "v", "filled", num_partitions=9).collect()}
    assert {o: (*previous[o], filled[o]) for o in want} == want


def test_short_tables_stay_in_few_partitions(spark):
    """Ordered passes write their input down; a short table is not spread over all shuffle partitions."""
    short = spark.range(40).selectExpr("concat('k', id % 7) k", "id o")
    for passed in (with_previous(short, "k", ["o"], ["o"]), assign_ids(short, ["k", "o"])):
        assert passed.count() == 40 and passed.rdd.getNumPartitions() == 1
