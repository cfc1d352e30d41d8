"""Multi-row behaviour of the table operators, mostly on small rows built here."""

import random

import pytest
from pyspark.sql import functions as F

from vitrine.functions.digest import record_digest
from vitrine.operators.changes import apply_changes, label_changes
from vitrine.operators.conform import enforce_contract
from vitrine.operators.dedup import drop_dominated
from vitrine.operators.graph import edges, merge_artifact_nodes, star
from vitrine.operators.hot_keys import frequent_keys, join_spread
from vitrine.operators.ids import assign_ids, value_buckets
from vitrine.operators.packing import pack_by_chars
from vitrine.plans.catalogue import annotate, clean
from vitrine.plans.warehouse import build_artists
from vitrine.sources import warehouse as warehouse_tables

MET = ("object_id string, title string, period string, medium string, image string, image_download_link string, "
       "object_url string, artist string, _seq bigint")
AAM = ("title string, image_url string, detail_url string, object_number string, artist string, date string, "
       "medium string, dimensions string, credit_line string, culture string, department string, materials string, "
       "dynasty string, period string, classifications string, place_of_origin string, _seq bigint")


def test_dedup_before_or_after_completeness(spark, tables):
    # two rows share a URL and the first lacks a title
    met = spark.createDataFrame([
        ("1", None, "1644", "Jade", "img", "img", "u1", "A", 0),
        ("1", "Cup", "1644", "Jade", "img", "img", "u1", "A", 1)], MET)
    out = clean("met", met).collect()
    assert [r["_seq"] for r in out] == [1] and out[0]["id"] == 2501
    aam = spark.createDataFrame([
        (None, "img", "u1", "B1", "A", "1700", "Jade", None, None, None, "Chinese Art", None, "Qing dynasty", None, None, None, 0),
        ("Cup", "img", "u1", "B1", "A", "1700", "Jade", None, None, None, "Chinese Art", None, "Qing dynasty", None, None, None, 1)],
        AAM)
    dyn = spark.read.parquet(f"{tables}/dynasties.parquet")
    assert clean("aam", aam, dyn).count() == 0


def test_funnel_adds_up(spark, tables):
    raw = spark.read.parquet(f"{tables}/met_raw.parquet")
    annotated, steps = annotate("met", raw)
    counts = {r[0]: r[1] for r in annotated.groupBy("_drop_step").count().collect()}
    assert sum(counts.values()) == raw.count()
    assert counts[None] == clean("met", raw).count()


def test_drop_dominated(spark):
    rows = [(1, 5), (1, 5), (1, 7), (2, 1), (None, 9)]
    df = spark.createDataFrame([(1, 1, g, t) for t, g in rows], "user_id bigint, role_id bigint, granted_by bigint, granted_at bigint")
    got = sorted((r["granted_at"] or 0, r["granted_by"]) for r in
                 drop_dominated(df, ["user_id", "role_id"], "granted_at", "granted_by").collect())
    assert got == [(0, 9), (1, 5), (1, 5)]


def test_change_labels_with_state(spark):
    rows = [("a", "x", 1), ("b", "y", 2), ("b", "y", 3), ("a", "z", 4), ("a", "x", 5)]
    df = spark.createDataFrame(rows, "k string, digest string, o bigint")
    state = spark.createDataFrame([("a", "x"), ("d", "x")], "k string, digest string")
    got = [r["change_type"] for r in label_changes(df, "k", ["o"], earlier=state).orderBy("o").collect()]
    assert got == ["unchanged", "new", "unchanged", "updated", "updated"]


def test_change_modes(spark):
    rows = [("a", "a", 1), ("b", "b", 2), ("a", "a2", 3), ("c", "c", 4)]
    df = spark.createDataFrame(rows, "k string, digest string, o bigint")
    lab = label_changes(df, "k", ["o"])
    def result(mode):
        return [r["digest"] for r in apply_changes(lab, "k", ["o"], mode).orderBy("position").collect()]
    assert result("in_place") == ["a2", "b", "c"]
    assert result("move_to_end") == ["b", "a2", "c"]
    assert result("append") == ["a", "b", "a2", "c"]


def test_hot_key_scan_matches_sequential(spark):
    # one key holds most rows and spans several range partitions
    rnd = random.Random(7)
    rows = [("hot" if rnd.random() < 0.7 else f"k{rnd.randint(0, 5)}", str(rnd.randint(0, 2)), i) for i in range(400)]
    df = spark.createDataFrame(rows, "k string, digest string, o bigint")
    got = {r["o"]: r["change_type"] for r in label_changes(df, "k", ["o"]).collect()}
    last = {}
    for k, d, o in rows:
        want = "new" if k not in last else ("unchanged" if last[k] == d else "updated")
        assert got[o] == want
        last[k] = d


def test_gap_free_ids_independent_of_partitions(spark):
    df = spark.range(0, 500).select((F.col("id") * 7 % 1000).alias("k"), F.col("id").cast("string").alias("v"))
    a = assign_ids(df, ["k"], 10, num_partitions=3).orderBy("k").collect()
    b = assign_ids(df, [F.col("v")], 10, num_partitions=5).orderBy("v").collect()
    assert [r["id"] for r in a] == list(range(10, 510))
    assert [r["id"] for r in b] == list(range(10, 510))


def test_outlying_keys_leave_buckets_even(spark):
    keys = [*range(5000, 9000), 10 ** 17]
    df = spark.createDataFrame([(g, k) for g in (0, 1) for k in keys], "g int, k long")
    sizes = [r["count"] for r in value_buckets(df, ["g"], "k", 16).groupBy("g", "_ids_a", "_ids_b").count().collect()]
    assert sum(sizes) == 2 * len(keys) and max(sizes) <= 2 * len(keys) / 16
    got = [(r.g, r.k) for r in assign_ids(df, ["g", "k"], 1, small_groups=1).orderBy("id").collect()]
    assert got == [(g, k) for g in (0, 1) for k in keys]


def test_frequent_keys_are_spread(spark):
    rows = [(i, "unknown" if i % 3 else None if i % 2 else f"a{i}") for i in range(3000)]
    many = spark.createDataFrame(rows, "id long, name string")
    few = spark.createDataFrame([("unknown", 1), ("unknown", 2), ("a6", 3), (None, 4)], "name string, artist int")
    assert [(r.name, r["_copies"]) for r in frequent_keys(many, "name", 12).collect()] == [("unknown", 8)]
    for how in ("inner", "left"):
        want = many.join(few, "name", how)
        got = join_spread(many, few, "name", ["id"], how, parts=12)
        assert got.columns == want.columns and got.count() == want.count() and got.exceptAll(want).isEmpty()


def test_artist_dimension(spark):
    raw = spark.createDataFrame([(0, "Zhu"), (1, "an"), (2, "ZHU"), (3, "  ")], "_seq bigint, artist string")
    existing = spark.createDataFrame([(10, "Someone")], "id bigint, name_en string")
    got = [(r["id"], r["name_en"]) for r in build_artists(raw, existing).orderBy("id").collect()]
    assert got == [(11, "an"), (12, "Zhu")]


def test_pack_by_chars_example_and_brute_force(spark):
    df = spark.createDataFrame([(i, c) for i, c in enumerate([6, 6, 4, 21, 2])], "s bigint, cost int")
    assert [r["batch"] for r in pack_by_chars(df, "s", "cost", 10).orderBy("s").collect()] == [0, 1, 1, 2, 3]
    rnd = random.Random(3)
    costs = [rnd.choice([1, 2, 3, 40, 900, 1500, 6000]) for _ in range(700)]
    df = spark.createDataFrame(list(enumerate(costs)), "s bigint, cost int")
    got = [r["batch"] for r in pack_by_chars(df, "s", "cost", 5500, num_partitions=7).orderBy("s").collect()]
    want, b, used = [], 0, 0
    for c in costs:
        if used > 0 and used + c > 5500:
            b, used = b + 1, 0
        used += c
        want.append(b)
    assert got == want


def test_sum_of_exactly_the_budget_stays_together(spark):
    df = spark.createDataFrame([(0, 4), (1, 6), (2, 1)], "s bigint, cost int")
    assert [r["batch"] for r in pack_by_chars(df, "s", "cost", 10).orderBy("s").collect()] == [0, 0, 1]


def test_write_after_a_failed_one_and_incomplete_state(spark, tmp_path):
    table, state, rows = str(tmp_path / "t"), str(tmp_path / "s"), spark.range(3)
    warehouse_tables.write_table(rows, table)
    (tmp_path / "t" / "v=00000002-delta").mkdir()  # what a write that died leaves behind
    assert warehouse_tables.write_table(rows, table) == 3
    assert warehouse_tables.read_snapshot(spark, table).count() == 6
    warehouse_tables.save_state(rows, state, 1)
    (tmp_path / "s" / "run_id=2").mkdir()
    with pytest.raises(RuntimeError):
        warehouse_tables.load_state(spark, state, "id bigint")
    assert warehouse_tables.load_state(spark, state, "id bigint", before_run=2).count() == 3


def test_artifact_node_merge(spark):
    rows = spark.createDataFrame([("7", "A", "甲", "m", "t", "i1", 1), ("7", "B", None, "m2", "t2", None, 2)],
                                 "object_id string, title_en string, title_zh string, material string, type string, "
                                 "image_url string, o bigint")
    r = merge_artifact_nodes(rows, "o").collect()[0]
    assert (r["title_en"], r["title_zh"], r["material"], r["image_url"]) == ("A", None, "m", None)


def test_star_patterns(spark):
    arts = spark.createDataFrame([("a1", 1, 7), ("a2", 1, 7), ("a3", 1, None)],
                                 "object_id string, museum_id bigint, dynasty_id bigint")
    museums = spark.createDataFrame([(1,)], "id bigint")
    dyn = spark.createDataFrame([(7,)], "id bigint")
    artists = spark.createDataFrame([(10,), (11,)], "id bigint")
    bridge = spark.createDataFrame([("a1", 10, "creator", 1), ("a1", 11, "creator", 2)],
                                   "object_id string, artist_id bigint, relationship_type string, _order bigint")
    e = edges(arts, museums, dyn, bridge, artists)
    opt = star(e, False).groupBy("object_id").count().collect()
    req = star(e, True).groupBy("object_id").count().collect()
    assert {r[0]: r[1] for r in opt} == {"a1": 2, "a2": 1}
    assert {r[0]: r[1] for r in req} == {"a1": 2}


def test_digest_order_free_and_null_aware(spark):
    df = spark.createDataFrame([("x", None), ("x", ""), ("x", None)], "a string, b string")
    d1 = [r[0] for r in df.select(record_digest(["a", "b"])).collect()]
    d2 = [r[0] for r in df.select(record_digest(["b", "a"])).collect()]
    assert d1 == d2 and d1[0] == d1[2] and d1[0] != d1[1] and len(d1[0]) == 32


def test_contract_works_out_each_row_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def title(number):
        seen.add(1)
        return str(number)
    rows = spark.range(20).select("id", F.udf(title, "string")("id").alias("title"))
    accepted, refused = enforce_contract(rows, ["title"], {"title": 1})
    assert [r.id for r in assign_ids(accepted, ["id"], 1, "n").orderBy("n").collect()] == list(range(10))
    assert {tuple(r.reasons) for r in refused.collect()} == {("length:title",)} and refused.count() == 10
    assert seen.value == 20


@pytest.mark.parametrize("dirname", ["sf0.01", "odd"])
def test_insert_missing_codes_against_file_order(spark, data_root, dirname):
    import os

    import pyarrow.parquet as pq

    from vitrine.plans.maintenance import insert_missing_codes
    tables_dir = os.path.join(data_root, dirname)
    rows = pq.read_table(os.path.join(tables_dir, "violation_types.parquet")).to_pylist()
    kept = {}
    for row in sorted(rows, key=lambda r: r["batch"]):  # stable: file order within a batch
        code = row["type_code"]
        kept.setdefault(None if code is None else code.rstrip(" ").lower(), row)
    want = sorted((r["type_code"], r["type_name"], r["severity_level"], r["batch"]) for r in kept.values())
    got = sorted(tuple(r) for r in insert_missing_codes(spark, tables_dir).collect())
    assert got == want
