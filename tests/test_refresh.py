import os

from pyspark.sql import functions as F

from tests.test_runs import rows
from vitrine.plans import refresh, runs
from vitrine.plans.warehouse import conformed_union, split_contract
from vitrine.sources.tables import read_table
from vitrine.sources.warehouse import new_folder


def load_after_each_run(spark, tables_dir, store):
    """Everything cleaned and loaded anew after every run, merged in a plain loop."""
    artifacts, next_id = {}, 1
    for run in store.runs():
        raw = {}
        for source in runs.SOURCES:
            key = runs.KEYS[source]
            current = store.read(f"{source}_current", runs.SCHEMAS[f"{source}_current"], run)
            order = {k: i for i, k in enumerate(sorted(r[0] for r in current.select(key).collect()))}
            numbers = spark.createDataFrame(list(order.items()) or [("", 0)], "_k string, _seq long")
            raw[source] = refresh.as_raw(current.withColumn("_k", F.col(key)), source, "_k").join(numbers, "_k").drop("_k")
        accepted, _ = split_contract(conformed_union(spark, tables_dir, raw=raw))
        for r in accepted.orderBy("_src", "_src_id").collect():
            key, values = (r.museum_id, r.detail_url), [r[c] for c in refresh.SHOWN]
            if key not in artifacts:
                artifacts[key] = [next_id, *key, values, run, run]
                next_id += 1
            elif artifacts[key][3] != values:
                artifacts[key][3], artifacts[key][5] = values, run
    return sorted((i, m, u, *v, first, last) for i, m, u, v, first, last in artifacts.values())


def test_equals_loading_after_each_run(spark, data_root):
    source, base = os.path.join(data_root, "odd"), new_folder(spark, "test-refresh")
    landed = read_table(spark, source, "landed").where("run_id in (2, 5, 9)")
    read_table(spark, source, "dynasties").write.parquet(f"{base}/all/dynasties.parquet")
    read_table(spark, source, "dynasties").write.parquet(f"{base}/some/dynasties.parquet")
    landed.write.parquet(f"{base}/all/landed.parquet")
    landed.where("run_id <= 5").write.parquet(f"{base}/some/landed.parquet")
    at_once = sorted(tuple(r) for r in refresh.refresh_warehouse_by_run(spark, f"{base}/all", f"{base}/out1").collect())
    store = runs.crawl_store(spark, f"{base}/out1/crawl")
    assert at_once == load_after_each_run(spark, f"{base}/all", store) and len(at_once) > 5
    refresh.refresh_warehouse_by_run(spark, f"{base}/some", f"{base}/out2")
    in_two = refresh.refresh_warehouse_by_run(spark, f"{base}/all", f"{base}/out2")
    assert sorted(tuple(r) for r in in_two.collect()) == at_once
    assert rows(refresh.refresh_warehouse_by_run(spark, f"{base}/all", f"{base}/out2")) == rows(in_two)
