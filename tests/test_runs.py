import os

import pytest
from pyspark.sql import functions as F

from vitrine.plans import collect, runs
from vitrine.sources.runs import RunStore
from vitrine.sources.tables import read_table
from vitrine.sources.warehouse import new_folder

BATCH = {"met": collect.collect_met_changes, "pma": collect.collect_pma_changes, "aam": collect.collect_aam_changes}


def rows(df):
    return sorted((str({k: sorted(v.items()) if isinstance(v, dict) else v for k, v in r.asDict().items()}) for r in df.collect()))


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_runs_end_in_the_batch_tables(spark, data_root, name):
    tables_dir = os.path.join(data_root, name)
    landed, folder = read_table(spark, tables_dir, "landed"), new_folder(spark, "test-runs")
    runs.publish_runs(landed.where("run_id <= 9"), folder)
    summary = runs.publish_crawl_runs(spark, tables_dir, folder).collect()
    store = runs.crawl_store(spark, folder)
    for source, collected in BATCH.items():
        assert rows(runs.current_table(store, source)) == rows(collected(spark, tables_dir))
    logs = {s: store.read(f"{s}_change_log", runs.SCHEMAS[f"{s}_change_log"]) for s in runs.SOURCES}
    assert rows(logs["met"]) == rows(collect.met_change_log(spark, tables_dir))
    assert rows(logs["pma"].select(F.lit("pma").alias("source"), "*").union(logs["aam"].select(F.lit("aam"), "*"))) == rows(
        collect.source_change_logs(spark, tables_dir))
    dead = [store.read(f"{s}_dead_letters", runs.SCHEMAS[f"{s}_dead_letters"]) for s in runs.SOURCES]
    assert rows(dead[0].union(dead[1]).union(dead[2])) == rows(
        collect.fetch_dead_letters(spark, tables_dir).select(dead[0].columns))
    # counts of the summary are those of the tables, also after an early run
    found = {(r.run_id, r.source, r.table_name): (r.total_rows, r.added_rows) for r in summary}
    all_runs = sorted({r.run_id for r in landed.select("run_id").distinct().collect()})
    assert len(found) == len(summary) == 9 * len(all_runs)
    for run in (all_runs[0], 5, all_runs[-1]):
        for source in runs.SOURCES:
            for table in runs.TABLES:
                full = f"{source}_{table}"
                assert store.read(full, runs.SCHEMAS[full], run).count() == found[run, source, table][0]
    assert rows(runs.publish_crawl_runs(spark, tables_dir, folder)) == sorted(map(lambda r: str(r.asDict()), summary))


def test_stopped_run_shows_nothing(spark, monkeypatch):
    folder = new_folder(spark, "test-store")
    store = RunStore(spark, folder, {"things": ["name"]})
    things = spark.createDataFrame([("a", 1, 1, 1), ("b", 1, 1, 1), ("a", 2, 1, 2), ("c", 3, 3, 3)], "name string, n int, first_run long, run_id long")
    log = things.select("run_id").distinct()
    store.publish([1], {"things": things.where("run_id = 1"), "log": log.where("run_id = 1")})
    broken = log.where("run_id > 1").select(F.assert_true(F.lit(False)), "run_id").select("run_id", F.raise_error(F.lit("stop")).alias("x"))
    with pytest.raises(Exception, match="stop"):
        store.publish([2, 3], {"things": things.where("run_id > 1"), "log": broken})
    schema = "name string, n int, first_run long, run_id long"
    assert store.runs() == [1] and rows(store.read("things", schema)) == rows(things.where("run_id = 1"))
    monkeypatch.setattr("vitrine.sources.runs.MERGE_AT", 1)
    store.publish([2, 3], {"things": things.where("run_id > 1"), "log": log.where("run_id > 1")})
    assert [r.name + str(r.n) for r in store.read("things", schema).orderBy("name").collect()] == ["a2", "b1", "c3"]
    assert [store.listing(r)["things"]["rows"] for r in (1, 2, 3)] == [2, 2, 3] and len(store.listing()["things"]["parts"]) == 1
    assert store.read("things", schema, 1).count() == 2 and store.read("log", "run_id long").count() == 3
    with pytest.raises(RuntimeError, match="finished by another"):
        store.publish([3], {"log": log.where("run_id = 3")})
