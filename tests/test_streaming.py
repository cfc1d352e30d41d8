import os
import time

import pytest
from pyspark.sql import functions as F

from tests.test_runs import BATCH, rows
from vitrine.plans import collect, runs
from vitrine.sources.tables import read_table
from vitrine.sources.warehouse import new_folder
from vitrine.streaming import collection


def land(landed, folder, chosen):
    for run in chosen:
        landed.where(landed.run_id == run).repartition(3, "fetch_id").write.parquet(f"{folder}/run={run:05d}")
        time.sleep(0.02)


def test_any_split_and_a_restart_end_in_the_batch_tables(spark, data_root):
    """Batches that end within a run, a stop with the newest run half landed, and a replayed batch."""
    tables_dir = os.path.join(data_root, "sf0.001")
    landed, base = read_table(spark, tables_dir, "landed").where("run_id <= 8"), new_folder(spark, "test-stream")
    land(landed, f"{base}/landing", range(1, 6))
    collection.run_stream(spark, f"{base}/landing/*", f"{base}/out", files_per_batch=7, last_run_complete=False)
    assert runs.crawl_store(spark, f"{base}/out").runs() == [1, 2, 3, 4]
    land(landed, f"{base}/landing", range(6, 9))
    collection.run_stream(spark, f"{base}/landing/*", f"{base}/out", files_per_batch=4)
    landed.coalesce(1).write.parquet(f"{base}/tables/landed.parquet")
    store = runs.crawl_store(spark, f"{base}/out")
    for source, collected in BATCH.items():
        assert rows(collection.streamed_table(spark, f"{base}/out", source)) == rows(collected(spark, f"{base}/tables"))
    logs = [store.read(f"{s}_change_log", runs.SCHEMAS[f"{s}_change_log"]).select(F.lit(s).alias("source"), "*") for s in runs.SOURCES]
    batch_logs = collect.source_change_logs(spark, f"{base}/tables")
    met_log = collect.met_change_log(spark, f"{base}/tables").select(F.lit("met").alias("source"), "*")
    assert rows(logs[0].union(logs[1]).union(logs[2])) == rows(batch_logs.union(met_log))


def test_replayed_batch_counts_once(spark, data_root):
    landed = read_table(spark, os.path.join(data_root, "sf0.001"), "landed").where("run_id <= 3")
    out = new_folder(spark, "test-replay")
    for _ in range(2):
        collection.process_batch(landed, 0, out, ("met",))
        assert runs.crawl_store(spark, out).runs() == [1, 2]
    collection.process_batch(landed.limit(0), 1, out, ("met",))
    collection.process_batch(landed.where("run_id = 3").withColumn("run_id", F.lit(4).cast("long")), 2, out, ("met",))
    assert runs.crawl_store(spark, out).runs() == [1, 2, 3]


@pytest.mark.parametrize("source", ["met", "pma"])
def test_every_body_is_read_once(spark, data_root, source):
    """The micro-batch itself, and then the bodies of the runs that it completes."""
    landed = read_table(spark, os.path.join(data_root, "sf0.001"), "landed").where(f"run_id <= 3 and source = '{source}'")
    read = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def counted(body):
        read.add(1)
        return body

    collection.process_batch(landed.withColumn("body", counted("body")), 0, new_folder(spark, "test-reads"), (source,))
    assert read.value == landed.count()
    runs.publish_runs(landed.withColumn("body", counted("body")), new_folder(spark, "test-reads"), (source,))
    assert read.value == 2 * landed.count()
