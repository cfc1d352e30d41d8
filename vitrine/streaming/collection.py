"""Collection of crawl runs as a resumable Structured Streaming query.

Landed responses arrive as files in a landing folder, any number per crawl run,
in run order.  A run is complete once rows of a later one arrive, or when the
caller says so at the end of the stream.  Each micro-batch publishes the runs
that it completes (see ``plans.runs``); the next one goes on with the rows of unfinished
runs.  A batch that is replayed after a failure finds its runs finished and its
saved rows written over, so nothing counts twice.  Keys and
details are never forgotten, however long they stay away.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from vitrine.plans.runs import SOURCES, crawl_store, current_table, publish_runs
from vitrine.sources.warehouse import load_state, save_state

LANDED_SCHEMA = ("fetch_id bigint, source string, kind string, record_key string, url string, "
                 "status int, body string, run_id bigint, fetched_at timestamp")


def process_batch(batch: DataFrame, batch_id: int, out_dir: str, sources: tuple[str, ...] = SOURCES, **hosts) -> None:
    """Publish every run that ``batch`` completes; the rows of the newest one wait.

    A micro-batch can only be read whole, so it is read once: its rows are saved with
    the waiting ones, and collection reads from there the columns that it needs."""
    spark, folder, arrived = batch.sparkSession, f"{out_dir}/waiting", Observation()
    done = max(crawl_store(spark, out_dir).runs(), default=None)
    waiting = load_state(spark, folder, LANDED_SCHEMA, before_run=batch_id)
    rows = waiting.unionByName(batch.observe(arrived, F.max("run_id").alias("newest")).where(F.col("source").isin(*sources)))
    save_state(rows if done is None else rows.where(F.col("run_id") > done), folder, batch_id)
    saved = load_state(spark, folder, LANDED_SCHEMA, before_run=batch_id + 1)
    seen = [arrived.get["newest"], saved.agg(F.max("run_id")).first()[0]]
    newest = max((run for run in seen if run is not None), default=None)
    publish_runs(saved.where(F.col("run_id") < F.lit(newest)), out_dir, sources, **hosts)


def run_stream(spark: SparkSession, landing_dir: str, out_dir: str, sources: tuple[str, ...] = SOURCES,
               files_per_batch: int = 1, last_run_complete: bool = True, **hosts) -> None:
    """Consume every landed file available now, then stop.

    Restarting resumes after the last committed batch.  With
    ``last_run_complete`` the newest run is published too; otherwise it waits for
    more files."""
    stream = (spark.readStream.schema(LANDED_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(landing_dir))
    query = (stream.writeStream.foreachBatch(lambda df, batch_id: process_batch(df, batch_id, out_dir, sources, **hosts))
             .option("checkpointLocation", f"{out_dir}/progress").trigger(availableNow=True).start())
    query.awaitTermination()
    if last_run_complete:
        publish_runs(load_state(spark, f"{out_dir}/waiting", LANDED_SCHEMA), out_dir, sources, **hosts)


def streamed_table(spark: SparkSession, out_dir: str, source: str) -> DataFrame:
    """The current table of one source after the last finished run."""
    return current_table(crawl_store(spark, out_dir), source)
