"""Collecting crawl runs one after the other, each published as a whole.

Every source keeps a current table, its dead letters and a change log; the
Philadelphia one also the details found so far and the hits still without one.
The current table holds the digest of each record and so is the state that the
next run is compared with.  All new runs are labelled in one pass over their
landed rows; each run then becomes visible on its own (see ``sources.runs``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.operators.changes import change_log, label_changes
from vitrine.operators.ids import assign_ids
from vitrine.plans.collect import (MET_VALUE_COLS, PMA_DETAIL_FIELDS, PMA_VALUE_COLS, dead_letters, detail_pages, detail_responses,
                                   detailed_hits, failed_fetches, met_responses, pma_responses, with_page_digest)
from vitrine.session import materialize
from vitrine.sources.landed import ORDER, select_landed
from vitrine.sources.runs import RunStore
from vitrine.sources.tables import read_table
from vitrine.sources.warehouse import new_folder

SOURCES = ("met", "pma", "aam")
TABLES = ("current", "dead_letters", "change_log")
KEYS = {"met": "record_key", "pma": "uuid", "aam": "record_key"}
_VALUES = {"met": [f"{c} string" for c in MET_VALUE_COLS], "pma": [f"{c} string" for c in PMA_VALUE_COLS],
           "aam": ["title string", "fields map<string,string>", "image_url string"]}
_CHANGED = "first_run bigint, versions bigint, changed_at timestamp, changed_fetch bigint, run_id bigint"
_DETAIL = ", ".join(f"{name}: string" for name in PMA_DETAIL_FIELDS)
SCHEMAS = {f"{s}_current": f"{KEYS[s]} string, digest string, {', '.join(_VALUES[s])}, {_CHANGED}" for s in SOURCES} | {
    "pma_details": f"record_key string, fetched_at timestamp, fetch_id bigint, _det struct<{_DETAIL}>, first_run bigint, run_id bigint"}
SCHEMAS |= {f"{s}_dead_letters": "fetch_id bigint, source string, kind string, record_key string, status int, "
            "run_id bigint, error string" for s in SOURCES}
SCHEMAS |= {f"{s}_change_log": "run_id bigint, new_count bigint, updated_count bigint, unchanged_count bigint, "
            "total_scanned bigint, new_ids array<string>, updated_ids array<string>" for s in SOURCES}
SCHEMAS["pma_outstanding"] = "uuid string, run_id bigint, fetch_id bigint"


def crawl_store(spark: SparkSession, folder: str) -> RunStore:
    """The tables that crawl runs keep in ``folder``."""
    return RunStore(spark, folder, {f"{s}_current": [KEYS[s]] for s in SOURCES} | {"pma_details": ["record_key"]})


def changed_records(labelled: DataFrame, records: DataFrame, source: str, earlier: DataFrame) -> DataFrame:
    """The row of the current table for each key and run that changed it.  Only these
    rows take their values, from ``records``; the labels carry none."""
    key, values = KEYS[source], [v.split()[0] for v in _VALUES[source]]
    order, changed = F.struct(*ORDER), F.col("change_type") != "unchanged"
    by_run = labelled.groupBy(key, "run_id").agg(
        F.max(order).alias("_last"), F.count_if(changed).alias("_changes"),
        F.max(F.when(changed, order)).alias("_moved"))
    so_far = Window.partitionBy(key).orderBy("run_id").rowsBetween(Window.unboundedPreceding, 0)
    before = earlier.select(key, F.col("first_run").alias("_first"), F.col("versions").alias("_versions"))
    rows = by_run.join(before, key, "left").select(
        key, "run_id", "_last.fetch_id", F.coalesce("_first", F.min("run_id").over(so_far)).cast("bigint").alias("first_run"),
        (F.coalesce("_versions", F.lit(0)) + F.sum("_changes").over(so_far)).cast("bigint").alias("versions"),
        F.col("_moved.fetched_at").alias("changed_at"), F.col("_moved.fetch_id").alias("changed_fetch"), "_changes").where("_changes > 0")
    last = [key, "run_id", "fetch_id"]
    return rows.join(records.select(*last, "digest", *values), last).select(
        key, "digest", *values, "first_run", "versions", "changed_at", "changed_fetch", F.col("run_id").cast("bigint"))


def _detail_rows(responses: DataFrame, earlier: DataFrame) -> DataFrame:
    """The last usable detail of each record after each run that brought one."""
    by_run = (detail_responses(responses).where("_usable").groupBy("record_key", "run_id")
              .agg(F.max(F.struct("fetched_at", "fetch_id", "_det")).alias("_last")))
    first = F.min("run_id").over(Window.partitionBy("record_key"))
    return by_run.join(earlier.select("record_key", F.col("first_run").alias("_first")), "record_key", "left").select(
        "record_key", "_last.*", F.coalesce("_first", first).cast("bigint").alias("first_run"), F.col("run_id").cast("bigint"))


def collect_runs(landed: DataFrame, source: str, store: RunStore, **hosts) -> dict[str, DataFrame]:
    """Rows that the runs of ``landed`` add to the tables of one source."""
    earlier = store.read(f"{source}_current", SCHEMAS[f"{source}_current"])
    own, tables = select_landed(landed, source), {}
    # bodies are read and parsed once; all tables of the source come from what they say
    if source == "met":
        responses = materialize(met_responses(own))
        records, log = responses.where("kind = 'object' and error is null"), ("object_id", ORDER)
        failed = failed_fetches(responses)
    elif source == "pma":
        details = store.read("pma_details", SCHEMAS["pma_details"])
        responses = materialize(pma_responses(own))
        records, outstanding = detailed_hits(responses, details=details.drop("first_run"), **hosts)
        log = ("uuid", [*ORDER, "position"])
        tables = {"pma_details": _detail_rows(responses, details), "pma_outstanding": outstanding}
        failed = failed_fetches(responses)
    else:
        pages = materialize(with_page_digest(detail_pages(own).drop("field_order")))
        records, log = pages.where("has_fields"), ("record_key", ORDER)
        failed = dead_letters(own, pages)
    # the ordered scan takes along what the labels and the log need, no values
    scanned = records.select(*dict.fromkeys([KEYS[source], log[0], *log[1], "digest"]))
    labelled = materialize(label_changes(scanned, KEYS[source], ORDER, earlier=earlier))
    return tables | {f"{source}_current": changed_records(labelled, records, source, earlier),
                     f"{source}_dead_letters": failed,
                     f"{source}_change_log": change_log(labelled, "run_id", *log)}


def publish_runs(landed: DataFrame, folder: str, sources: tuple[str, ...] = SOURCES, **hosts) -> RunStore:
    """Collect the runs of ``landed`` that ``folder`` does not have yet, in order.

    Rows of finished runs are late copies and change nothing, so a rerun over the
    same input leaves all tables as they are.  ``hosts`` are the Philadelphia
    ``image_host`` and ``site``."""
    store = crawl_store(landed.sparkSession, folder)
    done = max(store.runs(), default=None)
    fresh = landed if done is None else landed.where(F.col("run_id") > done)
    runs = [r.run_id for r in fresh.select("run_id").distinct().collect()]
    if runs:
        tables = [collect_runs(fresh, source, store, **(hosts if source == "pma" else {})) for source in sources]
        store.publish(runs, reduce(dict.__or__, tables))
    return store


def current_table(store: RunStore, source: str, run_id: int | None = None) -> DataFrame:
    """What the source's batch collection returns, after a run or after the last one."""
    rows = store.read(f"{source}_current", SCHEMAS[f"{source}_current"], run_id)
    if source == "met":
        return rows.select("record_key", *MET_VALUE_COLS, "first_run", "versions")
    if source == "pma":
        return rows.select("uuid", *PMA_VALUE_COLS, "versions")
    placed = assign_ids(rows, ["run_id", "changed_at", "changed_fetch"], 1, "position")
    return placed.select("record_key", "title", "fields", "image_url", F.col("run_id").alias("last_change_run"), "position")


def publish_crawl_runs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Collect all museums run by run into ``out_dir`` (a new folder by default);
    one row per run, source and table with the rows that readers see after it."""
    store = publish_runs(read_table(spark, tables_dir, "landed"), out_dir or new_folder(spark, "crawl-runs"))
    rows = [(run, source, table, seen["rows"], seen["added"]) for run in store.runs()
            for listed in [store.listing(run)] for source in SOURCES for table in TABLES
            for seen in [listed[f"{source}_{table}"]]]
    return spark.createDataFrame(rows, "run_id bigint, source string, table_name string, total_rows bigint, added_rows bigint")


def _collect(spark: SparkSession, tables_dir: str, source: str, out_dir: str | None, **hosts) -> DataFrame:
    landed = select_landed(read_table(spark, tables_dir, "landed"), source)
    return current_table(publish_runs(landed, out_dir or new_folder(spark, f"{source}-runs"), (source,), **hosts), source)


def collect_met(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The Metropolitan current table after the last run.

    The current table, dead letters and change log of every run are written under
    ``out_dir`` (a new folder by default); runs that it has are not collected again."""
    return _collect(spark, tables_dir, "met", out_dir)


def collect_pma(spark: SparkSession, tables_dir: str, out_dir: str | None = None, **hosts) -> DataFrame:
    """The Philadelphia current table after the last run; its tables are written
    like those of ``collect_met``, with the hits that had no detail."""
    return _collect(spark, tables_dir, "pma", out_dir, **hosts)


def collect_aam(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The Asian Art Museum current table after the last run; its tables are
    written like those of ``collect_met``."""
    return _collect(spark, tables_dir, "aam", out_dir)


def source_change_logs(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """The change logs that the Philadelphia and Asian Art Museum collections leave,
    one row for each run with a record."""
    landed = read_table(spark, tables_dir, "landed").where(F.col("source").isin("pma", "aam"))
    store = publish_runs(landed, out_dir or new_folder(spark, "change-logs"), ("pma", "aam"))
    logs = [store.read(f"{s}_change_log", SCHEMAS[f"{s}_change_log"]).select(F.lit(s).alias("source"), "*") for s in ("pma", "aam")]
    return logs[0].unionByName(logs[1])
