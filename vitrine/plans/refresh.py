"""Bringing the artifacts table up to date after every crawl run.

After a run, the current tables of the three museums are cleaned and loaded as
the raw exports are, and merged into the artifacts by museum and detail URL.
Cleaning compares a record only with others of the same URL.  So only the URLs
whose records a run changed are cleaned again, and many runs can be cleaned in
one pass: each changed URL enters it once per run, with the records that it had
then.  The result is that of loading everything after every run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.text import is_blank, strip
from vitrine.operators.ids import assign_ids
from vitrine.plans.catalogue import clean
from vitrine.plans.collect import MET_VALUE_COLS, PMA_VALUE_COLS
from vitrine.plans.runs import KEYS, SCHEMAS, SOURCES, publish_runs
from vitrine.plans.warehouse import conformed_union, split_contract
from vitrine.session import materialize
from vitrine.sources.runs import RunStore
from vitrine.sources.tables import read_table
from vitrine.sources.warehouse import new_folder

KEY = ["museum_id", "detail_url"]
SHOWN = ["title_en", "dynasty_id", "type", "material", "description", "image_url"]
ARTIFACTS = ("id bigint, museum_id bigint, detail_url string, title_en string, dynasty_id bigint, type string, "
             "material string, description string, image_url string, first_run bigint, run_id bigint")
AAM_LABELS = ["object_number", "artist", "date", "medium", "dimensions", "credit_line", "culture", "department", "materials",
              "dynasty", "period", "classifications", "place_of_origin"]
URL = {"met": "object_url", "pma": "detail_url", "aam": "detail_url"}
#: Stands between a URL and the run it is cleaned for.
_MARK = "\x01"


def _label(name: str) -> Column:
    """The value whose label has this column's name; of several, that of the first label."""
    found = F.filter(F.array_sort(F.map_entries("fields")), lambda e: F.replace(F.lower(e["key"]), F.lit(" "), F.lit("_")) == name)
    return F.get(found, 0)["value"].alias(name)


def as_raw(current: DataFrame, source: str, *more: str) -> DataFrame:
    """Rows of a current table with the columns of the museum's raw export."""
    if source == "aam":
        return current.select("title", "image_url", F.col("record_key").alias("detail_url"), *map(_label, AAM_LABELS), *more)
    return current.select(*(MET_VALUE_COLS if source == "met" else ["uuid", *PMA_VALUE_COLS]), *more)


def _by_run(versions: DataFrame, source: str, after: int) -> DataFrame:
    """Raw rows of every URL for each run after ``after`` that changed one of its
    records; the URL carries the run, and ``_seq`` follows the record key."""
    order = Window.partitionBy("_key").orderBy("run_id")
    rows = as_raw(versions.withColumn("_key", F.col(KEYS[source])), source, "_key", "run_id")
    rows = rows.withColumn("_url", strip(URL[source])).withColumns(
        {"_until": F.lead("run_id").over(order), "_left": F.lag("_url").over(order)})
    rows = materialize(rows)
    changed = (rows.where(F.col("run_id") > after).select(F.explode(F.array_distinct(F.array("_url", "_left"))).alias("_url"),
                                                          F.col("run_id").alias("_run")).where(~is_blank("_url")).distinct())
    seen = rows.join(changed, "_url").where((F.col("run_id") <= F.col("_run")) & (
        F.col("_until").isNull() | (F.col("_run") < F.col("_until"))))
    tagged = seen.withColumn(URL[source], F.concat("_url", F.lit(_MARK), F.col("_run").cast("string")))
    return assign_ids(tagged, ["_key", "_run"], 1, "_seq").drop("_key", "_run", "_url", "_until", "_left", "run_id")


def loaded_by_run(spark: SparkSession, tables_dir: str, crawled: RunStore, after: int | None, run_date=None):
    """(accepted, rejected) rows of each run after ``after`` for the URLs that it
    changed; ``_run`` is the run."""
    dynasties, cleaned = read_table(spark, tables_dir, "dynasties"), {}
    for source in SOURCES:
        schema = SCHEMAS[f"{source}_current"]
        versions = crawled.changes(f"{source}_current", schema, after)
        if after is not None:
            versions = versions.unionByName(crawled.read(f"{source}_current", schema, after))
        rows = clean(source, _by_run(versions, source, -1 if after is None else after), dynasties, run_date)
        # the crawled record's id is not needed here, and its column is kept through the load
        cleaned[source] = rows.withColumns({"_raw_id": F.substring_index("detail_url", _MARK, -1),
                                            "detail_url": F.substring_index("detail_url", _MARK, 1)})
    union = conformed_union(spark, tables_dir, run_date, cleaned_sources=cleaned)
    return split_contract(union.withColumn("_run", F.col("_raw_id").cast("bigint")))


def refresh_artifacts(spark: SparkSession, tables_dir: str, out_dir: str, **hosts) -> RunStore:
    """Collect new runs into ``out_dir/crawl`` and merge them into the artifacts of
    ``out_dir/warehouse``, which also quarantines refused rows with their reasons."""
    crawled = publish_runs(read_table(spark, tables_dir, "landed"), f"{out_dir}/crawl", **hosts)
    store = RunStore(spark, f"{out_dir}/warehouse", {"artifacts": KEY})
    done = max(store.runs(), default=None)
    runs = [r for r in crawled.runs() if done is None or r > done]
    if not runs:
        return store
    accepted, rejected = loaded_by_run(spark, tables_dir, crawled, done)
    known = store.read("artifacts", ARTIFACTS)
    values = F.struct(*SHOWN)
    by_run = accepted.groupBy(*KEY, "_run").agg(F.min(F.struct("_src", "_src_id", values.alias("_new"))).alias("_row"))
    before = known.select(*KEY, "id", F.col("first_run").alias("_first"), values.alias("_old"))
    order = Window.partitionBy(*KEY).orderBy("_run")
    rows = by_run.join(before, KEY, "left").withColumns({
        "_old": F.coalesce(F.lag("_row._new").over(order), "_old"),
        "first_run": F.coalesce("_first", F.first("_run").over(order))})
    changed = materialize(rows.where(~F.col("_row._new").eqNullSafe(F.col("_old"))))
    start = (known.agg(F.max("id")).first()[0] or 0) + 1
    new = changed.where("id is null and first_run = _run").select(*KEY, "first_run", "_row._src", "_row._src_id")
    numbered = assign_ids(new, ["first_run", "_src", "_src_id"], start, "_new_id", small_groups=2).select(*KEY, "_new_id")
    artifacts = changed.join(numbered, KEY, "left").select(
        F.coalesce("id", "_new_id").alias("id"), *KEY, "_row._new.*", "first_run", F.col("_run").alias("run_id"))
    store.publish(runs, {"artifacts": artifacts, "quarantine": rejected.select(
        *KEY, "object_id", "title_en", "reasons", F.col("_run").alias("run_id"))})
    return store


def refresh_warehouse_by_run(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Artifacts after the last run, with the runs that added and last changed them.
    A run that ``out_dir`` (a new folder by default) already has is not loaded again."""
    store = refresh_artifacts(spark, tables_dir, out_dir or new_folder(spark, "refreshed"))
    return store.read("artifacts", ARTIFACTS).withColumnRenamed("run_id", "last_change_run")
