"""What became of the museums' records from crawl to crawl: fields that changed,
and records that went."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.scan import with_previous
from vitrine.plans.collect import MET_VALUE_COLS, PMA_VALUE_COLS, aam_detail_pages, aam_records, met_objects, pma_records
from vitrine.sources.landed import ORDER, read_landed, select_landed, with_json


def changed_fields(records: DataFrame, key: str, fields: Column, order: list[str]) -> DataFrame:
    """One row for each field whose value differs from the key's previous record.

    ``fields`` is a map from field names to text.  A name that only one of the two
    records has counts with null as its other value, so a null value and a missing
    one are alike; null and empty differ."""
    numbered = with_previous(records.select(key, *order, "digest", fields.alias("fields")), key, order, ["digest", "fields"])
    # most records repeat the one before: their maps are not compared
    changed = numbered.where(~F.col("_is_first") & (F.col("digest") != F.col("prev_digest")))
    names = F.array_union(F.map_keys("prev_fields"), F.map_keys("fields"))
    values = F.explode(F.transform(names, lambda name: F.struct(
        name.alias("field"), F.try_element_at("prev_fields", name).alias("old_value"),
        F.try_element_at("fields", name).alias("new_value"))))
    return changed.select(F.col(key).alias("record_key"), *order, values.alias("_change")).select(
        "record_key", *order, "_change.*").where(~F.col("old_value").eqNullSafe(F.col("new_value")))


def _as_map(columns: list[str]) -> Column:
    return F.create_map(*[part for c in columns for part in (F.lit(c), F.col(c))])


def field_change_history(spark: SparkSession, tables_dir: str, image_host=None, site=None) -> DataFrame:
    """Every changed field of every museum record, with its old and new value and
    the fetch that brought it."""
    pma, _ = pma_records(read_landed(spark, tables_dir), image_host, site)
    labels = F.transform_keys(F.coalesce("fields", F.create_map().cast("map<string,string>")), lambda k, v: F.concat(F.lit("fields."), k))
    sources = {
        "met": (met_objects(spark, tables_dir), "record_key", _as_map(MET_VALUE_COLS)),
        "pma": (pma, "uuid", _as_map(PMA_VALUE_COLS)),
        "aam": (aam_records(aam_detail_pages(spark, tables_dir)), "record_key", F.map_concat(_as_map(["title", "image_url"]), labels)),
    }
    out = None
    for source, (records, key, fields) in sources.items():
        part = changed_fields(records, key, fields, ORDER).select(
            F.lit(source).alias("source"), "record_key", "fetch_id", "field", F.col("run_id").cast("bigint"), "old_value", "new_value")
        out = part if out is None else out.unionByName(part)
    return out


def withdrawn_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that the museum's site once had and now answers with 404 or 410.

    Only fetches that show a record or show it gone count; other failures and empty
    Philadelphia details say nothing.  A record that came back is not withdrawn."""
    landed, key = read_landed(spark, tables_dir), ["source", "record_key"]
    single = select_landed(landed, "met", "object").unionByName(select_landed(landed, "pma", "detail"))
    shown = with_json(single.where("status = 200")).where((F.size("_obj") > 0) | ((F.col("source") == "met") & F.col("_obj").isNotNull()))
    pages = aam_detail_pages(spark, tables_dir).where("has_fields").select(F.lit("aam").alias("source"), "record_key", *ORDER)
    last = (shown.select(*key, *ORDER).unionByName(pages).groupBy(*key).agg(F.max(F.struct(*ORDER)).alias("_seen")))
    gone = (single.unionByName(select_landed(landed, "aam", "detail")).where(F.col("status").isin(404, 410))
            .select(*key, *ORDER).dropDuplicates(["fetch_id"]))
    after = gone.join(last, key).where(F.struct(*ORDER) > F.col("_seen"))
    return after.groupBy(*key).agg(F.max("_seen.run_id").cast("bigint").alias("last_seen_run"),
                                   F.min(F.struct(*ORDER))["run_id"].cast("bigint").alias("gone_run"), F.count("*").alias("misses"))
