"""Incremental collection from landed responses.

The three sources land differently - MET object JSON, PMA search pages plus
detail JSON, AAM HTML pages - but share one shape of job: parse the run's
fetches, split off failures, label each record against the key's previous
record and keep the current table, a change log and a dead-letter table.
The processing order within the landing table is ``run_id, fetched_at,
fetch_id``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions.digest import map_digest, record_digest
from vitrine.functions.sql_text import markup_sql, sql_strip
from vitrine.functions.text import absolute_url, default_image_host, iiif_image_url, site_root
from vitrine.operators.changes import apply_changes, change_log, current_records, label_changes
from vitrine.operators.ids import assign_ids
from vitrine.operators.scan import with_last_non_null, with_previous
from vitrine.operators.topk import top_k_per_group
from vitrine.session import materialize
from vitrine.sources.landed import (JSON_KINDS, MET_OBJECT_FIELDS, ORDER, chinese_scope, computed_once, flatten_met,
                                    hit_field, is_ok_json, json_object, page_results, read_landed, search_hits,
                                    select_landed, with_json)
from vitrine.sources.pages import extract_container_links, extract_detail_pages
from vitrine.sources.tables import read_table

DEFAULT_CURSOR = 461499
MET_VALUE_COLS = MET_OBJECT_FIELDS


# ------------------------------------------------------------ dead letters

FETCH_COLS = ["fetch_id", "source", "kind", "record_key", "status", "run_id"]


def fetch_error(obj: Column) -> Column:
    """'status' or 'unparsable' for a failed fetch, whose body reads as ``obj``; else null."""
    is_json = F.lit(False)
    for s, k in JSON_KINDS:
        is_json = is_json | ((F.col("source") == s) & (F.col("kind") == k))
    return F.when(F.col("status") != 200, "status").when(is_json & obj.isNull(), "unparsable")


def failed_fetches(fetches: DataFrame) -> DataFrame:
    return fetches.select(*FETCH_COLS, "error").where(F.col("error").isNotNull()).dropDuplicates(["fetch_id"])


def dead_letters(landed: DataFrame, details: DataFrame | None = None) -> DataFrame:
    """Failed fetches with an error: 'status', 'unparsable' or, among the
    extracted AAM ``details``, 'no_fields'."""
    failed = failed_fetches(computed_once(landed, fetch_error(json_object("body")), "error"))
    if details is None:
        return failed
    empty = details.where(~F.col("has_fields")).select(
        "fetch_id", F.lit("aam").alias("source"), F.lit("detail").alias("kind"), "record_key",
        F.lit(200).alias("status"), "run_id", F.lit("no_fields").alias("error"))
    return failed.unionByName(empty)


def aam_detail_pages(spark: SparkSession, tables_dir: str, root=None) -> DataFrame:
    return detail_pages(read_landed(spark, tables_dir), root)


def detail_pages(landed: DataFrame, root=None) -> DataFrame:
    pages = select_landed(landed, "aam", "detail", ok=True)
    return extract_detail_pages(pages, root).dropDuplicates(["fetch_id"])


def fetch_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine of failed landed responses, one row per fetch."""
    landed = read_landed(spark, tables_dir)
    return dead_letters(landed, aam_detail_pages(spark, tables_dir))


# ------------------------------------------------------------------- MET

def met_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ok MET object fetches flattened to the eight raw columns, with digest."""
    return met_records(read_landed(spark, tables_dir, "met", "object", ok=True))


def met_records(landed: DataFrame) -> DataFrame:
    ok = with_json(landed).where(is_ok_json())
    flat = flatten_met(ok).select("record_key", *ORDER, *MET_VALUE_COLS).dropDuplicates(["fetch_id"])
    return flat.withColumn("digest", record_digest(MET_VALUE_COLS))


def met_responses(landed: DataFrame) -> DataFrame:
    """Every MET fetch once, with its error or what it says, from one pass over the bodies."""
    read = flatten_met(with_json(landed).withColumn("error", fetch_error(F.col("_obj"))))
    once = read.select(*dict.fromkeys([*FETCH_COLS, "error", *ORDER, *MET_VALUE_COLS])).dropDuplicates(["fetch_id"])
    return once.withColumn("digest", record_digest(MET_VALUE_COLS))


def flatten_met_objects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each ok MET object response as the eight raw MET columns."""
    return met_objects(spark, tables_dir).select("fetch_id", "record_key", *MET_OBJECT_FIELDS)


def met_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_changes(met_objects(spark, tables_dir), "record_key", ORDER)


def collect_met_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current MET table: last flattened record per key, first run, versions."""
    return current_records(met_labelled(spark, tables_dir), "record_key", ORDER, MET_VALUE_COLS)


def met_change_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One log row per MET run with counts and ids in arrival order."""
    return change_log(met_labelled(spark, tables_dir), "run_id", "object_id", ORDER)


def preview_changes(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """First ``k`` new and updated object ids per MET run, with totals."""
    lab = met_labelled(spark, tables_dir).where(F.col("change_type").isin("new", "updated"))
    totals = lab.groupBy("run_id", "change_type").agg(F.count(F.lit(1)).alias("total"))
    top = top_k_per_group(lab, ["run_id", "change_type"], ORDER, k, salt_col="fetch_id")
    return top.join(totals, ["run_id", "change_type"]).select(
        F.col("run_id").cast("bigint"), "change_type", F.col("rank").cast("int"), "object_id",
        F.col("total").cast("bigint"))


def change_state_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved change state after every MET run, one row per (run, key).

    A key fetched in runs r1 < r2 < ... is in every state from r1 on, with
    last_seen_run the latest of its runs up to that state.  Runs are numbered
    without gaps; each (key, run) pair covers the numbers up to the key's
    next run, so the expansion makes exactly the rows of the result and an
    equi-join on the few runs names them, not a range join.
    """
    objs = met_objects(spark, tables_dir)
    everything = Window.orderBy("run_id").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    runs = (objs.groupBy("run_id").agg(F.max("fetched_at").alias("last_crawl_time"))  # one row per run
            .withColumns({"_n": F.row_number().over(Window.orderBy("run_id")),
                          "_max": F.count(F.lit(1)).over(everything).cast("int")}))
    key_runs = objs.select("record_key", "run_id").distinct().join(runs.select("run_id", "_n", "_max"), "run_id")
    w = Window.partitionBy("record_key").orderBy("_n")
    state = (key_runs.withColumn("_next", F.lead("_n").over(w))
             .select("record_key", F.col("run_id").alias("last_seen_run"),
                     F.explode(F.sequence(F.col("_n"), F.coalesce(F.col("_next") - 1, F.col("_max")))).alias("_n")))
    sizes = state.groupBy("_n").agg(F.count(F.lit(1)).alias("total_records"))
    return (state.join(runs.join(sizes, "_n"), "_n")
            .select(F.col("run_id").cast("bigint"), "record_key", F.col("last_seen_run").cast("bigint"),
                    F.col("total_records").cast("bigint"), "last_crawl_time"))


# ---------------------------------------------------------------- search

def page_hits(spark: SparkSession, tables_dir: str, source: str | None = None) -> DataFrame:
    """Hits of all ok search pages; a redelivered page gives its hits again."""
    return landed_hits(read_landed(spark, tables_dir), source)


def landed_hits(landed: DataFrame, source: str | None = None) -> DataFrame:
    pages = with_json(select_landed(landed, source, "search", ok=True))
    return search_hits(pages.where(is_ok_json()))


def explode_search_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per hit on ok search pages, with page and position."""
    hits = page_hits(spark, tables_dir).select(
        "fetch_id", "source", "record_key", F.col("run_id").cast("bigint"), "position", "hit_id")
    return hits.dropDuplicates(["fetch_id", "position"])


def met_search_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    hits = page_hits(spark, tables_dir, "met")
    return hits.select("run_id", F.col("hit_id").cast("bigint").alias("object_id")).distinct()


def union_search_ids(spark: SparkSession, tables_dir: str, cursor: int | None = DEFAULT_CURSOR) -> DataFrame:
    """Distinct MET ids found per run above the resume cursor; new when no
    earlier run's searches found them."""
    ids = met_search_ids(spark, tables_dir)
    if cursor is not None:
        ids = ids.where(F.col("object_id") > cursor)
    first = ids.groupBy("object_id").agg(F.min("run_id").alias("_first"))
    return ids.join(first, "object_id").select(
        F.col("run_id").cast("bigint"), "object_id", (F.col("run_id") == F.col("_first")).alias("is_new"))


def met_worklist_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per run: ids not yet collected first, ascending, then known ids."""
    ids = met_search_ids(spark, tables_dir)
    fetched = (met_objects(spark, tables_dir)
               .select(F.col("object_id").cast("bigint").alias("object_id"), "run_id")
               .groupBy("object_id").agg(F.min("run_id").alias("_first_ok")))
    tagged = ids.join(fetched, "object_id", "left").withColumn(
        "is_new", ~F.coalesce(F.col("_first_ok") < F.col("run_id"), F.lit(False)))
    tagged = tagged.withColumn("_known", (~F.col("is_new")).cast("int"))
    numbered = assign_ids(tagged, ["run_id", "_known", "object_id"], 1, "_gid", small_groups=2)
    starts = numbered.groupBy("run_id").agg(F.min("_gid").alias("_g0"))
    return numbered.join(F.broadcast(starts), "run_id").select(
        F.col("run_id").cast("bigint"), (F.col("_gid") - F.col("_g0") + 1).alias("rank"),
        "object_id", "is_new")


# ------------------------------------------------------------------- PMA

PMA_HIT_FIELDS = ["title", "artist", "date", "category", "summary", "imageUrl"]
PMA_DETAIL_FIELDS = ["Dimensions", "CreditLine", "Medium", "Dynasty"]


def pma_responses(landed: DataFrame) -> DataFrame:
    """What the PMA responses say, from one pass over the bodies: a row for each hit of
    a search page, and one for any other response with its error or detail fields.

    ``_hit`` is null for hits out of scope.  Redelivered copies stay."""
    read = with_json(select_landed(landed, "pma")).withColumn("error", fetch_error(F.col("_obj")))
    results = F.when((F.col("kind") == "search") & is_ok_json(), page_results())
    return read.select("*", F.posexplode_outer(results).alias("position", "_hit")).select(
        *FETCH_COLS, "error", "url", "fetched_at", "position", F.variant_get("_hit", "$.uuid", "string").alias("hit_id"),
        F.when(chinese_scope(), F.struct(*[hit_field(name).alias(name) for name in PMA_HIT_FIELDS])).alias("_hit"),
        (is_ok_json() & (F.size("_obj") > 0)).alias("_usable"),
        F.struct(*[F.col("_obj")[name].alias(name) for name in PMA_DETAIL_FIELDS]).alias("_det"))


def scope_hits(responses: DataFrame) -> DataFrame:
    """First hit per uuid within a run (page order), then the Chinese scope."""
    hits = responses.where((F.col("kind") == "search") & F.col("hit_id").isNotNull())
    o = F.struct("fetched_at", "fetch_id", "position")
    first = (hits.groupBy("run_id", "hit_id")
             .agg(F.min_by(F.struct("_hit", "url", "fetched_at", "fetch_id", "position"), o).alias("h"))
             .select("run_id", F.col("hit_id").alias("uuid"), "h.*"))
    return first.where(F.col("_hit").isNotNull())


def detail_responses(responses: DataFrame) -> DataFrame:
    """The four detail fields of each response; redelivered copies stay, since
    taking a key's last detail or last status does not mind them."""
    return responses.where(F.col("kind") == "detail").select(
        "record_key", "run_id", "fetched_at", "fetch_id", "status", "_usable", "_det")


def pma_scope_hits(landed: DataFrame) -> DataFrame:
    return scope_hits(pma_responses(landed))


def pma_details(landed: DataFrame) -> DataFrame:
    return detail_responses(pma_responses(landed))


def pma_records(landed: DataFrame, image_host=None, site=None):
    """``detailed_hits`` of landed responses."""
    return detailed_hits(pma_responses(landed), image_host, site)


def detailed_hits(responses: DataFrame, image_host=None, site=None, details: DataFrame | None = None):
    """(records, outstanding hits): each scoped hit joined to the last usable
    detail of its uuid fetched in the same or an earlier run.  ``details`` are
    usable ones from runs before those of ``responses``."""
    hits = scope_hits(responses)
    det = detail_responses(responses).where("_usable")
    if details is not None:
        det = det.unionByName(details, allowMissingColumns=True)
    h = hits.select(F.col("uuid"), "run_id", F.lit(1).alias("_is_hit"), "fetched_at", "fetch_id",
                    "_hit", "url", "position", F.lit(None).cast(det.schema["_det"].dataType).alias("_det"))
    d = det.select(F.col("record_key").alias("uuid"), "run_id", F.lit(0).alias("_is_hit"), "fetched_at",
                   "fetch_id", F.lit(None).cast(hits.schema["_hit"].dataType).alias("_hit"),
                   F.lit(None).cast("string").alias("url"), F.lit(None).cast("int").alias("position"), "_det")
    both = h.unionByName(d)
    asof = with_last_non_null(both, "uuid", ["run_id", "_is_hit", "fetched_at", "fetch_id"], "_det", "_detail")
    host = F.lit(image_host) if image_host else default_image_host(F.col("url"))
    root = F.lit(site) if site else site_root(F.col("url"))
    # both results read the scan's outcome, which is written once
    found = materialize(asof.where(F.col("_is_hit") == 1).select(
        "uuid", "run_id", "fetched_at", "fetch_id", "position", F.col("_detail").isNotNull().alias("_complete"),
        "_hit.title", "_hit.artist", "_hit.date", "_hit.category", "_hit.summary",
        iiif_image_url(F.col("_hit.imageUrl"), host).alias("image_url"),
        F.concat(root, F.lit("/collection/object/"), F.col("uuid")).alias("detail_url"),
        F.col("_detail")["Dimensions"].alias("dimensions"), F.col("_detail")["CreditLine"].alias("credit"),
        F.col("_detail")["Medium"].alias("medium"), F.col("_detail")["Dynasty"].alias("dynasty"))
        .withColumn("digest", record_digest(PMA_VALUE_COLS)))
    return found.where("_complete").drop("_complete"), found.where("not _complete").select("uuid", "run_id", "fetch_id")


PMA_VALUE_COLS = ["title", "artist", "date", "category", "summary", "image_url", "detail_url",
                  "dimensions", "credit", "medium", "dynasty"]


def pma_labelled(spark: SparkSession, tables_dir: str, image_host=None, site=None) -> DataFrame:
    records, _ = pma_records(read_landed(spark, tables_dir), image_host, site)
    return label_changes(records, "uuid", ORDER)


def collect_pma_changes(spark: SparkSession, tables_dir: str, image_host=None, site=None) -> DataFrame:
    """Current PMA table: last record per uuid with its number of versions."""
    cur = current_records(pma_labelled(spark, tables_dir, image_host, site), "uuid", ORDER, PMA_VALUE_COLS)
    return cur.drop("first_run")


def complete_image_urls(spark: SparkSession, tables_dir: str, image_host=None, site=None) -> DataFrame:
    """PMA hits with image ids completed into URLs and detail URLs built."""
    hits = page_hits(spark, tables_dir, "pma")
    host = F.lit(image_host) if image_host else default_image_host(F.col("url"))
    root = F.lit(site) if site else site_root(F.col("url"))
    return hits.select("fetch_id", "position", F.col("hit_id").alias("uuid"),
                       iiif_image_url(hit_field("imageUrl"), host).alias("image_url"),
                       F.concat(root, F.lit("/collection/object/"), F.col("hit_id")).alias("detail_url")
                       ).dropDuplicates(["fetch_id", "position"])


def outstanding_pma_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoped PMA hits whose uuid never got a usable detail response."""
    landed = read_landed(spark, tables_dir)
    hits = pma_scope_hits(landed).groupBy("uuid").agg(F.min("run_id").alias("first_run"))
    det = pma_details(landed)
    summary = det.groupBy(F.col("record_key").alias("uuid")).agg(
        F.max(F.col("_usable").cast("int")).alias("_any_ok"),
        F.max_by("status", F.struct("fetched_at", "fetch_id")).alias("last_status"))
    out = hits.join(summary, "uuid", "left").where(F.coalesce(F.col("_any_ok"), F.lit(0)) == 0)
    return out.select("uuid", F.col("first_run").cast("bigint"), F.col("last_status").cast("int"))


# ------------------------------------------------------------------- AAM

def extract_detail_fields(spark: SparkSession, tables_dir: str, root=None) -> DataFrame:
    """Title, label map and image URL of each landed AAM detail page."""
    pages = aam_detail_pages(spark, tables_dir, root)
    return pages.where("has_fields").select("fetch_id", "record_key", "title", "fields", "image_url")


def extract_list_links(spark: SparkSession, tables_dir: str, root=None) -> DataFrame:
    """Absolute object links on landed AAM list pages, in page order."""
    links = extract_container_links(read_landed(spark, tables_dir, "aam", "list", ok=True), root)
    return links.select("fetch_id", "position", absolute_url(F.col("href"), F.col("root")).alias("link")
                        ).dropDuplicates(["fetch_id", "position"])


def aam_labelled(spark: SparkSession, tables_dir: str, root=None) -> DataFrame:
    return label_changes(aam_records(aam_detail_pages(spark, tables_dir, root)), "record_key", ORDER)


def with_page_digest(pages: DataFrame) -> DataFrame:
    return pages.withColumn("digest", F.md5(F.concat_ws(
        "|", F.to_json(F.struct("title", "image_url"), {"ignoreNullFields": "false"}), map_digest("fields"))))


def aam_records(pages: DataFrame) -> DataFrame:
    return with_page_digest(pages.where("has_fields"))


def collect_aam_changes(spark: SparkSession, tables_dir: str, root=None) -> DataFrame:
    """Current AAM table: last record per detail URL, changed keys moved to
    the end (position ranks keys by their last new or updated fetch)."""
    lab = aam_labelled(spark, tables_dir, root)
    o = F.struct(*[F.col(c) for c in ORDER])
    last = lab.groupBy("record_key").agg(F.max_by(F.struct("title", "fields", "image_url"), o).alias("_r"))
    moved = (lab.where(F.col("change_type") != "unchanged").groupBy("record_key")
             .agg(F.max(o).alias("_m")))
    cur = last.join(moved, "record_key").select(
        "record_key", "_r.*", F.col("_m.run_id").cast("bigint").alias("last_change_run"),
        *[F.col("_m")[c].alias(f"_p{i}") for i, c in enumerate(ORDER)])
    return assign_ids(cur, ["_p0", "_p1", "_p2"], 1, "position").drop("_p0", "_p1", "_p2")


def widen_detail_fields(spark: SparkSession, tables_dir: str, root=None) -> DataFrame:
    """Extracted AAM label maps as a wide raw table: the ten base columns,
    then every further label as a column in first-seen order (older rows
    blank there).  The driver holds one short string per label."""
    base = ["Title", "image_url", "detail_url", "Object number", "Artist", "Date", "Medium",
            "Dimensions", "Credit Line", "Culture"]
    pages = aam_detail_pages(spark, tables_dir, root).where("has_fields")
    labels = (pages.select(*ORDER, F.posexplode("field_order").alias("_pos", "label"))
              .groupBy("label").agg(F.min(F.struct(*ORDER, "_pos")).alias("_first"))
              .orderBy("_first").collect())
    extra = [r["label"] for r in labels if r["label"] not in base]
    cols = [F.col("title").alias("Title"), F.col("image_url"), F.col("record_key").alias("detail_url")]
    cols += [F.try_element_at("fields", F.lit(lbl)).alias(lbl) for lbl in base[3:]]
    cols += [F.try_element_at("fields", F.lit(lbl)).alias(lbl) for lbl in extra]
    numbered = pages.select(*ORDER, *cols)
    return assign_ids(numbered, ORDER, 0, "_seq").drop(*ORDER)


# ------------------------------------------------------------- summaries

def source_change_logs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One change-log row per run of the Philadelphia and Asian Art Museum
    collections: label counts, and the new and updated keys in record order."""
    pma = change_log(pma_labelled(spark, tables_dir), "run_id", "uuid", [*ORDER, "position"])
    aam = change_log(aam_labelled(spark, tables_dir), "run_id", "record_key", ORDER)
    return pma.select(F.lit("pma").alias("source"), "*").unionByName(aam.select(F.lit("aam").alias("source"), "*"))


def change_counts(landed: DataFrame, pages: DataFrame) -> DataFrame:
    """New, updated and unchanged records of each source and run.  ``pages`` are the
    extracted AAM detail pages."""
    pma, _ = pma_records(landed)
    sources = {"met": (met_records(select_landed(landed, "met", "object", ok=True)), "record_key"),
               "pma": (pma, "uuid"), "aam": (aam_records(pages), "record_key")}
    out = None
    for source, (records, key) in sources.items():
        # labels need no values, only their digest
        labelled = label_changes(records.select(key, *ORDER, "digest"), key, ORDER)
        counts = labelled.groupBy("run_id").agg(*[
            F.count_if(F.col("change_type") == kind).cast("bigint").alias(f"{kind}_count") for kind in ("new", "updated", "unchanged")])
        counts = counts.select(F.lit(source).alias("source"), F.col("run_id").cast("bigint"), "new_count", "updated_count", "unchanged_count")
        out = counts if out is None else out.unionByName(counts)
    return out


def latest_run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Last change-log row of each source that has run."""
    counts = change_counts(read_landed(spark, tables_dir), aam_detail_pages(spark, tables_dir))
    row = F.struct("run_id", "new_count", "updated_count", "unchanged_count")
    return counts.groupBy("source").agg(F.max_by(row, "run_id").alias("r")).select("source", "r.*")


def crawl_run_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawler health per source and run: distinct fetches, failures by
    error, the change labels of the run's usable records and the share of
    fetches that went to dead letters.

    Each input is first reduced to one row per (source, run) - counts from
    map-side combined aggregates - so the joins at the end work on a table
    of a few rows per run however large the landing table grows.
    """
    keys, landed = ["source", "run_id"], read_landed(spark, tables_dir)
    pages = materialize(detail_pages(landed).select("fetch_id", "record_key", "run_id", "fetched_at", "title", "fields", "image_url", "has_fields"))
    fetched = (landed.select("fetch_id", *keys).dropDuplicates(["fetch_id"])
               .groupBy(*keys).agg(F.count(F.lit(1)).alias("fetches")))
    dead = dead_letters(landed, pages).groupBy(*keys).agg(
        F.count_if(F.col("error") == "status").alias("status_failures"),
        F.count_if(F.col("error") == "unparsable").alias("unparsable"),
        F.count_if(F.col("error") == "no_fields").alias("no_fields"),
        F.count(F.lit(1)).alias("dead_letters"))
    report = fetched.join(dead, keys, "left").join(change_counts(landed, pages), keys, "left")
    zero = F.lit(0).cast("bigint")
    counted = ["status_failures", "unparsable", "no_fields", "dead_letters", "new_count", "updated_count",
               "unchanged_count"]
    report = report.select(*keys, F.col("fetches").cast("bigint"),
                           *[F.coalesce(F.col(c).cast("bigint"), zero).alias(c) for c in counted])
    return report.withColumn("dead_letter_share", F.col("dead_letters") / F.col("fetches"))


# ----------------------------------------------------- raw export changes

def met_raw_labelled(spark: SparkSession, tables_dir: str, earlier: DataFrame | None = None) -> DataFrame:
    raw = read_table(spark, tables_dir, "met_raw").withColumn("digest", record_digest(MET_VALUE_COLS))
    return label_changes(raw, "object_id", ["_seq"], earlier=earlier)


def detect_raw_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each MET export row labelled against the previous row of its object."""
    return met_raw_labelled(spark, tables_dir).select("_seq", "object_id", "change_type")


def apply_changes_modes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Target rows after writing the changed export rows in each mode."""
    lab = met_raw_labelled(spark, tables_dir)
    out = None
    for mode in ("in_place", "move_to_end", "append"):
        t = apply_changes(lab, "object_id", ["_seq"], mode).select(
            F.lit(mode).alias("mode"), "position", "object_id", F.col("_seq").alias("seq"))
        out = t if out is None else out.unionByName(t)
    return out


# ------------------------------------------------------------ reference SQL
# DuckDB statements over the same tables that state what the MET collection
# and search jobs return; the tests compare the jobs with them.

_MET_OK_OBJECTS_SQL = """
WITH fetches AS (
  SELECT * FROM landed WHERE source = 'met' AND kind = 'object'
  QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY fetch_id) = 1),
ok AS (
  SELECT * FROM fetches
  WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
flat AS (
  SELECT fetch_id, record_key, run_id, fetched_at,
    regexp_extract(string_split(record_key, '/')[-1], '^([0-9]+)', 1) AS object_id,
    CASE WHEN json_extract(body, '$.title') IS NULL THEN 'Unknown' ELSE body->>'$.title' END AS title,
    CASE WHEN json_extract(body, '$.objectDate') IS NULL THEN 'Unknown' ELSE body->>'$.objectDate' END AS period,
    CASE WHEN json_extract(body, '$.medium') IS NULL THEN 'Unknown' ELSE body->>'$.medium' END AS medium,
    CASE WHEN json_extract(body, '$.primaryImage') IS NULL THEN 'Unknown' ELSE body->>'$.primaryImage' END AS image,
    CASE WHEN coalesce(body->>'$.primaryImage', '') = '' THEN 'Unknown' ELSE body->>'$.primaryImage' END
      AS image_download_link,
    CASE WHEN json_extract(body, '$.objectURL') IS NULL THEN 'Unknown' ELSE body->>'$.objectURL' END AS object_url,
    CASE WHEN coalesce(body->>'$.artistDisplayName', '') = '' THEN 'Unknown' ELSE body->>'$.artistDisplayName' END
      AS artist
  FROM ok)"""

_MET_LABELLED_SQL = _MET_OK_OBJECTS_SQL + """,
prev AS (
  SELECT *, lag(struct_pack(object_id, title, period, medium, image, image_download_link, object_url, artist))
      OVER (PARTITION BY record_key ORDER BY run_id, fetched_at, fetch_id) AS _prev,
    row_number() OVER (PARTITION BY record_key ORDER BY run_id, fetched_at, fetch_id) AS _k
  FROM flat),
labelled AS (
  SELECT *, CASE WHEN _k = 1 THEN 'new'
                 WHEN _prev IS DISTINCT FROM struct_pack(object_id, title, period, medium, image,
                      image_download_link, object_url, artist) THEN 'updated'
                 ELSE 'unchanged' END AS change_type
  FROM prev)"""

FLATTEN_MET_OBJECTS_SQL = _MET_OK_OBJECTS_SQL + """
SELECT fetch_id, record_key, object_id, title, period, medium, image, image_download_link, object_url, artist
FROM flat
"""

COLLECT_MET_CHANGES_SQL = _MET_LABELLED_SQL + """
SELECT record_key,
  arg_max_null(object_id, (run_id, fetched_at, fetch_id)) AS object_id,
  arg_max_null(title, (run_id, fetched_at, fetch_id)) AS title,
  arg_max_null(period, (run_id, fetched_at, fetch_id)) AS period,
  arg_max_null(medium, (run_id, fetched_at, fetch_id)) AS medium,
  arg_max_null(image, (run_id, fetched_at, fetch_id)) AS image,
  arg_max_null(image_download_link, (run_id, fetched_at, fetch_id)) AS image_download_link,
  arg_max_null(object_url, (run_id, fetched_at, fetch_id)) AS object_url,
  arg_max_null(artist, (run_id, fetched_at, fetch_id)) AS artist,
  min(run_id) AS first_run,
  count(*) FILTER (WHERE change_type <> 'unchanged') AS versions
FROM labelled GROUP BY record_key
"""

MET_CHANGE_LOG_SQL = _MET_LABELLED_SQL + """
SELECT run_id,
  count(*) FILTER (WHERE change_type = 'new') AS new_count,
  count(*) FILTER (WHERE change_type = 'updated') AS updated_count,
  count(*) FILTER (WHERE change_type = 'unchanged') AS unchanged_count,
  count(*) AS total_scanned,
  coalesce(list(object_id ORDER BY fetched_at, fetch_id) FILTER (WHERE change_type = 'new'), []) AS new_ids,
  coalesce(list(object_id ORDER BY fetched_at, fetch_id) FILTER (WHERE change_type = 'updated'), []) AS updated_ids
FROM labelled GROUP BY run_id
"""

PREVIEW_CHANGES_SQL = _MET_LABELLED_SQL + """
SELECT run_id, change_type, rank::INT AS rank, object_id, total FROM (
  SELECT run_id, change_type, object_id,
    row_number() OVER (PARTITION BY run_id, change_type ORDER BY fetched_at, fetch_id) AS rank,
    count(*) OVER (PARTITION BY run_id, change_type) AS total
  FROM labelled WHERE change_type IN ('new', 'updated'))
WHERE rank <= 10
"""

CHANGE_STATE_SNAPSHOTS_SQL = _MET_OK_OBJECTS_SQL + """,
runs AS (SELECT run_id, max(fetched_at) AS last_crawl_time FROM flat GROUP BY run_id),
key_runs AS (SELECT DISTINCT record_key, run_id FROM flat),
state AS (
  SELECT r.run_id, k.record_key, max(k.run_id) AS last_seen_run
  FROM runs r JOIN key_runs k ON k.run_id <= r.run_id
  GROUP BY r.run_id, k.record_key)
SELECT s.run_id, s.record_key, s.last_seen_run,
  count(*) OVER (PARTITION BY s.run_id) AS total_records, r.last_crawl_time
FROM state s JOIN runs r USING (run_id)
"""

_SEARCH_PAGES_SQL = """
WITH fetches AS (
  SELECT * FROM landed WHERE kind = 'search'
  QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY fetch_id) = 1),
pages AS (
  SELECT * FROM fetches
  WHERE status = 200 AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END),
met_pages AS (
  SELECT fetch_id, source, record_key, run_id,
    CASE WHEN json_type(body, '$.objectIDs') = 'ARRAY'
         THEN from_json(json_extract(body, '$.objectIDs'), '["BIGINT"]') END AS ids
  FROM pages WHERE source = 'met'),
met_hits AS (
  SELECT fetch_id, source, record_key, run_id, position, ids[position + 1] AS object_id
  FROM (SELECT *, unnest(generate_series(0, len(ids) - 1)) AS position FROM met_pages WHERE ids IS NOT NULL)),
pma_pages AS (
  SELECT fetch_id, source, record_key, run_id,
    CASE WHEN json_type(body, '$.result') = 'ARRAY'
         THEN from_json(json_extract(body, '$.result'), '["JSON"]') END AS hits
  FROM pages WHERE source = 'pma'),
pma_hits AS (
  SELECT fetch_id, source, record_key, run_id, position, hits[position + 1]->>'$.uuid' AS hit_id
  FROM (SELECT *, unnest(generate_series(0, len(hits) - 1)) AS position FROM pma_pages WHERE hits IS NOT NULL))"""

EXPLODE_SEARCH_HITS_SQL = _SEARCH_PAGES_SQL + """
SELECT fetch_id, source, record_key, run_id, position::INT AS position, object_id::VARCHAR AS hit_id FROM met_hits
UNION ALL
SELECT fetch_id, source, record_key, run_id, position::INT AS position, hit_id FROM pma_hits
"""

UNION_SEARCH_IDS_SQL = _SEARCH_PAGES_SQL + f""",
found AS (SELECT DISTINCT run_id, object_id FROM met_hits WHERE object_id > {DEFAULT_CURSOR})
SELECT run_id, object_id, run_id = min(run_id) OVER (PARTITION BY object_id) AS is_new FROM found
"""

MET_WORKLIST_ORDER_SQL = _SEARCH_PAGES_SQL + """,
found AS (SELECT DISTINCT run_id, object_id FROM met_hits),
fetched AS (
  SELECT TRY_CAST(regexp_extract(string_split(record_key, '/')[-1], '^([0-9]+)', 1) AS BIGINT) AS object_id,
    min(run_id) AS first_ok
  FROM landed
  WHERE source = 'met' AND kind = 'object' AND status = 200
    AND CASE WHEN json_valid(body) THEN json_type(body) = 'OBJECT' ELSE false END
  GROUP BY 1),
tagged AS (
  SELECT f.run_id, f.object_id, NOT coalesce(k.first_ok < f.run_id, false) AS is_new
  FROM found f LEFT JOIN fetched k ON k.object_id = f.object_id)
SELECT run_id, row_number() OVER (PARTITION BY run_id ORDER BY NOT is_new, object_id) AS rank, object_id, is_new
FROM tagged
"""

_RAW_LABELLED_SQL = """
WITH prev AS (
  SELECT _seq, object_id,
    struct_pack(object_id, title, period, medium, image, image_download_link, object_url, artist) AS cur,
    lag(struct_pack(object_id, title, period, medium, image, image_download_link, object_url, artist)) OVER w AS prev,
    row_number() OVER w AS k
  FROM met_raw WINDOW w AS (PARTITION BY object_id ORDER BY _seq)),
labelled AS (
  SELECT _seq, object_id,
    CASE WHEN k = 1 THEN 'new' WHEN prev IS NOT DISTINCT FROM cur THEN 'unchanged' ELSE 'updated' END AS change_type
  FROM prev)"""

DETECT_RAW_CHANGES_SQL = _RAW_LABELLED_SQL + """
SELECT _seq, object_id, change_type FROM labelled
"""

APPLY_CHANGES_MODES_SQL = _RAW_LABELLED_SQL + """,
written AS (SELECT * FROM labelled WHERE change_type <> 'unchanged'),
per_key AS (SELECT object_id, min(_seq) AS first_seq, max(_seq) AS last_seq FROM written GROUP BY object_id)
SELECT 'in_place' AS mode, row_number() OVER (ORDER BY first_seq) AS position, object_id, last_seq AS seq FROM per_key
UNION ALL
SELECT 'move_to_end', row_number() OVER (ORDER BY last_seq), object_id, last_seq FROM per_key
UNION ALL
SELECT 'append', row_number() OVER (ORDER BY _seq), object_id, _seq FROM written
"""

COMPLETE_IMAGE_URLS_SQL = _SEARCH_PAGES_SQL + """,
pma_urls AS (
  SELECT h.fetch_id, h.position, h.hit_id AS uuid, p.url,
    p_hits.hits[h.position + 1]->>'$.imageUrl' AS image_id,
    regexp_extract(p.url, '^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)', 1) AS root
  FROM pma_hits h JOIN pages p USING (fetch_id) JOIN pma_pages p_hits USING (fetch_id))
SELECT fetch_id, position::INT AS position, uuid,
  CASE WHEN image_id IS NULL THEN NULL
       WHEN starts_with(image_id, 'http') OR image_id = '' THEN image_id
       ELSE replace(root, '://www.', '://iiif.') || '/iiif/2/' || image_id || '/full/^300,/0/default.jpg' END
    AS image_url,
  root || '/collection/object/' || uuid AS detail_url
FROM pma_urls
"""

OUTSTANDING_PMA_FAILURES_SQL = _SEARCH_PAGES_SQL + """,
hits AS (
  SELECT h.run_id, h.hit_id AS uuid, p.fetched_at, h.fetch_id, h.position, ph.hits[h.position + 1] AS hit
  FROM pma_hits h JOIN pages p USING (fetch_id) JOIN pma_pages ph USING (fetch_id)
  WHERE h.hit_id IS NOT NULL),
first_hits AS (
  SELECT run_id, uuid, arg_min(hit, (fetched_at, fetch_id, position)) AS hit FROM hits GROUP BY run_id, uuid),
scoped AS (
  SELECT uuid, min(run_id) AS first_run FROM first_hits
  WHERE json_type(hit, '$.constituents') = 'VARCHAR' AND contains(hit->>'$.constituents', 'Chinese')
  GROUP BY uuid),
details AS (
  SELECT * FROM landed WHERE source = 'pma' AND kind = 'detail'
  QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY fetch_id) = 1),
per_uuid AS (
  SELECT record_key AS uuid,
    bool_or(status = 200 AND CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
                                  THEN len(json_keys(body)) > 0 ELSE false END) AS any_ok,
    arg_max(status, (fetched_at, fetch_id)) AS last_status
  FROM details GROUP BY record_key)
SELECT s.uuid, s.first_run, d.last_status
FROM scoped s LEFT JOIN per_uuid d USING (uuid)
WHERE NOT coalesce(d.any_ok, false)
"""

_PMA_VALUES = "title, artist, date, category, summary, image_url, detail_url, dimensions, credit, medium, dynasty"

COLLECT_PMA_CHANGES_SQL = _SEARCH_PAGES_SQL + f""",
hits AS (
  SELECT h.run_id, h.hit_id AS uuid, p.url, p.fetched_at, h.fetch_id, h.position, ph.hits[h.position + 1] AS hit
  FROM pma_hits h JOIN pages p USING (fetch_id) JOIN pma_pages ph USING (fetch_id)
  WHERE h.hit_id IS NOT NULL),
first_hits AS (
  SELECT run_id, uuid,
    arg_min(struct_pack(hit, url, fetched_at, fetch_id, position), (fetched_at, fetch_id, position)) AS f
  FROM hits GROUP BY run_id, uuid),
scoped AS (
  SELECT run_id, uuid, f.hit AS hit, f.url AS url, f.fetched_at AS fetched_at, f.fetch_id AS fetch_id
  FROM first_hits
  WHERE json_type(f.hit, '$.constituents') = 'VARCHAR' AND contains(f.hit->>'$.constituents', 'Chinese')),
details AS (
  SELECT * FROM landed WHERE source = 'pma' AND kind = 'detail' AND status = 200
    AND CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT' THEN len(json_keys(body)) > 0 ELSE false END
  QUALIFY row_number() OVER (PARTITION BY fetch_id ORDER BY fetch_id) = 1),
with_detail AS (
  SELECT s.*,
    (SELECT arg_max(d.body, (d.run_id, d.fetched_at, d.fetch_id)) FROM details d
     WHERE d.record_key = s.uuid AND d.run_id <= s.run_id) AS detail,
    regexp_extract(s.url, '^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)', 1) AS root
  FROM scoped s),
records AS (
  SELECT uuid, run_id, fetched_at, fetch_id,
    hit->>'$.title' AS title, hit->>'$.artist' AS artist, hit->>'$.date' AS date,
    hit->>'$.category' AS category, hit->>'$.summary' AS summary,
    CASE WHEN hit->>'$.imageUrl' IS NULL THEN NULL
         WHEN starts_with(hit->>'$.imageUrl', 'http') OR hit->>'$.imageUrl' = '' THEN hit->>'$.imageUrl'
         ELSE replace(root, '://www.', '://iiif.') || '/iiif/2/' || (hit->>'$.imageUrl') || '/full/^300,/0/default.jpg'
    END AS image_url,
    root || '/collection/object/' || uuid AS detail_url,
    detail->>'$.Dimensions' AS dimensions, detail->>'$.CreditLine' AS credit,
    detail->>'$.Medium' AS medium, detail->>'$.Dynasty' AS dynasty
  FROM with_detail WHERE detail IS NOT NULL),
labelled AS (
  SELECT *,
    row_number() OVER w = 1
      OR lag(struct_pack({_PMA_VALUES})) OVER w IS DISTINCT FROM struct_pack({_PMA_VALUES}) AS changed
  FROM records WINDOW w AS (PARTITION BY uuid ORDER BY run_id, fetched_at, fetch_id))
SELECT uuid, l.title, l.artist, l.date, l.category, l.summary, l.image_url, l.detail_url, l.dimensions, l.credit,
  l.medium, l.dynasty, versions
FROM (
  SELECT uuid, arg_max_null(struct_pack({_PMA_VALUES}), (run_id, fetched_at, fetch_id)) AS l,
    count(*) FILTER (WHERE changed) AS versions
  FROM labelled GROUP BY uuid)
"""
