"""Cleaning the three raw catalogue exports into canonical artifacts.

Each source is a profile: an ordered list of cleaning steps and a
projection onto the canonical artifact columns.  Order matters - for the
San Francisco export the detail-URL de-duplication runs before the
completeness check, so an incomplete first row removes its complete twin.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitrine.functions import rules
from vitrine.functions.chronology import with_period_years, year_to_dynasty
from vitrine.functions.sql_text import (date_text_sql, era_sql, markup_sql, nullif_blank_sql, numeric_year_sql,
                                        period_years_sql, sql_blank, sql_strip, year_dynasty_sql)
from vitrine.functions.text import blank_to_null, is_blank, normalize_date, strip, strip_markup
from vitrine.operators.classify import material_type, pma_dynasty_id, with_era
from vitrine.operators.ids import assign_ids
from vitrine.plans.steps import Step, exact_duplicates_step, funnel, run_steps
from vitrine.session import materialize
from vitrine.sources.tables import read_table
from vitrine.sources.warehouse import new_folder, reload_table, write_table

CANONICAL = [
    ("id", "bigint"), ("object_id", "string"), ("title_zh", "string"), ("title_en", "string"),
    ("time_period", "string"), ("dynasty_id", "bigint"), ("type", "string"), ("material", "string"),
    ("description", "string"), ("dimensions", "string"), ("museum_id", "bigint"),
    ("location_id", "bigint"), ("detail_url", "string"), ("image_url", "string"),
    ("image_path", "string"), ("credit_line", "string"), ("accession_number", "string"),
    ("crawl_date", "date"), ("image_validated", "tinyint"), ("last_updated", "timestamp"),
    ("created_at", "timestamp"), ("place_of_origin", "string"), ("_raw_id", "string"), ("_seq", "bigint"),
]

DEFAULT_START = {"pma": 1, "met": 2501, "aam": 5527}


def _run_date(run_date) -> Column:
    return F.current_date() if run_date is None else F.lit(run_date).cast("date")


def _canonical(df: DataFrame, values: dict[str, Column]) -> DataFrame:
    cols = []
    for name, dtype in CANONICAL:
        v = values.get(name)
        cols.append((v if v is not None else F.lit(None)).cast(dtype).alias(name))
    return df.select(*cols)


# ---------------------------------------------------------------- profiles

def met_steps() -> list[Step]:
    def add_years(df):
        df = with_period_years(df, "period")
        return df.withColumn("dynasty_id", year_to_dynasty(F.col("mid_year")))
    return [
        exact_duplicates_step(),
        Step("require_media", fails=lambda: is_blank("image") | (strip("image") == "no_image")),
        Step("require_fields", fails=lambda: is_blank("title") | is_blank("period") | is_blank("image")),
        Step("dedup_detail_url", first_by=lambda: strip("object_url")),
        Step("require_dynasty", prepare=add_years, fails=lambda: F.col("dynasty_id").isNull()),
    ]


def pma_steps() -> list[Step]:
    def add_dynasty(df):
        return df.withColumn("dynasty_id", pma_dynasty_id(strip("dynasty")))
    return [
        exact_duplicates_step(),
        Step("require_media", fails=lambda: is_blank("image_url") | is_blank("detail_url")),
        Step("require_fields", fails=lambda: is_blank("title") | is_blank("date")
             | is_blank("dynasty") | is_blank("medium")),
        Step("dedup_detail_url", first_by=lambda: strip("detail_url")),
        Step("require_dynasty", prepare=add_dynasty, fails=lambda: F.col("dynasty_id").isNull()),
    ]


def aam_steps(dynasties: DataFrame) -> list[Step]:
    def add_date(df):
        return df.withColumn("_norm_date", normalize_date(F.col("date"), rules.AAM_DATE_QUALIFIERS))

    def add_era(df):
        return with_era(df, dynasties, "dynasty", "period", "date")
    return [
        exact_duplicates_step(),
        Step("filter_scope", fails=lambda: ~(strip("department") == "Chinese Art")),
        Step("require_media", fails=lambda: is_blank("image_url")),
        Step("dedup_detail_url", first_by=lambda: strip("detail_url")),
        Step("require_fields", fails=lambda: is_blank("object_number") | is_blank("title") | is_blank("date")
             | (is_blank("materials") & is_blank("medium"))),
        Step("require_numeric_date", prepare=add_date, fails=lambda: ~F.col("_norm_date").rlike("^[0-9-]")),
        Step("require_dynasty", prepare=add_era, fails=lambda: F.col("dynasty_id").isNull()),
    ]


# ------------------------------------------------------------- projections

def project_met(kept: DataFrame, run_date=None, start=DEFAULT_START["met"]) -> DataFrame:
    df = assign_ids(kept, ["_seq"], start)
    material = strip("medium")
    material = F.when(is_blank("medium") | (F.lower(material) == "unknown"), F.lit(None)).otherwise(material)
    return _canonical(df.withColumn("_material", material), {
        "id": F.col("id"), "object_id": F.col("id").cast("string"),
        "title_en": strip("title"), "time_period": strip("period"),
        "dynasty_id": F.col("dynasty_id"), "type": material_type(F.col("_material")),
        "material": F.col("_material"), "description": F.col("_material"),
        "detail_url": strip("object_url"), "image_url": strip("image"),
        "image_validated": F.lit(1), "museum_id": F.lit(rules.MUSEUM_IDS["met"]),
        "crawl_date": _run_date(run_date), "_raw_id": strip("object_id"), "_seq": F.col("_seq"),
    })


def project_pma(kept: DataFrame, run_date=None, start=DEFAULT_START["pma"]) -> DataFrame:
    df = assign_ids(kept, ["_seq"], start)
    rd = _run_date(run_date)
    desc = strip_markup(F.col("summary"))
    return _canonical(df, {
        "id": F.col("id"), "object_id": F.col("id").cast("string"),
        "accession_number": blank_to_null("uuid"), "title_en": strip("title"),
        "time_period": strip("date"), "dynasty_id": F.col("dynasty_id"),
        "type": blank_to_null("category"), "material": blank_to_null("medium"),
        "description": F.when(desc == "", F.lit(None)).otherwise(desc),
        "dimensions": blank_to_null("dimensions"), "credit_line": blank_to_null("credit"),
        "detail_url": strip("detail_url"), "image_url": strip("image_url"),
        "museum_id": F.lit(rules.MUSEUM_IDS["pma"]), "crawl_date": rd,
        "last_updated": rd.cast("timestamp"), "created_at": rd.cast("timestamp"), "_raw_id": strip("uuid"),
        "_seq": F.col("_seq"),
    })


def project_aam(kept: DataFrame, run_date=None, start=DEFAULT_START["aam"]) -> DataFrame:
    df = assign_ids(kept, ["_seq"], start)
    material = F.coalesce(blank_to_null("materials"), blank_to_null("medium"))
    era = F.coalesce(blank_to_null("dynasty"), blank_to_null("period"))
    desc = F.when(era.isNotNull(), F.concat(era, F.lit("; "), material)).otherwise(material)
    return _canonical(df, {
        "id": F.col("id"), "object_id": F.col("id").cast("string"),
        "title_en": strip("title"), "time_period": F.col("_norm_date"),
        "dynasty_id": F.col("dynasty_id"), "type": blank_to_null("classifications"),
        "material": material, "description": desc, "dimensions": blank_to_null("dimensions"),
        "place_of_origin": blank_to_null("place_of_origin"), "credit_line": blank_to_null("credit_line"),
        "accession_number": strip("object_number"), "detail_url": strip("detail_url"),
        "image_url": strip("image_url"), "image_validated": F.lit(1),
        "museum_id": F.lit(rules.MUSEUM_IDS["aam"]), "crawl_date": _run_date(run_date), "_seq": F.col("_seq"),
    })


def annotate(source: str, raw: DataFrame, dynasties: DataFrame | None = None):
    steps = {"met": met_steps, "pma": pma_steps}.get(source)
    steps = steps() if steps else aam_steps(dynasties)
    # Checkpointed: the annotated rows feed both the cleaned table and the
    # funnel, and a filter on ``_drop_step`` must not be pushed back into the
    # date and era expressions, which would copy them into the predicate.
    return materialize(run_steps(raw, steps)), steps


def clean(source: str, raw: DataFrame, dynasties: DataFrame | None = None, run_date=None,
          start: int | None = None) -> DataFrame:
    """Canonical artifacts of one source (all canonical columns,
    ``_seq`` and ``_raw_id``, the id of the crawled record)."""
    annotated, _ = annotate(source, raw, dynasties)
    return clean_annotated(source, annotated, run_date, start)


def clean_annotated(source: str, annotated: DataFrame, run_date=None, start: int | None = None) -> DataFrame:
    kept = annotated.where(F.col("_drop_step").isNull())
    project = {"met": project_met, "pma": project_pma, "aam": project_aam}[source]
    # The cleaned catalogue is a published table that several jobs read.
    return materialize(project(kept, run_date, DEFAULT_START[source] if start is None else start))


def clean_source(spark: SparkSession, tables_dir: str, source: str, run_date=None,
                 start: int | None = None) -> DataFrame:
    raw = read_table(spark, tables_dir, f"{source}_raw")
    dyn = read_table(spark, tables_dir, "dynasties") if source == "aam" else None
    return clean(source, raw, dyn, run_date, start)


# -------------------------------------------------------------------- jobs

MET_COLUMNS = ["id", "object_id", "title_en", "time_period", "dynasty_id", "type", "material",
               "description", "detail_url", "image_url", "image_validated", "museum_id", "crawl_date"]
PMA_COLUMNS = ["id", "object_id", "accession_number", "title_en", "time_period", "dynasty_id", "type",
               "material", "description", "dimensions", "credit_line", "detail_url", "image_url",
               "museum_id", "crawl_date"]
AAM_COLUMNS = ["id", "object_id", "title_en", "time_period", "dynasty_id", "type", "material",
               "description", "dimensions", "place_of_origin", "credit_line", "accession_number",
               "detail_url", "image_url", "museum_id"]


def clean_met_catalogue(spark: SparkSession, tables_dir: str, run_date=None, start: int = 2501,
                        out_dir: str | None = None) -> DataFrame:
    """Cleaned Metropolitan catalogue: canonical artifacts with ids from ``start``.

    Under ``out_dir`` (a new folder by default) it leaves the table ``met`` with all
    canonical columns, and ``met_funnel`` with the rows that each step removed,
    those without a dynasty among them."""
    out_dir = out_dir or new_folder(spark, "met-catalogue")
    annotated, steps = annotate("met", read_table(spark, tables_dir, "met_raw"))
    cleaned = reload_table(clean_annotated("met", annotated, run_date, start), f"{out_dir}/met")
    write_table(funnel(annotated, steps, "met", cleaned), f"{out_dir}/met_funnel", "truncate")
    return cleaned.select(*MET_COLUMNS)


def clean_pma_catalogue(spark: SparkSession, tables_dir: str, run_date=None, start: int = 1) -> DataFrame:
    """Cleaned Philadelphia catalogue: markup removed, dynasty from keywords."""
    return clean_source(spark, tables_dir, "pma", run_date, start).select(*PMA_COLUMNS)


def clean_aam_catalogue(spark: SparkSession, tables_dir: str, run_date=None, start: int = 5527) -> DataFrame:
    """Cleaned San Francisco catalogue: scope, era cascade, numeric dates."""
    return clean_source(spark, tables_dir, "aam", run_date, start).select(*AAM_COLUMNS)


def cleaned_union(spark: SparkSession, tables_dir: str, run_date=None) -> DataFrame:
    """The three cleaned catalogues, stacked without matching across sources."""
    parts = [clean_source(spark, tables_dir, s, run_date) for s in ("pma", "met", "aam")]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def dynasty_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned artifacts per museum and dynasty, largest first.

    The label is the dimension's Chinese name, or the id as text when the
    dimension lacks the id.  Ties rank by the first id at which the dynasty
    occurs.  After one aggregate the work is on a table of a few dozen rows.
    """
    dyn = read_table(spark, tables_dir, "dynasties", ["id", "name_zh"])
    cleaned = cleaned_union(spark, tables_dir)
    counts = cleaned.groupBy("museum_id", "dynasty_id").agg(
        F.count(F.lit(1)).alias("artifacts"), F.min("id").alias("_first"))
    labelled = counts.join(dyn, counts.dynasty_id == dyn.id, "left")
    w = Window.partitionBy("museum_id").orderBy(F.desc("artifacts"), "_first")
    return labelled.select(
        "museum_id", "dynasty_id",
        F.coalesce(F.col("name_zh"), F.col("dynasty_id").cast("string")).alias("label"),
        F.col("artifacts").cast("bigint"), F.row_number().over(w).cast("int").alias("rank"))


def cleaning_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows left and removed after each cleaning step, per source."""
    out = None
    for source in ("met", "pma", "aam"):
        raw = read_table(spark, tables_dir, f"{source}_raw")
        dyn = read_table(spark, tables_dir, "dynasties") if source == "aam" else None
        annotated, steps = annotate(source, raw, dyn)
        cleaned = clean_annotated(source, annotated)
        f = funnel(annotated, steps, source, cleaned)
        out = f if out is None else out.unionByName(f)
    return out


# ------------------------------------------------------------ reference SQL

def _material_type_sql(material: str) -> str:
    groups = "".join(f"      WHEN lower({material}) LIKE '%{kw}%' THEN '{name}'\n"
                     for name, kws in rules.MATERIAL_TYPES for kw in kws)
    return f"""CASE
      WHEN {material} IS NULL THEN NULL
{groups}      ELSE '{rules.MATERIAL_DEFAULT_TYPE}'
    END"""


def _clean_met_sql(start: int, final: str | None = None) -> str:
    raw_cols = "object_id, title, period, medium, image, image_download_link, object_url, artist"
    periods = period_years_sql("alive", "period").replace("WITH texts AS", "texts AS", 1)
    material = f"CASE WHEN {sql_blank('medium')} OR lower({sql_strip('medium')}) = 'unknown' THEN NULL " \
               f"ELSE {sql_strip('medium')} END"
    return f"""
WITH firsts AS (
  SELECT * FROM met_raw
  QUALIFY _seq = min(_seq) OVER (PARTITION BY {raw_cols})),
with_media AS (
  SELECT * FROM firsts WHERE NOT ({sql_blank('image')} OR {sql_strip('image')} = 'no_image')),
complete AS (
  SELECT * FROM with_media WHERE NOT ({sql_blank('title')} OR {sql_blank('period')} OR {sql_blank('image')})),
alive AS (
  SELECT * FROM complete WHERE NOT {sql_blank('object_url')}
  QUALIFY row_number() OVER (PARTITION BY {sql_strip('object_url')} ORDER BY _seq) = 1),
{periods},
kept AS (
  SELECT *, {material} AS _material,
    {start - 1} + row_number() OVER (ORDER BY _seq) AS _id
  FROM years WHERE dynasty_id IS NOT NULL)""" + (final or f"""
SELECT _id::BIGINT AS id, _id::VARCHAR AS object_id, {sql_strip('title')} AS title_en,
  {sql_strip('period')} AS time_period, dynasty_id, {_material_type_sql('_material')} AS type,
  _material AS material, _material AS description, {sql_strip('object_url')} AS detail_url,
  {sql_strip('image')} AS image_url, 1::TINYINT AS image_validated, {rules.MUSEUM_IDS['met']}::BIGINT AS museum_id,
  current_date AS crawl_date, {sql_strip('object_id')} AS _raw_id
FROM kept
""")




def _first_of_equal_rows_sql(table: str, columns: str) -> str:
    return f"SELECT * FROM {table} QUALIFY _seq = min(_seq) OVER (PARTITION BY {columns})"


def _first_per_url_sql(table: str, url: str) -> str:
    return (f"SELECT * FROM {table} WHERE NOT {sql_blank(url)}\n"
            f"  QUALIFY row_number() OVER (PARTITION BY {sql_strip(url)} ORDER BY _seq) = 1")


def _clean_pma_sql(start: int, final: str | None = None) -> str:
    raw_cols = ("uuid, title, artist, date, dynasty, category, dimensions, medium, summary, credit, "
                "image_url, detail_url")
    t = "replace(lower(dynasty), " + ", ".join(f"'{w}', '{r}'" for w, r in rules.PMA_DYNASTY_CORRECTIONS) + ")"
    keywords = "".join(f"      WHEN contains({t}, '{kw}') THEN {dyn}\n" for kw, dyn in rules.PMA_DYNASTY_KEYWORDS)
    return f"""
WITH firsts AS ({_first_of_equal_rows_sql("pma_raw", raw_cols)}),
with_media AS (
  SELECT * FROM firsts WHERE NOT ({sql_blank('image_url')} OR {sql_blank('detail_url')})),
complete AS (
  SELECT * FROM with_media
  WHERE NOT ({sql_blank('title')} OR {sql_blank('date')} OR {sql_blank('dynasty')} OR {sql_blank('medium')})),
alive AS ({_first_per_url_sql("complete", "detail_url")}),
dated AS (
  SELECT *, CASE
{keywords}    END::BIGINT AS dynasty_id
  FROM alive),
kept AS (SELECT *, {start - 1} + row_number() OVER (ORDER BY _seq) AS _id FROM dated WHERE dynasty_id IS NOT NULL)""" + (final or f"""
SELECT _id::BIGINT AS id, _id::VARCHAR AS object_id, {nullif_blank_sql('uuid')} AS accession_number,
  {sql_strip('title')} AS title_en, {sql_strip('date')} AS time_period, dynasty_id,
  {nullif_blank_sql('category')} AS type, {nullif_blank_sql('medium')} AS material,
  nullif({markup_sql('summary')}, '') AS description, {nullif_blank_sql('dimensions')} AS dimensions,
  {nullif_blank_sql('credit')} AS credit_line, {sql_strip('detail_url')} AS detail_url,
  {sql_strip('image_url')} AS image_url, {rules.MUSEUM_IDS['pma']}::BIGINT AS museum_id, current_date AS crawl_date,
  current_date::TIMESTAMP AS last_updated, current_date::TIMESTAMP AS created_at,
  {sql_strip('uuid')} AS _raw_id
FROM kept
""")


def _clean_aam_sql(start: int, final: str | None = None) -> str:
    raw_cols = ("title, image_url, detail_url, object_number, artist, date, medium, dimensions, credit_line, "
                "culture, department, materials, dynasty, period, classifications, place_of_origin")
    text = f"lower(CASE WHEN NOT {sql_blank('dynasty')} THEN dynasty WHEN NOT {sql_blank('period')} THEN period END)"
    dyn, rule = era_sql("_era_text", "_year")
    material = f"coalesce({nullif_blank_sql('materials')}, {nullif_blank_sql('medium')})"
    era = f"coalesce({nullif_blank_sql('dynasty')}, {nullif_blank_sql('period')})"
    return f"""
WITH firsts AS ({_first_of_equal_rows_sql("aam_raw", raw_cols)}),
scoped AS (SELECT * FROM firsts WHERE coalesce({sql_strip('department')} = 'Chinese Art', false)),
with_media AS (SELECT * FROM scoped WHERE NOT {sql_blank('image_url')}),
alive AS ({_first_per_url_sql("with_media", "detail_url")}),
complete AS (
  SELECT * FROM alive
  WHERE NOT ({sql_blank('object_number')} OR {sql_blank('title')} OR {sql_blank('date')}
             OR ({sql_blank('materials')} AND {sql_blank('medium')}))),
dated AS (
  SELECT *, {date_text_sql('date', rules.AAM_DATE_QUALIFIERS)} AS _norm_date FROM complete),
numeric AS (
  SELECT *, {text} AS _era_text, {numeric_year_sql('_norm_date')} AS _year
  FROM dated WHERE coalesce(regexp_matches(_norm_date, '^[0-9-]'), false)),
ruled AS (SELECT *, {rule} AS _rule FROM numeric),
resolved AS (SELECT *, {dyn} AS dynasty_id FROM ruled),
kept AS (SELECT *, {start - 1} + row_number() OVER (ORDER BY _seq) AS _id FROM resolved WHERE dynasty_id IS NOT NULL)""" + (final or f"""
SELECT _id::BIGINT AS id, _id::VARCHAR AS object_id, {sql_strip('title')} AS title_en, _norm_date AS time_period,
  dynasty_id, {nullif_blank_sql('classifications')} AS type, {material} AS material,
  CASE WHEN {era} IS NOT NULL THEN {era} || '; ' || {material} ELSE {material} END AS description,
  {nullif_blank_sql('dimensions')} AS dimensions, {nullif_blank_sql('place_of_origin')} AS place_of_origin,
  {nullif_blank_sql('credit_line')} AS credit_line, {sql_strip('object_number')} AS accession_number,
  {sql_strip('detail_url')} AS detail_url, {sql_strip('image_url')} AS image_url,
  {rules.MUSEUM_IDS['aam']}::BIGINT AS museum_id, 1::TINYINT AS image_validated, current_date AS crawl_date
FROM kept
""")


_SQL_TYPES = {"bigint": "BIGINT", "string": "VARCHAR", "date": "DATE", "tinyint": "TINYINT",
              "timestamp": "TIMESTAMP"}
_SQL_SET_COLUMNS = {"met": MET_COLUMNS + ["_raw_id"], "pma": PMA_COLUMNS + ["last_updated", "created_at", "_raw_id"],
                    "aam": AAM_COLUMNS + ["image_validated", "crawl_date"]}


def canonical_sql(source: str) -> str:
    """DuckDB statement of one source's cleaned catalogue with every
    canonical column (unset ones null) and default id start."""
    inner = {"met": _clean_met_sql, "pma": _clean_pma_sql, "aam": _clean_aam_sql}[source](DEFAULT_START[source])
    have = set(_SQL_SET_COLUMNS[source])
    cols = ", ".join(c if c in have else f"NULL::{_SQL_TYPES[t]} AS {c}" for c, t in CANONICAL if c != "_seq")
    return f"SELECT {cols} FROM ({inner})"


# DuckDB statements of the three cleaned catalogues with default id starts.
CLEAN_MET_CATALOGUE_SQL = f"SELECT {', '.join(MET_COLUMNS)} FROM ({canonical_sql('met')})"
CLEAN_PMA_CATALOGUE_SQL = f"SELECT {', '.join(PMA_COLUMNS)} FROM ({canonical_sql('pma')})"
CLEAN_AAM_CATALOGUE_SQL = f"SELECT {', '.join(AAM_COLUMNS)} FROM ({canonical_sql('aam')})"


DYNASTY_DISTRIBUTION_SQL = f"""
WITH cleaned AS (
  SELECT museum_id, dynasty_id, id FROM ({CLEAN_PMA_CATALOGUE_SQL})
  UNION ALL SELECT museum_id, dynasty_id, id FROM ({CLEAN_MET_CATALOGUE_SQL})
  UNION ALL SELECT museum_id, dynasty_id, id FROM ({CLEAN_AAM_CATALOGUE_SQL})),
counts AS (
  SELECT museum_id, dynasty_id, count(*) AS artifacts, min(id) AS first_id FROM cleaned GROUP BY ALL)
SELECT c.museum_id, c.dynasty_id, coalesce(d.name_zh, c.dynasty_id::VARCHAR) AS label, c.artifacts,
  (row_number() OVER (PARTITION BY c.museum_id ORDER BY c.artifacts DESC, c.first_id))::INT AS rank
FROM counts c LEFT JOIN dynasties d ON d.id = c.dynasty_id
"""


def _funnel_sql(source: str, raw_table: str, stages: list[str]) -> str:
    steps = {"met": met_steps, "pma": pma_steps}.get(source)
    names = ["input"] + [st.name for st in (steps() if steps else aam_steps(None))]
    tables = [raw_table] + stages
    rows = "\n  UNION ALL ".join(f"SELECT {i} AS step, '{n}' AS step_name, (SELECT count(*) FROM {t}) AS rows_left"
                                 for i, (n, t) in enumerate(zip(names, tables)))
    final = f""",
stages AS (
  {rows})
SELECT '{source}' AS source, step, step_name, rows_left,
  coalesce(lag(rows_left) OVER (ORDER BY step) - rows_left, 0) AS rows_removed,
  (SELECT min(_id) FROM kept)::BIGINT AS first_id, (SELECT max(_id) FROM kept)::BIGINT AS last_id
FROM stages
"""
    build = {"met": _clean_met_sql, "pma": _clean_pma_sql, "aam": _clean_aam_sql}[source]
    return build(DEFAULT_START[source], final)


CLEANING_FUNNEL_SQL = "\nUNION ALL\n".join([
    f"SELECT * FROM ({_funnel_sql('met', 'met_raw', ['firsts', 'with_media', 'complete', 'alive', 'kept'])})",
    f"SELECT * FROM ({_funnel_sql('pma', 'pma_raw', ['firsts', 'with_media', 'complete', 'alive', 'kept'])})",
    f"SELECT * FROM ({_funnel_sql('aam', 'aam_raw', ['firsts', 'scoped', 'with_media', 'alive', 'complete', 'numeric', 'kept'])})",
])
