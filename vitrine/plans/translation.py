"""Translation jobs over the raw catalogue exports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions.sql_text import sql_blank as _sql_blank
from vitrine.functions.sql_text import sql_strip as _sql_strip
from vitrine.functions.text import is_blank, prepare_text, text_cost
from vitrine.operators import packing
from vitrine.operators.translate import PAIRS, GlossaryBackend, memory_rows, pending, translate_pending
from vitrine.plans.catalogue import CLEAN_AAM_CATALOGUE_SQL, CLEAN_MET_CATALOGUE_SQL, CLEAN_PMA_CATALOGUE_SQL
from vitrine.plans.warehouse import clean_sources
from vitrine.session import materialize
from vitrine.sources.tables import read_table
from vitrine.sources.warehouse import new_folder, read_snapshot, write_table

RAW = {"met": "met_raw", "pma": "pma_raw", "aam": "aam_raw"}


def glossary_backend(spark: SparkSession, tables_dir: str, quota: int | None = None) -> GlossaryBackend:
    return GlossaryBackend(read_table(spark, tables_dir, "glossary", order_col="_file"), order_col="_file",
                           quota=quota)


def all_pending(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = None
    for source, table in RAW.items():
        p = pending(read_table(spark, tables_dir, table), PAIRS[source]).select(
            F.lit(source).alias("source"), "_seq", "column_name", "text")
        out = p if out is None else out.unionByName(p)
    return out


def pending_translations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cells of the three exports still awaiting translation."""
    return all_pending(spark, tables_dir)


def translate_source(spark: SparkSession, tables_dir: str, source: str, memory_path: str) -> DataFrame:
    """Translate one export's pending cells; texts that the memory table at
    ``memory_path`` lacks are sent once, and those found are appended to it."""
    cells = pending(read_table(spark, tables_dir, RAW[source]), PAIRS[source])
    memory = read_snapshot(spark, memory_path, "text string, target_text string")
    results = materialize(translate_pending(cells, glossary_backend(spark, tables_dir), ["_seq", "column_name"], memory))
    write_table(memory_rows(results), memory_path)
    return results


def translate_catalogue(spark: SparkSession, tables_dir: str, memory_path: str | None = None) -> DataFrame:
    """Chinese twins of the pending PMA cells through the glossary backend.
    Without a ``memory_path`` the translation memory starts empty."""
    return translate_source(spark, tables_dir, "pma", memory_path or new_folder(spark, "translation-memory"))


def translate_all_museums(spark: SparkSession, tables_dir: str, memory_path: str | None = None) -> DataFrame:
    """Pending cells of the three exports, translated in turn with one growing
    memory, so that no text known from an earlier museum or run is sent."""
    path, out = memory_path or new_folder(spark, "translation-memory"), None
    for source in ("pma", "met", "aam"):
        part = translate_source(spark, tables_dir, source, path).select(F.lit(source).alias("source"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def translate_met_in_place(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MET title, medium and artist replaced by their translation where the
    backend knows the prepared text; other values are kept unchanged."""
    raw = read_table(spark, tables_dir, "met_raw", ["_seq", "title", "medium", "artist"])
    cols = ["title", "medium", "artist"]
    cells = pending(raw, [(c, f"{c}_zh") for c in cols])
    res = translate_pending(cells, glossary_backend(spark, tables_dir), ["_seq", "column_name"])
    hits = res.where(F.col("status") == "ok").groupBy("_seq").pivot("column_name", cols).agg(
        F.first("target_text"))
    hits = hits.select("_seq", *[F.col(c).alias(f"_t_{c}") for c in cols])
    j = raw.join(hits, "_seq", "left")
    return j.select("_seq", *[F.coalesce(F.col(f"_t_{c}"), F.col(c)).alias(c) for c in cols])


def pack_by_chars(spark: SparkSession, tables_dir: str, budget: int = 5500) -> DataFrame:
    """Greedy translation batches of the PMA summaries under a budget."""
    raw = read_table(spark, tables_dir, "pma_raw", ["_seq", "summary"])
    texts = raw.where(~is_blank("summary")).select("_seq", text_cost(F.col("summary")).alias("cost"))
    return packing.pack_by_chars(texts, "_seq", "cost", budget)


def pack_by_rows(spark: SparkSession, tables_dir: str, size: int = 100) -> DataFrame:
    """Blocks of MET rows for translation; blank cells removed after blocking."""
    raw = read_table(spark, tables_dir, "met_raw", ["_seq", "title", "medium", "artist"])
    blocked = packing.pack_by_rows(raw, "_seq", size)
    cells = blocked.select("_seq", "block", F.explode(F.array(*[
        F.when(~is_blank(c), F.lit(c)) for c in ["title", "medium", "artist"]])).alias("column_name"))
    return cells.where(F.col("column_name").isNotNull()).select("_seq", "column_name", "block")


def translation_memory_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of distinct pending texts per column already in the glossary."""
    texts = all_pending(spark, tables_dir).select(
        "source", "column_name", prepare_text(F.col("text")).alias("text")).distinct()
    known = read_table(spark, tables_dir, "glossary", ["src"]).distinct().withColumn("_hit", F.lit(1))
    j = texts.join(known, texts.text == known.src, "left")
    agg = j.groupBy("source", "column_name").agg(F.count(F.lit(1)).alias("distinct_texts"),
                                                 F.count("_hit").alias("covered"))
    return agg.select("source", "column_name", F.col("distinct_texts").cast("bigint"),
                      F.col("covered").cast("bigint"),
                      (F.col("covered") / F.col("distinct_texts")).cast("double").alias("covered_share"))


# Reference SQL (DuckDB) stating the same result over met_raw.
PACK_BY_ROWS_SQL = """
WITH n AS (SELECT *, (row_number() OVER (ORDER BY _seq) - 1) // 100 AS block FROM met_raw),
cells AS (
  SELECT _seq, 'title' AS column_name, title AS v, block FROM n
  UNION ALL SELECT _seq, 'medium', medium, block FROM n
  UNION ALL SELECT _seq, 'artist', artist, block FROM n)
SELECT _seq, column_name, block::BIGINT AS block FROM cells
WHERE v IS NOT NULL AND regexp_replace(v, '^[\\s\\x{3000}\\x{a0}]+|[\\s\\x{3000}\\x{a0}]+$', '', 'g') <> ''
"""


def _pending_sql() -> str:
    parts = [f"SELECT '{source}' AS source, _seq, '{src}' AS column_name, {src} AS text FROM {source}_raw "
             f"WHERE {src} IS NOT NULL AND {_sql_strip(src)} <> ''"
             for source, pairs in PAIRS.items() for src, _ in pairs]
    return "\nUNION ALL\n".join(parts) + "\n"


# DuckDB statement of the pending cells: the raw tables carry no target
# columns, so every non-blank source value is pending.
PENDING_TRANSLATIONS_SQL = _pending_sql()

TRANSLATION_MEMORY_COVERAGE_SQL = f"""
WITH pending AS (
{PENDING_TRANSLATIONS_SQL}),
prepared AS (
  SELECT DISTINCT source, column_name,
    substring({_sql_strip("regexp_replace(text, '\\r\\n|\\n|\\r', ' ', 'g')")}, 1, 1800) AS text
  FROM pending)
SELECT source, column_name, count(*) AS distinct_texts,
  count(*) FILTER (WHERE text IN (SELECT src FROM glossary)) AS covered,
  count(*) FILTER (WHERE text IN (SELECT src FROM glossary)) / count(*) AS covered_share
FROM prepared GROUP BY source, column_name
"""


TRANSLATE_ALL_MUSEUMS_SQL = f"""
WITH pending AS (
{PENDING_TRANSLATIONS_SQL}),
prepared AS (
  SELECT source, _seq, column_name, CASE source WHEN 'pma' THEN 1 WHEN 'met' THEN 2 ELSE 3 END AS turn,
    substring({_sql_strip("regexp_replace(text, '\\r\\n|\\n|\\r', ' ', 'g')")}, 1, 1800) AS text
  FROM pending),
known AS (
  SELECT src, arg_min_null(dst, n) AS dst FROM (SELECT *, row_number() OVER () AS n FROM glossary) GROUP BY src),
turns AS (SELECT *, min(turn) OVER (PARTITION BY text) AS first_turn FROM prepared)
SELECT source, _seq, column_name, text AS source_text, coalesce(dst, text) AS target_text,
  CASE WHEN dst IS NULL THEN 'fallback' WHEN first_turn < turn THEN 'memory' ELSE 'ok' END AS status
FROM turns LEFT JOIN known ON src = text
"""

USABLE_IMAGE_URL = "^https?://"


def artifact_image_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per museum and dynasty of the cleaned catalogues: artifacts, those
    with a usable image URL (http or https), those whose English title the
    translation memory already covers, and both shares.

    Rows are first counted per (museum, dynasty, prepared title) - a
    map-side combined aggregate, so a title shared by many artifacts is one
    row - and only those counts meet the glossary's distinct sources.
    """
    parts = clean_sources(spark, tables_dir)
    arts = None
    for cleaned in parts.values():
        a = cleaned.select("museum_id", "dynasty_id", prepare_text(F.col("title_en")).alias("_text"),
                           F.coalesce(F.col("image_url").rlike(USABLE_IMAGE_URL), F.lit(False)).alias("_image"))
        arts = a if arts is None else arts.unionByName(a)
    counts = arts.groupBy("museum_id", "dynasty_id", "_text").agg(
        F.count(F.lit(1)).alias("_n"), F.count_if("_image").alias("_with_image"))
    known = read_table(spark, tables_dir, "glossary", ["src"]).select(F.col("src").alias("_text")).distinct() \
        .withColumn("_known", F.lit(True))
    tagged = counts.join(known, "_text", "left")
    out = tagged.groupBy("museum_id", "dynasty_id").agg(
        F.sum("_n").cast("bigint").alias("artifacts"),
        F.sum("_with_image").cast("bigint").alias("with_image"),
        F.sum(F.when(F.col("_known"), F.col("_n")).otherwise(0)).cast("bigint").alias("translated_titles"))
    return out.select("*", (F.col("with_image") / F.col("artifacts")).alias("image_share"),
                      (F.col("translated_titles") / F.col("artifacts")).alias("title_share"))


ARTIFACT_IMAGE_COVERAGE_SQL = f"""
WITH cleaned AS (
  SELECT museum_id, dynasty_id, title_en, image_url FROM ({CLEAN_PMA_CATALOGUE_SQL})
  UNION ALL SELECT museum_id, dynasty_id, title_en, image_url FROM ({CLEAN_MET_CATALOGUE_SQL})
  UNION ALL SELECT museum_id, dynasty_id, title_en, image_url FROM ({CLEAN_AAM_CATALOGUE_SQL})),
tagged AS (
  SELECT *, substring({_sql_strip("regexp_replace(title_en, '\\r\\n|\\n|\\r', ' ', 'g')")}, 1, 1800) AS text
  FROM cleaned),
counts AS (
  SELECT museum_id, dynasty_id, count(*) AS artifacts,
    count(*) FILTER (WHERE coalesce(regexp_matches(image_url, '{USABLE_IMAGE_URL}'), false)) AS with_image,
    count(*) FILTER (WHERE text IN (SELECT src FROM glossary)) AS translated_titles
  FROM tagged GROUP BY museum_id, dynasty_id)
SELECT *, with_image / artifacts AS image_share, translated_titles / artifacts AS title_share FROM counts
"""


def _pack_by_chars_sql(budget: int) -> str:
    """The greedy walk as a recursive statement: one step per text in
    ``_seq`` order, opening a new batch when the open one's sum plus the
    text would exceed the budget."""
    return f"""
WITH RECURSIVE texts AS (
  SELECT _seq, (length({_sql_strip('summary')}) + 1)::INT AS cost, row_number() OVER (ORDER BY _seq) AS n
  FROM pma_raw WHERE NOT {_sql_blank('summary')}),
walk AS (
  SELECT n, _seq, cost, 0::BIGINT AS batch, cost::BIGINT AS used FROM texts WHERE n = 1
  UNION ALL
  SELECT t.n, t._seq, t.cost,
    CASE WHEN w.used + t.cost > {budget} THEN w.batch + 1 ELSE w.batch END,
    CASE WHEN w.used + t.cost > {budget} THEN t.cost ELSE w.used + t.cost END
  FROM walk w JOIN texts t ON t.n = w.n + 1)
SELECT _seq, cost, batch FROM walk
"""


PACK_BY_CHARS_SQL = _pack_by_chars_sql(5500)
