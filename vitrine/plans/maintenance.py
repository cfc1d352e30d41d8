"""Maintenance of the application tables: grants, codes, schema changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.operators.dedup import drop_dominated
from vitrine.operators.merge import evolve, insert_missing
from vitrine.functions.sql_text import artist_name_sql, name_key_sql, sql_strip
from vitrine.functions.text import artist_name, name_key, strip
from vitrine.plans.warehouse import load_artifacts, loaded_sql
from vitrine.session import materialize
from vitrine.sources.warehouse import new_folder, read_snapshot, write_table
from vitrine.sources.tables import read_table


def drop_dominated_grants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Role grants left after deleting those dominated by an earlier grant
    of the same user and role (or an equally early one by a smaller grantor)."""
    grants = read_table(spark, tables_dir, "user_roles", ["user_id", "role_id", "granted_by", "granted_at"])
    return drop_dominated(grants, ["user_id", "role_id"], "granted_at", "granted_by")


def distinct_role_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct user and role pairs with the number of grant rows."""
    grants = read_table(spark, tables_dir, "user_roles", ["user_id", "role_id"])
    return grants.groupBy("user_id", "role_id").agg(F.count(F.lit(1)).cast("bigint").alias("grants"))


def code_key(c: str = "type_code"):
    """Codes compare ignoring case and trailing spaces."""
    return F.lower(F.rtrim(F.col(c)))


def insert_missing_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Moderation codes after inserting later batches where the code is new."""
    codes = read_table(spark, tables_dir, "violation_types", order_col="_row")
    target = codes.where(F.col("batch") == 0)
    incoming = codes.where(F.col("batch") > 0)
    out = insert_missing(target, incoming, code_key(), ["batch", "_row"])
    return out.select("type_code", "type_name", "severity_level", "batch")


def evolve_artists_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Artists after the schema change: nationality and is_verified added,
    updated_at backfilled, created_at as a UTC wall-clock timestamp_ntz."""
    artists = read_table(spark, tables_dir, "artists")
    tz = spark.conf.get("spark.sql.session.timeZone")
    return evolve(artists,
                  add=[("nationality", "string", None, "name_en"), ("is_verified", "boolean", False, None)],
                  backfill={"updated_at": "created_at"}, to_ntz=["created_at"], session_tz=tz)


# Reference SQL (DuckDB) stating the same results over the raw tables.
DISTINCT_ROLE_PAIRS_SQL = """
SELECT user_id, role_id, COUNT(*) AS grants
FROM user_roles
GROUP BY user_id, role_id
"""

DROP_DOMINATED_GRANTS_SQL = """
SELECT g.user_id, g.role_id, g.granted_by, g.granted_at
FROM user_roles g
WHERE NOT EXISTS (
    SELECT 1 FROM user_roles h
    WHERE h.user_id = g.user_id AND h.role_id = g.role_id
      AND (h.granted_at < g.granted_at
           OR (h.granted_at = g.granted_at AND h.granted_by < g.granted_by)))
"""

EVOLVE_ARTISTS_TABLE_SQL = """
SELECT id, name_zh, name_en, NULL::VARCHAR AS nationality, birth_year, death_year, dynasty_id, biography, wiki_url,
  timezone('UTC', created_at) AS created_at, coalesce(updated_at, created_at) AS updated_at,
  false AS is_verified
FROM artists
"""


# ------------------------------------------------- artists and references

def merge_duplicate_artists(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per artist, with those entered under several ids merged.

    Artists with the same match key are one; the smallest id stays and takes
    missing values from the others in id order.  The merged artists and their
    links, pointed to the ids that stay, are written under ``out_dir`` (a new
    folder in the checkpoint folder by default) as ``artists`` and
    ``artist_links``.
    """
    out_dir = out_dir or new_folder(spark, "merged-artists")
    artists = read_table(spark, tables_dir, "artists").withColumn("_key", name_key(artist_name(F.col("name_en"))))
    group = ["_key", F.when(F.col("_key").isNull(), F.col("id")).alias("_alone")]
    kept = ["name_zh", "birth_year", "death_year", "dynasty_id"]
    merged = artists.groupBy(*group).agg(
        F.min("id").alias("_id"), F.min_by("name_en", "id").alias("name_en"),
        *[F.min_by(c, F.when(F.col(c).isNotNull(), F.col("id"))).alias(c) for c in kept],
        F.sort_array(F.collect_set("id")).alias("_ids"))
    merged = materialize(merged.select(F.col("_id").alias("id"), "name_en", *kept, "_ids"))
    stays = merged.select(F.col("id").alias("_stays"), F.explode("_ids").alias("artist_id"))
    links = read_table(spark, tables_dir, "artist_links").distinct().join(stays, "artist_id")
    write_table(links.select("object_id", F.col("_stays").alias("artist_id"), "relationship_type").distinct(),
                f"{out_dir}/artist_links", "truncate")
    linked = read_snapshot(spark, f"{out_dir}/artist_links", "object_id string, artist_id bigint, relationship_type string")
    counts = linked.groupBy(F.col("artist_id").alias("id")).agg(F.count_distinct("object_id").alias("_n"))
    result = merged.join(counts, "id", "left").select(
        "id", "name_en", *kept, F.array_remove("_ids", F.col("id")).alias("merged_ids"),
        F.coalesce("_n", F.lit(0)).cast("bigint").alias("artifacts"))
    write_table(result, f"{out_dir}/artists", "truncate")
    return read_snapshot(spark, f"{out_dir}/artists", result.schema)


def dangling_references(spark: SparkSession, tables_dir: str) -> DataFrame:
    """References between the warehouse tables that find nothing, with the
    number of rows that carry each.  Rows are counted per value before they
    meet the other table, so a frequent value is one row there."""
    artifacts, _ = load_artifacts(spark, tables_dir)
    ids = lambda table: read_table(spark, tables_dir, table, ["id"]).select(F.col("id").cast("string"))
    artists, links = read_table(spark, tables_dir, "artists"), read_table(spark, tables_dir, "artist_links")
    checks = [("artifacts", artifacts, "museum_id", ids("museums")), ("artifacts", artifacts, "dynasty_id", ids("dynasties")),
              ("artists", artists, "dynasty_id", ids("dynasties")), ("artist_links", links, "artist_id", ids("artists")),
              ("artist_links", links, "object_id", artifacts.select(F.col("_raw_id").alias("id")))]
    out = None
    for table, rows, column, known in checks:
        values = rows.where(F.col(column).isNotNull()).groupBy(F.col(column).cast("string").alias("value")).count()
        missing = values.join(known, strip("value") == known["id"], "left_anti").select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "value",
            F.col("count").alias("affected"))
        out = missing if out is None else out.unionByName(missing)
    return out


MERGE_DUPLICATE_ARTISTS_SQL = f"""
WITH keyed AS (SELECT *, {name_key_sql(artist_name_sql('name_en'))} AS match_key FROM artists),
grouped AS (
  SELECT *, min(id) OVER (PARTITION BY match_key, CASE WHEN match_key IS NULL THEN id END) AS stays FROM keyed),
linked AS (
  SELECT g.stays, count(DISTINCT l.object_id) AS n
  FROM artist_links l JOIN (SELECT DISTINCT id, stays FROM grouped) g ON g.id = l.artist_id GROUP BY g.stays)
SELECT g.stays AS id, arg_min_null(name_en, id) AS name_en, arg_min(name_zh, id) AS name_zh,
  arg_min(birth_year, id) AS birth_year, arg_min(death_year, id) AS death_year, arg_min(dynasty_id, id) AS dynasty_id,
  coalesce(list_sort(list(DISTINCT id) FILTER (WHERE id <> g.stays)), []) AS merged_ids,
  coalesce(any_value(k.n), 0) AS artifacts
FROM grouped g LEFT JOIN linked k ON k.stays = g.stays GROUP BY g.stays
"""

_REFERENCES = (("artifacts", "loaded", "museum_id", "museums", "id"), ("artifacts", "loaded", "dynasty_id", "dynasties", "id"),
               ("artists", "artists", "dynasty_id", "dynasties", "id"),
               ("artist_links", "artist_links", "artist_id", "artists", "id"),
               ("artist_links", "artist_links", "object_id", "loaded", "_raw_id"))
DANGLING_REFERENCES_SQL = loaded_sql() + "\nUNION ALL\n".join(f"""
SELECT '{name}' AS table_name, '{column}' AS column_name, {column}::VARCHAR AS value, count(*) AS affected
FROM {rows} WHERE {column} IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM {target} t WHERE t.{key}::VARCHAR = {sql_strip(f"{rows}.{column}::VARCHAR")})
GROUP BY {column}""" for name, rows, column, target, key in _REFERENCES)
