"""Landed HTTP responses: the input boundary of collection.

The landing table holds one row per fetch: ``fetch_id, source, kind,
record_key, url, status, body, run_id, fetched_at``.  Redelivered rows are
exact copies sharing a ``fetch_id`` and count once.  Jobs parse bodies where
they are read and remove the copies afterwards, from the few columns they
keep, so no body is ever shuffled.  JSON bodies are parsed into
``map<string,string>``, which keeps "absent" (no key), "null" (key with null
value) and "empty" apart; nested values stay as JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.tables import read_table

JSON_KINDS = [("met", "object"), ("met", "search"), ("pma", "search"), ("pma", "detail")]
ORDER = ["run_id", "fetched_at", "fetch_id"]


def read_landed(spark: SparkSession, tables_dir: str, source: str | None = None,
                kind: str | None = None, ok: bool = False) -> DataFrame:
    """Landed rows, redelivered copies included, optionally of one source and
    kind or with status 200 only (all pushed to the scan)."""
    return select_landed(read_table(spark, tables_dir, "landed"), source, kind, ok)


def select_landed(landed: DataFrame, source: str | None = None, kind: str | None = None, ok: bool = False) -> DataFrame:
    cond = F.lit(True)
    if source:
        cond = cond & (F.col("source") == source)
    if kind:
        cond = cond & (F.col("kind") == kind)
    if ok:
        cond = cond & (F.col("status") == 200)
    return landed.where(cond)


def json_object(body) -> Column:
    """The body as ``map<string,string>``; null unless it is one JSON object.

    The parser stops at the end of the first value, so text after it shows
    only when the body is read as an array's first element before another."""
    body = F.col(body) if isinstance(body, str) else body
    parsed = F.from_json(F.concat(F.lit("["), body, F.lit(",{}]")), "array<map<string,string>>",
                         {"allowSingleQuotes": "false"})
    # the lambda names the parsed value, which would else be parsed for each mention
    return F.get(F.transform(F.array(parsed), lambda found: F.when(F.size(found) == 2, F.get(found, 0))), 0)


def computed_once(df: DataFrame, column: Column, name: str) -> DataFrame:
    """Add a costly column.  Filters and other columns that use it read its value;
    with ``withColumn`` Spark may copy the expression into each of them."""
    return df.select("*", F.stack(F.lit(1), column).alias(name))


def with_json(df: DataFrame, col: str = "_obj") -> DataFrame:
    return computed_once(df, json_object("body"), col)


def is_ok_json(obj: str = "_obj") -> Column:
    return (F.col("status") == 200) & F.col(obj).isNotNull()


def field_or_unknown(obj: Column, key: str, unknown_if_empty: bool = False) -> Column:
    """A field's value; 'Unknown' when the key is absent.  With
    ``unknown_if_empty`` a null or empty value is 'Unknown' too."""
    v = obj[key]
    if unknown_if_empty:
        return F.when(v.isNull() | (v == ""), F.lit("Unknown")).otherwise(v)
    return F.when(F.map_contains_key(obj, key), v).otherwise(F.lit("Unknown"))


MET_OBJECT_FIELDS = ["object_id", "title", "period", "medium", "image", "image_download_link",
                     "object_url", "artist"]


def flatten_met(df: DataFrame, obj: str = "_obj") -> DataFrame:
    """Eight raw MET columns from a parsed object response, with the crawler's
    'Unknown' defaults; values are not stripped."""
    o = F.col(obj)
    return df.select(
        "*",
        F.regexp_extract(F.substring_index(F.col("record_key"), "/", -1), r"^([0-9]+)", 1).alias("object_id"),
        field_or_unknown(o, "title").alias("title"),
        field_or_unknown(o, "objectDate").alias("period"),
        field_or_unknown(o, "medium").alias("medium"),
        field_or_unknown(o, "primaryImage").alias("image"),
        field_or_unknown(o, "primaryImage", True).alias("image_download_link"),
        field_or_unknown(o, "objectURL").alias("object_url"),
        field_or_unknown(o, "artistDisplayName", True).alias("artist"),
    )


def search_hits(df: DataFrame, obj: str = "_obj") -> DataFrame:
    """One row per hit of an ok search page with its 0-based position.

    MET pages list ``objectIDs``; PMA pages list ``result`` objects whose
    fields are kept as a variant (``_hit``) so that a string and an array
    stay distinguishable.
    """
    met = df.where(F.col("source") == "met").select(
        "*", F.posexplode(F.from_json(F.col(obj)["objectIDs"], "array<bigint>")).alias("position", "_id"))
    met = met.withColumn("hit_id", F.col("_id").cast("string")).withColumn(
        "_hit", F.lit(None).cast("variant")).drop("_id")
    pma = df.where(F.col("source") == "pma").select("*", F.posexplode(page_results(obj)).alias("position", "_hit"))
    pma = pma.withColumn("hit_id", F.variant_get(F.col("_hit"), "$.uuid", "string"))
    return met.unionByName(pma).withColumn("position", F.col("position").cast("int"))


def page_results(obj: str = "_obj") -> Column:
    """The ``result`` objects of a PMA search page as variants."""
    return F.variant_get(F.try_parse_json(F.col(obj)["result"]), "$", "array<variant>")


def hit_field(name: str) -> Column:
    return F.variant_get(F.col("_hit"), f"$.{name}", "string")


def chinese_scope(hit: str = "_hit") -> Column:
    """Hit is in scope when ``constituents`` is a JSON string containing
    'Chinese' (case-sensitive); arrays, null and absent are out."""
    c = F.variant_get(F.col(hit), "$.constituents", "variant")
    is_string = F.schema_of_variant(c) == "STRING"
    return F.coalesce(is_string & F.variant_get(c, "$", "string").contains("Chinese"), F.lit(False))
