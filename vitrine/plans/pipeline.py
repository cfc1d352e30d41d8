"""The whole catalogue run: landed responses to warehouse tables and graph.

Collect the three sources from the landing table, clean each collected
catalogue, translate titles through the backend, load and number the
artifacts, derive images, build the artist dimension and bridge, and
produce the graph edges.  With ``out_dir`` every table is written as a new
snapshot version; refused rows are appended to the quarantine under the id of
their load.  The returned summary lists how many rows each table got.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import rules
from vitrine.operators import graph as g
from vitrine.operators.conform import clip, conform, enforce_contract
from vitrine.operators.ids import assign_ids
from vitrine.operators.merge import prefer_translated
from vitrine.operators.translate import GlossaryBackend, translate_pending
from vitrine.plans import catalogue as cat
from vitrine.plans import collect
from vitrine.plans.warehouse import ARTIFACT_SCHEMA, LIMITS, SOURCE_KEYS, build_artists, existing_keys, ready_links
from vitrine.session import materialize
from vitrine.sources.tables import read_table
from vitrine.sources.warehouse import read_snapshot, write_table
from vitrine.functions.text import artist_name, name_key, strip

AAM_COLUMNS = {"title": "Title", "object_number": "Object number", "artist": "Artist", "date": "Date",
               "medium": "Medium", "dimensions": "Dimensions", "credit_line": "Credit Line",
               "culture": "Culture", "department": "Department", "materials": "Materials",
               "dynasty": "Dynasty", "period": "Period", "classifications": "Classifications",
               "place_of_origin": "Place of Origin"}


# Columns of the Philadelphia catalogue loaded in their translation when
# there is one, and that source's load position.
PMA_PREFERRED = ["material", "type", "description"]
PMA_SRC = 0


def collected_raw(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    """The three current collected tables in the raw export layouts."""
    met = collect.collect_met_changes(spark, tables_dir)
    met = assign_ids(met.select(*collect.MET_VALUE_COLS, "record_key"), ["record_key"], 0, "_seq").drop("record_key")
    pma = collect.collect_pma_changes(spark, tables_dir).drop("versions")
    pma = assign_ids(pma, ["uuid"], 0, "_seq")
    aam = collect.collect_aam_changes(spark, tables_dir)
    aam = aam.select(
        *[F.col("fields")[label].alias(col) for col, label in AAM_COLUMNS.items() if col != "title"],
        F.col("title"), "image_url", F.col("record_key").alias("detail_url"), F.col("position").alias("_seq"))
    return {"met": met, "pma": pma, "aam": aam}


def catalogue_end_to_end(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         run_date=None) -> DataFrame:
    raws = collected_raw(spark, tables_dir)
    dyn = read_table(spark, tables_dir, "dynasties")
    museums = read_table(spark, tables_dir, "museums")
    artists = read_table(spark, tables_dir, "artists")
    backend = GlossaryBackend(read_table(spark, tables_dir, "glossary", order_col="_file"), order_col="_file")
    parts = []
    for i, source in enumerate(("pma", "met", "aam")):
        cleaned = cat.clean(source, raws[source], dyn if source == "aam" else None, run_date)
        typed = conform(cleaned.withColumn("_src_id", F.col("id")), ARTIFACT_SCHEMA + SOURCE_KEYS) \
            .withColumn("_src", F.lit(i))
        if source == "pma":
            typed = clip(typed, LIMITS, rules.PMA_CLIPPED)
        parts.append(typed)
    union = parts[0].unionByName(parts[1]).unionByName(parts[2])
    # Titles of every source, and the Philadelphia material, type and
    # description, are translated once per distinct text; only ok results
    # are used.  Titles fill title_zh; the other three prefer their
    # translation, clipped to the column limits again.
    keys = ["_src", "_src_id"]
    translated = ["title_en"] + PMA_PREFERRED
    cells = union.select(*keys, F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("text")) for c in translated])).alias("_c")) \
        .select(*keys, "_c.*") \
        .where(F.col("text").isNotNull() & ((F.col("column_name") == "title_en") | (F.col("_src") == PMA_SRC)))
    tr = translate_pending(cells, backend, keys + ["column_name"]).where(F.col("status") == "ok")
    zh = (tr.groupBy(*keys).pivot("column_name", translated).agg(F.first("target_text"))
          .select(*keys, *[F.col(c).alias(f"{c}_zh") for c in translated]))
    union = union.drop("title_zh").join(zh, keys, "left").withColumnRenamed("title_en_zh", "title_zh")
    union = prefer_translated(union, PMA_PREFERRED).drop(*[f"{c}_zh" for c in PMA_PREFERRED])
    union = union.withColumns({c: F.when(F.col("_src") == PMA_SRC, F.substring(F.col(c), 1, LIMITS[c]))
                               .otherwise(F.col(c)) for c in PMA_PREFERRED if c in LIMITS})
    ok, rejected = enforce_contract(union, rules.ARTIFACT_REQUIRED, LIMITS)
    artifacts = materialize(assign_ids(ok, ["_src", "_src_id"], 1, "id", small_groups=1))
    images = assign_ids(artifacts.where(F.col("image_url").isNotNull()).select(
        F.col("id").alias("_aid"), F.col("object_id").alias("artifact_id"), "image_url"), ["_aid"], 1, "id")
    new_artists = build_artists(raws["aam"].select("_seq", "artist"), artists.select("id", "name_en"))
    dimension = existing_keys(artists).unionByName(new_artists.select("id", "match_key"))
    aam_art = artifacts.where(F.col("museum_id") == rules.MUSEUM_IDS["aam"])
    acc = raws["aam"].groupBy(strip(F.col("object_number")).alias("_acc")).agg(F.max_by("artist", "_seq").alias("artist"))
    aam_links = (aam_art.join(acc, strip(F.col("accession_number")) == F.col("_acc"))
                 .withColumn("match_key", name_key(artist_name(F.col("artist"))))
                 .join(dimension.where(F.col("match_key").isNotNull()).select(F.col("id").alias("artist_id"), "match_key"),
                       "match_key")
                 .select("object_id", "artist_id", F.lit("creator").alias("relationship_type"),
                         F.struct(F.lit(1).alias("a"), F.lit("").alias("b"), F.col("id").alias("c")).alias("_order")))
    ready = ready_links(spark, tables_dir)
    bridge = ready.unionByName(aam_links)
    edges = g.edges(artifacts, museums, dyn, g.artifact_links(artifacts, ready, aam_links, rules.MUSEUM_IDS["aam"]),
                    dimension.select("id"))
    load_id = uuid.uuid4().hex
    all_artists = artists.unionByName(new_artists.drop("match_key"), allowMissingColumns=True)
    tables = {"artifacts": artifacts.drop("_src", "_src_id", "_raw_id"),
              "artifact_quarantine": rejected.withColumn("load_id", F.lit(load_id)),
              "museums": museums, "dynasties": dyn, "artists": all_artists, "artifact_images": images,
              "artifact_artist": bridge.drop("_order").distinct(), "graph_edges": edges}
    if out_dir:
        for name, df in tables.items():
            path, refused = f"{out_dir.rstrip('/')}/{name}", name == "artifact_quarantine"
            write_table(df, path, "append" if refused else "truncate")
            saved = read_snapshot(spark, path, df.schema)
            tables[name] = saved.where(F.col("load_id") == load_id) if refused else saved
    summary = None
    for name, df in tables.items():
        part = df.agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(F.lit(name).alias("table_name"), "rows")
        summary = part if summary is None else summary.unionByName(part)
    return summary
