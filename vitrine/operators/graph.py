"""The catalogue as a property graph held in DataFrames.

Node tables per label and edge tables per type, all keyed by plain columns.
Every pattern the catalogue needs is a one-hop star around an artifact, so
patterns are equi-joins on ``object_id``; no graph engine is required.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import strip

COLLECTED_BY = "COLLECTED_BY"
BELONGS_TO = "BELONGS_TO"
CREATED_BY = "CREATED_BY"


def merge_artifact_nodes(rows: DataFrame, order_col: str, existing: DataFrame | None = None) -> DataFrame:
    """One node per ``object_id``: title_en, material and type keep the
    first value, title_zh and image_url take the last, even a null.
    Existing nodes, when given, come before the incoming rows."""
    cols = ["object_id", "title_en", "title_zh", "material", "type", "image_url"]
    r = rows.select(*cols, F.struct(F.lit(1).alias("g"), F.col(order_col).cast("bigint").alias("o")).alias("_o"))
    if existing is not None:
        e = existing.select(*cols, F.struct(F.lit(0).alias("g"), F.lit(0).cast("bigint").alias("o")).alias("_o"))
        r = e.unionByName(r)
    first = F.struct("title_en", "material", "type")
    last = F.struct("title_zh", "image_url")
    agg = r.groupBy("object_id").agg(F.min_by(first, "_o").alias("_f"), F.max_by(last, "_o").alias("_l"))
    return agg.select("object_id", "_f.title_en", "_l.title_zh", "_f.material", "_f.type", "_l.image_url")


def first_name_nodes(rows: DataFrame, id_col: str, name_col: str, order_col: str, label: str) -> DataFrame:
    """Nodes of one label: integer id (unparsable skipped), first name wins,
    with the number of distinct artifacts pointing at the node."""
    r = rows.select(F.col(id_col).try_cast("bigint").alias("id"), F.col(name_col).alias("name"),
                    "object_id", F.col(order_col).alias("_o")).where(F.col("id").isNotNull())
    return r.groupBy("id").agg(F.min_by("name", "_o").alias("name"),
                               F.count_distinct("object_id").alias("edges")) \
        .select(F.lit(label).alias("label"), "id", "name", F.col("edges").cast("bigint"))


def artifact_links(artifacts: DataFrame, ready: DataFrame, by_name: DataFrame, named_museum: int) -> DataFrame:
    """Artist links keyed by loaded artifacts.

    A ready-made link names a crawled record and stands for the artifacts made
    from it (``_raw_id``), not for one that happens to have that number as its
    ``object_id``.  Links by name hold for artifacts of ``named_museum``."""
    made = artifacts.select(F.col("_raw_id").alias("_raw"), F.col("object_id").alias("_node")).where("_raw is not null")
    ready = ready.join(made, strip("object_id") == F.col("_raw")).select(
        F.col("_node").alias("object_id"), "artist_id", "relationship_type", "_order")
    named = artifacts.where(F.col("museum_id").cast("bigint") == named_museum).select("object_id")
    return ready.unionByName(by_name.join(named, "object_id", "left_semi").select(*ready.columns))


def edges(artifacts: DataFrame, museums: DataFrame, dynasties: DataFrame, bridge: DataFrame,
          artists: DataFrame) -> DataFrame:
    """All edges ``(edge_type, src, dst, role)``; every edge starts at an
    existing artifact.  Dimension tables are joined as semi-joins, so only
    their keys travel."""
    a = artifacts.select("object_id", "museum_id", "dynasty_id")
    collected = (a.join(museums.select(F.col("id").alias("museum_id")), "museum_id", "left_semi")
                 .select(F.lit(COLLECTED_BY).alias("edge_type"), F.col("object_id").alias("src"),
                         F.col("museum_id").cast("string").alias("dst"), F.lit(None).cast("string").alias("role"))
                 .distinct())
    belongs = (a.where(F.col("dynasty_id").isNotNull())
               .join(dynasties.select(F.col("id").alias("dynasty_id")), "dynasty_id", "left_semi")
               .select(F.lit(BELONGS_TO).alias("edge_type"), F.col("object_id").alias("src"),
                       F.col("dynasty_id").cast("string").alias("dst"), F.lit(None).cast("string").alias("role"))
               .distinct())
    nodes = a.select("object_id").distinct()
    b = (bridge.join(nodes, "object_id", "left_semi")
         .join(artists.select(F.col("id").alias("artist_id")), "artist_id", "left_semi"))
    created = (b.groupBy("object_id", "artist_id")
               .agg(F.max_by("relationship_type", "_order").alias("role"))
               .select(F.lit(CREATED_BY).alias("edge_type"), F.col("object_id").alias("src"),
                       F.col("artist_id").cast("string").alias("dst"), "role"))
    return collected.unionByName(belongs).unionByName(created)


def star(edges_df: DataFrame, require_artist: bool) -> DataFrame:
    """Artifact -> museum, artifact -> dynasty and artifact -> artist
    (optional unless required): one row per combination."""
    m = edges_df.where(F.col("edge_type") == COLLECTED_BY).select(
        F.col("src").alias("object_id"), F.col("dst").cast("bigint").alias("museum_id"))
    d = edges_df.where(F.col("edge_type") == BELONGS_TO).select(
        F.col("src").alias("object_id"), F.col("dst").cast("bigint").alias("dynasty_id"))
    c = edges_df.where(F.col("edge_type") == CREATED_BY).select(
        F.col("src").alias("object_id"), F.col("dst").cast("bigint").alias("artist_id"), "role")
    md = m.join(d, "object_id")
    return md.join(c, "object_id", "inner" if require_artist else "left")
