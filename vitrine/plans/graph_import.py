"""Importing the catalogue into a graph that already holds earlier imports.

Nodes merge and keep what they had first, new edges join, and nothing is ever
removed: an artifact that was dated anew keeps the edge to its old dynasty.
Every edge remembers the first and the last import that brought it.  The node
and edge tables of an import become visible together (see ``sources.runs``), so
a stopped import shows nothing and a finished one is not repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.functions import rules
from vitrine.functions.text import artist_name, name_key
from vitrine.operators import graph as g
from vitrine.operators.ids import assign_ids
from vitrine.plans.catalogue import clean
from vitrine.plans.warehouse import aam_links, conformed_union, new_artists, ready_links, split_contract
from vitrine.session import materialize
from vitrine.sources.runs import RunStore
from vitrine.sources.tables import read_table

PAIR = ["museum_id", "detail_url"]
_SEEN = "first_run bigint, run_id bigint"
SCHEMAS = {
    "artifact_keys": f"museum_id bigint, detail_url string, id bigint, {_SEEN}",
    "artifacts": f"object_id string, title_en string, title_zh string, material string, type string, image_url string, {_SEEN}",
    "names": f"label string, id bigint, name string, match_key string, {_SEEN}",
    "edges": f"edge_type string, src string, dst string, role string, {_SEEN}",
}
KEYS = {"artifact_keys": PAIR, "artifacts": ["object_id"], "names": ["label", "id"], "edges": ["edge_type", "src", "dst"]}


def graph_store(spark: SparkSession, graph_dir: str) -> RunStore:
    """The graph's tables; ``run_id`` and ``first_run`` are the last and first import."""
    return RunStore(spark, graph_dir, KEYS)


def _seen(rows: DataFrame, before: DataFrame, table: str, number: int) -> DataFrame:
    """``rows`` with their first import, which is this one unless ``before`` has the key."""
    first = before.select(*KEYS[table], F.col("first_run").alias("_first"))
    return (rows.join(first, KEYS[table], "left").withColumns({
        "first_run": F.coalesce("_first", F.lit(number)).cast("bigint"), "run_id": F.lit(number).cast("bigint")})
        .select(*[c.split()[0] for c in SCHEMAS[table].split(", ")]))


def import_catalogue(spark: SparkSession, tables_dir: str, raw: dict[str, DataFrame], graph_dir: str, number: int) -> RunStore:
    """Clean and load the raw rows of the three museums and merge them into the
    graph in ``graph_dir`` as import ``number``, which is greater than earlier ones.

    An artifact is known by museum and detail URL and keeps its node for good.
    New artists are numbered after those of the dimension and of earlier imports."""
    store = graph_store(spark, graph_dir)
    if number in store.runs():
        return store
    before = {table: store.read(table, schema) for table, schema in SCHEMAS.items()}
    dynasties, museums = read_table(spark, tables_dir, "dynasties"), read_table(spark, tables_dir, "museums")
    cleaned = {source: clean(source, rows, dynasties) for source, rows in raw.items()}
    accepted = split_contract(conformed_union(spark, tables_dir, cleaned_sources=cleaned))[0]

    start = (before["artifact_keys"].agg(F.max("id")).first()[0] or 0) + 1
    new = assign_ids(accepted.join(before["artifact_keys"].select(*PAIR), PAIR, "left_anti"), ["_src", "_src_id"], start, "id",
                     small_groups=1).select(*PAIR, "id")
    keys = materialize(before["artifact_keys"].select(*PAIR, "id").unionByName(new))
    artifacts = materialize(accepted.join(keys, PAIR).withColumns({"_own": F.col("object_id"), "object_id": F.col("id").cast("string")}))

    artists = read_table(spark, tables_dir, "artists", ["id", "name_en", "name_zh"]).select(
        "id", F.coalesce("name_en", "name_zh").alias("name"), name_key(artist_name(F.col("name_en"))).alias("match_key"))
    earlier = before["names"].where("label = 'Artist'").select("id", "name", "match_key")
    known = artists.unionByName(earlier.join(artists.select("id"), "id", "left_anti"))
    added = new_artists(raw["aam"].select("_seq", "artist"), known).select("id", F.col("name_en").alias("name"), "match_key")
    dimension = materialize(known.unionByName(added))

    own = artifacts.where(F.col("museum_id") == rules.MUSEUM_IDS["aam"]).select(F.col("_own"), F.col("object_id").alias("_node"))
    named = aam_links(spark, tables_dir, dimension, cleaned["aam"], raw["aam"])
    named = named.join(own, named["object_id"] == own["_own"]).drop("object_id", "_own").withColumnRenamed("_node", "object_id")
    links = g.artifact_links(artifacts, ready_links(spark, tables_dir), named, rules.MUSEUM_IDS["aam"])
    edges = g.edges(artifacts, museums, dynasties, links, dimension)

    names = [museums.select(F.lit("Museum").alias("label"), "id", "name"), dynasties.select(F.lit("Dynasty"), "id", "name_zh"),
             dimension.select(F.lit("Artist"), "id", "name")]
    names = names[0].union(names[1]).union(names[2]).join(dimension.select(F.lit("Artist").alias("label"), "id", "match_key"),
                                                          ["label", "id"], "left")
    again = before["artifacts"].join(artifacts.select("object_id"), "object_id", "left_semi")
    store.publish([number], {
        "artifact_keys": _seen(new, before["artifact_keys"], "artifact_keys", number),
        "artifacts": _seen(g.merge_artifact_nodes(artifacts, "id", again), before["artifacts"], "artifacts", number),
        # nodes with a name keep their first one, so only new ones are written
        "names": _seen(names.join(before["names"].select("label", "id"), ["label", "id"], "left_anti"), before["names"], "names", number),
        "edges": _seen(edges, before["edges"], "edges", number)})
    return store


def graph_edges(store: RunStore) -> DataFrame:
    """All edges with the first and the last import that brought them; the role is the last one's."""
    return store.read("edges", SCHEMAS["edges"]).select(
        "edge_type", "src", "dst", "role", F.col("first_run").cast("int").alias("first_import"),
        F.col("run_id").cast("int").alias("last_import"))
