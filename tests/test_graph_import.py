import os

from pyspark.sql import functions as F

from tests.test_runs import rows
from vitrine.functions.text import artist_name, name_key
from vitrine.plans import graph_import
from vitrine.plans.catalogue import clean
from vitrine.plans.warehouse import attach_artist, conformed_union, split_contract
from vitrine.sources.tables import read_table
from vitrine.sources.warehouse import new_folder

TABLES = {"met": "met_raw", "pma": "pma_raw", "aam": "aam_raw"}


def merged_in_a_loop(spark, tables_dir, imports):
    """Every import's edges from plain loops over its cleaned rows."""
    table = lambda name: read_table(spark, tables_dir, name)
    museums, dynasties = ({r.id for r in table(t).collect()} for t in ("museums", "dynasties"))
    artists = {r.id: r.k for r in table("artists").select("id", name_key(artist_name(F.col("name_en"))).alias("k")).collect()}
    links = [(r.object_id.strip(), r.artist_id, r.relationship_type)
             for r in read_table(spark, tables_dir, "artist_links", order_col="_o").orderBy("_o").collect()]
    nodes, edges = {}, {}
    for number, raw in enumerate(imports, 1):
        cleaned = {s: clean(s, r, table("dynasties")) for s, r in raw.items()}
        names = raw["aam"].select(name_key(artist_name(F.col("artist"))).alias("k")).where("k is not null").distinct()
        for key in sorted({r.k for r in names.collect()} - set(artists.values()), key=str.encode):
            artists[max(artists) + 1] = key
        by_name = attach_artist(cleaned["aam"], raw["aam"]).select("object_id", name_key(artist_name(F.col("artist"))).alias("k"))
        aam = {r.object_id: r.k for r in by_name.collect()}
        for r in split_contract(conformed_union(spark, tables_dir, cleaned_sources=cleaned))[0].orderBy("_src", "_src_id").collect():
            src = str(nodes.setdefault((r.museum_id, r.detail_url), len(nodes) + 1))
            found = {("COLLECTED_BY", r.museum_id): None} if r.museum_id in museums else {}
            if r.dynasty_id in dynasties:
                found["BELONGS_TO", r.dynasty_id] = None
            found |= {("CREATED_BY", a): role for i, a, role in links if i == r._raw_id and a in artists}
            if r.museum_id == 2 and aam[r.object_id] is not None:
                found |= {("CREATED_BY", a): "creator" for a, key in artists.items() if key == aam[r.object_id]}
            for (kind, dst), role in found.items():
                first = edges.get((kind, src, str(dst)), (None, number))[1]
                edges[kind, src, str(dst)] = (role, first, number)
    return sorted(((*k, *v) for k, v in edges.items()), key=str)


def test_imports_merge(spark, data_root):
    tables_dir, folder = os.path.join(data_root, "odd"), new_folder(spark, "test-graph")
    whole = {s: read_table(spark, tables_dir, t) for s, t in TABLES.items()}
    imports = [{s: r.where("_seq % 2 = 0") for s, r in whole.items()}, whole]
    for number, raw in enumerate(imports, 1):
        store = graph_import.import_catalogue(spark, tables_dir, raw, folder, number)
    found = graph_import.graph_edges(store)
    assert sorted(map(tuple, found.collect()), key=str) == merged_in_a_loop(spark, tables_dir, imports)
    assert {(r.first_import, r.last_import) for r in found.collect()} >= {(1, 1), (1, 2), (2, 2)}
    again = graph_import.graph_edges(graph_import.import_catalogue(spark, tables_dir, whole, folder, 2))
    assert rows(again) == rows(found)
    # first names and titles stay, and every edge has its two nodes
    names, nodes = (store.read(t, graph_import.SCHEMAS[t]) for t in ("names", "artifacts"))
    first = {t: {tuple(r)[:2]: r for r in store.read(t, graph_import.SCHEMAS[t], 1).collect()} for t in ("names", "artifacts")}
    assert all(r.name == first["names"][r.label, r.id].name for r in names.where("first_run = 1").collect())
    titles = {r.object_id: r.title_en for r in first["artifacts"].values()}
    assert all(r.title_en == titles[r.object_id] for r in nodes.where("first_run = 1").collect())
    assert {r.src for r in found.collect()} <= {r.object_id for r in nodes.collect()}
    assert {r.dst for r in found.collect()} <= {str(r.id) for r in names.collect()}
