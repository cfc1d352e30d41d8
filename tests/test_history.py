import os

import pytest
from pyspark.sql import functions as F

from vitrine.plans import collect, history
from vitrine.sources.landed import ORDER, read_landed


def plain(records, source, key, fields):
    """The same history from one loop over the records in order."""
    last, out = {}, []
    for r in sorted(records, key=lambda r: [r[c] for c in ORDER]):
        now, before = fields(r), last.get(r[key])
        for name in sorted({*now, *before}) if before is not None else ():
            if now.get(name) != before.get(name):
                out.append((source, r[key], r["fetch_id"], name, r["run_id"], before.get(name), now.get(name)))
        last[r[key]] = now
    return out


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_history_equals_a_loop(spark, data_root, name):
    tables = os.path.join(data_root, name)
    columns = lambda names: lambda r: {c: r[c] for c in names}
    want = plain(collect.met_objects(spark, tables).collect(), "met", "record_key", columns(collect.MET_VALUE_COLS))
    pma, _ = collect.pma_records(read_landed(spark, tables))
    want += plain(pma.collect(), "pma", "uuid", columns(collect.PMA_VALUE_COLS))
    pages = collect.aam_detail_pages(spark, tables).where("has_fields").collect()
    want += plain(pages, "aam", "record_key", lambda r: {"title": r.title, "image_url": r.image_url} | {
        f"fields.{k}": v for k, v in r.fields.items()})
    found = [tuple(r) for r in history.field_change_history(spark, tables).collect()]
    assert sorted(found, key=str) == sorted(want, key=str) and {r[0] for r in found} == {"met", "pma", "aam"}


def test_change_and_reversal_give_two_rows(spark):
    rows = [("k", 1, "a", {"x": "1"}), ("k", 2, "b", {"x": "2", "y": ""}), ("k", 3, "a", {"x": "1"}), ("k", 4, "a", {"x": "1"}),
            ("other", 5, "b", {"x": "2"})]
    table = spark.createDataFrame(rows, "key string, at long, digest string, fields map<string,string>")
    found = sorted(tuple(r) for r in history.changed_fields(table, "key", table["fields"], ["at"]).collect())
    assert found == [("k", 2, "x", "1", "2"), ("k", 2, "y", None, ""), ("k", 3, "x", "2", "1"), ("k", 3, "y", "", None)]


@pytest.mark.parametrize("name", ["sf0.1", "odd"])
def test_withdrawn_records_equal_a_loop(spark, data_root, name):
    tables = os.path.join(data_root, name)
    dead = {r.fetch_id for r in collect.fetch_dead_letters(spark, tables).select("fetch_id").collect()}
    kinds = {("met", "object"), ("pma", "detail"), ("aam", "detail")}
    body = F.when(F.col("source") == "pma", F.trim("body")).alias("body")
    fetches = {r.fetch_id: r for r in read_landed(spark, tables).select("source", "kind", "record_key", "status", body, *ORDER).collect()
               if (r.source, r.kind) in kinds}
    seen, gone = {}, {}
    for r in sorted(fetches.values(), key=lambda r: [r[c] for c in ORDER]):
        key = (r.source, r.record_key)
        if r.status in (404, 410):
            gone.setdefault(key, []).append(r.run_id)
        elif r.fetch_id not in dead and r.body != "{}":
            seen[key], gone[key] = r.run_id, []
    want = sorted((*k, seen[k], runs[0], len(runs)) for k, runs in gone.items() if runs and k in seen)
    assert sorted(tuple(r) for r in history.withdrawn_records(spark, tables).collect()) == want != []
