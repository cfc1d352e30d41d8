"""Wide detail tables and run summaries against plain passes over the landed pages."""

import os

import pyarrow.parquet as pq
import pytest

from vitrine.functions.html import detail_fields
from vitrine.plans import collect

BASE = ["Title", "image_url", "detail_url", "Object number", "Artist", "Date", "Medium", "Dimensions", "Credit Line", "Culture"]


def detail_pages(tables_dir):
    """``(fetch, title, fields, image_url)`` of each usable detail page once, in crawl order."""
    fetches = {r["fetch_id"]: r for r in pq.read_table(os.path.join(tables_dir, "landed.parquet")).to_pylist()
               if (r["source"], r["kind"], r["status"]) == ("aam", "detail", 200)}
    for r in sorted(fetches.values(), key=lambda r: (r["run_id"], r["fetched_at"], r["fetch_id"])):
        title, fields, image, usable = detail_fields(r["body"] or "", "/".join(r["url"].split("/")[:3]))
        if usable:
            yield r, title, fields, image


@pytest.mark.parametrize("dirname", ["sf0.01", "odd"])
def test_wide_detail_table(spark, data_root, dirname):
    tables_dir = os.path.join(data_root, dirname)
    columns, want = list(BASE), []
    for fetch, title, fields, image in detail_pages(tables_dir):
        columns += [label for label in fields if label not in columns]
        want.append(fields | {"Title": title, "image_url": image, "detail_url": fetch["record_key"]})
    got = collect.widen_detail_fields(spark, tables_dir)
    assert [c for c in got.columns if c != "_seq"] == columns
    assert [tuple(r[c] for c in columns) for r in got.orderBy("_seq").collect()] == [
        tuple(w.get(c) for c in columns) for w in want]


@pytest.mark.parametrize("dirname", ["sf0.01", "odd"])
def test_latest_run_summary(spark, data_root, dirname):
    tables_dir = os.path.join(data_root, dirname)
    last, runs = {}, {}
    for fetch, *record in detail_pages(tables_dir):
        key, counts = fetch["record_key"], runs.setdefault(fetch["run_id"], [0, 0, 0])
        counts[0 if key not in last else 1 if last[key] != record else 2] += 1
        last[key] = record
    want = {("aam", max(runs), *runs[max(runs)])}
    names = ["run_id", "new_count", "updated_count", "unchanged_count"]
    logs = [("met", *r) for r in collect.met_change_log(spark, tables_dir).select(names).collect()]
    logs += [("pma", *r) for r in collect.source_change_logs(spark, tables_dir).where("source = 'pma'").select(names).collect()]
    want |= {max(row for row in logs if row[0] == source) for source in ("met", "pma")}
    assert {tuple(r) for r in collect.latest_run_summary(spark, tables_dir).collect()} == want
