"""Crawl run report against a brute-force pass over the landed responses."""

import collections
import json
import os

import pyarrow.parquet as pq
import pytest

from vitrine.plans import collect
from vitrine.sources.landed import JSON_KINDS


def _parses_to_object(body):
    if body is None:
        return False
    try:
        return isinstance(json.loads(body), dict)
    except ValueError:
        return False


@pytest.mark.parametrize("dirname", ["sf0.01", "odd"])
def test_crawl_run_report(spark, data_root, dirname):
    tables_dir = os.path.join(data_root, dirname)
    report = {(r["source"], r["run_id"]): r.asDict() for r in collect.crawl_run_report(spark, tables_dir).collect()}

    fetches = {}
    for r in pq.read_table(os.path.join(tables_dir, "landed.parquet")).to_pylist():
        fetches[r["fetch_id"]] = r
    want_fetches = collections.Counter((r["source"], r["run_id"]) for r in fetches.values())
    want_status = collections.Counter((r["source"], r["run_id"]) for r in fetches.values() if r["status"] != 200)
    want_unparsable = collections.Counter(
        (r["source"], r["run_id"]) for r in fetches.values()
        if r["status"] == 200 and (r["source"], r["kind"]) in JSON_KINDS and not _parses_to_object(r["body"]))

    assert set(report) == set(want_fetches)
    for key, row in report.items():
        assert row["fetches"] == want_fetches[key]
        assert row["status_failures"] == want_status[key]
        assert row["unparsable"] == want_unparsable[key]
        assert row["dead_letters"] == row["status_failures"] + row["unparsable"] + row["no_fields"]
        assert row["dead_letter_share"] == pytest.approx(row["dead_letters"] / row["fetches"])

    no_fields = collections.Counter(
        (r["source"], r["run_id"]) for r in collect.fetch_dead_letters(spark, tables_dir).collect()
        if r["error"] == "no_fields")
    assert {k: v["no_fields"] for k, v in report.items() if v["no_fields"]} == dict(no_fields)

    log = {r["run_id"]: r for r in collect.met_change_log(spark, tables_dir).collect()}
    for (source, run), row in report.items():
        if source != "met":
            continue
        got = (row["new_count"], row["updated_count"], row["unchanged_count"])
        want = (log[run]["new_count"], log[run]["updated_count"], log[run]["unchanged_count"]) if run in log \
            else (0, 0, 0)
        assert got == want
