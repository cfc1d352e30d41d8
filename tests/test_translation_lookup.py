"""Glossary translation against a plain pass over the files: prepared
texts, first glossary row in file order wins, misses fall back."""

import os
import re

import pyarrow.parquet as pq
import pytest

from vitrine.plans import translation

# str.strip() white space is exactly what the jobs strip
PMA_PAIRS = ["title", "medium", "category", "summary", "artist"]


def _prepared(value):
    return re.sub(r"\r\n|\n|\r", " ", value).strip()[:1800]


def _glossary(tables_dir):
    first = {}
    for row in pq.read_table(os.path.join(tables_dir, "glossary.parquet")).to_pylist():
        first.setdefault(row["src"], row["dst"])
    return first


@pytest.mark.parametrize("dirname", ["sf0.01", "odd"])
def test_translate_catalogue(spark, data_root, dirname):
    tables_dir = os.path.join(data_root, dirname)
    gloss = _glossary(tables_dir)
    want = {}
    for row in pq.read_table(os.path.join(tables_dir, "pma_raw.parquet")).to_pylist():
        for col in PMA_PAIRS:
            v = row[col]
            if v is None or v.strip() == "":
                continue
            text = _prepared(v)
            hit = text in gloss
            want[(row["_seq"], col)] = (text, gloss[text] if hit else text, "ok" if hit else "fallback")
    got = {(r["_seq"], r["column_name"]): (r["source_text"], r["target_text"], r["status"])
           for r in translation.translate_catalogue(spark, tables_dir).collect()}
    assert got == want


@pytest.mark.parametrize("dirname", ["sf0.01", "odd"])
def test_translate_met_in_place(spark, data_root, dirname):
    tables_dir = os.path.join(data_root, dirname)
    gloss = _glossary(tables_dir)
    want = {}
    for row in pq.read_table(os.path.join(tables_dir, "met_raw.parquet")).to_pylist():
        out = []
        for col in ["title", "medium", "artist"]:
            v = row[col]
            if v is None or v.strip() == "":
                out.append(v)
            else:
                out.append(gloss.get(_prepared(v), v))
        want[row["_seq"]] = tuple(out)
    got = {r["_seq"]: (r["title"], r["medium"], r["artist"])
           for r in translation.translate_met_in_place(spark, tables_dir).collect()}
    assert got == want


def test_a_second_run_sends_no_known_text(spark, data_root, tmp_path):
    tables_dir, memory = os.path.join(data_root, "sf0.001"), str(tmp_path / "memory")
    first = translation.translate_catalogue(spark, tables_dir, memory)
    again = translation.translate_catalogue(spark, tables_dir, memory)
    assert first.where("status = 'ok'").count() == again.where("status = 'memory'").count() > 0
    assert again.where("status = 'ok'").count() == 0
    assert first.drop("status").exceptAll(again.drop("status")).isEmpty()
