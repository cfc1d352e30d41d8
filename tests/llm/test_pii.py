import re
import time

from pyspark.sql import functions as F

from vitrine.llm import pii

KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Made-up addresses and numbers for the test.
TEXTS = [
    None, "", "none here", "é😀 a.b@x-y.example.com, 10.0.0.255 and 10.0.0.256", "4111 1111 1111 1111 or 4111111111111112",
    "+1 (555) 010-7713 +49", "a@b.co_d@e.fg x@y @z.de ..@1.2.3.4", "1.2.3.4.5.6.7.8 0001.2.3.4 12-34-56", "7 " * 9000,
    "a" * 50000, "+1 555 010 7713 4111111111111111", "x" + "1-2 34" * 5000, "me@host.example 4111-1111-1111-1111.",
]


def plain_spans(text):
    found = []
    for n, (kind, pattern) in enumerate(KINDS.items()):
        for m in re.finditer(pattern, text or ""):
            digits = [int(c) for c in m[0] if c in "0123456789"]
            luhn = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits))) % 10 == 0
            if {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 14 <= len(digits) <= 19 and luhn, "phone": 10 <= len(digits) <= 15}[kind]:
                found.append((m.start(), n, m.end()))
    return sorted(found)


def test_checked_spans_equal_plain_search(spark, tables):
    texts = TEXTS + [r.text for r in spark.read.parquet(f"{tables}/documents.parquet").select("text").collect()]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, value string")
    rows = pii.find_spans(docs).collect()
    assert {r.doc_id: [(x.start, x.kind, x.end) for x in r._pii_ if x.ok] for r in rows} == {
        i: plain_spans(t) for i, t in enumerate(texts)}


def test_redaction(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id long, text string")
    out = {r.doc_id: r.text for r in pii.redact(docs).collect()}
    assert out[0] is None and out[1] == "" and out[2] == TEXTS[2] and out[12] == "<email> <card>."
    assert pii.redact(docs.limit(0)).count() == 0


def test_long_lists_take_linear_time(spark):
    # Made-up numbers and an address for the test.
    texts = ["12, " * 250_000, "(" * 1_000_000, "( " * 500_000 + "a@b.example", "1.2.3.4 " * 3000]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    began = time.time()
    spans = docs.select("doc_id", pii.candidates(F.col("text")).alias("spans"))
    found = {r[0]: r[1:] for r in spans.select("doc_id", F.size("spans"), F.array_max("spans.end")).collect() if r[1]}
    assert found == {2: (1, 1_000_011), 3: (3000, 23_999)} and time.time() - began < 60


def test_all_candidates_count_in_training(spark):
    # Made-up numbers: checked ones in the first rows, rejected ones in the last.
    rows = [f"call +1 555 010 {i:04d}" for i in range(600)] + [f"item {i:04d}" for i in range(600)]
    docs = spark.createDataFrame([(t,) for t in rows], "text string").coalesce(1)
    chosen = pii.train(docs, max_candidates=200)
    span = F.filter(pii.candidates(F.lit("call +1 555 010 9999")), lambda x: x["ok"])[0]
    assert spark.range(1).select(chosen(span)).first()[0]


def test_loose_forms_are_redacted(spark):
    # Made-up addresses and numbers for the test.
    rows = [f"call +1 555 010 {i:04d} or mail a{i}@b.example from 10.0.{i % 250}.7, not +12 {i % 90} or 10.0.{i}.999" for i in range(300)]
    loose = ["call 1 555 010 7713 now", "from 2001:db8:0:0:1:2:3:4 today", "mail jo at host dot org please", "at 12:30:45 or 2020-01-15"]
    docs = spark.createDataFrame(list(enumerate(loose + rows)), "doc_id long, text string")
    out = {r.doc_id: r.text for r in pii.redact(docs).where("doc_id < 4").collect()}
    assert out == {0: "call <phone> now", 1: "from <ip> today", 2: "mail <email> please", 3: loose[3]}
