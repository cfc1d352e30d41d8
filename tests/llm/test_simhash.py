import random

import xxhash
from pyspark.sql import functions as F

from vitrine.llm import simhash
from vitrine.llm.components import connect


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    runs = [b" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(values):
    """Smallest id reachable, by comparing every pair."""
    root = {i: i for i in values}
    changed = True
    while changed:
        changed = False
        for a, x in values.items():
            for b, y in values.items():
                if bin(x ^ y).count("1") <= 3 and root[b] < root[a]:
                    root[a], changed = root[b], True
    return root


def test_groups_equal_all_pairs(spark):
    draw = random.Random(3)
    base = [" ".join(draw.choice("abcdefghij") * draw.randint(1, 4) for _ in range(120)) for _ in range(12)]
    texts = [None, "", " \n", "One", "ONE", "Éa two"] + base
    for text in base * 6:  # copies with one word changed, and exact ones
        words = text.split()
        words[draw.randrange(120)] = draw.choice(["zz", words[0]])
        texts.append(" ".join(words))
    docs = spark.createDataFrame([(i + 5, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, fp string")
    rows = simhash.near_groups(docs).collect()
    prints = {i + 5: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fp % 2 ** 64 for r in rows} == prints
    assert {r.doc_id: r.component_id for r in rows} == plain_components(prints)
    kept = simhash.keep_one_per_group(docs.union(docs)).collect()
    assert sorted(r.doc_id for r in kept) == sorted(set(plain_components(prints).values()))


def test_links_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BLOCK", 5)
    draw = random.Random(1)
    values = {i: v for i, v in enumerate({sum(1 << b for b in draw.sample(range(64), draw.randint(0, 3))) | 7 << 40
                                           for _ in range(60)} | {draw.getrandbits(63) for _ in range(60)}) if v < 2 ** 63}
    table = spark.createDataFrame([(v, i) for i, v in values.items()], "fp long, id long")
    roots = {r.node: r.root for r in connect(simhash.fingerprint_links(table)).collect()}
    assert {i: roots.get(i, i) for i in values} == plain_components(values)


def test_long_chain_and_empty_table(spark):
    chain = spark.range(60).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {(r.node, r.root) for r in connect(chain).collect()} == {(i, 0) for i in range(1, 61)}
    assert simhash.near_groups(spark.createDataFrame([], "doc_id long, text string")).count() == 0
