import hashlib
import os
import random

from vitrine.llm import repeats

SCHEMA = "doc_id long, text string, start int, kept_text string"


def plain(docs, width):
    """Every window of every document, looked up in all smaller documents."""
    first = {}
    split = [(i, (t or "").encode().split()) for i, t in docs]
    for i, words in split:
        for at in range(len(words) - width + 1):
            key = tuple(words[at:at + width])
            if i is not None:
                first[key] = min(i, first.get(key, i))
    out = []
    for i, words in split:
        gone = {j for at in range(len(words) - width + 1) for j in range(at, at + width)
                if i is not None and first[tuple(words[at:at + width])] < i}
        kept = b" ".join(w for j, w in enumerate(words) if j not in gone).decode()
        out.append((i, kept, len(words), len(gone)))
    return sorted(out, key=str)


def made_up(draw, width):
    """Texts that share passages of about ``width`` words, made up for the test."""
    vocabulary = [f"w{i}" for i in range(40)] + ["É", "é,", "_"]
    passages = [[draw.choice(vocabulary) for _ in range(draw.randint(width - 2, 3 * width))] for _ in range(6)]
    texts = [None, "", " \t\n", "one", " ".join(["la"] * 3 * width), " ".join(["la"] * 2 * width)]
    for _ in range(60):
        words = []
        for _ in range(draw.randint(1, 4)):
            words += draw.choice(passages) + [draw.choice(vocabulary) for _ in range(draw.randint(0, width))]
        texts.append(draw.choice([" ", "\n", " \x0b"]).join(words))
    docs = [(i, t) for i, t in enumerate(texts)]
    return docs + [(None, texts[-1]), (7, texts[-2]), (7, texts[-2]), (3, texts[-3])]


def test_equals_all_windows(spark, monkeypatch):
    draw = random.Random(2)
    monkeypatch.setattr(repeats, "GATHERED", 300)
    for width in (1, 5, 12):
        docs = made_up(draw, width)
        draw.shuffle(docs)
        table = spark.createDataFrame([(i, t, 1, "x") for i, t in docs], SCHEMA).repartition(5)
        found = [tuple(r) for r in repeats.remove_repeats(table, width=width).collect()]
        assert sorted(found, key=str) == plain(docs, width)


def test_one_passage_everywhere(spark):
    """More rows of one passage than an Arrow batch holds, so that comparing goes on across batches."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    try:
        passage = " ".join(f"p{i}" for i in range(60))
        docs = [(i, f"a{i} {passage} b{i}") for i in range(50)]
        table = spark.createDataFrame(docs, "doc_id long, text string").repartition(25)
        found = sorted(tuple(r) for r in repeats.remove_repeats(table).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert found == [(0, docs[0][1], 62, 0)] + [(i, f"a{i} b{i}", 62, 60) for i in range(1, 50)]


def test_long_text_is_hashed_in_slices(monkeypatch):
    words = repeats.word_hashes([b"%d" % (i * i % 97) for i in range(500)])
    whole = repeats.rolling(words, 9)
    assert (repeats.rolling(words[100:], 9) == whole[100:]).all()


def test_whole_table_and_empty_table(spark, data_root):
    tables = os.path.join(data_root, "odd")
    docs = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()]
    found = sorted((tuple(r) for r in repeats.substring_dedup(spark, tables).collect()), key=str)
    assert found == sorted(((i, n, gone, hashlib.sha256(kept.encode()).hexdigest())
                            for i, kept, n, gone in plain(docs, 50)), key=str)
    assert sum(r[2] for r in found) > 0
    assert repeats.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
