import os
import random
import re
from collections import Counter, defaultdict

from vitrine.llm import phrases


def plain(docs, min_count=10, limit=2000):
    """The same ranking from one dictionary of all phrases."""
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in docs:
        lang = "und" if lang is None else lang
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang] += len(words)
            for size in (1, 2, 3):
                counts[lang].update(tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    out = []
    for lang, found in counts.items():
        rows, often = [], {p: a for p, a in found.items() if len(p) > 1 and a >= min_count}
        longest = Counter()
        for p, a in often.items():
            for short in (p[:2], p[1:]) if len(p) == 3 else ():
                longest[short] = max(longest[short], a)
        for p, a in often.items():
            if len(p) == 3 or 100 * longest[p] < 50 * a:
                score, _, left, right = min((10 ** 6 * a * a // (found[p[:k]] * found[p[k:]]), k, found[p[:k]], found[p[k:]])
                                            for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), left, right))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(rows)[:limit], 1)]
    return sorted(out)


def made_up(draw):
    """Texts with a few fixed phrases among random words, made up for the test."""
    fixed = ["new york city", "Tea time", "la la la la", "ßtraße É", "a\tb", "x"]
    for _ in range(400):
        words = [draw.choice(fixed + [f"w{draw.randint(0, 30)}"] * 3) + draw.choice(["", "", "", ",", ".", "\n", " ?"])
                 for _ in range(draw.randint(0, 40))]
        yield draw.choice(["en", "en", "fr", None, "und"]), draw.choice([" ", "  "]).join(words)


def test_equals_plain_counts(spark, monkeypatch):
    docs = [*made_up(random.Random(5)), ("en", None), ("en", ""), ("de", " . "), ("en", "long " * 3000)]
    for full, burst, size in ((10 ** 6, 8192, 1 << 20), (900, 3, 50)):
        monkeypatch.setattr(phrases, "FULL", full)
        monkeypatch.setattr(phrases, "BURST", burst)
        monkeypatch.setattr(phrases, "SLICE", size)
        table = spark.createDataFrame([(*d, 1) for d in docs], "lang string, text string, times int").repartition(3)
        assert sorted(tuple(r) for r in phrases.collocations(table).collect()) == plain(docs)
        assert sorted(tuple(r) for r in phrases.collocations(table, 20, limit=7).collect()) == plain(docs, 20, 7)


def test_bursting_and_slices_keep_counts(monkeypatch):
    monkeypatch.setattr(phrases, "BURST", 2)
    monkeypatch.setattr(phrases, "SLICE", 7)
    monkeypatch.setattr(phrases, "AT_ONCE", 3)
    trie = phrases.PhraseTrie()
    trie.read(b"a b c a b d a b e a c f averyverylongword a b")
    trie.count()
    words = list(trie.vocabulary)
    found = {tuple(words[i] for i in ids if i): n for *ids, n in zip(*(c.tolist() for c in trie.entries()))}
    assert found[b"a", b"b", b"c"] == found[b"a", b"b", b"d"] == found[b"a", b"b"] == 1
    assert found[(b"a",)] == 5 and found[b"averyverylongword", b"a", b"b"] == 1 and trie.burst.any()


def test_scores_beyond_64_bits(spark, monkeypatch):
    big = 3_000_000_000
    rows = [("en", 0, "", 9 * big), ("en", 1, "a", 2 * big), ("en", 1, "b", big), ("en", 2, "a b", big - 1)]
    monkeypatch.setattr(phrases, "count_phrases", lambda *a: spark.createDataFrame(rows, "lang string, size int, phrase string, times long"))
    found = phrases.collocations(None).collect()
    assert [(r.score, r.l, r.r, r.n) for r in found] == [(10 ** 6 * (big - 1) ** 2 // (2 * big * big), 2 * big, big, 9 * big)]


def test_whole_table_and_empty_table(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    docs = [tuple(r) for r in spark.read.parquet(f"{tables}/documents.parquet").select("lang", "text").collect()]
    assert sorted(tuple(r) for r in phrases.phrase_collocations(spark, tables).collect()) == plain(docs)
    assert phrases.collocations(spark.createDataFrame([], "lang string, text string")).count() == 0
