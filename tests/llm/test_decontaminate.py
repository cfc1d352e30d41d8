import random
import re

from vitrine.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def plain_hits(text, items):
    """Every window of every item against every place in the text."""
    w, hit, found = words(text), set(), set()
    for item_id, item in items:
        iw = words(item)
        size = min(13, len(iw))
        for s in range(len(iw) - size + 1 if iw else 0):
            for p in range(len(w) - size + 1):
                if w[p:p + size] == iw[s:s + size]:
                    hit.update(range(p, p + size))
                    found.add(str(item_id))
    return len(w), len(hit), sorted(found), bool(hit) and 20 * len(hit) >= len(w)


def test_hits_equal_plain_search(spark):
    draw = random.Random(4)
    word = lambda: draw.choice(["Ab", "é", "É", "x1", "the", "of", "zoo", "kilo", "mu"])
    items = [(i, " ".join(word() for _ in range(draw.randint(13, 40)))) for i in range(12)]
    items += [(20, "rare-pair here"), (21, None), (22, "?!"), (23, " ".join(["the"] * 15)), (24, items[0][1])]
    texts = [None, "", "...", "Rare pair, here", "the " * 40, "the " * 12]
    for _ in range(40):
        item = words(draw.choice(items[:12])[1])
        start = draw.randrange(len(item))
        part = item[start:start + draw.choice([11, 12, 13, 14, 30])]
        texts.append("; ".join([word() for _ in range(draw.randrange(200))] + part + [word() for _ in range(30)]))
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, n_hit int")
    table = spark.createDataFrame(items, "item_id long, text string")
    rows = decontaminate.contamination(docs, table).collect()
    want = {i: plain_hits(t, items) for i, t in enumerate(texts)}
    assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids, r.contaminated) for r in rows} == want
    kept = decontaminate.drop_contaminated(docs, table)
    assert kept.columns[:2] == ["doc_id", "text"]
    assert sorted(r.doc_id for r in kept.select("doc_id").collect()) == [i for i in want if not want[i][3]]


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    none = spark.createDataFrame([], "item_id long, text string")
    assert [r.n_hit for r in decontaminate.contamination(docs, none).collect()] == [0]
    assert decontaminate.contamination(docs.limit(0), none).count() == 0
