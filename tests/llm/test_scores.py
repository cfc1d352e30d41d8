import math
from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from vitrine.llm import licences, lm_score, toxicity

ODD = [(1, None), (2, ""), (3, " \n")]


def test_licences_in_other_dress(spark):
    mit = licences.KNOWN["MIT"]
    docs = spark.createDataFrame([*ODD, (4, "Copyright (c) 2020 A. Person\n\n" + mit.upper().replace(",", " ;")),
                                  (5, mit + " more"), (6, "released under the “MIT” licence")], "doc_id long, text string")
    rows = licences.find_licences(docs, licences.known_licences(spark)).collect()
    assert {r.doc_id: r.licence for r in rows} == {1: None, 2: None, 3: None, 4: "MIT", 5: None, 6: "MIT notice"}


def test_whole_long_licences(spark):
    texts = {f.stem: f.read_text() for f in (Path(licences.__file__).parent / "licence_texts").glob("*.txt")}
    texts["MIT"] = "MIT License\n\nCopyright (c) 2020 A. Person\n\n" + licences.KNOWN["MIT"]
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "BSD-2-Clause", "BSD-3-Clause", "MPL-2.0"} < set(texts)
    docs = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    rows = licences.find_licences(docs, licences.known_licences(spark)).collect()
    assert {r.doc_id: r.licence for r in rows} == {name: name for name in texts}


def test_target_like_texts_score_lower(spark):
    rows = [(i, "the cat sat on the mat " * 4 if i % 2 else "stocks fell as rates rose again " * 4) for i in range(10, 50)]
    docs = spark.createDataFrame([*ODD, (4, "the cat sat"), (5, "rates rose again"), *rows], "doc_id long, text string")
    found = {r.doc_id: (r.n_tokens, r.score) for r in lm_score.score(docs, docs.where("doc_id > 9 and doc_id % 2 = 1")).collect()}
    assert len(found) == 45 and found[1] == found[2] == found[3] == (0, 0.0) and found[4][1] < 0 < found[5][1]


def test_rare_words_count_in_scores(spark):
    common = " ".join(f"common{i}" for i in range(1200))
    rows = [(i, common + (" heron" if i % 2 else " stapler")) for i in range(10, 30)]
    docs = spark.createDataFrame([(1, "a heron"), (2, "a stapler"), *rows], "doc_id long, text string")
    target = docs.where("doc_id > 9 and doc_id % 2 = 1")
    found = {r.doc_id: r.score for r in lm_score.score(docs, target).collect()}
    assert found[1] < found[2]
    words = {r.doc_id: r.text.split() for r in docs.collect()}
    grams = {d: Counter([*w, *zip([None, *w], w)]) for d, w in words.items()}
    n, m = sum(grams.values(), Counter()), sum((grams[d] for d in words if d > 9 and d % 2), Counter())
    share = (sum(m.values()) / 2 + 1) / (sum(n.values()) / 2 + 1)
    for d, own in grams.items():
        mine = d > 9 and d % 2
        loss = sum(k * math.log((n[g] - k + 20) * share / (m[g] - k * mine + 20 * share)) for g, k in own.items())
        assert math.isclose(found[d], loss / sum(own.values()), abs_tol=1e-9)


def test_own_label_does_not_move_a_score(spark):
    docs = spark.createDataFrame([(i, f"only{i} mine{i} " * 9) for i in range(40)], "doc_id long, text string")
    assert {round(r.score, 12) for r in lm_score.score(docs, docs.where("doc_id % 2 = 1")).collect()} == {0.0}


def test_toxicity_on_held_out_rows(spark, data_root):
    tables = f"{data_root}/sf0.1"
    scored = toxicity.toxicity_scores(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    rows = scored.where("held_out").select("score", "toxic").collect()
    bad, good = [[r.score for r in rows if r.toxic == t] for t in (1, 0)]
    auc = sum((b > g) + (b == g) / 2 for b in bad for g in good) / len(bad) / len(good)
    right = sum((r.score >= 0.5) == (r.toxic == 1) for r in rows) / len(rows)
    assert auc > 0.85 and right > 0.9, (auc, right)
    odd = spark.createDataFrame(ODD, "doc_id long, text string")
    plain = toxicity.train(odd, odd.select("doc_id", F.lit(0).alias("toxic")))
    assert all(0 <= r.score < 0.5 for r in toxicity.score(odd, plain).collect())
