import re
from collections import Counter

from pyspark.sql import functions as F

from vitrine.llm import quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SENTENCE = "The river runs past the old mill and the children watch it every single day. "
# Made-up texts for the rules: repeats, odd spaces, symbols, menus, furniture.
TEXTS = [
    None, "", " \t\n", "one", SENTENCE * 4, "\n".join([SENTENCE * 2, SENTENCE * 2, "x y \x0b z"]),
    "a b c d e f g h " * 2 + "i", "a " * 9, "a b c d e f g h i a b c d e f g h j", "Straße €5 #1 😀 & more|less\r\n" * 7,
    " ".join(f"w{i}" for i in range(3000)) + ".",
]


def figures(text):
    """The document figures by plain loops over the words."""
    words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
    runs = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(runs)
    repeated = {j for i, r in enumerate(runs) if seen[r] > 1 for j in range(i, i + 8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_figures_equal_plain_loops(spark):
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, n_words string")
    rows = quality.assess(docs).select("doc_id", "n_words", f"{quality.PREFIX}.*").toDF(
        "doc_id", "other", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        "n_lines_removed", "clean_text", "kept").collect()
    assert len(rows) == len(TEXTS) and {r.other for r in rows} == {"clash"}
    for r in rows:
        want = figures(TEXTS[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (want[0] < 20 or 100 * want[4] > 30 * want[0])


def test_failing_lines_go_and_hollow_documents_are_rejected(spark):
    prose = " ".join(f"Sentence number {i} says something new about town {i * 7}." for i in range(8))
    menu = "Home | News | Sport | Weather | Contact | About | Help"
    docs = spark.createDataFrame([
        (1, prose), (2, f"{menu}\n{prose}\nPlease accept cookies to go on reading this page."),
        (3, "\n".join([menu.replace("News", f"News{i}") for i in range(12)] + ["One real sentence is here."])),
        (4, "\n".join(f"w{i}### x{i}%%% y{i}&&& z{i}***" for i in range(20)))], "doc_id long, text string")
    kept = {r.doc_id: r.text for r in quality.keep_clean(docs).collect()}
    assert kept == {1: prose, 2: prose}


def test_empty_table_and_no_python_on_the_main_path(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    result = quality.assess(docs)
    assert result.count() == 0
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Exchange" not in plan


def test_verdict_follows_the_quality_labels(spark, tables):
    judged = quality.quality_report(spark, tables).join(spark.read.parquet(f"{tables}/labels.parquet"), "doc_id")
    judged = judged.where("not base_failed")
    agree = judged.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert agree > 0.97
