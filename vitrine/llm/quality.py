"""Line-first cleaning of documents.

Every line is judged by itself; failing lines go, and a document that loses
too much of its text that way is rejected as a whole.  Document-level
statistics (length, symbols, repeated lines and passages) reject the texts
that no line rule can save.  All of it is column expressions over one row,
so a job using it scans the table once and shuffles nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text import WORD, count_chars, pinned, split_words, windows
from vitrine.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
SENTENCE_MARKS = ".!?:;…。！？।؟"
#: Separators between the entries of menus and breadcrumb trails.
MENU_MARKS = "|>»›•·"
#: Phrases that page furniture repeats from site to site.
BOILERPLATE = (
    "accept cookies", "all rights reserved", "back to top", "click here", "cookie policy",
    "enable javascript", "log in to", "lorem ipsum", "powered by", "privacy policy",
    "sign up for our newsletter", "skip to content", "subscribe to our", "terms of service",
    "terms of use",
)
PREFIX = "_quality_"


@dataclass(frozen=True)
class QualityRules:
    """Thresholds of the line rules and of the document rules.

    A line of ``fragment_words`` words or fewer needs a sentence mark;
    symbols, exclamation marks and menu separators may make up
    ``max_symbols``, ``max_shouts`` and ``max_menu_marks`` of its word count;
    boilerplate phrases condemn lines of up to ``boilerplate_words`` words.
    """

    min_words: int = 20
    window: int = 8
    max_repeat_percent: int = 30
    fragment_words: int = 4
    max_symbols: float = 0.2
    max_shouts: float = 0.5
    max_menu_marks: float = 0.15
    boilerplate_words: int = 40
    max_lost: float = 0.5


def _boilerplate_pattern() -> str:
    """One pattern for all phrases.  It starts with the space after the first
    word and looks back for that word, so a scan stops only at spaces."""
    split = (phrase.split(" ", 1) for phrase in BOILERPLATE)
    return "(?i) (?:" + "|".join(f"(?<={first} ){rest}" for first, rest in split) + ")"


def _plain_pattern() -> str:
    """Runs of Latin-1 characters that no rule counts.  A class within Latin-1
    is one table look-up per character in Java; wider classes are many times slower."""
    counted = set(SYMBOLS + SENTENCE_MARKS + MENU_MARKS)
    return "[" + "".join(f"\\x{i:02X}" for i in range(256) if chr(i) not in counted) + "]+"


def _line_passes(line: Column, marks: Column, rules: QualityRules) -> Column:
    """The three line rules; ``marks`` are the line's punctuation marks in order."""
    words = F.size(F.split(line, " "))
    fragment = (marks.rlike(f"[{SENTENCE_MARKS}]")) | (words > rules.fragment_words)
    symbols = count_chars(marks, SYMBOLS) <= words * rules.max_symbols
    shouts = count_chars(marks, "!?") <= words * rules.max_shouts + 1
    menu = count_chars(marks, MENU_MARKS)
    navigation = (menu < 2) | (menu <= words * rules.max_menu_marks)
    suspicious = marks.rlike(f"[{SYMBOLS}{MENU_MARKS}!?]")
    boilerplate = (words > rules.boilerplate_words) | ~line.rlike(_boilerplate_pattern())
    return fragment & (~suspicious | (symbols & shouts & navigation)) & boilerplate


def _covered(starts: Column, width: int) -> Column:
    """Number of positions inside any run of ``width`` positions; ``starts`` is sorted."""
    def step(acc, start):
        end = start + width
        return F.struct((acc["n"] + end - F.greatest(acc["end"], start)).alias("n"), end.alias("end"))
    return F.aggregate(starts, F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")), step, lambda a: a["n"])


def assess(docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text") -> DataFrame:
    """Add the struct column ``_quality_`` to ``docs``.

    Its fields are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``
    (lines with a word that equal an earlier line), ``n_repeat_words`` (words
    inside passages of ``window`` words that occur twice or more),
    ``base_failed``, ``n_lines_removed``, ``clean_text`` and ``kept``.

    A null or blank text has no words, so it fails the length rule.  Repeated
    rows are judged each by itself; an empty table gives an empty result.
    Other columns pass through untouched, whatever their names.
    """
    p, body, words = PREFIX, F.coalesce(F.col(text), F.lit("")), F.col(PREFIX + "words")
    col = lambda name: F.col(p + name)
    chars = lambda value: F.length(F.regexp_replace(value, "[\\x20\\x09-\\x0D]+", "")).cast("long")
    marks = lambda line: F.regexp_replace(line, _plain_pattern(), "")
    out = docs.withColumns({p + "words": split_words(F.col(text)), p + "lines": F.split(body, "\n")})
    # A passage can only occur twice if its first four words do.
    heads = F.transform(words, lambda w, i: F.xxhash64(w, *[F.get(words, i + k) for k in range(1, 4)]))
    out = out.withColumns({
        p + "heads": heads,
        p + "worded": F.filter(col("lines"), lambda x: x.rlike(WORD)),
        p + "marks": F.transform(col("lines"), marks),
    })
    runs = windows(F.size(words), rules.window, lambda i: F.xxhash64(F.slice(words, i, rules.window)))
    out = out.withColumns({
        p + "runs": F.when(F.size(F.array_distinct(col("heads"))) < F.size(words), runs),
        p + "passed": F.filter(col("lines"), lambda x, i: ~x.rlike(WORD)
                               | _line_passes(x, F.get(col("marks"), i), rules)),
    })
    ordered = F.sort_array(F.transform(col("runs"), lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    out = out.withColumn(p + "ordered", F.when(F.size(F.array_distinct(col("runs"))) < F.size(col("runs")), ordered))
    again = lambda x, j: F.when((x["h"] == F.get(col("ordered"), j - 1)["h"])
                                | (x["h"] == F.get(col("ordered"), j + 1)["h"]), x["i"])
    starts = F.sort_array(F.array_compact(F.transform(col("ordered"), again)))
    n_words = F.size(words).cast("long")
    out = out.withColumns({
        p + "repeats": F.coalesce(_covered(starts, rules.window), F.lit(0)).cast("long"),
        p + "clean": F.array_join(col("passed"), "\n"),
        p + "chars": F.length(F.array_join(words, "")).cast("long"),
        p + "symbols": F.length(F.regexp_replace(F.array_join(col("marks"), ""), f"[^{SYMBOLS}]+", "")).cast("long"),
    })
    failed = (n_words < rules.min_words) | (100 * col("repeats") > rules.max_repeat_percent * n_words)
    untouched = F.size(col("passed")) == F.size(col("lines"))
    report = F.struct(
        n_words.alias("n_words"), col("chars").alias("word_chars"),
        col("symbols").alias("n_symbols"),
        (F.size(col("worded")) - F.size(F.array_distinct(col("worded")))).cast("long").alias("n_dup_lines"),
        col("repeats").alias("n_repeat_words"), failed.alias("base_failed"),
        (F.size(col("lines")) - F.size(col("passed"))).cast("long").alias("n_lines_removed"),
        col("clean").alias("clean_text"),
        (~failed & (untouched | (chars(col("clean")) >= (1 - rules.max_lost) * col("chars")))).alias("kept"))
    return out.select(*[docs[f"`{c}`"] for c in docs.columns], pinned(report).alias(PREFIX))


def keep_clean(docs: DataFrame, rules: QualityRules = QualityRules(), text: str = "text") -> DataFrame:
    """The documents that pass, with their failing lines removed; same columns as ``docs``."""
    kept = assess(docs, rules, text).where(F.col(f"{PREFIX}.kept"))
    return kept.withColumn(text, F.col(f"{PREFIX}.clean_text")).drop(PREFIX)


def quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality figures and the verdict for every document."""
    judged = assess(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    fields = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
              "n_lines_removed")
    return judged.select("doc_id", *[F.col(f"{PREFIX}.{f}") for f in fields])
