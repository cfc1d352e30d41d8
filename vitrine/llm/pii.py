"""Personal data in texts: strict formats first, boosted trees for the rest.

Generators propose spans with strict and with loose patterns, overlaps
included.  Strict ones that pass their kind's full check always stay.  The
others that pass are judged by gradient-boosted trees on format and context, trained on
checked spans against rejected ones, both also rewritten in loose form, and
added above a threshold calibrated for precision.
The trees are turned into one column expression, so finding and redacting
are DataFrame functions over single rows.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.llm.text import pinned, sha256_text
from vitrine.session import materialize
from vitrine.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
_LOCAL = "[A-Za-z0-9._%+-]"
#: Possessive repeats and look-behinds find the same spans as plain ones, in linear time.
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9]++(?:\.[0-9]++){3}",
    "card": "[0-9](?:[\\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
_AT, _DOT = (rf"\x20?[(\[]{w}[)\]]\x20?" for w in ("at", "dot"))
#: Addresses spelled out, IPv6, card numbers with other separators, phone numbers without a plus.
LOOSE = {
    "email": rf"(?i)(?<!{_LOCAL}){_LOCAL}++(?:(?:\x20at\x20|@)[a-z0-9-]++(?:(?:\x20dot\x20|{_DOT})[a-z0-9-]++)++"
             rf"|{_AT}[a-z0-9-]++(?:(?:\x20dot\x20|{_DOT}|\.)[a-z0-9-]++)++)",
    "ip": r"(?<![\w:])(?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{0,4}(?![\w:])",
    "card": r"(?<![0-9])[0-9]{4}([./_]|\x20{2})[0-9]{4,6}\1[0-9]{4,5}(?:\1[0-9]{1,7})?(?![0-9])",
    "phone": r"\+?+[0-9(](?:[\x20().-]{0,4}+[0-9]){6,}+",
}
#: What a text must contain for the pattern to be worth a search.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][\\x20-]?[0-9]", "phone": r"\+[0-9]"}
LOOSE_HINTS = {"email": r"(?i)[\x20(\[](?:at|dot)[\x20)\]]", "ip": ":[0-9A-Fa-f]{0,4}:", "card": "[0-9]{4}[./_\\x20]", "phone": "[0-9(][\\x20().0-9-]{5}"}
FEATURES = ("kind", "digits", "letters", "marks", "length", "plus", "quoted", "labelled")
SPAN = "struct<start:int,kind:int,end:int,value:string,before:string,ok:boolean,fits:boolean>"


def _luhn(digits: Column) -> Column:
    total = F.aggregate(F.split(F.reverse(digits), ""), F.struct(F.lit(0).alias("i"), F.lit(0).alias("s")), lambda a, c: F.struct(
        (a["i"] + 1).alias("i"),
        (a["s"] + F.when(c == "", 0).when(a["i"] % 2 == 0, c.try_cast("int")).otherwise(
            F.get(F.array(*map(F.lit, (0, 2, 4, 6, 8, 1, 3, 5, 7, 9))), c.try_cast("int")))).alias("s")), lambda a: a["s"])
    return total % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]+", "")
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])"
        return value.rlike(rf"^{part}(?:\.{part}){{3}}$|^(?:[0-9A-Fa-f]{{1,4}}:){{7}}[0-9A-Fa-f]{{1,4}}$") | (
            value.rlike("^[0-9A-Fa-f:]*[0-9A-Fa-f]{2}[0-9A-Fa-f:]*$") & value.rlike("^[^:]*(?::[^:]+)*::(?:[^:]+:)*[^:]*$"))
    if kind == "card":
        return F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    return F.length(digits).between(10, 15) if kind == "phone" else F.lit(True)


def _running(items: Column, step, kind: str) -> Column:
    """``at`` and ``out`` after all ``items``: ``step(at, item)`` gives the next
    position and an array to append, which is null or has one ``kind``.

    Values are gathered in short blocks, so that appending never copies all
    earlier ones."""
    none = F.array().cast(f"array<{kind}>")
    zero = F.struct(F.lit(0).alias("at"), none.alias("block"), F.array().cast(f"array<array<{kind}>>").alias("blocks"))

    def move(acc, item):
        at, found = step(acc["at"], item)
        full = F.size(acc["block"]) >= 256
        block = F.when(found.isNull(), acc["block"]).when(full, found).otherwise(F.concat(acc["block"], found))
        blocks = F.when(found.isNotNull() & full, F.concat(acc["blocks"], F.array(acc["block"]))).otherwise(acc["blocks"])
        return F.struct(at.alias("at"), block.cast(f"array<{kind}>").alias("block"), blocks.alias("blocks"))
    return F.aggregate(items, zero, move, lambda a: F.struct(
        a["at"].alias("at"), F.concat(F.flatten(a["blocks"]), a["block"]).alias("out")))


def _spans(text: Column, kind: str, loose: bool, rejects: bool) -> Column:
    """All matches of one pattern with code-point offsets and the text before each."""
    pattern, number = (LOOSE if loose else PATTERNS)[kind], KINDS.index(kind)
    zipped = F.arrays_zip(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("m"),
                          F.split(text, pattern).alias("gap"))

    def step(at, x):
        start = at + F.length(x["gap"])
        end = start + F.length(x["m"])
        span = F.struct(start.alias("start"), F.lit(number).alias("kind"), end.alias("end"), x["m"].alias("value"),
                        F.right(x["gap"], F.lit(12)).alias("before"), (F.lit(not loose) & x["fits"]).alias("ok"), x["fits"].alias("fits"))
        return end, F.when(x["fits"] | rejects, F.array(span))
    checked = F.transform(F.filter(zipped, lambda x: x["m"].isNotNull()), lambda x: x.withField("fits", _valid(kind, x["m"])))
    found = _running(checked, step, SPAN)["out"]
    if loose and kind == "phone":
        found = F.filter(found, lambda x: ~x["value"].startswith("+"))
    return F.when(text.rlike((LOOSE_HINTS if loose else HINTS)[kind]), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def candidates(text: Column, rejects: bool = False) -> Column:
    """The proposals of all generators for a text, ordered by start and kind;
    those that fail their kind's check only if ``rejects``."""
    text = F.coalesce(text, F.lit(""))
    return F.sort_array(F.concat(*[_spans(text, k, loose, rejects) for k in KINDS for loose in (False, True)]))


def _loosened(x: Column) -> Column:
    """A strict span as someone might write it who does not keep to the format."""
    value = x["value"]
    forms = [F.replace(F.replace(value, F.lit("@"), F.lit(" at ")), F.lit("."), F.lit(" dot ")),
             F.concat(F.lit("2001:db8:0:0:"), F.replace(value, F.lit("."), F.lit(":"))),
             F.regexp_replace(value, "[\\x20-]", "."), F.regexp_replace(value, r"^\+", "")]
    return x.withField("value", F.get(F.array(*forms), x["kind"]))


def _features(x: Column) -> dict[str, Column]:
    count = lambda pattern: F.length(F.regexp_replace(x["value"], pattern, "")).cast("double")
    flag = lambda test: F.when(test, 1.0).otherwise(0.0)
    return {"kind": x["kind"].cast("double"), "digits": count("[^0-9]+"), "letters": count("[^A-Za-z]+"), "marks": count("[A-Za-z0-9]+"),
            "length": F.length(x["value"]).cast("double"), "plus": flag(x["value"].startswith("+")),
            "quoted": flag(x["before"].rlike("[\"'=]$")),
            "labelled": flag(F.lower(x["before"]).rlike("(tel|phone|call|fax|card|mail|ip|addr)[^a-z]*$"))}


def _tree(lines: list[str], feature) -> Column:
    """One tree from its printed form: If / Else / Predict, indented."""
    line = lines.pop(0).strip()
    if line.startswith("Predict:"):
        return F.lit(float(line.split()[1]))
    index, limit = re.match(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    below = _tree(lines, feature)
    lines.pop(0)
    return F.when(feature[FEATURES[int(index)]] <= float(limit), below).otherwise(_tree(lines, feature))


def train(docs: DataFrame, max_candidates: int = 15_000, precision: float = 0.98, text: str = "text"):
    """A function from a candidate to whether to add it.

    Checked spans are the positive examples, rejected proposals the negative
    ones, each also in loose form.  Loose proposals that pass the check are
    what the trees are for, so they teach nothing.  A third of all, chosen by value, only calibrates the threshold; the
    trees are fitted on about ``max_candidates`` of the others, drawn by hash.
    If no threshold reaches ``precision``, or one class is missing, nothing is
    added.
    """
    known = F.filter(pinned(candidates(F.col(text), rejects=True)), lambda x: x["ok"] | ~x["fits"])
    found = docs.select(F.explode(known).alias("strict")).select(
        "strict.value", F.explode(F.array("strict", _loosened(F.col("strict")))).alias("x"))
    rows = materialize(found.select(*[v.alias(k) for k, v in _features(F.col("x")).items()],
                                    F.col("x.ok").cast("double").alias("label"),
                                    (F.pmod(F.xxhash64("value"), F.lit(3)) == 0).alias("held"),
                                    F.pmod(F.xxhash64("x", F.lit(1)), F.lit(1_000_000)).alias("draw")))
    share = 1_000_000 * max_candidates / max(rows.where("not held").count(), 1)
    drawn = (~F.col("held")) & (F.col("draw") < share)
    if {r[0] for r in rows.where(drawn).select("label").distinct().collect()} != {0.0, 1.0}:
        return lambda x: F.lit(False)
    packed = VectorAssembler(inputCols=list(FEATURES), outputCol="features").transform(rows)
    model = GBTClassifier(maxIter=8, maxDepth=3, seed=7).fit(packed.where(drawn))
    scored = model.transform(packed.where("held")).select(vector_to_array("probability")[1].alias("p"), "label")
    threshold, kept, right = None, 0, 0
    for r in scored.groupBy((F.floor(F.col("p") * 1000) / 1000).alias("p")).agg(F.count("*").alias("n"), F.sum("label").alias("k")).orderBy(
            F.desc("p")).collect():
        kept, right = kept + r.n, right + r.k
        threshold = r.p if right >= precision * kept else threshold
    if threshold is None:
        return lambda x: F.lit(False)
    trees = [t.toDebugString.splitlines()[1:] for t in model.trees]

    def chosen(x: Column) -> Column:
        feature = _features(x)
        margin = sum((F.lit(w) * _tree(list(t), feature) for w, t in zip(model.treeWeights, trees)), F.lit(0.0))
        return 1 / (1 + F.exp(-2 * margin)) >= threshold
    return chosen


def find_spans(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with the array ``_pii_``: the spans to redact, by start and kind.

    Fields are ``start``, ``kind`` (a number into ``KINDS``), ``end``,
    ``value``, ``before``, ``ok``, which is false for spans that the trees
    added, and ``fits``, whether the kind's check passes.  The trees add
    only spans that fit and lie in no checked span.  Null and empty texts have none; repeated rows are searched each.
    """
    chosen = train(docs, text=text)
    found = docs.withColumn("_pii_", pinned(candidates(F.col(text))))
    return found.withColumn("_pii_", pinned(F.filter("_pii_", lambda x: x["ok"] | (x["fits"] & chosen(x) & ~F.exists("_pii_", lambda y: (
        y["ok"] & (y["start"] <= x["start"]) & (x["end"] <= y["end"])))))))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in angle brackets; same columns."""
    def step(at, x):
        gap = F.substring(F.col(text), at + 1, F.greatest(x["start"] - at, F.lit(0)))
        mark = F.when(x["start"] >= at, F.concat(F.lit("<"), F.get(F.array(*map(F.lit, KINDS)), x["kind"]), F.lit(">")))
        return F.greatest(at, x["end"]), F.array(F.concat(gap, F.coalesce(mark, F.lit(""))))
    parts = pinned(_running(F.col("_pii_"), step, "string"))
    clean = F.concat(F.array_join(parts["out"], ""), F.substring(F.col(text), parts["at"] + 1, F.length(F.col(text))))
    found = find_spans(docs, text)
    return found.withColumn(text, F.when(F.size("_pii_") > 0, clean).otherwise(F.col(text))).drop("_pii_")


def personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in every document."""
    found = find_spans(read_table(spark, tables_dir, "documents").select("doc_id", "text"))
    base = F.filter("_pii_", lambda x: x["ok"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(
        ":", F.get(F.array(*map(F.lit, KINDS)), x["kind"]), x["start"].cast("string"), x["end"].cast("string"))), ",")
    counts = [_count_kind(n) for n in range(len(KINDS))]
    return found.select("doc_id", *[c.cast("long").alias(f"n_{k}") for k, c in zip(KINDS, counts)],
                        sha256_text(listed(base)).alias("base_sha256"), listed(F.col("_pii_")).alias("spans"))


def _count_kind(number: int) -> Column:
    return F.size(F.filter("_pii_", lambda x: x["ok"] & (x["kind"] == number)))
