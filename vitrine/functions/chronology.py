"""Years from free-text dates, and the year -> dynasty lookup.

The parsers are staged: one ``select`` extracts the regex groups, the next
computes years from them, so the generated code does not repeat each regex
many times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import rules
from vitrine.functions.text import normalize_date

_DASH = "[-–—]"
_Q = r"(?:(early|mid|late)\s+)?"
_ORD = r"(\d+)(?:st|nd|rd|th)"
# [q] Nth century [- [q] Mth century]
CENTURY_RE = rf"(?i)^{_Q}{_ORD}\s+century(?:\s*{_DASH}\s*{_Q}{_ORD}\s+century)?"
# [q] Nth - [q] Mth century
CENTURY_SPAN_RE = rf"(?i)^{_Q}{_ORD}\s*{_DASH}\s*{_Q}{_ORD}\s+century"
# 3-4 digits, a dash, 2-4 digits
YEAR_SPAN_RE = rf"^(\d{{3,4}})\s*{_DASH}\s*(\d{{2,4}})"
YEAR_RE = r"^(\d{3,4})"
# numeric date forms (second catalogue profile)
NUMERIC_SPAN_RE = rf"^(\d+)\s*{_DASH}\s*(\d+)"
SIGNED_YEAR_RE = r"^(-?\d{3,4})"


def year_to_dynasty(year: Column, bounds=rules.YEAR_BOUNDS) -> Column:
    """Greatest inclusive lower bound at most ``year``; null below the lowest."""
    expr = None
    for lower, dyn in bounds:
        cond = year >= F.lit(float(lower))
        expr = F.when(cond, F.lit(dyn)) if expr is None else expr.when(cond, F.lit(dyn))
    return expr.otherwise(F.lit(None)).cast("bigint")


def _point(century: Column, qualifier: Column) -> Column:
    q = F.lower(qualifier)
    offset = F.when(q == "early", 25).when(q == "late", 75).otherwise(50)
    return (century - 1) * 100 + offset


def _num(s: Column) -> Column:
    return F.when(s == "", F.lit(None)).otherwise(s.cast("double"))


def with_period_years(df: DataFrame, text_col: str, prefix: str = "") -> DataFrame:
    """Add ``start_year``, ``end_year``, ``mid_year`` parsed from period text.

    Tries, anchored at the start and ignoring case: a century with an
    optional second century (the end uses the second only when it carries a
    qualifier, else start + 99); a century span; a year span whose two-digit
    end takes the start's century (both years above 100); a single 3-4 digit
    year.  Other text gives nulls.
    """
    t = f"{prefix}_pt"

    def g(i, rx):
        return F.regexp_extract(F.col(t), rx, i)

    staged = df.withColumn(t, normalize_date(F.col(text_col), rules.MET_DATE_QUALIFIERS))
    staged = staged.withColumn(f"{prefix}_pg", F.struct(
        F.col(t).rlike(CENTURY_RE).alias("m1"),
        g(1, CENTURY_RE).alias("q1"), g(2, CENTURY_RE).alias("n1"),
        g(3, CENTURY_RE).alias("q2"), g(4, CENTURY_RE).alias("n2"),
        F.col(t).rlike(CENTURY_SPAN_RE).alias("m2"),
        g(1, CENTURY_SPAN_RE).alias("sq1"), g(2, CENTURY_SPAN_RE).alias("sn1"),
        g(3, CENTURY_SPAN_RE).alias("sq2"), g(4, CENTURY_SPAN_RE).alias("sn2"),
        g(1, YEAR_SPAN_RE).alias("ya"), g(2, YEAR_SPAN_RE).alias("yb"),
        g(1, YEAR_RE).alias("y"),
    ))
    p = F.col(f"{prefix}_pg")
    c1_start = _point(_num(p.n1), p.q1)
    c1_end = F.when(p.q2 != "", _point(_num(p.n2), p.q2)).otherwise(c1_start + 99)
    c2_start = _point(_num(p.sn1), p.sq1)
    c2_end = _point(_num(p.sn2), p.sq2)
    ya, yb = _num(p.ya), _num(p.yb)
    yb_full = F.when(F.length(p.yb) == 2, F.floor(ya / 100) * 100 + yb).otherwise(yb)
    span_ok = (p.ya != "") & (ya > 100) & (yb_full > 100)
    single = _num(p.y)
    start = (F.when(p.m1, c1_start).when(p.m2, c2_start)
             .when(span_ok, ya).when(p.y != "", single).cast("double"))
    end = (F.when(p.m1, c1_end).when(p.m2, c2_end)
           .when(span_ok, yb_full).when(p.y != "", single).cast("double"))
    out = (staged.withColumn("start_year", start).withColumn("end_year", end)
           .withColumn("mid_year", (F.col("start_year") + F.col("end_year")) / 2)
           .drop(t, f"{prefix}_pg"))
    return out


def with_numeric_year(df: DataFrame, date_col: str, out_col: str = "year") -> DataFrame:
    """Add ``out_col``: midpoint of a leading range whose ends both exceed 100,
    else a leading (optionally negative) 3-4 digit year, else null.  The date
    is first normalised with the wider qualifier list."""
    t = f"_{out_col}_t"
    staged = df.withColumn(t, normalize_date(F.col(date_col), rules.AAM_DATE_QUALIFIERS))
    staged = staged.withColumn(f"_{out_col}_g", F.struct(
        F.regexp_extract(F.col(t), NUMERIC_SPAN_RE, 1).alias("a"),
        F.regexp_extract(F.col(t), NUMERIC_SPAN_RE, 2).alias("b"),
        F.regexp_extract(F.col(t), SIGNED_YEAR_RE, 1).alias("y"),
    ))
    g = F.col(f"_{out_col}_g")
    a, b, y = _num(g.a), _num(g.b), _num(g.y)
    year = F.when((g.a != "") & (a > 100) & (b > 100), (a + b) / 2).when(g.y != "", y)
    return staged.withColumn(out_col, year.cast("double")).drop(t, f"_{out_col}_g")
