"""Hand-traced cases for the per-field rules."""

import os

import pytest
from pyspark.sql import functions as F

from vitrine.functions import rules
from vitrine.functions.chronology import with_numeric_year, with_period_years, year_to_dynasty
from vitrine.functions.text import artist_name, normalize_date, strip_markup
from vitrine.operators.classify import material_type, pma_dynasty_id, with_era
from vitrine.operators.conform import conform
from vitrine.sources.tables import read_table

PERIODS = [
    ("18th century", 1799.5, 27), ("14th century", 1399.5, 26), ("late 19th century", 1924.5, 28),
    ("late 18th–early 19th century", 1800.0, 27), ("16th–19th century", 1700.0, 27),
    ("13th century–15th century", 1299.5, 25), ("13th century–late 15th century", 1362.5, 25),
    ("ca. 1860–66", 1863.0, 27), ("1895–05", 1850.0, 27), ("100–200", 100.0, 9),
    ("1643–1644", 1643.5, 26), ("1644", 1644.0, 27), ("206 BCE–220 CE", 206.0, 9),
    ("5th century BCE", 499.5, 13), ("mid-18th century", None, None), ("dated 1736", None, None),
    ("25–220", None, None), ("Unknown", None, None),
]


def test_period_years(spark):
    df = spark.createDataFrame([(p,) for p, _, _ in PERIODS], "period string")
    out = with_period_years(df, "period").select("period", "mid_year", year_to_dynasty(F.col("mid_year")).alias("d"))
    got = {r["period"]: (r["mid_year"], r["d"]) for r in out.collect()}
    for p, year, dyn in PERIODS:
        assert got[p] == (year, dyn), p


def test_era_cascade(spark, tables):
    cases = [
        ("Northern Song dynasty", None, "1100", 21), ("Western Zhou dynasty", None, "900", 2),
        ("Western Zhou", None, "900", 3), ("Western Jin dynasty", None, "300", 24),
        (None, "Warring States period", "300", 4), (None, "Edo period", "1800", None),
        ("Qing dynasty", "Edo period", "1800", 27), (None, "Neolithic period", "3000", None),
        ("Shang dynasty", None, "approx. 1600-1050 BCE", 25), (None, None, "-500", 4),
        (None, None, "-1101", None), (None, None, "18th century", None),
    ]
    df = spark.createDataFrame([(i, *c[:3]) for i, c in enumerate(cases)],
                               "i int, dynasty string, period string, date string")
    dyn = read_table(spark, tables, "dynasties")
    got = {r["i"]: r["dynasty_id"] for r in with_era(df, dyn).collect()}
    for i, c in enumerate(cases):
        assert got[i] == c[3], c


def test_numeric_years(spark):
    df = spark.createDataFrame([("approx. 1600-1050 BCE",), ("-500",), ("18th century",)], "date string")
    got = {r["date"]: r["year"] for r in with_numeric_year(df, "date").collect()}
    assert got == {"approx. 1600-1050 BCE": 1325.0, "-500": -500.0, "18th century": None}


def test_pma_keywords(spark):
    cases = [("Northen Song", 22), ("Shang Dynasty", 7), ("Ming to Qing Dynasty", 27), ("Qin Dynasty", 6),
             ("Warring States Period", 5), ("Eastern Jin", 24), ("Neolithic", None), (None, None)]
    df = spark.createDataFrame(cases, "t string, want bigint")
    for r in df.select("t", "want", pma_dynasty_id(F.col("t")).alias("got")).collect():
        assert r["got"] == r["want"], r["t"]


def test_material_types(spark):
    cases = [("Porcelain with gold", "Ceramics"), ("Ink on silk", "Textiles"), ("Gilt bronze", "Metalwork"),
             ("Woodblock print; ink on paper", "Decorative Arts"), ("Pink glass", "Paintings"),
             ("Enamel", "Glass"), ("Paper", "Paintings"), ("Marble", "Decorative Arts"), ("Unknown", None),
             ("  ", None), (None, None)]
    df = spark.createDataFrame(cases, "m string, want string")
    for r in df.select("want", material_type(F.col("m")).alias("got")).collect():
        assert r["got"] == r["want"]


def test_markup_dates_and_names(spark):
    df = spark.createDataFrame([("<p>A</p><p> </p><p>B<br/>C &amp; D</p>",), ("a<b and c>d",), ("x<pre>y</pre>",)],
                               "s string")
    assert [r[0] for r in df.select(strip_markup(F.col("s"))).collect()] == ["A\nB\nC &amp; D", "ad", "x\ny"]
    d = spark.createDataFrame([("Approx. 1700",), ("before ca. 1700",), ("ca. 1860",), (None,)], "s string")
    got = [r[0] for r in d.select(normalize_date(F.col("s"), rules.AAM_DATE_QUALIFIERS)).collect()]
    assert got == ["1700", "ca. 1700", "1860", None]
    n = spark.createDataFrame([("Li Wen (Chinese, 1427-1509)",), ("Li Wen Chinese, 1496-1576",),
                               ("Li Wen, active 1700",), ("Anonymous, French, 18th century",),
                               ("Chinese artist",), ("  ",)], "s string")
    got = [r[0] for r in n.select(artist_name(F.col("s"))).collect()]
    assert got == ["Li Wen", "Li Wen", "Li Wen", "Anonymous", "Chinese artist", None]


def test_conform_text_and_integers(spark):
    df = spark.createDataFrame([(" nan ", "NaN", "3.0", "China"), ("x", " y ", "1432.7", "")],
                               "a string, b string, c string, d string")
    out = conform(df, [("a", "string"), ("b", "string"), ("c", "int"), ("d", "bigint")]).collect()
    assert tuple(out[0]) == (None, "NaN", 3, None)
    assert tuple(out[1]) == ("x", "y", 1432, None)
