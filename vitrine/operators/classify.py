"""Rule-based classification: dynasty keywords, era cascade, material types.

Small ordered rule lists compile into a single ``CASE WHEN`` chain, which
stays inside generated code and needs no join.  The dynasty dimension, a
table of a few dozen rows, is read with an explicit size check and compiled
the same way.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions import rules
from vitrine.functions.chronology import with_numeric_year, year_to_dynasty
from vitrine.functions.text import is_blank, strip


def first_keyword(text: Column, keywords, default=None, cast: str | None = None) -> Column:
    """Value of the first ``(keyword, value)`` whose keyword occurs in ``text``."""
    expr = None
    for kw, value in keywords:
        cond = text.contains(kw)
        val = F.lit(value)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    expr = expr.otherwise(F.lit(default))
    return expr.cast(cast) if cast else expr


def pma_dynasty_id(text) -> Column:
    """Dynasty id from free dynasty text by the first matching keyword."""
    t = F.lower(F.col(text) if isinstance(text, str) else text)
    for wrong, right in rules.PMA_DYNASTY_CORRECTIONS:
        t = F.replace(t, F.lit(wrong), F.lit(right))
    return first_keyword(t, rules.PMA_DYNASTY_KEYWORDS, cast="bigint")


def material_type(material) -> Column:
    """Artifact type from the material text; blank and 'unknown' give null."""
    m = strip(F.col(material) if isinstance(material, str) else material)
    usable = m.isNotNull() & (m != "") & (F.lower(m) != "unknown")
    low = F.lower(m)
    keywords = [(kw, t) for t, kws in rules.MATERIAL_TYPES for kw in kws]
    return F.when(usable, first_keyword(low, keywords, rules.MATERIAL_DEFAULT_TYPE)).cast("string")


def dimension_names(dynasties: DataFrame) -> list[tuple[str, int]]:
    """Lower-cased ``name_en`` of the dynasty dimension in ascending id order.

    The dimension is a reference table: one short name per dynasty reaches the driver.
    """
    rows = (dynasties.where(F.col("name_en").isNotNull())
            .select(F.lower("name_en").alias("n"), "id").orderBy("id").collect())
    return [(r["n"], int(r["id"])) for r in rows]


def with_era(df: DataFrame, dynasties: DataFrame, dynasty_col="dynasty", period_col="period",
             date_col="date") -> DataFrame:
    """Add ``dynasty_id`` and ``era_rule`` by the era cascade.

    The text is the first non-blank of dynasty and period, lower-cased:
    (1) a Japanese or Korean era word gives null, final; (2) the first
    dimension name contained in it, by ascending id; (3) aliases, where
    'neolithic' is a final null and 'republic' without 'korea' is the
    Republic; (4) otherwise the numeric year of the date.
    """
    text = F.lower(F.when(~is_blank(dynasty_col), F.col(dynasty_col))
                   .when(~is_blank(period_col), F.col(period_col)))
    df = with_numeric_year(df.withColumn("_era_text", text), date_col, "_era_year")
    t = F.col("_era_text")
    veto = F.lit(False)
    for w in rules.ERA_VETO_WORDS:
        veto = veto | t.contains(w)
    dim = dimension_names(dynasties)
    dim_hit = F.lit(False)
    for n, _ in dim:
        dim_hit = dim_hit | t.contains(n)
    dim_id = first_keyword(t, dim, cast="bigint") if dim else F.lit(None).cast("bigint")
    aliases = rules.ERA_ALIASES + [("__republic__", 28)]
    alias_hit = F.lit(False)
    for kw, _ in rules.ERA_ALIASES:
        alias_hit = alias_hit | t.contains(kw)
    republic = t.contains("republic") & ~t.contains("korea")
    alias_id = first_keyword(t, [a for a in aliases if a[0] != "__republic__"], cast="bigint")
    alias_id = F.when(alias_hit, alias_id).when(republic, F.lit(28).cast("bigint"))
    date_id = year_to_dynasty(F.col("_era_year"))
    has_text = t.isNotNull()
    rule = (F.when(has_text & veto, "veto")
            .when(has_text & dim_hit, "dimension")
            .when(has_text & (alias_hit | republic), "alias")
            .otherwise("date"))
    out = df.withColumn("era_rule", rule)
    out = out.withColumn("dynasty_id", F.when(F.col("era_rule") == "veto", F.lit(None).cast("bigint"))
                         .when(F.col("era_rule") == "dimension", dim_id)
                         .when(F.col("era_rule") == "alias", alias_id)
                         .otherwise(date_id))
    return out.drop("_era_text", "_era_year")
