"""Text helpers for the DuckDB reference statements that state, over the
same tables, what several jobs return."""

from __future__ import annotations

from vitrine.functions import rules

# White space removed by ``strip``: Unicode White_Space plus U+001C..U+001F,
# spelled out because DuckDB's regular expressions match ``\s`` in ASCII only.
SQL_WS = ("[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}"
          "\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]")


def sql_strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{SQL_WS}+|{SQL_WS}+$', '', 'g')"


def sql_qualifiers(qualifiers: list[str]) -> str:
    return "|".join(q.replace(".", "\\.") for q in qualifiers)


def sql_blank(expr: str) -> str:
    """True when null or empty after stripping, like ``is_blank``."""
    return f"({expr} IS NULL OR {sql_strip(expr)} = '')"


def date_text_sql(expr: str, qualifiers: list[str]) -> str:
    """Strip, drop one leading qualifier with its white space, strip again."""
    body = f"regexp_replace({sql_strip(expr)}, '^(?:{sql_qualifiers(qualifiers)}){SQL_WS}*', '', 'i')"
    return sql_strip(body)


def period_years_sql(table: str, column: str) -> str:
    """CTEs ``parsed`` and ``years`` over ``table``: start, end and mid year
    of the period text and the dynasty whose lower bound is the greatest at
    most the mid year."""
    q = "(?:(early|mid|late) +)?"
    nth = "([0-9]+)(?:st|nd|rd|th)"
    dash = "[-\u2013\u2014]"
    century = f"(?i)^{q}{nth} +century(?: *{dash} *{q}{nth} +century)?"
    century_span = f"(?i)^{q}{nth} *{dash} *{q}{nth} +century"
    year_span = f"^([0-9]{{3,4}}) *{dash} *([0-9]{{2,4}})"
    bounds = "".join(f"      WHEN mid_year >= {lo} THEN {dyn}\n" for lo, dyn in rules.YEAR_BOUNDS)

    def point(n: str, qual: str) -> str:
        return (f"(TRY_CAST({n} AS DOUBLE) - 1) * 100 + CASE lower({qual}) WHEN 'early' THEN 25 "
                f"WHEN 'late' THEN 75 ELSE 50 END")
    return f"""
WITH texts AS (
  SELECT *, {date_text_sql(column, rules.MET_DATE_QUALIFIERS)} AS _pt FROM {table}),
parsed AS (
  SELECT *,
    regexp_matches(_pt, '{century}') AS m1,
    regexp_extract(_pt, '{century}', ['q1', 'n1', 'q2', 'n2']) AS c1,
    regexp_matches(_pt, '{century_span}') AS m2,
    regexp_extract(_pt, '{century_span}', ['q1', 'n1', 'q2', 'n2']) AS c2,
    regexp_extract(_pt, '{year_span}', 1) AS ya,
    regexp_extract(_pt, '{year_span}', 2) AS yb,
    regexp_extract(_pt, '^([0-9]{{3,4}})', 1) AS y
  FROM texts),
spans AS (
  SELECT *,
    CASE WHEN length(yb) = 2 THEN floor(TRY_CAST(ya AS DOUBLE) / 100) * 100 + TRY_CAST(yb AS DOUBLE)
         WHEN yb <> '' THEN TRY_CAST(yb AS DOUBLE) END AS yb_full
  FROM parsed),
bounds AS (
  SELECT *,
    CASE WHEN m1 THEN {point('c1.n1', 'c1.q1')}
         WHEN m2 THEN {point('c2.n1', 'c2.q1')}
         WHEN ya <> '' AND TRY_CAST(ya AS DOUBLE) > 100 AND yb_full > 100 THEN TRY_CAST(ya AS DOUBLE)
         WHEN y <> '' THEN TRY_CAST(y AS DOUBLE) END AS start_year,
    CASE WHEN m1 AND c1.q2 <> '' THEN {point('c1.n2', 'c1.q2')}
         WHEN m1 THEN {point('c1.n1', 'c1.q1')} + 99
         WHEN m2 THEN {point('c2.n2', 'c2.q2')}
         WHEN ya <> '' AND TRY_CAST(ya AS DOUBLE) > 100 AND yb_full > 100 THEN yb_full
         WHEN y <> '' THEN TRY_CAST(y AS DOUBLE) END AS end_year
  FROM spans),
years AS (
  SELECT * EXCLUDE (mid_year), mid_year,
    CASE
{bounds}    END::BIGINT AS dynasty_id
  FROM (SELECT *, (start_year + end_year) / 2 AS mid_year FROM bounds))"""


def nullif_blank_sql(expr: str) -> str:
    """Stripped value, null when blank, like ``blank_to_null``."""
    return f"nullif({sql_strip(expr)}, '')"


def markup_sql(expr: str) -> str:
    """Empty paragraphs removed, paragraph and line-break tags to newlines,
    other tags removed, then stripped."""
    return sql_strip(f"""regexp_replace(regexp_replace(regexp_replace({expr},
      '<p[^>]*>(?:{SQL_WS}|&nbsp;)*</p>', '', 'gi'),
      '<p[^>]*>|<br[ \\t\\n\\x0b\\x0c\\r]*/?>', chr(10), 'gi'),
      '<[^>]*>', '', 'g')""")


def year_dynasty_sql(year: str) -> str:
    """Dynasty whose inclusive lower bound is the greatest at most ``year``."""
    whens = "".join(f"      WHEN {year} >= {lo} THEN {dyn}\n" for lo, dyn in rules.YEAR_BOUNDS)
    return f"CASE\n{whens}    END::BIGINT"


def numeric_year_sql(text: str) -> str:
    """Midpoint of a leading range whose ends both exceed 100, else a
    leading signed 3-4 digit year (``text`` already normalised)."""
    span = "^([0-9]+) *[-\u2013\u2014] *([0-9]+)"
    a = f"TRY_CAST(regexp_extract({text}, '{span}', 1) AS DOUBLE)"
    b = f"TRY_CAST(regexp_extract({text}, '{span}', 2) AS DOUBLE)"
    y = f"TRY_CAST(regexp_extract({text}, '^(-?[0-9]{{3,4}})', 1) AS DOUBLE)"
    return f"CASE WHEN {a} > 100 AND {b} > 100 THEN ({a} + {b}) / 2 ELSE {y} END"


def era_sql(text: str, year: str) -> tuple[str, str]:
    """(dynasty id, deciding rule) of the era cascade as SQL expressions."""
    veto = " OR ".join(f"contains({text}, '{w}')" for w in rules.ERA_VETO_WORDS)
    dim = (f"(SELECT min(d.id) FROM dynasties d WHERE d.name_en IS NOT NULL "
           f"AND contains({text}, lower(d.name_en)))")
    alias_hit = " OR ".join(f"contains({text}, '{kw}')" for kw, _ in rules.ERA_ALIASES)
    republic = f"(contains({text}, 'republic') AND NOT contains({text}, 'korea'))"
    aliases = "".join(f"      WHEN contains({text}, '{kw}') THEN {'NULL' if dyn is None else dyn}\n"
                      for kw, dyn in rules.ERA_ALIASES)
    rule = (f"CASE WHEN {text} IS NULL THEN 'date' WHEN {veto} THEN 'veto' WHEN {dim} IS NOT NULL THEN 'dimension' "
            f"WHEN {alias_hit} OR {republic} THEN 'alias' ELSE 'date' END")
    dyn = f"""CASE _rule WHEN 'veto' THEN NULL
    WHEN 'dimension' THEN {dim}
    WHEN 'alias' THEN CASE
{aliases}      ELSE 28 END
    ELSE {year_dynasty_sql(year)} END"""
    return dyn, rule


def artist_name_sql(expr: str) -> str:
    """Display name: parenthesised text removed, cut before a nationality
    word after white space and at a comma before a life date, stripped,
    trailing commas dropped; null when blank."""
    nat = "|".join(rules.NATIONALITIES)
    life = "|".join(w.replace(".", "\\.") for w in rules.LIFE_DATE_WORDS)
    out = f"regexp_replace({expr}, '\\([^)]*\\)', '', 'g')"
    out = f"regexp_replace({out}, '(?is){SQL_WS}+(?:{nat})\\b.*$', '')"
    out = f"regexp_replace({out}, '(?is),{SQL_WS}*(?:[0-9]|{life}).*$', '')"
    trimmed = sql_strip(f"regexp_replace({sql_strip(out)}, ',+$', '')")
    return f"nullif({trimmed}, '')"


def name_key_sql(expr: str) -> str:
    """Match key: lower-cased, stripped, null when blank."""
    return f"nullif(lower({sql_strip(expr)}), '')"
