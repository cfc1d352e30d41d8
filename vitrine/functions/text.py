"""Text clean-up as native column expressions (no Python UDFs).

All functions take and return ``Column`` objects so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions import rules

# Python's str.strip() white space: Unicode White_Space plus the four
# information separators U+001C..U+001F.
_WS = r"[\s\x1c-\x1f]"
_STRIP_RE = rf"(?U)^{_WS}+|{_WS}+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c) -> Column:
    """Remove leading and trailing Unicode white space (like ``str.strip``)."""
    return F.regexp_replace(_col(c), _STRIP_RE, "")


def is_blank(c) -> Column:
    """True when the value is null or empty after stripping."""
    c = _col(c)
    return c.isNull() | (strip(c) == "")


def not_blank(c) -> Column:
    return ~is_blank(c)


def blank_to_null(c) -> Column:
    """Stripped value, null when blank."""
    s = strip(c)
    return F.when(s == "", F.lit(None).cast("string")).otherwise(s)


def strip_markup(c) -> Column:
    """Remove HTML markup the way the catalogue cleaner does.

    In order, ignoring case: drop empty paragraphs, turn ``<p...>`` (which
    includes ``<pre>``) and ``<br>`` tags into newlines, drop every other tag,
    then strip.  Entities are left as written.
    """
    c = _col(c)
    out = F.regexp_replace(c, r"(?iU)<p[^>]*>(?:\s|&nbsp;)*</p>", "")
    out = F.regexp_replace(out, r"(?i)<p[^>]*>|<br\s*/?>", "\n")
    out = F.regexp_replace(out, r"<[^>]*>", "")
    return strip(out)


def has_tag(c) -> Column:
    c = _col(c)
    return F.coalesce(c.rlike(r"<[^>]*>"), F.lit(False))


def qualifier_regex(qualifiers: list[str]) -> str:
    alternatives = "|".join(re.escape(q) for q in qualifiers)
    return rf"(?iU)^(?:{alternatives}){_WS}*"


def normalize_date(c, qualifiers: list[str] = rules.MET_DATE_QUALIFIERS) -> Column:
    """Strip, remove one leading qualifier such as ``ca.``, strip again."""
    return strip(F.regexp_replace(strip(c), qualifier_regex(qualifiers), ""))


def prepare_text(c, max_len: int = 1800) -> Column:
    """Text as sent for translation: line breaks to spaces, strip, cut."""
    flat = F.regexp_replace(_col(c), r"\r\n|\n|\r", " ")
    return F.substring(strip(flat), 1, max_len)


def text_cost(c) -> Column:
    """Batching cost of a text: stripped length plus one separator."""
    return (F.length(strip(c)) + 1).cast("int")


def artist_name(c) -> Column:
    """Display name without parenthesised text, nationality or life dates."""
    nat = "|".join(rules.NATIONALITIES)
    life = "|".join(re.escape(w) for w in rules.LIFE_DATE_WORDS)
    out = F.regexp_replace(_col(c), r"(?s)\([^)]*\)", "")
    out = F.regexp_replace(out, rf"(?isU){_WS}+(?:{nat})\b.*$", "")
    out = F.regexp_replace(out, rf"(?isU),{_WS}*(?:\d|{life}).*$", "")
    out = F.regexp_replace(strip(out), r",+$", "")
    out = strip(out)
    return F.when(out == "", F.lit(None).cast("string")).otherwise(out)


def name_key(c) -> Column:
    """Match key of a name: lower-cased and stripped; null when blank."""
    k = F.lower(strip(c))
    return F.when(k == "", F.lit(None).cast("string")).otherwise(k)


def site_root(url) -> Column:
    """Scheme and host of a URL, e.g. ``https://host.example``."""
    return F.regexp_extract(_col(url), r"^([A-Za-z][A-Za-z0-9+.-]*://[^/?#]+)", 1)


def absolute_url(href, root) -> Column:
    href = _col(href)
    return F.when(href.startswith("/"), F.concat(_col(root), href)).otherwise(href)


def iiif_image_url(image_id, image_host) -> Column:
    """Complete an image id into an IIIF URL; URLs and empty values pass."""
    v = _col(image_id)
    return (F.when(v.isNull(), F.lit(None).cast("string"))
            .when(v.startswith("http") | (v == ""), v)
            .otherwise(F.concat(_col(image_host), F.lit("/"), v, F.lit("/full/^300,/0/default.jpg"))))


def default_image_host(url) -> Column:
    """IIIF host derived from a site URL: ``www.`` -> ``iiif.``, path ``/iiif/2``."""
    root = site_root(url)
    return F.concat(F.regexp_replace(root, r"://www\.", "://iiif."), F.lit("/iiif/2"))
