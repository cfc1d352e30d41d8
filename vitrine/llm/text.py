"""Column expressions shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A character other than ASCII white space.
WORD = "[^\\x20\\x09-\\x0D]"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def split_words(text: Column) -> Column:
    """The maximal runs of characters other than ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), "[\\x20\\x09-\\x0D]+"), "")


def count_chars(text: Column, chars: str) -> Column:
    """How many characters of ``text`` are in ``chars``."""
    return F.length(text) - F.length(F.translate(text, chars, ""))


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z and leave every other letter as it is."""
    return F.translate(text, UPPER, UPPER.lower())


def pinned(value: Column) -> Column:
    """``value``, computed once.  The condition is always true; it keeps Catalyst
    from copying the expression into filters and other columns built on it."""
    return F.when(F.monotonically_increasing_id() >= 0, value)


def windows(size: Column, width: int, value) -> Column:
    """``value(start)`` for each 1-based start of a run of ``width`` items among ``size``."""
    starts = F.sequence(F.lit(1), F.greatest(size - (width - 1), F.lit(1)))
    return F.when(size >= width, F.transform(starts, value))


def sha256_text(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)
