"""Typing and table contracts for loading into the warehouse."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitrine.functions.text import strip
from vitrine.session import materialize

INTEGER_TYPES = {"tinyint", "smallint", "int", "bigint"}


def conform_value(c: Column, dtype: str) -> Column:
    """Text: stripped, empty or exactly 'nan' -> null.  Integers: parsed as
    a decimal and truncated; anything non-numeric -> null."""
    text = strip(c.cast("string"))
    text = F.when((text == "") | (text == "nan"), F.lit(None)).otherwise(text)
    if dtype in INTEGER_TYPES:
        return text.try_cast("decimal(38,6)").try_cast(dtype)
    if dtype == "string":
        return text
    return text.try_cast(dtype)


def conform(df: DataFrame, schema: list[tuple[str, str]]) -> DataFrame:
    """Select ``schema``'s columns with its types; absent columns are null."""
    cols = []
    for name, dtype in schema:
        if name in df.columns:
            src_type = dict(df.dtypes)[name]
            if src_type == dtype and dtype != "string":
                cols.append(F.col(name).alias(name))
            else:
                cols.append(conform_value(F.col(name), dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.select(*cols)


def clip(df: DataFrame, limits: dict[str, int], cols: list[str]) -> DataFrame:
    """Cut text columns to their limit in characters (code points)."""
    return df.withColumns({c: F.substring(F.col(c), 1, limits[c]) for c in cols if c in df.columns})


def contract_reasons(columns: list[str], required: list[str], limits: dict[str, int]) -> Column:
    """Array of 'null:COL' / 'length:COL' failures, in table column order."""
    checks = []
    for c in columns:
        if c in required:
            checks.append(F.when(F.col(c).isNull(), F.lit(f"null:{c}")))
        if c in limits:
            checks.append(F.when(F.length(F.col(c)) > limits[c], F.lit(f"length:{c}")))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def enforce_contract(df: DataFrame, required: list[str], limits: dict[str, int]):
    """(accepted, rejected): rows the table contract refuses carry every
    reason; the load goes on with the rest.  The checked rows are written once
    and both outputs are filters of them, since numbering alone reads the
    accepted rows several times."""
    tagged = materialize(df.withColumn("reasons", contract_reasons(df.columns, required, limits)))
    ok = tagged.where(F.size("reasons") == 0).drop("reasons")
    bad = tagged.where(F.size("reasons") > 0)
    return ok, bad
