"""Reading the catalogue's Parquet tables by name."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def file_order() -> Column:
    """Position of a row in its table's files: file path, then the row's
    index within the file.  Rules such as "the first row in file order
    wins" use it; unlike ``monotonically_increasing_id`` it does not depend
    on how file splits are packed into partitions (Spark packs them by
    size)."""
    return F.struct(F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))


def read_table(spark: SparkSession, tables_dir: str, name: str,
               columns: list[str] | None = None, where=None, order_col: str | None = None) -> DataFrame:
    """Read one table; ``columns`` and ``where`` reach the Parquet scan.

    Selecting columns here lets the scan read only those column chunks, and a
    filter given as a Column is pushed into the scan as a Parquet predicate.
    ``order_col`` adds the rows' file order (see ``file_order``).
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    if order_col is not None:
        df = df.withColumn(order_col, file_order())
    if where is not None:
        df = df.filter(where)
    if columns is not None:
        df = df.select(*columns, *([order_col] if order_col else []))
    return df
