"""CSV exports: crawler output in mixed encodings, dimension files, writes.

A raw export may be spread over files written in different encodings.  The
encoding is chosen per file - the first of UTF-8 (with or without a byte
order mark) and GBK that decodes the whole file.  No character of either holds
a line feed, so a file is sound if each of its lines is, and the lines of a
large file are checked by many tasks.  Files are then read in one CSV scan per
encoding.  A file that no encoding decodes is reported and not read.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.session import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def enable_gbk(spark: SparkSession) -> None:
    """Spark's CSV reader and ``decode`` accept GBK only with the Java
    charset set enabled; exports from some institutions need it."""
    spark.conf.set("spark.sql.legacy.javaCharsets", "true")


def _is_gbk(line: bytes) -> bool:
    try:
        line.decode("gbk")
    except UnicodeDecodeError:
        return False
    return True


def _gbk_lines(frames):
    for frame in frames:
        yield frame[["path"]].assign(gbk=frame["line"].map(_is_gbk).astype(bool))


def detect_encodings(spark: SparkSession, paths: list[str] | str) -> DataFrame:
    """``(path, encoding)`` per file with any content; encoding null when none decodes it."""
    address = F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B"))  # a plus sign would turn into a space
    lines = spark.read.option("lineSep", "\n").text(paths).select(F.url_decode(address).alias("path"), "value")
    files = lines.groupBy("path").agg(F.bool_and(F.is_valid_utf8("value")).alias("utf8"))
    doubtful = lines.where(~F.is_valid_utf8("value")).select("path", F.col("value").cast("binary").alias("line"))
    gbk = doubtful.mapInPandas(_gbk_lines, "path string, gbk boolean").groupBy("path").agg(F.bool_and("gbk").alias("gbk"))
    return materialize(files.join(gbk, "path", "left").select(
        "path", F.when(F.col("utf8"), "UTF-8").when(F.col("gbk"), "GBK").alias("encoding")))


def read_raw_csv(spark: SparkSession, paths: list[str] | str, source: str = "raw"):
    """(rows, unreadable): rows ``(source, file_row, values)`` where values
    maps each header name to the field (empty fields are null) and
    ``file_row`` follows file order then row order; unreadable lists files
    no encoding decodes."""
    from vitrine.operators.ids import assign_ids
    enc = detect_encodings(spark, paths)
    enable_gbk(spark)
    groups = enc.where(F.col("encoding").isNotNull()).groupBy("encoding").agg(
        F.collect_list("path").alias("files")).collect()
    unreadable = enc.where(F.col("encoding").isNull()).select("path")
    parts = []
    for g in groups:
        df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
              .option("encoding", g["encoding"]).csv(g["files"]))
        names = df.columns
        values = F.map_from_arrays(F.array(*[F.lit(n) for n in names]),
                                   F.array(*[F.col(f"`{n}`") for n in names]))
        parts.append(df.select(F.col("_metadata.file_path").alias("_file"),
                               F.monotonically_increasing_id().alias("_row"), values.alias("values")))
    if not parts:
        empty = spark.createDataFrame([], "source string, file_row bigint, values map<string,string>")
        return empty, unreadable
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    numbered = assign_ids(rows, ["_file", "_row"], 0, "file_row")
    return numbered.select(F.lit(source).alias("source"), "file_row", "values"), unreadable


def read_typed_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Header CSV read with a declared schema; empty fields become null."""
    return (spark.read.schema(schema).option("header", True).option("multiLine", True)
            .option("escape", '"').option("encoding", "UTF-8").csv(path))


def write_csv(df: DataFrame, path: str, columns: list[str] | None = None, mode: str = "overwrite",
              encoding: str = "UTF-8") -> None:
    """Header CSV with a fixed column order; quotes escaped by doubling.
    Values are written exactly: Spark's writer would otherwise trim white
    space at both ends, which raw exports must keep."""
    out = df.select(*(columns or df.columns))
    (out.write.mode(mode).option("header", True).option("escape", '"').option("encoding", encoding)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))
