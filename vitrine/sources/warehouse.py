"""Warehouse tables as versioned Parquet snapshots.

A table is a folder of numbered versions, ``v=00000001-full`` or
``v=00000002-delta``.  Each write commits a new version folder through
Spark's output committer and is only visible once its ``_SUCCESS`` marker
exists, so a failed write leaves the previous snapshot as it was.  Reading
takes the latest full version and the deltas after it.  A truncate-reload
of an empty input writes nothing, leaving the target untouched.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from vitrine.session import checkpoint_dir

_VERSION = re.compile(r"^v=(\d+)-(full|delta)$")


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark._jsc.hadoopConfiguration()), p, jvm


def new_folder(spark: SparkSession, name: str) -> str:
    """A path not used before, in the shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4()}"


def no_rows(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """An empty table.  Its limit tells the optimizer so, which then leaves out joins with it."""
    return spark.createDataFrame([], schema).limit(0)


def list_versions(spark: SparkSession, path: str, committed: bool = True) -> list[tuple[int, str, str]]:
    """Versions ``(number, kind, folder)`` in ascending order; those of failed
    writes only if ``committed`` is false."""
    fs, p, jvm = hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    out = []
    for st in fs.listStatus(p):
        name = st.getPath().getName()
        m = _VERSION.match(name)
        if m and (not committed or fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS"))):
            out.append((int(m.group(1)), m.group(2), st.getPath().toString()))
    return sorted(out)


def write_table(df: DataFrame, path: str, mode: str = "append", keep_if_empty: bool = True) -> int | None:
    """Write ``df`` as a new version: ``truncate`` (full reload) or
    ``append`` (delta).  Returns the version number, or None when nothing
    was written because the input is empty; reports of a load pass
    ``keep_if_empty=False``, so that an empty one replaces the last."""
    if mode not in ("append", "truncate"):
        raise ValueError("mode must be 'append' or 'truncate'")
    if keep_if_empty and df.isEmpty():
        return None
    spark = df.sparkSession
    versions = list_versions(spark, path, committed=False)  # a failed write keeps its number
    number = (versions[-1][0] if versions else 0) + 1
    kind = "full" if mode == "truncate" else "delta"
    df.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/v={number:08d}-{kind}")
    return number


def read_snapshot(spark: SparkSession, path: str, schema: str | StructType | None = None) -> DataFrame:
    """Current rows: latest full version plus later deltas.  A table never
    written reads as empty when a schema is given."""
    versions = list_versions(spark, path)
    start = max((i for i, v in enumerate(versions) if v[1] == "full"), default=0)
    folders = [v[2] for v in versions[start:]]
    if not folders:
        if schema is None:
            raise FileNotFoundError(f"no committed version under {path}")
        return no_rows(spark, schema)
    reader = spark.read.schema(schema) if schema else spark.read
    return reader.parquet(*folders)


def reload_table(df: DataFrame, path: str, keep_if_empty: bool = True) -> DataFrame:
    """Write ``df`` as the table's full content and return what readers now see."""
    write_table(df, path, "truncate", keep_if_empty)
    return read_snapshot(df.sparkSession, path, df.schema)


def save_state(df: DataFrame, path: str, run_id: int) -> None:
    """Persist the state after run ``run_id``; a replay of the run rewrites
    the same folder, so saving is idempotent."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/run_id={int(run_id)}")


def load_state(spark: SparkSession, path: str, schema: str, before_run: int | None = None) -> DataFrame:
    """State saved by the latest run before ``before_run`` (or the latest).

    Missing state is empty.  State that exists but cannot be read raises,
    because silently starting from nothing would relabel every key as new.
    """
    fs, p, jvm = hadoop_fs(spark, path)
    runs = []
    if fs.exists(p):
        for st in fs.listStatus(p):
            m = re.match(r"^run_id=(\d+)$", st.getPath().getName())
            if m and (before_run is None or int(m.group(1)) < before_run):
                runs.append((int(m.group(1)), st.getPath().toString()))
    if not runs:
        return no_rows(spark, schema)
    _, folder = max(runs)
    if not fs.exists(jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")):
        raise RuntimeError(f"the state in {folder} is incomplete")
    return spark.read.schema(schema).parquet(folder)
