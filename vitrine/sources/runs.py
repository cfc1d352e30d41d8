"""Tables that crawl runs bring up to date together.

A run's rows are written as parts, ``data/<attempt>/<table>/part=<run>``, which
nobody reads yet.  One small file, ``runs/<run>.json``, then lists the parts of
every table after that run.  It appears by a single rename, so readers see all
tables of a run or none.  A run stopped between two writes leaves parts that no
list names, and its rerun writes new ones.

A table either only grows, or it is keyed: then its parts hold the keys that a
run changed, and readers take each key's row from the latest run.  When a keyed
table has many parts, they are merged into one.  Parts of finished runs are
never changed, so each run's state can be read again later.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitrine.sources.warehouse import hadoop_fs, no_rows

#: Parts of a keyed table that are read together before they are merged.
MERGE_AT = 40


class RunStore:
    """The tables in ``folder``.  ``keys`` names the keyed ones and their key
    columns; their rows carry ``run_id`` and ``first_run``, the run that brought
    the key."""

    def __init__(self, spark: SparkSession, folder: str, keys: dict[str, list[str]]):
        self.spark, self.folder, self.keys = spark, folder.rstrip("/"), keys

    def runs(self) -> list[int]:
        """Finished runs, ascending."""
        fs, path, _ = hadoop_fs(self.spark, f"{self.folder}/runs")
        if not fs.exists(path):
            return []
        names = [status.getPath().getName() for status in fs.listStatus(path)]
        return sorted(int(m[1]) for m in map(re.compile(r"^(\d+)\.json$").match, names) if m)

    def listing(self, run_id: int | None = None) -> dict[str, dict]:
        """Parts and row counts by table after a run, or after the last one."""
        run_id = run_id if run_id is not None else max(self.runs(), default=None)
        if run_id is None:
            return {}
        fs, path, jvm = hadoop_fs(self.spark, f"{self.folder}/runs/{run_id}.json")
        stream = fs.open(path)
        try:
            return json.loads(jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()

    def read(self, table: str, schema: str, run_id: int | None = None) -> DataFrame:
        """A table's rows after a run, or after the last one; empty before the first."""
        parts = self.listing(run_id).get(table, {}).get("parts", [])
        if not parts:
            return no_rows(self.spark, schema)
        return self._rows(table, self.spark.read.schema(schema).parquet(*parts))

    def changes(self, table: str, schema: str, after: int | None = None) -> DataFrame:
        """The rows that each run after ``after`` brought, or each run at all."""
        runs = [r for r in self.runs() if after is None or r > after]
        parts = [part for r in runs if (part := self.listing(r).get(table, {}).get("new"))]
        return self.spark.read.schema(schema).parquet(*parts) if parts else no_rows(self.spark, schema)

    def _rows(self, table: str, rows: DataFrame) -> DataFrame:
        key = self.keys.get(table)
        if key is None:
            return rows
        rest = F.struct(*[c for c in rows.columns if c not in key])
        latest = rows.groupBy(*key).agg(F.max_by(rest, "run_id").alias("_row"))
        return latest.select(*key, "_row.*").select(*rows.columns)

    def publish(self, runs: list[int], tables: dict[str, DataFrame]) -> None:
        """Write the rows that ``runs`` bring, then make them visible run by run.

        Every table has ``run_id``, and only rows of ``runs``, which come after all
        finished ones.  Several runs are written in one pass."""
        attempt, found = f"{self.folder}/data/{uuid.uuid4()}", {}
        for name, rows in tables.items():
            path = f"{attempt}/{name}"
            rows.withColumn("part", F.col("run_id")).write.partitionBy("part").parquet(path)
            new = F.count_if(F.col("first_run") == F.col("run_id")) if name in self.keys else F.count("*")
            written = self.spark.read.schema(rows.schema).parquet(path)
            found[name] = {r.run_id: r.added for r in written.groupBy("run_id").agg(new.alias("added")).collect()}
        state = self.listing()
        for run in sorted(runs):
            for name in tables:
                before = state.get(name, {"parts": [], "rows": 0})
                new, added = f"{attempt}/{name}/part={run}" if run in found[name] else None, found[name].get(run, 0)
                parts = before["parts"] + ([new] if new else [])
                state[name] = {"parts": parts, "rows": before["rows"] + added, "added": added, "new": new}
                if name in self.keys and len(parts) > MERGE_AT:
                    merged = f"{attempt}/{name}-merged-{run}"
                    self._rows(name, self.spark.read.schema(tables[name].schema).parquet(*parts)).write.parquet(merged)
                    state[name]["parts"] = [merged]
            self._list(run, state)

    def _list(self, run: int, state: dict[str, dict]) -> None:
        fs, path, jvm = hadoop_fs(self.spark, f"{self.folder}/runs/{run}.json")
        draft = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/drafts/{uuid.uuid4()}.json")
        fs.mkdirs(path.getParent())
        stream = fs.create(draft)
        stream.write(bytearray(json.dumps(state).encode()))
        stream.close()
        if fs.exists(path) or not fs.rename(draft, path):
            raise RuntimeError(f"run {run} in {self.folder} was finished by another job")
