"""Labelling changes moves digests, not the records' texts."""

from pyspark.sql import functions as F

from vitrine.plans import runs
from vitrine.sources.warehouse import new_folder
from vitrine.streaming.collection import LANDED_SCHEMA

# made up for the test: one object whose title changes in the second run and then stays
TITLES = {1: "Jar", 2: "Vase", 3: "Vase"}


def landed(spark):
    rows = [(run, "met", "object", "https://m.example/7", "u", 200, '{"title": "%s"}' % title, run) for run, title in TITLES.items()]
    frame = spark.createDataFrame(rows + rows[:1], LANDED_SCHEMA.replace(", fetched_at timestamp", ""))
    return frame.withColumn("fetched_at", F.timestamp_seconds("run_id"))


def test_scans_take_no_values(spark, monkeypatch):
    scanned, label = [], runs.label_changes

    def spy(records, *args, **kwargs):
        scanned.append(set(records.columns))
        return label(records, *args, **kwargs)

    monkeypatch.setattr(runs, "label_changes", spy)
    store = runs.publish_runs(landed(spark), new_folder(spark, "test-slim"), ("met",))
    current = runs.current_table(store, "met").collect()
    assert [(r.title, r.object_id, r.first_run, r.versions) for r in current] == [("Vase", "7", 1, 2)]
    assert len(scanned) == 1 and not any("title" in columns for columns in scanned)
