"""Logs and tables that whole runs leave behind, read back and checked."""

from pyspark.sql import functions as F

from vitrine.plans import collect, pipeline
from vitrine.sources.warehouse import read_snapshot


def test_source_change_logs_agree_with_the_collected_tables(spark, tables):
    logs = collect.source_change_logs(spark, tables).collect()
    assert len({(r.source, r.run_id) for r in logs}) == len(logs)
    for r in logs:
        assert (r.new_count, r.updated_count) == (len(r.new_ids), len(r.updated_ids))
        assert r.total_scanned == r.new_count + r.updated_count + r.unchanged_count > 0
    versions = {r.uuid: r.versions for r in collect.collect_pma_changes(spark, tables).collect()}
    new = [i for r in logs if r.source == "pma" for i in r.new_ids]
    changed = [i for r in logs if r.source == "pma" for i in r.updated_ids]
    assert sorted(new) == sorted(versions)
    assert all(versions[i] == 1 + changed.count(i) for i in versions)
    pages = {r.record_key: r.last_change_run for r in collect.collect_aam_changes(spark, tables).collect()}
    last = {i: r.run_id for r in sorted(logs, key=lambda r: r.run_id) if r.source == "aam"
            for i in r.new_ids + r.updated_ids}
    assert last == pages


def test_written_warehouse_is_complete(spark, data_root, tmp_path):
    tables_dir, out = f"{data_root}/sf0.001", str(tmp_path)
    first = {r.table_name: r.rows for r in pipeline.catalogue_end_to_end(spark, tables_dir, out).collect()}
    again = {r.table_name: r.rows for r in pipeline.catalogue_end_to_end(spark, tables_dir, out).collect()}
    assert first == again  # refused rows of an earlier load do not count again
    written = {name: read_snapshot(spark, f"{out}/{name}") for name in ("artists", "artifact_artist", "artifacts")}
    assert written["artists"].count() == first["artists"]
    links = written["artifact_artist"].where(F.col("artist_id").isNotNull())
    assert links.count() > 0
    assert links.join(written["artists"], links.artist_id == written["artists"].id, "left_anti").isEmpty()
