"""Plan shape: filters and column choices reach the Parquet scan, and the
rule-based jobs stay in native expressions (no Python evaluation)."""

import re

from vitrine.plans import collect
from vitrine.sources.landed import read_landed


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _full_plan(df) -> str:
    """The plan with every node's columns and filters written out."""
    mode = df.sparkSession._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_landed_filters_reach_the_scan(spark, tables):
    plan = _plan(read_landed(spark, tables, "met", "object"))
    assert "EqualTo(source,met)" in plan
    assert "EqualTo(kind,object)" in plan


def test_no_response_body_is_shuffled(spark, tables):
    for job, scans in ((collect.flatten_met_objects, 1), (collect.explode_search_hits, 2), (collect.fetch_dead_letters, 2),
                       (collect.extract_detail_fields, 1), (collect.extract_list_links, 1)):
        plan = _full_plan(job(spark, tables))
        exchanges = re.findall(r"\(\d+\) Exchange\nInput \[\d+\]: \[(.*?)\]\n", plan)
        assert exchanges and not any("body#" in columns or "_obj#" in columns for columns in exchanges), job.__name__
        assert len(re.findall(r"\(\d+\) Scan parquet", plan)) == scans, job.__name__


def test_ok_status_reaches_the_scan(spark, tables):
    for job in (collect.flatten_met_objects, collect.extract_detail_fields, collect.extract_list_links):
        assert "EqualTo(status,200)" in _full_plan(job(spark, tables)), job.__name__
