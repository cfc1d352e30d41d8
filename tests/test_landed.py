"""Parsing landed responses: object defaults, HTML pages, dead letters."""

import datetime as dt

from pyspark.sql import functions as F

from vitrine.functions import html
from vitrine.functions.html import container_links, detail_fields
import pytest

from vitrine.plans.collect import dead_letters, met_records, pma_details, pma_scope_hits
from vitrine.sources.landed import flatten_met, is_ok_json, json_object, with_json

LANDED = ("fetch_id bigint, source string, kind string, record_key string, url string, status int, "
          "body string, run_id bigint, fetched_at timestamp")


def test_met_object_defaults(spark):
    t = dt.datetime(2026, 1, 5)
    rows = [(1, "met", "object", "https://m.example/search/7", "u", 200, "{}", 1, t),
            (2, "met", "object", "https://m.example/search/8", "u", 200, '{"title": "", "artistDisplayName": ""}', 1, t),
            (3, "met", "object", "https://m.example/search/9", "u", 200, '{"title": null, "primaryImage": ""}', 1, t),
            (4, "met", "object", "https://m.example/search/10", "u", 200, '{"title": "cut', 1, t),
            (5, "met", "object", "https://m.example/search/11", "u", 404, None, 1, t)]
    df = with_json(spark.createDataFrame(rows, LANDED))
    got = {r["fetch_id"]: r for r in flatten_met(df.where(is_ok_json())).collect()}
    assert set(got) == {1, 2, 3}
    assert got[1]["title"] == "Unknown" and got[1]["artist"] == "Unknown" and got[1]["object_id"] == "7"
    assert got[2]["title"] == "" and got[2]["artist"] == "Unknown"
    assert got[3]["title"] is None and got[3]["image"] == "" and got[3]["image_download_link"] == "Unknown"
    dead = {r["fetch_id"]: r["error"] for r in dead_letters(spark.createDataFrame(rows, LANDED)).collect()}
    assert dead == {4: "unparsable", 5: "status"}


PAGE = """<html><body><nav><a href='/'>Home</a></nav>
<div class="detailField titleField"><h1>Box &amp; lid</h1>  <span> v0</span></div>
<div class="detailField"><span class="detailFieldLabel">Date::</span><span class="detailFieldValue"> ca.
 333 </span></div>
<div class="detailField"><span class="detailFieldLabel">Date:</span><span class="detailFieldValue">ca. 334</span></div>
<div class="detailField"><span class="detailFieldLabel">Only label:</span></div>
<div class="emuseum-img-wrap"><img src="/media/1/preview"/><img src="/media/1/thumb"/></div>
</body></html>"""


def test_detail_page():
    title, fields, image, ok = detail_fields(PAGE, "https://x.example")
    assert title == "Box & lidv0"
    assert fields == {"Date": "ca. 334"}
    assert image == "https://x.example/media/1/preview"
    assert ok
    assert detail_fields("<html><p>Please verify you are human</p></html>", "r")[3] is False


def test_list_links():
    html = ("<nav><a href='/about'>About</a></nav><div class='text-wrap'><a href='/objects/1/item'>1</a></div>"
            "<div class='x text-wrap'><span><a href='https://x.example/objects/2'>2</a></span></div>"
            "<div class='text-wrap'><a href='/objects/1/item'>1</a></div>")
    assert container_links(html) == ["/objects/1/item", "https://x.example/objects/2", "/objects/1/item"]


@pytest.mark.parametrize("body,parses", [
    ('{"a":1}', True), (' {"a":{"x":[1]}}\n', True), ("{}", True), ('{"a":1} junk', False), ('{"a":1}{"b":2}', False),
    ('{"a":1},{"b":2}', False), ('{"a":1}]', False), ("{'a':1}", False), ('[{"a":1}]', False), ('{"a":1', False),
    ("null", False), ("", False), (None, False)])
def test_only_one_whole_json_object_parses(spark, body, parses):
    row = spark.createDataFrame([(body,)], "body string").select(json_object("body").alias("o")).first()
    assert (row.o is not None) == parses


@pytest.mark.parametrize("job", [dead_letters, met_records, pma_scope_hits, lambda landed: pma_details(landed).where("_usable")])
def test_a_body_is_parsed_once(spark, job):
    landed = spark.range(3).selectExpr("id fetch_id", "'pma' source", "'search' kind", "'k' record_key", "'u' url", "200 status",
                                       "string(id) body", "id run_id", "timestamp_seconds(id) fetched_at")
    plan = job(landed)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(ArrayType(MapType") <= 1


# made-up pages, most of them deliberately broken
@pytest.mark.parametrize("page,plain", [
    (PAGE, True), ("<!DOCTYPE html><!-- a --><p class='a  b' hidden>x &amp; y<br>z<img src=\"a&amp;b\"/></P>", True),
    ("<script>if (a<b) x('&amp;');</script><style></style><p>x", True), ("</p>text</b>", True), ("no tag &lt", False),
    ("<a href=/x/>1</a>", False), ("<p>1 < 2</p>", False), ("<a title='a>b'>c</a>", False), ("<!--a>b--><i>c</i>", False),
    ("<script>a</style>", False), ("<b", False), ("", False)])
def test_well_formed_pages_give_the_same_elements(page, plain):
    def tree(el):
        return el.tag, el.attrs, [tree(c) if isinstance(c, html.Element) else c for c in el.children]
    found = html._well_formed(page)
    assert not plain or found
    assert tree((found or html.parse(page))[0]) == tree(html._any_page(page)[0])
