"""Extraction from landed HTML pages, distributed with ``mapInArrow``.

Only the columns the parser needs cross into Python, and pages travel in
Arrow batches; everything around the parse stays in Spark.  A worker holds the
texts and fields of a few hundred pages at a time, however large the batches.
"""

from __future__ import annotations

import sys

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.functions import html as html_helpers
from vitrine.functions.html import container_links, detail_fields
from vitrine.functions.text import site_root

# The parsing functions travel to the Python workers by value, so executors
# need no installed copy of this package.
cloudpickle.register_pickle_by_value(html_helpers)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

DETAIL_SCHEMA = ("fetch_id bigint, record_key string, run_id bigint, fetched_at timestamp, title string, fields map<string,string>, "
                 "field_order array<string>, image_url string, has_fields boolean")
LINKS_SCHEMA = "fetch_id bigint, root string, position int, href string"


#: Pages parsed together.
_AT_ONCE = 500


def _slices(batches):
    for batch in batches:
        for start in range(0, batch.num_rows, _AT_ONCE):
            part = batch.slice(start, _AT_ONCE)
            yield part, [(body or "", root or "") for body, root in zip(part["body"].to_pylist(), part["_root"].to_pylist())]


def _detail_batches(batches):
    import pyarrow as pa

    text = pa.string()
    for part, pages in _slices(batches):
        titles, fields, images, usable = zip(*[detail_fields(body, root) for body, root in pages])
        parsed = {
            "title": pa.array(titles, text), "fields": pa.array([list(f.items()) for f in fields], pa.map_(text, text)),
            "field_order": pa.array([list(f) for f in fields], pa.list_(text)), "image_url": pa.array(images, text),
            "has_fields": pa.array(usable, pa.bool_())}
        kept = {name: part[name] for name in ("fetch_id", "record_key", "run_id", "fetched_at")}
        yield pa.RecordBatch.from_pydict(kept | parsed)


def _link_batches(batches):
    import pyarrow as pa

    for part, pages in _slices(batches):
        links = [(fetch, root, position, href) for fetch, (body, root) in zip(part["fetch_id"].to_pylist(), pages)
                 for position, href in enumerate(container_links(body))]
        columns = list(zip(*links)) or [[]] * 4
        kinds = {"fetch_id": pa.int64(), "root": pa.string(), "position": pa.int32(), "href": pa.string()}
        yield pa.RecordBatch.from_pydict({name: pa.array(values, kind) for (name, kind), values in zip(kinds.items(), columns)})


def extract_detail_pages(pages: DataFrame, root=None) -> DataFrame:
    """Title, label map (plus label order) and image URL of each page.

    ``pages`` needs ``fetch_id, record_key, run_id, fetched_at, url, body``;
    all but the last two are returned as well.  Image links are made absolute
    against ``root`` (default: scheme and host of ``url``).
    """
    r = F.lit(root) if root else site_root(F.col("url"))
    slim = pages.select("fetch_id", "record_key", F.col("run_id").cast("bigint"), "fetched_at", "body", r.alias("_root"))
    return slim.mapInArrow(_detail_batches, DETAIL_SCHEMA)


def extract_container_links(pages: DataFrame, root=None) -> DataFrame:
    """Links of each page's list in page order, with the root they are relative to."""
    r = F.lit(root) if root else site_root(F.col("url"))
    slim = pages.select("fetch_id", "body", r.alias("_root"))
    return slim.mapInArrow(_link_batches, LINKS_SCHEMA)
