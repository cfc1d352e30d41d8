"""Pages of a large batch are held a few hundred at a time."""

import pyarrow as pa

from vitrine.sources.pages import _detail_batches, _link_batches


def batch(pages):
    body = '<div class="text-wrap"><a href="/1">1</a></div>'
    return pa.RecordBatch.from_pydict({
        "fetch_id": pa.array(range(pages)), "record_key": ["k"] * pages, "run_id": [1] * pages,
        "fetched_at": pa.array([0] * pages, pa.timestamp("us", "UTC")), "body": [body] * pages, "_root": ["r"] * pages})


def test_large_batches_are_cut():
    for job in (_detail_batches, _link_batches):
        parts = list(job(iter([batch(2300)])))
        assert max(part.num_rows for part in parts) <= 500
        assert [fetch for part in parts for fetch in part["fetch_id"].to_pylist()] == list(range(2300))


def test_pages_without_links():
    empty = batch(3).set_column(4, "body", pa.array([None, "", "<p>"]))
    assert [part.num_rows for part in _link_batches(iter([empty]))] == [0]
