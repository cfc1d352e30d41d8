"""Record digests used for change detection."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def record_digest(cols: list[str]) -> Column:
    """MD5 of the record as JSON with keys in sorted order.

    Sorting the names makes the digest independent of column order; keeping
    null fields in the JSON keeps null, empty and absent values distinct.
    """
    s = F.struct(*[F.col(c) for c in sorted(cols)])
    return F.md5(F.to_json(s, {"ignoreNullFields": "false"}))


def map_digest(m) -> Column:
    """Digest of an open record held as a map, independent of key order."""
    m = F.col(m) if isinstance(m, str) else m
    return F.md5(F.to_json(F.array_sort(F.map_entries(m)), {"ignoreNullFields": "false"}))
