"""Connected components of a link table, with nothing on the driver but sums.

Alternates two steps until the links stop changing: every node hands its
larger neighbours to its smallest one, then its smaller neighbours.  Links
end as a star around the smallest id of each component.  The minima combine
before the shuffle, so a node with very many links is no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import materialize


def _relink(links: DataFrame) -> DataFrame:
    """``links`` are (node, other); link each ``other`` to the smallest of the node's circle."""
    least = links.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("root"))
    return links.join(least, "node")


def connect(links: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of the links ``(a, b)`` that is not itself a root."""
    current = materialize(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                          .where("node <> other").distinct())
    state = None
    while True:
        both = current.union(current.select("other", "node"))
        larger = _relink(both).where("other > node").select(F.col("other").alias("node"), F.col("root").alias("other"))
        joined = _relink(larger.distinct())
        smaller = joined.select(F.col("other").alias("node"), F.col("root").alias("other")).union(
            joined.select("node", F.col("root").alias("other")))
        current = materialize(smaller.where("node <> other").distinct())
        found = current.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if found == state:
            return current.select("node", F.col("other").alias("root"))
        state = found
