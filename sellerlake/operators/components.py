"""Connected components of a graph given as an edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellerlake.operators.common import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node of ``edges`` (columns ``a``, ``b``).

    Edges point from the greater to the smaller node.  Each pass first hangs a
    node's greater neighbours onto its smallest neighbour, then its smaller
    neighbours and itself, so trees keep their connections, lose height and
    end as stars.  The number of passes grows with the logarithm of the
    longest chain; the loop ends only when a pass changes nothing.  Joins key
    on single nodes, and adaptive execution splits the rows of a hub.

    Returns (node, component) for every node with an edge to another node.
    Edges with a NULL end are ignored.
    """
    a, b = F.col("a"), F.col("b")
    links = cut_lineage(edges.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct())
    state = None
    while True:
        lowest = links.groupBy(a.alias("n")).agg(F.min("b").alias("low"))
        hung = (links.join(lowest, b == F.col("n"), "left")
                .select("a", F.coalesce("low", "b").alias("b")).distinct())
        lowest = hung.groupBy(a.alias("n")).agg(F.min("b").alias("low"))
        moved = hung.join(lowest, a == F.col("n")).where(b != F.col("low")).select(b.alias("a"), F.col("low").alias("b"))
        links = cut_lineage(moved.union(lowest.select("n", "low")).distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return links.select(a.alias("node"), b.alias("component"))
        state = now
