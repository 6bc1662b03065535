"""Connected components of large graphs by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from terrasift.llm.stored import stored


def _hang_on_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Hang each node's neighbours (all, or only the larger ones) on the smallest node it sees.

    The smallest neighbour comes from a partial aggregation, written before the join that brings
    it back: Spark can then split that join, so a node with very many neighbours stays no task's burden.
    """
    both = edges if not larger_only else edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = stored(both.groupBy("a").agg(F.min("b").alias("m")).select(F.col("a").alias("k"), F.least("a", "m").alias("m")), "smallest")
    joined = both.join(least, both.a == least.k)
    if larger_only:
        return joined.filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return joined.select(F.col("b").alias("a"), F.col("m").alias("b")).union(least.select(F.col("k").alias("a"), F.col("m").alias("b")))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, root) for every node of the edges (a, b); the root is the component's smallest node.

    Alternates two contractions until nothing changes: larger neighbours hang on the
    smallest node in sight, then smaller neighbours do. Each pass is a written table.
    Nodes without edges don't appear; loops and repeated edges do no harm.
    """
    # Edges run from the larger node a to the smaller node b.
    now = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "edges")
    mark = None
    while True:
        wide = _hang_on_smallest(now, True)
        now = stored(_hang_on_smallest(wide, False).filter("a <> b").distinct(), "edges")
        # A forest of stars is stable: then neither the number of edges nor their sum changes.
        seen = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == mark:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                now.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        mark = seen
