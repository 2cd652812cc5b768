"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.llm.storage import saved


def components(edges: DataFrame) -> DataFrame:
    """Smallest vertex of the component (``root``) for each vertex (``key``) of edges (a, b).

    Every round maps each vertex to its smallest neighbour and merges the
    edges accordingly, so a star of any size is gone after one round and long
    chains shorten by half or more.  A vertex with very many edges is a group
    that partial aggregation reduces before the shuffle.
    """
    both = lambda e: e.unionByName(e.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = saved(edges.where("a <> b").distinct(), "edges")
    labels = None
    while not edges.isEmpty():
        parents = saved(both(edges).groupBy(F.col("a").alias("v")).agg(F.least("v", F.min("b")).alias("parent")), "parents")
        if labels is None:
            labels = parents.select(F.col("v").alias("key"), F.col("parent").alias("root"))
        else:
            moved = labels.join(parents, labels["root"] == parents["v"], "left")
            labels = saved(moved.select("key", F.coalesce("parent", "root").alias("root")), "labels")
        to = lambda side: parents.select(F.col("v").alias(side), F.col("parent").alias(f"{side}_to"))
        merged = edges.join(to("a"), "a").join(to("b"), "b").select(F.col("a_to").alias("a"), F.col("b_to").alias("b"))
        edges = saved(merged.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "edges")
    return labels if labels is not None else edges.select(F.col("a").alias("key"), F.col("b").alias("root"))
