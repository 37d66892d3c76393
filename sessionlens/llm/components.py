"""Connected components of an edge table, by alternating large and small star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlens.llm.frames import staged


def _to_smallest(pairs: DataFrame) -> DataFrame:
    """``pairs`` (node, other) with the smallest node of each neighbourhood, the node itself included."""
    smallest = pairs.groupBy("node").agg(F.min("other").alias("least"))
    return pairs.join(smallest, "node").withColumn("least", F.least("node", "least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges`` (two long columns); the component is its smallest node.

    Each step hangs nodes under smaller ones until every component is a star around its smallest node.  Steps grow
    with the logarithm of the number of nodes.  Every step is written to the shared work folder.  Edges with a null
    end are ignored; a node linked only with itself is its own component.
    """
    first, second = edges.columns
    given = staged(edges.filter(F.col(first).isNotNull() & F.col(second).isNotNull())
                   .select(F.greatest(first, second).alias("node"), F.least(first, second).alias("other")).distinct(), "links")
    alone = given.filter("node = other").select("node", F.col("node").alias("component"))
    edges = given.filter("node <> other")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        larger = _to_smallest(both).filter("other > node").select(F.col("other").alias("node"), F.col("least").alias("other"))
        smaller = _to_smallest(larger.distinct())
        edges = staged(smaller.select("node", F.col("least").alias("other")).unionByName(
            smaller.filter("other <> least").select(F.col("other").alias("node"), F.col("least").alias("other"))).distinct(),
            "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    stars = edges.select("node", F.col("other").alias("component"))
    roots = edges.select(F.col("other").alias("node"), F.col("other").alias("component"))
    return stars.unionByName(roots.distinct()).unionByName(alone).groupBy("node").agg(F.min("component").alias("component"))
