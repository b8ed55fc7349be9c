"""Connected components of an edge table, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm.stored import stored


def _to_least(edges: DataFrame, keep_key: bool) -> DataFrame:
    """Link every neighbour of ``u`` to the smallest of ``u`` and its neighbours."""
    least = edges.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
    linked = edges.join(least, "u")
    out = linked.where("m != v").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return out.union(least.where("m != u").select("u", F.col("m").alias("v"))) if keep_key else out


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for nodes that are not their own smallest.

    ``edges`` has two columns of one type; direction, repeats and loops do not
    matter.  A hub with very many neighbours is one side of plain joins and sums,
    which Spark splits; each round is a table in the shared folder.
    """
    a, b = edges.columns
    edges = stored(edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select("v", "u").toDF("u", "v"))
        large = _to_least(both, False).where("u > v").distinct()
        edges = stored(_to_least(large, True).distinct(), "components")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
        state = now
