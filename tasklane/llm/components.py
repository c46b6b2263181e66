"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tasklane.llm.storage import stored


def _with_least(edges: DataFrame) -> DataFrame:
    """Each pair (u, v) with the least id among u and its neighbours.

    Links take far less room in files than in memory, so their file size must not
    lead Spark to broadcast them.
    """
    least = edges.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("w"), F.least("u", "m").alias("m"))
    return edges.join(least.hint("merge"), F.col("u") == F.col("w"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of the links (u, v); a component is named by its least node.

    Alternates two steps until nothing changes: every node first hands its larger
    neighbours, then its smaller ones, to the least node it knows.  The links
    turn into one star per component in a number of turns that grows with the
    logarithm of its size.  Links with a null end are ignored.
    """
    links = stored(edges.filter("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct())
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = (_with_least(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                  .filter("u != v").distinct())
        smaller = _with_least(larger)
        links = stored(smaller.select(F.explode(F.array(F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                                                        F.struct(F.col("u"), F.col("m").alias("v")))).alias("e"))
                       .select("e.*").filter("u != v").distinct())
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
        before = now
