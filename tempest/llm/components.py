"""Connected components of a graph kept as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tempest.llm.durable import cut


def _with_smallest(links: DataFrame) -> DataFrame:
    """Each link (u, v) with ``m``, the smallest of u and all its neighbours.

    The smallest neighbour is a partial aggregate joined back, so a vertex with
    very many links is never gathered; adaptive execution splits its join."""
    smallest = links.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
    return links.join(smallest, "u")


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``(id, component)`` for every vertex with a link to another one.

    ``component`` is the smallest id reachable. Alternates two steps that keep
    connectivity (Kiveris et al., 2014): first every vertex ties its larger
    neighbours to its smallest one, then its smaller neighbours and itself. The
    links become one star per component after a few rounds, whatever the
    degrees. Null ids and self-links are ignored.
    """
    edges = cut(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
                .where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))).distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_with_smallest(both).where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v").distinct())
        small = _with_smallest(large)
        edges = cut(small.select(F.explode(F.array(F.struct(F.col("u").alias("u"), F.col("m").alias("v")),
                                                   F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
                    .select("e.*").where("u != v").distinct())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component")).unionByName(
                edges.select(F.col("v").alias("id"), F.col("v").alias("component")).distinct())
        before = now
