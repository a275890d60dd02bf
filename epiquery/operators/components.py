"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from epiquery.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Each linked node with the smallest node it can reach: columns node, component.

    ``links`` has columns ``a`` and ``b`` of one orderable type without nulls.
    Every round first links each node's larger neighbours to its smallest one,
    then the smaller ones; this halves distances, so the number of rounds grows
    with the logarithm of a component's width.  A node with very many links is
    only ever aggregated (combined before the shuffle) and joined, never
    collected.  Each round's links are written to the shared folder, so a lost
    executor costs one round at most.
    """
    edges = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while True:
        both = edges.unionAll(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        smallest = both.groupBy("a").agg(F.min(F.least("a", "b")).alias("m"))
        far = both.where("b > a").join(smallest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        smallest = far.groupBy("a").agg(F.min("b").alias("m"))
        near = far.join(smallest, "a").select(
            F.explode(
                F.array(
                    F.struct(F.col("a"), F.col("m").alias("b")),
                    F.struct(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b")),
                )
            ).alias("e")
        )
        edges = materialize(near.select("e.a", "e.b").where("a != b").distinct(), "links")
        # done when every node has one link and leads to a node that has none
        ends = edges.select("a", F.lit(1).alias("n")).unionAll(edges.select(F.col("b"), F.lit(0)).distinct())
        if ends.groupBy("a").agg(F.sum("n").alias("n"), F.count("*").alias("k")).where("n > 0 and k > 1").isEmpty():
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(
        edges.select("b", F.col("b").alias("component")).distinct()
    )
