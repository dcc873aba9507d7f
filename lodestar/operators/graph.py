"""Connected components of an edge list by alternating star contractions.

Each round links every node's larger neighbours to its smallest one (large
star), then its smaller neighbours to the smallest of them (small star), until
the edges form stars around each component's smallest node.  The number of
rounds grows with the logarithm of the graph's diameter, and no neighbour list
is ever gathered: a round is two grouped minima and two joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import fresh_path


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) of every node that has a neighbour; ``component`` is the
    smallest node of its component.

    The first two columns of ``edges`` hold the linked nodes, in any order.  Null
    ends, self-links and repeated edges are ignored; without edges the result is
    empty."""
    a, b = (F.col(f"`{c}`") for c in edges.columns[:2])
    links = _stored(edges.filter(a != b).select(F.greatest(a, b).alias("hi"),
                                                F.least(a, b).alias("lo")).distinct())
    while not _are_stars(links):
        links = _stored(_small_star(_large_star(links)))
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(
        links.select("lo", "lo").distinct())


def _are_stars(links: DataFrame) -> bool:
    """Whether every node is either the centre of a star or linked to one centre alone."""
    ends = links.select(F.col("hi").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        links.select("lo", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down")).filter(
        "up + down > 1").isEmpty()


def _large_star(links: DataFrame) -> DataFrame:
    near = links.union(links.select("lo", "hi")).toDF("node", "other")
    least = near.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("least"))
    return near.filter("other > node").join(least, "node").select(
        F.col("other").alias("hi"), F.col("least").alias("lo"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("hi").agg(F.min("lo").alias("least"))
    moved = links.join(least, "hi").filter("lo > least").select("lo", "least")
    return least.union(moved).toDF("hi", "lo").distinct()


def _stored(links: DataFrame) -> DataFrame:
    spark = links.sparkSession
    path = fresh_path(spark, "links")
    links.write.parquet(path)
    return spark.read.schema(links.schema).parquet(path)
