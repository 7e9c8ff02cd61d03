"""Connected components of an edge list by alternating star steps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.operators.relational import materialize


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of every node to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("least"))
    larger = both.where("dst > src").join(least, "src")
    return larger.select(F.col("dst").alias("src"), F.least("src", "least").alias("dst")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of these."""
    least = edges.groupBy("src").agg(F.min("dst").alias("least"))
    around = edges.join(least, "src").where("dst > least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    return around.unionByName(least.withColumnRenamed("least", "dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of an undirected graph (columns src, dst) with the smallest node id of
    its component: node, component.

    Alternating large-star and small-star steps turn each component into a star around its
    smallest node. That takes a number of rounds that grows with the logarithm of the longest
    path. The loop ends when a round changes no edge, never earlier. Edges with a NULL end are
    ignored; a node that has only an edge to itself is a component of its own.
    """
    known = edges.where("src is not null and dst is not null").select("src", "dst")
    loops = known.where("src = dst").select(F.col("src").alias("node"), F.col("dst").alias("component"))
    stars = materialize(known.where("src != dst").select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct())
    checksum = [F.count("*"), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))]
    before, now = None, stars.agg(*checksum).first()
    while now != before:
        stars = materialize(_small_star(_large_star(stars)))
        before, now = now, stars.agg(*checksum).first()
    reached = stars.select(F.col("src").alias("node"), F.col("dst").alias("component"))
    centres = stars.select(F.col("dst").alias("node"), F.col("dst").alias("component"))
    return reached.unionByName(centres).unionByName(loops).groupBy("node").agg(F.min("component").alias("component"))
