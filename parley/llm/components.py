"""Connected components of a graph of links, as joins and minima over tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parley.llm.storage import Workspace


def smallest_reachable(links: DataFrame, work: Workspace) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its smallest node.

    Every node points to a smaller node that it can reach.  In each round it
    and the node it points to take over the smallest second-order pointer
    among their neighbours, so chains shrink by half or more; the tables of a
    round are written, and rounds end when no pointer changes.
    """
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    edges = work.keep(both.where("a != b").distinct())
    points = work.keep(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("to")))
    while True:
        ahead = points.select(F.col("node").alias("to"), F.col("to").alias("next"))
        far = points.join(ahead, "to").select("node", "to", "next")
        near = edges.join(far.select(F.col("node").alias("b"), "next"), "b").groupBy("a").agg(F.min("next").alias("next"))
        offers = far.join(near.select(F.col("a").alias("node"), F.col("next").alias("offer")), "node")
        best = F.least("to", "next", "offer")
        told = offers.select("node", "to", best.alias("best"), F.explode(F.array("node", "to")).alias("told"))
        news = told.groupBy(F.col("told").alias("node")).agg(F.min("best").alias("to"))
        new = work.keep(news)
        changed = new.join(points.withColumnRenamed("to", "was"), "node").where("`to` != was").limit(1).count()
        points = new
        if not changed:
            return points.select("node", F.col("to").alias("component"))
