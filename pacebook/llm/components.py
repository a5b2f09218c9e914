"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacebook.llm.tables import kept


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, component) for every node of ``links`` (a, b): the smallest node it can reach.

    Each round merges every node into its smallest neighbour and goes on with the links between
    what is left, so the links shrink quickly. Nodes with many links cost no more than others:
    their neighbours are only ever reduced to a minimum.
    """
    links = kept(links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    found = links.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("l"))
        # A node's neighbour is smaller than itself, or it stays.
        into = kept(both.groupBy(F.col("l.a").alias("node")).agg(F.min("l.b").alias("least")).select("node", F.least("node", "least").alias("into")))
        found = kept(
            found.join(into.withColumnRenamed("node", "component"), "component", "left")
            .select("node", F.coalesce("into", "component").alias("component"))
        )
        links = kept(
            links.join(into.select(F.col("node").alias("a"), F.col("into").alias("x")), "a")
            .join(into.select(F.col("node").alias("b"), F.col("into").alias("y")), "b").where("x <> y")
            .select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
        )
    return found
