"""Connected components of a large set of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballpark.llm.tables import written


def components(links: DataFrame) -> DataFrame:
    """Smallest id reachable from each linked id, as ``(node, component)``.

    ``links`` has the columns ``a`` and ``b``. In each round every node points to its smallest
    neighbour and follows one more pointer; links are then drawn between the nodes pointed
    at. A chain of n links takes about log2(n) rounds. Neighbours are combined before the
    shuffle, so a node with very many links is no burden. Ids without a link are not in the result.
    """
    labels = None
    while True:
        links = written(links.where("a <> b").distinct(), "links")
        if links.isEmpty():
            if labels is None:
                return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
            return labels
        both = links.union(links.select("b", "a"))
        near = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("root")).withColumnRenamed("a", "node"), "pointers")
        near = written(_follow(near, near), "pointers")
        labels = near.withColumnRenamed("root", "component") if labels is None else written(
            _follow(labels.withColumnRenamed("component", "root"), near).withColumnRenamed("root", "component"), "labels")
        links = _follow(_follow(links.select("b", F.col("a").alias("root")), near)
                        .select(F.col("root").alias("a"), F.col("b").alias("root")), near).select("a", F.col("root").alias("b"))


def _follow(rows: DataFrame, pointers: DataFrame) -> DataFrame:
    """Replace ``root`` by what it points to, if it does."""
    pointers = pointers.select(F.col("node").alias("_from"), F.col("root").alias("_to"))
    joined = rows.join(pointers, F.col("root") == F.col("_from"), "left")
    return joined.withColumn("root", F.coalesce("_to", "root")).drop("_from", "_to")
