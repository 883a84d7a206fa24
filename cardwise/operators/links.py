"""Connected components of a link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwise.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (node, other) that is not its component's smallest.

    Each step first ties every larger neighbour to a node's smallest
    neighbour, then every smaller one; the table shrinks to stars in a
    logarithmic number of steps. Each step is written to the shared folder,
    so a lost executor costs at most one step.
    """
    edges = materialize(_falling(links.select(F.col("node"), F.col("other"))), "links")
    mark = None
    while True:
        both = edges.union(edges.select("other", "node"))
        least = both.groupBy("node").agg(F.min("other").alias("least")).withColumn("least", F.least("node", "least"))
        wide = _falling(both.join(least, "node").where("other > node").select(F.col("other").alias("node"), "least"))
        least = wide.groupBy("node").agg(F.min("other").alias("least"))
        tied = wide.join(least, "node")
        edges = materialize(_falling(tied.select("other", "least").union(tied.select("node", "least"))), "links")
        found = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other") % 1_000_003)).first()
        if found == mark:
            return edges.withColumnRenamed("other", "root")
        mark = found


def _falling(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    a, b = (F.col(c) for c in links.columns)
    return links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
