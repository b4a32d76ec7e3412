"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gavel.llm.staging import Workspace


def connected_components(links: DataFrame, workspace: Workspace) -> DataFrame:
    """The smallest node that each linked node reaches.

    ``links`` has two columns, ``a`` and ``b``; order, repeats, nulls and
    links of a node to itself do not matter. Returns node and root, one row
    for each node that has a link and is not itself its root.

    Every round hangs the neighbours of each node under the smallest of them,
    first the larger neighbours, then the smaller ones, until each component
    is a star. A node's neighbours meet only in partial aggregates and in
    joins that adaptive execution may split, never in one task.
    """
    edges = workspace.write(
        links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        lowest = both.groupBy("node").agg(F.least(F.min("root"), F.col("node")).alias("low"))
        larger = (both.join(lowest, "node").where(F.col("root") > F.col("node"))
                  .select(F.col("root").alias("node"), F.col("low").alias("root")).distinct())
        lowest = larger.groupBy("node").agg(F.min("root").alias("low"))
        joined = larger.join(lowest, "node")
        smaller = (joined.select("node", F.col("low").alias("root"))
                   .unionByName(joined.where("root <> low").select(F.col("root").alias("node"),
                                                                   F.col("low").alias("root"))).distinct())
        new = workspace.write(smaller, "links")
        workspace.drop(edges)
        edges = new
        before, state = state, edges.agg(F.count(F.lit(1)), F.expr(
            "sum(cast(xxhash64(node, root) as decimal(38, 0)))")).first()
        if state == before:
            return edges
