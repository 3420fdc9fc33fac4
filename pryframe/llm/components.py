"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pryframe.sources.workspace import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has two columns ``a`` and ``b`` of node numbers; direction, repeats and
    order do not matter.  Returns ``node, component`` for every node of a link, so an
    empty input gives an empty table.

    Each round takes the smallest label among a node's neighbours and then follows the
    label to its own label, which halves the remaining distance, so the number of rounds
    grows with the logarithm of the longest chain.  Every round is written out, which
    keeps the plan short and survives the loss of executors.
    """
    directions = F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))
    both = materialize(links.where("a <> b").select(F.inline(directions)).distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        near = (
            both.join(labels.select(F.col("node").alias("b"), "component"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "node").select("node", F.least("component", "near").alias("via"), F.col("component").alias("before"))
        jump = labels.select(F.col("node").alias("via"), F.col("component").alias("beyond"))
        step = materialize(
            lower.join(jump, "via").select("node", F.least("via", "beyond").alias("component"), "before"), "labels"
        )
        labels = step.select("node", "component")
        if step.where("component <> before").isEmpty():
            return labels
