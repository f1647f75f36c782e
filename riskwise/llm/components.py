"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskwise.llm.common import written


def connected(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (columns ``a, b``).

    A component is named by its smallest node.  Each round takes the smallest
    label among a node's neighbours and then that label's own label, so long
    chains shrink fast; labels live in written tables, never on the driver.
    """
    edges = written(links.select("a", "b").union(links.select("b", "a")).distinct())
    labels = written(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
                     .select("node", F.least("node", "least").alias("component")))
    while True:
        near = (edges.join(labels, F.col("b") == F.col("node")).groupBy("a")
                .agg(F.min("component").alias("near")))
        lower = labels.join(near, F.col("node") == F.col("a")).select(
            "node", "component", F.least("component", "near").alias("next"))
        jump = labels.select(F.col("node").alias("_node"), F.col("component").alias("_jump"))
        moved = written(lower.join(jump, F.col("next") == F.col("_node"), "left").select(
            "node", F.col("component").alias("before"), F.least("next", "_jump").alias("component")))
        labels = moved.select("node", "component")
        if moved.filter("component < before").isEmpty():
            return labels
