"""Connected components of a link table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def smallest_reachable(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for every node of ``links(a, b)``.

    Each round takes the smallest label among the neighbours and then the label of that
    label, so the reach about doubles; labels are written to the shared checkpoint folder
    after each round. Nodes that occur in no link are not listed.
    """
    both = links.select("a", "b").union(links.select("b", "a")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.min("a")).alias("component")).checkpoint()
    while True:
        near = (both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("seen")))
        nearer = (labels.join(near, labels["node"] == near["a"])
                  .select("node", "component", F.least("component", "seen").alias("next")))
        jump = labels.select(F.col("node").alias("at"), F.col("component").alias("beyond"))
        moved = (nearer.join(jump, nearer["next"] == jump["at"])
                 .select("node", F.col("beyond").alias("component"), (F.col("beyond") != F.col("component")).alias("changed")).checkpoint())
        labels = moved.select("node", "component")
        if moved.filter("changed").isEmpty():
            return labels
