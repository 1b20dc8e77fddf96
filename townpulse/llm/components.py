"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from townpulse.llm.common import stored


def components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of the links (a, b); a component is named by its smallest node.

    Each round gives a node the smallest label around it and then that label's
    own label, so rounds grow with the logarithm of the longest chain. Labels
    are written between rounds; the loop ends when nothing changes.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("component")), "labels")
    while True:
        around = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("component").alias("near"))
        up = labels.select(F.col("node").alias("of"), F.col("component").alias("next"))
        nearer = labels.join(around, F.col("node") == F.col("a")).select("node", F.least("component", "near").alias("to"), F.col("component").alias("was"))
        jumped = nearer.join(up, F.col("to") == F.col("of")).select("node", F.least("to", "next").alias("component"), "was")
        new = stored(jumped, "labels")
        if new.filter("component < was").isEmpty():
            return labels
        labels = new.select("node", "component")
