"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``label``, the least node of its component, for every node
    of the links (columns ``a`` and ``b``).

    Each round a node takes the least label around it and then that label's own
    label, so distances halve and long chains need few rounds. Labels of a
    round are written and read back; a round sends one row per link and node,
    aggregated before the shuffle, so a node with very many links is no
    burden."""
    both = materialize(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b"))
                         .select("node", F.least("node", "b").alias("label")), "labels")
    while True:
        around = (both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("least")))
        nearer = (labels.join(around, labels["node"] == around["a"])
                  .select("node", F.col("label").alias("old"), F.least("label", "least").alias("via")))
        ahead = labels.select(F.col("node").alias("_n"), F.col("label").alias("_l"))
        after = materialize(nearer.join(ahead, nearer["via"] == ahead["_n"])
                            .select("node", "old", F.least("via", "_l").alias("label")), "labels")
        labels = after.select("node", "label")
        if after.where("label < old").isEmpty():
            return labels
