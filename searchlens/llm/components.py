"""Connected components of a link table, by Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from searchlens.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Give every node of ``links`` (columns ``a`` and ``b``, both long) the
    smallest node it is connected to: ``node``, ``component``.

    Each round takes the smallest label among a node's neighbours and then
    the label of that label, so chains shorten by more than half.  Labels are
    written after every round; only the number of changes reaches the driver.
    """
    both = materialize(links.select("a", "b").union(links.select("b", "a"))
                       .where("a <> b").distinct(), "links")
    labels = materialize(both.groupBy(F.col("a").alias("node")).agg(
        F.least(F.col("a"), F.min("b")).alias("component")), "labels")
    while True:
        known = labels.select(F.col("node").alias("b"), F.col("component").alias("next"))
        near = both.join(known, "b").groupBy(F.col("a").alias("node")).agg(
            F.min("next").alias("near"))
        nearer = labels.join(near, "node").select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("b"))
        moved = materialize(nearer.join(known, "b").select(
            "node", "old", F.least("b", "next").alias("component")), "labels")
        changed = moved.where("component <> old").limit(1).count()
        labels = moved.select("node", "component")
        if not changed:
            return labels
