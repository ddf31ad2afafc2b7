"""Connected components of a large graph by minimum labels and pointer jumps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlift.llm.common import if_few, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node in
    ``edges`` (``a``, ``b``).

    Each round takes the smallest label among a node's neighbours and then the
    label of that label, so long chains need few rounds. A node with very many
    neighbours is reduced by partial aggregation before any shuffle.
    """
    both = stored(edges.select("a", "b").unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "edges")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("a"), F.min("b")).alias("component")), "labels")
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("near"))
        lowered = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("component").alias("old"), F.least("component", "near").alias("component"))
        onward = labels.select(F.col("node").alias("component"), F.col("component").alias("next"))
        jumped = stored(lowered.join(onward, "component").select(
            "node", "old", F.least("component", "next").alias("component")), "labels")
        labels = jumped.drop("old")
        if jumped.where("component != old").isEmpty():
            return labels


def pairs_between(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """The pairs (``a``, ``b``) of nodes in different components, with ``a_component`` and
    ``b_component``. A node without a label is a component of its own."""
    few = if_few(labels)
    for side in ("a", "b"):
        named = few.select(F.col("node").alias(side), F.col("component").alias(f"{side}_component"))
        pairs = pairs.join(named, side, "left").withColumn(f"{side}_component", F.coalesce(f"{side}_component", side))
    return pairs.where("a_component != b_component")


def joined_components(labels: DataFrame, edges: DataFrame) -> DataFrame:
    """``labels`` after more ``edges`` are added.

    Components stand for their nodes, so only edges between different ones are
    followed, each once however many nodes it joins.
    """
    between = pairs_between(edges, labels).select(F.col("a_component").alias("a"), F.col("b_component").alias("b"))
    higher = connected_components(between)
    nodes = labels.unionByName(higher.select("node", F.col("node").alias("component"))).distinct()
    onward = higher.select(F.col("node").alias("component"), F.col("component").alias("next"))
    return stored(nodes.join(if_few(onward), "component", "left").select("node", F.coalesce("next", "component").alias("component")), "labels")
