"""Connected components of a graph held as a DataFrame of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revbuzz.session import checkpoint_root


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Return (node, component): the smallest node reachable, for every linked node.

    Each round gives a node the least label among its neighbours and then the
    label of that label, so the distance covered about doubles per round.
    Labels are checkpointed, so a lost executor costs one round at most.
    Null ends are ignored; repeated links and links of a node to itself are allowed.
    """
    checkpoint_root(links.sparkSession)
    ends = links.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    edges = (ends.select(F.col(a).alias("node"), F.col(b).alias("other"))
             .unionByName(ends.select(F.col(b).alias("node"), F.col(a).alias("other"))).distinct().checkpoint())
    labels = edges.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("component")).checkpoint()
    while True:
        near = (edges.join(labels.withColumnRenamed("node", "other"), "other")
                .groupBy("node").agg(F.min("component").alias("near")))
        hop = labels.select(F.col("node").alias("near"), F.col("component").alias("far"))
        grown = (labels.join(near, "node").withColumn("near", F.least("component", "near")).join(hop, "near")
                 .select("node", F.least("near", "far").alias("component"), (F.least("near", "far") < F.col("component")).alias("changed"))
                 .checkpoint())
        labels = grown.drop("changed")
        if grown.where("changed").isEmpty():
            return labels
