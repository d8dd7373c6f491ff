"""Connected groups of a large link table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.storage import Scratch


def connected_components(links: DataFrame, scratch: Scratch, name: str) -> DataFrame:
    """Label every node of ``links`` (columns ``a`` and ``b``) with the smallest node it is connected to.

    Returns ``node, component`` for the nodes that have a link.  Each round
    takes the smallest label among a node's neighbours and then follows that
    label's own label, so long chains shrink quickly; it ends when no label
    changes.  Labels are stored between the two steps: every join is then
    between two shuffled tables, and a node with very many links is split.
    """
    both = scratch.store(links.select("a", "b").union(links.select("b", "a")).toDF("node", "next").distinct(), f"{name}-links")
    labels = scratch.store(both.groupBy("node").agg(F.least(F.first("node"), F.min("next")).alias("component")), f"{name}-0")
    used, k, changed = [f"{name}-0"], 0, True
    while changed:
        k += 1
        near = both.join(labels.withColumnRenamed("node", "next"), "next").select("node", "component").union(labels)
        lowest = scratch.store(near.groupBy("node").agg(F.min("component").alias("component")), f"{name}-{k}-near")
        jump = lowest.select(F.col("node").alias("component"), F.col("component").alias("further"))
        after = lowest.join(jump, "component", "left").select("node", F.coalesce("further", "component").alias("component"))
        after = scratch.store(after, f"{name}-{k}")
        old = labels.withColumnRenamed("component", "old")
        changed = not after.join(old, "node").where(F.col("component") != F.col("old")).isEmpty()
        labels = after
        scratch.drop(*used)
        used = [f"{name}-{k}-near", f"{name}-{k}"]
    scratch.drop(f"{name}-links", f"{name}-{k}-near")
    return labels
