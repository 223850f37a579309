"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockflow.llm.scratch import Scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it can reach.

    Returns node and component. Each pass points nodes at their smallest
    neighbour, follows two pointers and merges the nodes that meet; edges within a
    merged node vanish. Tables written between passes keep the lineage short and
    let Spark split the rows of a node with very many edges. Loops and repeated
    edges are harmless; an empty table gives none.
    """
    scratch = Scratch(edges.sparkSession, "components")
    live = scratch.write(edges.select("a", "b").distinct(), "edges")
    labels = scratch.write(live.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("component", F.col("node")), "labels")
    live = live.where("a <> b")
    while not live.isEmpty():
        both = live.union(live.select("b", "a"))
        parents = scratch.write(both.groupBy("a").agg(F.least("a", F.min("b")).alias("parent")), "parents")
        jumps = parents.alias("p").join(parents.select(F.col("a").alias("parent"), F.col("parent").alias("to")), "parent").select("a", "to")
        jumps = scratch.write(jumps, "jumps")
        of = lambda name: jumps.select(F.col("a").alias(name), F.col("to").alias(f"{name}_to"))
        live = scratch.write(
            live.join(of("a"), "a").join(of("b"), "b").where("a_to <> b_to")
            .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(),
            "edges",
        )
        labels = scratch.write(
            labels.join(of("component"), "component", "left").select("node", F.coalesce("component_to", "component").alias("component")), "labels"
        )
    # Merged nodes keep the name of one of them; the smallest of each component names it.
    smallest = scratch.write(labels.groupBy("component").agg(F.min("node").alias("smallest")), "smallest")
    return labels.join(smallest, "component").select("node", F.col("smallest").alias("component"))
