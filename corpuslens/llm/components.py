"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corpuslens.llm.staging import stored


def _stars(edges: DataFrame, both_ways: bool) -> DataFrame:
    """Connect neighbours of each node to the smallest node among them.

    With ``both_ways``, all neighbours are looked at and those larger than the
    node are moved; otherwise only the smaller ones are, together with the node.
    """
    down = edges.select(F.col("high").alias("node"), F.col("low").alias("near"))
    near = down.unionByName(edges.select(F.col("low").alias("node"), F.col("high").alias("near"))) if both_ways else down
    least = near.groupBy("node").agg(F.min("near").alias("least"))
    if both_ways:
        moved = (
            near.where("near > node")
            .join(least, "node")
            .select(F.col("near").alias("high"), F.least("node", "least").alias("low"))
        )
    else:
        moved = (
            down.join(least, "node")
            .select(F.col("near").alias("high"), F.col("least").alias("low"))
            .unionByName(least.select(F.col("node").alias("high"), F.col("least").alias("low")))
        )
    return moved.where("high <> low").distinct()


def components(edges: DataFrame, label: str = "components") -> DataFrame:
    """The smallest node reachable from each node that has an edge.

    ``edges`` has two columns of comparable node ids; their order, direction
    and repeats don't matter, and edges with a null end are left out. Returns
    ``node`` and ``component``; without edges, no rows.

    Alternating star contraction: each round links every node's neighbours to
    the smallest of them, so paths shorten quickly. Only edges move; the number
    of rounds grows with the logarithm of the graph's size.
    """
    a, b = edges.columns
    current = stored(
        edges.where(f"`{a}` <> `{b}`").select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(),
        label,
    )
    before = None
    while True:
        state = current.agg(
            F.count("*").alias("n"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)")).alias("h")
        ).first()
        if state == before or not state["n"]:
            break
        before = state
        current = stored(_stars(_stars(current, True), False), label)
    roots = current.select(F.col("low").alias("node")).distinct().withColumn("component", F.col("node"))
    return current.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
