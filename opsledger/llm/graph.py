"""Connected components of an edge table, by rounds of distributed joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsledger.llm.common import checkpointed


def _star(edges: DataFrame, larger: bool) -> DataFrame:
    """One round: link the neighbours of every node to the least node around it.

    With ``larger`` only neighbours above the node move (taken from both ends of
    each edge), else the node and its smaller neighbours do.
    """
    if larger:
        edges = edges.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
    # written out, so that both join inputs are plain shuffles and a hub can be split
    least = checkpointed(edges.groupBy("high").agg(F.least("high", F.min("low")).alias("root")))
    near = edges.join(least, "high")
    if larger:
        moved = near.where("low > high").select(F.col("low").alias("high"), F.col("root").alias("low"))
    else:
        moved = near.select(F.col("low").alias("high"), F.col("root").alias("low")) \
            .unionByName(least.select("high", F.col("root").alias("low")))
    return moved.where("high <> low").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of ``edges(a, b)`` that has a neighbour and
    is not itself the least node of its component; ``root`` is that least node.

    Large-star and small-star rounds alternate until nothing changes, which takes
    a number of rounds logarithmic in the longest path. Hubs are never gathered in
    one task: minima combine before the shuffle and the join back can be split.
    """
    now = checkpointed(edges.where("a <> b")
                       .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct())
    seen = None
    while (mark := now.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()) != seen:
        seen = mark
        if not mark[0]:
            break
        now = checkpointed(_star(_star(now, larger=True), larger=False))
    return now.select(F.col("high").alias("node"), F.col("low").alias("root"))
