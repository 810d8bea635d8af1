"""Connected components of a graph too large for one machine, by randomised contraction.

Each round every vertex moves to the member of its closed neighbourhood that comes first in a
fresh random order, and links are redrawn between the places moved to. A fixed share of the
vertices vanishes each round whatever the graph's shape, so long chains take few rounds too.
The first round orders by id itself: stars around their smallest id end there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zipscope.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in the links ``(a, b)``; ``component`` is the smallest id reachable.

    Links may repeat, run either way or join an id to itself; links with a null end are ignored.
    """
    links = links.select("a", "b").where("a IS NOT NULL AND b IS NOT NULL")
    links = stored(links.distinct(), "links")
    moves = []
    while not moves or not links.isEmpty():
        order = F.col("w") if not moves else F.xxhash64(F.lit(len(moves)), F.col("w"))
        near = links.select(F.explode(F.array(
            F.struct(F.col("a").alias("v"), F.col("b").alias("w")), F.struct(F.col("b").alias("v"), F.col("a").alias("w")),
            F.struct(F.col("a").alias("v"), F.col("a").alias("w")), F.struct(F.col("b").alias("v"), F.col("b").alias("w")),
        )).alias("x")).select("x.*")
        move = stored(near.groupBy("v").agg(F.min_by("w", order).alias("to")), "moves")
        moves.append(move)
        ends = [move.select(F.col("v").alias(c), F.col("to").alias(f"to_{c}")) for c in ("a", "b")]
        links = stored(links.join(ends[0], "a").join(ends[1], "b").where("to_a <> to_b")
                       .select(F.least("to_a", "to_b").alias("a"), F.greatest("to_a", "to_b").alias("b")).distinct(), "links")
    label = moves[-1]
    for move in reversed(moves[:-1]):
        later = label.select(F.col("v").alias("to"), F.col("to").alias("last"))
        label = move.join(later, "to", "left").select("v", F.coalesce("last", "to").alias("to"))
    label = stored(label, "labels") if len(moves) > 1 else label
    names = label.groupBy("to").agg(F.min("v").alias("component"))
    return label.join(names, "to").select(F.col("v").alias("id"), "component")
