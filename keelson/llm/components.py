"""Connected components of a link table by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.store import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (smallest id reachable) for every id in ``links`` (``a``, ``b``).

    In each round every id moves to the smallest id beside it and links between ids that moved
    together vanish, so a star is gone after one round and a chain shrinks by its local minima.
    Hot ids are aggregated before the shuffle. No component is ever gathered in one place.
    """
    links = stored(links.where("a <> b").distinct(), "links")
    moves = []
    while not links.isEmpty():
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        move = both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("least"))
        move = stored(move.select("id", F.least("id", "least").alias("to")), "moves")
        moves.append(move)
        for end in ("a", "b"):
            links = (links.join(move, links[end] == move["id"]).drop(end, "id")
                     .withColumnRenamed("to", end))
        links = stored(links.where("a <> b").select(
            F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = moves[0].select("id", F.col("to").alias("component"))
    for move in moves[1:]:
        step = move.select(F.col("id").alias("component"), "to")
        found = found.join(step, "component", "left").select(
            "id", F.coalesce("to", "component").alias("component"))
    return found
