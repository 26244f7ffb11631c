"""Connected components of links, on Spark for whole corpora and in arrays for one block."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from depthgauge.llm.frames import stored


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (the smallest id that links reach) for every id in the links (``a``, ``b``; long).

    Each round moves every node to its smallest neighbour and keeps the links between different ones, which at least
    halves the nodes that are left; then the moves are followed from the first round on.
    """
    links = stored(links.where("a <> b").distinct(), "links")
    moves = []
    while not links.isEmpty():
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        moves.append(stored(both.groupBy("a").agg(F.least("a", F.min("b")).alias("to")), "moves"))
        ends = [moves[-1].select(F.col("a").alias(end), F.col("to").alias(f"{end}_to")) for end in ("a", "b")]
        links = stored(links.join(ends[0], "a").join(ends[1], "b").where("a_to <> b_to")
                       .select(F.least("a_to", "b_to").alias("a"), F.greatest("a_to", "b_to").alias("b")).distinct(), "links")
    if not moves:
        return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
    found = moves[0].select(F.col("a").alias("id"), F.col("to").alias("component"))
    for move in moves[1:]:
        found = (found.join(move, found["component"] == move["a"], "left")
                 .select("id", F.coalesce("to", "component").alias("component")))
    return found


def local_components(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest node that each of ``n`` nodes reaches by links from ``a`` to ``b``."""
    label = np.arange(n)
    while True:
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        new = new[new]
        if (new == label).all():
            return label
        label = new
