"""Connected components of a link table that may be larger than any one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.common import written


def stars(nodes: np.ndarray, others: np.ndarray) -> dict[int, int]:
    """The smallest node that each node reaches through the links between ``nodes`` and ``others``."""
    up: dict[int, int] = {}

    def top(x: int) -> int:
        while (y := up.setdefault(x, x)) != x:
            up[x] = x = up[y]
        return x

    for a, b in zip(nodes.tolist(), others.tolist()):
        a, b = top(a), top(b)
        if a != b:
            up[max(a, b)] = min(a, b)
    return {x: top(x) for x in list(up)}


def _shrink(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Replace each batch of links by one from every node to the smallest it reaches within the batch."""
    for batch in batches:
        found = stars(batch["node"].to_numpy(), batch["other"].to_numpy())
        yield pd.DataFrame([(x, y) for x, y in found.items() if x != y], columns=["node", "other"], dtype="int64")


def components(links: DataFrame) -> DataFrame:
    """``links`` has long columns ``node`` and ``other``; returns ``node`` and ``root``, the smallest node it reaches.

    Only nodes with a link to another node have a row.  Each task first shrinks
    its links to stars.  Then rounds of two steps follow until nothing changes:
    every node hands its larger neighbours, and then its smaller ones, to the
    smallest neighbour.  Each round is written to the shared folder.
    """
    links = links.where("node is not null and other is not null and node <> other")
    edges = written(links.mapInPandas(_shrink, "node long, other long").distinct(), "links")
    while True:
        both = edges.union(edges.select(F.col("other"), F.col("node")))
        least = both.groupBy("node").agg(F.least(F.min("other"), F.col("node")).alias("low"))
        wide = both.join(least, "node").where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other")).where("node <> other").distinct()
        # Every link now points from a larger to a smaller node.
        least = wide.groupBy("node").agg(F.min("other").alias("low"))
        near = wide.join(least, "node").select(F.explode(F.array(F.struct("node", F.col("low").alias("other")), F.struct(F.col("other").alias("node"), F.col("low").alias("other")))).alias("e")).select("e.*").where("node <> other").distinct()
        after = written(near, "links")
        # Done once every node has one link and no node that is linked to has a smaller one itself.
        open_ = after.groupBy("node").agg(F.count("*").alias("n")).where("n > 1").limit(1).count() or after.select(F.col("other").alias("node")).join(after.select("node"), "node", "left_semi").limit(1).count()
        edges = after
        if not open_:
            return edges.select("node", F.col("other").alias("root"))
