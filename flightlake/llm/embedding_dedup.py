"""Near-duplicate embeddings, found with small-world graphs.

Equal vectors are handled once.  The rest of a label are dealt into shards of
bounded size, each of which gets a graph.  Every shard's vectors are looked up
in every graph of their label, pairs found are checked exactly, and linked
vectors are joined into components.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.common import limit_batches, written
from flightlake.llm.components import components
from flightlake.llm.small_world import NEIGHBOURS, Graph, audited, build

#: Vectors in a shard, about.
SHARD = 8000
PACKED = "label string, shard int, ids binary, copies binary, vectors binary, graph binary, layers int, entry int"


def _pack(held: pd.DataFrame) -> pd.DataFrame:
    """One row with the vectors of a shard and their graph."""
    held = held.sort_values("rep")
    vectors = np.array(held["vector"].tolist(), np.float64)
    unit = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(np.float32)
    graph = build(unit)
    links = np.concatenate([layer.astype(np.int32).ravel() for layer in graph.layers])
    return pd.DataFrame({"label": [held["label"].iloc[0]], "shard": [held["shard"].iloc[0]], "ids": [held["rep"].to_numpy(np.int64).tobytes()], "copies": [held["copies"].to_numpy(np.int64).tobytes()], "vectors": [vectors.tobytes()], "graph": [links.tobytes()], "layers": [len(graph.layers)], "entry": [graph.entry]})


def _unpack(row: dict, side: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    ids = np.frombuffer(row[f"ids{side}"], np.int64)
    vectors = np.frombuffer(row[f"vectors{side}"], np.float64).reshape(len(ids), -1)
    return ids, np.frombuffer(row[f"copies{side}"], np.int64), vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def smallest_reached(linked: np.ndarray, row_ids: np.ndarray, column_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The smallest id that each row and each column reaches through a table of links between them."""
    row_low, column_low = row_ids.copy(), column_ids.copy()
    waiting, unseen = linked.any(1), linked.any(0)
    for start in np.flatnonzero(waiting).tolist():
        if not waiting[start]:
            continue
        edge, rows, columns = np.array([start]), [], []
        while len(edge):
            waiting[edge] = False
            rows.append(edge)
            new = np.flatnonzero(linked[edge].any(0) & unseen)
            unseen[new] = False
            columns.append(new)
            edge = np.flatnonzero(linked[:, new].any(1) & waiting)
        rows, columns = np.concatenate(rows), np.concatenate(columns)
        row_low[rows] = column_low[columns] = min(row_ids[rows].min(), column_ids[columns].min())
    return row_low, column_low


def link_counts(linked: np.ndarray, copies: np.ndarray) -> np.ndarray:
    """For each row of a table of links, how many vectors it links to, copies included."""
    return np.array([copies[row].sum() for row in linked], np.int64)


def _linked_nodes(ids: np.ndarray, links: np.ndarray, low: np.ndarray) -> pd.DataFrame:
    held = links > 0
    return pd.DataFrame({"node": ids[held], "links": links[held], "other": low[held]})


def _links(cosine: float, recall: float):
    """Look up the vectors of one shard in the graph of another (or its own).

    Links are held as a table of flags between the two shards, so memory has the
    same bound where all vectors are near copies of each other.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.to_dict("records"):
                ids, copies, exact = _unpack(row, "")
                other_ids, other_copies, other = _unpack(row, "2")
                flat, layers, at = np.frombuffer(row["graph"], np.int32), [], 0
                for level in range(row["layers"]):
                    width = NEIGHBOURS if level else len(flat) // len(ids) - NEIGHBOURS * (row["layers"] - 1)
                    layers.append(flat[at : at + width * len(ids)].reshape(len(ids), width))
                    at += width * len(ids)
                graph = Graph(exact.astype(np.float32), layers, row["entry"])
                linked = np.zeros((len(other_ids), len(ids)), bool)
                for asked, found in audited(graph, other.astype(np.float32), cosine - 1e-4, recall, own=row["shard"] == row["shard2"]):
                    linked[asked, found] = np.einsum("ij,ij->i", other[asked], exact[found]) >= cosine
                if row["shard"] == row["shard2"]:  # whichever end found a pair
                    linked |= linked.T
                    np.fill_diagonal(linked, True)
                    low, _ = smallest_reached(linked, other_ids, ids)
                    np.fill_diagonal(linked, False)
                    yield _linked_nodes(ids, link_counts(linked, copies), low)
                else:
                    low, other_low = smallest_reached(linked, other_ids, ids)
                    yield _linked_nodes(other_ids, link_counts(linked, copies), low)
                    yield _linked_nodes(ids, link_counts(linked.T, other_copies), other_low)

    return run


def link_embeddings(vectors: DataFrame, cosine: float = 0.93, recall: float = 0.98, id_column: str = "vec_id", vector_column: str = "embedding", label_column: str = "label") -> DataFrame:
    """One row per vector: its id, ``n_links``, ``component_id`` and ``kept``.

    Vectors link where their labels are equal and their cosine is at least
    ``cosine``.  ``n_links`` counts direct links, copies included;
    ``component_id`` is the smallest id reachable; ``kept`` marks the rows that
    stand for their component.  Vectors that are null, empty or zero, hold null
    or non-finite numbers, or have no label or no id link with nothing.  An
    empty table gives an empty result.
    """
    limit_batches(vectors.sparkSession)
    vector = F.col("vector")
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0) & F.col("label").isNotNull() & F.col("id").isNotNull()
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector"), F.col(label_column).cast("string").alias("label"))
    rows = rows.withColumn("label", F.when(F.coalesce(usable, F.lit(False)), F.concat_ws(":", F.size("vector"), "label")))
    rows = rows.withColumn("same", F.when(F.col("label").isNotNull(), F.struct("label", F.xxhash64("vector").alias("h"), F.hash("vector").alias("g"))))
    groups = rows.where("same is not null").groupBy("same").agg(F.min("id").alias("rep"), F.count("*").alias("copies"), F.first("vector").alias("vector"))
    groups = written(groups.select("same", F.col("same.label").alias("label"), "rep", "copies", "vector"), "vectors")
    shards = groups.groupBy("label").agg(F.ceil(F.count("*") / SHARD).cast("int").alias("shards"))
    dealt = groups.join(shards, "label").withColumn("shard", F.pmod(F.xxhash64("rep"), F.col("shards")).cast("int"))
    packed = written(dealt.select("label", "shard", "rep", "copies", "vector").groupBy("label", "shard").applyInPandas(_pack, PACKED), "graphs")
    second = packed.select("label", *[F.col(c).alias(f"{c}2") for c in ("shard", "ids", "copies", "vectors")])
    looked_up = packed.join(second, "label").where("shard <= shard2").repartition("label", "shard", "shard2")
    found = written(looked_up.mapInPandas(_links(cosine, recall), "node long, links long, other long"), "embedding-links")
    roots = components(found.select("node", "other"))
    linked = found.groupBy("node").agg(F.sum("links").alias("links"))
    named = groups.select("same", "rep", "copies").join(linked.withColumnRenamed("node", "rep"), "rep", "left").join(roots.withColumnRenamed("node", "rep"), "rep", "left")
    named = named.select("same", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("root", "rep").alias("component_id"))
    out = rows.select("id", "same").join(named, "same", "left")
    component = F.coalesce("component_id", "id")
    return out.select(F.col("id").alias(id_column), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (F.col("id") == component).alias("kept"))
