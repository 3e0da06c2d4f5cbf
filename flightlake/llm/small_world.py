"""Hierarchical navigable small-world graphs over unit vectors, searched for many queries at once."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Neighbours of a node in the upper layers; the lowest has twice as many.
NEIGHBOURS = 12
#: Nodes kept in view while a node looks for its neighbours.
BUILD_BEAM = 32
BATCH = 128


@dataclass
class Graph:
    """``layers[0]`` links all vectors, each further one about a twelfth of those below; -1 fills short rows."""

    vectors: np.ndarray
    layers: list[np.ndarray]
    entry: int


def _similar(vectors: np.ndarray, queries: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Cosines of each query with its own row of ``ids``; -2 where an id is missing."""
    found = np.matmul(vectors[ids], queries[:, :, None])[..., 0]
    found[ids < 0] = -2
    return found


def beam_search(vectors: np.ndarray, layer: np.ndarray, queries: np.ndarray, starts: np.ndarray, beam: int) -> tuple[np.ndarray, np.ndarray]:
    """For each query, the best ``beam`` nodes reached from its row of ``starts`` (no repeats in a row), best first."""
    count, each = len(queries), np.arange(len(queries))[:, None]
    seen = np.zeros((count, len(vectors) + 1), bool)  # the last column stands for missing ids
    seen[each, starts] = True
    ids = np.full((count, beam), -1)
    ids[:, : starts.shape[1]] = starts[:, :beam]
    near = _similar(vectors, queries, ids)
    done = ids < 0
    live = np.arange(count)
    while len(live):
        open_ = np.where(done[live], -3, near[live])
        best = open_.argmax(1)
        more = open_[np.arange(len(live)), best] > -2
        live, best = live[more], best[more]
        if not len(live):
            break
        done[live, best] = True
        nodes = layer[ids[live, best]]
        nodes = np.where(seen[live[:, None], nodes], -1, nodes)
        seen[live[:, None], nodes] = True
        all_ids = np.concatenate([ids[live], nodes], 1)
        all_near = np.concatenate([near[live], _similar(vectors, queries[live], nodes)], 1)
        all_done = np.concatenate([done[live], nodes < 0], 1)
        top = np.argpartition(-all_near, beam - 1, 1)[:, :beam]
        rows = np.arange(len(live))[:, None]
        ids[live], near[live], done[live] = all_ids[rows, top], all_near[rows, top], all_done[rows, top]
    order = np.argsort(-near, 1)
    return ids[each, order], near[each, order]


def _choose(vectors: np.ndarray, ids: np.ndarray, near: np.ndarray, most: int) -> np.ndarray:
    """Neighbours among candidates (best first): half of them lie in different directions, the rest are the nearest.

    The first half keeps groups of near copies connected to everything else.
    """
    held = vectors[ids]
    between = np.matmul(held, held.transpose(0, 2, 1))
    count, size = ids.shape
    taken = np.zeros((count, size), bool)
    closest = np.full((count, size), -2.0)  # of each candidate to those taken
    for i in range(size):
        new = (ids[:, i] >= 0) & (near[:, i] > closest[:, i]) & (taken.sum(1) < most // 2)
        taken[:, i] = new
        closest = np.where(new[:, None], np.maximum(closest, between[:, i]), closest)
    rank = np.where(ids < 0, 2 * size, np.where(taken, 0, size) + np.arange(size))
    chosen = np.argsort(rank, 1)[:, :most]
    return ids[np.arange(count)[:, None], chosen]


def _insert(vectors: np.ndarray, layer: np.ndarray, new: np.ndarray, starts: np.ndarray, any_old: bool) -> None:
    """Link the nodes ``new`` into a layer."""
    width = layer.shape[1]
    queries = vectors[new]
    mates = queries @ queries.T
    np.fill_diagonal(mates, -2)
    top = np.argsort(-mates, 1)[:, : min(width, len(new))]
    ids, near = new[top], np.take_along_axis(mates, top, 1)
    ids = np.where(near > -2, ids, -1)
    if any_old:
        found, close = beam_search(vectors, layer, queries, starts, BUILD_BEAM)
        ids, near = np.concatenate([ids, found], 1), np.concatenate([near, close], 1)
    order = np.argsort(-near, 1)
    chosen = _choose(vectors, np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1), width)
    layer[new, : chosen.shape[1]] = chosen
    # The other way round: neighbours weigh their old links against all that now point to them.
    source, target = np.repeat(new, chosen.shape[1]), chosen.ravel()
    source, target = source[target >= 0], target[target >= 0]
    order = np.lexsort((-np.einsum("ij,ij->i", vectors[source], vectors[target]), target))
    source, target = source[order], target[order]
    nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
    place = np.arange(len(target)) - np.repeat(first, counts)
    came = np.full((len(nodes), width), -1)
    fits = place < width
    came[np.repeat(np.arange(len(nodes)), counts)[fits], place[fits]] = source[fits]
    old = layer[nodes]
    came[(came[:, :, None] == old[:, None, :]).any(2)] = -1
    ids = np.concatenate([old, came], 1)
    near = _similar(vectors, vectors[nodes], ids)
    order = np.argsort(-near, 1)
    layer[nodes] = _choose(vectors, np.take_along_axis(ids, order, 1), np.take_along_axis(near, order, 1), width)


def build(vectors: np.ndarray, seed: int = 5) -> Graph:
    """A graph over unit vectors."""
    rng = np.random.default_rng(seed)
    height = np.floor(-np.log(rng.random(len(vectors))) / np.log(NEIGHBOURS)).astype(int)
    order = np.argsort(-height, kind="stable")
    entry, above, layers = int(order[0]), [], []
    for level in range(height.max(), -1, -1):
        layer = np.full((len(vectors), NEIGHBOURS * (1 if level else 2)), -1)
        members = order[: int((height >= level).sum())]
        at = 0
        while at < len(members):
            new = members[at : at + max(1, min(BATCH, at or 8))]
            starts = descend(Graph(vectors, [layer, *above], entry), vectors[new]) if at else np.empty((len(new), 0), int)
            _insert(vectors, layer, new, starts, at > 0)
            at += len(new)
        above = [layer, *above]
        layers = above
    layers[0] = with_way_in(layers[0])
    return Graph(vectors, layers, entry)


def with_way_in(layer: np.ndarray, room: int = 4) -> np.ndarray:
    """``layer`` with ``room`` more columns, in which nodes that nobody links to are linked from a neighbour."""
    extra = np.full((len(layer), room), -1)
    lonely = np.flatnonzero(np.bincount(layer[layer >= 0], minlength=len(layer)) == 0)
    used = np.zeros(len(layer), int)
    for node in lonely.tolist():
        near = layer[node][layer[node] >= 0]
        free = near[used[near] < room]
        if len(free):
            extra[free[-1], used[free[-1]]] = node  # the last are nearest, the first point in all directions
            used[free[-1]] += 1
    return np.concatenate([layer, extra], 1)


def descend(graph: Graph, queries: np.ndarray) -> np.ndarray:
    """The node from which each query enters the lowest layer."""
    starts = np.full((len(queries), 1), graph.entry)
    for layer in reversed(graph.layers[1:]):
        starts = beam_search(graph.vectors, layer, queries, starts, 2)[0][:, :1]
    return starts


def within(graph: Graph, queries: np.ndarray, least: float, beam: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (query, node) with a cosine of at least ``least`` that a search with this beam finds, query by query.

    What is near enough is followed on from neighbour to neighbour, so large
    groups of near copies are found whole.
    """
    for a in range(0, len(queries), BATCH):
        part = queries[a : a + BATCH]
        ids, near = beam_search(graph.vectors, graph.layers[0], part, descend(graph, part), beam)
        for i in np.flatnonzero(near[:, 0] >= least).tolist():
            found = ids[i][near[i] >= least]
            seen = np.zeros(len(graph.vectors) + 1, bool)
            seen[-1] = seen[found] = True
            reached, edge = [found], found
            while len(edge):
                edge = np.unique(graph.layers[0][edge])
                edge = edge[~seen[edge]]
                seen[edge] = True
                edge = edge[graph.vectors[edge] @ part[i] >= least]
                reached.append(edge)
            nodes = np.concatenate(reached)
            yield np.full(len(nodes), a + i), nodes


def beside(vectors: np.ndarray, least: float, count: int, rng: np.random.Generator) -> np.ndarray:
    """Queries that each have a cosine just above ``least`` with one of ``vectors``."""
    near = vectors[rng.integers(len(vectors), size=count)]
    aside = rng.standard_normal(near.shape).astype(near.dtype)
    aside -= np.einsum("ij,ij->i", aside, near)[:, None] * near
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-6)
    cosine = least + 0.02 * (1 - least)
    return (cosine * near + np.sqrt(1 - cosine**2) * aside).astype(near.dtype)


def linked_queries(graph: Graph, queries: np.ndarray, least: float, own: bool, wanted: int, rng: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    """At least ``wanted`` random queries that link to something, or all there are, with their true links."""
    order, kept, links = rng.permutation(len(queries)), [], []
    for at in range(0, len(order), BATCH):
        part = order[at : at + BATCH]
        near = queries[part] @ graph.vectors.T >= least
        if own:
            near[np.arange(len(part)), part] = False
        kept.append(part[near.any(1)])
        links.append(near[near.any(1)])
        if sum(map(len, kept)) >= wanted:
            break
    return queries[np.concatenate(kept)], np.concatenate(links)


def audited(graph: Graph, queries: np.ndarray, least: float, recall: float, own: bool = False, beam: int = 16, asked: int = 128, seed: int = 9) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``within``, with a beam doubled until queries find, on average, the share ``recall`` of their links.

    Two samples must each reach it: queries that do link to something, sought
    until there are enough, and made-up ones just near enough to a node.  Each
    query counts alike, so large groups don't hide lost single pairs.  With
    ``own``, the queries are the graph's vectors, and finding itself is no link.
    """
    rng = np.random.default_rng(seed)
    real = linked_queries(graph, queries, least, own, asked, rng)
    made = beside(graph.vectors, least, asked, rng)

    def found(beam: int, tests: np.ndarray, truth: np.ndarray) -> float:
        if not len(tests):
            return 1.0
        hits = np.zeros(len(tests))
        for query, nodes in within(graph, tests, least, beam):
            hits[query[0]] = truth[query[0], nodes].sum()
        return float((hits / np.maximum(truth.sum(1), 1)).mean())

    samples = [real, (made, made @ graph.vectors.T >= least)]
    while beam < len(graph.vectors) and any(found(beam, *sample) < recall for sample in samples):
        beam *= 2
    return within(graph, queries, least, min(beam, len(graph.vectors)))
