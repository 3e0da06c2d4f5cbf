"""Document quality by attention over passages.

Only whole documents carry labels, but what makes one poor often sits in a few
passages.  Every passage is encoded from its character pattern and from how
much of it repeats; gated attention, learned from the documents' labels, weighs
the passages, and the weighted sum of their encodings is scored.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.common import SAMPLE_BYTES, bounded_sample, fold, text_bytes, unused, with_results
from flightlake.llm.optimise import Adam, sigmoid

#: Bytes in a passage, at most.
PASSAGE = 400
#: Distances at which a passage is compared with itself.
LAGS = range(2, 26)
#: Kinds of bytes whose neighbourhoods are counted; 0 for the rest.
KINDS = ["aeiou", "bcdfghjklmnpqrstvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " ", "\n\r\t", ".", ",", "!?", "|", "#$%&*+=~^_\\", "'\"`", "()[]{}<>"]


def _kinds() -> np.ndarray:
    table = np.zeros(256, np.int64)
    for i, held in enumerate(KINDS, 1):
        table[[ord(c) for c in held]] = i
    table[128:192], table[192:] = 14, 15
    return table


KIND = _kinds()
FEATURES = 256 + len(LAGS)


def passages(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of texts that lie end to end, and the number of passages of each text."""
    sizes = np.diff(at)
    counts = -(-sizes // PASSAGE)
    owner = np.repeat(np.arange(len(sizes)), counts)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
    start = at[owner] + sizes[owner] * place // counts[owner]
    if not len(start):
        return np.empty((0, FEATURES), np.float32), counts
    length = np.diff(np.append(start, len(data)))
    kind = KIND[data]
    after = np.append(kind[1:], 5)
    after[at[1:][sizes > 0] - 1] = 5  # a text ends as before a space
    inside = np.repeat(np.arange(len(start)), length)
    pairs = np.bincount(inside << 8 | kind << 4 | after, minlength=len(start) << 8).reshape(-1, 256)
    since = (np.arange(len(data)) - np.repeat(at[:-1], sizes)).astype(np.int32)
    same = []
    for lag in LAGS:
        equal = np.zeros(len(data), np.uint8)
        if len(data) > lag:
            equal[lag:] = (data[lag:] == data[:-lag]) & (since[lag:] >= lag)
        same.append(np.add.reduceat(equal, start, dtype=np.int32))
    return (np.concatenate([pairs, np.stack(same, 1)], 1) / length[:, None]).astype(np.float32), counts


def _pool(weights: dict[str, np.ndarray], features: np.ndarray, starts: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Encodings, gates, attention and the weighted encoding and score of each document (none without passages)."""
    coded = np.tanh(features @ weights["code"] + weights["code_bias"])
    signal, gate = np.tanh(coded @ weights["signal"]), sigmoid(coded @ weights["gate"])
    attention = np.exp(np.clip((signal * gate) @ weights["attend"], -30, 30))
    attention = attention / np.repeat(np.add.reduceat(attention, starts), counts)
    pooled = np.add.reduceat(coded * attention[:, None], starts)
    return coded, signal, gate, attention, pooled, sigmoid(pooled @ weights["out"] + weights["bias"][0])


def train(features: np.ndarray, counts: np.ndarray, labels: np.ndarray, size: int = 16, epochs: int = 30, batch: int = 128, seed: int = 3) -> dict[str, np.ndarray]:
    """Fit the encoder, the attention and the score on documents with 0/1 ``labels``."""
    rng = np.random.default_rng(seed)
    normal = lambda *shape: (rng.standard_normal(shape) / np.sqrt(shape[0])).astype(np.float32)
    middle, spread = features.mean(0), features.std(0) + 0.01
    w = {"code": normal(features.shape[1], size), "code_bias": np.zeros(size, np.float32), "signal": normal(size, 8), "gate": normal(size, 8), "attend": normal(8), "out": normal(size), "bias": np.zeros(1, np.float32)}
    scaled = (features - middle) / spread
    adam = Adam(w, 0.003)
    ends = np.cumsum(counts)
    for _ in range(epochs):
        order = rng.permutation(len(counts))
        for a in range(0, len(order), batch):
            chosen = order[a : a + batch]
            n = counts[chosen]
            rows = np.concatenate([np.arange(ends[i] - counts[i], ends[i]) for i in chosen])
            x, starts = scaled[rows], np.cumsum(n) - n
            coded, signal, gate, attention, pooled, score = _pool(w, x, starts, n)
            error = (score - labels[chosen]).astype(np.float32) / len(chosen)
            wide = np.repeat(error[:, None] * w["out"], n, axis=0)
            lean = (coded * wide).sum(1)
            lean = attention * (lean - np.repeat(np.add.reduceat(attention * lean, starts), n))
            d_signal = lean[:, None] * w["attend"] * gate * (1 - signal * signal)
            d_gate = lean[:, None] * w["attend"] * signal * gate * (1 - gate)
            d_coded = (attention[:, None] * wide + d_signal @ w["signal"].T + d_gate @ w["gate"].T) * (1 - coded * coded)
            adam.step({"code": x.T @ d_coded + 1e-4 * w["code"], "code_bias": d_coded.sum(0), "signal": coded.T @ d_signal, "gate": coded.T @ d_gate, "attend": (signal * gate).T @ lean, "out": pooled.T @ error, "bias": error.sum(keepdims=True)})
    w["code_bias"] = w["code_bias"] - (middle / spread) @ w["code"]
    w["code"] = w["code"] / spread[:, None]
    return w


def scores(weights: dict[str, np.ndarray], features: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Scores of documents; those without passages have 0."""
    out = np.zeros(len(counts))
    held = counts > 0
    if held.any():
        out[held] = _pool(weights, features, (np.cumsum(counts) - counts)[held], counts[held])[-1]
    return out


def fitted(docs: DataFrame, labels: DataFrame, folds: int, held_out: int, per_label: int, id_column: str, text_column: str, label_column: str) -> dict[str, np.ndarray] | None:
    """Weights learned from about ``per_label`` texts of each label outside the held-out fold; none without both labels."""
    marks = labels.select(F.col(id_column).alias("id"), F.col(label_column).alias("label")).where("label in (0, 1)").where(fold("id", folds) != held_out)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text")).where("text <> ''").where(F.octet_length("text") <= SAMPLE_BYTES)
    sample = sorted((r.text, r.label) for r in rows.join(F.broadcast(bounded_sample(marks, "label", "id", per_label)), "id").select("text", "label").collect())
    marked = np.array([y for _, y in sample], np.float32)
    if len(set(marked.tolist())) < 2:
        return None
    texts = pa.array([t for t, _ in sample], pa.string())
    found = [passages(*text_bytes(texts[a : a + 50])) for a in range(0, len(texts), 50)]  # in turn, for the sake of memory
    return train(np.concatenate([f for f, _ in found]), np.concatenate([n for _, n in found]), marked)


def scorer(weights: dict[str, np.ndarray] | None) -> Callable[[pa.Array], list[pa.Array]]:
    """The scores of a column of texts."""
    return lambda texts: [pa.array(np.full(len(texts), 0.5) if weights is None else scores(weights, *passages(*text_bytes(texts))))]


def score_quality(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, per_label: int = 2000, threshold: float = 0.7, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> DataFrame:
    """One row per document: its id, ``held_out``, ``score`` (0 to 1) and ``predicted`` (1 from ``threshold`` on).

    The model learns from about ``per_label`` texts of each label outside the
    held-out fold.  Null and empty texts have score 0.  Without labels of both
    kinds every score is 0.5.  Repeated rows stay.
    """
    weights = fitted(docs, labels, folds, held_out, per_label, id_column, text_column, label_column)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), (fold(id_column, folds) == held_out).alias("held_out"))
    found = with_results(rows, "text", "score double", scorer(weights), 1 << 20, drop_text=True)
    return found.select(F.col("id").alias(id_column), "held_out", "score", (F.col("score") >= threshold).cast("int").alias("predicted"))


def keep_good(docs: DataFrame, labels: DataFrame, folds: int = 4, held_out: int = 2, per_label: int = 2000, threshold: float = 0.7, id_column: str = "doc_id", text_column: str = "text", label_column: str = "quality") -> DataFrame:
    """The rows of ``docs`` whose texts score at least ``threshold``; all of them if there was nothing to learn from."""
    weights = fitted(docs, labels, folds, held_out, per_label, id_column, text_column, label_column)
    if weights is None:
        return docs
    score = unused("score", docs)
    return with_results(docs, text_column, f"{score} double", scorer(weights), 1 << 20).where(F.col(score) >= threshold).select(*docs.columns)
