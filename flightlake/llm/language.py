"""Language identification with a bidirectional gated recurrent network over bytes.

Texts are cut into windows of bytes.  One recurrent layer reads each window
forwards, another backwards; their states together label every position with a
language, and a document's probabilities are the means over all its positions.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.llm.common import SAMPLE_BYTES, bounded_sample, fold, text_bytes, unused, with_results
from flightlake.llm.optimise import Adam, sigmoid

#: Bytes that the network reads at a time.
WINDOW = 64
#: Answer for texts without a letter.
UNKNOWN = "und"


@dataclass
class Network:
    """Weights: ``bytes`` holds what each byte adds to the gates, for either direction."""

    languages: list[str]
    weights: dict[str, np.ndarray]


def _read(weights: dict[str, np.ndarray], windows: np.ndarray, keep: bool = False) -> tuple[np.ndarray, list]:
    """States of both directions at every position of ``windows`` (position, window), and what training needs."""
    length, count = windows.shape
    size = weights["back"].shape[1]
    both = np.stack([windows, windows[::-1]], 1).astype(np.int64)
    both[:, 1] += 256
    state = np.zeros((2, count, size), np.float32)
    states, trace = np.empty((length, 2, count, size), np.float32), []
    for t in range(length):
        entry = weights["bytes"][both[t]]
        carried = state @ weights["back"]
        gates = sigmoid(entry[..., : 2 * size] + carried[..., : 2 * size])
        hold, reset = gates[..., :size], gates[..., size:]
        fresh = np.tanh(entry[..., 2 * size :] + reset * carried[..., 2 * size :])
        if keep:
            trace.append((state, carried, hold, reset, fresh))
        state = fresh + hold * (state - fresh)
        states[t] = state
    return states, [both, trace]


def _label(weights: dict[str, np.ndarray], states: np.ndarray) -> np.ndarray:
    """Language probabilities at every position."""
    scores = states[:, 0] @ weights["out"][0] + states[::-1, 1] @ weights["out"][1] + weights["bias"]
    scores = np.exp(scores - scores.max(-1, keepdims=True))
    return scores / scores.sum(-1, keepdims=True)


def _gradients(weights: dict[str, np.ndarray], windows: np.ndarray, answers: np.ndarray) -> dict[str, np.ndarray]:
    """Backpropagation through time of the mean cross-entropy over all positions."""
    states, (both, trace) = _read(weights, windows, keep=True)
    error = _label(weights, states)
    error[:, np.arange(len(answers)), answers] -= 1
    error /= error.shape[0] * error.shape[1]
    flat = error.reshape(-1, error.shape[-1])
    size = weights["back"].shape[1]
    found = {"bias": flat.sum(0), "out": np.stack([states[:, 0].reshape(-1, size).T @ flat, states[::-1, 1].reshape(-1, size).T @ flat])}
    into = np.stack([error @ weights["out"][0].T, (error @ weights["out"][1].T)[::-1]], 1)
    found["back"] = np.zeros_like(weights["back"])
    entries = np.empty((*both.shape, 3 * size), np.float32)
    after = np.zeros_like(into[0])
    for t in range(len(windows) - 1, -1, -1):
        state, carried, hold, reset, fresh = trace[t]
        d = into[t] + after
        d_fresh = d * (1 - hold) * (1 - fresh * fresh)
        d_hold = d * (state - fresh) * hold * (1 - hold)
        d_reset = d_fresh * carried[..., 2 * size :] * reset * (1 - reset)
        entries[t] = np.concatenate([d_hold, d_reset, d_fresh], -1)
        d_carried = np.concatenate([d_hold, d_reset, d_fresh * reset], -1)
        found["back"] += state.transpose(0, 2, 1) @ d_carried
        after = d * hold + d_carried @ weights["back"].transpose(0, 2, 1)
    order = np.argsort(both, axis=None, kind="stable")
    seen, first = np.unique(both.ravel()[order], return_index=True)
    found["bytes"] = np.zeros_like(weights["bytes"])
    found["bytes"][seen] = np.add.reduceat(entries.reshape(-1, 3 * size)[order], first)
    return found


def train(texts: list[str], languages: list[str], size: int = 12, steps: int = 400, batch: int = 192, seed: int = 7) -> Network:
    """Fit a network on windows drawn evenly from all languages and at random places of their texts."""
    names = sorted(set(languages))
    rng = np.random.default_rng(seed)
    by_name = [[t.encode() for t, x in zip(texts, languages) if x == name and t] for name in names]
    normal = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
    weights = {"bytes": normal(512, 3 * size, scale=0.3), "back": normal(2, size, 3 * size, scale=size**-0.5), "out": normal(2, size, len(names), scale=0.3), "bias": np.zeros(len(names), np.float32)}
    usable = [i for i, held in enumerate(by_name) if held]
    if len(usable) > 1:
        adam = Adam(weights, 0.01)
        for step in range(steps):
            answers = rng.choice(usable, batch)
            windows = np.full((WINDOW, batch), 32, np.uint8)
            for i, answer in enumerate(answers.tolist()):
                text = by_name[answer][rng.integers(len(by_name[answer]))]
                at = int(rng.integers(max(1, len(text) - WINDOW // 2)))
                cut = np.frombuffer(text[at : at + WINDOW], np.uint8)
                windows[: len(cut), i] = cut
            adam.step(_gradients(weights, windows, answers), scale=1 - 0.9 * step / steps)
    return Network(names, weights)


def probabilities(network: Network, data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """For texts end to end in ``data``, the mean of their positions' language probabilities."""
    sizes = np.diff(at)
    windows = -(-sizes // WINDOW)
    owner = np.repeat(np.arange(len(sizes)), windows)
    place = np.arange(len(owner)) - np.repeat(np.cumsum(windows) - windows, windows)
    start, stop = at[owner] + place * WINDOW, at[owner + 1]
    total = np.zeros((len(sizes), len(network.languages)))
    for a in range(0, len(owner), 2048):
        spots = start[a : a + 2048] + np.arange(WINDOW)[:, None]
        inside = spots < stop[a : a + 2048]
        found = _label(network.weights, _read(network.weights, np.where(inside, data[np.minimum(spots, len(data) - 1)], 32).astype(np.uint8))[0])
        np.add.at(total, owner[a : a + 2048], (found * inside[..., None]).sum(0))
    return total / np.maximum(sizes, 1)[:, None]


def fitted(docs: DataFrame, folds: int, held_out: int, per_language: int, id_column: str, text_column: str, language_column: str) -> Network:
    """A network trained on about ``per_language`` texts of each language outside the held-out fold."""
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), F.col(language_column).alias("language"))
    known = rows.where(F.octet_length("text") <= SAMPLE_BYTES).where(fold("id", folds) != held_out)
    sample = sorted((r.language, r.text) for r in bounded_sample(known, "language", "id", per_language).select("language", "text").collect())
    return train([t for _, t in sample], [x for x, _ in sample]) if sample else Network([UNKNOWN], {})


def labeller(network: Network) -> Callable[[pa.Array], list[pa.Array]]:
    """The likeliest language of each text of a column, and its probability."""

    def work(texts: pa.Array) -> list[pa.Array]:
        if not network.weights:
            return [pa.array([UNKNOWN] * len(texts), pa.string()), pa.array(np.zeros(len(texts)))]
        found = probabilities(network, *text_bytes(texts))
        return [pa.array([network.languages[i] for i in found.argmax(1).tolist()], pa.string()), pa.array(np.clip(found.max(1), 0, 1))]

    return work


def has_letter(text_column: str) -> Column:
    return F.coalesce(F.col(text_column).rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, folds: int = 3, held_out: int = 1, per_language: int = 300, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """One row per document: its id, ``held_out``, ``lang_pred`` and ``score``, the probability of that language.

    The network learns from about ``per_language`` texts of each language outside
    the held-out fold; predictions see texts alone.  Null texts and texts
    without a letter are ``und`` with score 0, and so is every text if there is
    nothing to learn from.  Repeated rows stay.
    """
    network = fitted(docs, folds, held_out, per_language, id_column, text_column, language_column)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"), (fold(id_column, folds) == held_out).alias("held_out"), has_letter(text_column).alias("lettered"))
    found = with_results(rows, "text", "lang_pred string, score double", labeller(network), drop_text=True)
    return found.select(F.col("id").alias(id_column), "held_out", F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"), F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"))


def keep_identified(docs: DataFrame, least: float = 0.35, folds: int = 3, held_out: int = 1, per_language: int = 300, id_column: str = "doc_id", text_column: str = "text", language_column: str = "lang") -> DataFrame:
    """The rows of ``docs`` with a letter in their text and a language whose probability is at least ``least``.

    All rows with a letter stay if there was nothing to learn from.
    """
    network = fitted(docs, folds, held_out, per_language, id_column, text_column, language_column)
    lettered = docs.where(has_letter(text_column))
    if not network.weights:
        return lettered
    language, score = unused("language", docs), unused("score", docs)
    return with_results(lettered, text_column, f"{language} string, {score} double", labeller(network)).where(F.col(score) >= least).select(*docs.columns)
