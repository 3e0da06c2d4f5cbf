"""Document fingerprints from content-defined chunks.

A gear hash runs over the bytes of a text, and chunks end where its top bits
are zero, so an insertion moves only the borders next to it.  The test is
stricter before a chunk has reached its normal length and looser after, which
keeps lengths close together.  A fingerprint is the set of chunk digests with
their lengths, and the likeness of two is the share of the first one's bytes
that lie in chunks of the second.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.llm.common import limit_batches, pieces, text_bytes

#: Chunk lengths in bytes.
SHORTEST, NORMAL, LONGEST = 16, 48, 256
#: Zero bits that end a chunk before and from its normal length.
STRICT, LOOSE = 7, 4
#: A random 32-bit value for every byte.
GEAR = np.random.default_rng(20).integers(0, 1 << 32, 256, np.uint32)


def gear_hashes(data: np.ndarray) -> np.ndarray:
    """At every byte, the 32-bit gear hash of the 32 bytes that end there."""
    out = GEAR[data]
    for k in range(5):  # windows of 2, 4, ... 32 bytes
        reach = 1 << k
        if len(out) > reach:
            before = out[:-reach] << np.uint32(reach)
            out[reach:] += before
    return out


def chunk_sets(texts: list[bytes]) -> list[dict[str, int]]:
    """For each text, the digests of its chunks and the bytes that each stands for."""
    if not any(texts):
        return [{} for _ in texts]
    whole = b"".join(texts)
    top = gear_hashes(np.frombuffer(whole, np.uint8))
    ends = np.flatnonzero(top < 1 << (32 - LOOSE))
    strict = (top[ends] < 1 << (32 - STRICT)).tolist()
    marks = ends.tolist()
    digest = xxhash.xxh64_hexdigest
    out, k, last, start = [], 0, len(marks), 0
    for text in texts:
        found: dict[str, int] = {}
        stop = start + len(text)
        # The hash may still reach into the text before; a border needs a full window of its own text.
        at, clear = start, start + 31
        while at < stop:
            low, normal, high = max(at + SHORTEST - 1, clear), at + NORMAL - 1, min(at + LONGEST, stop)
            while k < last and marks[k] < low:
                k += 1
            while k < last and marks[k] < normal and not strict[k]:
                k += 1
            end = marks[k] + 1 if k < last and marks[k] + 1 < high else high
            name = digest(whole[at:end])
            found[name] = found.get(name, 0) + end - at
            at = end
        out.append(found)
        start = stop
    return out


def likeness(one: dict[str, int], other: dict[str, int]) -> float:
    """Share of the bytes behind ``one`` whose chunks ``other`` has too; two empty sets are alike."""
    total = sum(one.values())
    if not total:
        return float(not other)
    return sum(min(n, other[d]) for d, n in one.items() if d in other) / total


def spelled(chunks: dict[str, int]) -> str:
    """A fingerprint as text: ``digest:bytes`` for every distinct chunk, in the order of the digests."""
    return " ".join(f"{d}:{n}" for d, n in sorted(chunks.items()))


def fingerprint_texts(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with each text column replaced by its fingerprint, and likenesses added.

    For text columns ``a, b, c`` the result has ``a_fingerprint``,
    ``b_fingerprint``, ``c_fingerprint``, ``near_b`` and ``near_c``: how much of
    ``a`` lies in chunks that ``b`` and ``c`` hold too, from 0 to 1.  Null texts
    count as empty; two empty texts are alike, and an empty one is unlike any
    other.  All other columns and repeated rows stay.
    """
    limit_batches(rows.sparkSession)
    kept = [c for c in rows.columns if c not in columns]
    held = rows.select(*[F.col(c).alias(f"k{i}") for i, c in enumerate(kept)], *[F.col(c).alias(f"t{i}") for i, c in enumerate(columns)])
    made = [f"{c}_fingerprint" for c in columns] + [f"near_{c}" for c in columns[1:]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "t0", 2 << 20):
                sets = []
                for i in range(len(columns)):
                    data, at = text_bytes(piece.column(f"t{i}"))
                    whole = data.tobytes()
                    sets.append(chunk_sets([whole[a:b] for a, b in zip(at[:-1].tolist(), at[1:].tolist())]))
                found = [pa.array([spelled(c) for c in s], pa.string()) for s in sets]
                near = [pa.array([likeness(a, b) for a, b in zip(sets[0], s)], pa.float64()) for s in sets[1:]]
                yield pa.RecordBatch.from_arrays([*piece.columns[: len(kept)], *found, *near], names=[*(f"k{i}" for i in range(len(kept))), *(f"m{i}" for i in range(len(made)))])

    types = [*(f"k{i} {held.schema[f'k{i}'].dataType.simpleString()}" for i in range(len(kept))), *(f"m{i} {'string' if i < len(columns) else 'double'}" for i in range(len(made)))]
    return held.mapInArrow(run, ", ".join(types)).toDF(*kept, *made)
