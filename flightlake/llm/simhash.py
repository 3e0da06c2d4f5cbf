"""Near-duplicate documents by SimHash fingerprints.

Fingerprints are compared through their segments' bit counts.  Cut into 32
segments of two bits, a fingerprint becomes a point of 32 small counts, and
the Manhattan distance of two points is never more than the number of bits in
which the fingerprints differ.  Points within distance d are found by a grid
join: the counts are laid in d + 4 groups, of which at least four must agree, so
every choice of four groups is a grid whose cells hold all near pairs.  Pairs
from a cell are then compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake.llm.common import limit_batches, pieces, segment_sums, text_bytes, written
from flightlake.llm.components import components

#: A-Z to a-z, as a byte table.
LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
#: Cells with more fingerprints than this link them through shared neighbours instead of pair by pair.
PAIRED = 64


def fingerprint(text: bytes, shingle: int) -> np.ndarray:
    """64-bit hashes of the word shingles of a lower-cased text, repeats included."""
    words = text.split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    last = ends[min(shingle, len(words)) - 1 :].tolist()
    first = [0, *(ends[: len(last) - 1] + 1).tolist()]
    digest = xxhash.xxh64_intdigest
    return np.array([digest(joined[a:b], 42) for a, b in zip(first, last)], np.uint64)


def fingerprints(docs: DataFrame, shingle: int, id_column: str, text_column: str) -> DataFrame:
    """``id`` and ``fingerprint`` (a long) of every row; texts without words have fingerprint zero."""
    limit_batches(docs.sparkSession)
    rows = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, most=1 << 20):
                data, at = text_bytes(piece.column("text"))
                whole = data.tobytes().translate(LOWER)
                hashes = [fingerprint(whole[a:b], shingle) for a, b in zip(at[:-1].tolist(), at[1:].tolist())]
                sizes = np.array([len(h) for h in hashes], np.int64)
                bits = np.unpackbits(np.concatenate(hashes).astype(">u8").view(np.uint8)).reshape(-1, 64)
                counts = segment_sums(bits, np.cumsum(sizes) - sizes, sizes)
                marks = np.packbits(counts * 2 > sizes[:, None], axis=1).view(">u8").astype(np.uint64).ravel()
                yield pa.RecordBatch.from_arrays([piece.column("id"), pa.array(marks.view(np.int64))], names=["id", "fingerprint"])

    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, fingerprint long")


def segment_counts(mark: Column) -> Column:
    """The 32 counts of set bits in two-bit segments, packed into a long, two bits each."""
    odd = F.lit(0x5555555555555555)
    low, high = mark.bitwiseAND(odd), F.shiftrightunsigned(mark, 1).bitwiseAND(odd)
    return F.shiftleft(low.bitwiseAND(high), 1).bitwiseOR(low.bitwiseXOR(high))


def manhattan(a: Column, b: Column) -> Column:
    """Sum of differences of packed segment counts."""
    terms = [F.abs(F.shiftrightunsigned(a, 2 * i).bitwiseAND(F.lit(3)) - F.shiftrightunsigned(b, 2 * i).bitwiseAND(F.lit(3))) for i in range(32)]
    total = terms[0]
    for term in terms[1:]:
        total = total + term
    return total


def near_fingerprints(marks: DataFrame, distance: int) -> DataFrame:
    """Links (``node``, ``other``) that connect all distinct ``fingerprint`` values within ``distance`` bits."""
    groups = distance + 4
    bounds = [round(32 * g / groups) for g in range(groups + 1)]
    masks = [sum(3 << 2 * i for i in range(a, b)) for a, b in zip(bounds, bounds[1:])]
    signed = lambda x: x - (1 << 64) if x >= 1 << 63 else x
    grids = [signed(sum(masks[g] for g in chosen)) for chosen in combinations(range(groups), 4)]
    point = segment_counts(F.col("fingerprint"))
    cells = marks.select("fingerprint", F.posexplode(F.array(*[point.bitwiseAND(F.lit(g)) for g in grids])).alias("grid", "cell"))
    busy = cells.groupBy("grid", "cell").count().where("count > 1")
    cells = written(cells.join(busy, ["grid", "cell"]), "cells")
    few = cells.where(F.col("count") <= PAIRED).select("grid", "cell", "fingerprint")
    a, b = few.withColumnRenamed("fingerprint", "node"), few.withColumnRenamed("fingerprint", "other")
    pairs = a.join(b, ["grid", "cell"]).where("node < other")
    pairs = pairs.where(manhattan(segment_counts(F.col("node")), segment_counts(F.col("other"))) <= distance)
    pairs = pairs.where(F.bit_count(F.col("node").bitwiseXOR(F.col("other"))) <= distance).select("node", "other")
    return pairs.union(shared_neighbours(cells.where(F.col("count") > PAIRED).select("fingerprint").distinct(), distance))


def shared_neighbours(marks: DataFrame, distance: int) -> DataFrame:
    """Links that connect ``marks`` within ``distance`` bits, without forming all pairs.

    Two values differ in at most d bits just when some value lies within
    d // 2 bits of one and d - d // 2 bits of the other.  Each value is sent to all
    those near it, and what meets there is linked to the smallest that came.
    """
    near, far = distance // 2, distance - distance // 2
    single = [1 << i if i < 63 else -(1 << 63) for i in range(64)]
    flips = {0: 0}
    for k in range(1, far + 1):
        for chosen in combinations(single, k):
            value = 0
            for bit in chosen:
                value ^= bit
            flips[value] = k
    spread = marks.select("fingerprint", F.explode(F.array(*[F.struct(F.lit(v).cast("long").alias("flip"), F.lit(k).alias("bits")) for v, k in flips.items()])).alias("f"))
    spread = spread.select(F.col("fingerprint").bitwiseXOR(F.col("f.flip")).alias("meet"), "fingerprint", F.col("f.bits").alias("bits"))
    if near == far:
        low = spread.groupBy("meet").agg(F.min("fingerprint").alias("other"), F.count("*").alias("n")).where("n > 1").drop("n")
        return spread.join(low, "meet").where("fingerprint <> other").select(F.col("fingerprint").alias("node"), "other")
    # An odd distance: what lies within the shorter reach links to the smallest of the longer reach, and the reverse.
    low = spread.groupBy("meet").agg(F.min("fingerprint").alias("any"), F.min(F.when(F.col("bits") <= near, F.col("fingerprint"))).alias("close")).where("close is not null")
    return spread.join(low, "meet").select(F.col("fingerprint").alias("node"), F.when(F.col("bits") <= near, F.col("any")).otherwise(F.col("close")).alias("other")).where("node <> other")


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``fingerprint`` (16 hex digits) and ``component_id``.

    A document's component holds all it reaches through fingerprints that differ
    in at most ``distance`` bits; its id is the smallest document id in it.  Null
    and empty texts have fingerprint zero and are linked like any other.  Rows
    with a null id get their component's smallest id, or null if it has none.
    Repeated rows stay.  An empty table gives an empty result.
    """
    marked = written(fingerprints(docs, shingle, id_column, text_column), "fingerprints")
    marks = marked.groupBy("fingerprint").agg(F.min("id").alias("first"))
    roots = components(near_fingerprints(marks.select("fingerprint"), distance))
    rooted = marks.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    firsts = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.join(firsts, "root").select("fingerprint", "component_id")
    return marked.join(named, "fingerprint").select(F.col("id").alias(id_column), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each(docs: DataFrame, shingle: int = 3, distance: int = 2, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` with one document of each component, the one with the smallest id.

    Rows that share an id count as one document and stay or go together; rows
    with a null id stay.
    """
    found = near_duplicates(docs, shingle, distance, id_column, text_column)
    gone = found.where(F.col(id_column) != F.col("component_id")).select(id_column).distinct()
    return docs.join(gone, id_column, "left_anti").select(*docs.columns)
