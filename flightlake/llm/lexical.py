"""Ranked search for many queries at once, with bounds on what terms and pairs of terms can add.

Documents are indexed in blocks.  A block holds the documents of each query
term with the score that the term gives them, the largest such score, and for
pairs of its commonest terms the largest sum over the documents that hold both.
Two common terms rarely peak in the same document, so a bound that takes them as
a pair is lower than the sum of their own maxima.  A query leaves out documents,
and whole blocks, whose bound lies under the score that its best documents so
far demand.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from flightlake.llm.common import limit_batches, pieces, written

#: Common terms of a block whose pairs get a bound of their own.
PAIRED = 48
#: Bytes of query text that are searched for in one pass over the documents.
QUERY_BYTES = 16 << 20

#: ASCII letters and digits and all bytes of other characters make up terms; the rest parts them.
FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

INDEX = "ids array<long>, known array<boolean>, lengths array<long>, terms array<int>, counts array<int>, docs array<int>, uses array<int>"


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a text in UTF-8, in order, with only A to Z in lower case."""
    return text.translate(FOLD).split()


def _list(values: np.ndarray | pa.Array) -> pa.ListArray:
    """One row that holds all values."""
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values) if isinstance(values, np.ndarray) else values)


def index_block(ids: pa.Array, texts: list[bytes | None], vocabulary: dict[bytes, int]) -> pa.RecordBatch:
    """The documents of a block and, by term of the vocabulary, which hold it and how often."""
    lengths, found = np.zeros(len(texts), np.int64), []
    for place, text in enumerate(texts):
        words = terms_of(text or b"")
        lengths[place] = len(words)
        numbers = np.fromiter(map(vocabulary.get, words, repeat(-1)), np.int64, len(words))
        found.append(numbers[numbers >= 0] * len(texts) + place)
    cells, uses = np.unique(np.concatenate(found), return_counts=True)
    terms, counts = np.unique(cells // len(texts), return_counts=True)
    docs = (cells % len(texts)).astype(np.int32)
    columns = [ids.cast(pa.int64()).fill_null(0), ids.is_valid(), lengths, terms.astype(np.int32), counts.astype(np.int32), docs, uses.astype(np.int32)]
    return pa.RecordBatch.from_arrays([_list(c) for c in columns], names=["ids", "known", "lengths", "terms", "counts", "docs", "uses"])


class Block:
    """A block of documents with the scores that each term gives them."""

    def __init__(self, row: dict[str, np.ndarray], weights: np.ndarray, documents: int, length: int):
        self.ids, self.unknown = row["ids"], ~row["known"]
        norm = 100 - 50 + (50 * row["lengths"] * documents) // max(length, 1)
        terms, counts, docs, uses = row["terms"], row["counts"], row["docs"], row["uses"].astype(np.int64)
        scores = np.repeat(weights[terms], counts) * ((1_000_000_000 * uses) // (1000 * uses + 20 * norm[docs]))
        ends = np.cumsum(counts)
        self.postings = {t: (docs[b - n : b], scores[b - n : b]) for t, n, b in zip(terms.tolist(), counts.tolist(), ends.tolist())}
        self.most = {t: int(s.max()) for t, (_, s) in self.postings.items()}
        self.pairs = self.joint_maxima(terms[np.argsort(-counts, kind="stable")[:PAIRED]].tolist())

    def joint_maxima(self, common: list[int]) -> dict[tuple[int, int], int]:
        """For each two of the common terms, the most that both together, or either alone, give a document."""
        table = np.zeros((len(self.ids), len(common)), np.int64)
        for place, term in enumerate(common):
            docs, scores = self.postings[term]
            table[docs, place] = scores
        pairs = {}
        for place, term in enumerate(common):
            docs, scores = self.postings[term]
            others = table[docs]
            both = np.where(others > 0, others + scores[:, None], 0).max(axis=0).tolist()
            for other, joint in zip(common, both):
                pairs[term, other] = max(joint, self.most[term], self.most[other])
        return pairs

    def bounds(self, terms: list[int]) -> list[int]:
        """The most that the first 0, 1, 2 ... of the terms can give a document, neighbours taken alone or as a pair."""
        upto = [0]
        for place, term in enumerate(terms):
            bound = upto[-1] + self.most[term]
            if place and (joint := self.pairs.get((terms[place - 1], term))) is not None:
                bound = min(bound, upto[-2] + joint)
            upto.append(bound)
        return upto

    def matches(self, query: list[int], least: int, total: np.ndarray) -> np.ndarray:
        """Documents that may score ``least`` or more; ``total``, zero before, then holds their exact scores."""
        terms = sorted((t for t in query if t in self.postings), key=lambda t: (self.most[t], t))
        upto = self.bounds(terms)
        if not terms or upto[-1] < least:
            return np.empty(0, np.int64)
        # Documents with none but the terms before this place can't reach the score.
        needed = next(k for k in range(len(terms), -1, -1) if k == 0 or upto[k] < least)
        for term in terms[needed:]:
            docs, scores = self.postings[term]
            total[docs] += scores
        left = np.flatnonzero(total)
        for place in range(needed - 1, -1, -1):
            left = left[total[left] + upto[place + 1] >= least]
            docs, scores = self.postings[terms[place]]
            if len(left) * 16 < len(docs):
                at = np.minimum(np.searchsorted(docs, left), len(docs) - 1)
                total[left] += np.where(docs[at] == left, scores[at], 0)
            else:
                total[docs] += scores
        return left[total[left] >= max(least, 1)]


class Best:
    """The highest-scoring documents of one query so far; equal scores by id, unknown ids last."""

    def __init__(self, most: int):
        self.most = most
        self.scores, self.ids, self.unknown = np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, bool)

    @property
    def least(self) -> int:
        return int(self.scores[-1]) if len(self.scores) == self.most else 0

    def add(self, scores: np.ndarray, ids: np.ndarray, unknown: np.ndarray) -> None:
        scores, ids, unknown = (np.concatenate(p) for p in ((self.scores, scores), (self.ids, ids), (self.unknown, unknown)))
        order = np.lexsort((ids, unknown, -scores))[: self.most]
        self.scores, self.ids, self.unknown = scores[order], ids[order], unknown[order]


def search_blocks(blocks: Iterator[Block], queries: list[list[int]], most: int) -> list[Best]:
    """The best documents of each query over all blocks."""
    best = [Best(most) for _ in queries]
    for block in blocks:
        total = np.zeros(len(block.ids), np.int64)
        for query, top in zip(queries, best):
            found = block.matches(query, top.least, total)
            if len(found):
                top.add(total[found], block.ids[found], block.unknown[found])
            total[:] = 0
    return best


def query_blocks(items: DataFrame, item_column: str, text_column: str) -> Iterator[dict[object, set[bytes]]]:
    """The terms of each item, in blocks of a bounded size; rows that repeat an item add to its terms."""
    block: dict[object, set[bytes]] = {}
    held = 0
    for item, text in items.select(item_column, text_column).orderBy(item_column).toLocalIterator():
        if held > QUERY_BYTES and item not in block:
            yield block
            block, held = {}, 0
        words = terms_of((text or "").encode())
        block.setdefault(item, set()).update(words)
        held += len(text or "")
    yield block


def search(docs: DataFrame, items: DataFrame, most: int = 50, id_column: str = "doc_id", text_column: str = "text", item_column: str = "item_id", item_text_column: str = "text") -> DataFrame:
    """The ``most`` best documents for each item: the item's id, ``rank`` from 1, the document's id (a long) and ``score``.

    A term scores by its rarity and by its uses in the document against the
    document's length, in whole numbers, so reruns agree.  Each term of an item
    counts once.  Equal scores come by ascending id, null ids last.  Null and
    empty texts have no terms: such documents match nothing, such items have no
    rows.  Rows that repeat an item are one item with the terms of all; rows
    that repeat a document are documents of their own.  Other columns are ignored.

    Items are read in blocks of a bounded size, and each block takes one pass
    over all documents to index and one over the index to search it.
    """
    limit_batches(docs.sparkSession)
    found = [_search_block(docs, block, most, id_column, text_column, items.schema[item_column].dataType.simpleString()) for block in query_blocks(items, item_column, item_text_column)]
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result.select(F.col("item").alias(item_column), "rank", F.col("id").alias(id_column), "score")


def _search_block(docs: DataFrame, items: dict[object, set[bytes]], most: int, id_column: str, text_column: str, item_type: str) -> DataFrame:
    spark = docs.sparkSession
    vocabulary = {term: n for n, term in enumerate(sorted(set().union(*items.values())))}

    def to_index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in pieces(batch, "text"):
                yield index_block(piece.column("id"), piece.column("text").cast(pa.large_binary()).to_pylist(), vocabulary)

    index = written(docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text")).mapInArrow(to_index, INDEX), "index")
    size = index.select(F.explode("lengths").alias("n")).agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("length")).first()
    held = index.select(F.explode(F.arrays_zip("terms", "counts")).alias("t")).groupBy("t.terms").agg(F.sum("t.counts").alias("held"))
    weights = np.zeros(len(vocabulary), np.int64)
    for r in held.collect():
        weights[r["terms"]] = math.floor(1000 * math.log((2 * size["documents"] + 2) / (2 * r["held"] + 1)))
    queries = [sorted(vocabulary[t] for t in terms) for terms in items.values()]
    documents, length = size["documents"], size["length"]

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
        for batch in batches:
            for at in range(batch.num_rows):
                row = batch.slice(at, 1)
                yield Block({name: row.column(name).flatten().to_numpy(zero_copy_only=False) for name in row.schema.names}, weights, documents, length)

    def to_best(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = search_blocks(blocks(batches), queries, most)
        numbers = np.repeat(np.arange(len(best)), [len(b.scores) for b in best])
        ids, unknown, scores = (np.concatenate([getattr(b, name) for b in best]) if best else np.empty(0) for name in ("ids", "unknown", "scores"))
        yield pa.RecordBatch.from_arrays([pa.array(numbers, pa.int32()), pa.array(ids, pa.int64(), mask=unknown.astype(bool)), pa.array(scores, pa.int64())], names=["query", "id", "score"])

    rows = index.mapInArrow(to_best, "query int, id long, score long")
    order = [F.desc("score"), F.asc_nulls_last("id")]
    # First the best of each lot of documents, so that no task gets what all tasks found for an item.
    lot = F.pmod(F.xxhash64("id"), F.lit(64))
    for keys in (["query", "lot"], ["query"]):
        rows = rows.withColumn("lot", lot).withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col("rank") <= most)
    names = spark.createDataFrame([(n, item) for n, item in enumerate(items)], f"query int, item {item_type}")
    return written(rows.join(F.broadcast(names), "query").select("item", "rank", "id", "score"), "ranks")
