"""Mixing sources of documents to target weights.

Every document has a hash-random key.  A source's documents in the order of
their keys are a fair random order, and its share of the mix is a run from the
start of that order, after whole passes where the share is more than the source
holds.  The end of the run is found with distributed prefix sums: words are
summed by ranges of keys, the range where the budget ends is split into finer
ranges, and so on, until few documents are left to be sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.llm.common import unused, written

#: Times that the range in which a budget ends is split into 256.
SPLITS = 3


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; null texts have none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``source``, ``source_size`` and ``target`` for summed sizes per source.

    Sources take ``weights`` in turn, by code point with null last, and divide
    ``share`` times all words by them.  No target exceeds ``most`` times its
    source; what is over goes to the others by weight.  That leaves the sources
    that fill up first, in the order of size over weight, at their limit and
    gives the others one common rate per weight.
    """
    if share > most:
        raise ValueError("the share of all words can't exceed the most that each source may give")
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    rows = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * float(most))
    by_fill = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before, after = by_fill.rowsBetween(Window.unboundedPreceding, -1), by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    total = F.sum("source_size").over(Window.partitionBy()) * float(share)
    rows = rows.withColumn("rate", (total - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(after))
    # The first source that doesn't fill up sets the rate for itself and all after it.
    stays_open = F.when(F.col("rate") * F.col("weight") < F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "rate"))
    open_rate = F.min(stays_open).over(Window.partitionBy())["rate"]
    return rows.select("source", "source_size", F.least("limit", F.coalesce(open_rate * F.col("weight"), "limit")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """One row per document: its id, ``source``, ``size`` in words, ``source_size``, ``target`` and ``taken``.

    ``taken`` counts the words that the mix takes from the document, repeats
    included.  The last document of a source is cut where the budget ends, so a
    source gives its target to the word.  Keys depend on ids alone, so reruns
    agree.  Null sources are one source; null texts have no words; rows that
    repeat an id share what is taken from them.
    """
    key = F.xxhash64(F.lit("mix"), F.col(id_column))
    sizes = written(docs.select(F.col(id_column).alias("id"), F.col(source_column).alias("source"), word_count(F.col(text_column)).alias("size"), key.alias("key")), "sizes")
    targets = written(source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most), "targets")
    budget = F.round("target").cast("long")
    cut = targets.where("source_size > 0").select("source", F.floor(budget / F.col("source_size")).alias("passes"), (budget % F.col("source_size")).alias("left"), F.lit(0).cast("long").alias("range"))
    ordered = F.col("key").bitwiseXOR(F.lit(-(1 << 63)))  # read as unsigned, keys now sort as they do signed
    rows = sizes.where("size > 0")
    for level in range(1, SPLITS + 1):
        of = F.shiftrightunsigned(ordered, 64 - 8 * level)
        sums = rows.select(F.col("source").alias("of"), of.alias("part"), "size").groupBy("of", "part").agg(F.sum("size").alias("words"))
        held = sums.join(cut, F.col("of").eqNullSafe(F.col("source")) & (F.shiftrightunsigned("part", 8) == F.col("range")))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("part"))
        held = held.withColumn("before", upto - F.col("words")).where("before <= left and left < before + words")
        cut = written(held.select("source", "passes", (F.col("left") - F.col("before")).alias("left"), F.col("part").alias("range")), "cut")
    last = rows.select(F.col("source").alias("of"), "key", F.shiftrightunsigned(ordered, 64 - 8 * SPLITS).alias("part"), "size").groupBy("of", "part", "key").agg(F.sum("size").alias("words"))
    last = last.join(cut, F.col("of").eqNullSafe(F.col("source")) & (F.col("part") == F.col("range")))
    upto = F.sum("words").over(Window.partitionBy("source").orderBy("key"))
    ends = last.withColumn("before", upto - F.col("words")).where("before <= left and left < before + words").select(F.col("source").alias("of"), "passes", F.col("key").alias("end"), (F.col("left") - F.col("before")).alias("part_words"), "words")
    bounds = written(targets.join(ends, F.col("source").eqNullSafe(F.col("of")), "left").drop("of").withColumnRenamed("source", "from"), "bounds")
    once_more = F.when(F.col("key") < F.col("end"), F.col("size")).when(F.col("key") == F.col("end"), F.floor(F.col("size") * F.col("part_words") / F.col("words"))).otherwise(0)
    taken = F.coalesce(F.col("passes") * F.col("size") + once_more, F.lit(0)).cast("long")
    return sizes.join(bounds, F.col("source").eqNullSafe(F.col("from"))).select(F.col("id").alias(id_column), "source", "size", "source_size", "target", taken.alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: float = 2.0, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """``docs`` as the mix has them: documents that are taken twice appear twice, others once or not at all.

    Documents stay whole: the one in which a source's budget ends is in if at
    least half of it is taken.
    """
    taken = mix_sources(docs, weights, share, most, id_column, text_column, source_column)
    copies = taken.groupBy(F.col(id_column).alias("id"), "source", "size").agg(F.max("taken").alias("taken")).where("size > 0")
    copies = copies.select("id", "source", "size", F.round(F.col("taken") / F.col("size")).cast("int").alias("copies")).where("copies > 0")
    # Rows that share an id are told apart by source and size.
    held, wanted = docs.alias("held"), copies.alias("wanted")
    same = F.col(f"held.{id_column}").eqNullSafe(F.col("wanted.id")) & F.col(f"held.{source_column}").eqNullSafe(F.col("wanted.source")) & (word_count(F.col(f"held.{text_column}")) == F.col("wanted.size"))
    again = F.explode(F.array_repeat(F.lit(0), F.col("wanted.copies"))).alias(unused("again", docs))
    return held.join(wanted, same).select(*[F.col(f"held.`{c}`") for c in docs.columns], again).select(*[F.col(f"`{c}`") for c in docs.columns])
