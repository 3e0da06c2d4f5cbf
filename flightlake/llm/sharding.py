"""Shards of even size that keep documents with equal texts together.

Balanced label propagation: the shard of a document is its label.  In each
round linked documents look at where the others of their group are and move to
the shard that holds most of it, as far as that shard's quota has room.
Documents without links then fill up what the shards have left.

A group may hold a large part of the corpus, so its documents are dealt into
lots that move as one.  No lot exceeds about a thousandth of a shard, no join
meets a hot key, and a group that is larger than a shard is cut into few parts.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlake.llm.common import written

#: Lots that a shard of one single group would have, about.
LOTS = 1000
#: Ranges of hashes whose sums the driver sees to even out loads and to keep quotas.
BINS = 1 << 14
#: Share by which linked documents may exceed an even shard, so that full shards can still exchange them.
SLACK = 0.005
#: Rounds after which labels stay as they are; most groups meet in the first.
ROUNDS = 12


def _bin(*columns: str) -> Column:
    return F.pmod(F.xxhash64(F.lit("bin"), *columns), F.lit(BINS)).cast("int")


def _pick(values: list, of: Column) -> Column:
    """The value for a shard, from a short list."""
    return F.element_at(F.array(*[F.lit(v) for v in values]), of + 1)


def level(units: DataFrame, loads: list[int]) -> DataFrame:
    """``units`` with a ``shard``, dealt in bins of hashes, the largest first, each to the shard with the least so far."""
    sums = units.groupBy(_bin("group", "lot").alias("bin")).agg(F.sum("bytes").alias("bytes")).collect()  # BINS rows at most
    heap = [(load, shard) for shard, load in enumerate(loads)]
    heapq.heapify(heap)
    placed = []
    for row in sorted(sums, key=lambda r: (-r["bytes"], r["bin"])):
        load, shard = heap[0]
        placed.append((row["bin"], shard))
        heapq.heapreplace(heap, (load + row["bytes"], shard))
    table = units.sparkSession.createDataFrame(placed, "bin int, shard int")
    return units.withColumn("bin", _bin("group", "lot")).join(F.broadcast(table), "bin").drop("bin")


def loads_of(units: DataFrame, shards: int) -> list[int]:
    """Bytes in each shard."""
    held = {r["shard"]: r["bytes"] for r in units.groupBy("shard").agg(F.sum("bytes").alias("bytes")).collect()}
    return [held.get(s, 0) for s in range(shards)]


def propagate(units: DataFrame, shards: int, quota: float, rounds: int = ROUNDS) -> DataFrame:
    """Move linked units (``group``, ``lot``, ``bytes``, ``shard``) to the shard that holds most of their group.

    Ties go by a hash of group and shard, so that two documents don't swap
    places.  A shard takes ranges of hashes of the units that want to come while
    they fit its quota.  One that can take none of them is closed, and groups
    turn to their next best.
    """
    closed: set[int] = set()
    for _ in range(rounds):
        room = [0.0 if s in closed else quota - load for s, load in enumerate(loads_of(units, shards))]
        pull = units.groupBy("group", "shard").agg(F.sum("bytes").alias("pull")).withColumn("vote", F.struct("pull", F.xxhash64("group", "shard"), "shard"))
        best = pull.where(_pick(room, F.col("shard")) > 0).groupBy("group").agg(F.max("vote").alias("best"))
        wishes = pull.join(best, "group").where("best > vote").select("group", "shard", F.col("best.shard").alias("to"))
        wanting = units.join(wishes, ["group", "shard"], "left").withColumn("bin", _bin("group", "lot"))
        asked = wanting.where("to is not null").groupBy("to", F.expr("bin div 16").alias("range")).agg(F.sum("bytes").alias("bytes")).collect()  # a bounded number for each shard
        taken = []
        for row in sorted(asked, key=lambda r: (r["to"], r["range"])):
            if row["bytes"] <= room[row["to"]]:
                room[row["to"]] -= row["bytes"]
                taken.append((row["to"], row["range"]))
        full = {r["to"] for r in asked} - {to for to, _ in taken}
        closed |= full
        if taken:
            may = F.broadcast(units.sparkSession.createDataFrame(taken, "to int, range long").withColumn("goes", F.lit(True)))
            moved = wanting.withColumn("range", F.expr("bin div 16")).join(may, ["to", "range"], "left")
            units = written(moved.select("group", "lot", "bytes", F.when(F.col("goes"), F.col("to")).otherwise(F.col("shard")).alias("shard")), "labels")
        elif not full:
            break
    return units


def place_documents(docs: DataFrame, shards: int, id_column: str, text_column: str) -> DataFrame:
    """``id``, ``size``, ``text_crc32``, ``key`` and ``shard`` of every document; ``key`` hashes its id and text."""
    text = F.coalesce(F.col(text_column), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_column).alias("id"), (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("group"))
    rows = written(rows.withColumn("key", F.xxhash64("id", "group")), "documents")
    whole = rows.agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).first()
    share = max((whole["bytes"] or 0) / shards, 1.0)
    groups = rows.groupBy("group").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows")).where("rows > 1")
    lots = F.greatest(F.ceil(F.col("bytes") * (LOTS / share)), F.ceil(F.col("rows") * (LOTS * shards / max(whole["rows"], 1))))
    groups = written(groups.select("group", lots.alias("lots")), "groups")
    # Groups of more than one lot are few: each holds over a thousandth of a shard.
    large = F.broadcast(groups.where("lots > 1"))
    rows = rows.join(large, "group", "left").withColumn("lot", F.when(F.col("lots") > 1, F.pmod("key", "lots")).otherwise(F.col("key"))).drop("lots")
    units = written(rows.groupBy("group", "lot").agg(F.sum("size").alias("bytes")), "units")
    linked = written(level(units.join(groups, "group", "left_semi"), [0] * shards), "labels")
    linked = propagate(linked, shards, share * (1 + SLACK))
    alone = level(units.join(groups, "group", "left_anti"), loads_of(linked, shards))
    return rows.join(linked.unionByName(alone).drop("bytes"), ["group", "lot"]).select("id", "size", "text_crc32", "key", "shard")


def shard_documents(docs: DataFrame, shards: int = 8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its id, ``size`` in bytes plus one, ``text_crc32``, ``shard`` and ``slot``.

    Shards hold nearly equal sizes.  Documents with equal texts share a shard
    unless it has no room for all of them.  ``slot`` numbers the documents of a
    shard from 0 without gaps.  Null texts count as empty; null and repeated ids
    keep their rows, and other columns are ignored.  Reruns agree but for rows
    that are equal in both id and text, which may swap slots.
    """
    rows = written(place_documents(docs, shards, id_column, text_column), "placed").withColumn("part", F.shiftrightunsigned("key", 52))
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))  # 4,096 rows a shard at most
    before = F.sum("n").over(Window.partitionBy("shard").orderBy("part")) - F.col("n")
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("key", "id")) - 1
    numbered = rows.withColumn("within", within).join(F.broadcast(counts.withColumn("before", before).drop("n")), ["shard", "part"])
    return numbered.select(F.col("id").alias(id_column), "size", "text_crc32", "shard", (F.col("before") + F.col("within")).cast("long").alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int = 8, id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write all columns of ``docs`` to a new folder, one subfolder ``shard_number=N`` for each shard."""
    placed = place_documents(docs, shards, id_column, text_column).select(F.col("key").alias("key_of_row"), F.col("shard").alias("shard_number")).distinct()
    key = F.xxhash64(F.col(id_column), F.xxhash64(F.coalesce(F.col(text_column), F.lit("")).cast("binary")))
    docs.withColumn("key_of_row", key).join(placed, "key_of_row").drop("key_of_row").write.partitionBy("shard_number").parquet(path)
