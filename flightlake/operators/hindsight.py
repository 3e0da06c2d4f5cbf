"""How much of a feature's history had been delivered when it was needed.

A flight uses the earlier flights of its carrier, route or airport.  Whether
one of them was known depends on two orders at once: its date must be earlier,
and it must have been delivered by the later flight's cutoff.  Joining flights
to flights would pair each with all before it.  Instead deliveries are numbered
in time, and the deliveries up to any number are split into at most one block of
each power of two.  A running sum over the dates of every block then answers
all flights of a day together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The block of all flights, whenever delivered.
ANY_TIME = -1


def count_marks(marks: DataFrame, moments: DataFrame) -> DataFrame:
    """``at`` and ``upto``: for each distinct time of either table, how many distinct marks lie at or before it.

    Both tables have one timestamp column.  Times are counted within their day,
    and days are summed up, so no task sorts more than a day or the list of days.
    """
    times = marks.toDF("at").withColumn("mark", F.lit(1)).unionByName(moments.toDF("at").withColumn("mark", F.lit(0)))
    times = times.where(F.col("at").isNotNull()).groupBy("at").agg(F.max("mark").alias("mark")).withColumn("day", F.to_date("at"))
    days = times.groupBy("day").agg(F.sum("mark").alias("marks"))
    days = days.select("day", (F.sum("marks").over(Window.orderBy("day")) - F.col("marks")).alias("before"))
    within = times.withColumn("within", F.sum("mark").over(Window.partitionBy("day").orderBy("at")))
    return within.join(days, "day").select("at", (F.col("before") + F.col("within")).alias("upto"))


def _blocks(levels: int, block: Column, held: Column) -> Column:
    """The blocks that a row belongs to, with that of all times first."""
    of = lambda level: F.when(held(level), F.struct(F.lit(level).alias("level"), block(level).cast("long").alias("block")))
    parts = F.array(F.struct(F.lit(ANY_TIME).alias("level"), F.lit(0).cast("long").alias("block")), *[of(level) for level in range(levels)])
    return F.explode(F.filter(parts, lambda p: p.isNotNull()))


def known_history(flights: DataFrame, groups: list[tuple[str, tuple[str, ...]]], periods: list[str], levels: int) -> DataFrame:
    """Per group and period: ``flights``, ``records_used`` and ``records_known``.

    ``flights`` has ``flight_date``, ``labelled`` (whether its outcome counts as
    history), ``delivery`` (the number of the delivery that brought it, from 1;
    null if never told) and ``deliveries`` (how many had arrived by its cutoff),
    both below two to the power of ``levels``.  ``records_used`` counts labelled
    flights of the same keys on earlier dates, once for each later flight;
    ``records_known`` those among them that had been delivered.
    """
    tables = []
    for name, keys in groups:
        key = F.struct(F.lit(name).alias("feature_group"), *[F.col(k).alias(f"k{i}") for i, k in enumerate((*keys, keys[-1])[:2])]).alias("key")
        records = flights.where("labelled").groupBy(key, "flight_date", "delivery").agg(F.count("*").alias("records"))
        delivered = F.col("delivery").isNotNull()
        blocks = _blocks(levels, lambda level: F.shiftright(F.col("delivery") - 1, level), lambda _: delivered)
        records = records.select("key", "flight_date", blocks.alias("part"), "records", F.lit(0).cast("long").alias("flights"), *[F.lit(None).cast(flights.schema[p].dataType).alias(p) for p in periods])
        asks = flights.groupBy(key, "flight_date", "deliveries", *periods).agg(F.count("*").alias("flights"))
        blocks = _blocks(levels, lambda level: F.shiftright("deliveries", level) - 1, lambda level: F.shiftright("deliveries", level) % 2 == 1)
        asks = asks.select("key", "flight_date", blocks.alias("part"), F.lit(0).cast("long").alias("records"), "flights", *periods)
        tables += [records, asks]
    rows = tables[0]
    for table in tables[1:]:
        rows = rows.unionByName(table)
    earlier = Window.partitionBy("key", "part").orderBy(F.datediff("flight_date", F.lit("1970-01-01"))).rangeBetween(Window.unboundedPreceding, -1)
    uses = F.col("flights") * F.coalesce(F.sum("records").over(earlier), F.lit(0))
    rows = rows.withColumn("uses", uses).where("flights > 0")
    anytime = F.col("part.level") == ANY_TIME
    return rows.groupBy("key.feature_group", *periods).agg(
        F.sum(F.when(anytime, F.col("flights"))).alias("flights"),
        F.sum(F.when(anytime, F.col("uses"))).alias("records_used"),
        F.coalesce(F.sum(F.when(~anytime, F.col("uses"))), F.lit(0)).alias("records_known"),
    )
