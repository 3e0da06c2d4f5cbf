"""Training-row selection: eligibility, a seeded exact cap and the
chronological split by distinct dates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from flightlake.schema import IDENTITY


class SplitError(ValueError):
    """The rows cannot be split chronologically."""


def eligible_rows(features: DataFrame) -> DataFrame:
    """Flights that can train a model: completed (not cancelled or diverted) and labelled."""
    return features.filter((F.col("cancelled") == 0) & (F.col("diverted") == 0) & F.col("is_delayed").isNotNull())


def split_sizes(n_dates: int, validation_fraction: float = 0.15, test_fraction: float = 0.15) -> tuple[int, int, int]:
    """Dates per split: validation and test get max(1, round-half-even(n x fraction))."""
    if n_dates < 3:
        raise SplitError(f"need at least 3 distinct dates to split, got {n_dates}")
    n_val = max(1, round(n_dates * validation_fraction))
    n_test = max(1, round(n_dates * test_fraction))
    n_train = n_dates - n_val - n_test
    if n_train <= 0:
        raise SplitError(f"no training dates remain from {n_dates} dates")
    return n_train, n_val, n_test


def split_boundaries(rows: DataFrame, validation_fraction: float = 0.15, test_fraction: float = 0.15) -> dict:
    """The first validation date and first test date.

    Only the distinct-date count and the latest ``n_val + n_test`` dates reach
    the driver; both are bounded by the calendar, not by the row count.
    """
    dates = rows.select("flight_date").filter(F.col("flight_date").isNotNull()).distinct()
    n = dates.count()
    n_train, n_val, n_test = split_sizes(n, validation_fraction, test_fraction)
    latest = [r[0] for r in dates.orderBy(F.desc("flight_date")).limit(n_val + n_test).collect()]
    return {
        "dates": n,
        "train_dates": n_train,
        "validation_dates": n_val,
        "test_dates": n_test,
        "validation_start": latest[-1],
        "test_start": latest[n_test - 1],
    }


def assign_split(rows: DataFrame, bounds: dict) -> DataFrame:
    """Add ``split`` from the boundary dates: a projection, no join or shuffle."""
    d = F.col("flight_date")
    split = (
        F.when(d >= F.lit(bounds["test_start"]), F.lit("test"))
        .when(d >= F.lit(bounds["validation_start"]), F.lit("validation"))
        .otherwise(F.lit("train"))
    )
    return rows.withColumn("split", split)


def chronological_split(rows: DataFrame, validation_fraction: float = 0.15, test_fraction: float = 0.15) -> tuple[DataFrame, dict]:
    """Rows with a ``split`` column, and the boundaries used."""
    bounds = split_boundaries(rows, validation_fraction, test_fraction)
    return assign_split(rows, bounds), bounds


def split_summary(split_rows: DataFrame) -> DataFrame:
    """Per split: first and last date, distinct dates and rows."""
    return split_rows.groupBy("split").agg(
        F.min("flight_date").alias("first_date"),
        F.max("flight_date").alias("last_date"),
        F.countDistinct("flight_date").alias("dates"),
        F.count(F.lit(1)).alias("rows"),
    )


def seeded_key(seed: int, columns: list[str] = IDENTITY) -> F.Column:
    """A repeatable pseudo-random 64-bit draw per row from its identity and the seed."""
    return F.xxhash64(*[F.col(c) for c in columns], F.lit(seed))


def cap_rows(rows: DataFrame, max_rows: int, seed: int = 42, columns: list[str] = IDENTITY) -> tuple[DataFrame, int]:
    """Exactly ``max_rows`` rows chosen by a seeded draw (all rows when the cap
    is <= 0 or not exceeded), ordered by date; also returns the input count.

    The draw keeps the rows with the smallest seeded hashes.  Instead of a
    global top-k (every task would ship ``max_rows`` rows to one task), an
    approximate quantile of the hash gives a threshold that keeps slightly
    more than ``max_rows`` candidates; the exact top-k then runs on that small
    candidate set.  The threshold is widened until enough candidates remain.
    """
    total = rows.count()
    if max_rows <= 0 or total <= max_rows:
        return rows.orderBy("flight_date"), total
    keyed = rows.withColumn("_draw", seeded_key(seed, columns))
    share = min(1.0, max_rows / total * 1.02 + 1e-4)
    tie = [F.asc_nulls_last(c) for c in columns]
    while True:
        cut = keyed.agg(F.percentile_approx("_draw", share, 100000)).first()[0]
        candidates = keyed.filter(F.col("_draw") <= F.lit(cut))
        if share >= 1.0 or candidates.count() >= max_rows:
            break
        share = min(1.0, share * 1.5)
    chosen = candidates.orderBy(F.asc("_draw"), *tie).limit(max_rows)
    return chosen.drop("_draw").orderBy("flight_date", *tie), total
