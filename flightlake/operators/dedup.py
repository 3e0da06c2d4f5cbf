"""One row per flight identity, with a total order that picks the survivor.

The survivor is chosen with a single ``min`` over a struct sort key.  That is
an ordinary aggregate, so Spark combines partial minimums map-side before the
shuffle: a hot identity never lands in one task as raw lines, unlike a
``row_number`` window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flightlake import functions as fx
from flightlake.schema import CURATED_COLUMNS, IDENTITY, LINE_VALUE_COLUMNS

# Values that may differ between lines of one identity, in output order.
VALUE_COLUMNS = [c for c in LINE_VALUE_COLUMNS if c not in IDENTITY]


def _nulls_last(cols: list[str]) -> list[Column]:
    """Sort-key fields that order each column ascending with NULLs last."""
    fields = []
    for i, c in enumerate(cols):
        fields.append(F.col(c).isNull().alias(f"_n{i}"))
        fields.append(F.col(c).alias(f"_v{i}"))
    return fields


def survivor_groups(lines: DataFrame, latest: bool = False, carry: list[str] | None = None,
                    accepted: Column | None = None, within: list[str] | None = None) -> DataFrame:
    """Per identity: the survivor struct ``_s`` (NULL when no line of the
    identity may survive), ``_lines`` (all lines) and ``_accepted`` (lines
    that may survive).  See pick_survivors for the order."""
    carry = carry or []
    micros = F.unix_micros(F.col("loaded_at").cast("timestamp"))
    first = (F.lit(0) - micros) if latest else micros
    key = F.struct(
        first.alias("_t"),
        *_nulls_last(VALUE_COLUMNS),
        *[F.col(c).alias(f"_c_{c}") for c in carry],
        F.col("load_id").alias("_load"),
    )
    ok = accepted if accepted is not None else F.lit(True)
    return lines.groupBy(*IDENTITY, *(within or [])).agg(
        F.min(F.when(ok, key)).alias("_s"),
        F.count(F.lit(1)).alias("_lines"),
        F.count_if(ok).alias("_accepted"),
    )


def survivor_value(name: str) -> Column:
    """A value column of the survivor struct, read from its sort key."""
    return F.col(f"_s._v{VALUE_COLUMNS.index(name)}")


def survivors_of(groups: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """The surviving line of every identity that has one."""
    carry = carry or []
    best = groups.filter(F.col("_s").isNotNull())
    return best.select(*IDENTITY, *[survivor_value(c).alias(c) for c in VALUE_COLUMNS], *[F.col(f"_s._c_{c}").alias(c) for c in carry])


def pick_survivors(lines: DataFrame, latest: bool = False, carry: list[str] | None = None,
                   accepted: Column | None = None, within: list[str] | None = None) -> DataFrame:
    """One line per identity: earliest (or latest) ``loaded_at``, then the
    smallest values column by column in output order, NULLs last, then the
    smallest ``carry`` columns, then the smallest ``load_id``.

    ``lines`` holds the identity, the typed values, ``loaded_at`` and
    ``load_id``.  ``carry`` names extra columns returned from the survivor.
    ``accepted`` optionally marks the lines that may survive; the others are
    ignored inside the aggregate rather than filtered out beforehand, so the
    parse that decides acceptance is not pushed below the aggregate's input
    and evaluated twice.  ``within`` names columns, such as that of the
    delivery, for each value of which a flight has a survivor of its own.
    """
    return survivors_of(survivor_groups(lines, latest, carry, accepted, within), carry)


def label_flights(flights: DataFrame) -> DataFrame:
    """Add is_delayed, year and month, returning curated columns in order."""
    labelled = flights.withColumns(
        {
            "is_delayed": fx.delay_label("arrival_delay_minutes", "cancelled", "diverted"),
            "year": F.year("flight_date").cast("int"),
            "month": F.month("flight_date").cast("int"),
        }
    )
    extra = [c for c in flights.columns if c not in CURATED_COLUMNS]
    return labelled.select(*CURATED_COLUMNS, *extra)


def curated_flights(lines: DataFrame, latest: bool = False, carry: list[str] | None = None,
                    accepted: Column | None = None) -> DataFrame:
    """Deduplicated, labelled curated flights from typed lines (all of them
    accepted, or those marked by ``accepted``)."""
    return label_flights(pick_survivors(lines, latest=latest, carry=carry, accepted=accepted))
