"""Lenient parsers for raw flight text, as native column expressions.

Every parser maps bad input to NULL with ``try_*`` functions guarded by a
pattern, so the expressions are safe under ANSI mode and stay inside
whole-stage code generation (no Python UDFs).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space trimmed from both ends of raw text: space, tab, line
# feed, vertical tab, form feed, carriage return.
WHITESPACE = " \t\n\x0b\x0c\r"
# A plain decimal: optional sign, digits, optional point with digits.
NUMBER_PATTERN = r"^[+-]?([0-9]+|[0-9]*\.[0-9]+)$"
# Missing-value tokens of the arrival delay, compared in lower case.
MISSING_TOKENS = ["", "nan", "none", "null"]
# Accepted date forms, tried in this order: pattern guard and parse format.
DATE_FORMS = [
    (r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$", "yyyy-M-d"),
    (r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}$", "yyyy/M/d"),
    (r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$", "M/d/yyyy"),
]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_whitespace(c) -> Column:
    """Remove leading and trailing white space, keeping inner characters."""
    return F.btrim(_col(c), F.lit(WHITESPACE))


def trimmed_or_null(c) -> Column:
    """Trimmed text, with empty text as NULL (flight numbers)."""
    t = strip_whitespace(c)
    return F.when(t != "", t)


def normalize_code(c) -> Column:
    """Carrier or airport code: trimmed, upper case, blank as NULL."""
    t = F.upper(strip_whitespace(c))
    return F.when(t != "", t)


def parse_number(c) -> Column:
    """The number in the trimmed text, or NULL when it is not a plain decimal."""
    t = strip_whitespace(c)
    return F.when(t.rlike(NUMBER_PATTERN), t.try_cast("double"))


def nonnegative_number(c) -> Column:
    """A number that is NULL when negative (distances)."""
    v = parse_number(c)
    return F.when(v >= 0, v)


def flag(c) -> Column:
    """0/1 flag: 1 when the text is a number other than zero, else 0."""
    v = parse_number(c)
    return F.when(v.isNotNull() & (v != 0), F.lit(1)).otherwise(F.lit(0))


def delay_outcome(c) -> Column:
    """Classify raw delay text as 'number', 'missing' or 'invalid'."""
    t = strip_whitespace(c)
    return (
        F.when(_col(c).isNull() | F.lower(t).isin(MISSING_TOKENS), F.lit("missing"))
        .when(t.rlike(NUMBER_PATTERN), F.lit("number"))
        .otherwise(F.lit("invalid"))
    )


def hhmm_minutes(c) -> Column:
    """Clock text such as ``830``, ``08:30`` or ``830.0`` to minutes after midnight.

    The text holds one to four digits, read as a number of hours and minutes;
    colons among them and a fraction of zeros don't count.  2400 is midnight,
    minute 0 of the same date.  Any other text, hour or minute gives NULL.
    """
    text = strip_whitespace(c)
    clock = F.when(text.rlike(r"^:*([0-9]:*){1,4}(\.0*)?$"), F.regexp_replace(text, r"\.0*$|:", "").cast("int"))
    hour, minute = F.floor(clock / 100), clock % 100
    return F.when((clock < 2400) & (minute < 60), hour * 60 + minute).when(clock == 2400, 0).cast("int")


def flight_date(c) -> Column:
    """Mixed-format date text to a date, trying ISO, year-first with slashes,
    then month-first; impossible dates and other text give NULL."""
    t = strip_whitespace(c)
    return F.coalesce(*[F.when(t.rlike(p), F.try_to_date(t, fmt)) for p, fmt in DATE_FORMS])


def minutes_to_hhmm(c) -> Column:
    """Minutes after midnight back to an HHMM integer (510 -> 830)."""
    m = _col(c)
    return (F.floor(m / 60) * 100 + m % 60).cast("int")


def minutes_label(c) -> Column:
    """Minutes after midnight as an 'HH:MM' label; NULL gives '?'."""
    m = _col(c)
    label = F.format_string("%02d:%02d", F.floor(m / 60).cast("int"), (m % 60).cast("int"))
    return F.when(m.isNull(), F.lit("?")).otherwise(label)
