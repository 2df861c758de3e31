"""Scalar column expressions.

Timestamps arrive as text, ``YYYY-MM-DD HH:MM:SS +HHMM``: the local wall clock of the
sample plus that moment's UTC offset. A sample's day is its own local day, so every
date and duration here is taken from the text, never through a time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Longest leading number of a text value: optional white space, sign, digits with an
# optional point (or a point and digits), optional exponent. ASCII digits only.
NUMBER_PREFIX = r"^\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)"
# A value that is wholly a number, with optional surrounding white space.
WHOLE_NUMBER = r"^\s*[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\s*\z"
WALL_CLOCK_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"

# Numbers of up to 15 integer digits are summed exactly, with 18 fractional digits; the
# sum has room for 100,000 of the largest. Others are summed as doubles beside them.
EXACT = "decimal(33,18)"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def local_date(start_raw="start_raw") -> Column:
    """Local calendar day: the first 10 characters as a ``yyyy-MM-dd`` date, else NULL.

    No time-zone conversion: ``2026-06-19 01:00:00 +0300`` is 2026-06-19 in any session zone.
    """
    return F.try_to_date(F.substring(_col(start_raw), 1, 10), "yyyy-MM-dd")


def wall_clock(raw) -> Column:
    """The first 19 characters as a ``timestamp_ntz`` (offset dropped), NULL if not valid."""
    head = F.substring(_col(raw), 1, 19)
    return F.when(head.rlike(WALL_CLOCK_SHAPE), head.try_cast("timestamp_ntz"))


def seconds_between(start_raw, end_raw) -> Column:
    """Wall-clock seconds from start to end, ignoring both offsets; negatives are kept."""
    return F.timestamp_diff("SECOND", wall_clock(start_raw), wall_clock(end_raw))


def _number_prefix(value) -> Column:
    return F.regexp_extract(_col(value), NUMBER_PREFIX, 1)


def lenient_number(value="value") -> Column:
    """Number read leniently from mixed text; never fails.

    NULL stays NULL; otherwise the longest leading number, or 0.0 when there is none
    (``12abc`` -> 12.0, ``abc`` and ``''`` -> 0.0, ``1e3`` -> 1000.0).
    """
    v = _col(value)
    return F.when(v.isNotNull(), F.coalesce(_number_prefix(v).try_cast("double"), F.lit(0.0)))


def whole_number(text) -> Column:
    """Text that is wholly a number as a double; NULL when missing, empty or anything else."""
    return F.when(_col(text).rlike(WHOLE_NUMBER), F.trim(_col(text)).try_cast("double"))


def exact_sum(number) -> Column:
    """Aggregate: the total of a numeric text or double column, as a struct.

    ``exact`` is the decimal sum of the numbers that fit it, ``rest`` the double sum of the
    larger ones; each is NULL without such numbers. ``total_double`` and ``total_rounded``
    read the struct, ``sum_totals`` adds several up.
    """
    exact = _col(number).try_cast(EXACT)
    return F.struct(F.sum(exact).alias("exact"),
                    F.sum(F.when(exact.isNull(), _col(number).try_cast("double"))).alias("rest"))


def lenient_sum(value="value") -> Column:
    """``exact_sum`` of the lenient numbers in a text column (text without a number: 0)."""
    prefix = _number_prefix(value)
    return exact_sum(F.when(prefix == "", F.lit("0")).otherwise(prefix))


def sum_totals(total, where: Column | None = None, over=None) -> Column:
    """Sum of totals, over those rows that fulfil ``where``, as an aggregate or ``over`` a window."""
    parts = []
    for name in ("exact", "rest"):
        part = _col(total)[name]
        part = F.sum(part if where is None else F.when(where, part))
        parts.append((part if over is None else part.over(over)).alias(name))
    return F.struct(*parts)


def total_double(total) -> Column:
    """A total as a double; NULL if it has no number."""
    exact, rest = _col(total)["exact"].cast("double"), _col(total)["rest"]
    return F.when(rest.isNull(), exact).otherwise(F.coalesce(exact, F.lit(0.0)) + rest)


def total_rounded(total, digits: int) -> Column:
    """A total rounded once, half away from zero; one with a large part is beyond rounding."""
    exact = F.round(_col(total)["exact"], digits).cast("double")
    return F.when(_col(total)["rest"].isNull(), exact).otherwise(total_double(total))


def rounded_double(c, digits: int) -> Column:
    """Round once, half away from zero, and return a double.

    Decimal input rounds exactly; this is how every rounded output is produced.
    """
    return F.round(_col(c), digits).cast("double")


def minutes_rounded(seconds, digits: int = 1) -> Column:
    """Whole seconds as minutes, rounded once half away from zero (6 s -> 0.1)."""
    return F.round(_col(seconds).cast("decimal(30,0)") / F.lit(60), digits).cast("double")


def week_label(d="local_date") -> Column:
    """``yyyy-Www`` with Monday-based weeks counted from the year's first Monday.

    Days before the first Monday are week 00 and a week spanning New Year splits in
    two (2025-12-31 is 2025-W52, 2026-01-01 is 2026-W00). Not ISO weeks.
    """
    d = _col(d)
    week = F.floor((F.dayofyear(d) + 6 - F.weekday(d)) / 7).cast("int")
    return F.when(d.isNotNull(), F.format_string("%04d-W%02d", F.year(d), week))


def month_label(d="local_date") -> Column:
    return F.date_format(_col(d), "yyyy-MM")


def week_start(d="local_date") -> Column:
    """Monday on or before the day."""
    d = _col(d)
    return F.date_sub(d, F.weekday(d))


def week_end(d="local_date") -> Column:
    """Sunday on or after the day."""
    return F.date_add(week_start(d), 6)


def folder_of(path="path") -> Column:
    """Name of the folder that holds the file in ``path``."""
    return F.regexp_extract(_col(path), r"([^/]*)/[^/]*$", 1)


def content_key_columns(columns: list[str], never_null: tuple[str, ...] = ()) -> list[Column]:
    """Content columns with NULL read as ''.

    Columns that the data never leaves NULL are kept as they are, so that filters on
    them can still be pushed below operators partitioned by them.
    """
    return [F.col(c) if c in never_null else F.coalesce(F.col(c), F.lit("")) for c in columns]


def parse_range_date(value, name: str) -> _dt.date | None:
    """Validate a range bound given as ``YYYY-MM-DD`` text or a date; None means open.

    Malformed or impossible dates raise ``ValueError``.
    """
    if value is None:
        return None
    if isinstance(value, _dt.datetime):
        raise ValueError(f"{name} must be a date, not a timestamp: {value!r}")
    if isinstance(value, _dt.date):
        return value
    text = str(value)
    if len(text) != 10 or text[4] != "-" or text[7] != "-":
        raise ValueError(f"{name} must look like YYYY-MM-DD: {value!r}")
    try:
        return _dt.date.fromisoformat(text)
    except ValueError as exc:
        raise ValueError(f"{name} is not a calendar date: {value!r}") from exc


def content_hash(columns: list[str]) -> Column:
    """SHA-256 of the content columns (NULL read as ''), as 32 bytes.

    Each field is prefixed by its length, so no separator inside a value can make two
    different contents collide the way a plain joined string would.
    """
    parts = []
    for c in columns:
        v = F.coalesce(F.col(c), F.lit(""))
        parts += [F.length(v).cast("string"), v]
    return F.unhex(F.sha2(F.concat_ws(":", *parts), 256))
