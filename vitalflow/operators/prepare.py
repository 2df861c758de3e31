"""Row-level projections and filters over raw or stored records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.functions import (
    lenient_number, local_date, month_label, parse_range_date, seconds_between, wall_clock,
    week_end, week_label, week_start,
)
from vitalflow.schema import SLEEP_TYPE

BUCKETS = ("day", "week", "month", "all")


def with_local_date(rows: DataFrame) -> DataFrame:
    """Adds ``local_date``: the sample's own local day, independent of the session time zone."""
    return rows.withColumn("local_date", local_date("start_raw"))


def with_numeric_value(rows: DataFrame) -> DataFrame:
    """Adds ``value_num``: the lenient number of ``value`` (junk gives its leading number
    or 0.0; NULL stays NULL)."""
    return rows.withColumn("value_num", lenient_number("value"))


def period_label(bucket: str, d: str = "local_date"):
    """Bucket label of a day: ``yyyy-MM-dd``, ``yyyy-Www``, ``yyyy-MM`` or ``all``."""
    if bucket == "day":
        return F.date_format(F.col(d), "yyyy-MM-dd")
    if bucket == "week":
        return week_label(d)
    if bucket == "month":
        return month_label(d)
    if bucket == "all":
        return F.lit("all")
    raise ValueError(f"unknown bucket {bucket!r}; expected one of {BUCKETS}")


def with_period(records: DataFrame) -> DataFrame:
    """Adds the four labels the quantity aggregates bucket by.

    A NULL ``local_date`` gives NULL day, week and month labels; ``period_all`` is 'all'.
    """
    return records.select(
        "subject_id", "type", "source", "unit", "value", "start_raw", "end_raw", "local_date",
        period_label("day").alias("period_day"),
        period_label("week").alias("period_week"),
        period_label("month").alias("period_month"),
        period_label("all").alias("period_all"))


def filter_records(records: DataFrame, type_: str, start=None, end=None,
                   source: str | None = None) -> DataFrame:
    """Records of one metric (exact type text) whose local day lies in ``[start, end]``.

    Both bounds are inclusive and optional; records without a local day are excluded.
    A non-empty ``source`` keeps that device only (exact text). Malformed or impossible
    bounds raise ``ValueError``.
    """
    lo = parse_range_date(start, "start")
    hi = parse_range_date(end, "end")
    cond = (F.col("type") == F.lit(type_)) & F.col("local_date").isNotNull()
    if lo is not None:
        cond &= F.col("local_date") >= F.lit(lo)
    if hi is not None:
        cond &= F.col("local_date") <= F.lit(hi)
    if source:
        cond &= F.col("source") == F.lit(source)
    return records.where(cond)


def with_calendar_week(days: DataFrame, d: str = "local_date") -> DataFrame:
    """Adds ``week_start`` (Monday) and ``week_end`` (Sunday) of the calendar week of ``d``;
    unlike week labels these span New Year."""
    return days.withColumn("week_start", week_start(d)).withColumn("week_end", week_end(d))


def sleep_segments(records: DataFrame, start=None, end=None) -> DataFrame:
    """Stored sleep records as segments keyed by the night they end on.

    ``night`` is the end's local day; ``start_local`` the start's wall clock; ``seconds``
    the wall-clock duration with both offsets ignored (negatives kept). Records without an
    end are dropped. ``start``/``end`` bound the night, inclusively.
    """
    lo = parse_range_date(start, "start")
    hi = parse_range_date(end, "end")
    seg = (records.where((F.col("type") == SLEEP_TYPE) & F.col("end_raw").isNotNull())
           .select("subject_id", "source", "unit", "value", "start_raw", "end_raw",
                   wall_clock("start_raw").alias("start_local"),
                   local_date("end_raw").alias("night"),
                   seconds_between("start_raw", "end_raw").alias("seconds")))
    if lo is not None:
        seg = seg.where(F.col("night") >= F.lit(lo))
    if hi is not None:
        seg = seg.where(F.col("night") <= F.lit(hi))
    return seg
