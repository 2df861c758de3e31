"""Workout summaries over stored workouts.

Durations are read as minutes whatever ``duration_unit`` says and are never derived
from the timestamps. Totals and means are computed exactly and rounded once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.functions import (
    WHOLE_NUMBER, exact_sum, month_label, parse_range_date, total_double, total_rounded,
)


def _minutes():
    """The duration as written, NULL unless it is wholly a number."""
    return F.when(F.col("duration_text").rlike(WHOLE_NUMBER), F.trim("duration_text"))


def _mean_minutes():
    """Mean of known durations, rounded once to 1 decimal."""
    total, n = exact_sum(_minutes()), F.count(_minutes())
    exact = F.round(F.try_divide(total["exact"], n), 1).cast("double")
    return F.when(total["rest"].isNull(), exact).otherwise(total_double(total) / n)


def workout_totals(workouts: DataFrame, keys: list) -> DataFrame:
    """Per ``keys``: ``n`` (NULL durations included), ``total_min`` and ``avg_min``
    (mean of known durations), each rounded once to 1 decimal; NULL when none is known.
    Workouts without a local day are left out."""
    dated = workouts.where(F.col("local_date").isNotNull())
    return dated.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        total_rounded(exact_sum(_minutes()), 1).alias("total_min"),
        _mean_minutes().alias("avg_min"))


def workout_summary(workouts: DataFrame, start=None, end=None) -> DataFrame:
    """Per subject and activity: workout count, total and mean minutes."""
    lo, hi = parse_range_date(start, "start"), parse_range_date(end, "end")
    sel = workouts
    if lo is not None:
        sel = sel.where(F.col("local_date") >= F.lit(lo))
    if hi is not None:
        sel = sel.where(F.col("local_date") <= F.lit(hi))
    return workout_totals(sel, ["subject_id", "activity"])


def workout_summary_monthly(workouts: DataFrame) -> DataFrame:
    """Per subject, month and activity: workout count, total and mean minutes."""
    out = workout_totals(workouts, ["subject_id", month_label().alias("month"), "activity"])
    return out.select("subject_id", "month", "activity", "n", "total_min", "avg_min")


def workout_daily(workouts: DataFrame, keys: list | None = None) -> DataFrame:
    """Per subject and local day (or other ``keys``): ``workout_n`` and ``workout_min``,
    the minutes summed and rounded once to 1 decimal (NULL if none is known)."""
    keys = keys or ["subject_id", "local_date"]
    dated = workouts.where(F.col("local_date").isNotNull())
    return dated.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("workout_n"),
        total_rounded(exact_sum(_minutes()), 1).alias("workout_min"))
