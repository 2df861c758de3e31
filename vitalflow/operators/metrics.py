"""Metric catalogues and quantity aggregates over stored records.

Daily sums of cumulative metrics (steps, energy, distance) count only each day's
dominant device: the source with the most samples that day, then the larger total,
then the source name. Parallel devices would otherwise be summed twice.

Every aggregate is a hash aggregate with map-side partial aggregation, keyed by
subject and day (or period); windows only ever run over per-day aggregates, whose
groups hold a handful of devices.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.functions import (
    WHOLE_NUMBER, lenient_number, lenient_sum, sum_totals, total_double, total_rounded, wall_clock,
)
from vitalflow.operators.prepare import filter_records, period_label
from vitalflow.schema import QUANTITY_PREFIX, WORKOUT_TYPE_LABEL

AGGREGATES = ("sum", "avg", "min", "max", "count")
BUCKETS = ("day", "week", "month", "all")


def _check_mode(agg: str, bucket: str) -> None:
    if agg not in AGGREGATES:
        raise ValueError(f"unknown aggregate {agg!r}; expected one of {AGGREGATES}")
    if bucket not in BUCKETS:
        raise ValueError(f"unknown bucket {bucket!r}; expected one of {BUCKETS}")


def list_types(records: DataFrame, workouts: DataFrame) -> DataFrame:
    """Per subject and type: row count and first and last local day; plus a ``Workout``
    row (NULL dates) for each subject with stored workouts."""
    per_type = records.groupBy("subject_id", "type").agg(
        F.count(F.lit(1)).alias("n"), F.min("local_date").alias("first"),
        F.max("local_date").alias("last"))
    per_workout = workouts.groupBy("subject_id").agg(F.count(F.lit(1)).alias("n")).select(
        "subject_id", F.lit(WORKOUT_TYPE_LABEL).alias("type"), "n",
        F.lit(None).cast("date").alias("first"), F.lit(None).cast("date").alias("last"))
    return per_type.unionByName(per_workout)


def list_sources(records: DataFrame, type_: str | None = None) -> DataFrame:
    """Per subject and device (NULL its own group): row count and first and last local
    day over all history; one metric when ``type_`` is given, else per type as well."""
    keys = ["subject_id", "source"] if type_ else ["subject_id", "type", "source"]
    sel = records.where(F.col("type") == type_) if type_ else records
    return sel.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.min("local_date").alias("first"),
        F.max("local_date").alias("last"))


def source_daily_totals(records: DataFrame, by_type: bool = False) -> DataFrame:
    """Per subject, [type,] local day and device: sample count ``n`` (NULL values included)
    and ``total`` of lenient numbers (NULL if all are NULL).

    ``total_exact`` keeps the sum in exact parts for ranking and for rounded outputs.
    Records must already have a non-NULL ``local_date``.
    """
    keys = ["subject_id"] + (["type"] if by_type else []) + ["local_date", "source"]
    return (records.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("n"), lenient_sum("value").alias("total_exact"))
            .withColumn("total", total_double("total_exact")))


def dominance_order():
    return [F.col("n").desc(), total_double("total_exact").desc_nulls_last(),
            F.col("total_exact.exact").desc_nulls_last(),
            F.col("source").asc_nulls_last()]


def dominant_source(daily_totals: DataFrame, by_type: bool = False) -> DataFrame:
    """One row per subject, [type,] and day: the device with the most samples; ties go to
    the larger total (NULL last), then to the smaller source name (NULL last)."""
    keys = ["subject_id"] + (["type"] if by_type else []) + ["local_date"]
    w = Window.partitionBy(*keys).orderBy(*dominance_order())
    return (daily_totals.withColumn("_rn", F.row_number().over(w))
            .where(F.col("_rn") == 1).drop("_rn"))


def daily_dominant_totals(records: DataFrame, by_type: bool = False) -> DataFrame:
    """Dominant device per subject, [type,] and day, from stored records with a local day."""
    dated = records.where(F.col("local_date").isNotNull())
    return dominant_source(source_daily_totals(dated, by_type), by_type)


def quantity(records: DataFrame, type_: str, start=None, end=None, agg: str = "sum",
             bucket: str = "day", source: str | None = None) -> DataFrame:
    """Aggregate one metric per subject and period: ``subject_id, period, value, n``.

    * ``agg="sum"`` without ``source``: each day's dominant device only, summed over the
      bucket's days and rounded once to 2 decimals; ``n`` counts days.
    * ``agg="sum"`` with a source, and ``avg``/``min``/``max``/``count``: every row of
      every device (or of the named device), unrounded; ``n`` counts samples including
      NULL values. ``source=""`` gives the naive all-device sum.

    ``start``/``end`` are inclusive local days (open when None); an unknown ``agg`` or
    ``bucket`` or a malformed date raises ``ValueError``. Empty buckets are absent.
    """
    _check_mode(agg, bucket)
    sel = filter_records(records, type_, start, end)
    period = period_label(bucket).alias("period")
    if agg == "sum" and source is None:
        daily = dominant_source(source_daily_totals(sel))
        return (daily.groupBy("subject_id", period)
                .agg(total_rounded(sum_totals("total_exact"), 2).alias("value"),
                     F.count(F.lit(1)).alias("n")))
    if source:
        sel = sel.where(F.col("source") == F.lit(source))
    num = lenient_number("value")
    value = {
        "sum": total_double(lenient_sum("value")),
        "avg": F.avg(num),
        "min": F.min(num),
        "max": F.max(num),
        "count": F.count(F.lit(1)).cast("double"),
    }[agg]
    return sel.groupBy("subject_id", period).agg(value.alias("value"),
                                                 F.count(F.lit(1)).alias("n"))


def metric_daily_rollup(records: DataFrame) -> DataFrame:
    """Every quantity metric per subject and day: dominant-device sum, all-device sum,
    mean, min, max, sample count and device count (NULL source counted as one).

    Rows are first reduced per device and day; the per-day window then sees only a
    handful of device rows.
    """
    sel = records.where(F.col("type").startswith(QUANTITY_PREFIX)
                        & F.col("local_date").isNotNull())
    num = lenient_number("value")
    per_source = sel.groupBy("subject_id", "type", "local_date", "source").agg(
        F.count(F.lit(1)).alias("n"),
        lenient_sum("value").alias("total_exact"),
        F.sum(num).alias("_sum"), F.count(num).alias("_cnt"),
        F.min(num).alias("_min"), F.max(num).alias("_max"))
    day = Window.partitionBy("subject_id", "type", "local_date")
    ranked = per_source.withColumns({
        "_rn": F.row_number().over(day.orderBy(*dominance_order())),
        "sum_all": total_double(sum_totals("total_exact", over=day)),
        "_sum_d": F.sum("_sum").over(day),
        "_cnt_d": F.sum("_cnt").over(day),
        "min_value": F.min("_min").over(day),
        "max_value": F.max("_max").over(day),
        "n_samples": F.sum("n").over(day),
        "n_sources": F.count(F.lit(1)).over(day)})
    return ranked.where(F.col("_rn") == 1).select(
        "subject_id", "type", "local_date",
        total_double("total_exact").alias("sum_dedup"),
        "sum_all",
        F.when(F.col("_cnt_d") > 0, F.col("_sum_d") / F.col("_cnt_d")).alias("avg_value"),
        "min_value", "max_value",
        F.col("n_samples").cast("long").alias("n_samples"),
        F.col("n_sources").cast("long").alias("n_sources"))


def source_shares(records: DataFrame, types: list[str]) -> DataFrame:
    """Per subject, cumulative metric, day and device: sample count, total, the device's
    share of the day's all-device total, and whether it is the day's dominant device.

    Shows how much of a day the dominant-device rule leaves out when devices split it.
    One window per (subject, type, day) over per-device totals.
    """
    sel = records.where(F.col("type").isin(types) & F.col("local_date").isNotNull())
    per_source = source_daily_totals(sel, by_type=True)
    day = Window.partitionBy("subject_id", "type", "local_date")
    ranked = (per_source.withColumn("_rn", F.row_number().over(day.orderBy(*dominance_order())))
              .withColumn("_day_total", total_double(sum_totals("total_exact", over=day))))
    share = F.when(F.col("_day_total") != 0,
                   total_double("total_exact") / F.col("_day_total"))
    return ranked.select("subject_id", "type", "local_date", "source", "n", "total",
                         share.alias("share"), (F.col("_rn") == 1).alias("dominant"))


def overcount_ratio(records: DataFrame, types: list[str]) -> DataFrame:
    """Per subject and cumulative metric: naive all-device sum, dominant-device sum and
    ``overcount = naive / dedup - 1`` (NULL when the dedup sum is NULL or 0)."""
    sel = records.where(F.col("type").isin(types) & F.col("local_date").isNotNull())
    per_source_day = source_daily_totals(sel, by_type=True)
    w = Window.partitionBy("subject_id", "type", "local_date").orderBy(*dominance_order())
    ranked = per_source_day.withColumn("_rn", F.row_number().over(w))
    sums = ranked.groupBy("subject_id", "type").agg(
        total_double(sum_totals("total_exact")).alias("naive_sum"),
        total_double(sum_totals("total_exact", F.col("_rn") == 1)).alias("dedup_sum"))
    return sums.select(
        "subject_id", "type", "naive_sum", "dedup_sum",
        F.when(F.col("dedup_sum") != 0, F.col("naive_sum") / F.col("dedup_sum") - 1)
        .alias("overcount"))


def quantity_percentiles(records: DataFrame, type_: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of a metric's samples per subject and month.

    Each result is a sample value whose rank is within ``n / accuracy`` of the exact rank;
    the sketches merge map-side, so no group is ever sorted whole.
    """
    sel = (records.where((F.col("type") == type_) & F.col("local_date").isNotNull())
           .withColumn("_x", lenient_number("value")).where(F.col("_x").isNotNull()))
    pct = F.percentile_approx("_x", [0.5, 0.9], accuracy)
    return (sel.groupBy("subject_id", period_label("month").alias("month"))
            .agg(F.count(F.lit(1)).alias("n"), pct.alias("_p"))
            .select("subject_id", "month", "n", F.col("_p")[0].alias("p50"),
                    F.col("_p")[1].alias("p90")))


def record_validation(records: DataFrame) -> DataFrame:
    """Per subject, type and problem: how many stored records have unusable fields.

    Problems: bad_start, missing_end, bad_end, end_before_start, null_value and
    non_numeric_value (quantity types only). A record may count under several.
    """
    start = wall_clock("start_raw")
    end = wall_clock("end_raw")
    checks = [
        ("bad_start", start.isNull()),
        ("missing_end", F.col("end_raw").isNull()),
        ("bad_end", F.col("end_raw").isNotNull() & end.isNull()),
        ("end_before_start", start.isNotNull() & end.isNotNull() & (end < start)),
        ("null_value", F.col("value").isNull()),
        ("non_numeric_value", F.col("type").startswith(QUANTITY_PREFIX)
         & F.col("value").isNotNull() & ~F.col("value").rlike(WHOLE_NUMBER)),
    ]
    # Count each problem with a conditional aggregate, then unpivot the few result rows.
    counts = records.groupBy("subject_id", "type").agg(
        *[F.count_if(cond).alias(name) for name, cond in checks])
    names = [name for name, _ in checks]
    long = counts.unpivot(["subject_id", "type"], names, "problem", "n")
    return long.where(F.col("n") > 0)


def subject_overview(records: DataFrame, workouts: DataFrame, raw_records: DataFrame,
                     raw_workouts: DataFrame) -> DataFrame:
    """One row per subject: archives loaded, stored records and workouts, distinct metrics
    and devices, and the span of local days.

    Records are first reduced per (subject, type, source), so the distinct counts run
    over a small table.
    """
    per_ts = records.groupBy("subject_id", "type", "source").agg(
        F.count(F.lit(1)).alias("n"), F.min("local_date").alias("first"),
        F.max("local_date").alias("last"))
    rec = per_ts.groupBy("subject_id").agg(
        F.sum("n").alias("n_records"), F.count_distinct("type").alias("n_types"),
        F.count_distinct("source").alias("n_sources"),
        F.min("first").alias("first_day"), F.max("last").alias("last_day"))
    wk = workouts.groupBy("subject_id").agg(F.count(F.lit(1)).alias("n_workouts"))
    paths = (raw_records.select("subject_id", "path")
             .unionByName(raw_workouts.select("subject_id", "path"))
             .distinct().groupBy("subject_id").agg(F.count(F.lit(1)).alias("n_archives")))
    # Each part has one row per subject; a union and one group-by combine them.
    cols = ["n_archives", "n_records", "n_workouts", "n_types", "n_sources", "first_day",
            "last_day"]
    out = (paths.unionByName(rec, allowMissingColumns=True)
           .unionByName(wk, allowMissingColumns=True)
           .groupBy("subject_id").agg(*[F.max(c).alias(c) for c in cols]))
    return out.select(
        "subject_id",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in cols[:5]],
        "first_day", "last_day")
