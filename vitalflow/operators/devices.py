"""How well the stored devices tell one person's day: renamed devices, and days split between them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.functions import content_hash, exact_sum, lenient_number, sum_totals, total_double, wall_clock
from vitalflow.operators.metrics import dominance_order, source_daily_totals
from vitalflow.schema import RECORD_CONTENT


def renamed_sources(records: DataFrame) -> DataFrame:
    """Pairs of device names under which a subject's samples are stored twice.

    ``subject_id, source_a, source_b, n_shared, n_a, n_b, share``: the samples stored under both names
    and under each, and the shared part of the smaller one (1.0: that name adds nothing of its own).
    Samples are equal when all but their source is; names are compared as exact text, NULL as ''.

    Each sample is reduced to the few names it has, so no two devices' samples are ever paired.
    """
    sample = content_hash([c for c in RECORD_CONTENT if c != "source"])
    named = records.select("subject_id", sample.alias("sample"), F.coalesce("source", F.lit("")).alias("source"))
    names = named.groupBy("subject_id", "sample").agg(F.array_sort(F.collect_set("source")).alias("names"))
    later = F.transform("names", lambda a, i: F.transform(
        F.filter("names", lambda b, j: j > i), lambda b: F.struct(a.alias("source_a"), b.alias("source_b"))))
    shared = (names.where(F.size("names") > 1).select("subject_id", F.inline(F.flatten(later)))
              .groupBy("subject_id", "source_a", "source_b").agg(F.count("*").alias("n_shared")))
    sizes = names.select("subject_id", F.explode("names").alias("source")).groupBy("subject_id", "source").agg(F.count("*").alias("n"))
    for side in ("a", "b"):
        own = sizes.select("subject_id", F.col("source").alias(f"source_{side}"), F.col("n").alias(f"n_{side}"))
        shared = shared.join(own, ["subject_id", f"source_{side}"])
    return shared.select("subject_id", "source_a", "source_b", "n_shared", "n_a", "n_b",
                         (F.col("n_shared") / F.least("n_a", "n_b")).alias("share"))


def split_day_undercount(records: DataFrame, types: list[str]) -> DataFrame:
    """What the dominant-device rule misses on days that devices share between them.

    A sample of another device is missed if no sample of the day's dominant device overlaps it. A day's
    missed amount is that of the device that missed most. ``subject_id, type, n_days, n_split_days,
    dedup_sum, missed_sum, undercount`` (missed per counted; NULL without a counted sum).

    Samples are not paired: in the order of time, a sample overlaps a dominant one exactly if the latest
    end of the dominant samples that start before its own end lies after its start.
    """
    day = ["subject_id", "type", "local_date"]
    dated = records.where(F.col("type").isin(types) & F.col("local_date").isNotNull())
    ranked = source_daily_totals(dated, by_type=True).withColumn(
        "_rank", F.row_number().over(Window.partitionBy(*day).orderBy(*dominance_order())))
    dominant = ranked.where(F.col("_rank") == 1).select(*day, F.struct("source").alias("_dominant"), F.col("total_exact").alias("_counted"))

    samples = dated.select(*day, F.struct("source").alias("_source"), lenient_number("value").alias("_number"),
                           wall_clock("start_raw").alias("_start"), wall_clock("end_raw").alias("_end"))
    marked = samples.join(dominant, day).withColumn("_own", F.col("_source").eqNullSafe(F.col("_dominant")))
    placed = F.coalesce(F.col("_end") >= F.col("_start"), F.lit(False))
    # Dominant samples enter at their start, others ask at their end; at one moment those who ask come first.
    at = F.when(F.col("_own"), F.col("_start")).otherwise(F.col("_end"))
    swept = (Window.partitionBy(*day).orderBy(F.when(placed, at).asc_nulls_first(), F.col("_own"))
             .rowsBetween(Window.unboundedPreceding, -1))
    reached = F.max(F.when(F.col("_own") & placed, F.col("_end"))).over(swept)
    missed = ~F.col("_own") & placed & ~F.coalesce(reached > F.col("_start"), F.lit(False))
    by_source = (marked.withColumn("_missed", missed).groupBy(*day, "_source")
                 .agg(total_double(exact_sum(F.when(F.col("_missed"), F.col("_number")))).alias("_missed"),
                      F.first("_counted").alias("_counted")))
    days = by_source.groupBy(*day).agg(F.greatest(F.coalesce(F.max("_missed"), F.lit(0.0)), F.lit(0.0)).alias("_missed"),
                                       F.first("_counted").alias("_counted"))
    sums = days.groupBy("subject_id", "type").agg(
        F.count("*").alias("n_days"), F.count_if(F.col("_missed") > 0).alias("n_split_days"),
        total_double(sum_totals("_counted")).alias("dedup_sum"), total_double(exact_sum("_missed")).alias("missed_sum"))
    return sums.withColumn("undercount", F.when(F.col("dedup_sum") != 0, F.col("missed_sum") / F.col("dedup_sum")))
