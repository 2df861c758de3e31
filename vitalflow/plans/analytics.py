"""Jobs over the stored (de-duplicated) records and workouts.

The stored records are derived from the raw ``record_rows`` and ``export_archives``
tables on the fly (``stored_records``). Filters on metric type and day are written
after the de-duplication; the optimizer pushes them below its window to the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.operators import devices, intervals, metrics, prepare, sleep, snapshots, workouts
from vitalflow.functions import local_date
from vitalflow.schema import (
    RECORD_COLUMNS, WORKOUT_COLUMNS, BODY_MASS, CUMULATIVE_TYPES, HEART_RATE, HRV, QUANTITY_PREFIX, RESTING_HR, SLEEP_TYPE,
    STEPS, VO2MAX, ACTIVE_ENERGY,
)
from vitalflow.plans import store
from vitalflow.sources import read_table

# Device name used to show the forced-source escape hatch of the quantity aggregate.
FORCED_SOURCE = "Nabız Sağlık"


def stored_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record store derived from the raw rows: one row per subject and content."""
    rows = read_table(spark, data_dir, "record_rows")
    return snapshots.dedup_records(rows, read_table(spark, data_dir, "export_archives"), rows.count())


def stored_workouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workout store derived from the raw rows: one row per subject and content."""
    return snapshots.dedup_workouts(read_table(spark, data_dir, "workout_rows"),
                                    read_table(spark, data_dir, "export_archives"))


# --- Snapshots -----------------------------------------------------------------------

def dedup_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated record rows of overlapping snapshots collapsed, first arrival winning."""
    return stored_records(spark, data_dir)


def dedup_workouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeated workout rows of overlapping snapshots collapsed, first arrival winning."""
    return stored_workouts(spark, data_dir)


def merge_record_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subject's history built by merging its snapshots in arrival order.

    All archives but each subject's newest form the store; the newest is merged into it,
    stored rows winning and rows it lacks kept. Done as one phased window (the newest
    archive is the later phase); by construction it equals the de-duplicated store.
    """
    rows = read_table(spark, data_dir, "record_rows")
    archives = read_table(spark, data_dir, "export_archives")
    merged = _merge_newest(rows, archives, snapshots.RECORD_CONTENT, snapshots.RECORD_NEVER_NULL)
    return merged.withColumn("local_date", local_date("start_raw")).select(*RECORD_COLUMNS)


def merge_workout_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """As ``merge_record_snapshots`` for workouts."""
    rows = snapshots.workout_fields(read_table(spark, data_dir, "workout_rows"))
    archives = read_table(spark, data_dir, "export_archives")
    merged = _merge_newest(rows, archives, snapshots.WORKOUT_CONTENT,
                           snapshots.WORKOUT_NEVER_NULL)
    return merged.withColumn("local_date", local_date("start_raw")).select(*WORKOUT_COLUMNS)


def _merge_newest(rows, archives, content, never_null):
    tagged = snapshots.mark_newest(rows, snapshots.newest_archives(rows, archives))
    return snapshots.merge_in_phases(tagged.withColumn("_phase", F.col("_in_newest").cast("int"))
                                     .drop("_in_newest"), archives, "_phase", content, never_null, rows.count())


def dropped_by_newer_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored records that a subject's newest loaded export no longer contains."""
    return snapshots.dropped_by_newer_export(read_table(spark, data_dir, "record_rows"),
                                             read_table(spark, data_dir, "export_archives"))


def snapshot_overlap_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per loaded archive: rows parsed, rows new to the store, rows seen before."""
    rows = read_table(spark, data_dir, "record_rows")
    return snapshots.snapshot_overlap_stats(rows, read_table(spark, data_dir, "export_archives"), rows.count())


def late_synced_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject and device, stored records that missed an export made after their day."""
    return snapshots.late_synced(read_table(spark, data_dir, "record_rows"),
                                 read_table(spark, data_dir, "export_archives"))


def archive_announcements_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per announced archive file."""
    return snapshots.announcements_dedup(read_table(spark, data_dir, "export_archives"))


# --- Row-level views -----------------------------------------------------------------

def with_local_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw record rows with their local day."""
    return prepare.with_local_date(read_table(spark, data_dir, "record_rows"))


def with_numeric_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw record rows with their lenient number."""
    return prepare.with_numeric_value(read_table(spark, data_dir, "record_rows"))


def filter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored step records of 2024 and 2025."""
    return prepare.filter_records(stored_records(spark, data_dir), STEPS,
                                  "2024-01-01", "2025-12-31")


def with_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored records labelled with their day, week, month and whole-range bucket."""
    return prepare.with_period(stored_records(spark, data_dir))


def with_calendar_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each subject's data days with their Monday-to-Sunday week.

    A stored record keeps its start text, so the set of data days of stored records is
    that of the raw rows; the de-duplication is not needed for it.
    """
    raw = read_table(spark, data_dir, "record_rows")
    days = (prepare.with_local_date(raw).select("subject_id", "local_date")
            .where(F.col("local_date").isNotNull()).distinct())
    return prepare.with_calendar_week(days)


def sleep_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored sleep records as segments keyed by the night they end on."""
    return prepare.sleep_segments(stored_records(spark, data_dir))


# --- Catalogues ----------------------------------------------------------------------

def list_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metric catalogue per subject, plus a workout row."""
    return metrics.list_types(stored_records(spark, data_dir), stored_workouts(spark, data_dir))


def list_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Devices that wrote step counts, per subject."""
    return metrics.list_sources(stored_records(spark, data_dir), STEPS)


def list_sources_all_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device catalogue for every metric and subject."""
    return metrics.list_sources(stored_records(spark, data_dir))


def subject_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per subject: archives, records, workouts, metrics, devices, day span."""
    return metrics.subject_overview(
        stored_records(spark, data_dir), stored_workouts(spark, data_dir),
        read_table(spark, data_dir, "record_rows"), read_table(spark, data_dir, "workout_rows"))


def record_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored records with unusable fields, per subject, type and problem."""
    return metrics.record_validation(stored_records(spark, data_dir))


def subject_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject: newest received export, newest stored day, archives still waiting."""
    archives = read_table(spark, data_dir, "export_archives")
    entries = read_table(spark, data_dir, "archive_entries")
    rows = read_table(spark, data_dir, "record_rows")
    ann = archives.withColumn("subject_id", F.coalesce(
        "subject_id", F.regexp_extract("path", r"([^/]*)/[^/]*$", 1)))
    pending_ids = entries.select("archive_id").distinct()
    ann = ann.join(pending_ids.withColumn("_pending", F.lit(True)), "archive_id", "left")
    per_subject = ann.groupBy("subject_id").agg(
        F.max("received_at").alias("last_received_at"),
        F.max_by("export_date_raw", F.struct("received_at", "archive_id")
                 ).alias("last_export_date_raw"),
        F.count_distinct(F.when(F.col("_pending"), F.col("path"))).alias("n_pending"))
    loaded = (prepare.with_local_date(rows.select("subject_id", "path", "start_raw"))
              .groupBy("subject_id", "path").agg(F.max("local_date").alias("last_day"))
              .groupBy("subject_id").agg(F.max("last_day").alias("last_day"),
                                         F.count(F.lit(1)).alias("n_loaded")))
    out = per_subject.join(loaded, "subject_id", "left")
    return out.select("subject_id", "last_received_at", "last_export_date_raw", "last_day",
                      F.coalesce("n_loaded", F.lit(0)).alias("n_loaded"), "n_pending")


# --- Dominant device -----------------------------------------------------------------

def source_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step sample count and sum per subject, day and device."""
    recs = stored_records(spark, data_dir).where(
        (F.col("type") == STEPS) & F.col("local_date").isNotNull())
    return metrics.source_daily_totals(recs).select(
        "subject_id", "local_date", "source", "n", "total")


def dominant_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject and day, the one device whose step samples count."""
    recs = stored_records(spark, data_dir).where(F.col("type") == STEPS)
    return metrics.daily_dominant_totals(recs).select(
        "subject_id", "local_date", "source", "n", "total")


def dominant_source_all_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dominant device per subject, metric and day for every quantity metric."""
    recs = stored_records(spark, data_dir).where(F.col("type").startswith(QUANTITY_PREFIX))
    return metrics.daily_dominant_totals(recs, by_type=True).select(
        "subject_id", "type", "local_date", "source", "n", "total")


def metric_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every quantity metric per subject and day in one table."""
    return metrics.metric_daily_rollup(stored_records(spark, data_dir))


def source_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each device's share of the day's all-device total for the cumulative metrics."""
    return metrics.source_shares(stored_records(spark, data_dir), CUMULATIVE_TYPES)


def overcount_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much the naive all-device sum over-counts, per subject and cumulative metric."""
    return metrics.overcount_ratio(stored_records(spark, data_dir), CUMULATIVE_TYPES)


# --- Quantity aggregates -------------------------------------------------------------

def _quantity(spark, data_dir, type_, agg, bucket, source=None):
    return metrics.quantity(stored_records(spark, data_dir), type_, agg=agg, bucket=bucket,
                            source=source)


def weekly_dedup_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step totals per subject and week, dominant device per day."""
    return _quantity(spark, data_dir, STEPS, "sum", "week")


def daily_dedup_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step totals per subject and day, dominant device per day."""
    return _quantity(spark, data_dir, STEPS, "sum", "day")


def monthly_dedup_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step totals per subject and month, dominant device per day."""
    return _quantity(spark, data_dir, STEPS, "sum", "month")


def total_dedup_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Step totals per subject over the whole history, dominant device per day."""
    return _quantity(spark, data_dir, STEPS, "sum", "all")


def daily_steps_of_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily step sum of one named device per subject (the forced-source escape hatch)."""
    return _quantity(spark, data_dir, STEPS, "sum", "day", source=FORCED_SOURCE)


def daily_naive_steps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily all-device step sum per subject: the naive total of an empty source."""
    return _quantity(spark, data_dir, STEPS, "sum", "day", source="")


def daily_mean_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean heart rate per subject and day over all raw samples."""
    return _quantity(spark, data_dir, HEART_RATE, "avg", "day")


def monthly_min_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest heart-rate sample per subject and month."""
    return _quantity(spark, data_dir, HEART_RATE, "min", "month")


def monthly_max_heart_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highest heart-rate sample per subject and month."""
    return _quantity(spark, data_dir, HEART_RATE, "max", "month")


def weekly_sleep_record_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sleep records per subject and week (a count works for category metrics too)."""
    return _quantity(spark, data_dir, SLEEP_TYPE, "count", "week")


def active_energy_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily active energy per subject, dominant device per day."""
    return _quantity(spark, data_dir, ACTIVE_ENERGY, "sum", "day")


def weekly_active_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly active energy per subject, dominant device per day."""
    return _quantity(spark, data_dir, ACTIVE_ENERGY, "sum", "week")


def hrv_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean heart-rate variability per subject."""
    return _quantity(spark, data_dir, HRV, "avg", "day")


def resting_hr_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily mean resting heart rate per subject over all devices."""
    return _quantity(spark, data_dir, RESTING_HR, "avg", "day")


def body_mass_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly mean body mass per subject, units ignored."""
    return _quantity(spark, data_dir, BODY_MASS, "avg", "week")


def body_mass_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean body mass per subject, units ignored."""
    return _quantity(spark, data_dir, BODY_MASS, "avg", "month")


def vo2max_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly mean VO2max per subject."""
    return _quantity(spark, data_dir, VO2MAX, "avg", "month")


def heart_rate_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of heart rate per subject and month."""
    return metrics.quantity_percentiles(stored_records(spark, data_dir), HEART_RATE)


# --- Sleep and workouts --------------------------------------------------------------

def sleep_nights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes per sleep stage per subject and night."""
    return sleep.sleep_nights(prepare.sleep_segments(stored_records(spark, data_dir)))


def night_bedtimes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bedtime per subject and night."""
    return sleep.night_bedtimes(prepare.sleep_segments(stored_records(spark, data_dir)))


def workout_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject and activity: workout count, total and mean minutes."""
    return workouts.workout_summary(stored_workouts(spark, data_dir))


def workout_summary_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per subject, month and activity: workout count, total and mean minutes."""
    return workouts.workout_summary_monthly(stored_workouts(spark, data_dir))


def workout_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workouts per subject and day: count and minutes."""
    return workouts.workout_daily(stored_workouts(spark, data_dir))


def interval_priority_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily totals of cumulative metrics merged per moment by device priority.

    The merge reads its samples in several branches; the de-duplicated samples are
    checkpointed once (to the session's checkpoint folder) so no branch repeats the
    de-duplication.
    """
    recs = stored_records(spark, data_dir).where(F.col("type").isin(CUMULATIVE_TYPES))
    return intervals.interval_priority_merge(store.checkpointed(recs), CUMULATIVE_TYPES)


def sleep_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole sleeps of each subject, joined over midnight and over parallel devices."""
    return sleep.sleep_sessions(stored_records(spark, data_dir))


def renamed_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Device names under which the same samples are stored twice."""
    return devices.renamed_sources(stored_records(spark, data_dir))


def split_day_undercount(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the dominant-device rule misses on days that devices share, per cumulative metric."""
    return devices.split_day_undercount(stored_records(spark, data_dir), CUMULATIVE_TYPES)
