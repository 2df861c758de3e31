"""Every analytics job against its reference SQL, on the clean and the odd tables."""

from __future__ import annotations

import pytest

from tests.conftest import assert_same_rows, sql_frame
from vitalflow.plans import analytics as A
from vitalflow.plans import analytics_sql as S

CASES = [
    (A.dedup_records, S.DEDUP_RECORDS_SQL),
    (A.dedup_workouts, S.DEDUP_WORKOUTS_SQL),
    (A.merge_record_snapshots, S.MERGE_RECORD_SNAPSHOTS_SQL),
    (A.merge_workout_snapshots, S.MERGE_WORKOUT_SNAPSHOTS_SQL),
    (A.filter_records, S.FILTER_STEPS_SQL),
    (A.with_period, S.WITH_PERIOD_SQL),
    (A.sleep_segments, S.SLEEP_SEGMENTS_SQL),
    (A.with_calendar_week, S.CALENDAR_WEEKS_SQL),
    (A.list_types, S.METRIC_CATALOGUE_SQL),
    (A.list_sources, S.STEP_SOURCES_SQL),
    (A.list_sources_all_types, S.ALL_SOURCES_SQL),
    (A.source_daily_totals, S.STEP_SOURCE_DAILY_TOTALS_SQL),
    (A.dominant_source, S.DOMINANT_STEP_SOURCE_SQL),
    (A.dominant_source_all_types, S.DOMINANT_SOURCE_ALL_TYPES_SQL),
    (A.weekly_dedup_steps, S.WEEKLY_DEDUP_STEPS_SQL),
    (A.daily_dedup_steps, S.DAILY_DEDUP_STEPS_SQL),
    (A.monthly_dedup_steps, S.MONTHLY_DEDUP_STEPS_SQL),
    (A.total_dedup_steps, S.TOTAL_DEDUP_STEPS_SQL),
    (A.active_energy_daily, S.DAILY_ACTIVE_ENERGY_SQL),
    (A.weekly_active_energy, S.WEEKLY_ACTIVE_ENERGY_SQL),
    (A.daily_steps_of_source, S.DAILY_STEPS_OF_SOURCE_SQL),
    (A.daily_naive_steps, S.DAILY_NAIVE_STEPS_SQL),
    (A.daily_mean_heart_rate, S.DAILY_MEAN_HEART_RATE_SQL),
    (A.monthly_min_heart_rate, S.MONTHLY_MIN_HEART_RATE_SQL),
    (A.monthly_max_heart_rate, S.MONTHLY_MAX_HEART_RATE_SQL),
    (A.weekly_sleep_record_count, S.WEEKLY_SLEEP_RECORD_COUNT_SQL),
    (A.hrv_daily, S.DAILY_HRV_SQL),
    (A.resting_hr_daily, S.DAILY_RESTING_HR_SQL),
    (A.body_mass_weekly, S.WEEKLY_BODY_MASS_SQL),
    (A.body_mass_monthly, S.MONTHLY_BODY_MASS_SQL),
    (A.vo2max_monthly, S.MONTHLY_VO2MAX_SQL),
    (A.metric_daily_rollup, S.METRIC_DAILY_ROLLUP_SQL),
    (A.overcount_ratio, S.OVERCOUNT_RATIO_SQL),
    (A.source_share_daily, S.SOURCE_SHARE_DAILY_SQL),
    (A.late_synced_records, S.LATE_SYNCED_RECORDS_SQL),
    (A.sleep_nights, S.SLEEP_NIGHTS_SQL),
    (A.night_bedtimes, S.NIGHT_BEDTIMES_SQL),
    (A.workout_summary, S.WORKOUT_SUMMARY_SQL),
    (A.workout_summary_monthly, S.WORKOUT_SUMMARY_MONTHLY_SQL),
    (A.workout_daily, S.WORKOUT_DAILY_SQL),
    (A.with_local_date, S.RAW_LOCAL_DATE_SQL),
    (A.with_numeric_value, S.RAW_NUMERIC_VALUE_SQL),
    (A.archive_announcements_dedup, S.ANNOUNCEMENTS_SQL),
    (A.snapshot_overlap_stats, S.SNAPSHOT_OVERLAP_SQL),
    (A.dropped_by_newer_export, S.DROPPED_BY_NEWER_EXPORT_SQL),
    (A.record_validation, S.RECORD_VALIDATION_SQL),
    (A.subject_overview, S.SUBJECT_OVERVIEW_SQL),
    (A.subject_freshness, S.SUBJECT_FRESHNESS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_sql(spark, job, sql, folder):
    import os

    from tests.conftest import data_root

    data_dir = os.path.join(data_root(), folder)
    actual = job(spark, data_dir).toPandas()
    expected = sql_frame(data_dir, sql)
    expected.columns = list(actual.columns) if len(expected.columns) == len(actual.columns) \
        else expected.columns
    assert_same_rows(actual, expected)
