"""Reference SQL (DuckDB dialect) for the analytics jobs, used to test them.

Each constant states, independently of the Spark code, what one job returns. The
input tables are views named ``record_rows``, ``workout_rows``, ``export_archives``
and ``archive_entries``. Rounded outputs accumulate in DECIMAL, as the jobs do.
"""

from __future__ import annotations

LOCAL_DATE = ("CASE WHEN regexp_full_match(substr({c}, 1, 10), '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
              "THEN try_cast(substr({c}, 1, 10) AS DATE) END")
WALL_CLOCK = ("CASE WHEN regexp_full_match(substr({c}, 1, 19), "
              "'[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}') "
              "THEN try_cast(substr({c}, 1, 19) AS TIMESTAMP) END")
NUM = ("CASE WHEN {c} IS NOT NULL THEN coalesce(try_cast(regexp_extract({c}, "
       "'^\\s*([+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?)', 1) AS DOUBLE), 0.0) END")
EXACT = "CAST(" + NUM + " AS DECIMAL(30,10))"
WEEK = ("CASE WHEN {d} IS NOT NULL THEN printf('%04d-W%02d', year({d}), "
        "(dayofyear({d}) + 6 - (isodow({d}) - 1)) // 7) END")
SECONDS = "CAST(epoch(" + WALL_CLOCK.format(c="end_raw") + ") - epoch(" + \
    WALL_CLOCK.format(c="start_raw") + ") AS BIGINT)"


def _f(template: str, **kw) -> str:
    return template.format(**kw)


STORED = f"""
arrivals AS (SELECT path, min(received_at) AS received_at FROM export_archives GROUP BY path),
ranked_rows AS (
  SELECT r.*, row_number() OVER (
    PARTITION BY r.subject_id, coalesce(r.type, ''), coalesce(r.source, ''), coalesce(r.start_raw, ''),
                 coalesce(r.end_raw, ''), coalesce(r.value, ''), coalesce(r.unit, '')
    ORDER BY a.received_at NULLS LAST, r.path, r.position) AS rn
  FROM record_rows r LEFT JOIN arrivals a ON r.path = a.path),
stored AS (
  SELECT subject_id, type, source, unit, value, start_raw, end_raw, created_raw, path,
         {_f(LOCAL_DATE, c='start_raw')} AS local_date
  FROM ranked_rows WHERE rn = 1)"""

STORED_WORKOUTS = f"""
w_arrivals AS (SELECT path, min(received_at) AS received_at FROM export_archives GROUP BY path),
w_ranked AS (
  SELECT w.*, row_number() OVER (
    PARTITION BY w.subject_id, coalesce(w.activity, ''), coalesce(w.source, ''),
                 coalesce(w.start_raw, ''), coalesce(w.end_raw, ''), coalesce(w.duration, '')
    ORDER BY a.received_at NULLS LAST, w.path, w.position) AS rn
  FROM workout_rows w LEFT JOIN w_arrivals a ON w.path = a.path),
stored_workouts AS (
  SELECT subject_id, activity, try_cast(duration AS DOUBLE) AS duration, duration AS duration_text,
         duration_unit, source, start_raw, end_raw, created_raw, path,
         {_f(LOCAL_DATE, c='start_raw')} AS local_date,
         try_cast(trim(duration) AS DECIMAL(38,18)) AS minutes_exact
  FROM w_ranked WHERE rn = 1)"""

DEDUP_RECORDS_SQL = f"WITH {STORED} SELECT * FROM stored"

DEDUP_WORKOUTS_SQL = f"""WITH {STORED_WORKOUTS}
SELECT subject_id, activity, duration, duration_text, duration_unit, source, start_raw, end_raw,
       created_raw, path, local_date FROM stored_workouts"""

FILTER_STEPS_SQL = f"""WITH {STORED}
SELECT * FROM stored WHERE type = 'HKQuantityTypeIdentifierStepCount'
  AND local_date BETWEEN DATE '2024-01-01' AND DATE '2025-12-31'"""

WITH_PERIOD_SQL = f"""WITH {STORED}
SELECT subject_id, type, source, unit, value, start_raw, end_raw, local_date,
       strftime(local_date, '%Y-%m-%d') AS period_day, {_f(WEEK, d='local_date')} AS period_week,
       strftime(local_date, '%Y-%m') AS period_month, 'all' AS period_all
FROM stored"""

SLEEP_SEGMENTS_SQL = f"""WITH {STORED}
SELECT subject_id, source, unit, value, start_raw, end_raw,
       {_f(WALL_CLOCK, c='start_raw')} AS start_local, {_f(LOCAL_DATE, c='end_raw')} AS night,
       {SECONDS} AS seconds
FROM stored WHERE type = 'HKCategoryTypeIdentifierSleepAnalysis' AND end_raw IS NOT NULL"""

CALENDAR_WEEKS_SQL = f"""WITH {STORED}
SELECT DISTINCT subject_id, local_date,
       local_date - CAST(isodow(local_date) - 1 AS INTEGER) AS week_start,
       local_date - CAST(isodow(local_date) - 1 AS INTEGER) + 6 AS week_end
FROM stored WHERE local_date IS NOT NULL"""

METRIC_CATALOGUE_SQL = f"""WITH {STORED}, {STORED_WORKOUTS}
SELECT subject_id, type, count(*) AS n, min(local_date) AS first, max(local_date) AS last
FROM stored GROUP BY subject_id, type
UNION ALL
SELECT subject_id, 'Workout', count(*), NULL, NULL FROM stored_workouts GROUP BY subject_id"""

STEP_SOURCES_SQL = f"""WITH {STORED}
SELECT subject_id, source, count(*) AS n, min(local_date) AS first, max(local_date) AS last
FROM stored WHERE type = 'HKQuantityTypeIdentifierStepCount' GROUP BY subject_id, source"""

ALL_SOURCES_SQL = f"""WITH {STORED}
SELECT subject_id, type, source, count(*) AS n, min(local_date) AS first, max(local_date) AS last
FROM stored GROUP BY subject_id, type, source"""

DAILY_TOTALS = f"""
daily AS (
  SELECT subject_id, type, local_date, source, count(*) AS n,
         sum({_f(EXACT, c='value')}) AS total_exact
  FROM stored WHERE local_date IS NOT NULL GROUP BY subject_id, type, local_date, source),
dominant AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY subject_id, type, local_date
      ORDER BY n DESC, total_exact DESC NULLS LAST, source ASC NULLS LAST) AS drn FROM daily)
  WHERE drn = 1)"""

STEP_SOURCE_DAILY_TOTALS_SQL = f"""WITH {STORED}, {DAILY_TOTALS}
SELECT subject_id, local_date, source, n, CAST(total_exact AS DOUBLE) AS total
FROM daily WHERE type = 'HKQuantityTypeIdentifierStepCount'"""

DOMINANT_STEP_SOURCE_SQL = f"""WITH {STORED}, {DAILY_TOTALS}
SELECT subject_id, local_date, source, n, CAST(total_exact AS DOUBLE) AS total
FROM dominant WHERE type = 'HKQuantityTypeIdentifierStepCount'"""

DOMINANT_SOURCE_ALL_TYPES_SQL = f"""WITH {STORED}, {DAILY_TOTALS}
SELECT subject_id, type, local_date, source, n, CAST(total_exact AS DOUBLE) AS total
FROM dominant WHERE type LIKE 'HKQuantityTypeIdentifier%'"""


def dedup_sum_sql(type_: str, period: str) -> str:
    """Dominant-device sum of one metric per subject and period, rounded to 2 decimals."""
    return f"""WITH {STORED}, {DAILY_TOTALS}
SELECT subject_id, {period} AS period, CAST(round(sum(total_exact), 2) AS DOUBLE) AS value,
       count(*) AS n
FROM dominant WHERE type = '{type_}' GROUP BY ALL"""


def plain_agg_sql(type_: str, period: str, agg: str, source_filter: str = "") -> str:
    """All-device aggregate of one metric per subject and period, unrounded."""
    value = {
        "sum": f"CAST(sum({_f(EXACT, c='value')}) AS DOUBLE)",
        "avg": f"avg({_f(NUM, c='value')})",
        "min": f"min({_f(NUM, c='value')})",
        "max": f"max({_f(NUM, c='value')})",
        "count": "CAST(count(*) AS DOUBLE)",
    }[agg]
    return f"""WITH {STORED}
SELECT subject_id, {period} AS period, {value} AS value, count(*) AS n
FROM stored WHERE type = '{type_}' AND local_date IS NOT NULL {source_filter} GROUP BY ALL"""


DAY = "strftime(local_date, '%Y-%m-%d')"
MONTH = "strftime(local_date, '%Y-%m')"
WEEK_OF_DAY = _f(WEEK, d="local_date")
Q = "HKQuantityTypeIdentifier"

WEEKLY_DEDUP_STEPS_SQL = dedup_sum_sql(Q + "StepCount", WEEK_OF_DAY)
DAILY_DEDUP_STEPS_SQL = dedup_sum_sql(Q + "StepCount", DAY)
MONTHLY_DEDUP_STEPS_SQL = dedup_sum_sql(Q + "StepCount", MONTH)
TOTAL_DEDUP_STEPS_SQL = dedup_sum_sql(Q + "StepCount", "'all'")
DAILY_ACTIVE_ENERGY_SQL = dedup_sum_sql(Q + "ActiveEnergyBurned", DAY)
WEEKLY_ACTIVE_ENERGY_SQL = dedup_sum_sql(Q + "ActiveEnergyBurned", WEEK_OF_DAY)
DAILY_STEPS_OF_SOURCE_SQL = plain_agg_sql(Q + "StepCount", DAY, "sum",
                                          "AND source = 'Nabız Sağlık'")
DAILY_NAIVE_STEPS_SQL = plain_agg_sql(Q + "StepCount", DAY, "sum")
DAILY_MEAN_HEART_RATE_SQL = plain_agg_sql(Q + "HeartRate", DAY, "avg")
MONTHLY_MIN_HEART_RATE_SQL = plain_agg_sql(Q + "HeartRate", MONTH, "min")
MONTHLY_MAX_HEART_RATE_SQL = plain_agg_sql(Q + "HeartRate", MONTH, "max")
WEEKLY_SLEEP_RECORD_COUNT_SQL = plain_agg_sql("HKCategoryTypeIdentifierSleepAnalysis",
                                              WEEK_OF_DAY, "count")
DAILY_HRV_SQL = plain_agg_sql(Q + "HeartRateVariabilitySDNN", DAY, "avg")
DAILY_RESTING_HR_SQL = plain_agg_sql(Q + "RestingHeartRate", DAY, "avg")
WEEKLY_BODY_MASS_SQL = plain_agg_sql(Q + "BodyMass", WEEK_OF_DAY, "avg")
MONTHLY_BODY_MASS_SQL = plain_agg_sql(Q + "BodyMass", MONTH, "avg")
MONTHLY_VO2MAX_SQL = plain_agg_sql(Q + "VO2Max", MONTH, "avg")

METRIC_DAILY_ROLLUP_SQL = f"""WITH {STORED}, {DAILY_TOTALS},
nums AS (SELECT subject_id, type, local_date, source, {_f(NUM, c='value')} AS x, {_f(EXACT, c='value')} AS xe
         FROM stored WHERE type LIKE 'HKQuantityTypeIdentifier%' AND local_date IS NOT NULL),
agg AS (SELECT subject_id, type, local_date, CAST(sum(xe) AS DOUBLE) AS sum_all, avg(x) AS avg_value,
               min(x) AS min_value, max(x) AS max_value, count(*) AS n_samples,
               count(DISTINCT coalesce(source, chr(0) || 'null')) AS n_sources
        FROM nums GROUP BY ALL)
SELECT a.subject_id, a.type, a.local_date, CAST(d.total_exact AS DOUBLE) AS sum_dedup, a.sum_all,
       a.avg_value, a.min_value, a.max_value, a.n_samples, a.n_sources
FROM agg a JOIN dominant d USING (subject_id, type, local_date)"""

OVERCOUNT_RATIO_SQL = f"""WITH {STORED}, {DAILY_TOTALS},
naive AS (SELECT subject_id, type, sum(total_exact) AS s FROM daily GROUP BY ALL),
dd AS (SELECT subject_id, type, sum(total_exact) AS s FROM dominant GROUP BY ALL)
SELECT n.subject_id, n.type, CAST(n.s AS DOUBLE) AS naive_sum, CAST(d.s AS DOUBLE) AS dedup_sum,
       CASE WHEN d.s <> 0 THEN CAST(n.s AS DOUBLE) / CAST(d.s AS DOUBLE) - 1 END AS overcount
FROM naive n JOIN dd d USING (subject_id, type)
WHERE n.type IN ('HKQuantityTypeIdentifierStepCount', 'HKQuantityTypeIdentifierActiveEnergyBurned',
                 'HKQuantityTypeIdentifierDistanceWalkingRunning')"""

SOURCE_SHARE_DAILY_SQL = f"""WITH {STORED}, {DAILY_TOTALS},
ranked AS (SELECT *, row_number() OVER (PARTITION BY subject_id, type, local_date
                       ORDER BY n DESC, total_exact DESC NULLS LAST, source ASC NULLS LAST) AS rk,
                  sum(total_exact) OVER (PARTITION BY subject_id, type, local_date) AS day_total
           FROM daily)
SELECT subject_id, type, local_date, source, n, CAST(total_exact AS DOUBLE) AS total,
       CASE WHEN day_total <> 0 THEN CAST(total_exact AS DOUBLE) / CAST(day_total AS DOUBLE) END AS share,
       rk = 1 AS dominant
FROM ranked
WHERE type IN ('HKQuantityTypeIdentifierStepCount', 'HKQuantityTypeIdentifierActiveEnergyBurned',
               'HKQuantityTypeIdentifierDistanceWalkingRunning')"""

SEGMENTS = f"""
segments AS (
  SELECT subject_id, source, value, {_f(WALL_CLOCK, c='start_raw')} AS start_local,
         {_f(LOCAL_DATE, c='end_raw')} AS night, {SECONDS} AS seconds
  FROM stored WHERE type = 'HKCategoryTypeIdentifierSleepAnalysis' AND end_raw IS NOT NULL)"""


def _stage_minutes(cond: str) -> str:
    return (f"CAST(round(CAST(sum(CASE WHEN {cond} THEN seconds ELSE 0 END) AS DECIMAL(30,6)) "
            f"/ 60, 1) AS DOUBLE)")


_SP = "HKCategoryValueSleepAnalysis"
NIGHTS = f"""
nights AS (
  SELECT subject_id, night,
    {_stage_minutes(f"value IN ('{_SP}AsleepCore', '{_SP}AsleepDeep', '{_SP}AsleepREM', '{_SP}AsleepUnspecified')")} AS asleep_min,
    {_stage_minutes(f"value = '{_SP}AsleepREM'")} AS rem_min,
    {_stage_minutes(f"value = '{_SP}AsleepDeep'")} AS deep_min,
    {_stage_minutes(f"value = '{_SP}AsleepCore'")} AS core_min,
    {_stage_minutes(f"value = '{_SP}Awake'")} AS awake_min,
    {_stage_minutes(f"value = '{_SP}InBed'")} AS in_bed_min
  FROM segments WHERE night IS NOT NULL GROUP BY subject_id, night)"""

SLEEP_NIGHTS_SQL = f"WITH {STORED}, {SEGMENTS}, {NIGHTS} SELECT * FROM nights"

NIGHT_BEDTIMES_SQL = f"""WITH {STORED}, {SEGMENTS}
SELECT subject_id, night,
       (epoch(min(start_local)) - epoch(CAST(night AS TIMESTAMP))) / 60.0 AS bedtime_min,
       count(*) AS n_segments, count(DISTINCT source) AS n_sources
FROM segments WHERE night IS NOT NULL GROUP BY subject_id, night"""

WORKOUT_SUMMARY_SQL = f"""WITH {STORED_WORKOUTS}
SELECT subject_id, activity, count(*) AS n,
       CAST(round(sum(minutes_exact), 1) AS DOUBLE) AS total_min,
       CAST(round(avg(minutes_exact), 1) AS DOUBLE) AS avg_min
FROM stored_workouts WHERE local_date IS NOT NULL GROUP BY subject_id, activity"""

WORKOUT_SUMMARY_MONTHLY_SQL = f"""WITH {STORED_WORKOUTS}
SELECT subject_id, strftime(local_date, '%Y-%m') AS month, activity, count(*) AS n,
       CAST(round(sum(minutes_exact), 1) AS DOUBLE) AS total_min,
       CAST(round(avg(minutes_exact), 1) AS DOUBLE) AS avg_min
FROM stored_workouts WHERE local_date IS NOT NULL GROUP BY ALL"""

WORKOUT_DAILY_SQL = f"""WITH {STORED_WORKOUTS}
SELECT subject_id, local_date, count(*) AS workout_n,
       CAST(round(sum(minutes_exact), 1) AS DOUBLE) AS workout_min
FROM stored_workouts WHERE local_date IS NOT NULL GROUP BY ALL"""

RAW_LOCAL_DATE_SQL = f"SELECT *, {_f(LOCAL_DATE, c='start_raw')} AS local_date FROM record_rows"
RAW_NUMERIC_VALUE_SQL = f"SELECT *, {_f(NUM, c='value')} AS value_num FROM record_rows"

ANNOUNCEMENTS_SQL = """
SELECT arg_min(archive_id, (received_at, archive_id)) AS archive_id,
       coalesce(arg_min(subject_id, (received_at, archive_id)),
                arg_min(subject_id, (received_at, archive_id)) FILTER (WHERE subject_id IS NOT NULL),
                regexp_extract(path, '([^/]*)/[^/]*$', 1)) AS subject_id,
       path, min(received_at) AS received_at,
       arg_min(export_date_raw, (received_at, archive_id)) AS export_date_raw,
       arg_min(locale, (received_at, archive_id)) AS locale,
       arg_min(size_bytes, (received_at, archive_id)) AS size_bytes,
       count(*) AS n_announcements
FROM export_archives GROUP BY path"""

SNAPSHOT_OVERLAP_SQL = f"""WITH {STORED},
per_path AS (SELECT path, any_value(subject_id) AS subject_id,
                    count(DISTINCT position) AS n_rows FROM record_rows GROUP BY path),
new_rows AS (SELECT path, count(*) AS n_new FROM stored GROUP BY path)
SELECT p.subject_id, p.path, a.received_at, p.n_rows, coalesce(n.n_new, 0) AS n_new,
       p.n_rows - coalesce(n.n_new, 0) AS n_seen
FROM per_path p LEFT JOIN arrivals a USING (path) LEFT JOIN new_rows n USING (path)"""

DROPPED_BY_NEWER_EXPORT_SQL = f"""WITH {STORED},
newest AS (
  SELECT subject_id, arg_max(r.path, (a.received_at, r.path)) AS newest_path
  FROM (SELECT DISTINCT subject_id, path FROM record_rows) r LEFT JOIN arrivals a USING (path)
  GROUP BY subject_id),
newest_content AS (
  SELECT DISTINCT r.subject_id, coalesce(type, '') AS t, coalesce(source, '') AS s,
         coalesce(start_raw, '') AS st, coalesce(end_raw, '') AS e, coalesce(value, '') AS v,
         coalesce(unit, '') AS u
  FROM record_rows r JOIN newest n ON r.subject_id = n.subject_id AND r.path = n.newest_path)
SELECT s.subject_id, n.newest_path, s.type, count(*) AS n_absent
FROM stored s JOIN newest n USING (subject_id)
WHERE NOT EXISTS (SELECT 1 FROM newest_content c WHERE c.subject_id = s.subject_id
   AND c.t = coalesce(s.type, '') AND c.s = coalesce(s.source, '') AND c.st = coalesce(s.start_raw, '')
   AND c.e = coalesce(s.end_raw, '') AND c.v = coalesce(s.value, '') AND c.u = coalesce(s.unit, ''))
GROUP BY ALL"""

RECORD_VALIDATION_SQL = f"""WITH {STORED},
checks AS (
  SELECT subject_id, type, {_f(WALL_CLOCK, c='start_raw')} AS st, {_f(WALL_CLOCK, c='end_raw')} AS en,
         end_raw, value FROM stored),
problems AS (
  SELECT subject_id, type, 'bad_start' AS problem FROM checks WHERE st IS NULL
  UNION ALL SELECT subject_id, type, 'missing_end' FROM checks WHERE end_raw IS NULL
  UNION ALL SELECT subject_id, type, 'bad_end' FROM checks WHERE end_raw IS NOT NULL AND en IS NULL
  UNION ALL SELECT subject_id, type, 'end_before_start' FROM checks WHERE en < st
  UNION ALL SELECT subject_id, type, 'null_value' FROM checks WHERE value IS NULL
  UNION ALL SELECT subject_id, type, 'non_numeric_value' FROM checks
    WHERE type LIKE 'HKQuantityTypeIdentifier%' AND value IS NOT NULL AND NOT regexp_full_match(value,
      '[ \\t\\n\\r\\f\\x0B]*[+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?[ \\t\\n\\r\\f\\x0B]*'))
SELECT subject_id, type, problem, count(*) AS n FROM problems GROUP BY ALL"""

SUBJECT_OVERVIEW_SQL = f"""WITH {STORED}, {STORED_WORKOUTS},
paths AS (SELECT subject_id, count(DISTINCT path) AS n_archives FROM
          (SELECT subject_id, path FROM record_rows UNION SELECT subject_id, path FROM workout_rows)
          GROUP BY subject_id),
rec AS (SELECT subject_id, count(*) AS n_records, count(DISTINCT type) AS n_types,
               count(DISTINCT source) AS n_sources, min(local_date) AS first_day,
               max(local_date) AS last_day FROM stored GROUP BY subject_id),
wk AS (SELECT subject_id, count(*) AS n_workouts FROM stored_workouts GROUP BY subject_id)
SELECT p.subject_id, p.n_archives, coalesce(r.n_records, 0) AS n_records,
       coalesce(w.n_workouts, 0) AS n_workouts, coalesce(r.n_types, 0) AS n_types,
       coalesce(r.n_sources, 0) AS n_sources, r.first_day, r.last_day
FROM paths p LEFT JOIN rec r USING (subject_id) LEFT JOIN wk w USING (subject_id)"""

SUBJECT_FRESHNESS_SQL = f"""WITH
ann AS (SELECT *, coalesce(subject_id, regexp_extract(path, '([^/]*)/[^/]*$', 1)) AS subj,
               archive_id IN (SELECT archive_id FROM archive_entries) AS pending
        FROM export_archives),
per_subject AS (SELECT subj AS subject_id, max(received_at) AS last_received_at,
                       arg_max(export_date_raw, (received_at, archive_id)) AS last_export_date_raw,
                       count(DISTINCT path) FILTER (WHERE pending) AS n_pending
                FROM ann GROUP BY subj),
loaded AS (SELECT subject_id, max({_f(LOCAL_DATE, c='start_raw')}) AS last_day,
                  count(DISTINCT path) AS n_loaded FROM record_rows GROUP BY subject_id)
SELECT p.subject_id, p.last_received_at, p.last_export_date_raw, l.last_day,
       coalesce(l.n_loaded, 0) AS n_loaded, p.n_pending
FROM per_subject p LEFT JOIN loaded l USING (subject_id)"""

MERGE_RECORD_SNAPSHOTS_SQL = DEDUP_RECORDS_SQL
MERGE_WORKOUT_SNAPSHOTS_SQL = DEDUP_WORKOUTS_SQL

LATE_SYNCED_RECORDS_SQL = f"""WITH {STORED},
exports AS (SELECT path, {_f(LOCAL_DATE, c='arg_min(export_date_raw, (received_at, archive_id))')} AS export_day
            FROM export_archives GROUP BY path),
held AS (SELECT r.*, e.export_day FROM record_rows r LEFT JOIN exports e USING (path)),
recs AS (SELECT s.subject_id, s.source, s.local_date,
                (SELECT min(h.export_day) FROM held h WHERE h.subject_id = s.subject_id
                   AND h.type = s.type AND h.start_raw = s.start_raw
                   AND coalesce(h.source, '') = coalesce(s.source, '')
                   AND coalesce(h.end_raw, '') = coalesce(s.end_raw, '')
                   AND coalesce(h.value, '') = coalesce(s.value, '')
                   AND coalesce(h.unit, '') = coalesce(s.unit, '')) AS came,
                (SELECT min(b.export_day) FROM (SELECT DISTINCT subject_id, export_day FROM held) b
                 WHERE b.subject_id = s.subject_id AND b.export_day > s.local_date) AS due
         FROM stored s WHERE s.local_date IS NOT NULL)
SELECT subject_id, source, count(*) AS n_records, count(*) FILTER (WHERE came > due) AS n_late,
       max(date_diff('day', due, came)) FILTER (WHERE came > due) AS max_delay_days
FROM recs GROUP BY subject_id, source"""
