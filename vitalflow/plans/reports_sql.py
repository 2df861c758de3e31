"""Reference SQL (DuckDB dialect) for the report jobs, used to test them."""

from __future__ import annotations

from vitalflow.plans.analytics_sql import (
    DAILY_TOTALS, NIGHTS, NUM, SEGMENTS, STORED, STORED_WORKOUTS, WEEK,
)

Q = "HKQuantityTypeIdentifier"
_NUM = NUM.format(c="value")
_WEEK = WEEK.format(d="local_date")

DAILY = f"""
d_steps AS (SELECT subject_id, local_date AS day, CAST(round(total_exact, 2) AS DOUBLE) AS steps
            FROM dominant WHERE type = '{Q}StepCount'),
d_energy AS (SELECT subject_id, local_date AS day,
                    CAST(round(total_exact, 2) AS DOUBLE) AS active_energy
             FROM dominant WHERE type = '{Q}ActiveEnergyBurned'),
d_rhr AS (SELECT subject_id, local_date AS day, avg({_NUM}) AS resting_hr FROM stored
          WHERE type = '{Q}RestingHeartRate' AND local_date IS NOT NULL GROUP BY ALL),
d_wk AS (SELECT subject_id, local_date AS day, count(*) AS workout_n,
                CAST(round(sum(minutes_exact), 1) AS DOUBLE) AS workout_min
         FROM stored_workouts WHERE local_date IS NOT NULL GROUP BY ALL),
d_days AS (SELECT subject_id, day FROM d_steps UNION SELECT subject_id, day FROM d_energy
           UNION SELECT subject_id, day FROM d_rhr UNION SELECT subject_id, night FROM nights
           UNION SELECT subject_id, day FROM d_wk),
daily_rows AS (
  SELECT k.subject_id, k.day, s.steps, e.active_energy, r.resting_hr, n.asleep_min, n.rem_min,
         n.deep_min, n.core_min, n.awake_min, n.in_bed_min, w.workout_n, w.workout_min
  FROM d_days k LEFT JOIN d_steps s USING (subject_id, day) LEFT JOIN d_energy e USING (subject_id, day)
  LEFT JOIN d_rhr r USING (subject_id, day)
  LEFT JOIN nights n ON n.subject_id = k.subject_id AND n.night = k.day
  LEFT JOIN d_wk w USING (subject_id, day))"""

_BASE = f"{STORED}, {STORED_WORKOUTS}, {DAILY_TOTALS}, {SEGMENTS}, {NIGHTS}"

DAILY_SUMMARY_SQL = f"WITH {_BASE}, {DAILY} SELECT * FROM daily_rows"

WEEKLY_REVIEW_SQL = f"""WITH {_BASE}, {DAILY},
wk AS (SELECT *, day - CAST(isodow(day) - 1 AS INTEGER) AS week_start FROM daily_rows)
SELECT subject_id, week_start, week_start + 6 AS week_end,
       CAST(sum(workout_n) AS BIGINT) AS workout_n,
       CAST(sum(CAST(workout_min AS DECIMAL(30,1))) AS DOUBLE) AS workout_min,
       count(asleep_min) AS nights, avg(asleep_min) AS avg_asleep_min,
       CAST(sum(CAST(steps AS DECIMAL(30,2))) AS DOUBLE) AS steps,
       CASE WHEN count(steps) > 0
            THEN CAST(sum(CAST(steps AS DECIMAL(30,2))) AS DOUBLE) / count(steps) END AS avg_daily_steps,
       avg(resting_hr) AS resting_hr,
       arg_max(resting_hr, day) FILTER (WHERE resting_hr IS NOT NULL)
         - arg_min(resting_hr, day) FILTER (WHERE resting_hr IS NOT NULL) AS resting_hr_change
FROM wk GROUP BY subject_id, week_start"""

MONTHLY_SUMMARY_SQL = f"""WITH {_BASE},
day_steps AS (SELECT subject_id, strftime(local_date, '%Y-%m') AS month, {_WEEK} AS period,
                     total_exact FROM dominant WHERE type = '{Q}StepCount'),
w_steps AS (SELECT subject_id, month, period, CAST(round(sum(total_exact), 2) AS DOUBLE) AS steps
            FROM day_steps GROUP BY ALL),
w_means AS (SELECT subject_id, strftime(local_date, '%Y-%m') AS month, {_WEEK} AS period,
                   avg({_NUM}) FILTER (WHERE type = '{Q}RestingHeartRate') AS resting_hr,
                   avg({_NUM}) FILTER (WHERE type = '{Q}BodyMass') AS body_mass
            FROM stored WHERE type IN ('{Q}RestingHeartRate', '{Q}BodyMass')
              AND local_date IS NOT NULL GROUP BY ALL),
w_keys AS (SELECT subject_id, month, period FROM w_steps
           UNION SELECT subject_id, month, period FROM w_means),
weeks AS (SELECT k.*, s.steps, m.resting_hr, m.body_mass FROM w_keys k
          LEFT JOIN w_steps s USING (subject_id, month, period)
          LEFT JOIN w_means m USING (subject_id, month, period)),
m_bm AS (SELECT subject_id, month,
                arg_max(body_mass, period) FILTER (WHERE body_mass IS NOT NULL)
                  - arg_min(body_mass, period) FILTER (WHERE body_mass IS NOT NULL) AS body_mass_change
         FROM weeks GROUP BY ALL),
m_steps AS (SELECT subject_id, month, CAST(round(sum(total_exact), 2) AS DOUBLE) AS month_steps
            FROM day_steps GROUP BY ALL),
m_wk AS (SELECT subject_id, strftime(local_date, '%Y-%m') AS month, count(*) AS workout_n,
                CAST(round(sum(minutes_exact), 1) AS DOUBLE) AS workout_min
         FROM stored_workouts WHERE local_date IS NOT NULL GROUP BY ALL),
m_sleep AS (SELECT subject_id, strftime(night, '%Y-%m') AS month, avg(asleep_min) AS avg_asleep_min
            FROM nights GROUP BY ALL)
SELECT w.subject_id, w.month, w.period, w.steps, w.resting_hr, w.body_mass, s.month_steps,
       b.body_mass_change, k.workout_n, k.workout_min, z.avg_asleep_min
FROM weeks w LEFT JOIN m_steps s USING (subject_id, month) LEFT JOIN m_bm b USING (subject_id, month)
LEFT JOIN m_wk k USING (subject_id, month) LEFT JOIN m_sleep z USING (subject_id, month)"""

_CHANGE = ("{m} - last_value({m} IGNORE NULLS) OVER (PARTITION BY subject_id, year ORDER BY period "
           "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS {m}_change")

YEARLY_SUMMARY_SQL = f"""WITH {_BASE},
y_steps AS (SELECT subject_id, strftime(local_date, '%Y-%m') AS period,
                   CAST(round(sum(total_exact), 2) AS DOUBLE) AS steps
            FROM dominant WHERE type = '{Q}StepCount' GROUP BY ALL),
y_means AS (SELECT subject_id, strftime(local_date, '%Y-%m') AS period,
                   avg({_NUM}) FILTER (WHERE type = '{Q}RestingHeartRate') AS resting_hr,
                   avg({_NUM}) FILTER (WHERE type = '{Q}BodyMass') AS body_mass,
                   avg({_NUM}) FILTER (WHERE type = '{Q}VO2Max') AS vo2max
            FROM stored WHERE type IN ('{Q}RestingHeartRate', '{Q}BodyMass', '{Q}VO2Max')
              AND local_date IS NOT NULL GROUP BY ALL),
y_keys AS (SELECT subject_id, period FROM y_steps UNION SELECT subject_id, period FROM y_means),
months AS (SELECT k.subject_id, substr(k.period, 1, 4) AS year, k.period, s.steps, m.resting_hr,
                  m.body_mass, m.vo2max
           FROM y_keys k LEFT JOIN y_steps s USING (subject_id, period)
           LEFT JOIN y_means m USING (subject_id, period)),
changes AS (SELECT subject_id, year, period, steps, {_CHANGE.format(m='steps')}, resting_hr,
                   {_CHANGE.format(m='resting_hr')}, body_mass, {_CHANGE.format(m='body_mass')},
                   vo2max, {_CHANGE.format(m='vo2max')} FROM months),
y_wk AS (SELECT subject_id, strftime(local_date, '%Y') AS year, count(*) AS year_workout_n,
                CAST(round(sum(minutes_exact), 1) AS DOUBLE) AS year_workout_min
         FROM stored_workouts WHERE local_date IS NOT NULL GROUP BY ALL)
SELECT c.*, w.year_workout_n, w.year_workout_min
FROM changes c LEFT JOIN y_wk w USING (subject_id, year)"""

_BASELINE = ("avg({m}) OVER (PARTITION BY subject_id ORDER BY day RANGE BETWEEN INTERVAL 10 DAY "
             "PRECEDING AND INTERVAL 1 DAY PRECEDING) AS {m}_baseline")

READINESS_CHECK_SQL = f"""WITH {STORED}, {SEGMENTS}, {NIGHTS},
r_means AS (SELECT subject_id, local_date AS day,
                   avg({_NUM}) FILTER (WHERE type = '{Q}RestingHeartRate') AS resting_hr,
                   avg({_NUM}) FILTER (WHERE type = '{Q}HeartRateVariabilitySDNN') AS hrv
            FROM stored WHERE type IN ('{Q}RestingHeartRate', '{Q}HeartRateVariabilitySDNN')
              AND local_date IS NOT NULL GROUP BY ALL),
r_keys AS (SELECT subject_id, night AS day FROM nights UNION SELECT subject_id, day FROM r_means),
r_days AS (SELECT k.subject_id, k.day, n.asleep_min, m.resting_hr, m.hrv FROM r_keys k
           LEFT JOIN nights n ON n.subject_id = k.subject_id AND n.night = k.day
           LEFT JOIN r_means m ON m.subject_id = k.subject_id AND m.day = k.day),
r_base AS (SELECT *, {_BASELINE.format(m='asleep_min')}, {_BASELINE.format(m='resting_hr')},
                  {_BASELINE.format(m='hrv')} FROM r_days),
r_flags AS (SELECT *,
  CASE WHEN asleep_min IS NOT NULL AND asleep_min_baseline IS NOT NULL
       THEN CAST(asleep_min < 0.85 * asleep_min_baseline AS INTEGER) END AS f1,
  CASE WHEN resting_hr IS NOT NULL AND resting_hr_baseline IS NOT NULL
       THEN CAST(resting_hr > 1.05 * resting_hr_baseline AS INTEGER) END AS f2,
  CASE WHEN hrv IS NOT NULL AND hrv_baseline IS NOT NULL
       THEN CAST(hrv < 0.90 * hrv_baseline AS INTEGER) END AS f3 FROM r_base)
SELECT subject_id, day, asleep_min, asleep_min_baseline, resting_hr, resting_hr_baseline, hrv,
       hrv_baseline,
       CASE WHEN f1 IS NULL AND f2 IS NULL AND f3 IS NULL THEN NULL
            WHEN coalesce(f1, 0) + coalesce(f2, 0) + coalesce(f3, 0) = 0 THEN 'full'
            WHEN coalesce(f1, 0) + coalesce(f2, 0) + coalesce(f3, 0) = 1 THEN 'moderate'
            ELSE 'rest' END AS readiness
FROM r_flags"""

SLEEP_REPORT_SQL = f"""WITH {STORED}, {SEGMENTS}, {NIGHTS},
beds AS (SELECT subject_id, night,
                (epoch(min(start_local)) - epoch(CAST(night AS TIMESTAMP))) / 60.0 AS bedtime_min
         FROM segments WHERE night IS NOT NULL GROUP BY subject_id, night),
nb AS (SELECT n.*, b.bedtime_min FROM nights n JOIN beds b USING (subject_id, night))
SELECT subject_id, count(*) AS nights, avg(asleep_min) AS avg_asleep_min,
       stddev_samp(asleep_min) AS stddev_asleep_min,
       CASE WHEN sum(CAST(asleep_min AS DECIMAL(30,1))) <> 0 THEN
         CAST(sum(CAST(rem_min AS DECIMAL(30,1))) AS DOUBLE) / CAST(sum(CAST(asleep_min AS DECIMAL(30,1))) AS DOUBLE) END AS rem_share,
       CASE WHEN sum(CAST(asleep_min AS DECIMAL(30,1))) <> 0 THEN
         CAST(sum(CAST(deep_min AS DECIMAL(30,1))) AS DOUBLE) / CAST(sum(CAST(asleep_min AS DECIMAL(30,1))) AS DOUBLE) END AS deep_share,
       CASE WHEN sum(CAST(asleep_min AS DECIMAL(30,1))) <> 0 THEN
         CAST(sum(CAST(core_min AS DECIMAL(30,1))) AS DOUBLE) / CAST(sum(CAST(asleep_min AS DECIMAL(30,1))) AS DOUBLE) END AS core_share,
       stddev_samp(bedtime_min) AS bedtime_stddev_min,
       count(*) FILTER (WHERE asleep_min < 360) AS short_nights,
       count(*) FILTER (WHERE awake_min > 30) AS fragmented_nights
FROM nb GROUP BY subject_id"""
