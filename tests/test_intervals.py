"""The per-moment priority merge against a second-by-second brute force."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

from vitalflow.operators.intervals import interval_priority_merge
from vitalflow.schema import STEPS

COLS = "subject_id string, type string, source string, value string, start_raw string, " \
       "end_raw string, local_date date"


def _ts(base: dt.datetime, sec: int, off: str) -> str:
    return (base + dt.timedelta(seconds=sec)).strftime("%Y-%m-%d %H:%M:%S") + " " + off


def _samples():
    """Made-up step samples of two subjects: overlapping devices, a NULL source, a sample
    across an hour boundary, a zero-length sample and one without an end."""
    rng = random.Random(7)
    base = dt.datetime(2026, 3, 1, 9, 30, 0)
    rows = []
    for subject, off in (("s1", "+0300"), ("s2", "-0500")):
        for source in ("watch", "phone", None):
            for _ in range(12):
                start = rng.randrange(0, 4 * 3600)
                length = rng.choice([30, 300, 900, 2400])
                rows.append((subject, STEPS, source, str(rng.randrange(1, 500)),
                             _ts(base, start, off), _ts(base, start + length, off)))
        rows.append((subject, STEPS, "watch", "70", _ts(base, 100, off), _ts(base, 100, off)))
        rows.append((subject, STEPS, "phone", "80", _ts(base, 200, off), None))
    return rows


def _brute_force(rows):
    """Per second: the highest-priority source active keeps the second for all of its
    active samples; each sample adds value / length per kept second to its start day."""
    counts = defaultdict(int)
    for r in rows:
        counts[(r[0], r[2])] += 1
    expected = defaultdict(float)
    by_subject = defaultdict(list)
    for r in rows:
        if r[5] is None:
            continue
        s = dt.datetime.strptime(r[4][:19], "%Y-%m-%d %H:%M:%S")
        e = dt.datetime.strptime(r[5][:19], "%Y-%m-%d %H:%M:%S")
        if e <= s:
            continue
        by_subject[r[0]].append((int(s.timestamp()), int(e.timestamp()), r[2], float(r[3]),
                                 r[4][:10]))
    for subject, samples in by_subject.items():
        placed = defaultdict(int)
        for _, _, src, _, _ in samples:
            placed[src] += 1
        order = sorted(placed, key=lambda s: (-placed[s], s is None, s or ""))
        rank = {s: i for i, s in enumerate(order)}
        lo = min(x[0] for x in samples)
        hi = max(x[1] for x in samples)
        for t in range(lo, hi):
            active = [x for x in samples if x[0] <= t < x[1]]
            if not active:
                continue
            best = min(rank[x[2]] for x in active)
            for x in active:
                if rank[x[2]] == best:
                    expected[(subject, x[4])] += x[3] / (x[1] - x[0])
    return expected


def test_merge_matches_brute_force(spark):
    rows = _samples()
    data = [r + (dt.date.fromisoformat(r[4][:10]),) for r in rows]
    df = spark.createDataFrame(data, COLS)
    out = {(r["subject_id"], str(r["local_date"])): r for r in
           interval_priority_merge(df, [STEPS]).collect()}
    expected = _brute_force(rows)
    assert set(out) == set(expected)
    for k, v in expected.items():
        assert abs(out[k]["value"] - v) < 1e-6, (k, out[k]["value"], v)
        assert out[k]["unplaced"] == 2


def test_merge_is_between_dominant_and_naive(spark, sf001):
    from pyspark.sql import functions as F

    from vitalflow.plans import analytics as A

    merged = A.interval_priority_merge(spark, sf001).where(F.col("type") == STEPS)
    naive = A.daily_naive_steps(spark, sf001).select(
        "subject_id", F.to_date("period").alias("local_date"), F.col("value").alias("naive"))
    j = merged.join(naive, ["subject_id", "local_date"])
    assert j.count() > 0
    assert j.where(F.col("value") > F.col("naive") + 1e-6).count() == 0


def test_groups_cut_by_batch_edges(spark):
    """Tiny Arrow batches cut groups across batches; the carried-over rows must give
    the same result."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(key)
    spark.conf.set(key, "3")
    try:
        test_merge_matches_brute_force(spark)
    finally:
        spark.conf.set(key, before)


def test_samples_of_years(spark):
    """A sample with a mistyped end year counts whole where it is alone, and yields to a
    better device for the time of its samples."""
    rows = [("alone", "watch", "5", "2026-03-01 09:30:00 +0000", "2999-03-01 09:30:00 +0000"),
            ("both", "phone", "1000", "2026-03-01 00:00:00 +0000", "2026-03-11 00:00:00 +0000"),
            ("both", "watch", "7", "2026-03-05 10:50:00 +0000", "2026-03-05 11:10:00 +0000"),
            ("both", "watch", "9", "2026-03-01 00:00:00 +0000", "2026-03-02 00:00:00 +0000"),
            ("both", "watch", None, "2026-03-10 23:30:00 +0000", "2026-03-11 00:30:00 +0000")]
    data = [(s, STEPS, *r, dt.date.fromisoformat(r[2][:10])) for s, *r in rows]
    found = interval_priority_merge(spark.createDataFrame(data, COLS), [STEPS])
    out = {(r["subject_id"], r["local_date"].day): (r["value"], r["covered_seconds"]) for r in found.collect()}
    ten_days, lost = 10 * 86400, 86400 + 1200 + 1800
    years = int((dt.datetime(2999, 3, 1) - dt.datetime(2026, 3, 1)).total_seconds())
    assert out[("alone", 1)] == (5.0, years)
    value, covered = out[("both", 1)]
    assert abs(value - (9 + 1000 * (ten_days - lost) / ten_days)) < 1e-9
    assert covered == 86400 + ten_days - lost
    assert out[("both", 5)] == (7.0, 1200)
    assert out[("both", 10)] == (None, 3600)
