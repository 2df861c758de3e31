"""Whole sleeps, renamed devices and split days against brute-force versions."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import pytest

from vitalflow.operators.devices import renamed_sources, split_day_undercount
from vitalflow.schema import RECORD_COLUMNS, STEPS

SCHEMA = ", ".join(f"{c} {'date' if c == 'local_date' else 'string'}" for c in RECORD_COLUMNS)
NIGHT = dt.datetime(2026, 3, 1)


def record(spark_rows, subject, type_, source, value, start, end, unit=None):
    def written(t):
        return t if t is None or isinstance(t, str) else f"{t:%Y-%m-%d %H:%M:%S} +0300"

    day = start.date() if isinstance(start, dt.datetime) else None
    spark_rows.append((subject, type_, source, unit, value, written(start), written(end), None, "p", day))


def slow_sessions(rows):
    """Sleeps of one subject, with the covered minutes counted second by second."""
    found, open_ = [], None
    for start, end, stage in sorted(rows):
        if open_ is None or start > open_["end"] + dt.timedelta(minutes=60):
            open_ = {"start": start, "end": end, "asleep": set(), "in_bed": set(), "n": 0}
            found.append(open_)
        open_["end"], open_["n"] = max(open_["end"], end), open_["n"] + 1
        seconds = range(int((start - NIGHT).total_seconds()), int((end - NIGHT).total_seconds()))
        if stage in ("AsleepCore", "AsleepDeep", "AsleepREM", "AsleepUnspecified"):
            open_["asleep"].update(seconds)
        elif stage == "InBed":
            open_["in_bed"].update(seconds)
    return sorted((s["start"], s["end"], s["end"].date(), len(s["asleep"]) / 60, len(s["in_bed"]) / 60, s["n"]) for s in found)


def test_three_names_on_one_sample_give_three_pairs(spark):
    rows = []
    for name, samples in {"Phone": range(4), "PHONE ": range(3), None: [0], "": [9], "Other": [77]}.items():
        for i in samples:
            record(rows, "a", STEPS, name, str(i), NIGHT + dt.timedelta(hours=i), None, None if name == "Phone" else "")
    record(rows, "b", STEPS, "Other", "0", NIGHT, None)
    found = sorted(map(tuple, renamed_sources(spark.createDataFrame(rows, SCHEMA)).collect()))
    assert found == [("a", "", "PHONE ", 1, 2, 3, 0.5), ("a", "", "Phone", 1, 2, 4, 0.5), ("a", "PHONE ", "Phone", 3, 3, 4, 1.0)]


def slow_undercount(samples):
    """``samples`` of one day by source, in pairs; the dominant source first."""
    dominant = max(samples, key=lambda s: (len(samples[s]), sum(x or 0 for *_, x in samples[s])))
    missed = defaultdict(float)
    for source in samples.keys() - {dominant}:
        for start, end, x in samples[source]:
            if end >= start and not any(a < end and start < b for a, b, _ in samples[dominant] if b >= a):
                missed[source] += x or 0
    return sum(x or 0 for *_, x in samples[dominant]), max([0.0, *missed.values()])


def test_split_days_match_all_pairs(spark):
    pick, rows, counted, missed, split = random.Random(5), [], 0, 0, 0
    for day in range(40):
        samples = defaultdict(list)
        for source, hours, n in (("Watch", (0, 14), 9), ("Phone", (9, 23), 7), (None, (0, 23), pick.randrange(6))):
            for _ in range(n if day % 5 or source == "Watch" else 0):
                start = NIGHT + dt.timedelta(days=day, minutes=pick.randrange(60 * hours[0], 60 * hours[1], 10))
                end = start + dt.timedelta(minutes=pick.choice([-10, 0, 0, 10, 20, 60]))
                value = pick.choice([None, -3, *range(1, 50)])
                samples[source].append((start, end, value))
                record(rows, "a", STEPS, source, None if value is None else f"{value} steps", start, end)
        dominant, most = slow_undercount(samples)
        counted, missed, split = counted + dominant, missed + most, split + (most > 0)
    record(rows, "b", STEPS, "Watch", "0", NIGHT, NIGHT)
    found = sorted(map(tuple, split_day_undercount(spark.createDataFrame(rows, SCHEMA), [STEPS]).collect()))
    assert found == [("a", STEPS, 40, split, counted, missed, missed / counted), ("b", STEPS, 1, 0, 0.0, 0.0, None)]
    assert 0 < split < 40
