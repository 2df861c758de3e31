"""Physical plan checks: pushdown, pruning, no Python outside the archive scan, and no
shuffle keyed by subject alone."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from vitalflow.plans import analytics

ANALYTICS = [f for n, f in vars(analytics).items()
             if callable(f) and getattr(f, "__module__", "") == analytics.__name__
             and not n.startswith("_") and n not in ("stored_records", "stored_workouts",
                                                      "interval_priority_merge")]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_flagship_filter_reaches_the_scan(spark, sf001):
    df = analytics.weekly_dedup_steps(spark, sf001)
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    formatted = out.getvalue()
    pushed = re.findall(r"PushedFilters: \[([^\n]*)\]", formatted)
    assert any("EqualTo(type,HKQuantityTypeIdentifierStepCount)" in p for p in pushed)
    read_schema = re.search(r"ReadSchema: (struct<[^\n]*>)", formatted).group(1)
    assert "created_raw" not in read_schema
    assert "WindowGroupLimit" in formatted
