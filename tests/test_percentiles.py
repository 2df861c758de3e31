"""Approximate percentiles: each result is a sample value whose rank is within 1% of n
(at least one rank) of the exact rank."""

from __future__ import annotations

import math

import pytest

from tests.conftest import duck
from vitalflow.plans import analytics, analytics_sql


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_percentile_ranks(spark, folder):
    import os

    from tests.conftest import data_root

    d = os.path.join(data_root(), folder)
    got = {(r["subject_id"], r["month"]): r for r in
           analytics.heart_rate_percentiles(spark, d).collect()}
    num = analytics_sql.NUM.format(c="value")
    rows = duck(d).execute(f"""WITH {analytics_sql.STORED}
        SELECT subject_id, strftime(local_date, '%Y-%m') AS month, list_sort(list({num})) AS xs
        FROM stored WHERE type = 'HKQuantityTypeIdentifierHeartRate' AND local_date IS NOT NULL
          AND value IS NOT NULL GROUP BY ALL""").fetchall()
    assert set(got) == {(r[0], r[1]) for r in rows}
    for subject, month, xs in rows:
        n = len(xs)
        r = got[(subject, month)]
        assert r["n"] == n
        tol = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= tol, (subject, month, q)
