"""Exact copies against a grouping in plain Python."""

from __future__ import annotations

import hashlib
from collections import defaultdict

import pytest

from vitalflow.llm import exact_copies

TEXTS = ["a", "A", "a ", None, "", "b", "a", "b", "a", "x" * 100_000, "é", "é", ""]


@pytest.mark.parametrize("keep", ["smallest", "largest"])
@pytest.mark.parametrize("runs, fan_in", [(1, 2), (5, 2), (64, 8)])
def test_groups(spark, keep, runs, fan_in):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id bigint, text string, digest string")
    groups = defaultdict(list)
    for i, t in enumerate(TEXTS):
        groups[t or ""].append(i)
    choose = max if keep == "largest" else min
    expected = {(i, choose(ids), len(ids), i == choose(ids), hashlib.sha256(t.encode()).hexdigest())
                for t, ids in groups.items() for i in ids}
    out = exact_copies.exact_copies(docs.repartition(7), keep=keep, runs=runs, fan_in=fan_in)
    assert {tuple(r) for r in out.collect()} == expected


def test_odd_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "b"), (1, "a"), (1, "a")], "doc_id bigint, text string")
    found = sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.kept) for r in exact_copies.exact_copies(docs).collect())
    assert found == [(0, 0, 1, True), (0, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True)]
    assert exact_copies.exact_copies(docs.limit(0)).count() == 0
    with pytest.raises(ValueError):
        exact_copies.exact_copies(docs, keep="first")


def test_every_level_merges_sorted_runs(spark):
    rows = spark.range(9).selectExpr("id", "cast(string(id) AS binary) AS digest", "id AS n_bytes", "id AS check", "cast(id AS int) AS run")
    merged = exact_copies.merge_runs(rows, runs=9, fan_in=3, keep="smallest")
    plan = merged._jdf.queryExecution().executedPlan().toString()
    assert plan.count("SortAggregate") == 6 and "HashAggregate" not in plan and plan.count("Sort [") >= 3
