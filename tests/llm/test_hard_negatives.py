"""Hard negatives against a ranking of all rows for each anchor, on made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest

from vitalflow.llm import hard_negatives


def slow_negatives(rows, is_anchor, scale, positives, negatives):
    ints = [(i, label, [math.floor(scale * x) for x in v]) for i, v, label in rows]
    found = []
    for at, (anchor, label, vector) in enumerate(ints):
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, v)), i, other) for k, (i, other, v) in enumerate(ints) if k != at)
        for score, positive, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(i, -s) for s, i, other in scored if other != label and 50 * -score <= 100 * -s <= 95 * -score]
            found += [(anchor, positive, rank, i, -score, s) for rank, (i, s) in enumerate(fits[:negatives], 1)]
    return sorted(found)


@pytest.mark.parametrize("block_rows, digits", [(4096, 3), (70, 3), (70, 0)])
def test_same_as_ranking_all(spark, block_rows, digits):
    """With no digits after the point most scores are ties."""
    pick = random.Random(block_rows + digits)
    rows = [(i, [round(pick.gauss(0, 1) + (j == i % 4), digits) for j in range(pick.choice([7, 8]))], i % 4) for i in range(600)]
    rows += [(1000 + i, [0.0] * 8, 1) for i in range(10)]
    odd = [(10, None, 1), (20, [1.0] * 8, None), (30, [1.0, None], 2), (40, [float("nan")] * 8, 2), (50, [float("inf")], 3), (None, [1.0] * 8, 1)]
    table = spark.createDataFrame([(*r, 0) for r in rows + odd], "vec_id bigint, embedding array<double>, label int, row int")
    found = hard_negatives.hard_negatives(table.repartition(3), "vec_id % 10 = 0", scale=16, positives=4, block_rows=block_rows)
    expected = slow_negatives(rows, lambda i: i % 10 == 0, 16, 4, 3)
    assert sorted(map(tuple, found.collect())) == expected
    assert len(expected) > 300


def test_reading_stops_early():
    make = np.random.default_rng(4)
    vectors = np.abs(make.normal(0, 1, (5000, 1))) ** 3 * make.normal(10, 1, (5000, 3))
    vectors = vectors.astype(np.int64)
    block = hard_negatives.Block(np.arange(5000), np.arange(5000), np.zeros(5000), vectors)
    (chosen,), scores, read = block.best(np.array([3, 2, 1]), np.ones(5000, bool), [(hard_negatives.LOWEST, hard_negatives.HIGHEST)], 5)
    every = vectors @ np.array([3, 2, 1])
    assert chosen.tolist() == np.lexsort((np.arange(5000), -every))[:5].tolist() and (scores[chosen] == every[chosen]).all()
    assert read < 500


def test_repeated_and_no_rows(spark):
    rows = spark.createDataFrame([(0, [2.0], 1), (0, [2.0], 1), (5, [1.0], 2), (6, [1.0], 2)], "vec_id bigint, embedding array<float>, label int")
    found = hard_negatives.hard_negatives(rows, "vec_id = 0", scale=10)
    assert sorted(map(tuple, found.collect())) == [(0, 0, 1, 5, 400, 200)] * 2 + [(0, 0, 2, 6, 400, 200)] * 2
    assert hard_negatives.hard_negatives(rows.limit(0), "vec_id = 0").count() == 0
    assert hard_negatives.hard_negatives(rows, "vec_id = 77").count() == 0
