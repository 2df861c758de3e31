"""Properties: the lenient number against a plain-Python statement of the rule, and
results that do not depend on partitioning."""

from __future__ import annotations

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from vitalflow.operators import prepare
from vitalflow.plans import analytics

LEADING = re.compile(r"\s*([+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?)", re.ASCII)


def lenient(text):
    if text is None:
        return None
    m = LEADING.match(text)
    return float(m.group(1)) if m else 0.0


# Made-up value texts mixing digits, signs, points, exponents, spaces, letters and
# non-ASCII digits, the kinds of junk the value column holds.
VALUES = st.one_of(st.none(), st.text(alphabet=list("0123456789+-.eE abc\t٣٤"), max_size=12))


@settings(max_examples=5, deadline=None)
@given(st.lists(VALUES, min_size=1, max_size=300))
def test_lenient_number_rule(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "value string")
    got = [r["value_num"] for r in prepare.with_numeric_value(df).collect()]
    assert got == [lenient(v) for v in values]


def test_flagship_ignores_partitioning(spark, sf001):
    keys = ("spark.sql.shuffle.partitions", "spark.sql.adaptive.enabled")
    before = [spark.conf.get(k) for k in keys]
    results = []
    try:
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            spark.conf.set("spark.sql.adaptive.enabled", "false")
            results.append(sorted(tuple(r) for r in
                                  analytics.weekly_dedup_steps(spark, sf001).collect()))
    finally:
        for k, v in zip(keys, before):
            spark.conf.set(k, v)
    assert results[0] == results[1] and results[0]
