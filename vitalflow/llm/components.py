"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.shared import written


def connected_components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest reachable node) for every node of ``edges``.

    ``edges`` has two bigint columns; direction, repeats, loops and NULL ends do not matter
    (an edge with a NULL end links nothing). Each round points neighbours at the smallest node
    of their neighbourhood, first over larger, then over smaller neighbours, until every node
    points at its component's smallest. Rounds grow with the logarithm of a component's length.
    Each is written to the shared folder. Nodes of any degree are fine: the joins have one row
    a node on one side, and the minima are combined before the shuffle.
    """
    a, b = edges.columns
    pairs = written(edges.where(F.col(a) != F.col(b))
                    .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct(), "links")
    state = None
    while True:
        both = pairs.unionAll(pairs.select(F.col("low").alias("high"), F.col("high").alias("low")))
        lowest = both.groupBy("high").agg(F.least(F.min("low"), F.first("high")).alias("to"))
        large = (both.join(lowest, "high").where("low > high")
                 .select(F.col("low").alias("high"), F.col("to").alias("low")).distinct())
        lowest = large.groupBy("high").agg(F.min("low").alias("to"))
        small = (large.join(lowest, "high").where("low != to")
                 .select(F.col("low").alias("high"), F.col("to").alias("low")))
        pairs = written(small.unionAll(lowest.select("high", F.col("to").alias("low"))).distinct(), "links")
        now = pairs.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if now == state:
            roots = pairs.select(F.col("low").alias("node")).distinct()
            return (pairs.select(F.col("high").alias("node"), F.col("low").alias("component"))
                    .unionAll(roots.select("node", F.col("node").alias("component"))))
        state = now
