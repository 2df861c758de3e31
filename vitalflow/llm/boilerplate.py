"""Boilerplate lines: lines that a large share of a site's pages have."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.shared import written


def drop_boilerplate(pages: DataFrame, id_col: str, site_col: str, text_col: str, ratio: float = 0.02,
                     least_pages: int = 5) -> DataFrame:
    """``id_col``, ``text`` without its site's boilerplate lines, and ``n_dropped`` per row.

    A line is boilerplate if more than ``ratio`` of its site's pages, and at least ``least_pages`` of them,
    contain it; on a smaller site all pages must, and there must be three, since two may just be copies.
    Repeats within a page count once. Lines are compared without outer ASCII white space, blank ones stay. NULL texts count as empty, pages with a NULL
    site form one site, repeated rows are pages of their own.

    The counts are combined before the shuffle, so neither a site nor a line needs to fit in one
    task. On average a site's list is at most 1 / ``ratio`` times as long as its pages.
    """
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = pages.select(F.col(id_col).alias("id"), F.coalesce(F.col(site_col).cast("string"), F.lit("")).alias("site"),
                        text.alias("text"))

    def mark(line):  # NULL for a blank line; a 64-bit hash else
        inner = F.btrim(line, F.lit(" \t\r\v\f"))
        return F.when(F.length(inner) > 0, F.xxhash64(inner))

    marks = F.array_distinct(F.transform(F.split("text", "\n"), mark))
    totals = rows.groupBy("site").agg(F.count("*").alias("pages"))
    counts = (rows.select("site", F.explode(marks).alias("line")).where("line IS NOT NULL")
              .groupBy("site", "line").agg(F.count("*").alias("n")).where(F.col("n") >= min(3, least_pages)))
    enough = (F.col("n") > ratio * F.col("pages")) & (F.col("n") >= F.least(F.col("pages"), F.lit(least_pages)))
    listed = written(counts.join(totals, "site").where(enough)
                     .groupBy("site").agg(F.collect_list("line").alias("listed")), "boilerplate")
    lines = F.split("text", "\n")
    kept = F.filter(lines, lambda line: ~F.coalesce(F.array_contains("listed", mark(line)), F.lit(False)))
    return (rows.join(listed, "site", "left").withColumn("kept", kept)
            .select(F.col("id").alias(id_col), F.array_join("kept", "\n").alias("text"),
                    (F.size(lines) - F.size("kept")).alias("n_dropped")))
