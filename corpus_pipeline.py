"""From raw documents to tokens: reject, de-duplicate, decontaminate, encode.

Each stage takes the documents that the one before kept. ``run`` writes every stage's result
to the shared folder and reads it again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.llm import decontaminate, exact_copies, jobs, merge_tokens, quality, simhash
from vitalflow.llm.shared import read_table, ship_package, written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = jobs.quality_model(docs, spark, sf_dir)
    return docs.where(quality.quality_score(F.col("text"), model, spark) >= jobs.GOOD)


def numbered(docs: DataFrame) -> DataFrame:
    """Each row as ``doc``, with a ``number`` of its own. Ids may repeat or be NULL, so they do not
    tell rows apart; the numbers are written, so that every later read finds the same."""
    return written(docs.select(F.monotonically_increasing_id().alias("number"), F.struct("*").alias("doc")), "numbered")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of equal texts, the newest: that with the largest id, a NULL last,
    and of those with the same id the last one read."""
    rows = numbered(docs)
    ranked = rows.select(F.struct("doc.doc_id", "number").alias("rank"), "doc.text")
    kept = exact_copies.exact_copies(ranked, "rank", keep="largest").where("kept").select("rank.number")
    return rows.join(kept, "number", "left_semi").select("doc.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate class: that with the smallest id, a NULL last, and of those
    with the same id the first one read."""
    ship_package(spark)
    rows = numbered(docs)
    classes = simhash.near_duplicates(rows.select("number", "doc.text"), "number")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "number")).alias("first")
    kept = (rows.select("number", "doc.doc_id").join(classes, "number")
            .groupBy("component_id").agg(first).select("first.number"))
    return rows.join(kept, "number", "left_semi").select("doc.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a notable share of benchmark text."""
    hits = decontaminate.benchmark_hits(docs, read_table(spark, sf_dir, "benchmark"), F.col("text"))
    return docs.where(~decontaminate.is_contaminated(F.size(hits["places"]), hits["n_words"]))


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, ``n_tokens``, packed ``ids`` and the text ``decoded`` from them."""
    ship_package(spark)
    return merge_tokens.encode_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], jobs.MODEL))


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("benchmark passages", drop_contaminated),
    ("tokens", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages on the table ``documents`` of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"stage-{name.replace(' ', '-')}")
    return docs
