"""Tasks hold little of a large table: nothing is sorted where records are read, archives are
counted in compact form, and documents are parsed without being copied."""

from __future__ import annotations

import re
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.test_plans import plan_of
from vitalflow.operators import snapshots
from vitalflow.plans import analytics, store
from vitalflow.schema import EXPORT_ARCHIVES, RECORD_ROWS
from vitalflow.sources.documents import document_parser, entry_texts, sample_elements


def test_tasks_grow_with_a_table_of_any_size():
    assert [snapshots._sorting_tasks(n * 1_000_000) for n in (0, 30, 100, 180, 400, 4_000)] == [0, 60, 200, 200, 200, 2_000]


def test_records_are_not_sorted_again_for_the_store(spark, sf001):
    stored = analytics.stored_records(spark, sf001).withColumn("key", F.lit(b"k"))
    assert plan_of(store.clustered_records(stored)).count("Sort [") == 1


def test_overlap_counts_each_position_once_in_compact_form(spark):
    positions = [-1, 0, 0, 63, 64, 64, 1_000_000_007, None, None]
    rows = spark.createDataFrame([("s", "a.zip", p, "t", None, None, str(p), "2024-01-01", None, None)
                                  for p in positions], RECORD_ROWS)
    out = snapshots.snapshot_overlap_stats(rows, spark.createDataFrame([], EXPORT_ARCHIVES))
    assert [(r.subject_id, r.n_rows, r.n_new, r.n_seen) for r in out.collect()] == [("s", 6, 6, 0)]
    assert not re.search(r"key\w*=\[path#\d+L?, ?position#\d+", plan_of(out))


def test_a_document_is_parsed_without_being_copied():
    text = "<HealthData>" + "line\n" * 4_000_000 + "</HealthData>"
    batch = pa.RecordBatch.from_pydict({"archive_id": [1, 2], "subject_id": ["s", "s"], "path": ["a", "b"],
                                        "content": [text, None]})
    parse = document_parser(entry_texts(), sample_elements())
    tracemalloc.start()
    errors = [e for out in parse(iter([batch])) for e in out.column("error").to_pylist()]
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert errors == [None, "malformed_document"]
    assert peak < len(text) / 2


def test_a_load_does_not_shuffle_the_whole_store(spark):
    stored = spark.range(1000).select(F.col("id").cast("string").alias("subject_id"), F.lit(b"k").alias("key"))
    manifest = spark.createDataFrame(spark.sparkContext.parallelize([("1",)]), "subject_id string")
    plan = plan_of(store._new_against_store(stored, stored, manifest))
    assert re.search(r"BroadcastHashJoin .*LeftSemi", plan)
