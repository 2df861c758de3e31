"""Queries over a written store: the type filter prunes partitions, and results equal
the ones derived from the raw rows and the parsed archives."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import functions as F

from vitalflow.operators import metrics, snapshots
from vitalflow.plans import loading, store
from vitalflow.schema import STEPS
from vitalflow.sources import archives as arch
from vitalflow.sources import read_table


def test_store_queries_prune_by_type(spark, sf001):
    root = loading._loaded_store(spark, sf001)
    stored = store.stored_record_columns(store.read_records(spark, root))
    weekly = metrics.quantity(stored, STEPS, bucket="week")
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        weekly.explain("formatted")
    assert "PartitionFilters: [" in out.getvalue() and STEPS in out.getvalue().split(
        "PartitionFilters: [")[1].split("]")[0]

    archives = read_table(spark, sf001, "export_archives")
    parsed = arch.record_rows_of(arch.parse_archives(
        archives, read_table(spark, sf001, "archive_entries")))
    derived = snapshots.dedup_records(
        read_table(spark, sf001, "record_rows").unionByName(parsed), archives)
    expected = metrics.quantity(derived, STEPS, bucket="week")
    assert weekly.exceptAll(expected).count() == 0 and expected.exceptAll(weekly).count() == 0
    assert weekly.where(F.col("n") > 0).count() == weekly.count() > 0


def test_first_load_creates_the_stores(spark, sf001):
    archives, entries = (read_table(spark, sf001, t) for t in ("export_archives", "archive_entries"))
    root = store.new_store_root(spark)
    assert store.read_records(spark, root).count() == 0
    store.load_archives(spark, root, archives, entries)
    first = store.read_records(spark, root).count(), store.read_workouts(spark, root).count()
    parsed = arch.parse_archives(archives, entries)
    assert first == (snapshots.dedup_records(arch.record_rows_of(parsed), archives).count(),
                     snapshots.dedup_workouts(arch.workout_rows_of(parsed), archives).count())
    store.load_archives(spark, root, archives, entries)
    assert first == (store.read_records(spark, root).count(), store.read_workouts(spark, root).count())


def test_first_load_without_a_loadable_archive(spark, sf001):
    archives, entries = (read_table(spark, sf001, t) for t in ("export_archives", "archive_entries"))
    root = store.new_store_root(spark)
    store.load_archives(spark, root, archives, entries.withColumn("content", F.lit("nothing")))
    assert store.read_records(spark, root).count() == store.read_workouts(spark, root).count() == 0
