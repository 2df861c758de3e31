"""Erasing a subject leaves nothing of it in any file, and the other subjects as they were."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from vitalflow.plans import erasure, loading, store


def files_with(root, subject):
    """Files under ``root`` whose rows or bytes name the subject."""
    found = []
    for folder, _, names in os.walk(root.removeprefix("file:")):
        for name in names:
            path = os.path.join(folder, name)
            if name.endswith(".parquet"):
                columns = [c for c in pq.ParquetFile(path).schema_arrow.names if c in ("subject_id", "path", "source_zip")]
                held = any(subject in str(v) for row in pq.ParquetFile(path).read(columns).to_pylist() for v in row.values())
            else:
                held = subject.encode() in open(path, "rb").read()
            if held:
                found.append(path)
    return found


def rows_of_others(df, subject):
    return sorted(map(str, df.drop("batch").where(F.col("subject_id") != subject).collect()))


def test_folders_of_other_runs_stay(spark, sf001, monkeypatch):
    root = loading.starting_store(spark, sf001)
    subject = store.read_records(spark, root).first()["subject_id"]
    monkeypatch.setattr(store, "own_attempts", set())
    left = erasure.erase_subject(spark, root, subject)
    assert {os.path.basename(os.path.dirname(os.path.dirname(f))) for f in left} == {"records", "workouts"}
    assert all(any(f.startswith(folder) for folder in left) for f in files_with(root, subject))
    assert store.read_records(spark, root).where(F.col("subject_id") == subject).isEmpty()
    assert erasure.erase_subject(spark, root, "nobody") == left


def test_job_equals_a_load_without_the_subject(spark, sf001):
    whole, erased = loading.archive_load(spark, sf001), loading.erase_subject(spark, sf001)
    gone = whole.join(erased.select("subject_id").distinct(), "subject_id", "left_anti").select("subject_id").distinct().collect()
    first = min(r["subject_id"] for r in loading.archive_manifest(spark, sf001).collect())
    assert [r["subject_id"] for r in gone] == [first]
    expected = whole.where(F.col("subject_id") != first)
    assert expected.exceptAll(erased).isEmpty() and erased.exceptAll(expected).isEmpty()
