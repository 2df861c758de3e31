"""Removing everything that a store holds about one person."""

from __future__ import annotations

import os

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from vitalflow.plans import store

#: Tables whose attempts become visible together, by the commit of their batch.
COMMITTED = ("records", "workouts", "quarantine")
NOT_TABLES = ("commits", "erased", "staging", "stream_checkpoint")


def _rewrite_batch(spark: SparkSession, root: str, batch: str, old: str, subject_id: str) -> str:
    """A new committed attempt of a batch, without the subject."""
    attempt = store.new_attempt_id()
    others = ~F.col("subject_id").eqNullSafe(subject_id)
    for table, write in (("records", store.write_records), ("workouts", store.write_workouts), ("quarantine", None)):
        path = os.path.join(root, table, f"batch={batch}", f"attempt={old}")
        if store.exists(spark, path):
            rows = spark.read.schema(store.STORE_SCHEMAS[table]).parquet(path).drop("batch", "attempt").where(others)
            if write:
                write(rows, root, batch, attempt)
            else:
                rows.write.parquet(os.path.join(root, table, f"batch={batch}", f"attempt={attempt}"))
    store.commit(spark, root, batch, attempt, 0)
    return attempt


def erase_subject(spark: SparkSession, root: str, subject_id: str) -> list[str]:
    """Remove a subject from every table under ``root``, and make later loads skip its archives.

    Records, workouts, quarantine, ingest log and report tables are written anew without the subject;
    a commit switches readers over, so other subjects' rows stay readable throughout. The store keeps
    only a digest of the id, by which loads recognise the subject. No load may run meanwhile.

    Old folders are removed where this run has made them. The others are returned: they are no longer
    read but still hold the subject, and are to be deleted by whoever owns the store. Erasing a subject
    again, or one that is not stored, changes no row.
    """
    digest = spark.range(1).select(store.subject_digest(subject_id).alias("digest"))
    digest.write.parquet(os.path.join(root, "erased", f"list={store.new_attempt_id()}"))
    visible = store.committed_attempts(spark, root)
    held = None
    for table in COMMITTED:
        batches = store.read_committed(spark, root, table).where(F.col("subject_id") == subject_id).select("batch")
        held = batches if held is None else held.unionAll(batches)
    for row in held.distinct().collect():  # one row for each load that brought the subject
        visible[row["batch"]] = _rewrite_batch(spark, root, row["batch"], visible[row["batch"]], subject_id)

    old = [os.path.join(b, a) for b in store.subfolders(spark, os.path.join(root, "staging")) for a in store.subfolders(spark, b)]
    for table in (t for t in store.subfolders(spark, root) if os.path.basename(t) not in NOT_TABLES):
        committed = os.path.basename(table) in COMMITTED
        current = visible if committed else store.finished_attempts(spark, table)
        for key in store.subfolders(spark, table):
            name = store.value_of(key)
            if not committed and name in current:
                rows = spark.read.parquet(os.path.join(key, f"attempt={current[name]}"))
                if not rows.where(F.col("subject_id") == subject_id).isEmpty():
                    current[name] = store.new_attempt_id()
                    rows.where(~F.col("subject_id").eqNullSafe(subject_id)).write.parquet(os.path.join(key, f"attempt={current[name]}"))
            old += [a for a in store.subfolders(spark, key) if store.value_of(a) != current.get(name)]
    left = [folder for folder in old if store.value_of(folder) not in store.own_attempts
            and os.path.basename(folder) not in store.own_attempts]
    for folder in set(old) - set(left):
        store.remove_folder(spark, folder)
    return left
