"""Persistent record and workout stores, and the archive loads that append to them.

Layout under a store root (a folder every executor can reach):

    records/batch=<id>/attempt=<a>/type=<type>/   stored records, partitioned by type
    workouts/batch=<id>/attempt=<a>/
    quarantine/batch=<id>/attempt=<a>/           archives that could not be loaded
    ingest_log/run=<run>/attempt=<a>/            one row per archive and run
    commits/batch=<id>/attempt=<a>/              written last; makes the attempt visible
    erased/list=<a>/                             digests of the subjects that loads skip
    staging/<id>/<a>/                            the attempt's parse and manifest, until its commit

Every attempt at a load writes into new folders named by the batch id and a fresh
attempt id, and writes its commit marker last. Readers see each batch's latest committed
attempt only, so a load stopped at any point leaves the visible store unchanged; running it
again starts a new attempt beside the stopped one and commits once: the stores end exactly
as one clean run leaves them. The batch id is derived from the archives being loaded, so a
repeated load of the same archives is recognised and adds nothing but its log rows.

Parquet has no unique key, so the stores assume one writer at a time.
"""

from __future__ import annotations

import datetime as _dt
import hashlib
import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vitalflow.functions import content_hash
from vitalflow.operators import snapshots
from vitalflow.schema import (
    RECORD_COLUMNS, RECORD_CONTENT, WORKOUT_COLUMNS, WORKOUT_CONTENT,
)
from vitalflow.sources import archives as arch

BASE_BATCH = "base"

#: Writes an attempt's manifest and parse under a staging folder: (spark, store root, folder).
Stage = Callable[[SparkSession, str, str], tuple[DataFrame, DataFrame]]


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; the stores need a shared folder")
    return root


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` checkpointed (eagerly) to the session's checkpoint folder, cutting its
    lineage so that several readers share one computation. The context's checkpoint
    directory is taken from ``spark.checkpoint.dir`` when the context has none yet."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_root(df.sparkSession))
    return df.checkpoint()


def new_store_root(spark: SparkSession, prefix: str = "store") -> str:
    """A fresh store folder under the session's checkpoint directory."""
    return os.path.join(checkpoint_root(spark), f"vitalflow-{prefix}-{uuid.uuid4().hex}")


def audit_root(spark: SparkSession) -> str:
    """The lasting folder whose ingest log takes the audits of archives that no store has loaded."""
    return os.path.join(checkpoint_root(spark), "vitalflow-audits")


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(jpath)


#: Attempts of this run. Their folders may be removed again, those of other runs never.
own_attempts: set[str] = set()


def new_attempt_id() -> str:
    """A fresh attempt id; ids sort by the time they were made."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    own_attempts.add(attempt := f"{stamp}-{uuid.uuid4().hex[:8]}")
    return attempt


def subfolders(spark: SparkSession, path: str) -> list[str]:
    """Folders in ``path``, as full paths; none where it does not exist."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(jpath):
        return []
    return sorted(os.path.join(path, f.getPath().getName()) for f in fs.listStatus(jpath) if f.isDirectory())


def value_of(folder: str) -> str:
    """``x`` of a folder named ``key=x``."""
    return os.path.basename(folder).partition("=")[2]


def finished_attempts(spark: SparkSession, path: str) -> dict[str, str]:
    """``{key: attempt}`` of the folders ``<key>/attempt=<attempt>`` in ``path`` whose write
    finished (``_SUCCESS``); the latest attempt counts. Read from the file listing, without a job."""
    return {value_of(key): value_of(attempt) for key in subfolders(spark, path)
            for attempt in subfolders(spark, key) if exists(spark, os.path.join(attempt, "_SUCCESS"))}


def committed_attempts(spark: SparkSession, root: str) -> dict[str, str]:
    """``{batch: attempt}`` of committed loads."""
    return finished_attempts(spark, os.path.join(root, "commits"))


def committed_batches(spark: SparkSession, root: str) -> list[str]:
    """Ids of committed batches."""
    return sorted(committed_attempts(spark, root))


def commit(spark: SparkSession, root: str, batch: str, attempt: str, n_archives: int) -> None:
    row = [(_dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None), n_archives)]
    (spark.createDataFrame(row, "committed_at timestamp, n_archives long")
     .write.mode("errorifexists")
     .parquet(os.path.join(root, "commits", f"batch={batch}", f"attempt={attempt}")))


def _schema(columns: list[str], **kinds: str) -> str:
    """Column definitions in order; string unless ``kinds`` says otherwise."""
    return ", ".join(f"{c} {kinds.get(c, 'string')}" for c in columns)


STORE_SCHEMAS = {
    "records": _schema(["key", *RECORD_COLUMNS, "batch", "attempt"], key="binary", local_date="date"),
    "workouts": _schema(["key", *WORKOUT_COLUMNS, "batch", "attempt"], key="binary",
                        local_date="date", duration="double"),
    "quarantine": _schema(["archive_id", "subject_id", "path", "main_entry", "error", "batch",
                           "attempt"], archive_id="bigint"),
}


def read_committed(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Rows of committed loads; none where the store does not exist yet."""
    path, schema = os.path.join(root, table), STORE_SCHEMAS[table]
    if not exists(spark, path):
        return spark.createDataFrame([], schema).drop("attempt")
    # The attempt is a folder, so only committed folders are read and nothing is shuffled.
    attempts = list(committed_attempts(spark, root).values())
    return spark.read.schema(schema).parquet(path).where(F.col("attempt").isin(attempts)).drop("attempt")


def read_records(spark: SparkSession, root: str) -> DataFrame:
    """The committed record store, with its ``key`` column. An empty ``type`` reads back
    from its partition value as NULL and is restored to ''."""
    df = read_committed(spark, root, "records")
    return df.withColumn("type", F.coalesce(F.col("type"), F.lit("")))


def read_workouts(spark: SparkSession, root: str) -> DataFrame:
    return read_committed(spark, root, "workouts")


LOG_SCHEMA = ("archive_id bigint, subject_id string, source_zip string, n_records bigint, n_workouts bigint, "
              "n_new_records bigint, n_new_workouts bigint, error string, batch string, loaded_at timestamp, "
              "run string, attempt string")


def read_ingest_log(spark: SparkSession, root: str) -> DataFrame:
    """The lasting log of all loads: one row per archive and run, with what the archive held, what
    it added and why it failed. ``run`` sorts by time. Runs that stopped midway have no rows."""
    path = os.path.join(root, "ingest_log")
    if not exists(spark, path):
        return spark.createDataFrame([], LOG_SCHEMA).drop("attempt")
    attempts = list(finished_attempts(spark, path).values())
    rows = spark.read.schema(LOG_SCHEMA).parquet(path).where(F.col("attempt").isin(attempts)).drop("attempt")
    done = [value_of(a) for b in subfolders(spark, os.path.join(root, "commits")) for a in subfolders(spark, b)]
    return rows.where(F.col("batch").isNull() | F.col("run").isin(done))


def read_batch_records(spark: SparkSession, root: str, batch: str) -> DataFrame:
    """Records that one committed load added."""
    return read_records(spark, root).where(F.col("batch") == batch)


def read_batch_workouts(spark: SparkSession, root: str, batch: str) -> DataFrame:
    return read_workouts(spark, root).where(F.col("batch") == batch)


def commit_times(spark: SparkSession, root: str) -> DataFrame:
    """``batch, committed_at`` of every committed load; a later rewrite of its files does not count."""
    return (spark.read.schema("committed_at timestamp, batch string, attempt string")
            .parquet(os.path.join(root, "commits")).groupBy("batch").agg(F.min("committed_at").alias("committed_at")))


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    return read_committed(spark, root, "quarantine")


def without_erased(spark: SparkSession, root: str, df: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``subject_id`` has not been erased from the store."""
    path = os.path.join(root, "erased")
    if not exists(spark, path):
        return df
    erased = spark.read.schema("digest binary").parquet(path).select("digest").distinct()
    return df.join(erased, subject_digest() == F.col("digest"), "left_anti")


def subject_digest(subject=None):
    """What the list of erased subjects holds instead of a name."""
    return F.unhex(F.sha2(F.col("subject_id") if subject is None else F.lit(subject), 256))


def _with_keys(df: DataFrame, content: list[str]) -> DataFrame:
    return df.withColumn("key", content_hash(content))


def clustered_records(df: DataFrame) -> DataFrame:
    """Records as the store's files hold them: in each task by type, subject and start, so that every
    file holds one type, clustered by subject and day for row-group pruning. De-duplicated records
    come in this order and are not sorted again."""
    return df.select("key", *RECORD_COLUMNS).sortWithinPartitions("type", "subject_id", "start_raw")


def write_records(df: DataFrame, root: str, batch: str, attempt: str) -> None:
    """Write records partitioned by type. The rows arrive spread over all tasks, so no
    shuffle is added (a shuffle by type would put a whole metric in one task)."""
    (clustered_records(df)
     .write.mode("errorifexists").partitionBy("type")
     .parquet(os.path.join(root, "records", f"batch={batch}", f"attempt={attempt}")))


def write_workouts(df: DataFrame, root: str, batch: str, attempt: str) -> None:
    (df.select("key", *WORKOUT_COLUMNS).sortWithinPartitions("subject_id", "local_date")
     .write.mode("errorifexists")
     .parquet(os.path.join(root, "workouts", f"batch={batch}", f"attempt={attempt}")))


def initialize_store(spark: SparkSession, root: str, record_rows: DataFrame,
                     workout_rows: DataFrame, archives: DataFrame) -> None:
    """Create the stores from already parsed rows (de-duplicated), unless they exist."""
    if BASE_BATCH in committed_batches(spark, root):
        return
    record_rows, workout_rows = (without_erased(spark, root, rows) for rows in (record_rows, workout_rows))
    attempt = new_attempt_id()
    write_records(_with_keys(snapshots.dedup_records(record_rows, archives, record_rows.count()), RECORD_CONTENT),
                   root, BASE_BATCH, attempt)
    write_workouts(_with_keys(snapshots.dedup_workouts(workout_rows, archives),
                               WORKOUT_CONTENT), root, BASE_BATCH, attempt)
    commit(spark, root, BASE_BATCH, attempt, 0)


def batch_id(archive_ids: DataFrame) -> str:
    """Deterministic id of a load of these archives (column ``archive_id``), in whatever order."""
    row = archive_ids.select("archive_id").distinct().agg(
        F.count("*"), F.sum(F.xxhash64("archive_id").cast("decimal(38,0)"))).first()
    return "load-" + hashlib.sha256(f"{row[0]},{row[1]}".encode()).hexdigest()[:20]


def of_subjects(stored: DataFrame, arriving: DataFrame) -> DataFrame:
    """Stored rows of the subjects in ``arriving``, which has few of them; the store is not shuffled."""
    return stored.join(F.broadcast(arriving.select("subject_id").distinct()), "subject_id", "left_semi")


def _new_against_store(incoming: DataFrame, stored: DataFrame, manifest: DataFrame) -> DataFrame:
    """Incoming rows whose (subject, key) is not stored.

    Of the store only the keys of the arriving subjects are compared, and only they are
    shuffled: the subjects, at most one per archive of the load, go to where the store is read.
    """
    keys = of_subjects(stored.select("subject_id", "key"), manifest)
    return incoming.join(keys, ["subject_id", "key"], "left_anti")


def _staged(spark: SparkSession, path: str, df: DataFrame) -> DataFrame:
    """``df`` written to ``path`` and read back, so that its readers share one computation."""
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def stage_archives(archives: DataFrame, entries: DataFrame, archive_ids: DataFrame | None = None) -> Stage:
    """Stages the manifest and the parse of archives whose entries are table rows: those with
    the given ids, or all."""

    def stage(spark: SparkSession, root: str, path: str) -> tuple[DataFrame, DataFrame]:
        asked = entries
        if archive_ids is not None:
            asked = entries.join(archive_ids.select("archive_id").distinct(), "archive_id", "left_semi")
        manifest = _staged(spark, f"{path}/manifest", without_erased(spark, root, arch.archive_manifest(archives, asked)))
        return manifest, _staged(spark, f"{path}/parsed", arch.parse_archives(archives, entries, manifest=manifest))

    return stage


def stage_zip_files(archives: DataFrame, files: DataFrame) -> Stage:
    """Stages the manifest and the parse of ZIP files (``archive_id, file``)."""

    def stage(spark: SparkSession, root: str, path: str) -> tuple[DataFrame, DataFrame]:
        parsed = _staged(spark, f"{path}/parsed", without_erased(spark, root, arch.parse_zip_files(archives, files)))
        manifest = without_erased(spark, root, arch.zip_file_manifest(archives, files, parsed))
        return _staged(spark, f"{path}/manifest", manifest), parsed

    return stage


def write_batch_records(spark: SparkSession, root: str, batch: str, attempt: str,
                        parsed: DataFrame, archives: DataFrame, manifest: DataFrame) -> None:
    """Write the parse's records that the committed store lacks, as this attempt."""
    rows = arch.record_rows_of(parsed)
    incoming = _with_keys(snapshots.dedup_records(rows, archives, rows.count()), RECORD_CONTENT)
    write_records(_new_against_store(incoming, read_records(spark, root), manifest), root, batch, attempt)


def write_batch_workouts(spark: SparkSession, root: str, batch: str, attempt: str,
                         parsed: DataFrame, archives: DataFrame, manifest: DataFrame) -> None:
    """Write the parse's workouts that the committed store lacks, as this attempt."""
    incoming = _with_keys(snapshots.dedup_workouts(arch.workout_rows_of(parsed), archives), WORKOUT_CONTENT)
    write_workouts(_new_against_store(incoming, read_workouts(spark, root), manifest), root, batch, attempt)


def rows_added(spark: SparkSession, root: str, batch: str, attempt: str, manifest: DataFrame) -> DataFrame:
    """``archive_id, n_new_records, n_new_workouts``: what each archive added in this attempt. Of the
    announcements of one file the smallest archive id counts."""

    def added(table: str) -> DataFrame:
        folder = os.path.join(root, table, f"batch={batch}", f"attempt={attempt}")
        return spark.read.schema("path string").parquet(folder).groupBy("path").agg(F.count("*").alias(f"n_new_{table}"))

    ids = manifest.groupBy("path").agg(F.min("archive_id").alias("archive_id"))
    return ids.join(added("records"), "path", "left").join(added("workouts"), "path", "left").drop("path")


def write_ingest_log(audit: DataFrame, root: str, run: str, batch: str | None = None) -> None:
    """Append one run's audit rows to the ingest log. Those of a ``batch`` show once the run has committed it."""
    counts = {name: F.coalesce(F.col(name), F.lit(0)).cast("bigint") if name in audit.columns else F.lit(0).cast("bigint")
              for name in ("n_new_records", "n_new_workouts")}
    (audit.withColumns({**counts, "batch": F.lit(batch).cast("string"), "loaded_at": F.current_timestamp()})
     .coalesce(1).write.mode("errorifexists")
     .parquet(os.path.join(root, "ingest_log", f"run={run}", f"attempt={run}")))


def load_staged(spark: SparkSession, root: str, archives: DataFrame, batch: str, stage: Stage,
                log_repeat: bool = True) -> str:
    """Load what ``stage`` parses into the stores; safe to repeat and to restart after a stop.

    Archives without a readable main document are quarantined and the rest are loaded; those of
    erased subjects are skipped. Returns the batch id. A repeated load of a committed batch only
    logs its archives again (unless ``log_repeat`` is False, as for a replayed stream batch).
    """
    attempt = new_attempt_id()
    if batch in committed_attempts(spark, root):
        if log_repeat:
            log = read_ingest_log(spark, root).where(F.col("batch") == batch)
            write_ingest_log(log.drop("run", "batch", "loaded_at", "n_new_records", "n_new_workouts"), root, attempt)
        return batch
    staging = os.path.join(root, "staging", batch, attempt)
    manifest, parsed = stage(spark, root, staging)
    audit = arch.ingest_audit(manifest, parsed)
    (arch.quarantine(audit, manifest).write.mode("errorifexists")
     .parquet(os.path.join(root, "quarantine", f"batch={batch}", f"attempt={attempt}")))
    write_batch_records(spark, root, batch, attempt, parsed, archives, manifest)
    write_batch_workouts(spark, root, batch, attempt, parsed, archives, manifest)
    write_ingest_log(audit.join(rows_added(spark, root, batch, attempt, manifest), "archive_id", "left"), root, attempt, batch)
    commit(spark, root, batch, attempt, manifest.count())
    remove_folder(spark, staging)  # made by this load, and of no use after its commit
    return batch


def load_archives(spark: SparkSession, root: str, archives: DataFrame, entries: DataFrame,
                  archive_ids: DataFrame | None = None, batch: str | None = None, log_repeat: bool = True) -> str:
    """Load archives whose entries are table rows, as ``load_staged`` describes.

    ``archives`` are the announcements, ``entries`` the archive contents; only the archives in
    ``archive_ids`` (default: all in ``entries``) are loaded.
    """
    ids = entries if archive_ids is None else archive_ids
    return load_staged(spark, root, archives, batch or batch_id(ids), stage_archives(archives, entries, archive_ids), log_repeat)


def load_zip_files(spark: SparkSession, root: str, archives: DataFrame, files: DataFrame,
                   batch: str | None = None) -> str:
    """Load ZIP files (``archive_id, file``) straight from where they lie, as ``load_staged`` describes.

    Each file is read by one task, which unpacks only its main document and only piece by piece.
    """
    return load_staged(spark, root, archives, batch or batch_id(files), stage_zip_files(archives, files))


def loaded_paths(spark: SparkSession, root: str) -> DataFrame:
    """``path`` of every archive a committed load has processed (loaded or quarantined)."""
    return read_ingest_log(spark, root).select(F.col("source_zip").alias("path")).distinct()


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run has made."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)


def stored_record_columns(df: DataFrame) -> DataFrame:
    """A store read back, in the stored-record output columns."""
    return df.select(*RECORD_COLUMNS)
