"""Jobs that read export archives and load them into the stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalflow.operators import snapshots
from vitalflow.plans import erasure, store
from vitalflow.schema import WORKOUT_CONTENT
from vitalflow.sources import archives as arch
from vitalflow.sources import read_table


def _inputs(spark: SparkSession, data_dir: str):
    return read_table(spark, data_dir, "export_archives"), read_table(spark, data_dir,
                                                                      "archive_entries")


def archive_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unloaded archive's main document, found by content; NULL with an error when
    there is none."""
    archives, entries = _inputs(spark, data_dir)
    return arch.archive_manifest(archives, entries).select(
        "archive_id", "subject_id", "path", "main_entry", "error")


def scan_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Record element of each unloaded archive's main document."""
    archives, entries = _inputs(spark, data_dir)
    return arch.scanned_records(arch.parse_archives(archives, entries))


def scan_workouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every Workout element of each unloaded archive's main document."""
    archives, entries = _inputs(spark, data_dir)
    return arch.scanned_workouts(arch.parse_archives(archives, entries))


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elements parsed per unloaded archive, or why it failed. The rows are appended to the lasting
    ingest log under the checkpoint directory, which all runs share, and read back from there."""
    archives, entries = _inputs(spark, data_dir)
    manifest = arch.archive_manifest(archives, entries)
    audit = arch.ingest_audit(manifest, arch.parse_archives(archives, entries))
    root, run = store.audit_root(spark), store.new_attempt_id()
    store.write_ingest_log(audit, root, run)
    return store.read_ingest_log(spark, root).where(F.col("run") == run).select(
        "archive_id", "subject_id", "source_zip", "n_records", "n_workouts", "error")


def ingest_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loads the waiting archives twice and returns the log of both runs: what each archive held,
    what it added to the stores and why it failed. Runs are numbered in the order they were made."""
    root = _loaded_store(spark, data_dir)
    store.load_archives(spark, root, *_inputs(spark, data_dir))
    log = store.read_ingest_log(spark, root)
    runs = log.select("run").distinct().select(
        F.col("run").alias("_run"), F.row_number().over(Window.orderBy("run")).cast("bigint").alias("run"))
    return log.withColumnRenamed("run", "_run").join(runs, "_run").select(
        "run", "archive_id", "subject_id", "source_zip", "n_records", "n_workouts", "n_new_records",
        "n_new_workouts", "error")


def starting_store(spark: SparkSession, data_dir: str) -> str:
    """Stores built from the rows of all archives that have been parsed."""
    root = store.new_store_root(spark)
    store.initialize_store(spark, root, read_table(spark, data_dir, "record_rows"),
                           read_table(spark, data_dir, "workout_rows"), read_table(spark, data_dir, "export_archives"))
    return root


def _loaded_store(spark: SparkSession, data_dir: str) -> str:
    """Build the stores from the loaded rows, then load the unloaded archives."""
    root = starting_store(spark, data_dir)
    store.load_archives(spark, root, *_inputs(spark, data_dir))
    return root


def archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole load into fresh stores; returns the record store after the run."""
    root = _loaded_store(spark, data_dir)
    return store.stored_record_columns(store.read_records(spark, root))


def archive_first_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new user's first load: creates both stores from the landed archives alone and
    returns the record store."""
    root = store.new_store_root(spark)
    store.load_archives(spark, root, *_inputs(spark, data_dir))
    return store.stored_record_columns(store.read_records(spark, root))


def archive_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole load; returns the archives it quarantined, with the reason."""
    root = _loaded_store(spark, data_dir)
    return store.read_quarantine(spark, root).select(
        "archive_id", "subject_id", "path", "main_entry", "error")


def new_record_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the newly arrived snapshots whose content is not stored yet."""
    archives, entries = _inputs(spark, data_dir)
    parsed = arch.parse_archives(archives, entries)
    incoming = snapshots.dedup_records(arch.record_rows_of(parsed), archives)
    return snapshots.new_rows(read_table(spark, data_dir, "record_rows"), incoming)


def new_workout_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workouts of the newly arrived snapshots whose content is not stored yet."""
    archives, entries = _inputs(spark, data_dir)
    parsed = arch.parse_archives(archives, entries)
    incoming = snapshots.dedup_workouts(arch.workout_rows_of(parsed), archives)
    stored = snapshots.workout_fields(read_table(spark, data_dir, "workout_rows"))
    return snapshots.new_rows(stored, incoming, WORKOUT_CONTENT)


def erase_subject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Erases the first subject that has a waiting archive, then loads the waiting archives; returns
    the record store. Nothing about the subject is left or comes back."""
    archives, entries = _inputs(spark, data_dir)
    root = starting_store(spark, data_dir)
    subject = arch.archive_manifest(archives, entries).select(F.min("subject_id")).first()[0]
    if subject is not None:
        erasure.erase_subject(spark, root, subject)
    store.load_archives(spark, root, archives, entries)
    return store.stored_record_columns(store.read_records(spark, root))


def blood_pressure_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Blood-pressure measurements of the unloaded archives, written to a table of their own."""
    path = store.new_store_root(spark, "blood-pressure")
    readings = arch.blood_pressure_readings(*_inputs(spark, data_dir))
    readings.write.parquet(path)
    return spark.read.schema(readings.schema).parquet(path)
