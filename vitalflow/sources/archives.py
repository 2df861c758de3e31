"""Export archives: find each archive's main health document and parse it into rows.

``archive_entries`` holds one row per ZIP entry (name, size, text content). The main
document is found by content, whatever its localized name, from the first 512 bytes
of each candidate entry; only those heads are read to build the manifest, and only
main documents ever reach Python.

Parsing runs in ``mapInArrow`` (see ``documents``): the main documents are spread over
tasks by archive, or read straight from ZIP files by the tasks themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vitalflow.functions import folder_of, lenient_number, local_date, whole_number
from vitalflow.sources.documents import (
    DECOY_SUFFIX, HEAD_BYTES, KIND_RECORD, KIND_STATUS, KIND_WORKOUT, MALFORMED_DOCUMENT, NO_MAIN_DOCUMENT,
    PARSED_SCHEMA, PRESSURE_SCHEMA, ROOT_MARKERS, UNREADABLE_FILE, document_parser, entry_texts,
    pressure_elements, sample_elements, zip_entries,
)

__all__ = ["MALFORMED_DOCUMENT", "NO_MAIN_DOCUMENT", "PARSED_SCHEMA", "UNREADABLE_FILE", "archive_manifest",
           "blood_pressure_readings", "ingest_audit", "main_documents", "parse_archives", "parse_zip_files",
           "quarantine", "record_rows_of", "scanned_records", "scanned_workouts", "workout_rows_of",
           "zip_file_manifest", "zip_files"]

def _marker_within_head(head, marker: str):
    """True when ``marker`` ends within the first HEAD_BYTES bytes of the UTF-8 text."""
    at = F.instr(head, marker)
    end_byte = F.octet_length(F.substring(head, F.lit(1), at - 1)) + len(marker.encode())
    return (at > 0) & (end_byte <= HEAD_BYTES)


def archive_subjects(archives: DataFrame) -> DataFrame:
    """``archive_id, subject_id, path, received_at``: the announced subject, or the
    folder holding the archive file when the announcement has none."""
    return archives.select(
        "archive_id",
        F.coalesce(F.col("subject_id"), folder_of("path")).alias("subject_id"),
        "path", "received_at")


def archive_manifest(archives: DataFrame, entries: DataFrame) -> DataFrame:
    """One row per archive in ``entries``: ``archive_id, subject_id, path, main_entry,
    main_order, error``.

    Candidates are ``.xml`` entries (case ignored) without the clinical decoy suffix,
    unless only decoys exist. The first candidate in entry order whose first 512 bytes
    hold a root marker is the main document; none gives ``no_main_document``.
    """
    head = F.substring(F.col("content"), 1, HEAD_BYTES)
    name = F.lower(F.col("entry_name"))
    heads = (entries.select(
        "archive_id", "entry_order", "entry_name",
        name.endswith(".xml").alias("is_xml"),
        name.endswith(DECOY_SUFFIX).alias("is_decoy"),
        (_marker_within_head(head, ROOT_MARKERS[0])
         | _marker_within_head(head, ROOT_MARKERS[1])).alias("has_root"))
        .dropDuplicates(["archive_id", "entry_order"]))
    order = F.col("entry_order")
    real = F.col("is_xml") & ~F.col("is_decoy")
    decoy = F.col("is_xml") & F.col("is_decoy")
    per_archive = heads.groupBy("archive_id").agg(
        F.max(real.cast("int")).alias("_has_real"),
        F.min_by(F.struct("entry_name", "entry_order"),
                 F.when(real & F.col("has_root"), order)).alias("_real"),
        F.min_by(F.struct("entry_name", "entry_order"),
                 F.when(decoy & F.col("has_root"), order)).alias("_decoy"))
    main = F.when(F.col("_has_real") == 1, F.col("_real")).otherwise(F.col("_decoy"))
    subjects = archive_subjects(archives).drop("received_at")
    return (per_archive.join(subjects, "archive_id", "left")
            .select("archive_id",
                    "subject_id",
                    "path",
                    main["entry_name"].alias("main_entry"),
                    main["entry_order"].alias("main_order"),
                    F.when(main.isNull(), F.lit(NO_MAIN_DOCUMENT)).alias("error")))


def first_announced(listed: DataFrame, archives: DataFrame) -> DataFrame:
    """Of the ``listed`` archives with the same path, the one announced first."""
    order = Window.partitionBy("path").orderBy(F.col("received_at").asc_nulls_last(), "archive_id")
    return (listed.join(archives.select("archive_id", "received_at"), "archive_id", "left")
            .withColumn("_rn", F.row_number().over(order)).where(F.col("_rn") == 1).drop("_rn", "received_at"))


def main_documents(archives: DataFrame, entries: DataFrame,
                   manifest: DataFrame | None = None) -> DataFrame:
    """``archive_id, subject_id, path, content`` of each archive file's main document.

    A file announced under several archive ids is parsed once, under its earliest
    announcement. Only the chosen entries are read from ``entries``, through a join
    with the manifest, so no other entry's content is parsed.
    """
    manifest = manifest if manifest is not None else archive_manifest(archives, entries)
    chosen = (first_announced(manifest.where(F.col("main_entry").isNotNull()), archives)
              .select("archive_id", "subject_id", "path", F.col("main_order").alias("entry_order")))
    docs = entries.select("archive_id", "entry_order", "content").join(
        chosen, ["archive_id", "entry_order"], "inner")
    return docs.select("archive_id", "subject_id", "path", "content")


def parse_archives(archives: DataFrame, entries: DataFrame, partitions: int | None = None,
                   manifest: DataFrame | None = None) -> DataFrame:
    """Parse every main document into rows of ``PARSED_SCHEMA``.

    ``kind`` is ``record``, ``workout`` or ``status`` (one per parsed document, with its
    element counts or ``malformed_document``). ``partitions`` spreads the documents
    over that many parse tasks (default: as many as their size asks for). Copies of
    an entry land in the same task and are parsed once. A ``manifest`` already built
    from these archives may be passed in.
    """
    docs = main_documents(archives, entries, manifest)
    return _spread(docs, partitions).mapInArrow(document_parser(entry_texts(), sample_elements()), PARSED_SCHEMA)


def _spread(docs: DataFrame, partitions: int | None) -> DataFrame:
    return docs.repartition(*([partitions] if partitions else []), "archive_id")


def zip_files(spark: SparkSession, folder: str, archives: DataFrame) -> DataFrame:
    """``archive_id, file`` of every announced archive whose ZIP file lies anywhere in ``folder``,
    found by the file's name and the name of the folder that holds it. No file is opened."""
    found = (spark.read.format("binaryFile").option("recursiveFileLookup", "true").option("pathGlobFilter", "*.zip")
             .load(folder).select(F.col("path").alias("file")))

    def name(path):
        return F.substring_index(path, "/", -2)

    return (found.withColumn("_name", name("file"))
            .join(archives.select("archive_id", name("path").alias("_name")), "_name").select("archive_id", "file"))


def parse_zip_files(archives: DataFrame, files: DataFrame, partitions: int | None = None) -> DataFrame:
    """Parse the main document of every ZIP file in ``files`` (``archive_id, file``) into rows of
    ``PARSED_SCHEMA``, without unpacking anything else.

    The status row of a file names its main document, or says why there is none. A file without an
    announcement belongs to the subject that its folder names. ``partitions``: parse tasks, by default
    three for each core, since a few paths say nothing about the size of the files.
    """
    announced = files.join(archive_subjects(archives), "archive_id", "left")
    listed = announced.select("archive_id", F.coalesce("subject_id", folder_of("file")).alias("subject_id"),
                              F.coalesce("path", "file").alias("path"), "file")
    tasks = partitions or 3 * files.sparkSession.sparkContext.defaultParallelism
    return (_spread(first_announced(listed, archives), tasks)
            .mapInArrow(document_parser(zip_entries(), sample_elements()), PARSED_SCHEMA))


def zip_file_manifest(archives: DataFrame, files: DataFrame, parsed: DataFrame) -> DataFrame:
    """The manifest of parsed ZIP files, with the columns of ``archive_manifest``."""
    found = (parsed.where(F.col("kind") == KIND_STATUS)
             .select("path", F.col("name").alias("main_entry"), F.col("subject_id").alias("_subject"), "error"))
    listed = files.join(archive_subjects(archives), "archive_id", "left").withColumn("path", F.coalesce("path", "file"))
    return listed.join(found, "path", "left").select(
        "archive_id", F.coalesce("subject_id", "_subject").alias("subject_id"), "path", "main_entry",
        F.lit(None).cast("int").alias("main_order"), "error")


def blood_pressure_readings(archives: DataFrame, entries: DataFrame, partitions: int | None = None) -> DataFrame:
    """Systolic and diastolic value of each blood-pressure measurement, one row for equal readings.

    A reading takes source and times from the element that encloses its two records. One with only one
    half is kept. Every archive repeats the subject's whole history, so copies are dropped.
    """
    parser = document_parser(entry_texts(), pressure_elements(), PRESSURE_SCHEMA)
    found = _spread(main_documents(archives, entries), partitions).mapInArrow(parser, PRESSURE_SCHEMA)
    return found.select(
        "subject_id", "source", "start_raw", "end_raw", local_date("start_raw").alias("local_date"),
        lenient_number("systolic").alias("systolic"), lenient_number("diastolic").alias("diastolic")).distinct()


def scanned_records(parsed: DataFrame) -> DataFrame:
    """Record rows of a parse: the ``record_rows`` columns plus ``local_date``."""
    return (parsed.where(F.col("kind") == KIND_RECORD)
            .select("subject_id", "path", "position", F.col("name").alias("type"), "source",
                    "unit", "value", "start_raw", "end_raw", "created_raw")
            .withColumn("local_date", local_date("start_raw")))


def scanned_workouts(parsed: DataFrame) -> DataFrame:
    """Workout rows of a parse, with the duration as written and as a number."""
    return (parsed.where(F.col("kind") == KIND_WORKOUT)
            .select("subject_id", "path", "position", F.col("name").alias("activity"),
                    whole_number("duration").alias("duration"),
                    F.col("duration").alias("duration_text"), "duration_unit", "source",
                    "start_raw", "end_raw", "created_raw")
            .withColumn("local_date", local_date("start_raw")))


def workout_rows_of(parsed: DataFrame) -> DataFrame:
    """Workout rows of a parse in the ``workout_rows`` layout (duration as text)."""
    return (parsed.where(F.col("kind") == KIND_WORKOUT)
            .select("subject_id", "path", "position", F.col("name").alias("activity"),
                    "duration", "duration_unit", "source", "start_raw", "end_raw",
                    "created_raw"))


def record_rows_of(parsed: DataFrame) -> DataFrame:
    """Record rows of a parse in the ``record_rows`` layout."""
    return scanned_records(parsed).drop("local_date")


def ingest_audit(manifest: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per archive: ``archive_id, subject_id, source_zip, n_records, n_workouts, error``.

    Counts are elements parsed, not rows inserted, so a repeated load reports the same.
    An archive without a main document or with a malformed one reports 0 and 0. A file
    announced twice reports the counts of its one parse under both ids.
    """
    status = (parsed.where(F.col("kind") == KIND_STATUS)
              .select("path", F.col("n_records").alias("_nr"), F.col("n_workouts").alias("_nw"),
                      F.col("error").alias("_perr")))
    joined = manifest.join(status, "path", "left")
    error = F.coalesce(F.col("error"), F.col("_perr"))
    return joined.select(
        "archive_id", "subject_id", F.col("path").alias("source_zip"),
        F.when(error.isNull(), F.coalesce("_nr", F.lit(0))).otherwise(0).cast("long")
        .alias("n_records"),
        F.when(error.isNull(), F.coalesce("_nw", F.lit(0))).otherwise(0).cast("long")
        .alias("n_workouts"),
        error.alias("error"))


def quarantine(audit: DataFrame, manifest: DataFrame) -> DataFrame:
    """Archives that cannot be loaded: ``archive_id, subject_id, path, main_entry, error``."""
    failed = audit.where(F.col("error").isNotNull()).select("archive_id", "error")
    return (manifest.drop("error").join(failed, "archive_id", "inner")
            .select("archive_id", "subject_id", "path", "main_entry", "error"))
