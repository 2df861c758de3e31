"""Archive manifest, parse, audit and load: against an independent ElementTree parse of
the same documents, and on small made-up archives."""

from __future__ import annotations

import datetime as dt
import io
import os
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_root
from vitalflow.plans import loading, store
from vitalflow.sources import archives as arch
from vitalflow.sources import read_table

ENTRY_SCHEMA = "archive_id long, entry_order int, entry_name string, size_bytes long, " \
               "content string"
ARCHIVE_SCHEMA = ("archive_id long, subject_id string, path string, received_at timestamp, "
                  "export_date_raw string, locale string, size_bytes long")

HEAD = '<?xml version="1.0" encoding="UTF-8"?>\n<!DOCTYPE HealthData [\n' \
       '<!ELEMENT HealthData ANY>\n]>\n<HealthData locale="tr_TR">\n' \
       '<ExportDate value="2026-06-20 10:00:00 +0300"/>\n'
# Made up for the tests: one element of each kind that a main document holds.
BODY = (
    '<Record type="HKQuantityTypeIdentifierDistanceWalkingRunning" sourceName="Pedometer 3" '
    'unit="km" startDate="2026-06-11 07:40:00 +0300" endDate="2026-06-11 07:52:10 +0300" '
    'value="0.873"/>\n'
    '<Record type="HKQuantityTypeIdentifierHeartRate" sourceName="Pedometer 3" unit="count/min" '
    'startDate="2026-06-12 12:15:30 +0300" endDate="2026-06-12 12:15:30 +0300" value="66"/>\n'
    '<Record type="HKCategoryTypeIdentifierSleepAnalysis" sourceName="Mat" '
    'startDate="2026-06-12 00:20:00 +0300" endDate="2026-06-12 06:45:00 +0300" '
    'value="HKCategoryValueSleepAnalysisInBed"><MetadataEntry key="room" value="2"/></Record>\n'
    '<Workout workoutActivityType="HKWorkoutActivityTypeRowing" duration="22.75" '
    'durationUnit="min" sourceName="Nabız ölçer" startDate="2026-06-12 18:00:00 +0300" '
    'endDate="2026-06-12 18:22:45 +0300"/>\n'
    '<Correlation type="HKCorrelationTypeIdentifierBloodPressure" '
    'startDate="2026-06-13 07:05:00 +0300">'
    '<Record type="HKQuantityTypeIdentifierBloodPressureSystolic" value="117" '
    'startDate="2026-06-13 07:05:00 +0300"/>'
    '<Record type="HKQuantityTypeIdentifierBloodPressureDiastolic" value="74" '
    'startDate="2026-06-13 07:05:00 +0300"/></Correlation>\n'
    '<ActivitySummary dateComponents="2026-06-13" activeEnergyBurned="288"/>\n')
DOC = HEAD + BODY + "</HealthData>\n"
DECOY = '<?xml version="1.0" encoding="UTF-8"?>\n<ClinicalDocument/>'


def _made_up(spark):
    """Five made-up archives: a normal one with a decoy first, a decoy only, a root
    marker pushed past byte 512 by a comment, a document cut off mid-element, and a
    main document under an upper-case name."""
    late = '<?xml version="1.0" encoding="UTF-8"?>\n<!--' + "x" * 600 + '-->\n<HealthData/>'
    entries = [
        (1, 0, "Export/export_cda.xml", 10, DECOY), (1, 1, "Export/dışa aktarılan.xml", 10, DOC),
        (1, 2, "Export/workout-routes/", 0, None),
        (2, 0, "Export/export_cda.xml", 10, DECOY),
        (3, 0, "Export/export.xml", 10, late),
        (4, 0, "Export/export.xml", 10, DOC[: len(DOC) - 200]),
        (5, 0, "Export/EXPORT.XML", 10, DOC),
    ]
    archives = [(i, None if i == 5 else f"s{i}", f"/landing/health-exports/s{i}/export_{i}.zip",
                 dt.datetime(2026, 6, 20, i), "", "tr_TR", 1) for i in range(1, 6)]
    return spark.createDataFrame(archives, ARCHIVE_SCHEMA), spark.createDataFrame(entries,
                                                                                ENTRY_SCHEMA)


def test_manifest_rules(spark):
    archives, entries = _made_up(spark)
    m = {r["archive_id"]: r for r in arch.archive_manifest(archives, entries).collect()}
    assert m[1]["main_entry"] == "Export/dışa aktarılan.xml" and m[1]["error"] is None
    assert m[2]["main_entry"] is None and m[2]["error"] == arch.NO_MAIN_DOCUMENT
    assert m[3]["error"] == arch.NO_MAIN_DOCUMENT
    assert m[4]["main_entry"] == "Export/export.xml"
    assert m[5]["main_entry"] == "Export/EXPORT.XML" and m[5]["subject_id"] == "s5"


def test_parse_and_audit(spark):
    archives, entries = _made_up(spark)
    parsed = arch.parse_archives(archives, entries)
    recs = arch.scanned_records(parsed).where(F.col("subject_id") == "s1").orderBy("position")
    rows = recs.collect()
    assert len(rows) == 5
    assert [r["value"] for r in rows[:2]] == ["0.873", "66"]
    assert [str(r["local_date"]) for r in rows[:2]] == ["2026-06-11", "2026-06-12"]
    assert rows[2]["value"] == "HKCategoryValueSleepAnalysisInBed" and rows[2]["unit"] is None
    assert [r["position"] for r in rows] == [0, 1, 2, 4, 5]
    wk = arch.scanned_workouts(parsed).where(F.col("subject_id") == "s1").collect()
    assert len(wk) == 1 and wk[0]["duration"] == 22.75 and wk[0]["position"] == 3
    audit = {r["archive_id"]: r for r in
             arch.ingest_audit(arch.archive_manifest(archives, entries), parsed).collect()}
    assert (audit[1]["n_records"], audit[1]["n_workouts"], audit[1]["error"]) == (5, 1, None)
    assert audit[2]["error"] == arch.NO_MAIN_DOCUMENT
    assert (audit[4]["n_records"], audit[4]["error"]) == (0, arch.MALFORMED_DOCUMENT)


def _element_tree_rows(content: str):
    out = []
    pos = 0
    for _, el in ET.iterparse(io.BytesIO(content.encode()), events=("end",)):
        if el.tag in ("Record", "Workout"):
            a = el.attrib
            if el.tag == "Record":
                out.append((pos, a.get("type", ""), a.get("sourceName"), a.get("unit"),
                            a.get("value"), a.get("startDate", ""), a.get("endDate"),
                            a.get("creationDate")))
            pos += 1
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_parse_matches_element_tree(spark, folder):
    d = os.path.join(data_root(), folder)
    archives, entries = read_table(spark, d, "export_archives"), read_table(spark, d,
                                                                           "archive_entries")
    docs = arch.main_documents(archives, entries).collect()
    parsed = arch.scanned_records(arch.parse_archives(archives, entries))
    for doc in docs:
        try:
            expected = _element_tree_rows(doc["content"])
        except ET.ParseError:
            expected = []
        got = [(r["position"], r["type"], r["source"], r["unit"], r["value"], r["start_raw"],
                r["end_raw"], r["created_raw"]) for r in
               parsed.where(F.col("path") == doc["path"]).orderBy("position").collect()]
        assert got == expected


def test_load_is_repeatable_and_matches_dedup(spark, sf001):
    from vitalflow.operators import snapshots

    archives = read_table(spark, sf001, "export_archives")
    entries = read_table(spark, sf001, "archive_entries")
    root = loading._loaded_store(spark, sf001)
    first = store.read_records(spark, root).drop("batch")
    store.load_archives(spark, root, archives, entries)
    again = store.read_records(spark, root).drop("batch")
    assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
    log = store.read_ingest_log(spark, root)
    assert log.groupBy("archive_id").count().where(F.col("count") != 2).count() == 0
    counts = {(r["archive_id"], r["n_records"]) for r in log.collect()}
    assert len(counts) == entries.select("archive_id").distinct().count()
    parsed = arch.record_rows_of(arch.parse_archives(archives, entries))
    together = snapshots.dedup_records(
        read_table(spark, sf001, "record_rows").unionByName(parsed), archives)
    stored = store.stored_record_columns(store.read_records(spark, root))
    assert stored.exceptAll(together).count() == 0 and together.exceptAll(stored).count() == 0


def test_empty_type_round_trips_through_the_store(spark, tmp_path):
    from vitalflow.schema import RECORD_ROWS, WORKOUT_ROWS

    rows = spark.createDataFrame(
        [("s1", "p", 0, "", "w", None, "1", "2026-06-18 08:00:00 +0300", None, None)],
        RECORD_ROWS)
    archives = spark.createDataFrame([(1, "s1", "p", dt.datetime(2026, 6, 20), "", "", 1)],
                                     ARCHIVE_SCHEMA)
    workouts = spark.createDataFrame([], WORKOUT_ROWS)
    root = os.path.join(str(tmp_path), "store")
    store.initialize_store(spark, root, rows, workouts, archives)
    assert [r["type"] for r in store.read_records(spark, root).collect()] == [""]


@pytest.mark.parametrize("folder", ["sf0.01", "odd", "sf0.1"])
def test_manifest_matches_sql(spark, folder):
    from tests.conftest import assert_same_rows, sql_frame
    from vitalflow.plans.loading_sql import ARCHIVE_MANIFEST_SQL

    d = os.path.join(data_root(), folder)
    actual = loading.archive_manifest(spark, d).toPandas()
    assert_same_rows(actual, sql_frame(d, ARCHIVE_MANIFEST_SQL))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_new_rows_complete_the_store(spark, folder):
    """The store after a load is exactly the store before it plus the new rows."""
    from vitalflow.plans import analytics
    from vitalflow.schema import RECORD_COLUMNS, WORKOUT_COLUMNS

    d = os.path.join(data_root(), folder)
    root = loading._loaded_store(spark, d)
    after = store.read_records(spark, root).select(*RECORD_COLUMNS)
    before = analytics.dedup_records(spark, d).select(*RECORD_COLUMNS)
    new = loading.new_record_rows(spark, d).select(*RECORD_COLUMNS)
    both = before.unionByName(new)
    assert after.exceptAll(both).count() == 0 and both.exceptAll(after).count() == 0
    after_w = store.read_workouts(spark, root).select(*WORKOUT_COLUMNS)
    both_w = analytics.dedup_workouts(spark, d).unionByName(
        loading.new_workout_rows(spark, d).select(*WORKOUT_COLUMNS))
    assert after_w.exceptAll(both_w).count() == 0 and both_w.exceptAll(after_w).count() == 0
