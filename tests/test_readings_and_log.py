"""Blood-pressure readings, and the lasting log of loads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tests.test_archives import ARCHIVE_SCHEMA, ENTRY_SCHEMA, HEAD
from vitalflow.operators import snapshots
from vitalflow.plans import loading, store
from vitalflow.sources import archives as arch


def correlation(inner, kind="BloodPressure", **attributes):
    """An element with made-up values."""
    written = "".join(f' {name}="{value}"' for name, value in attributes.items())
    return f'<Correlation type="HKCorrelationTypeIdentifier{kind}"{written}>{inner}</Correlation>'


def half(name, value=None):
    written = "" if value is None else f' value="{value}"'
    return f'<Record type="HKQuantityTypeIdentifierBloodPressure{name}"{written}/>'


def test_halves_belong_to_their_measurement(spark):
    at = {"sourceName": "Cuff", "startDate": "2026-06-13 07:05:00 +0300", "endDate": "2026-06-13 07:05:30 +0300"}
    both = correlation(half("Diastolic", 74) + half("Systolic", "117mmHg") + half("Systolic", 999), **at)
    only = correlation("<MetadataEntry/>" + half("Systolic", 121), startDate="2026-02-30 07:00:00 +0000")
    empty = correlation(half("Systolic") + half("Systolic", 130))
    food = correlation(half("Systolic", 1), kind="Food")
    body = half("Diastolic", 5) + both + only + empty + food + half("Systolic", 6)
    documents = {1: body, 2: both, 3: both, 4: both + "<cut"}
    archives = spark.createDataFrame([(i, "s9" if i == 3 else "s1", f"/x/s1/{i}.zip", dt.datetime(2026, 6, 20), "", "", 1) for i in documents], ARCHIVE_SCHEMA)
    entries = spark.createDataFrame([(i, 0, "export.xml", 1, HEAD + text + "</HealthData>") for i, text in documents.items()], ENTRY_SCHEMA)
    found = arch.blood_pressure_readings(archives, entries).drop("local_date").collect()
    cuff = ("Cuff", at["startDate"], at["endDate"], 117.0, 74.0)
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        ("s1", *cuff), ("s9", *cuff), ("s1", None, "2026-02-30 07:00:00 +0000", None, 121.0, None), ("s1", None, "", None, None, None)]))
    days = arch.blood_pressure_readings(archives, entries).where("local_date IS NOT NULL").select("local_date").distinct()
    assert [r[0] for r in days.collect()] == [dt.date(2026, 6, 13)]


def test_readings_of_the_tables_match_their_records(spark, sf001):
    """Every systolic record of the tables stands inside a reading."""
    readings = loading.blood_pressure_readings(spark, sf001)
    records = loading.scan_records(spark, sf001).where(F.col("type").endswith("BloodPressureSystolic"))
    assert readings.count() == records.select("subject_id", "start_raw", "value", "source").distinct().count() > 0
    assert readings.where("systolic <= diastolic OR systolic IS NULL").isEmpty()


def test_both_runs_stay_in_the_log(spark, sf001):
    log = loading.ingest_history(spark, sf001).cache()
    first, second = log.where("run = 1"), log.where("run = 2")
    parsed = ["archive_id", "subject_id", "source_zip", "n_records", "n_workouts", "error"]
    assert first.select(parsed).exceptAll(second.select(parsed)).isEmpty() and first.count() == second.count() > 0
    assert second.where("n_new_records + n_new_workouts > 0").isEmpty()
    assert first.where("error IS NOT NULL AND n_new_records > 0").isEmpty()
    root = loading.starting_store(spark, sf001)
    added = loading.archive_load(spark, sf001).count() - store.read_records(spark, root).count()
    assert first.select(F.sum("n_new_records")).first()[0] == added > 0


def test_audits_share_one_log(spark, sf001):
    before = store.read_ingest_log(spark, store.audit_root(spark)).count()
    rows = sum(loading.ingest_audit(spark, sf001).count() for _ in range(2))
    assert store.read_ingest_log(spark, store.audit_root(spark)).count() == before + rows > before


def test_store_is_read_and_compared_without_shuffling_it(spark, sf001):
    root = loading.starting_store(spark, sf001)
    plan = store.read_records(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Join" not in plan
    incoming = snapshots.dedup_records(arch.record_rows_of(arch.parse_archives(*loading._inputs(spark, sf001))), loading._inputs(spark, sf001)[0])
    new = store._new_against_store(store._with_keys(incoming, store.RECORD_CONTENT), store.read_records(spark, root), loading.archive_manifest(spark, sf001))
    text = new._jdf.queryExecution().optimizedPlan().toString()
    assert text.index("LeftAnti") < text.index("LeftSemi")
