"""ZIP files are read as their unpacked entries are, piece by piece, and bad files are set aside."""

from __future__ import annotations

import os
import tracemalloc
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.test_archives import _made_up
from vitalflow.plans import store
from vitalflow.sources import archives as arch
from vitalflow.sources import documents, read_table


def zipped(archives, entries, folder, compression=zipfile.ZIP_DEFLATED):
    """The archives written under their own names into ``folder``, as people hand them in."""
    rows = entries.collect()
    for archive in archives.collect():
        file = f"{folder}/{'/'.join(archive['path'].split('/')[-2:])}"
        os.makedirs(os.path.dirname(file), exist_ok=True)
        with zipfile.ZipFile(file, "w", compression) as out:
            for row in sorted((r for r in rows if r["archive_id"] == archive["archive_id"]), key=lambda r: r["entry_order"]):
                out.writestr(row["entry_name"], row["content"] or "")


@pytest.mark.parametrize("compression", [zipfile.ZIP_DEFLATED, zipfile.ZIP_STORED, zipfile.ZIP_LZMA])
def test_same_rows_as_from_entries(spark, tmp_path, compression):
    archives, entries = _made_up(spark)
    zipped(archives, entries, tmp_path, compression)
    files = arch.zip_files(spark, str(tmp_path), archives)
    assert files.count() == archives.count()
    parsed, expected = arch.parse_zip_files(archives, files).cache(), arch.parse_archives(archives, entries)
    for rows in (arch.scanned_records, arch.scanned_workouts):
        assert sorted(map(str, rows(parsed).collect())) == sorted(map(str, rows(expected).collect()))
    manifest = arch.zip_file_manifest(archives, files, parsed)
    audit = arch.ingest_audit(manifest, parsed).orderBy("archive_id").collect()
    assert audit == arch.ingest_audit(arch.archive_manifest(archives, entries), expected).orderBy("archive_id").collect()
    assert {r.archive_id: r.main_entry for r in manifest.collect()}[1] == "Export/dışa aktarılan.xml"


def test_load_and_bad_files(spark, sf001, tmp_path):
    archives, entries = (read_table(spark, sf001, t) for t in ("export_archives", "archive_entries"))
    archives = archives.join(entries.select("archive_id").distinct(), "archive_id")
    zipped(archives, entries, tmp_path)
    whole = f"{tmp_path}/{'/'.join(archives.first()['path'].split('/')[-2:])}"
    bad = {"cut off": open(whole, "rb").read()[:-300], "no archive": b"hello"}
    for name, data in bad.items():
        with open(f"{tmp_path}/{name}.zip", "wb") as out:
            out.write(data)
    more = spark.createDataFrame([(-1, f"{tmp_path}/cut off.zip"), (-2, f"{tmp_path}/no archive.zip"), (-3, f"{tmp_path}/none.zip")],
                                 "archive_id bigint, file string")
    files = arch.zip_files(spark, str(tmp_path), archives).unionByName(more)
    root, other = store.new_store_root(spark), store.new_store_root(spark)
    store.load_archives(spark, root, archives, entries)
    for _ in range(2):
        store.load_zip_files(spark, other, archives, files)
        for read in (store.read_records, store.read_workouts):
            a, b = read(spark, root).drop("batch"), read(spark, other).drop("batch")
            assert a.count() > 0 and a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    failed = {r.archive_id: r.error for r in store.read_quarantine(spark, other).where("archive_id < 0").collect()}
    assert failed == dict.fromkeys((-1, -2, -3), arch.UNREADABLE_FILE)
    log = store.read_ingest_log(spark, other).groupBy("archive_id").count().collect()
    assert len(log) == files.count() and {r["count"] for r in log} == {2}


def test_damaged_document_gives_no_rows(spark, tmp_path):
    archives, entries = _made_up(spark)
    zipped(archives.where("archive_id = 1"), entries, tmp_path, zipfile.ZIP_STORED)
    (file,) = (f.file.removeprefix("file:") for f in arch.zip_files(spark, str(tmp_path), archives).collect())
    data = open(file, "rb").read()
    with open(file, "wb") as out:
        out.write(data.replace(b"0.873", b"0.874"))  # the checksum of the entry no longer fits
    found = arch.parse_zip_files(archives, arch.zip_files(spark, str(tmp_path), archives)).collect()
    assert [(r.kind, r.error) for r in found] == [("status", arch.UNREADABLE_FILE)]


def test_memory_stays_flat(tmp_path):
    """A document of 60 MB needs only a few MB."""
    element = b'<Record type="HKQuantityTypeIdentifierStepCount" value="7" startDate="2026-01-01 10:00:00 +0000"/>\n'
    with zipfile.ZipFile(tmp_path / "large.zip", "w", zipfile.ZIP_DEFLATED) as archive, archive.open("export.xml", "w") as out:
        out.write(b"<HealthData>")
        for _ in range(600):
            out.write(element * 1000)
        out.write(b"</HealthData>")
    row = pa.RecordBatch.from_pylist([{"archive_id": 1, "subject_id": "s", "path": "p", "file": str(tmp_path / "large.zip")}])
    parse = documents.document_parser(documents.zip_entries(), documents.sample_elements())
    tracemalloc.start()
    rows = sum(len(batch) for batch in parse(iter([row])))
    assert rows == 600_001 and tracemalloc.get_traced_memory()[1] < 25e6
    tracemalloc.stop()


def test_parse_is_spread_over_tasks(spark, tmp_path):
    archives, entries = _made_up(spark)
    zipped(archives, entries, tmp_path)
    parsed = arch.parse_zip_files(archives, arch.zip_files(spark, str(tmp_path), archives))
    assert parsed.select(F.spark_partition_id()).distinct().count() > 1
