"""Reading main documents element by element, from table rows or straight from ZIP files.

``document_parser`` makes the body of a ``mapInArrow``. It joins two parts: where the documents come
from (``entry_texts``, ``zip_entries``) and what is kept of their elements (``sample_elements``,
``pressure_elements``). All parts are closures, so Spark ships them by value and the executors need
nothing beyond the standard library and pyarrow.

A document is read in pieces, twice: a first pass checks that it is whole, so a document cut off
in the middle gives no rows at all; the second gives the rows in batches of bounded size. Memory
therefore stays flat whatever a document's size.
"""

from __future__ import annotations

from collections.abc import Iterator

# Markers of a health export's root element; one must end within the first 512 bytes.
ROOT_MARKERS = ("<HealthData", "DOCTYPE HealthData")
HEAD_BYTES = 512
DECOY_SUFFIX = "export_cda.xml"

NO_MAIN_DOCUMENT = "no_main_document"
MALFORMED_DOCUMENT = "malformed_document"
UNREADABLE_FILE = "unreadable_file"

KIND_RECORD = "record"
KIND_WORKOUT = "workout"
KIND_STATUS = "status"

# Rows per Arrow batch emitted by the parser, and bytes of a document read at once.
BATCH_ROWS = 10_000
PIECE_BYTES = 1 << 20

PARSED_SCHEMA = (
    "archive_id bigint, subject_id string, path string, kind string, position bigint, "
    "name string, source string, unit string, value string, duration string, "
    "duration_unit string, start_raw string, end_raw string, created_raw string, "
    "n_records bigint, n_workouts bigint, error string")

PRESSURE_SCHEMA = (
    "archive_id bigint, subject_id string, path string, source string, start_raw string, "
    "end_raw string, systolic string, diastolic string")

BLOOD_PRESSURE = "HKCorrelationTypeIdentifierBloodPressure"
SYSTOLIC = "HKQuantityTypeIdentifierBloodPressureSystolic"
DIASTOLIC = "HKQuantityTypeIdentifierBloodPressureDiastolic"


def sample_elements():
    """Rows of ``PARSED_SCHEMA``: one for each Record and Workout at any depth, in the order in which
    they end, and a ``status`` row for each document with its counts or its error."""
    record, workout, status = KIND_RECORD, KIND_WORKOUT, KIND_STATUS

    def collect(head: tuple, entry: str | None, out: list):
        stack: list = []
        counts = [0, 0]

        def start(tag, attrs):
            stack.append(attrs if tag in ("Record", "Workout") else None)

        def end(tag):
            attrs = stack.pop()
            if attrs is None:
                return
            get = attrs.get
            at = counts[0] + counts[1]
            dates = (get("startDate", ""), get("endDate"), get("creationDate"), None, None, None)
            if tag == "Record":
                out.append(head + (record, at, get("type", ""), get("sourceName"), get("unit"),
                                   get("value"), None, None) + dates)
                counts[0] += 1
            else:
                out.append(head + (workout, at, get("workoutActivityType", ""), get("sourceName"), None,
                                   None, get("duration"), get("durationUnit")) + dates)
                counts[1] += 1

        def finish(error=None):
            out.append(head + (status, None, entry) + (None,) * 8 + (*counts, error))

        return start, end, finish

    return collect


def pressure_elements():
    """Rows of ``PRESSURE_SCHEMA``: one for each blood-pressure Correlation, with the values of the
    first systolic and the first diastolic Record inside it, as text."""
    wanted, systolic, diastolic = BLOOD_PRESSURE, SYSTOLIC, DIASTOLIC

    def collect(head: tuple, entry: str | None, out: list):
        around: list = []  # the Correlations that enclose the current place

        def start(tag, attrs):
            if tag == "Correlation":
                around.append((attrs, {}))
            elif tag == "Record":
                for _, values in around:
                    values.setdefault(attrs.get("type"), attrs.get("value"))

        def end(tag):
            if tag == "Correlation":
                attrs, values = around.pop()
                if attrs.get("type") == wanted:
                    out.append(head + (attrs.get("sourceName"), attrs.get("startDate", ""), attrs.get("endDate"),
                                       values.get(systolic), values.get(diastolic)))

        return start, end, lambda error=None: None

    return collect


def entry_texts():
    """Documents from rows of ``archive_id, subject_id, path, content``. A copy of a row is skipped.

    The pieces are views of the column's own UTF-8 bytes, so no document is ever copied whole.
    """
    piece_bytes = PIECE_BYTES
    seen: set = set()

    def documents(batch):
        heads = zip(*(batch.column(name).to_pylist() for name in ("archive_id", "subject_id", "path")))
        for row, head in enumerate(heads):
            if head[0] not in seen:
                seen.add(head[0])
                data = memoryview(batch.column("content")[row].as_buffer() or b"")
                yield head, None, lambda: (data[i:i + piece_bytes] for i in range(0, len(data), piece_bytes)), None

    return documents


def zip_entries():
    """Main documents from rows of ``archive_id, subject_id, path, file``, where ``file`` is a ZIP file.

    The main document is found by the rules of ``archive_manifest``. Only the pieces that are being
    parsed are unpacked. A missing file and one that is no whole ZIP file are reported as unreadable;
    any other failure to read is raised, so that Spark tries the task again.
    """
    markers = tuple(m.encode() for m in ROOT_MARKERS)
    decoy, head_bytes, piece_bytes = DECOY_SUFFIX, HEAD_BYTES, PIECE_BYTES
    missing, unreadable = NO_MAIN_DOCUMENT, UNREADABLE_FILE

    def opened(file: str):
        scheme, _, rest = file.partition(":")
        if "/" in scheme or scheme == "file":
            return open("/" + rest.lstrip("/") if scheme == "file" else file, "rb")
        from urllib.parse import quote

        from pyarrow import fs

        system, path = fs.FileSystem.from_uri(quote(file.replace("s3a:", "s3:", 1), safe=":/@"))
        return system.open_input_file(path)

    def main_entry(archive):
        names = [e for e in archive.infolist() if e.filename.lower().endswith(".xml")]
        for entry in [e for e in names if not e.filename.lower().endswith(decoy)] or names:
            with archive.open(entry) as stream:
                head = stream.read(head_bytes)
            if any(marker in head for marker in markers):
                return entry
        return None

    def pieces(archive, entry):
        with archive.open(entry) as stream:
            while piece := stream.read(piece_bytes):
                yield piece

    def documents(batch):
        import zipfile
        import zlib

        for row in batch.to_pylist():
            head = (row["archive_id"], row["subject_id"], row["path"])
            try:
                with opened(row["file"]) as file, zipfile.ZipFile(file) as archive:
                    entry = main_entry(archive)
                    if entry is None:
                        yield head, None, None, missing
                    else:
                        yield head, entry.filename, lambda: pieces(archive, entry), None
            except (zipfile.BadZipFile, zlib.error, EOFError, FileNotFoundError, NotImplementedError, RuntimeError):
                yield head, None, None, unreadable

    return documents


def document_parser(documents, elements, schema_ddl: str = PARSED_SCHEMA, batch_rows: int = BATCH_ROWS):
    """The ``mapInArrow`` body that turns ``documents`` into the rows that ``elements`` keeps."""
    malformed, unreadable = MALFORMED_DOCUMENT, UNREADABLE_FILE

    def parse(batches: Iterator) -> Iterator:
        import xml.parsers.expat as expat
        import zipfile
        import zlib

        import pyarrow as pa

        fields = [f.split() for f in schema_ddl.split(", ")]
        types = {"bigint": pa.int64(), "string": pa.string()}
        schema = pa.schema([(name, types[kind]) for name, kind in fields])

        def problem_of(pieces) -> str | None:
            parser = expat.ParserCreate("UTF-8")
            try:
                for piece in pieces():
                    parser.Parse(piece, False)
                parser.Parse(b"", True)
            except expat.ExpatError:
                return malformed
            except (zipfile.BadZipFile, zlib.error, EOFError, NotImplementedError, RuntimeError):
                return unreadable
            return None

        def to_batch(rows: list) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(column, type=field.type) for column, field in zip(zip(*rows), schema)], schema=schema)

        for batch in batches:
            for head, entry, pieces, error in documents(batch):
                out: list = []
                start, end, finish = elements(head, entry, out)
                error = error or problem_of(pieces)
                if not error:
                    parser = expat.ParserCreate("UTF-8")
                    parser.StartElementHandler, parser.EndElementHandler = start, end
                    for piece in pieces():
                        parser.Parse(piece, False)
                        while len(out) >= batch_rows:
                            yield to_batch(out[:batch_rows])
                            del out[:batch_rows]
                    parser.Parse(b"", True)
                finish(error)
                for i in range(0, len(out), batch_rows):
                    yield to_batch(out[i:i + batch_rows])

    return parse
