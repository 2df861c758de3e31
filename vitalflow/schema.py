"""Table schemas and the identifiers the operators recognise."""

from __future__ import annotations

from pyspark.sql import types as T

# Raw samples parsed from archives, before de-duplication.
RECORD_ROWS = T.StructType([
    T.StructField("subject_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("position", T.LongType()),
    T.StructField("type", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("unit", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("start_raw", T.StringType()),
    T.StructField("end_raw", T.StringType()),
    T.StructField("created_raw", T.StringType()),
])

WORKOUT_ROWS = T.StructType([
    T.StructField("subject_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("position", T.LongType()),
    T.StructField("activity", T.StringType()),
    T.StructField("duration", T.StringType()),
    T.StructField("duration_unit", T.StringType()),
    T.StructField("source", T.StringType()),
    T.StructField("start_raw", T.StringType()),
    T.StructField("end_raw", T.StringType()),
    T.StructField("created_raw", T.StringType()),
])

EXPORT_ARCHIVES = T.StructType([
    T.StructField("archive_id", T.LongType()),
    T.StructField("subject_id", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("export_date_raw", T.StringType()),
    T.StructField("locale", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
])

ARCHIVE_ENTRIES = T.StructType([
    T.StructField("archive_id", T.LongType()),
    T.StructField("entry_order", T.IntegerType()),
    T.StructField("entry_name", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("content", T.StringType()),
])

TABLE_SCHEMAS = {
    "record_rows": RECORD_ROWS,
    "workout_rows": WORKOUT_ROWS,
    "export_archives": EXPORT_ARCHIVES,
    "archive_entries": ARCHIVE_ENTRIES,
}

# Columns of a stored (de-duplicated) record and workout, in output order.
RECORD_COLUMNS = ["subject_id", "type", "source", "unit", "value", "start_raw",
                  "end_raw", "created_raw", "path", "local_date"]
WORKOUT_COLUMNS = ["subject_id", "activity", "duration", "duration_text", "duration_unit",
                   "source", "start_raw", "end_raw", "created_raw", "path", "local_date"]

# Content that identifies a sample: two rows with equal content are the same sample,
# whichever archive delivered them. NULL and '' are equal in these columns.
RECORD_CONTENT = ["type", "source", "start_raw", "end_raw", "value", "unit"]
WORKOUT_CONTENT = ["activity", "source", "start_raw", "end_raw", "duration_text"]

# Identifier prefixes of the export format.
QUANTITY_PREFIX = "HKQuantityTypeIdentifier"
CATEGORY_PREFIX = "HKCategoryTypeIdentifier"
SLEEP_VALUE_PREFIX = "HKCategoryValueSleepAnalysis"

SLEEP_TYPE = "HKCategoryTypeIdentifierSleepAnalysis"
WORKOUT_TYPE_LABEL = "Workout"


def quantity_type(short_name: str) -> str:
    """Full identifier of a quantity metric from its short name, e.g. ``StepCount``."""
    return short_name if short_name.startswith(QUANTITY_PREFIX) else QUANTITY_PREFIX + short_name


STEPS = quantity_type("StepCount")
ACTIVE_ENERGY = quantity_type("ActiveEnergyBurned")
RESTING_HR = quantity_type("RestingHeartRate")
HEART_RATE = quantity_type("HeartRate")
HRV = quantity_type("HeartRateVariabilitySDNN")
BODY_MASS = quantity_type("BodyMass")
VO2MAX = quantity_type("VO2Max")
DISTANCE = quantity_type("DistanceWalkingRunning")

# Sleep stage values (full text): the stages that count as asleep, and the others
# with a column of their own.
ASLEEP_STAGES = [SLEEP_VALUE_PREFIX + s for s in
                 ("AsleepCore", "AsleepDeep", "AsleepREM", "AsleepUnspecified")]
STAGE_REM = SLEEP_VALUE_PREFIX + "AsleepREM"
STAGE_DEEP = SLEEP_VALUE_PREFIX + "AsleepDeep"
STAGE_CORE = SLEEP_VALUE_PREFIX + "AsleepCore"
STAGE_AWAKE = SLEEP_VALUE_PREFIX + "Awake"
STAGE_IN_BED = SLEEP_VALUE_PREFIX + "InBed"

# Metrics whose daily values are sums (not means); summing parallel devices over-counts them.
CUMULATIVE_TYPES = [STEPS, ACTIVE_ENERGY, DISTANCE]
