"""Merging overlapping export snapshots.

Every export archive re-dumps a subject's whole history, so the same sample arrives
once per archive that contains it. A sample is identified by its content (exact text,
NULL equal to ''); the first row in arrival order wins and supplies every column.
Arrival order is: archives by the earliest announcement of their path, then path;
rows of one archive by position.

The operators spread rows by subject and day or content, never by subject alone,
so a subject holding a large share of all rows still spreads over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.functions import content_key_columns, local_date, whole_number
from vitalflow.schema import RECORD_COLUMNS, RECORD_CONTENT, WORKOUT_COLUMNS, WORKOUT_CONTENT

# Content columns that the tables never leave NULL. They stay plain window keys, so
# filters on them (a metric type, a day range on start_raw) reach the Parquet scan.
RECORD_NEVER_NULL = ("type", "start_raw")
WORKOUT_NEVER_NULL = ("activity", "start_raw")

# Rows of a large table that one task sorts, some 250 to 400 MB in memory; up to four times as many
# where that spares the reading tasks a sort of their own.
ROWS_PER_TASK = 500_000
# Up to this many tasks (Spark's spark.shuffle.sort.bypassMergeThreshold), rows are dealt out as
# they are read. Beyond it, each reading task first gathers and sorts its whole file split.
TASKS_DEALT_DIRECTLY = 200


def _sorting_tasks(n_rows: int) -> int:
    """How many tasks sort a table of ``n_rows``: one for every ``ROWS_PER_TASK``, but no more than
    are dealt to directly until each of those has four times as many rows."""
    return min(n_rows // ROWS_PER_TASK, max(TASKS_DEALT_DIRECTLY, n_rows // (4 * ROWS_PER_TASK)))


def arrival_order():
    """Sort order of rows in arrival order: archive announcement, path, position."""
    return [F.col("received_at").asc_nulls_last(), F.col("path").asc(), F.col("position").asc()]


def archive_arrivals(archives: DataFrame) -> DataFrame:
    """``path, received_at``: when each archive file was first announced."""
    return archives.groupBy("path").agg(F.min("received_at").alias("received_at"))


def _keyed(rows: DataFrame, content: list[str], never_null: tuple[str, ...]):
    """Rows with one plain key column per nullable content column (NULL read as '') and a
    flag telling a written NULL from '', in place of the column itself; and the key names:
    those never NULL first, in the order in which exports and the store hold their rows.

    Window keys must be plain columns for the optimizer to push filters below the window;
    keeping only key and flag means the shuffle carries each value once.
    """
    nullable, added, dropped = [], {}, []
    for name, expr in zip(content, content_key_columns(content, never_null)):
        if name not in never_null:
            added[f"_k_{name}"] = expr
            added[f"_n_{name}"] = F.col(name).isNull()
            dropped.append(name)
            nullable.append(f"_k_{name}")
    kind, start = never_null
    return rows.withColumns(added).drop(*dropped), [kind, "subject_id", start] + nullable


def _restore(df: DataFrame, content: list[str], never_null: tuple[str, ...]) -> DataFrame:
    """Rebuild the nullable content columns, as written, from key and NULL flag."""
    return df.withColumns({name: F.when(~F.col(f"_n_{name}"), F.col(f"_k_{name}"))
                           for name in content if name not in never_null})


def first_arrivals(rows: DataFrame, archives: DataFrame, content: list[str],
                   never_null: tuple[str, ...], first_by: list | None = None,
                   n_rows: int = 0) -> DataFrame:
    """The first row in arrival order among rows of equal subject and content.

    ``first_by`` columns, when given, order rows ahead of the arrival order (a phase:
    rows of an earlier phase win whatever their arrival). ``n_rows``, the size of a large
    table, spreads it over more tasks than the session's shuffles have, so that what one task
    sorts does not grow with the table.

    The first row is the one that no row precedes. Asking for rank 1 instead would make
    every reading task sort all it reads ahead of the shuffle, in memory that grows with the
    file splits. A sample has one row per export of its subject, so there is little to gain.
    """
    joined = rows.join(archive_arrivals(archives), "path", "left")
    keyed, keys = _keyed(joined, content, never_null)
    # Dealt out by day: the daily sums that follow then find most of a day's rows in one task.
    keyed = keyed.withColumn("_day", F.hash(F.substring("start_raw", 1, 10)))
    tasks = _sorting_tasks(n_rows)
    more = [tasks] if tasks > rows.sparkSession.sparkContext.defaultParallelism else []
    dealt = keyed.repartition(*more, "subject_id", never_null[0], "_day")
    w = Window.partitionBy(*keys, "_day").orderBy(*(first_by or []), *arrival_order())
    first = dealt.withColumn("_preceded", F.lag(F.lit(True)).over(w)).where(F.col("_preceded").isNull())
    return _drop_helpers(_restore(first, content, never_null))


def _drop_helpers(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(("_k_", "_n_"))
                     or c in ("_day", "_preceded", "received_at")])


def dedup_records(rows: DataFrame, archives: DataFrame, n_rows: int = 0) -> DataFrame:
    """Stored records: one row per subject and content, the first arrival winning.

    ``rows`` has the ``record_rows`` columns; ``archives`` the ``export_archives`` ones.
    ``n_rows``: how many rows there are, where that is cheap to tell (see ``first_arrivals``).
    Output columns: subject_id, type, source, unit, value, start_raw, end_raw,
    created_raw, path, local_date.
    """
    first = first_arrivals(rows, archives, RECORD_CONTENT, RECORD_NEVER_NULL, n_rows=n_rows)
    return first.withColumn("local_date", local_date("start_raw")).select(*RECORD_COLUMNS)


def workout_fields(rows: DataFrame) -> DataFrame:
    """Raw workout rows with ``duration_text`` (as written) and ``duration`` (as a number).

    Units are not converted: the number is minutes whatever ``duration_unit`` says.
    """
    return (rows.withColumnRenamed("duration", "duration_text")
            .withColumn("duration", whole_number("duration_text")))


def dedup_workouts(rows: DataFrame, archives: DataFrame) -> DataFrame:
    """Stored workouts: one row per subject and content (activity, source, start, end,
    duration text), the first arrival winning with its unit and creation date."""
    first = first_arrivals(workout_fields(rows), archives, WORKOUT_CONTENT, WORKOUT_NEVER_NULL)
    return first.withColumn("local_date", local_date("start_raw")).select(*WORKOUT_COLUMNS)


def new_rows(existing: DataFrame, incoming: DataFrame, content: list[str] = RECORD_CONTENT
             ) -> DataFrame:
    """Rows of ``incoming`` whose subject and content match no row of ``existing``.

    A left anti join on subject and content; only the key columns of ``existing`` are read.
    """
    exist_keys = existing.select("subject_id", *[
        F.coalesce(F.col(c), F.lit("")).alias(f"_e_{c}") for c in content])
    cond = [incoming["subject_id"] == exist_keys["subject_id"]] + [
        F.coalesce(incoming[c], F.lit("")) == exist_keys[f"_e_{c}"] for c in content]
    return incoming.join(exist_keys, cond, "left_anti")


def merge_in_phases(rows: DataFrame, archives: DataFrame, phase: str,
                    content: list[str] = RECORD_CONTENT,
                    never_null: tuple[str, ...] = RECORD_NEVER_NULL, n_rows: int = 0) -> DataFrame:
    """Merge snapshots in phases in one pass: rows of a lower ``phase`` are stored first
    and win; a later phase adds only contents not stored yet, its own repeats collapsed
    to its first arrival; stored rows stay even when a later phase lacks them.

    The same result as de-duplicating each phase and merging it into the store with
    ``merge_snapshots``, phase after phase, but with one window instead of one shuffle
    join per phase. Returns the rows with their helper columns dropped.
    """
    return first_arrivals(rows, archives, content, never_null, [F.col(phase).asc()], n_rows).drop(phase)


def merge_snapshots(existing: DataFrame, incoming: DataFrame,
                    content: list[str] = RECORD_CONTENT) -> DataFrame:
    """Accumulated history: stored rows win and stay, even if ``incoming`` no longer has
    them; incoming rows are added only when their content is new for their subject.
    ``incoming`` must already be de-duplicated among itself."""
    return existing.unionByName(new_rows(existing, incoming, content))


def announcements_dedup(archives: DataFrame) -> DataFrame:
    """One row per archive file, so a file announced twice is loaded once.

    The earliest announcement (then the smaller archive_id) supplies the columns. The
    subject is the winner's, else the first non-NULL one, else the path's folder.
    """
    order = F.struct("received_at", "archive_id")
    return (archives.groupBy("path").agg(
        F.min_by(F.struct("archive_id", "received_at", "export_date_raw", "locale",
                          "size_bytes", "subject_id"), order).alias("w"),
        F.min_by("subject_id", F.when(F.col("subject_id").isNotNull(), order)
                 ).alias("first_subject"),
        F.count(F.lit(1)).alias("n_announcements"))
        .select(F.col("w.archive_id").alias("archive_id"),
                F.coalesce("w.subject_id", "first_subject",
                           F.regexp_extract("path", r"([^/]*)/[^/]*$", 1)).alias("subject_id"),
                "path",
                F.col("w.received_at").alias("received_at"),
                F.col("w.export_date_raw").alias("export_date_raw"),
                F.col("w.locale").alias("locale"),
                F.col("w.size_bytes").alias("size_bytes"),
                "n_announcements"))


def snapshot_overlap_stats(rows: DataFrame, archives: DataFrame, n_rows: int = 0) -> DataFrame:
    """Per loaded archive: rows parsed, rows new to the store, rows seen before.

    ``n_rows`` counts distinct positions of the path and ``n_new`` the stored records whose
    winning row came from it. Positions are marked as bits, 64 to a number, so a task that
    reads a large archive keeps one number for 64 of its rows, however often they are repeated.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col("position").bitwiseAND(63).cast("int"))
    word = F.shiftright("position", 6).alias("_word")
    marked = rows.groupBy("path", "subject_id", word).agg(F.bit_or(bit).alias("_bits"))
    words = marked.groupBy("path", "_word").agg(F.first("subject_id").alias("subject_id"), F.bit_or("_bits").alias("_bits"))
    # Rows without a position have no bit and count as one.
    parsed = words.groupBy("path").agg(F.first("subject_id").alias("subject_id"),
                                       F.sum(F.coalesce(F.bit_count("_bits"), F.lit(1))).alias("n_rows"))
    new = dedup_records(rows, archives, n_rows).groupBy("path").agg(F.count(F.lit(1)).alias("n_new"))
    arrivals = archive_arrivals(archives)
    out = parsed.join(new, "path", "left").join(arrivals, "path", "left")
    n_new = F.coalesce(F.col("n_new"), F.lit(0))
    return out.select("subject_id", "path", "received_at", "n_rows", n_new.alias("n_new"),
                      (F.col("n_rows") - n_new).alias("n_seen"))


def newest_archives(rows: DataFrame, archives: DataFrame) -> DataFrame:
    """``subject_id, newest_path``: each subject's latest loaded archive in arrival order
    (latest earliest announcement, ties to the greatest path)."""
    paths = rows.select("subject_id", "path").distinct()
    arrivals = archive_arrivals(archives)
    return (paths.join(arrivals, "path", "left")
            .groupBy("subject_id")
            .agg(F.max_by("path", F.struct(F.col("received_at").isNull(), F.col("received_at"), F.col("path"))
                          ).alias("newest_path")))


def mark_newest(rows: DataFrame, newest: DataFrame) -> DataFrame:
    """Adds ``_in_newest``: whether the row came from its subject's newest archive.

    Joined on (subject, path), so that a shuffle spreads rows by archive, not by subject.
    """
    marks = newest.select("subject_id", F.col("newest_path").alias("path"),
                          F.lit(True).alias("_in_newest"))
    return (rows.join(marks, ["subject_id", "path"], "left")
            .withColumn("_in_newest", F.coalesce(F.col("_in_newest"), F.lit(False))))


def dropped_by_newer_export(rows: DataFrame, archives: DataFrame) -> DataFrame:
    """Stored records that the subject's newest loaded export no longer contains.

    A stored record is one (subject, content) group, so this is one aggregate over the
    groups: whether any of the group's rows came from the newest archive. It combines
    map-side, so many copies of one sample are reduced before the shuffle.
    """
    newest = newest_archives(rows, archives)
    keyed, keys = _keyed(mark_newest(rows, newest), RECORD_CONTENT, RECORD_NEVER_NULL)
    groups = keyed.groupBy(*keys).agg(F.max("_in_newest").alias("_present"))
    absent = (groups.where(~F.col("_present"))
              .groupBy("subject_id", "type").agg(F.count(F.lit(1)).alias("n_absent")))
    return (absent.join(newest, "subject_id", "left")
            .select("subject_id", "newest_path", "type", "n_absent"))


def late_synced(rows: DataFrame, archives: DataFrame) -> DataFrame:
    """Per subject and device: stored records that synced late, i.e. that an export made
    after their local day lacks and a later one has.

    Only loaded archives count, and a record came with the earliest export that contains it,
    whenever that was received. A subject's export days are the first ten characters of its
    archives' export timestamps; the next one strictly after a local day is found with a
    window over one row per subject and day, so no record is paired with archives.
    Output: ``subject_id, source, n_records, n_late, max_delay_days`` (days from the
    first export that should have held a record to the one that did).
    """
    exports = announcements_dedup(archives).select("path", local_date("export_date_raw").alias("_export"))
    dated = (rows.withColumn("local_date", local_date("start_raw")).where(F.col("local_date").isNotNull())
             .join(exports, "path", "left"))
    keyed, keys = _keyed(dated, RECORD_CONTENT, RECORD_NEVER_NULL)
    records = keyed.groupBy(*keys).agg(
        F.first("local_date").alias("local_date"), F.min("_export").alias("_came"),
        F.min("_n_source").alias("_n_source"))
    records = records.withColumn("source", F.when(~F.col("_n_source"), F.col("_k_source")))
    loaded = rows.select("subject_id", "path").distinct().join(exports, "path")
    days = (records.select("subject_id", "local_date", F.lit(False).alias("_made"))
            .unionByName(loaded.where(F.col("_export").isNotNull()).select(
                "subject_id", F.col("_export").alias("local_date"), F.lit(True).alias("_made")))
            .groupBy("subject_id", "local_date").agg(F.max("_made").alias("_made")))
    after = (Window.partitionBy("subject_id").orderBy(F.unix_date("local_date"))
             .rangeBetween(1, Window.unboundedFollowing))
    nxt = days.select("subject_id", "local_date", F.date_from_unix_date(
        F.min(F.when(F.col("_made"), F.unix_date("local_date"))).over(after)).alias("_due"))
    marked = records.join(nxt, ["subject_id", "local_date"], "left")
    late = F.col("_came") > F.col("_due")
    return marked.groupBy("subject_id", "source").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(late).alias("n_late"),
        F.max(F.when(late, F.datediff("_came", "_due"))).alias("max_delay_days"))
