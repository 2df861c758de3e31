"""Exact multi-device merge of cumulative samples by source priority.

The dominant-device rule keeps one device per day, so a day split between devices is
under-counted. This merge works per moment instead: sample intervals are cut at all
their endpoints; each piece keeps only the samples of the highest-priority device that
covers it; and every sample contributes its value prorated by the share of its
interval it kept. A sample's kept value counts toward its own local start day.

Scale: samples are cut into the UTC hours they span and hash-partitioned by
(subject, type, hour); each partition is sorted by that key and swept batch by batch
with vectorised numpy in ``mapInPandas``. A group holds one hour of one subject's
metric, so its size is bounded by how often devices write, not by the volume of the
data, and no group is ever split across tasks. A sample longer than a week, such as one
whose end is a mistyped year, is cut only at hours in which the subject has other
samples: what lies between two such hours is a single piece. Spark then adds up the
seconds that each sample kept and prorates its value once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.functions import lenient_number

BUCKET_SECONDS = 3600
LONG_SECONDS = 7 * 24 * BUCKET_SECONDS
SWEEP_SCHEMA = ("subject_id string, type string, local_date date, kept bigint, share double, "
                "cut_x double, cut_seconds bigint")


def instant_seconds(raw) -> F.Column:
    """Epoch seconds of a ``yyyy-MM-dd HH:mm:ss +HHMM`` text, using its own offset."""
    ts = F.try_to_timestamp(F.col(raw), F.lit("yyyy-MM-dd HH:mm:ss xx"))
    return F.unix_seconds(ts)


def source_priority(samples: DataFrame, priority: list[str] | None = None,
                    counted=None) -> DataFrame:
    """``subject_id, type, source, priority`` (1 is the highest).

    Sources named in ``priority`` come first, in that order; the rest follow by sample
    count (most first), then name, NULL last. ``counted`` (a boolean column) limits
    which samples are counted.
    """
    n = F.count(F.lit(1)) if counted is None else F.count_if(counted)
    counts = samples.groupBy("subject_id", "type", "source").agg(n.alias("_n"))
    listed = F.lit(len(priority or []))
    for i, s in enumerate(reversed(priority or [])):
        listed = F.when(F.col("source") == s, F.lit(len(priority) - 1 - i)).otherwise(listed)
    w = Window.partitionBy("subject_id", "type").orderBy(
        listed, F.col("_n").desc(), F.col("source").asc_nulls_last())
    return counts.select("subject_id", "type", "source",
                         F.row_number().over(w).alias("priority"))


def interval_sweeper():
    """The ``mapInPandas`` body: for batches of clipped samples sorted by group, the
    seconds each sample keeps. A sample that lies in one group whole also gets its prorated
    value; one that was cut keeps its number and length, to be prorated once its pieces are
    added up.

    Groups are (subject, type, bucket); rows of one group are contiguous, and a group cut
    by a batch edge is carried over to the next batch. All groups of a batch are swept
    at once: each group is moved to its own stretch of one time axis, so pieces between
    consecutive endpoints never span two groups. A piece is won by the smallest priority
    active over it; every active sample of the winner keeps the piece. Built as a
    closure so it ships to executors by value.
    """
    def sweep_frame(pdf):
        import numpy as np
        import pandas as pd

        subject = pdf["subject_id"].to_numpy()
        kind = pdf["type"].to_numpy()
        bucket = pdf["bucket"].to_numpy(dtype=np.int64)
        change = np.ones(len(pdf), dtype=bool)
        change[1:] = (subject[1:] != subject[:-1]) | (kind[1:] != kind[:-1]) | \
            (bucket[1:] != bucket[:-1])
        group = np.cumsum(change).astype(np.int64) - 1
        lo = pdf["lo"].to_numpy(dtype=np.int64)
        hi = pdf["hi"].to_numpy(dtype=np.int64)
        base = np.minimum.reduceat(lo, np.flatnonzero(change))[group]
        span = (hi - base).max() + 1
        s = group * span + (lo - base)
        e = group * span + (hi - base)
        p = pdf["priority"].to_numpy(dtype=np.int64)
        bounds = np.unique(np.concatenate([s, e]))
        si = np.searchsorted(bounds, s)
        ei = np.searchsorted(bounds, e)
        lengths = np.diff(bounds)
        winner = np.full(len(lengths), np.iinfo(np.int64).max)
        levels = np.unique(p)
        for level in levels:
            m = p == level
            delta = np.bincount(si[m], minlength=len(bounds)) - \
                np.bincount(ei[m], minlength=len(bounds))
            active = np.cumsum(delta)[:-1] > 0
            winner = np.where(active & (level < winner), level, winner)
        kept = np.zeros(len(s), dtype=np.int64)
        for level in levels:
            m = p == level
            won = np.concatenate([[0], np.cumsum(np.where(winner == level, lengths, 0))])
            kept[m] = won[ei[m]] - won[si[m]]
        full = pdf["e"].to_numpy(dtype=np.int64) - pdf["s"].to_numpy(dtype=np.int64)
        cut = pd.Series(hi - lo < full)
        x = pdf["x"].reset_index(drop=True)
        return pd.DataFrame({"subject_id": subject, "type": kind,
                             "local_date": pdf["local_date"].to_numpy(), "kept": kept,
                             "share": (x * (kept / full)).mask(cut), "cut_x": x.where(cut),
                             "cut_seconds": pd.Series(full).astype("Int64").where(cut)})

    def sweep(batches):
        import pandas as pd

        pending: list = []
        for pdf in batches:
            if pdf.empty:
                continue
            last = (pdf["subject_id"] == pdf["subject_id"].iloc[-1]) & \
                (pdf["type"] == pdf["type"].iloc[-1]) & (pdf["bucket"] == pdf["bucket"].iloc[-1])
            done = pdf[~last]
            if not done.empty:
                # Rows before the batch's last group complete every pending group.
                yield sweep_frame(pd.concat(pending + [done], ignore_index=True))
                pending = []
            pending.append(pdf[last])
        if pending:
            yield sweep_frame(pd.concat(pending, ignore_index=True))

    return sweep


def _long_pieces(samples: DataFrame, pieces: DataFrame) -> DataFrame:
    """The long ``samples`` cut at the hours that ``pieces`` or their own ends lie in.

    An hour has an even bucket, and the time from its end to the next such hour the odd one
    after it. All long samples that are active there cover it whole.
    """
    b = F.lit(BUCKET_SECONDS)
    of = ["subject_id", "type"]
    ends = samples.select(*of, F.explode(F.array(F.col("s"), F.col("e") - 1)).alias("at"))
    ends = ends.select(*of, (F.floor(F.col("at") / b) * 2).alias("bucket"))
    near = pieces.join(samples.select(*of).distinct(), of, "left_semi").select(*of, "bucket")
    hours = near.unionByName(ends).distinct()  # bounded by the hours of a subject's history
    following = F.lead("bucket").over(Window.partitionBy(*of).orderBy("bucket"))
    hours = hours.withColumn("next", following).select(*of, F.inline(F.array(*[
        F.struct(bucket.alias("bucket"), (start / 2 * b).cast("long").alias("from"),
                 (end / 2 * b).cast("long").alias("to"))
        for bucket, start, end in ((F.col("bucket"), F.col("bucket"), F.col("bucket") + 2),
                                   (F.col("bucket") + 1, F.col("bucket") + 2, F.col("next")))])))
    hours = hours.where(F.col("from") < F.col("to"))
    return (samples.join(hours, of).where((F.col("from") < F.col("e")) & (F.col("to") > F.col("s")))
            .withColumns({"lo": F.greatest("s", "from"), "hi": F.least("e", "to")}).drop("from", "to"))


def interval_priority_merge(records: DataFrame, types: list[str],
                            priority: list[str] | None = None) -> DataFrame:
    """Merged daily totals of cumulative metrics: ``subject_id, type, local_date, value,
    n_samples, n_sources, covered_seconds, unplaced``.

    ``value`` sums each sample's lenient number times the share of its interval that it
    kept; ``covered_seconds`` adds up the time that the samples kept; ``unplaced`` counts
    samples without a positive, readable interval, which cannot be prorated and are left
    out of ``value``.
    """
    sel = (records.where(F.col("type").isin(types) & F.col("local_date").isNotNull())
           .select("subject_id", "type", "source", "local_date",
                   lenient_number("value").alias("x"),
                   instant_seconds("start_raw").alias("s"),
                   instant_seconds("end_raw").alias("e"))
           .withColumn("_placed", F.coalesce(F.col("e") > F.col("s"), F.lit(False))))
    # Every branch below reads ``sel`` unfiltered and tells placed from unplaced samples
    # by a flag, so all of them share one de-duplication.
    ranks = source_priority(sel, priority, F.col("_placed")).select(
        F.col("subject_id").alias("_rs"), F.col("type").alias("_rt"),
        F.col("source").alias("_rsrc"), "priority")
    # NULL is a source of its own, so the source is matched NULL-safely.
    ranked = sel.join(ranks, (F.col("subject_id") == F.col("_rs")) & (F.col("type") == F.col("_rt"))
                      & F.col("source").eqNullSafe(F.col("_rsrc")), "left") \
        .drop("_rs", "_rt", "_rsrc")
    # Cut each placed sample at the UTC hours it spans; a group is one subject-metric-hour.
    b = F.lit(BUCKET_SECONDS)
    is_long = F.col("e") - F.col("s") > LONG_SECONDS
    hours = F.when(F.col("_placed") & ~is_long,
                   F.sequence(F.floor(F.col("s") / b), F.floor((F.col("e") - 1) / b)))
    keys = ["subject_id", "type", "bucket"]
    columns = [*keys, "local_date", "x", "s", "e", "lo", "hi", "priority"]
    pieces = (ranked.withColumn("_hour", F.explode(hours))
              .withColumns({"bucket": F.col("_hour") * 2,
                            "lo": F.greatest(F.col("s"), F.col("_hour") * b),
                            "hi": F.least(F.col("e"), (F.col("_hour") + 1) * b)}))
    long_pieces = _long_pieces(ranked.where(F.col("_placed") & is_long), pieces)
    swept = (pieces.select(*columns).unionByName(long_pieces.select(*columns))
             .repartition(*keys).sortWithinPartitions(*keys)
             .mapInPandas(interval_sweeper(), SWEEP_SCHEMA))
    # Pieces of cut samples meet by number and length; equal samples may share a sum.
    day = ["subject_id", "type", "local_date"]
    summed = swept.groupBy(*day, "cut_x", "cut_seconds").agg(F.sum("share").alias("share"),
                                                            F.sum("kept").alias("kept"))
    share = F.coalesce("share", F.col("cut_x") * (F.col("kept") / F.col("cut_seconds")))
    kept = summed.groupBy(*day).agg(F.sum(share).alias("value"),
                                    F.sum("kept").alias("covered_seconds"))
    counts = sel.groupBy("subject_id", "type", "local_date").agg(
        F.count_if(F.col("_placed")).alias("n_samples"),
        F.count_distinct(F.when(F.col("_placed"), F.col("source"))).alias("n_sources"),
        F.count_if(~F.col("_placed")).alias("unplaced"))
    out = counts.join(kept, ["subject_id", "type", "local_date"], "left")
    return out.select("subject_id", "type", "local_date", "value", "n_samples", "n_sources",
                      F.coalesce("covered_seconds", F.lit(0)).alias("covered_seconds"),
                      "unplaced")
