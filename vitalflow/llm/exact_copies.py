"""Exact de-duplication by a merge tree over sorted runs of digests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.shared import written

RUN_KEY = ["digest", "n_bytes", "check"]


def merge_runs(rows: DataFrame, runs: int, fan_in: int, keep: str) -> DataFrame:
    """One row for each digest: the id that stays and the number of copies.

    The rows start in ``runs`` runs. In each round ``fan_in`` neighbouring runs meet and are
    merged in digest order, so that of a text held by many runs one row goes up from each
    merge, until one run, spread over the cluster by digest, is left. Every merge compares the
    length and a second checksum beside the digest before it takes two rows for copies.
    """
    best = F.max if keep == "largest" else F.min
    # Ids travel as structs: a NULL comes last, and Spark merges structs in sorted runs, not in hash tables.
    named = F.col("id").isNotNull() if keep == "largest" else F.col("id").isNull()
    level = rows.groupBy("run", *RUN_KEY).agg(best(F.struct(named.alias("named"), "id")).alias("keep_id"), F.count("*").alias("group_size"))
    while runs > 1:
        runs = -(-runs // fan_in)
        level = (level.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
                 .groupBy("run", *RUN_KEY)
                 .agg(best("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size")))
    return level.select(*RUN_KEY, F.col("keep_id.id").alias("keep_id"), "group_size")


def exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest",
                 runs: int = 64, fan_in: int = 8) -> DataFrame:
    """Per row: ``id_col``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Texts are equal only if identical; NULL counts as empty. ``keep`` is ``smallest`` or
    ``largest``: the id that stays in each group. Repeated rows count each in ``group_size`` and
    share ``kept``. Rows with a NULL id count as copies but stay only where the whole group has
    none. Texts are digested where they are read; only digests are shuffled.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = written(docs.select(F.col(id_col).alias("id"), F.unhex(F.sha2(text, 256)).alias("digest"),
                               F.octet_length(text).alias("n_bytes"), F.xxhash64(text).alias("check"),
                               F.pmod(F.spark_partition_id(), F.lit(runs)).alias("run")), "digests")
    groups = merge_runs(rows, runs, fan_in, keep)
    return rows.join(groups, RUN_KEY).select(
        F.col("id").alias(id_col), "keep_id", "group_size", F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
