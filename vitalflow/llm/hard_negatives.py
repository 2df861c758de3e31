"""Hard negatives by the threshold algorithm: rows that score just below an anchor's positives.

The rows are dealt out into blocks. Each block keeps a list of its rows for every dimension, sorted by
value. For an anchor, all lists are read at once from the end where its component gives the largest
products. Rows that turn up are scored exactly. No row that has not turned up yet can score more
than the products at the places reached; once this threshold lies strictly below the last score wanted,
the rest of the block is never read.

Blocks and anchors meet in tasks that hold one block and let the anchors pass by one at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vitalflow.llm.shared import written

FIRST_STEP = 32
#: Scores of vectors within this range fit 64 bits for up to 4,096 dimensions.
LARGEST = 1 << 25
LOWEST, HIGHEST = -(1 << 62), 1 << 62


class Block:
    """Rows with a sorted list for each dimension. The rows come ordered by id."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        if len(vectors) and np.abs(vectors).max() > LARGEST:
            raise ValueError(f"vector components must lie within {LARGEST} after scaling")
        self.ids, self.rows, self.labels, self.vectors = ids, rows, labels, vectors
        self.lists = vectors.argsort(0)
        self.values = np.take_along_axis(vectors, self.lists, 0)

    def best(self, anchor: np.ndarray, wanted: np.ndarray, windows: list[tuple[int, int]], k: int
             ) -> tuple[list[np.ndarray], np.ndarray, int]:
        """For each window of scores its ``k`` best ``wanted`` rows (ties: smaller id first), the
        scores of all rows read, and how many were read."""
        n, up, down = len(self.ids), np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
        scores, seen, depth, step = np.zeros(n, np.int64), np.zeros(n, bool), 0, FIRST_STEP
        while not seen.all():
            to = min(n, depth + step)
            fresh = np.zeros(n, bool)
            fresh[self.lists[n - to:n - depth, up]] = True
            fresh[self.lists[depth:to, down]] = True
            fresh = np.flatnonzero((fresh | (to == n)) & ~seen)
            scores[fresh], seen[fresh] = self.vectors[fresh] @ anchor, True
            threshold = self.values[n - to, up] @ anchor[up] + self.values[to - 1, down] @ anchor[down]
            above = scores[seen & wanted & (scores > threshold)]
            if all(threshold < low or np.count_nonzero((above >= low) & (above <= high)) >= k for low, high in windows):
                break
            depth, step = to, 2 * step
        found = []
        for low, high in windows:
            inside = np.flatnonzero(seen & wanted & (scores >= low) & (scores <= high))
            if len(inside) > k:
                last = np.partition(scores[inside], len(inside) - k)[len(inside) - k]
                inside = inside[scores[inside] >= last]
            found.append(inside[np.argsort(-scores[inside], kind="stable")][:k])
        return found, scores, int(seen.sum())


FOUND = ("anchor bigint, anchor_id bigint, window int, positive_id bigint, positive_score bigint, "
         "row bigint, id bigint, score bigint")


def _search(same_label: bool, k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, block, at = [], None, None
        for batch in batches:
            numbers, is_anchor, ids, rows, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(5))
            if not len(numbers):
                continue
            vectors = batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(len(numbers), -1)
            cuts = np.flatnonzero((numbers[1:] != numbers[:-1]) | (is_anchor[1:] != is_anchor[:-1])) + 1
            out = []
            for a, b in zip([0, *cuts], [*cuts, len(numbers)]):
                if numbers[a] != at:
                    parts, block, at = [], None, numbers[a]
                if not is_anchor[a]:
                    parts.append((ids[a:b], rows[a:b], labels[a:b], vectors[a:b]))
                    continue
                if not parts:
                    continue
                block = block or Block(*(np.concatenate(p) for p in zip(*parts)))
                for i in range(a, b):
                    windows = batch.column("windows")[i].as_py()
                    wanted = (block.labels == labels[i]) & (block.rows != rows[i]) if same_label else block.labels != labels[i]
                    found, scores, _ = block.best(vectors[i], wanted, [(w["low"], w["high"]) for w in windows], k)
                    for number, (w, chosen) in enumerate(zip(windows, found)):
                        out += [(rows[i], ids[i], number, w["id"], w["score"], block.rows[j], block.ids[j], scores[j]) for j in chosen]
            if out:
                names = [field.split()[0] for field in FOUND.split(", ")]
                types = [pa.int32() if name == "window" else pa.int64() for name in names]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names)

    return run


def _best_of(rows: DataFrame, anchors: DataFrame, blocks: int, same_label: bool, k: int) -> DataFrame:
    """The ``k`` best rows of all blocks for each window of each anchor, with their ``rank``."""
    columns = ["block", "is_anchor", "id", "row", "label", "vector", "windows"]
    everywhere = anchors.select("*", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("is_anchor"))
    dealt = rows.select("*", F.pmod("row", F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("is_anchor"),
                        F.lit(None).cast(anchors.schema["windows"].dataType).alias("windows"))
    found = (dealt.select(columns).unionAll(everywhere.select(columns)).repartition(2 * blocks, "block")
             .sortWithinPartitions("block", "is_anchor", "id", "row").mapInArrow(_search(same_label, k), FOUND))
    order = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: str, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label", scale: int = 256, positives: int = 5, negatives: int = 3,
                   low_percent: int = 50, high_percent: int = 95, block_rows: int = 4096) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score``, ``negative_score``.

    A score is the inner product of ``floor(scale * x)`` over all components. The rows that fulfil the
    SQL condition ``anchors`` meet all rows. An anchor's positives are its best other rows with its label;
    the negatives of each are the best rows of other labels that score from ``low_percent`` to
    ``high_percent`` of the positive. Of equal scores the smaller id comes first.

    Rows with a NULL id, label or vector, or with a NULL, NaN or infinite component, take no part.
    A shorter vector counts as filled up with zeros. Repeated rows are rows of their own, so a copy of
    an anchor may be its positive. Id and label: integers. Each anchor is sent to every block, so on a
    large table a larger ``block_rows`` saves traffic, at some 1 KB of a task's memory for a row.
    """
    vector = F.col(vector_col)
    usable = F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))), F.lit(False))
    rows = written(vectors.where(usable & F.col(id_col).isNotNull() & F.col(label_col).isNotNull()).select(
        F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("bigint").alias("id"),
        F.col(label_col).cast("bigint").alias("label"), F.expr(f"coalesce({anchors}, false)").alias("asked"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale)).alias("vector")), "vectors")
    n, width = rows.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    blocks = max(1, -(-n // block_rows))
    rows = rows.withColumn("vector", F.concat("vector", F.array_repeat(F.lit(0).cast("bigint"), F.lit(max(1, width)) - F.size("vector"))))
    asked, rows = rows.where("asked").drop("asked"), rows.drop("asked")

    nothing = F.lit(None).cast("bigint")
    anything = F.array(F.struct(nothing.alias("id"), nothing.alias("score"), F.lit(LOWEST).alias("low"), F.lit(HIGHEST).alias("high")))
    near = _best_of(rows, asked.withColumn("windows", anything), blocks, True, positives)
    # Rounded up and down by whole numbers, so that no score at the limit is lost.
    low = F.expr(f"({low_percent} * score + pmod(-{low_percent} * score, 100)) div 100")
    high = F.expr(f"({high_percent} * score - pmod({high_percent} * score, 100)) div 100")
    windows = near.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct(
        "rank", "id", "score", low.alias("low"), high.alias("high")))).alias("windows"))
    windows = written(windows.select(F.col("anchor").alias("row"), F.transform(
        "windows", lambda w: F.struct(w["id"].alias("id"), w["score"].alias("score"), w["low"].alias("low"), w["high"].alias("high"))).alias("windows")), "positives")
    return _best_of(rows, asked.join(windows, "row"), blocks, False, negatives).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
