"""Near-duplicates by SimHash: fingerprints within a Hamming distance are linked.

The search splits the 64 bits into partitions with a threshold each. If the thresholds add up
to ``distance - partitions + 1``, two fingerprints within ``distance`` are within the threshold
of at least one partition (the generalised pigeonhole principle), so no link is lost. Bits that
vary together share a partition, and a dynamic programme gives each partition the threshold,
-1 for "never probed" included, that makes the fewest signatures and candidates.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from vitalflow.llm.components import connected_components
from vitalflow.llm.shared import written

BITS = 64
#: A signature is written, shuffled and sorted; a candidate is one comparison of two numbers.
SIGNATURE_COST = 300
#: Fingerprints that share a signature are compared in blocks of about so many.
BLOCK = 4096
HASHES_AT_ONCE = 1 << 16


def fingerprint_of(text: bytes, shingle_words: int, seed: int) -> int:
    """Signed 64-bit SimHash; 0 for a text without words."""
    words = text.lower().split()  # bytes: A-Z only, and only ASCII white space separates
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    n = len(words) - width + 1
    ones = np.zeros(BITS, np.int64)
    for at in range(0, n, HASHES_AT_ONCE):
        spans = zip(starts[at:min(n, at + HASHES_AT_ONCE)].tolist(), ends[at + width - 1:].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], seed) for a, b in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int = 4, seed: int = 42) -> Column:
    """SimHash of the text's word shingles as a bigint. NULL counts as empty, which gives 0."""

    @arrow_udf("bigint")
    def simhash(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield pa.array([fingerprint_of(t.as_py(), shingle_words, seed) for t in batch], pa.int64())

    return simhash(F.encode(F.coalesce(text.cast("string"), F.lit("")), "UTF-8"))


def bit_statistics(prints: DataFrame) -> tuple[int, np.ndarray]:
    """How many fingerprints there are, and how many have both of each two bits set."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, both = 0, np.zeros((BITS, BITS))
        for batch in batches:
            values = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8")
            bits = np.unpackbits(values.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(np.float32)
            n += len(bits)
            both += bits.T @ bits
        yield pa.RecordBatch.from_pydict({"cell": np.arange(BITS * BITS + 1), "n": np.append(both.ravel(), n)})

    sums = (prints.select("print").mapInArrow(count, "cell bigint, n double")
            .groupBy("cell").agg(F.sum("n").alias("n")).collect())  # one row for each pair of bits
    cells = np.zeros(BITS * BITS + 1)
    for row in sums:
        cells[row["cell"]] = row["n"]
    return int(cells[-1]), cells[:-1].reshape(BITS, BITS)


def group_bits(n: int, both: np.ndarray, partitions: int) -> list[list[int]]:
    """Bits in groups of nearly equal size, each grown from its most correlated bits."""
    share = np.diag(both) / max(n, 1)
    spread = np.sqrt(np.maximum(share * (1 - share), 1e-9))
    related = np.abs(both / max(n, 1) - np.outer(share, share)) / np.outer(spread, spread)
    np.fill_diagonal(related, 0)
    left, groups = list(range(BITS)), []
    for size in (len(x) for x in np.array_split(np.arange(BITS), partitions)):
        group = [max(left, key=lambda bit: related[bit, left].sum())]
        left.remove(group[0])
        while len(group) < size:
            group.append(max(left, key=lambda bit: related[bit, group].sum()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def plan_probes(n: int, both: np.ndarray, distance: int) -> list[tuple[list[int], int]]:
    """The partitions to probe, each with its threshold, at the least estimated cost."""
    n = max(n, 1)  # without rows every plan would cost nothing
    share = np.diag(both) / n
    best: tuple[float, list[tuple[list[int], int]]] = (float("inf"), [])
    for partitions in range(1, distance + 2):
        groups = group_bits(n, both, partitions)
        budget = distance - partitions + 1
        # chosen[t]: cost and thresholds of the groups so far, their thresholds adding up to t
        chosen: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
        for group in groups:
            costs = {-1: 0.0}
            near = np.array([1.0])  # chance that two fingerprints differ in 0, 1, ... bits of the group
            for bit in group:
                differs = 2 * share[bit] * (1 - share[bit])
                near = np.convolve(near, [1 - differs, differs])
            signatures = 1
            for threshold in range(0, min(distance, len(group)) + 1):
                if threshold:
                    signatures = signatures * (len(group) - threshold + 1) // threshold
                    signatures_all += signatures
                else:
                    signatures_all = 1
                costs[threshold] = n * signatures_all * SIGNATURE_COST + n * n * near[:threshold + 1].sum()
            step: dict[int, tuple[float, list[int]]] = {}
            for total, (cost, thresholds) in chosen.items():
                for threshold, more in costs.items():
                    key = total + threshold
                    if key not in step or cost + more < step[key][0]:
                        step[key] = (cost + more, [*thresholds, threshold])
            chosen = step
        if budget in chosen and chosen[budget][0] < best[0]:
            best = (chosen[budget][0], [(g, t) for g, t in zip(groups, chosen[budget][1]) if t >= 0])
    return best[1]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def signatures(prints: DataFrame, probes: list[tuple[list[int], int]]) -> DataFrame:
    """Each fingerprint under its own value of every partition (``probe`` 0) and under the values
    that differ in up to the threshold's number of bits (``probe`` 1)."""
    variants = []
    for part, (bits, threshold) in enumerate(probes):
        mask = sum(1 << b for b in bits)
        for flips in (c for k in range(threshold + 1) for c in combinations(bits, k)):
            variants.append((part, _signed(mask), _signed(sum(1 << b for b in flips))))
    table = F.array(*[F.struct(F.lit(p).alias("part"), F.lit(m).cast("bigint").alias("mask"),
                               F.lit(x).cast("bigint").alias("flip")) for p, m, x in variants])
    rows = prints.select("print", "node", F.inline(table))
    return rows.select("part", F.col("print").bitwiseXOR(F.col("flip")).bitwiseAND(F.col("mask")).alias("key"),
                       (F.col("flip") != 0).cast("int").alias("probe"), "print", "node")


def _links_in_blocks(distance: int):
    """Compares the rows of each block, which come sorted and with probe 0 first, with its
    probe 0 rows. Gives links that connect all that are within the distance, not every pair."""

    def compare(blocks: np.ndarray, home: np.ndarray, value: np.ndarray, node: np.ndarray) -> np.ndarray:
        first = np.flatnonzero(np.concatenate(([True], (blocks[1:] != blocks[:-1]).any(1))))
        block = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(value))))
        homes = np.add.reduceat(home, first)
        rows, group, links = np.arange(len(value)), np.arange(len(value)), []
        for k in range(int(homes.max())):
            rows = rows[homes[block[rows]] > k]
            other = first[block[rows]] + k
            near = (other < rows) & (np.bitwise_count(value[rows] ^ value[other]) <= distance)
            near &= group[rows] != group[other]
            if near.any():
                old, at = np.unique(group[rows[near]], return_index=True)
                links.append(np.stack([node[rows[near][at]], node[other[near][at]]], 1))
                now = np.arange(len(value))
                now[old] = group[other[near][at]]
                group = now[group]
        return np.concatenate(links) if links else np.empty((0, 2), np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept = None
        for batch in batches:
            new = np.stack([c.to_numpy(zero_copy_only=False).astype(np.int64) for c in batch.columns], 1)
            if not len(new):
                continue
            rows = new if kept is None else np.concatenate([kept, new])
            links = compare(rows[:, :3], rows[:, 3] == 0, rows[:, 4].view(np.uint64), rows[:, 5])
            if len(links):
                yield pa.RecordBatch.from_pydict({"a": links[:, 0], "b": links[:, 1]})
            kept = rows[(rows[:, :3] == rows[-1, :3]).all(1) & (rows[:, 3] == 0)]  # its block may go on

    return run


def links(prints: DataFrame, distance: int = 4) -> DataFrame:
    """Links ``a``, ``b`` between ``node`` ids that connect all fingerprints within ``distance``.

    ``prints``: distinct ``print`` with a ``node`` id each. Of values that many fingerprints share,
    the rows are dealt out into blocks; each block is met by every row that may link to it.
    """
    rows = signatures(prints, plan_probes(*bit_statistics(prints), distance))
    crowded = written(rows.where("probe = 0").groupBy("part", "key").count().where(F.col("count") > BLOCK)
                      .select("part", "key", F.ceil(F.col("count") / BLOCK).cast("int").alias("blocks")), "crowded")
    rows = rows.join(crowded, ["part", "key"], "left")
    own = F.pmod(F.xxhash64("print"), F.coalesce("blocks", F.lit(1))).cast("int")
    dealt = rows.select("*", F.explode(F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1)).alias("block"))
    dealt = dealt.select("part", "key", "block", F.when(F.col("block") == own, F.col("probe")).otherwise(1)
                         .alias("probe"), "print", "node")
    return (dealt.repartition("part", "key", "block").sortWithinPartitions("part", "key", "block", "probe")
            .mapInArrow(_links_in_blocks(distance), "a bigint, b bigint"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 4,
                    distance: int = 4, seed: int = 42) -> DataFrame:
    """``id_col``, ``fingerprint`` (bigint) and ``component_id`` of every row.

    ``component_id`` is the smallest id that links lead to, a row's own included. Equal texts
    always share it. NULL, empty and blank texts have fingerprint 0 and are linked like any
    other. Rows with a NULL id are left out, repeated rows stay repeated. ``id_col``: bigint.
    """
    prints = written(docs.select(F.col(id_col).cast("bigint").alias("node"), F.col(text_col).alias("text"))
                     .where("node IS NOT NULL")
                     .select("node", fingerprint(F.col("text"), shingle_words, seed).alias("print")), "fingerprints")
    distinct = written(prints.groupBy("print").agg(F.min("node").alias("node")), "distinct-fingerprints")
    joined = connected_components(links(distinct, distance))
    classes = (distinct.join(joined, "node", "left")
               .select("print", F.coalesce("component", "node").alias("component_id")))
    return (prints.join(classes, "print")
            .select(F.col("node").alias(id_col), F.col("print").alias("fingerprint"), "component_id"))
