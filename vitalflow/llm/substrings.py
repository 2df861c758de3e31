"""Repeated passages, found by a relative Lempel-Ziv parse of every text against the earlier ones.

The reference that texts are parsed against is the collection itself, cut into blocks. A block is a
run of windows (consecutive words) that share their smallest hashed word group. Such cuts follow
the words, so the same passage gives the same blocks wherever it stands. An index leads from the word
group of a block to the earliest place that has it. Where all places agree on the whole block, every
later one repeats the first. Where they differ, which is at the ends of a repeated passage, each
window of the block is looked up by itself. What is found is parsed into the longest factors.

Only hashes and places are shuffled to build the index, and they are combined before the shuffle,
so a passage that stands in a third of all texts does no harm.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.shared import written

#: Words of a text that are hashed at once; longer texts are taken in overlapping pieces.
PIECE = 1 << 16
WORDS_KEPT = 200_000
ROWS_AT_ONCE = 500_000
MULTIPLIER = 0x9E3779B97F4A7C15
#: Stands for a NULL id, which counts as the smallest.
NO_ID = -(1 << 63)


class WordHashes(dict):
    """64-bit hashes of words; those of short words are remembered, up to a bound."""

    def __missing__(self, word: bytes) -> int:
        value = xxhash.xxh3_64_intdigest(word)
        if len(word) <= 32:
            if len(self) >= WORDS_KEPT:
                self.clear()
            self[word] = value
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def _powers(factor: int, n: int) -> np.ndarray:
    powers = np.full(n, factor, np.uint64)
    powers[0] = 1
    return np.multiply.accumulate(powers)


class Hasher:
    """Hashes of any run of words in constant time, from sums of the words' weighted hashes."""

    def __init__(self, longest: int):
        self.longest = longest
        self.up = _powers(MULTIPLIER, longest + 1)
        self.down = _powers(pow(MULTIPLIER, -1, 1 << 64), longest + 1)

    def runs(self, words: np.ndarray):
        sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(words * self.up[:len(words)])))
        return lambda starts, ends: (sums[ends] - sums[starts]) * self.down[starts]


def blocks(hasher: Hasher, words: np.ndarray, window: int, group: int) -> tuple[np.ndarray, ...]:
    """``group`` hash, ``content`` hash, first and end word of each block of a text of hashed words."""
    found, step = [], hasher.longest - window
    for at in range(0, max(0, len(words) - window + 1), step):
        piece = words[at:at + step + window - 1]
        hashed = hasher.runs(piece)
        groups = np.arange(len(piece) - group + 1)
        mixed = hashed(groups, groups + group)
        mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(MULTIPLIER)
        mixed ^= mixed >> np.uint64(29)
        windows = np.arange(len(piece) - window + 1)
        least = windows + np.lib.stride_tricks.sliding_window_view(mixed, window - group + 1).argmin(1)
        first = np.flatnonzero(np.append(True, least[1:] != least[:-1]))
        end = np.append(first[1:], len(windows)) - 1 + window
        found.append((mixed[least[first]].astype(np.uint32).view(np.int32), hashed(first, end).view(np.int64),
                      first + at, end + at))
    return tuple(np.concatenate(part) for part in zip(*found)) if found else (np.empty(0, np.int64),) * 4


def _index_rows(window: int, group: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, hashes = Hasher(PIECE + window), WordHashes()
        rows, n = [], 0
        for batch in batches:
            for doc, tag, text in zip(*(c.to_numpy(zero_copy_only=False) for c in batch.columns[:2]), batch.column(2)):
                part = blocks(hasher, hashes.of(text.as_py().split()), window, group)
                rows.append((np.full(len(part[0]), doc), np.full(len(part[0]), tag), *part))
                n += len(part[0])
                if n >= ROWS_AT_ONCE:
                    yield _batch(rows, "doc", "tag", "words", "content", "start", "end")
                    rows, n = [], 0
        if n:
            yield _batch(rows, "doc", "tag", "words", "content", "start", "end")

    return run


def _batch(rows: list[tuple[np.ndarray, ...]], *names: str) -> pa.RecordBatch:
    narrow = {"words": np.int32, "start": np.int32, "end": np.int32}
    return pa.RecordBatch.from_pydict({name: np.concatenate(part).astype(narrow.get(name, np.int64))
                                       for name, part in zip(names, zip(*rows))})


def _items(column: pa.ListArray, *names: str) -> tuple[np.ndarray, list[np.ndarray]]:
    """Where each row's list begins and ends, and the fields of all lists' structs as flat arrays."""
    return column.offsets.to_numpy(), [column.values.field(name).to_numpy(zero_copy_only=False) for name in names]


def _window_rows(window: int):
    """Hash and place of each window of the asked blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher, hashes = Hasher(PIECE + window), WordHashes()
        for batch in batches:
            rows = []
            offsets, (groups, starts, ends) = _items(batch.column("asked"), "words", "start", "end")
            docs, tags = (batch.column(name).to_numpy() for name in ("doc", "tag"))
            for i, text in enumerate(batch.column("text")):
                words, own = hashes.of(text.as_py().split()), slice(offsets[i], offsets[i + 1])
                every = [hasher.runs(words[at:at + PIECE + window - 1]) for at in range(0, len(words) - window + 1, PIECE)]
                counts = ends[own] - starts[own] - window + 1
                firsts = np.repeat(starts[own] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                found = np.empty(len(firsts), np.uint64)
                for piece, hashed in enumerate(every):
                    here = firsts // PIECE == piece
                    at = firsts[here] - piece * PIECE
                    found[here] = hashed(at, at + window)
                same = np.ones(len(firsts), np.int64)
                rows.append((same * docs[i], same * tags[i], np.repeat(groups[own], counts), found.view(np.int64), firsts))
            if rows:
                yield _batch(rows, "doc", "tag", "words", "content", "start")

    return run


def _later(rows: DataFrame, keys: list[str], *more: Column) -> DataFrame:
    """Rows whose key occurs at an earlier place, ``first``; ``more`` aggregates are added."""
    known = (rows.groupBy(*keys).agg(F.min(F.struct("doc", "start")).alias("first"), F.count("*").alias("n"), *more)
             .where("n > 1").drop("n"))
    return rows.join(written(known, "index"), keys)


def longest_factors(found: list[tuple[int, int, int, int]]) -> list[tuple[int, int, int, int]]:
    """The factors of one text, from what was found: ``start``, ``end``, ``source_id`` and ``source_start``
    each.

    Finds that continue each other in the same source are joined. The parse then goes from left
    to right and always takes the factor that reaches farthest.
    """
    runs: dict[tuple[int, int], list[list[int]]] = {}
    for start, end, source, at in sorted(found):
        own = runs.setdefault((source, at - start), [])
        if own and start <= own[-1][1]:
            own[-1][1] = max(end, own[-1][1])
        else:
            own.append([start, end])
    ordered = sorted((start, end, *source) for source, own in runs.items() for start, end in own)
    factors, at, best, k = [], 0, None, 0
    while True:
        while k < len(ordered) and ordered[k][0] <= at:
            if best is None or ordered[k][1] > best[1]:
                best = ordered[k]
            k += 1
        if best and best[1] > at:
            factors.append((at, best[1], best[2], at + best[3]))
            at = best[1]
        elif k < len(ordered):
            at = ordered[k][0]
        else:
            return factors


KEPT = ("doc bigint, tag bigint, n_words bigint, kept string, "
        "factors array<struct<start: int, end: int, source_id: bigint, source_start: int>>")


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    factor = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("source_id", pa.int64()),
                        ("source_start", pa.int32())])
    for batch in batches:
        counts, texts, parsed = [], [], []
        offsets, fields = _items(batch.column("found"), "start", "end", "source_id", "source_start")
        found = list(zip(*(field.tolist() for field in fields)))
        for text, a, b in zip(batch.column("text"), offsets.tolist(), offsets[1:].tolist()):
            words = text.as_py().split()
            counts.append(len(words))
            factors = longest_factors(found[a:b])
            parsed.append([(a, b, None if doc == NO_ID else doc, at) for a, b, doc, at in factors])
            ends = [0, *(b for _, b, *_ in factors)]
            starts = [*(a for a, *_ in factors), len(words)]
            texts.append(b" ".join(w for a, b in zip(ends, starts) for w in words[a:b]).decode())
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc"), batch.column("tag"), pa.array(counts, pa.int64()), pa.array(texts, pa.string()),
             pa.array(parsed, pa.list_(factor))], ["doc", "tag", "n_words", "kept", "factors"])


def drop_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 20,
                           group: int = 10) -> DataFrame:
    """``id_col``, ``n_words``, ``kept`` and ``factors`` of every row.

    Words are what ASCII white space separates. A word goes if it lies in ``window`` consecutive
    words that also start earlier, in a text with a smaller id or before in the same text. ``kept``
    has the other words, joined by one space. ``factors`` tells for each removed stretch of words where
    an earlier copy starts; it does not overlap with another.

    NULL texts have no words. Rows that share an id count as one text, each from its first word, so
    repeated rows are treated alike; NULL ids count as one id, the smallest. ``id_col``: bigint.
    ``group``, the words of a hashed group, changes speed only.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    texts = texts.select("id", F.coalesce("id", F.lit(NO_ID)).alias("doc"), F.xxhash64("text").alias("tag"),
                         F.encode("text", "UTF-8").alias("text"))
    index = written(texts.select("doc", "tag", "text").mapInArrow(
        _index_rows(window, group), "doc bigint, tag bigint, words int, content bigint, start int, end int"), "blocks")
    alike = (F.min("content") == F.max("content")).alias("alike")
    shared = written(_later(index, ["words"], alike).where("NOT alike OR (doc, start) != (first.doc, first.start)")
                     .select("doc", "tag", "words", "start", "end", "first", "alike"), "shared-blocks")
    asked = (shared.where("NOT alike").groupBy("doc", "tag")
             .agg(F.collect_set(F.struct("words", "start", "end")).alias("asked")))
    windows = written(texts.select("doc", "tag", "text").join(asked, ["doc", "tag"])
                      .mapInArrow(_window_rows(window), "doc bigint, tag bigint, words int, content bigint, start int"),
                      "windows")
    single = (_later(windows, ["words", "content"]).where("(doc, start) != (first.doc, first.start)")
              .select("doc", "tag", "start", (F.col("start") + window).alias("end"), "first"))
    found = (shared.where("alike").select("doc", "tag", "start", "end", "first").unionAll(single)
             .groupBy("doc", "tag").agg(F.collect_set(F.struct("start", "end", F.col("first.doc").alias("source_id"),
                                        F.col("first.start").alias("source_start"))).alias("found")))
    parsed = texts.select("doc", "tag", "text").join(found, ["doc", "tag"], "left").mapInArrow(_parse, KEPT)
    return parsed.select(F.when(F.col("doc") != NO_ID, F.col("doc")).alias(id_col), "n_words", "kept", "factors")
