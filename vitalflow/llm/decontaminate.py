"""Benchmark passages in documents, by a prefix-filtered join of word windows.

A benchmark item is cut into windows of consecutive words; a shorter item is one window. A
document holds a window only if it holds all of the window's shingles, so looking for the one
that is rarest in the corpus is enough. Where it occurs, its place in the window gives the
only possible start, the document's bounds drop starts that cannot fit, and the words that
are left are compared one by one.

The benchmark is split into blocks. Tasks build an index of each block and keep it in the shared
folder; those that read documents hold one index and some documents at a time, so neither a
worker's nor the driver's memory grows with the benchmark.
"""

from __future__ import annotations

import pickle
import uuid
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyarrow import fs
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from vitalflow.llm.shared import shared_folder, written

#: Letters A-Z lower-cased, other ASCII signs but digits as spaces, all else kept.
WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
                   for b in range(256))
WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Benchmark words in one index, about.
BLOCK_WORDS = 1 << 18
WORDS_AT_ONCE = 1 << 20
#: Bytes of documents that are kept while one index after another is read.
BYTES_AT_ONCE = 1 << 25


def words_of(text: bytes) -> list[bytes]:
    return text.translate(WORD_BYTES).split()


def shingle_codes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` word numbers; 0 where a word is unknown (number 0)."""
    n = max(0, len(words) - size + 1)
    codes, known = np.zeros(n, np.uint64), np.ones(n, bool)
    for k in range(size):
        part = words[k:k + n]
        known &= part > 0
        codes = codes * np.uint64(0x9E3779B97F4A7C15) + part.astype(np.uint64)
        codes ^= codes >> np.uint64(29)
    return np.where(known, codes | np.uint64(1), np.uint64(0))


class WindowIndex:
    """The windows of some benchmark items, by the shingle to look for."""

    def __init__(self, items: list[tuple[str, list[bytes]]], window: int, shingle: int):
        self.numbers = {w: i for i, w in enumerate(dict.fromkeys(w for _, ws in items for w in ws), 1)}
        self.names = [name for name, _ in items]
        by_size: dict[int, list[tuple[int, np.ndarray]]] = {}
        for item, (_, words) in enumerate(items):
            by_size.setdefault(min(window, len(words)), []).append((item, self.of(words)))
        self.shingle, self.sizes = shingle, {}
        for size, texts in by_size.items():
            width = min(shingle, size)
            table = np.concatenate([sliding_window_view(words, size) for _, words in texts])
            codes = np.concatenate([sliding_window_view(shingle_codes(words, width), size - width + 1) for _, words in texts])
            of_item = np.repeat([i for i, _ in texts], [len(words) - size + 1 for _, words in texts])
            self.sizes[size] = (width, of_item, table, codes)
        self.counted = {w: np.unique(np.concatenate([c.ravel() for x, _, _, c in self.sizes.values() if x == w]))
                        for w in {x[0] for x in self.sizes.values()}}
        self.probes: dict[int, tuple[np.ndarray, ...]] = {}

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.numbers.get, words, repeat(0)), np.int32, len(words))

    def count(self, words: np.ndarray, into: dict[int, np.ndarray]) -> None:
        for width, known in self.counted.items():
            codes = shingle_codes(words, width)
            codes = codes[codes > 0]
            at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
            into[width] += np.bincount(at[known[at] == codes], minlength=len(known))

    def choose_prefixes(self, counts: dict[int, np.ndarray]) -> None:
        """Keeps of each window the shingle that is rarest in the corpus, and its place."""
        for size, (width, items, table, codes) in self.sizes.items():
            place = counts[width][np.searchsorted(self.counted[width], codes)].argmin(1)
            chosen = codes[np.arange(len(codes)), place]
            order = np.argsort(chosen, kind="stable")
            keys, first = np.unique(chosen[order], return_index=True)
            self.probes[size] = (keys, np.append(first, len(order)), order, place, items, table)
        self.sizes, self.counted = {}, {}

    def find(self, words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Window size, starts and items of all windows that occur in ``words``."""
        for size, (keys, first, order, place, items, table) in self.probes.items():
            codes = shingle_codes(words, min(self.shingle, size))
            at = np.flatnonzero(codes)
            key = np.minimum(np.searchsorted(keys, codes[at]), len(keys) - 1)
            hit = keys[key] == codes[at]
            at, key = at[hit], key[hit]
            many = first[key + 1] - first[key]
            nth = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            window = order[np.repeat(first[key], many) + nth]
            start = np.repeat(at, many) - place[window]
            keep = (start >= 0) & (start + size <= len(words))
            for k in range(size):
                start, window = start[keep], window[keep]
                keep = words[start + k] == table[window, k]
            yield size, start[keep], items[window[keep]]


def _joined(index: WindowIndex, texts: list[bytes]) -> Iterator[tuple[list[int], np.ndarray]]:
    """Word counts and numbers of several texts at once; a 0 ends each text."""
    sizes, parts, total = [], [], 0
    for text in texts:
        words = words_of(text)
        sizes.append(len(words))
        parts += [index.of(words), np.zeros(1, np.int32)]
        total += len(words)
        if total >= WORDS_AT_ONCE:
            yield sizes, np.concatenate(parts)
            sizes, parts, total = [], [], 0
    if sizes:
        yield sizes, np.concatenate(parts)


def _text_bytes(text: Column) -> Column:
    return F.encode(F.coalesce(text.cast("string"), F.lit("")), "UTF-8")


def _save(index: WindowIndex, folder: str) -> str:
    """Path of a new file that holds the index. A repeated task writes one of its own."""
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root, recursive=True)
    name = uuid.uuid4().hex
    with store.open_output_stream(f"{root}/{name}", compression=None) as file:
        file.write(pickle.dumps(index))
    return f"{folder}/{name}"


@lru_cache(maxsize=1)
def _load(path: str) -> WindowIndex:
    store, name = fs.FileSystem.from_uri(path)
    with store.open_input_stream(name, compression=None) as file:
        return pickle.loads(file.read())


def _gathered(arrays: Iterator[pa.Array]) -> Iterator[list[pa.Array]]:
    """Consecutive arrays in groups of about ``BYTES_AT_ONCE``."""
    group, size = [], 0
    for array in arrays:
        group.append(array)
        size += array.nbytes
        if size >= BYTES_AT_ONCE:
            yield group
            group, size = [], 0
    if group:
        yield group


def _paths(found: DataFrame, name: str) -> list[str]:
    return sorted(row["path"] for row in written(found, name).collect())  # one for each block


def _block_indexes(benchmark: DataFrame, id_col: str, text_col: str, window: int, shingle: int, folder: str) -> list[str]:
    """Files with the indexes of all benchmark items, which a hash assigns to blocks."""
    items = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("name"),
                             F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text")).distinct()
    n_words = items.agg(F.sum(F.regexp_count("text", F.lit(WORD)))).first()[0] or 0
    block = F.pmod(F.xxhash64("name", "text"), F.lit(n_words // BLOCK_WORDS + 1))

    def build(rows: pa.Table) -> pa.Table:
        split = [(name, words_of(text)) for name, text in zip(rows["name"].to_pylist(), rows["text"].to_pylist())]
        return pa.table({"path": [_save(WindowIndex([x for x in split if x[1]], window, shingle), folder)]})

    rows = items.select("name", F.encode("text", "UTF-8").alias("text"), block.alias("block"))
    return _paths(rows.groupBy("block").applyInArrow(build, "path string"), "benchmark-blocks")


def _with_prefixes(docs: DataFrame, text: Column, indexes: list[str], folder: str) -> list[str]:
    """The indexes, each window under its shingle that is rarest in all documents.

    A block of which no shingle occurs in any document is left out, for it has no hits.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _gathered(batch.column(0) for batch in batches):
            for path in indexes:
                index = _load(path)
                found = {w: np.zeros(len(known), np.int64) for w, known in index.counted.items()}
                for array in group:
                    for _, words in _joined(index, array.to_pylist()):
                        index.count(words, found)
                for width, n in found.items():
                    at = np.flatnonzero(n)
                    yield pa.RecordBatch.from_pydict({"path": [path] * len(at), "width": np.full(len(at), width), "cell": at, "n": n[at]})

    def choose(rows: pa.Table) -> pa.Table:
        index = _load(rows["path"][0].as_py())
        counts = {w: np.zeros(len(known), np.int64) for w, known in index.counted.items()}
        width, cell, n = (rows[name].to_numpy() for name in ("width", "cell", "n"))
        for w, into in counts.items():
            into[cell[width == w]] = n[width == w]
        index.choose_prefixes(counts)
        _load.cache_clear()  # the index is no longer the one in its file
        return pa.table({"path": [_save(index, folder)]})

    counts = (docs.select(_text_bytes(text).alias("text"))
              .mapInArrow(count, "path string, width bigint, cell bigint, n bigint")
              .groupBy("path", "width", "cell").agg(F.sum("n").alias("n")))
    return _paths(counts.groupBy("path").applyInArrow(choose, "path string"), "benchmark-prefixes")


def _hits_of(index: WindowIndex, texts: list[bytes]) -> tuple[list[int], dict[int, tuple[np.ndarray, list[str]]]]:
    """The word count of each text, and by number for texts that hold a window: the places covered
    and the items' names."""
    n_words: list[int] = []
    hits = {}
    for sizes, words in _joined(index, texts):
        begins = np.concatenate(([0], np.cumsum(np.array(sizes) + 1)))
        edge, found = np.zeros(len(words) + 1, np.int64), [np.empty((0, 2), np.int64)]
        for size, start, item in index.find(words):
            np.add.at(edge, start, 1)
            np.add.at(edge, start + size, -1)
            found.append(np.stack([np.searchsorted(begins, start, "right") - 1, item], 1))
        covered = np.flatnonzero(np.cumsum(edge[:-1]) > 0)
        text_of = np.searchsorted(begins, covered, "right") - 1
        pairs = np.unique(np.concatenate(found), axis=0)
        for i in np.unique(text_of):
            first, last = np.searchsorted(text_of, [i, i + 1])
            names = pairs[slice(*np.searchsorted(pairs[:, 0], [i, i + 1])), 1]
            hits[len(n_words) + int(i)] = covered[first:last] - begins[i], [index.names[k] for k in names]
        n_words += sizes
    return n_words, hits


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: Column, id_col: str = "item_id",
                   text_col: str = "text", window: int = 13, shingle: int = 5) -> Column:
    """Struct for each text of ``docs``: ``n_words``, ``places`` of the words inside any benchmark
    window, counted from 0 and ascending, and the ids of the ``items`` found, as sorted strings.

    Words are runs of letters, digits and non-ASCII signs; A-Z equal a-z. Texts and items that are
    NULL have no words. Items that repeat an id count as one, a NULL id as ''. The documents are
    read once to count how rare the benchmark's shingles are, before the column is used.
    """
    folder = shared_folder(docs.sparkSession, "benchmark-indexes")
    indexes = _with_prefixes(docs, text, _block_indexes(benchmark, id_col, text_col, window, shingle, folder), folder)
    indexes = indexes or [_save(WindowIndex([], window, shingle), folder)]

    none = np.empty(0, np.int32)

    @arrow_udf("n_words bigint, places array<int>, items array<string>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for group in _gathered(batches):
            hits: list[dict[int, tuple[np.ndarray, list[str]]]] = [{} for _ in group]
            sizes: list[list[int]] = [[] for _ in group]
            for path in indexes:
                index = _load(path)
                for k, array in enumerate(group):
                    sizes[k], found = _hits_of(index, array.to_pylist())
                    for i, (places, names) in found.items():
                        if i in hits[k]:
                            places, names = np.union1d(hits[k][i][0], places), hits[k][i][1] + names
                        hits[k][i] = places, names
            for n_words, found in zip(sizes, hits):
                both = [found.get(i, (none, [])) for i in range(len(n_words))]
                yield pa.StructArray.from_arrays(
                    [pa.array(n_words, pa.int64()), pa.array([x[0] for x in both], pa.list_(pa.int32())),
                     pa.array([x[1] for x in both], pa.list_(pa.string()))], ["n_words", "places", "items"])

    found = find(_text_bytes(text))
    return F.struct(found["n_words"].alias("n_words"), found["places"].alias("places"),
                    F.array_sort(F.array_distinct(found["items"])).alias("items"))


def is_contaminated(n_hit: Column, n_words: Column, one_in: int = 20) -> Column:
    """Whether at least one word in ``one_in`` is part of a benchmark passage."""
    return (n_hit > 0) & (one_in * n_hit >= n_words)
