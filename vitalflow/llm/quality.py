"""Text quality by a vote of the nearest labelled texts in a latent-semantic space.

A text's terms are its words and pairs of neighbouring words, both hashed, and, for texts whose
words are new, pairs of neighbouring character kinds and repeated words. Weighted by their rarity
among all documents and projected on the main directions of the labelled texts, each text becomes
a short vector; its score is the share of good texts among the most similar labelled ones,
weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import BinaryType

PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
KINDS = 6 + len(PUNCTUATION)
HASH_BITS = 14
HASHED = 1 << HASH_BITS  # words and pairs of words
TERMS = HASHED + KINDS * KINDS + 1  # then pairs of kinds, and words that repeat the one before
FACTOR = 0x9E3779B97F4A7C15  # odd, so it has an inverse among 64-bit numbers
INVERSE = pow(FACTOR, -1, 1 << 64)
BLOCK = 256  # texts whose terms are spread out at once


def _kinds() -> np.ndarray:
    """The kind of each byte: letter, capital, digit, space, line end, other control, or its own sign."""
    kind = np.zeros(256, np.int32)
    kind[:32], kind[127] = 5, 5
    kind[ord("A"):ord("Z") + 1], kind[ord("0"):ord("9") + 1] = 1, 2
    kind[ord(" ")], kind[ord("\n")] = 3, 4
    kind[np.frombuffer(PUNCTUATION, np.uint8)] = 6 + np.arange(len(PUNCTUATION))
    return kind


KIND_OF = _kinds()
#: What a byte adds to its word's hash: the same for a letter and its capital, 0 between words.
LETTER = np.array([ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b * (b > 127) for b in range(256)], np.uint64)


def word_hashes(data: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word in order. A character of three bytes or more begins a word, as
    many languages that have them put no spaces between words."""
    letters = LETTER[data]
    begins = (letters > 0) & (np.append(0, letters[:-1]) == 0) | (data >= 0xE0)
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.empty(0, np.uint64)
    sums = np.add.reduceat(letters * np.cumprod(np.full(len(data), FACTOR, np.uint64)), starts)
    return sums * np.cumprod(np.full(len(data), INVERSE, np.uint64))[starts]  # as if each began the text


def term_weights(text: bytes) -> np.ndarray:
    """Square roots of the terms' shares in the text; all zero for a text of under two bytes."""
    data = np.frombuffer(text, np.uint8)
    if len(data) < 2:
        return np.zeros(TERMS, np.float32)
    hashes = word_hashes(data)
    repeats = np.count_nonzero(hashes[1:] == hashes[:-1])
    hashes = np.concatenate([hashes, hashes[:-1] * np.uint64(FACTOR) + hashes[1:] + np.uint64(1)])
    places = ((hashes ^ hashes >> np.uint64(32)) * np.uint64(FACTOR) >> np.uint64(64 - HASH_BITS)).astype(np.int64)
    kinds = KIND_OF[data]
    shapes = np.bincount(kinds[:-1] * KINDS + kinds[1:], minlength=TERMS - HASHED).astype(np.float64)
    shapes[-1] = 8 * repeats
    shares = np.bincount(places, minlength=HASHED) / max(len(places), 1), shapes / len(data)
    return np.sqrt(np.concatenate(shares)).astype(np.float32)


@dataclass(frozen=True)
class QualityModel:
    """Labelled vectors, and how a text becomes one. Its size is bounded by the sample's."""

    rarity: np.ndarray
    directions: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray
    neighbours: int

    def project(self, terms: np.ndarray) -> np.ndarray:
        latent = (terms * self.rarity) @ self.directions
        return latent / np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)

    def scores(self, terms: np.ndarray) -> np.ndarray:
        """Share of label 1 among the nearest, 0 to 1. Without any term all labels vote alike."""
        cosine = self.project(terms) @ self.vectors.T
        k = min(self.neighbours, len(self.labels))
        nearest = np.argpartition(-cosine, k - 1, axis=1)[:, :k]
        weight = np.maximum(np.take_along_axis(cosine, nearest, 1), 0) ** 8 + 1e-12
        score = (weight * self.labels[nearest]).sum(1) / weight.sum(1)
        return np.where(terms.any(1), score, self.labels.mean())


def packed(terms: np.ndarray) -> bytes:
    """The places of the terms that a text has, then their weights."""
    places = np.flatnonzero(terms)
    return places.astype("<u2").tobytes() + terms[places].astype("<f4").tobytes()


def unpacked(rows: list[bytes]) -> np.ndarray:
    terms = np.zeros((len(rows), TERMS), np.float32)
    for row, data in zip(terms, rows):
        n = len(data) // 6
        row[np.frombuffer(data, "<u2", n)] = np.frombuffer(data, "<f4", n, 2 * n)
    return terms


def fit(texts: list[bytes], labels: np.ndarray, rarity: np.ndarray, dimensions: int = 32,
        neighbours: int = 15) -> QualityModel:
    """A model from packed terms. The main directions come from repeated products with the terms,
    of which one block is spread out at a time."""

    def blocks() -> Iterator[np.ndarray]:
        return (unpacked(texts[at:at + BLOCK]) for at in range(0, len(texts), BLOCK))

    basis = np.random.default_rng(0).standard_normal((TERMS, dimensions + 16)).astype(np.float32)
    for _ in range(4):
        basis, _ = np.linalg.qr(sum(x.T @ (x @ basis) for x in (terms * rarity for terms in blocks())))
    inner = np.concatenate([(terms * rarity) @ basis for terms in blocks()])
    _, turned = np.linalg.eigh(inner.T @ inner)
    model = QualityModel(rarity, basis @ turned[:, ::-1][:, :dimensions], np.empty(0), labels.astype(np.float32), neighbours)
    return replace(model, vectors=np.concatenate([model.project(terms) for terms in blocks()]))


@arrow_udf(BinaryType())
def packed_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in batches:
        yield pa.array([packed(term_weights(t.as_py())) for t in batch], pa.binary())


def term_rarity(docs: DataFrame, text_col: str) -> np.ndarray:
    """Each term's weight by the number of documents that have it, counted over all of them."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(TERMS + 1, np.int64)  # the last: how many documents there are
        for batch in batches:
            for text in batch.column(0):
                seen[:-1] += term_weights(text.as_py()) > 0
            seen[-1] += len(batch)
        places = np.flatnonzero(seen)
        yield pa.RecordBatch.from_pydict({"term": places, "n": seen[places]})

    sums = (docs.select(_bytes(F.col(text_col))).mapInArrow(count, "term bigint, n bigint")
            .groupBy("term").agg(F.sum("n").alias("n")).collect())  # one row for each term
    seen = np.zeros(TERMS + 1)
    for row in sums:
        seen[row["term"]] = row["n"]
    return (np.log((1 + seen[-1]) / (1 + seen[:-1])) + 1).astype(np.float32)


def _bytes(text: Column) -> Column:
    return F.encode(F.coalesce(text.cast("string"), F.lit("")), "UTF-8")


def learn(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", sample: int = 4000) -> QualityModel | None:
    """A model from at most ``sample`` labelled rows, chosen by a hash of their ids, and from the
    terms' rarity among all ``docs``.

    ``labels`` has ``id_col`` and a 0/1 ``label_col``; rows with a NULL in either are left out.
    Returns None if no labelled text is found.
    """
    chosen = (labels.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"))
              .where("id IS NOT NULL AND label IS NOT NULL")
              .orderBy(F.xxhash64("id"), "id", "label").limit(sample))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = (texts.join(F.broadcast(chosen), "id")  # at most ``sample`` small rows
            .select("id", "label", packed_terms(_bytes(F.col("text"))).alias("terms"))
            .orderBy(F.xxhash64("id"), "id", "label", "terms").limit(sample).collect())
    if not rows:
        return None
    return fit([r["terms"] for r in rows], np.array([r["label"] for r in rows]), term_rarity(docs, text_col))


def quality_score(text: Column, model: QualityModel | None, session) -> Column:
    """0 to 1, higher for texts more like those labelled 1. A NULL, empty or one-letter text gets
    the labels' mean; without a model every text gets 0.5."""
    if model is None:
        return F.lit(0.5)
    sent = session.sparkContext.broadcast(model)  # bounded by the sample

    @arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            scores = [np.empty(0)]
            for at in range(0, len(batch), BLOCK):
                terms = np.stack([term_weights(t.as_py()) for t in batch[at:at + BLOCK]])
                scores.append(sent.value.scores(terms))
            yield pa.array(np.clip(np.concatenate(scores), 0, 1), pa.float64())

    return score(_bytes(text))
