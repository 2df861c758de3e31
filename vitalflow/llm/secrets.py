"""Secrets in texts: three patterns, and a character network for what has no telling form.

The patterns find assigned values, access keys and hex strings. Every other long run of key
characters is a candidate, as are the parts of one that lie outside the patterns' spans: a small
convolutional network reads it with its surroundings, long ones in overlapping windows. It learns from
labelled findings, by default from made-up ones, and its threshold is the highest that still finds
the asked share of held-out secrets.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from vitalflow.llm.shared import written

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "learned")
#: A run of key characters; it is a candidate if it has a letter and a digit.
RUN = re.compile(r"[A-Za-z0-9+/_.=-]{12,}")
MIXED = re.compile(r"[A-Za-z][^A-Za-z0-9]*[0-9]|[0-9][^A-Za-z0-9]*[A-Za-z]")

BEFORE, FIRST, LAST, AFTER = 24, 32, 16, 8
LENGTH = BEFORE + FIRST + LAST + AFTER
SIGNS = 31  # letters, digit, space, quote or assignment, other sign, capital
WIDTH, FILTERS = 5, 16


def context_of(text: str, start: int, end: int) -> str:
    """What the network reads: the signs before, the first and last of the run, the signs after."""
    return (text[max(0, start - BEFORE):start].rjust(BEFORE) + text[start:min(end, start + FIRST)].ljust(FIRST)
            + text[max(start, end - LAST):end].rjust(LAST) + text[end:end + AFTER].ljust(AFTER))


def contexts_of(text: str, start: int, end: int) -> list[str]:
    """The contexts of a run: one, or for a long run those of windows that overlap by half."""
    width = FIRST + LAST
    starts = [*range(start, end - width, width // 2), max(start, end - width)]
    return [context_of(text, a, min(end, a + width)) for a in starts]


def scan_text(text: str) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, list[str]]]]:
    """Pattern spans (start, end, kind), and the candidates outside them (start, end, contexts)."""
    spans = [(m.start(), m.end(), 0) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= 12]
    spans += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    spans += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    spans.sort(key=lambda s: (s[0], s[2]))
    runs, next_span, reach = [], 0, 0
    for m in RUN.finditer(text):
        at = max(m.start(), reach)
        while next_span < len(spans) and spans[next_span][0] < m.end():
            start, end, _ = spans[next_span]
            runs.append((at, start))
            reach = max(reach, end)
            at, next_span = max(at, reach), next_span + 1
        runs.append((at, m.end()))
    candidates = [(a, b, contexts_of(text, a, b)) for a, b in runs if b - a >= 12 and MIXED.search(text, a, b)]
    return [(a, b, KINDS[k]) for a, b, k in spans], candidates


def made_up_findings(n: int = 4000, seed: int = 0) -> tuple[list[str], np.ndarray]:
    """Contexts of ``n`` made-up texts and whether they show a secret: random keys on their own, after a
    telling word or within a path, against the names, paths, hosts, versions and dates that texts hold."""
    make = random.Random(seed)
    pick = make.choice
    digits = lambda k: "".join(make.choices(string.digits, k=k))
    alphabets = [string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/",
                 string.ascii_letters + string.digits + "_-", string.ascii_lowercase + string.digits, string.ascii_uppercase + string.digits]

    def word():
        made = "".join(pick("bcdfghklmnprstvwz") + pick(["a", "e", "i", "o", "u", "ea", "er", "en"]) for _ in range(make.randrange(1, 5)))
        return pick([made, made, made.capitalize()])

    def name():
        date = f"20{digits(2)}{pick('-_')}0{digits(1)}{pick('-_')}1{digits(1)}"
        return pick([f"{word()}{word()}.{digits(2)}", f"mail{digits(1)}.{word()}.com", f"{word()}-{digits(1)}.{digits(2)}.{digits(1)}",
                     f"{date}-{word()}", f"{word()}_{digits(8)}_{digits(6)}.jpg", f"{word()}{word().capitalize()}{digits(1)}{word()}",
                     f"www.{word()}{digits(2)}.org/{word()}", f"{digits(6)}.{digits(3)}{word()[:2]}", f"{word()}-{word()}-{digits(3)}", word()])

    contexts, labels = [], []
    for i in range(n):
        names = [name() for _ in range(pick([1, 1, 2, 5]))]
        key = "".join(make.choices(pick(alphabets), k=make.randrange(20, 65)))
        if secret := i % 2 == 0:
            names = pick([[key], [key], [*names, key], [*names, key, name()]])
        run = "/".join(names)
        before = " ".join([*(word() for _ in range(make.randrange(5))), pick(["", "key ", "is ", "the key is ", "use ", f"{word()} ", f"{word()}@"])])
        text = f"{before}{run}{pick([' ', '@', '.', chr(10), ', '])}{word()} {word()}"
        for m in RUN.finditer(text, len(before) if before.endswith((" ", "@")) or not before else 0):
            for context in contexts_of(text, m.start(), m.end()):
                shown = secret and any(key[k:k + 16] in context for k in range(0, len(key) - 15))
                contexts.append(context)
                labels.append(int(shown))
    return contexts, np.array(labels)


def signs_of(contexts: list[str]) -> np.ndarray:
    """One-hot signs, contexts x LENGTH x SIGNS."""
    codes = np.array([list(c.encode("ascii", "replace")) for c in contexts], np.int64).reshape(-1, LENGTH)
    lower = np.where((codes >= 65) & (codes <= 90), codes + 32, codes)
    sign = np.full(codes.shape, 29)
    sign[(lower >= 97) & (lower <= 122)] = (lower - 97)[(lower >= 97) & (lower <= 122)]
    sign[(codes >= 48) & (codes <= 57)] = 26
    sign[codes == 32] = 27
    sign[np.isin(codes, list(b"\"'=:"))] = 28
    hot = np.eye(SIGNS, dtype=np.float32)[sign]
    hot[..., 30] = codes != lower
    return hot


@dataclass
class Network:
    """Convolution, the strongest answer of each filter before and within the run, a weighted sum."""

    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float = 0.0
    slope: float = 1.0
    threshold: float = 0.5

    def _forward(self, hot: np.ndarray) -> tuple[np.ndarray, ...]:
        n = LENGTH - WIDTH + 1
        views = np.concatenate([hot[:, k:k + n] for k in range(WIDTH)], axis=2)
        answers = views @ self.filters + self.bias
        best = np.stack([answers[:, :BEFORE].argmax(1), BEFORE + answers[:, BEFORE:].argmax(1)], 1)
        strongest = np.take_along_axis(answers, best.reshape(len(hot), -1, FILTERS), 1)
        return views, best, np.maximum(strongest, 0).reshape(len(hot), -1)

    def logits(self, contexts: list[str]) -> np.ndarray:
        parts = [self._forward(signs_of(contexts[i:i + 256]))[2] @ self.weights for i in range(0, len(contexts), 256)]
        return np.concatenate([np.empty(0), *parts])

    def chances(self, contexts: list[str]) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * self.logits(contexts) + self.offset, -50, 50)))

    def step(self, contexts: list[str], labels: np.ndarray, rate: float) -> None:
        views, best, pooled = self._forward(signs_of(contexts))
        error = (1 / (1 + np.exp(-np.clip(pooled @ self.weights, -50, 50))) - labels) / len(labels)
        back = np.outer(error, self.weights) * (pooled > 0)
        filters, bias = np.zeros_like(self.filters), np.zeros_like(self.bias)
        for side in range(2):
            part = back[:, side * FILTERS:(side + 1) * FILTERS]
            seen = np.take_along_axis(views, best[:, side, :, None], 1)  # contexts x filters x inputs
            filters += np.einsum("nfi,nf->if", seen, part)
            bias += part.sum(0)
        self.weights -= rate * (pooled.T @ error)
        self.filters -= rate * filters
        self.bias -= rate * bias


def train(contexts: list[str], labels: np.ndarray, recall: float = 0.99, rounds: int = 12, seed: int = 0) -> Network | None:
    """A network from labelled findings, a fifth of them held out to calibrate it and to set the
    threshold: the highest chance at which ``recall`` of the held-out secrets are found. None if
    either label has fewer than ten findings."""
    if min((labels == 1).sum(), (labels == 0).sum()) < 10:
        return None
    make = np.random.default_rng(seed)
    order = make.permutation(len(labels))
    held, rest = order[::5], np.setdiff1d(order, order[::5])
    net = Network(make.normal(0, 0.15, (WIDTH * SIGNS, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32),
                  make.normal(0, 0.3, 2 * FILTERS).astype(np.float32))
    for turn in range(rounds):
        make.shuffle(rest)
        for i in range(0, len(rest), 64):
            part = rest[i:i + 64]
            net.step([contexts[k] for k in part], labels[part], 0.5 / (1 + turn / 4))
    logits, truth = net.logits([contexts[k] for k in held]), labels[held]
    for _ in range(500):  # logistic calibration on the held-out findings
        error = 1 / (1 + np.exp(-np.clip(net.slope * logits + net.offset, -50, 50))) - truth
        net.slope -= 0.1 * float((error * logits).mean())
        net.offset -= 0.1 * float(error.mean())
    found = np.sort(net.chances([contexts[k] for k in held if labels[k] == 1]))
    net.threshold = float(found[int((1 - recall) * len(found))]) if len(found) else 1.0
    return net


def _scanned(text: Column) -> Column:
    @arrow_udf("spans array<struct<start:int,end:int,kind:string>>, runs array<struct<start:int,end:int,contexts:array<string>>>")
    def scan(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        span = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())])
        run = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("contexts", pa.list_(pa.string()))])
        named = lambda rows, kind: [dict(zip((f.name for f in kind), row)) for row in rows]
        for batch in batches:
            found = [scan_text(t.as_py()) for t in batch]
            yield pa.StructArray.from_arrays([pa.array([named(s, span) for s, _ in found], pa.list_(span)),
                                              pa.array([named(r, run) for _, r in found], pa.list_(run))], ["spans", "runs"])

    return scan(F.coalesce(text.cast("string"), F.lit("")))


def labelled_findings(findings: DataFrame, sample: int) -> tuple[list[str], np.ndarray]:
    """Up to ``sample`` different contexts of each label, by hash."""
    picked = [findings.where(F.col("known") == k).select("context", "known").distinct()
              .orderBy(F.xxhash64("context"), "context").limit(sample) for k in (0, 1)]
    rows = picked[0].unionAll(picked[1]).collect()
    return [r["context"] for r in rows], np.array([r["known"] for r in rows])


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", findings: DataFrame | None = None,
                 sample: int = 2000, recall: float = 0.97) -> DataFrame:
    """``id_col`` and ``spans`` per row: ``start``, ``end`` (code points, end exclusive) and ``kind``.

    Kinds are ``assign``, ``access`` and ``hex`` for the patterns and ``learned`` for runs that only
    the network takes for secrets. ``findings`` has labelled ``context`` (as ``context_of`` gives it)
    and ``known`` (1: secret), of which ``sample`` of each label are used; without it, made-up ones
    serve. Spans come by start, then kind. Too few findings: patterns only. NULL texts count as
    empty, repeated rows are scanned each.
    """
    scans = written(docs.select(F.col(id_col).alias("id"), _scanned(F.col(text_col)).alias("found"))
                    .select("id", "found.spans", "found.runs"), "secret-scans")
    net = train(*(made_up_findings() if findings is None else labelled_findings(findings, sample)), recall)

    @arrow_udf("array<boolean>")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = batch.to_pylist()
            secret = iter((net.chances([c for row in rows for run in row for c in run]) >= net.threshold).tolist())
            yield pa.array([[any([next(secret) for _ in run]) for run in row] for row in rows], pa.list_(pa.bool_()))

    if net is None:
        return scans.select(F.col("id").alias(id_col), "spans")
    judged = scans.withColumn("secret", judge(F.col("runs.contexts")))
    learned = F.transform(F.filter(F.arrays_zip("runs", "secret"), lambda r: r["secret"]), lambda r: F.struct(
        r["runs"]["start"].alias("start"), r["runs"]["end"].alias("end"), F.lit("learned").alias("kind")))

    def order(a, b):
        place = lambda s: s["start"] * F.lit(4).cast("bigint") + F.array_position(F.lit(list(KINDS)), s["kind"])
        return F.signum(place(a) - place(b)).cast("int")

    return judged.select(F.col("id").alias(id_col), F.array_sort(F.concat("spans", learned), order).alias("spans"))
