"""SimHash classes against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
import xxhash

from vitalflow.llm import simhash
from vitalflow.llm.components import connected_components


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").split()
    shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_classes(prints, distance):
    """Smallest id that each id reaches, by flooding over all pairs."""
    ids = sorted(prints)
    near = {a: [b for b in ids if (prints[a] ^ prints[b]).bit_count() <= distance] for a in ids}
    found = {}
    for start in ids:
        todo = [] if start in found else [start]
        while todo:
            a = todo.pop()
            if a not in found:
                found[a] = start
                todo += near[a]
    return found


def made_up_texts():
    pick = random.Random(3)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = {0: None, 1: "", 2: " \t\n", 3: "One", 4: "one", 5: "Ä b C", 6: "ä b c"}
    for i in range(40):
        words = pick.choices(vocabulary, k=300)
        for copy in range(pick.randrange(1, 8)):
            words[pick.randrange(300)] = "changed"
            texts[100 * i + copy + 10] = " ".join(words)
    return texts


@pytest.mark.parametrize("block", [4096, 3])
def test_classes_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(simhash, "BLOCK", block)
    texts = made_up_texts()
    docs = spark.createDataFrame([(i, t, 5) for i, t in texts.items()], "doc_id bigint, text string, node int")
    found = simhash.near_duplicates(docs).collect()
    prints = {i: slow_fingerprint(t) for i, t in texts.items()}
    assert {r.doc_id: r.fingerprint % 2**64 for r in found} == prints
    assert {r.doc_id: r.component_id for r in found} == slow_classes(prints, 4)
    assert len(set(slow_classes(prints, 4).values())) < len(texts)


@pytest.mark.parametrize("cost", [1, 300])
def test_any_plan_finds_all_links(spark, monkeypatch, cost):
    """Cheap signatures give few wide partitions with thresholds, dear ones many narrow ones."""
    monkeypatch.setattr(simhash, "SIGNATURE_COST", cost)
    make = np.random.default_rng(1)
    values = make.integers(0, 1 << 63, 60, dtype=np.uint64)
    for _ in range(3):
        flips = np.uint64(1) << make.integers(0, 64, len(values), dtype=np.uint64)
        values = np.unique(np.concatenate([values, values ^ flips, values ^ np.roll(flips, 1)]))
    prints = {i: int(v) for i, v in enumerate(values[:1200])}
    rows = spark.createDataFrame([(simhash._signed(v), i) for i, v in prints.items()], "print bigint, node bigint")
    found = {r.node: r.component for r in connected_components(simhash.links(rows, 3)).collect()}
    assert {i: found.get(i, i) for i in prints} == slow_classes(prints, 3)


def test_thresholds_fulfil_the_pigeonhole_principle():
    n, both = 10**7, np.full((64, 64), 0.25e7) + np.diag(np.full(64, 0.25e7))
    for size in (n, 10**10):
        probes = simhash.plan_probes(size, both * size / n, 4)
        bits = sorted(b for group, _ in probes for b in group)
        assert len(bits) == len(set(bits))
        # A pair misses all probes only with threshold + 1 differing bits in each partition.
        assert sum(t + 1 for _, t in probes) > 4


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(5, 60)] + [(3, 1), (1, 3), (7, 7), (None, 2)],
                                  "a bigint, b bigint")
    found = {r.node: r.component for r in connected_components(edges).collect()}
    assert found == {1: 1, 3: 1, **{i: 5 for i in range(5, 61)}}


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id bigint, text string")
    assert simhash.near_duplicates(docs).count() == 0
