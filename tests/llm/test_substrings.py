"""Repeated passages against a lookup of every window in a dictionary, on made-up texts."""

from __future__ import annotations

import random

import pytest

from vitalflow.llm import substrings


def slow_removal(texts, window):
    """Words of each text, and the places that a window covers which starts earlier somewhere."""
    seen, result = set(), {}
    for doc in sorted(texts):
        words = (texts[doc] or "").encode().split()
        gone = set()
        for start in range(len(words) - window + 1):
            passage = tuple(words[start:start + window])
            if passage in seen:
                gone.update(range(start, start + window))
            seen.add(passage)
        result[doc] = words, gone
    return result


def made_up_texts(seed):
    """Texts that copy stretches of each other, with changed words, repeats and loops."""
    pick = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)] + ["ß", "a b"]
    texts = {0: None, 1: "", 2: " \n\t", 3: "one " * 90, 4: "one two " * 40, 5: "short text"}
    for doc in range(6, 120):
        words = pick.choices(vocabulary, k=pick.choice([5, 19, 20, 21, 60, 300]))
        for _ in range(pick.randrange(4)):
            source = (texts[pick.randrange(doc)] or "").split(" ")
            a, at = pick.randrange(len(source)), pick.randrange(len(words))
            words[at:at] = source[a:a + pick.choice([10, 20, 25, 40, 200])]
        texts[doc] = pick.choice([" ", "\n", " \t "]).join(words)
    texts[200] = texts[150] = texts[119]
    return texts


@pytest.mark.parametrize("window, group, piece", [(20, 10, 1 << 16), (6, 3, 1 << 16), (20, 10, 50)])
def test_same_words_go_as_in_a_full_lookup(spark, monkeypatch, window, group, piece):
    monkeypatch.setattr(substrings, "PIECE", piece)
    texts = made_up_texts(window)
    docs = spark.createDataFrame([(i, t, 1, 2) for i, t in texts.items()], "doc_id bigint, text string, doc int, tag int")
    found = substrings.drop_repeated_passages(docs.repartition(5), window=window, group=group).collect()
    expected = slow_removal(texts, window)
    assert {r.doc_id: r.kept for r in found} == {
        doc: b" ".join(w for i, w in enumerate(words) if i not in gone).decode() for doc, (words, gone) in expected.items()}
    assert sum(len(gone) for _, gone in expected.values()) > 1000
    for row in found:
        words, gone = expected[row.doc_id]
        assert row.n_words == len(words)
        assert sorted(i for f in row.factors for i in range(f.start, f.end)) == sorted(gone)
        for f in row.factors:
            source = expected[f.source_id][0]
            assert source[f.source_start:f.source_start + f.end - f.start] == words[f.start:f.end]
            assert (f.source_id, f.source_start) < (row.doc_id, f.start)


def test_odd_rows(spark):
    passage, other = (" ".join(f"{c}{i}" for i in range(25)) for c in "pq")
    rows = [(None, passage), (7, passage), (7, passage), (8, other), (8, other), (9, other + " end"), (9, "new")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = sorted((r.doc_id or 0, r.kept) for r in substrings.drop_repeated_passages(docs).collect())
    assert found == [(0, passage), (7, ""), (7, ""), (8, other), (8, other), (9, "end"), (9, "new")]
    assert substrings.drop_repeated_passages(docs.limit(0)).count() == 0


def test_the_farthest_factor_is_taken():
    found = [(0, 20, 1, 5), (10, 30, 1, 15), (8, 28, 2, 0), (25, 60, 3, 0), (80, 100, 1, 0)]
    assert substrings.longest_factors(found) == [(0, 30, 1, 5), (30, 60, 3, 5), (80, 100, 1, 0)]
