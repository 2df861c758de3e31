"""Stages of the corpus pipeline on made-up rows whose ids repeat or are missing."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

A, B, C, D = (" ".join(f"{name}{i}" for i in range(40)) for name in ("ash", "birch", "cedar", "date"))


@pytest.mark.parametrize("stage, kept", [
    (corpus_pipeline.drop_copies, [(5, A), (7, B), (8, D), (None, C)]),
    (corpus_pipeline.drop_near_copies, [(5, A), (5, B), (3, D), (None, C)]),
])
def test_one_row_of_each_text_stays(spark, stage, kept):
    rows = [(5, A), (5, A), (5, B), (7, B), (None, C), (None, C), (None, D), (3, D), (8, D)]
    docs = spark.createDataFrame([(i, t, n) for n, (i, t) in enumerate(rows)], "doc_id bigint, text string, number int")
    found = stage(spark, docs.repartition(3), "")
    assert found.columns == docs.columns
    assert sorted(((r.doc_id, r.text) for r in found.collect()), key=str) == sorted(kept, key=str)


def test_whole_pipeline(spark, tmp_path):
    """Made-up texts: a shouting one, copies, a benchmark passage and clean ones. Then no text at all."""
    pick = random.Random(8)

    def prose():
        words = ["".join(pick.choices("aeioulnrst", k=pick.randrange(2, 9))) for _ in range(60)]
        return " ".join(words).capitalize() + "."

    good = [prose() for _ in range(120)]
    bad = [prose().upper().replace(" ", "!! ") for _ in range(120)]
    passage = " ".join(f"item{i}" for i in range(40))
    docs = [*good[:60], *bad[:60], good[100], good[100], good[101], f"{good[102]} {passage}", bad[100]]
    labels = [(i, int(i < 60), 0) for i in range(120)]

    def run(name, rows):
        schemas = {"documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
                   "labels": "doc_id bigint, quality int, toxic int", "benchmark": "item_id bigint, text string"}
        tables = {"documents": [(i, t, "en", "s", len(t)) for i, t in enumerate(rows)], "labels": labels, "benchmark": [(1, passage)]}
        for table, schema in schemas.items():
            spark.createDataFrame(tables[table], schema).write.parquet(f"{tmp_path}/{name}/{table}.parquet")
        return {r.doc_id: r.decoded for r in corpus_pipeline.run(spark, f"{tmp_path}/{name}").collect()}

    kept = run("small", docs)
    assert {i: t for i, t in kept.items() if i >= 120} == {121: good[100], 122: good[101]}
    assert len([i for i in kept if i < 60]) == 60 and not [i for i in kept if 60 <= i < 120]
    assert run("empty", []) == {}
