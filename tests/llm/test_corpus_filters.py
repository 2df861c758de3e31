"""Quality, boilerplate, benchmark passages and URL lists, on made-up rows."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from vitalflow.llm import boilerplate, decontaminate, quality, url_lists


def test_quality_on_unseen_texts(spark):
    pick = random.Random(5)

    def text(good):
        words = ["".join(pick.choices("aeioulnrst", k=pick.randrange(2, 9))) for _ in range(pick.randrange(5, 80))]
        return " ".join(words).capitalize() + "." if good else " ".join(w.upper() + "!!" for w in words)

    rows = [(i, text(i % 3 > 0), int(i % 3 > 0)) for i in range(600)]
    docs = spark.createDataFrame([*rows, (1000, None, 0), (1001, "", 0)], "doc_id bigint, text string, score int")
    labels = docs.where("doc_id < 300").select("doc_id", F.col("score").alias("quality"))
    model = quality.learn(docs, labels, sample=200)
    assert len(model.labels) == 200
    scored = docs.select("doc_id", "score", quality.quality_score(F.col("text"), model, spark).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scored)
    assert all((r.s >= 0.5) == r.score for r in scored if 300 <= r.doc_id < 1000)
    none = quality.learn(docs, labels.limit(0))
    assert none is None and docs.select(quality.quality_score(F.col("text"), none, spark)).distinct().count() == 1


def test_quality_tells_texts_of_one_shape_apart(spark):
    """Made-up texts of equally long words and equal punctuation: only the words, or only their
    order, differ."""
    pick = random.Random(3)
    good, spam = ("the cat sat and saw one dog run".split(), "buy now win big for you hot".split())

    def text(kind):
        if kind == "spam":
            words = pick.choices(spam, k=40)
        else:
            at = pick.randrange(8)
            words = [good[(at + i) % 8] for i in range(40)]
            if kind == "salad":
                pick.shuffle(words)
        return " ".join(words).capitalize() + "."

    rows = [(i, text(kind), int(kind == "good")) for i, kind in enumerate(["good", "spam", "good", "salad"] * 100)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score int")
    model = quality.learn(docs, docs.where("doc_id < 200").select("doc_id", F.col("score").alias("quality")))
    scored = docs.where("doc_id >= 200").select("score", quality.quality_score(F.col("text"), model, spark).alias("s"))
    assert all((r.s >= 0.5) == r.score for r in scored.collect())


def test_rarity_counts_all_documents(spark):
    docs = spark.createDataFrame([(i, "common rare" if i == 0 else "common") for i in range(50)], "doc_id bigint, text string")
    labels = docs.where("doc_id = 0").selectExpr("doc_id", "1 AS quality")
    rarity = quality.learn(docs, labels).rarity[quality.term_weights(b"common rare") > 0]
    assert rarity.min() == 1 and rarity.max() > 4


def slow_hits(text, items, window):
    """Places and items by comparing every window of every item with every place."""
    words = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    found, names, own = set(), set(), words(text)
    for name, item in items:
        item = words(item)
        n = min(window, len(item))
        for i in range(len(item) - n + 1 if n else 0):
            for at in range(len(own) - n + 1):
                if own[at:at + n] == item[i:i + n]:
                    found |= set(range(at, at + n))
                    names.add("" if name is None else str(name))
    return len(own), sorted(found), sorted(names)


@pytest.mark.parametrize("block", [1 << 18, 40])
def test_benchmark_hits_match_all_places(spark, monkeypatch, request, block):
    monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch"))
    pick = random.Random(2)
    make = lambda n: " ".join(pick.choices(["a", "B", "é", "d-e", "10"], k=n))
    items = [(i, make(pick.randrange(1, 25))) for i in range(12)] + [(3, make(9)), (None, make(7)), (50, None), (51, "--")]
    texts = [make(pick.randrange(0, 60)) for _ in range(60)]
    texts += [None, "", *(f"x {t} y" for _, t in items if t)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    hits = decontaminate.benchmark_hits(docs, benchmark, F.col("text"), window=6, shingle=3)
    found = {r.doc_id: (r.h.n_words, list(r.h.places), list(r.h["items"])) for r in docs.select("doc_id", hits.alias("h")).collect()}
    assert found == {i: slow_hits(t, items, 6) for i, t in enumerate(texts)}
    assert docs.limit(0).select(decontaminate.benchmark_hits(docs.limit(0), benchmark, F.col("text"))).count() == 0
    empty = decontaminate.benchmark_hits(docs, benchmark.limit(0), F.col("text"))
    assert docs.select(F.max(F.size(empty["places"]))).first()[0] == 0


def test_boilerplate_lines(spark):
    rows = [(i, "a", f"Menu \nown {i}\n\nMenu") for i in range(6)] + [(6, "b", "Menu\nown"), (7, None, None), (8, "a", "")]
    pages = spark.createDataFrame(rows, "page bigint, host string, text string")
    out = {r.page: (r.text, r.n_dropped) for r in
           boilerplate.drop_boilerplate(pages, "page", "host", "text", ratio=0.5, least_pages=2).collect()}
    assert out == {**{i: (f"own {i}\n", 2) for i in range(6)}, 6: ("Menu\nown", 0), 7: ("", 0), 8: ("", 0)}
    assert boilerplate.drop_boilerplate(pages.limit(0), "page", "host", "text").count() == 0


def test_boilerplate_of_small_sites(spark):
    """A menu on all four pages goes, whatever white space surrounds it; two copies of one page stay."""
    rows = [(i, "four", f"{before}Menu{after}\nown {i}") for i, (before, after) in enumerate([("", ""), ("\t", ""), ("", "\r"), (" ", " \r")])]
    rows += [(4, "two", "copy"), (5, "two", "copy"), (6, "one", "alone"), (6, "one", "alone")]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page bigint, host string, text string, site int")
    found = sorted((r.page, r.text) for r in boilerplate.drop_boilerplate(pages, "page", "host", "text").collect())
    assert found == [*((i, f"own {i}") for i in range(4)), (4, "copy"), (5, "copy"), (6, "alone"), (6, "alone")]


def test_captures_meet_the_entries_of_their_time(spark):
    day = lambda n: dt.datetime(2026, 1, n)
    entries = spark.createDataFrame(
        [("spam", "Bad.org", day(5), True), ("spam", "bad.org", day(7), True), ("spam", "bad.org", day(10), False),
         ("spam", "bad.org", day(20), True), ("adult", "x.bad.org", day(1), True), ("adult", None, day(1), True)],
        "list string, value string, dated timestamp, listed boolean")
    asked = [("http://x.BAD.org/p?q", 4), ("http://x.bad.org", 5), ("https://u@bad.org:80/", 9), ("http://bad.org/", 10),
             ("http://bad.org./", 25), ("http://notbad.org", 6), (None, 6), ("mailto:a", 6), ("http://bad.org", None)]
    captures = spark.createDataFrame([(i, u, n and day(n), "z") for i, (u, n) in enumerate(asked)],
                                     "page_id bigint, url string, fetched_at timestamp, host string")
    found = {r.page_id: (list(r.lists), r.blocked) for r in url_lists.filter_captures(captures, entries).collect()}
    lists = [["adult"], ["adult", "spam"], ["spam"], [], ["spam"], [], [], [], []]
    assert found == {i: (x, bool(x)) for i, x in enumerate(lists)}


def slow_lists(host, path, at, entries):
    """The lists that cover one capture, by replaying every entry in order of its date."""
    found = set()
    for name, value in {e[:2] for e in entries}:
        site, _, below = value.partition("/")
        covered = (host == site or host.endswith("." + site)) and (not below or f"{path}/".startswith(f"/{below}/"))
        changes = sorted((e[2], not e[3]) for e in entries if e[:2] == (name, value) and e[2] <= at)
        last = [gone for day, gone in changes if day == changes[-1][0]]
        if covered and changes and not any(last):
            found.add(name)
    return sorted(found)


def test_pages_and_folders_on_lists(spark):
    """Made-up captures and entries, many of them on one host, against a replay of the lists."""
    pick, day = random.Random(4), lambda n: dt.datetime(2026, 1, n)
    hosts = ["big.org", "a.big.org", "b.a.big.org", "org", "other.net"]
    paths = ["", "/f", "/f/g", "/F", "/f/g/h.html", "/fg"]
    entries = [(pick.choice(["spam", "adult"]), pick.choice(hosts) + pick.choice(paths), day(pick.randrange(1, 28)), pick.random() < 0.7)
               for _ in range(40)]
    asked = [(i, pick.choice(hosts[:1] * 5 + hosts), pick.choice(paths), day(pick.randrange(1, 28))) for i in range(300)]
    asked += asked[:5]
    captures = spark.createDataFrame([(i, f"http://{h.upper()}:80{p}{pick.choice(['', '/', '?q=/f', '#/f'])}", at, "x") for i, h, p, at in asked],
                                     "page_id bigint, url string, fetched_at timestamp, path string")
    listed = spark.createDataFrame(entries, "list string, value string, dated timestamp, listed boolean")
    found = sorted((r.page_id, list(r.lists)) for r in url_lists.filter_captures(captures, listed).collect())
    assert found == sorted((i, slow_lists(h, p, at, entries)) for i, h, p, at in asked)
    assert any(x for _, x in found)
    assert url_lists.filter_captures(captures.limit(0), listed).count() == 0
    assert url_lists.filter_captures(captures, listed.limit(0)).where("blocked").count() == 0
