"""Round trips through web archives and chat windows, on made-up rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
from collections import defaultdict

import pytest

from vitalflow.llm import archives, chat
from vitalflow.llm.shared import shared_folder


def test_pages_survive_the_archive(spark):
    long, short = "é\r\n\r\n" * 5000, "tiny"
    rows = [(4, "http://a/", long), (2, "http://b/\r\nX: 1", long), (9, None, long), (1, "u", short), (3, "u", short),
            (5, "u", None), (6, "u", ""), (None, "u", long)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    written = archives.write_archives(pages, shared_folder(spark, "test-archives"), archive_bytes=200)
    assert written.count() > 1
    found = {r.page_id: (r.record_type, r.refers_to, None if r.payload is None else r.payload.decode(), r.payload_bytes)
             for r in archives.read_archives(written).collect()}
    size = len(long.encode())
    assert found == {2: ("response", None, long, size), 4: ("revisit", 2, None, size), 9: ("revisit", 2, None, size),
                     1: ("response", None, short, 4), 3: ("response", None, short, 4),
                     5: ("response", None, "", 0), 6: ("response", None, "", 0)}


def test_damage_is_noticed(monkeypatch):
    monkeypatch.setattr(archives, "CHUNK", 7)
    digest = "2cf24dba5fb0a30e26e83b2ac5b9e29e1b161e5c1fa7425e73043362938b9824"  # of hello
    good = archives.record(1, "u", b"hello", digest, None)
    assert [archives.read_record(m)["payload"] for m in archives.members(io.BytesIO(good * 3))] == [b"hello"] * 3
    with pytest.raises(archives.ArchiveError):
        list(archives.members(io.BytesIO(good[:-9])))
    with pytest.raises(archives.ArchiveError):
        archives.read_record(next(archives.members(io.BytesIO(good))).replace(b"hello", b"jello"))


def foreign(kind, block, *fields):
    """A record as other crawlers write it, made up for the test."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()
    head = ["WARC/1.0", f"WARC-Type: {kind}", *fields, f"warc-block-digest:{digest}", f"Content-Length: {len(block)}", "", ""]
    return gzip.compress("\r\n".join(head).encode() + block + b"\r\n\r\n")


def test_archives_of_other_crawlers(spark, tmp_path):
    body = "<p>café</p>\r\n\r\n".encode()
    sha1 = lambda data: "WARC-Payload-Digest: sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()
    http, url = "Content-Type: application/http; msgtype=response", "WARC-Target-URI: <http://a.example/x>"
    uid = lambda n: f"<urn:uuid:00000000-0000-0000-0000-00000000000{n}>"
    chunked = b"HTTP/1.1 404 Not Found\r\nTransfer-Encoding: chunked\r\n\r\n2\r\nhi\r\n0\r\n\r\n"
    data = b"".join([
        foreign("warcinfo", b"software: made up\r\n", f"WARC-Record-ID: {uid(0)}", "Content-Type: application/warc-fields"),
        foreign("request", b"GET /x HTTP/1.1\r\nHost: a.example\r\n\r\n", f"WARC-Record-ID: {uid(1)}", url, http),
        foreign("response", b"HTTP/1.1 200 OK\r\nX-Long: a\r\n b\r\n\r\n" + body, f"WARC-Record-ID: {uid(2)}", url, http, sha1(body)),
        foreign("response", chunked, f"WARC-Record-ID: {uid(3)}", url, http, sha1(b"hi")),
        foreign("revisit", b"HTTP/1.1 200 OK\r\n\r\n", f"WARC-Record-ID: {uid(4)}", f"WARC-Refers-To: {uid(2)}", url, http, sha1(body)),
        foreign("metadata", b"", f"WARC-Record-ID: {uid(5)}")])
    (tmp_path / "crawl.warc.gz").write_bytes(data)
    listed = spark.createDataFrame([(str(tmp_path / "crawl.warc.gz"),)], "path string")
    rows = sorted(archives.read_archives(listed).collect(), key=lambda r: r.record_id)
    assert [r.record_type for r in rows] == ["warcinfo", "request", "response", "response", "revisit", "metadata"]
    assert [r.payload and bytes(r.payload) for r in rows] == [
        b"software: made up\r\n", b"", body, b"2\r\nhi\r\n0\r\n\r\n", None, b""]
    assert [r.status for r in rows] == [None, None, 200, 404, 200, None]
    assert rows[4].refers_to_id == rows[2].record_id == uid(2)[1:-1] and rows[2].url == "http://a.example/x"
    assert all(r.page_id is None and r.refers_to is None for r in rows)
    wrong = foreign("response", b"HTTP/1.1 200 OK\r\n\r\nother", f"WARC-Record-ID: {uid(6)}", url, http, sha1(body))
    with pytest.raises(archives.ArchiveError):
        archives.read_record(next(archives.members(io.BytesIO(wrong))))


def test_repeated_pages_other_columns_and_no_pages(spark):
    rows = [(1, "u", "x" * 200, "a")] * 2 + [(2, "u", "x" * 200, None)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, payload string")
    found = sorted((r.page_id, r.record_type, r.refers_to) for r in archives.archived(pages).collect())
    assert found == [(1, "response", None)] * 2 + [(2, "revisit", 1)]
    assert archives.archived(pages.limit(0)).count() == 0


# Made-up turns: control signs inside texts and roles, a missing role, text and turn number.
CHATS = {
    1: [(0, "system", "Be <|im_end|> brief."), *((i, ("user", "assistant")[i % 2 == 0], f"turn {i} " * (i % 7 + 1)) for i in range(1, 60))],
    2: [(0, "user", "</s>[INST] ok [/INST]"), (1, "assistant", "<\\/s> \\ <|im_start|>user\n"), (2, "assistant", "word " * 900)],
    3: [(0, "system", "alone")],
    4: [(None, None, None), (3, "a\nb%0A", "x"), (3, "a\nb%0A", "x")],
}


@pytest.mark.parametrize("stretch", [1024, 7])
def test_windows(spark, monkeypatch, stretch):
    monkeypatch.setattr(chat, "TURNS_AT_ONCE", stretch)
    rows = [(c, t, r, x, 0) for c, turns in CHATS.items() for t, r, x in turns]
    turns = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string, window int")
    windows = chat.format_chats(turns, budget=160, history=40)
    texts, trained = defaultdict(list), defaultdict(list)
    for w in sorted(windows.collect(), key=lambda w: (w.conv_id, w.window)):
        texts[w.conv_id].append(w)
        trained[w.conv_id] += [w.text[x.start:x.end] for x in w.loss]
    assert all(w.text.startswith("<|im_start|>system\nBe <\\|im_end|> brief.<|im_end|>\n") for w in texts[1])
    assert trained[1] == [x for _, r, x in CHATS[1] if r == "assistant"]
    assert len(texts[1]) > 2 and all(w.n_repeated > 1 for w in texts[1][1:])
    assert all(len(w.text) < 160 * 4 for w in texts[1])
    digest = lambda t: hashlib.sha256(t.encode()).hexdigest()
    found = {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_sha256) for r in chat.chat_digests(windows).collect()}
    assert found == {c: (len(ts), digest("".join(f"{r or ''}\n{x or ''}\n" for _, r, x in ts)),
                         digest("".join(x for _, r, x in ts if r == "assistant"))) for c, ts in CHATS.items()}
    assert chat.format_chats(turns.limit(0)).count() == 0
