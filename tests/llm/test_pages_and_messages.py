"""Url rules, archives and quotation links on small rows made up for these tests."""

from __future__ import annotations

import base64
import hashlib
import io

from eventlens.llm import quotations, url_rules, warc


def test_longest_rule_wins(spark):
    rules = [("com", "/", "allow"), ("b.com", "/x", "block"), ("b.com", "/x/y", "allow"),
             ("a.b.com", "/", "block"), ("b.com", "/x", "allow"), ("", "/z", "block")]
    urls = ["http://b.com/x/1", "http://B.COM/x/y?q", "https://a.b.com/x/y/z", "http://ab.com/x",
            "http://b.com", "http://b.com.", "ftp://h/z#f", "no url", "", None, "http://b.com/x/1",
            "http://q.a.b.com/é"] + [f"http://s{i}.b.com/x" for i in range(50)]
    pages = spark.createDataFrame([(i, u, "old") for i, u in enumerate(urls)],
                                  "page_id long, url string, rule string")
    table = spark.createDataFrame(rules, "host string, path string, verdict string")
    found = url_rules.judge_urls(pages, table, num_ranges=5).collect()
    assert len(found) == len(urls)
    best = {}
    for host, path, verdict in rules:
        best[host, path] = max(verdict, best.get((host, path), ""))
    for r in found:
        fits = [(len(h + p), h + p, v) for (h, p), v in best.items()
                if (not h or r.host == h or r.host.endswith("." + h)) and r.path.startswith(p)]
        assert (r.rule, r.verdict) == (max(fits)[1:] if fits else (None, "allow")), r
    assert url_rules.judge_urls(pages, table.limit(0)).filter("rule is not null").count() == 0


def test_archives_round_trip(spark, scratch):
    html = ["<p>é</p>\r\n\r\nWARC/1.1\r\n", "", None, "x" * 5000, "x" * 5000, "\r\n\r\n", "x" * 5000]
    pages = spark.createDataFrame([(i, None if i == 2 else f"http://h/{i}\r\nA: b", t)
                                   for i, t in enumerate(html)], "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/archives")
    rows = warc.read_archives(spark, f"{scratch}/archives", chunk_bytes=999).collect()
    first = {}
    for i, text in enumerate(html):
        raw = (text or "").encode()
        own = sorted((r for r in rows if r.record_id == f"urn:page:{i}"), key=lambda r: r.chunk_no)
        whole = first.setdefault(raw, i) == i
        assert own[0].record_type == ("response" if whole else "revisit")
        assert own[0].refers_to == (None if whole else f"urn:page:{first[raw]}")
        assert b"".join(r.data for r in own) == (raw if whole else b"")
        assert max(len(r.data) for r in own) <= 999 and [r.last for r in own] == [False] * (len(own) - 1) + [True]
        assert own[-1].end_byte == len(raw)
        assert own[-1].digest == base64.b32encode(hashlib.sha1(raw).digest()).decode()


def test_pages_without_id_and_empty_tables(spark, scratch):
    pages = spark.createDataFrame([(None, None, "x"), (3, "u", "x"), (None, "u", "y"), (4, "u", "z"), (4, "u", "z")],
                                  "page_id long, url string, html string")
    warc.write_archives(pages, f"{scratch}/some")
    found = warc.read_archives(spark, f"{scratch}/some").select(
        warc.page_of("record_id"), "record_type", warc.page_of("refers_to")).collect()
    assert sorted(map(str, map(tuple, found))) == sorted(map(str, [
        (None, "revisit", 3), (3, "response", None), (None, "response", None), (4, "response", None),
        (4, "response", None)]))
    warc.write_archives(pages.limit(0), f"{scratch}/none")
    assert warc.read_archives(spark, f"{scratch}/none").count() == 0


def test_archives_of_other_writers():
    """Records as common crawlers write them, made up for this test."""
    http = b"HTTP/1.1 200 OK\r\nServer: s\r\n\r\n"
    records = [(b"warcinfo", b"urn:uuid:1", b"application/warc-fields", b"software: s\r\n\r\nx", b""),
               (b"response", b"urn:uuid:2", b"application/http; msgtype=response", http + b"\r\n\r\nabcd", b""),
               (b"revisit", b"urn:uuid:3", b"application/http", http + b"rest",
                b"WARC-Refers-To: <urn:uuid:2>\r\n"),
               (b"revisit", b"urn:uuid:4", b"application/http", b"", b""),
               (b"metadata", b"urn:uuid:5", b"text/plain", b"", b"")]
    archive = b"".join(b"WARC/1.0\r\nWARC-Type: " + kind + b"\r\nWARC-Record-ID: <" + name + b">\r\n" + more
                       + b"Content-Type: " + content + b"\r\nContent-Length: %d\r\n\r\n" % len(block)
                       + block + b"\r\n\r\n" for kind, name, content, block, more in records)
    rows = list(warc.payload_chunks(io.BufferedReader(io.BytesIO(archive)), 5))
    payloads = {}
    for record, _, _, _, data, *_ in rows:
        payloads[record] = payloads.get(record, b"") + data
    assert payloads == {"urn:uuid:1": records[0][3], "urn:uuid:2": b"\r\n\r\nabcd", "urn:uuid:3": b"",
                        "urn:uuid:4": b"", "urn:uuid:5": b""}
    assert [r[2] for r in rows if r[1] == "revisit"] == ["urn:uuid:2", None]


def test_replies_follow_their_quotes(spark):
    rows = [("a", 1, "Shall we meet?\nAt noon."), ("a", 2, "> shall we  meet?\n> At noon.\n\nYes."),
            ("a", 3, ">> Shall we meet?\n>> At noon.\n> Yes.\nGood."), ("a", 4, "> Never said\nHm."),
            ("a", 5, "> Yes.\nLate."), ("b", 1, "> Yes.\nOther list."), ("b", 2, None), (None, 3, "x"),
            ("b", 2, "")]
    messages = spark.createDataFrame(rows, "list string, sent int, text string")
    found = {(r.list, r.sent, r.text): (r.parent, r.conversation, r.depth, r.position)
             for r in quotations.link_quotations(messages, "list", "sent").collect()}
    assert found["a", 2, "Yes."] == (1, 1, 1, 1)
    assert found["a", 3, "Good."] == (2, 1, 2, 2)
    assert found["a", 4, "Hm."] == (None, 4, 0, 0)
    assert found["a", 5, "Late."] == (2, 1, 2, 3)
    assert found["b", 1, "Other list."] == (None, 1, 0, 0)
    assert found[None, 3, "x"] == (None, None, 0, 0)
    assert quotations.link_quotations(messages.limit(0), "list", "sent").count() == 0


def test_nested_quotes_find_a_parent(spark):
    rows = [(1, "First."), (2, "Second."), (3, "Third."), (4, ">> First.\nOnly nested."),
            (5, ">>> Third.\n>> First.\n>>\n>> Second.\n> Lost.\nShallowest."),
            (6, ">> Third.\n> First.\nLevel one."), (7, ">>> Third.\nDeep.")]
    messages = spark.createDataFrame([("a", *r) for r in rows], "list string, sent int, text string")
    found = {r.sent: r.parent for r in quotations.link_quotations(messages, "list", "sent").collect()}
    assert found == {1: None, 2: None, 3: None, 4: 1, 5: 2, 6: 1, 7: 3}
