"""Text fingerprints and derived web records."""

from __future__ import annotations

import itertools
import time

from pyspark.sql import functions as F

from panelkit.llm.text_trees import changed_paragraphs, edited_stretch, fingerprint, likeness
from panelkit.llm.web_derivatives import derive_records, digest, outlinks, page_title, record_text, visible_text


def test_fingerprints_tell_equality_likeness_and_place(spark):
    text = "one two three four five\nsecond line of words here\n\nlast part stands alone now"
    rows = [(text, text), (text, text.replace("second", "other")), (text, "nothing at all in common"), (None, ""), ("a\n\n\nb", "a\n\nb"), ("", "x"), ("\n", "")]
    df = spark.createDataFrame(rows, "a string, b string").select("a", "b", fingerprint(F.col("a")).alias("x"), fingerprint(F.col("b")).alias("y"))
    out = df.select("*", likeness(F.col("x"), F.col("y")).alias("like"), changed_paragraphs(F.col("x"), F.col("y")).alias("changed")).collect()
    assert all((r.x == r.y) == ((r.a or "") == (r.b or "")) for r in out)
    assert out[0].like == 1 and out[0].changed == [] and 0.5 < out[1].like < 1 and out[1].changed == [1] and out[2].like == 0
    assert out[3].like == 1 and all(0 <= r.like <= 1 for r in out)


def plain_stretch(a: str, b: str) -> tuple | None:
    """The stretch between the longest common beginning and ending, by comparing paragraphs one by one."""
    x, y = ([(i > 0 and j == 0, p) for i, part in enumerate(t.split("\n\n")) for j, p in enumerate(part.split("\n"))] for t in (a, b))
    if x == y:
        return None
    start = after = 0
    while start < min(len(x), len(y)) and x[start] == y[start]:
        start += 1
    while after < min(len(x), len(y)) - start and x[-1 - after] == y[-1 - after]:
        after += 1
    return start, len(x) - after, len(y) - after


def test_edits_are_located_between_any_two_small_texts(spark):
    texts = ["".join(t) for n in range(5) for t in itertools.product("ab\n", repeat=n)]
    rows = [(a, b) for i, a in enumerate(texts) for b in texts[i % 7 :: 7]] + [("x\nx", "x"), ("a", "a\nb"), ("a\nb", "b\na"), ("a\nb", "a\n\nb")]
    df = spark.createDataFrame(rows, "a string, b string")
    out = df.select("a", "b", edited_stretch(fingerprint(F.col("a")), fingerprint(F.col("b"))).alias("s")).collect()
    wrong = [(r.a, r.b, r.s) for r in out if (r.s and tuple(r.s)) != plain_stretch(r.a, r.b)]
    assert not wrong, wrong[:3]
    assert [tuple(r.s) for r in out[-4:]] == [(1, 2, 1), (1, 1, 2), (0, 2, 2), (1, 2, 2)]


def test_one_word_more_or_less_leaves_most_runs_alike(spark):
    words = [f"word{i * i}" for i in range(400)]
    rows = [(" ".join(words), " ".join(edited)) for edited in (["new", *words], words[1:], words[:9] + ["new"] + words[9:])]
    df = spark.createDataFrame(rows, "a string, b string")
    assert all(r[0] > 0.9 for r in df.select(likeness(fingerprint(F.col("a")), fingerprint(F.col("b")))).collect())


def test_visible_text_leaves_markup_out():
    page = "<HTML><head><title>T</title></head><body><script>var a='<p>';</script><p>A &amp; <b>b</b></p><!-- no --><ul><li>x<li>y</ul>1 < 2</body>"
    assert visible_text(page) == "A & b\nx\ny\n1 < 2"


def test_records_refer_to_their_response(spark):
    schema = "record_id string, target_uri string, date string, http_headers string, payload string, payload_digest string, n long, content int"
    rows = [("<urn:uuid:1>", "http://a.example", "2024-01-01T00:00:00Z", "HTTP/1.1 200 OK\r\nServer: s\r\n", "<a href='/b'>Hé</a>", "sha1:X", 5, 1), (None,) * 8]
    out = derive_records(spark.createDataFrame(rows, schema), "n")
    text, about, *_ = out.collect()
    assert (text.warc_type, about.warc_type) == ("conversion", "metadata") and text.n == 5 and out.count() == 4
    assert text.refers_to == about.refers_to == "<urn:uuid:1>" and about.concurrent_to == text.record_id
    assert text.content == "Hé" and text.block_digest == digest("Hé".encode()) and text.source_digest == "sha1:X"
    assert "http-header: Server: s\r\n" in about.content and "outlink: /b\r\n" in about.content
    whole = out.select(record_text().alias("t")).first().t
    assert whole.startswith("WARC/1.1\r\nWARC-Type: conversion\r\n") and "Content-Length: 3\r\n\r\nHé\r\n\r\n" in whole
    assert "WARC-Source-Payload-Digest: sha1:X\r\n" in whole and "Concurrent-To" not in whole
    assert "WARC-Concurrent-To: " in out.where("warc_type = 'metadata'").select(record_text().alias("t")).first().t


def test_broken_pages_take_linear_time():
    start = time.perf_counter()
    for part in ("<title>", "<title ", "<a ", "<a href", "<script", "<!--", "</p", "<br ", "<a <b"):
        for page in (part * 100_000, part * 100_000 + ">"):
            visible_text(page), page_title(page), outlinks(page)
    assert time.perf_counter() - start < 20
    assert page_title("<title>a\n b</TITLE>") == "a b" and page_title("<title>a") is None
    assert outlinks("<a class=x href='/1?a&amp;b'>x</a><a href=/2><A HREF=\"/2\"><a name=y>") == ["/1?a&b", "/2"]
