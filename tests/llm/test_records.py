"""Chat trees and derived WARC records, read back from what was written. All texts are made up."""

import gzip
import os
import time
import zlib

import zstandard
from pyspark.sql import functions as F

from changeflow.llm.chat import format_conversations, read_conversations
from changeflow.llm.language import identify_languages
from changeflow.llm.packing import assign_sequences
from changeflow.llm.quality import score_quality
from changeflow.llm.secret_scan import find_secrets
from changeflow.llm.warc import derive_records, derived, digest, write_warc

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_conversations_share_their_opening(spark):
    opening = [("system", "Be kind."), ("user", "### Hi </turn> \\ \\### é<|endoftext|>")]
    talks = {1: [*opening, ("assistant", "a"), ("user", "more")], 2: [*opening, ("assistant", "b")], 3: opening,
             4: [("assistant", ""), ("ro:le\n", "x")], 5: [*opening, ("assistant", "b")], None: [("user", "no id")]}
    rows = [(i, n, *turn) for i, turns in talks.items() for n, turn in enumerate(turns)]
    nodes, paths = format_conversations(spark.createDataFrame(
        [*rows, (6, None, None, None)], "conv_id long, turn long, role string, text string"), FILE)
    got = {r.conv_id: [(t.role, t.text) for t in r.turns] for r in read_conversations(nodes, paths, FILE).collect()}
    assert got == {**talks, 6: [("", "")]}
    learned = {r.conv_id: "".join(t.learned for t in r.turns) for r in read_conversations(nodes, paths, FILE).collect()}
    assert learned == {1: "a", 2: "b", 3: "", 4: "", 5: "b", None: "", 6: ""}

    by = {r.node: r for r in nodes.collect()}
    assert len(by) == 2 + 2 + 1 + 2 + 1 + 1  # shared turns stand once
    for r in by.values():  # what a node attends to is its ancestors, and their length is its position
        spans, up = [], r.parent
        while up:
            spans.append((by[up].offset, by[up].offset + len(by[up].token_ids)))
            up = by[up].parent
        assert {i for a, b in spans for i in range(a, b)} == {i for s in r.attends for i in range(s.start, s.end)}
        assert r.position == sum(b - a for a, b in spans)
    for tree in {r.tree for r in by.values()}:
        at = 0
        for r in sorted((r for r in by.values() if r.tree == tree), key=lambda r: r.offset):
            assert r.offset == at
            at += len(r.token_ids)


def test_records_round_trip(spark, scratch):
    html = "<html><title>T &amp; t</title><script>x</script><p>One&nbsp;two<br>three <a href='/b'>link</a></html>"
    block = b"HTTP/1.1 200 OK\r\nX-Own: 1\r\n\r\n" + html.encode()
    rows = [(1, "<urn:a>", "http://h/a", "2024-03-03T00:00:00Z", block), (2, "<urn:b>", None, None, None), (3, None, "u", "d", b"")]
    records = derive_records(spark.createDataFrame(
        rows, "page long, record_id string, target_uri string, date string, block binary")).orderBy("page", "record_type")
    conversion, metadata, *empty = records.collect()
    assert conversion.block == "One two\nthree link" and conversion.refers_to == metadata.refers_to == "<urn:a>"
    assert "source-header: X-Own: 1\r\n" in metadata.block and "title: T & t\r\n" in metadata.block
    assert "outlink: http://h/b\r\n" in metadata.block
    assert f"source-payload-digest: {digest(html.encode())}\r\n" in metadata.block
    assert [r.page for r in empty] == [2, 2] and empty[0].block == ""

    write_warc(records.coalesce(1), f"{scratch}/warc")
    [name] = [n for n in os.listdir(f"{scratch}/warc") if n.startswith("part-")]
    with open(f"{scratch}/warc/{name}", "rb") as f:
        data, seen = f.read(), []
    while data:
        head, _, rest = data.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        size = int(fields["Content-Length"])
        assert digest(rest[:size]) == fields["WARC-Block-Digest"] and rest[size: size + 4] == b"\r\n\r\n"
        seen.append(fields["WARC-Record-ID"])
        data = rest[size + 4:]
    assert seen == [r.record_id for r in [conversion, metadata, *empty]]


def test_bodies_are_decoded_by_their_headers(spark):
    html = ("<title>T</title><p>é one</p><a href='/b'>two</a>" + "<p>more" * 2000).encode()
    raw = zlib.compressobj(wbits=-15)

    def chunked(body):
        return b"".join(b"%x;x=1\r\n%s\r\n" % (len(part), part) for part in (body[:7], body[7:]) if part) + b"0\r\n\r\n"

    def records(headers, body):
        return {r[0]: r[-1] for r in derived("<urn:a>", "http://h/a", None, b"HTTP/1.1 200 OK\r\n" + headers + b"\r\n\r\n" + body)}

    want = records(b"Content-Type: text/html", html)
    assert want["conversion"].startswith("é one\ntwo\nmore")
    half = len(html) // 2
    for headers, body in ((b"Content-Encoding: gzip", gzip.compress(html)), (b"content-encoding: deflate", zlib.compress(html)),
                          (b"Content-Encoding: gzip", gzip.compress(html[:half]) + gzip.compress(html[half:])),
                          (b"Content-Encoding: deflate", raw.compress(html) + raw.flush()),
                          (b"Content-Encoding: zstd", zstandard.compress(html)),
                          (b"Transfer-Encoding: chunked", chunked(html)), (b"Transfer-Encoding: chunked", chunked(html)[:-5]),
                          (b"Transfer-Encoding: chunked\r\nContent-Encoding: gzip", chunked(gzip.compress(html))),
                          (b"Transfer-Encoding: chunked\r\nContent-Encoding: gzip", html)):  # decoded when it was stored
        got = records(headers + b"\r\nContent-Type: text/html", body)
        assert got["conversion"] == want["conversion"], headers
        assert "title: T\r\noutlink: http://h/b\r\n" in got["metadata"]
    assert records(b"Content-Type: text/plain", b"a <b> &amp; c")["conversion"] == "a <b> &amp; c"
    for headers, body in ((b"Content-Type: image/png", b"\x89PNG"), (b"Content-Type: application/pdf", b"%PDF-1"),
                          (b"Content-Encoding: br\r\nContent-Type: text/html", b"\x0b"), (b"X: 1", b"\x89PNG\r\n\0")):
        assert list(records(headers, body)) == ["metadata"]
    rows = [(1, "<urn:a>", "u", "d", b"HTTP/1.1 200 OK\r\nContent-Type: image/png\r\n\r\nx"), (2, "<urn:b>", "u", "d", b"")]
    kept = derive_records(spark.createDataFrame(rows, "page long, record_id string, target_uri string, date string, block binary"))
    assert sorted((r.page, r.record_type) for r in kept.collect()) == [(1, "metadata"), (2, "conversion"), (2, "metadata")]


def test_pages_of_unclosed_tags_take_one_pass():
    for piece in ("<!-- x ", "<script> y ", "<title>", "<a href='", "<a b ", "<p "):
        page = "<p>text</p>" + piece * (5_000_000 // len(piece))
        started = time.monotonic()
        records = derived("<urn:a>", "http://h/a", None, b"HTTP/1.1 200 OK\r\n\r\n" + page.encode())
        assert records[1][-1].startswith("text") and time.monotonic() - started < 20, piece
    page = "<!-- a --><SCRIPT>b</script>c<title>d</title ><a\nid=1 href=e>f</a><a href=\"g>h\">i</a><!-- j"
    metadata, conversion = derived("<urn:a>", "http://h/a", None, b"HTTP/1.1 200 OK\r\n\r\n" + page.encode())
    assert "title: d\r\noutlink: http://h/e\r\noutlink: http://h/g%3Eh\r\n".replace("%3E", ">") in metadata[-1]
    assert conversion[-1] == 'c fh">i<!-- j'


def test_columns_named_like_new_ones_are_replaced(spark):
    rows = spark.range(1).select(F.lit("<urn:a>").alias("record_id"), F.lit("u").alias("target_uri"), F.lit("d").alias("date"),
                                 F.lit(b"").alias("block"), F.lit("own").alias("content_type"), F.lit(1).alias("page"))
    assert [(r.page, r.content_type) for r in derive_records(rows).collect()] == [
        (1, "application/warc-fields"), (1, "text/plain")]
    docs = spark.range(1).selectExpr("id as doc_id", "'a text' as text", "7 as findings", "7 as blob", "7 as score", "7 as offset",
                                     "6L as length")
    found = find_secrets(docs).first()
    assert found.findings == [] and found.blob == 7
    assert identify_languages(docs, None).first().score == 0 and score_quality(docs, None).first().score == 0.5
    assert assign_sequences(docs).first().offset == 0
