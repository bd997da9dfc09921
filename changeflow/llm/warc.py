"""Derived WARC records: for each web response a metadata record and, if it is text, a plain-text conversion record.

Both name the response they refer to, keep its target and date, and carry digests of their own
block.  The metadata record (``application/warc-fields``) keeps the response's HTTP status and
headers, its payload digest, and what extraction found: title, character set and link targets.

Chunks and gzip, deflate and zstd codings are undone first.  Bodies in other codings (Brotli) can't be
read; like images and other binary types they get the metadata record alone, without extracted fields.
"""

from __future__ import annotations

import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from functools import partial
from hashlib import sha1
from html import unescape
from urllib.parse import urljoin
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HIDDEN = re.compile(r"<!--|<(script|style|noscript|template|title)\b", re.IGNORECASE)
_ENDS = {kind: re.compile(rf"</{kind}\s*>" if kind else "-->", re.IGNORECASE)
         for kind in ("", "script", "style", "noscript", "template", "title")}
_BREAK = re.compile(r"<(?:/?(?:p|div|br|hr|li|ul|ol|tr|table|h[1-6]|section|article|header|footer|nav|main|pre"
                    r"|blockquote|dt|dd|dl|form|body|head|html)\b[^>]*|!doctype[^>]*)>", re.IGNORECASE)
_TAG = re.compile(r"</?[a-zA-Z][^>]*>")
_SPACES = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n[ \n]*")
_TITLE = re.compile(r"<title\b[^>]*>", re.IGNORECASE)
_LINK = re.compile(r"<a\b[^>]*>", re.IGNORECASE)
_TARGET = re.compile(r"\shref\s*=\s*", re.IGNORECASE)
_VALUE = re.compile(r"""(?:"([^"]*)"|'([^']*)'|([^\s>"']+))""")
_CHARSET = re.compile(rb"""charset\s*=\s*["']?([\w.:-]+)""", re.IGNORECASE)
_CHUNK = re.compile(rb"(?:\r\n)?([0-9a-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r\n", re.IGNORECASE)
_CHUNK_CUT = re.compile(rb"[\r\n0-9a-f]*", re.IGNORECASE)
_MARKUP = re.compile(r"text/html|text/xml|application/xml|application/[\w.-]+\+xml")
_TEXT = re.compile(r"text/.+|application/(?:[\w.-]+\+)?json|application/(?:x-)?(?:javascript|ecmascript)")
_UNREADABLE = {"br", "compress", "x-compress", "dcb", "dcz"}

RECORD = ("record_type string, record_id string, refers_to string, target_uri string, date string, "
          "content_type string, block_digest string, block string")


def digest(block: bytes) -> str:
    return "sha1:" + b32encode(sha1(block).digest()).decode()


def _shown(html: str) -> str:
    """``html`` with a space for each comment, script and the like; one that never ends stays."""
    parts, at, endless = [], 0, set()
    while start := _HIDDEN.search(html, at):
        kind = (start[1] or "").lower()
        end = None if kind in endless else _ENDS[kind].search(html, start.end())
        if end is None:  # there is none behind later ones either, so it isn't looked for again
            endless.add(kind)
        parts += [html[at: start.start()], " "] if end else [html[at: start.end()]]
        at = (end or start).end()
    return "".join([*parts, html[at:]])


def _tagged(html: str) -> str:
    """``html`` up to the end of its last tag: behind it every opened tag would be searched to the end."""
    return html[: html.rfind(">") + 1]


def plain_text(html: str) -> str:
    """Visible text, a line for each block of the page, with character references resolved."""
    html = _shown(html)
    tags = _tagged(html)
    text = _TAG.sub("", _BREAK.sub("\n", tags)) + html[len(tags):]
    return _LINES.sub("\n", _SPACES.sub(" ", unescape(text))).strip()


def _unchunked(body: bytes) -> bytes:
    """The data of all chunks, also of a body that was cut off; a body that is not in chunks stays as it is."""
    parts, at = [], 0
    while chunk := _CHUNK.match(body, at):
        at = chunk.end() + int(chunk[1], 16)
        if at == chunk.end():
            return b"".join(parts)
        parts.append(body[chunk.end(): at])
    return b"".join(parts) if parts and _CHUNK_CUT.fullmatch(body, min(at, len(body))) else body


def _unpacked(body: bytes, coding: str) -> bytes:
    """``body`` without a coding, up to the first damage; a body that does not have the coding stays as it is."""
    if coding in ("gzip", "x-gzip") and body.startswith(b"\x1f\x8b"):
        start = partial(zlib.decompressobj, 31)
    elif coding == "deflate":  # with or without the zlib header
        start = partial(zlib.decompressobj, 15 if body[:1] == b"\x78" and int.from_bytes(body[:2]) % 31 == 0 else -15)
    elif coding == "zstd" and body.startswith(b"\x28\xb5\x2f\xfd"):
        start = zstandard.ZstdDecompressor().decompressobj
    else:
        return body
    parts, at, member = [], 0, start()
    try:
        while at < len(body):
            parts.append(member.decompress(body[at: at + 4096]))
            at += 4096
            if member.eof:  # another member may follow
                at = min(at, len(body)) - len(member.unused_data)
                member = start()
    except (zlib.error, zstandard.ZstdError):
        pass
    return b"".join(parts) or body


def _content(headers: list[str], body: bytes) -> tuple[bytes | None, bool]:
    """The text of a body as bytes, None if it is no text or can't be read, and whether it is markup."""
    values: dict[str, list[str]] = {}
    for header in headers:
        name, _, value = header.partition(":")
        values.setdefault(name.strip().lower(), []).append(value.strip().lower())
    transfer, content = ([c.strip() for c in ",".join(values.get(name, [])).split(",")]
                         for name in ("transfer-encoding", "content-encoding"))
    for coding in reversed(content + transfer):
        if coding in _UNREADABLE:
            return None, False
        body = _unchunked(body) if coding == "chunked" else _unpacked(body, coding)
    kind = values.get("content-type", [""])[-1].partition(";")[0].strip()
    if not kind:
        binary = body.startswith(b"%PDF-") or b"\0" in body[:1024]
        return None if binary else body, True
    markup = bool(_MARKUP.fullmatch(kind))
    return body if markup or _TEXT.fullmatch(kind) else None, markup


def _title(html: str) -> str:
    start = _TITLE.search(_tagged(html))
    end = start and _ENDS["title"].search(html, start.end())
    return " ".join(unescape(html[start.end(): end.start()]).split()) if end else ""


def _links(html: str) -> Iterator[str]:
    for tag in _LINK.finditer(_tagged(html)):
        start = _TARGET.search(html, tag.start(), tag.end())
        value = start and _VALUE.match(html, start.end())
        if value:
            yield value[1] or value[2] or value[3] or ""


def derived(record_id: str, uri: str | None, date: str | None, block: bytes | None) -> list[tuple]:
    """The metadata record and, of text, the conversion record of one response, whose block is a whole HTTP message."""
    head, _, body = (block or b"").partition(b"\r\n\r\n")
    status, *headers = head.decode("latin-1").split("\r\n")
    fields = [("source-status", status), *(("source-header", h) for h in headers),
              ("source-payload-digest", digest(body))]
    content, markup = _content(headers, body)
    texts = []
    if content is not None:
        declared = _CHARSET.search(head) or _CHARSET.search(content[:1024])
        charset = declared[1].decode("latin-1").lower() if declared else "utf-8"
        try:
            text = content.decode(charset, "replace")
        except LookupError:
            charset, text = "utf-8", content.decode("utf-8", "replace")
        fields += [("charset", charset), ("title", _title(text) if markup else "")]
        for link in _links(text) if markup else []:
            try:
                target = urljoin(uri or "", unescape(link).strip())
            except ValueError:  # not an address
                continue
            fields.append(("outlink", " ".join(target.split())))
        texts = [("conversion", "text/plain", plain_text(text) if markup else text)]
    metadata = "".join(f"{k}: {v}\r\n" for k, v in fields)
    return [(kind, f"<urn:uuid:{uuid5(NAMESPACE_URL, f'{kind} {record_id}')}>", record_id, uri, date, content_type,
             digest(text.encode("utf-8", "replace")), text)
            for kind, content_type, text in (("metadata", "application/warc-fields", metadata), *texts)]


def derive_records(responses: DataFrame) -> DataFrame:
    """The records of each row of ``responses`` (two, or one if it is no text), after its other columns.

    ``responses`` has ``record_id``, ``target_uri``, ``date`` and ``block`` (binary, the HTTP message).
    NULL and empty blocks give records with empty text.  A row without ``record_id`` can't be
    referred to and gives none.  Columns named like those of the records are replaced.
    """
    names = ["record_id", "target_uri", "date", "block"]
    kinds = [f.split()[0] for f in RECORD.split(", ")]
    keep = [c for c in responses.columns if c not in {*names, *kinds}]

    def derive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                found = [derived(*row) for row in zip(*(c.to_pylist() for c in part.columns[-4:]))]
                records = [r for own in found for r in own]
                rows = pa.array([i for i, own in enumerate(found) for _ in own], pa.int32())
                columns = zip(*records) if records else [[]] * len(kinds)
                yield pa.RecordBatch.from_arrays([*(c.take(rows) for c in part.columns[:-4]),
                                                  *(pa.array(c, pa.string()) for c in columns)], names=[*keep, *kinds])

    schema = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in responses.select(*keep).schema)
    return responses.where("record_id is not null").select(*keep, *names).mapInArrow(derive, schema + RECORD)


def serialized(version: str = "WARC/1.1") -> Column:
    """A record's header and block, as they stand in a file, without the closing blank lines."""
    fields = {"WARC-Type": "record_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to",
              "WARC-Target-URI": "target_uri", "WARC-Date": "date", "WARC-Block-Digest": "block_digest",
              "Content-Type": "content_type"}
    lines = [F.concat(F.lit(f"{name}: "), column) for name, column in fields.items()]  # NULL fields are left out
    length = F.concat(F.lit("Content-Length: "), F.octet_length("block").cast("string"))
    return F.concat(F.concat_ws("\r\n", F.lit(version), *lines, length), F.lit("\r\n\r\n"), F.col("block"))


def write_warc(records: DataFrame, path: str) -> None:
    """Write records to new WARC files below ``path``, one file per partition."""
    records.select(serialized().alias("value")).write.option("lineSep", "\r\n\r\n").text(path)
