"""Metadata and plain-text records derived from archived web responses, in WARC form.

Every response gives a ``conversion`` record with the page's visible text and a ``metadata`` record with
what is known about the response. Both name the response they refer to, and the metadata names its
conversion. Source headers and digests are carried over unchanged.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_HIDDEN = r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|head)\b[^>]*>.*?(?:</\1\s*>|\Z)"
_BREAKS = "address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul"
_TITLE, _TITLE_END = re.compile(r"<title\b[^>]*>", re.I), re.compile(r"</title", re.I)
_LINK, _TARGET = re.compile(r"<a\b[^>]*>", re.I), re.compile(r"\bhref\s*=\s*[\"']?([^\"'\s>]+)", re.I)
_HIDDEN_PART = re.compile(_HIDDEN, re.I | re.S)
_BREAK = re.compile(rf"</?(?:{_BREAKS})\b[^>]*>", re.I)
_TAG = re.compile(r"<[/!?a-zA-Z][^>]*>")
_BLANKS = re.compile(r"[^\S\n]+")
_LINES = re.compile(r" ?\n[\s]*")

RECORD = (
    "record_id string, warc_type string, refers_to string, concurrent_to string, target_uri string, date string, "
    "content_type string, block_digest string, source_digest string, content string"
)


def _closed(page: str) -> tuple[str, str]:
    """The page up to its last tag, and the rest. No tag of the first part searches for its end in vain, so time stays linear."""
    end = page.rfind(">") + 1
    return page[:end], page[end:]


def visible_text(page: str) -> str:
    """Text that a reader sees, one line for each block."""
    page = page.replace("\r", " ").replace("\n", " ") + ">"  # ends a hidden part's unfinished tag
    tagged, rest = _closed(_HIDDEN_PART.sub(" ", page).removesuffix(">"))
    text = _TAG.sub("", _BREAK.sub("\n", tagged)) + rest
    return _LINES.sub("\n", _BLANKS.sub(" ", html.unescape(text))).strip()


def page_title(page: str) -> str | None:
    """The page's title on one line."""
    page, _ = _closed(page)
    start = _TITLE.search(page)
    end = start and _TITLE_END.search(page, start.end())
    return " ".join(html.unescape(page[start.end() : end.start()]).split()) if end else None


def outlinks(page: str) -> list[str]:
    """Targets of the page's links, each once."""
    targets = (_TARGET.search(link[0]) for link in _LINK.finditer(_closed(page)[0]))
    return list(dict.fromkeys(html.unescape(t[1]) for t in targets if t))


def digest(block: bytes) -> str:
    """SHA-1 in base 32, as WARC files label it."""
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def _record_id(source: str, kind: str) -> str:
    """An id that a repeated run gives again."""
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{kind} of {source}')}>"


def _derived(record: dict) -> Iterator[dict]:
    source, page = record["record_id"] or "", record["payload"] or ""
    text = visible_text(page)
    title = page_title(page)
    conversion, metadata = (_record_id(source, k) for k in ("conversion", "metadata"))
    headers = [line for line in (record["http_headers"] or "").splitlines() if line.strip()]
    fields = [] if title is None else [("title", title)]
    fields += [("http-header", line) for line in headers]
    fields += [("text-characters", len(text)), ("text-digest", digest(text.encode("utf-8", "replace")))]
    fields += [("outlink", link) for link in outlinks(page)]
    about = "".join(f"{k}: {v}\r\n" for k, v in fields)
    shared = {"refers_to": record["record_id"], "target_uri": record["target_uri"], "date": record["date"], "source_digest": record["payload_digest"]}
    for own, kind, other, mime, content in (
        (conversion, "conversion", metadata, "text/plain; charset=utf-8", text),
        (metadata, "metadata", conversion, "application/warc-fields", about),
    ):
        yield shared | {
            "record_id": own, "warc_type": kind, "concurrent_to": other, "content_type": mime,
            "block_digest": digest(content.encode("utf-8", "replace")), "content": content,
        }


def derive_records(responses: DataFrame, id_column: str | None = None) -> DataFrame:
    """Two records for each row of ``responses``, a conversion and a metadata record.

    ``responses`` has the string columns ``record_id``, ``target_uri``, ``date``, ``http_headers``, ``payload``
    and ``payload_digest``; ``id_column`` may name a number to carry along. Any value may be null: a null
    payload gives an empty text, other nulls stay null. Repeated rows give equal records. Other columns
    are ignored.
    """
    taken = ["record_id", "target_uri", "date", "http_headers", "payload", "payload_digest"]
    source = responses.select(*([F.col(id_column).cast("long").alias("source_id")] if id_column else []), *taken)
    schema = f"source_id long, {RECORD}" if id_column else RECORD
    names = [part.split()[0] for part in schema.split(", ")]
    types = [pa.int64() if n == "source_id" else pa.string() for n in names]

    def derived(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                rows = [{"source_id": r.get("source_id")} | d for r in batch.slice(at, 256).to_pylist() for d in _derived(r)]
                yield pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], t) for n, t in zip(names, types)], names=names)

    out = source.mapInArrow(derived, schema)
    return out.withColumnRenamed("source_id", id_column) if id_column else out


def record_text(header_only: bool = False) -> Column:
    """A derived record as it stands in a WARC file, built from the columns of ``derive_records``.

    The source's digest has a field of its own, as the standard one describes the record itself. A conversion
    names no concurrent record, which the format rules out.
    """
    fields = {
        "WARC-Type": "warc_type", "WARC-Record-ID": "record_id", "WARC-Refers-To": "refers_to", "WARC-Concurrent-To": "concurrent_to",
        "WARC-Target-URI": "target_uri", "WARC-Date": "date", "WARC-Block-Digest": "block_digest",
        "WARC-Source-Payload-Digest": "source_digest", "Content-Type": "content_type",
    }
    named = {c: F.col(c).isNotNull() for c in fields.values()}
    named["concurrent_to"] &= F.col("warc_type") != "conversion"
    lines = [F.when(named[c], F.concat(F.lit(f"{k}: "), F.col(c), F.lit("\r\n"))).otherwise("") for k, c in fields.items()]
    length = F.concat(F.lit("Content-Length: "), F.octet_length("content").cast("string"), F.lit("\r\n\r\n"))
    header = F.concat(F.lit("WARC/1.1\r\n"), *lines, length)
    return header if header_only else F.concat(header, F.col("content"), F.lit("\r\n\r\n"))
