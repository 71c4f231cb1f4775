"""WARC derivatives: metadata and plain-text records of archived web responses.

Each response record gives two new ones. The conversion record holds the
page's text. The metadata record holds the HTTP headers of the source, the
digest of its payload and what was found out about the page. Both name the
response in WARC-Refers-To and keep its target URI and date, and each names
the other in WARC-Concurrent-To. Ids are derived from the source's id, so a
second run, or a task that is repeated after a loss, gives the same records.

Defined results for odd rows: what is not a WARC response record (null and
cut-off records too) gives one row of type ``invalid`` without a record. An
empty body converts to an empty text. Chunked and compressed bodies are decoded first, a
damaged one as far as it goes; one in an unknown encoding has no text, and its metadata says so. Repeated rows give repeated records.
Only the key columns of the input are returned, so other columns can't clash.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, functions as F

#: What ends a line of text when its tag begins or ends.
BLOCKS = frozenset("address article aside blockquote br dd div dl dt fieldset figure footer form h1 h2 h3"
                   " h4 h5 h6 header hr li main nav ol p pre section table td th title tr ul".split())

# Comments, scripts and styles with their content, and single tags. What is
# never closed runs to the end of the page, so the page is read only once.
TAG = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style)\b.*?(?:</\1\s*>|\Z)|</?([a-z][a-z0-9]*)[^>]*(?:>|\Z)|<![^>]*>",
                 re.I | re.S)
CHARSET = re.compile(rb"""charset\s*=\s*["']?([A-Za-z0-9_:.-]+)""", re.I)
RESULT = "type string, record_id string, refers_to string, target_uri string, digest string, record string"


def html_text(page: str) -> str:
    """The text of a page, one line for each block that has any."""
    plain = TAG.sub(lambda tag: "\n" if (tag[2] or "").lower() in BLOCKS else "", page)
    lines = (" ".join(line.split()) for line in html.unescape(plain).split("\n"))
    return "\n".join(line for line in lines if line)


def header_fields(block: bytes) -> tuple[str, list[tuple[str, str]]]:
    """First line and fields of a header; continued lines are joined."""
    first, *lines = re.sub(rb"\r?\n[ \t]+", b" ", block).decode("utf-8", "replace").splitlines() or [""]
    fields = (line.partition(":") for line in lines if ":" in line)
    return first, [(name.strip(), value.strip()) for name, _, value in fields]


def digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def decode(body: bytes, content_type: str) -> str:
    """By the charset of the header, else of the page's first kilobyte, else UTF-8."""
    named = CHARSET.search(content_type.encode()) or CHARSET.search(body[:1024])
    try:
        return body.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def joined_chunks(body: bytes) -> bytes:
    """The content of a chunked body; archives that have joined the chunks already keep the header."""
    parts, at = [], 0
    while size := re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r\n").match(body, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(body[size.end():size.end() + length])
        at = size.end() + length + 2
    return b"".join(parts) if parts else body


def inflated(body: bytes, window: int) -> bytes:
    """All streams of a compressed body, as far as they are whole."""
    parts = []
    while body:
        stream = zlib.decompressobj(window)
        try:
            for at in range(0, len(body), 1 << 14):
                parts.append(stream.decompress(body[at:at + (1 << 14)]))
                if stream.eof:
                    break
        except zlib.error:
            break
        body = stream.unused_data + body[at + (1 << 14):] if stream.eof else b""
    return b"".join(parts)


def unzstd(body: bytes) -> bytes:
    stream, parts = zstandard.ZstdDecompressor().decompressobj(), []
    try:
        for at in range(0, len(body), 1 << 14):
            parts.append(stream.decompress(body[at:at + (1 << 14)]))
    except zstandard.ZstdError:
        pass
    return b"".join(parts)


def decoded_body(body: bytes, http: list[tuple[str, str]]) -> bytes | None:
    """The body without its transfer and content encodings; None if one of them is unknown."""
    coded = lambda field: [part.strip().lower() for name, value in http if name.lower() == field
                           for part in value.split(",")]
    for encoding in [*reversed(coded("transfer-encoding")), *reversed(coded("content-encoding"))]:
        if encoding == "chunked":
            body = joined_chunks(body)
        elif encoding in ("gzip", "x-gzip"):
            body = inflated(body, 31) if body[:2] == b"\x1f\x8b" else body  # else stored decoded
        elif encoding == "deflate":
            body = inflated(body, 15) or inflated(body, -15)
        elif encoding == "zstd":
            body = unzstd(body)
        elif encoding not in ("", "identity"):
            return None
    return body


def warc_record(fields: dict[str, str], content: str) -> str:
    data = content.encode()
    fields = fields | {"WARC-Block-Digest": digest(data), "Content-Length": str(len(data))}
    return "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n" + content


def derivatives(record: bytes | None) -> Iterator[tuple]:
    """The rows of RESULT for one response record."""
    head, _, block = (record or b"").partition(b"\r\n\r\n")
    version, fields = header_fields(head)
    source = {name.lower(): value for name, value in fields}
    length = source.get("content-length", "")
    if not version.startswith("WARC/") or source.get("warc-type") != "response" \
            or "warc-record-id" not in source or not length.isdecimal() or len(block) < int(length):
        yield ("invalid", None, source.get("warc-record-id"), source.get("warc-target-uri"), None, None)
        return
    head, _, body = block[:int(length)].partition(b"\r\n\r\n")
    status, http = header_fields(head)
    kind = next((value for name, value in http if name.lower() == "content-type"), "")
    plain = decoded_body(body, http)
    page = decode(plain or b"", kind)
    text = html_text(page) if "html" in kind.lower() or not kind else page
    title = re.search(r"<title[^>]*>([^<]*)", page, re.I)
    about = [("http-status", status), *((f"http-{name.lower()}", value) for name, value in http),
             ("source-payload-digest", source.get("warc-payload-digest") or digest(body)),
             ("title", " ".join(html.unescape(title[1]).split()) if title else ""),
             ("text-characters", str(len(text))), *([("undecoded", "true")] if plain is None else [])]
    name = lambda part: f"<{uuid.uuid5(uuid.NAMESPACE_URL, source['warc-record-id'] + part).urn}>"
    for part, other, mime, content in (
            ("conversion", "metadata", "text/plain; charset=utf-8", text),
            ("metadata", "conversion", "application/warc-fields",
             "".join(f"{key}: {value}\r\n" for key, value in about))):
        kept = {"WARC-Target-URI": source.get("warc-target-uri"), "WARC-Date": source.get("warc-date")}
        yield (part, name(part), source["warc-record-id"], source.get("warc-target-uri"),
               digest(content.encode()), warc_record({
                   "WARC-Type": part, "WARC-Record-ID": name(part),
                   "WARC-Refers-To": source["warc-record-id"], "WARC-Concurrent-To": name(other),
                   **{key: value for key, value in kept.items() if value}, "Content-Type": mime}, content))


def build_derivatives(responses: DataFrame, keys: tuple[str, ...] = (), record: str = "record") -> DataFrame:
    """The key columns with ``type, record_id, refers_to, target_uri, digest, record``."""
    @F.pandas_udf(f"array<struct<{RESULT.replace(' string', ': string')}>>")
    def build(records: pd.Series) -> pd.Series:
        names = [field.split()[0] for field in RESULT.split(", ")]
        return pd.Series([[dict(zip(names, row)) for row in derivatives(r)] for r in records])

    return (responses.select(*keys, F.explode(build(F.col(record).cast("binary"))).alias("_made"))
            .select(*keys, "_made.*"))


def write_records(made: DataFrame, path: str) -> None:
    """Write the records as compressed WARC files; each record ends with two empty lines."""
    (made.where("record is not null").select("record")
     .write.option("lineSep", "\r\n\r\n").option("compression", "gzip").text(path))
