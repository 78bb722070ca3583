"""Derivatives of WARC response records: linked metadata and plain-text conversion records.

For every archived HTTP response two new records are built. The conversion record holds the page's
text; the metadata record holds what the server said about the page. Both name the response in
WARC-Refers-To and keep its target, date and payload digest, so that each can be traced back.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import html
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rewardledger.llm.workers import prepare_workers

COLUMNS = ("warc_type string, record_id string, refers_to string, target_uri string, date string, "
           "source_payload_digest string, block_digest string, content string, record binary, error string")
_SCHEMA = pa.schema([(n, pa.binary() if t == "binary" else pa.string()) for n, t in (c.split() for c in COLUMNS.split(", "))])

_MARKUP = re.compile(r"<(?:(!--)|/?([a-z][a-z0-9]*)|[/!?])", re.I)
_ENDS = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template", "svg", "head")}
_TITLE, _TITLE_END, _BODY = re.compile(r"<title\b", re.I), re.compile("</title", re.I), re.compile(rb"<body\b", re.I)
_BREAKS = frozenset("p div br li ul ol tr table h1 h2 h3 h4 h5 h6 section article header footer nav blockquote pre form title".split())
_TEXT_TYPE = re.compile(r"text/|application/([\w.-]+\+)?(xml|json|javascript)\b", re.I)
_CHUNK = re.compile(rb"([0-9a-f]{1,16})[ \t]*(?:;[^\r\n]*)?\r?\n", re.I)
_CHARSET = re.compile(rb"charset=[\"']?([\w.:-]+)", re.I)


class MalformedRecord(ValueError):
    """The bytes aren't a WARC response record, or its payload can't be decoded."""


def parse_headers(block: bytes) -> list[tuple[str, str]]:
    """Header fields in order; a line that begins with a blank continues the one before."""
    fields: list[tuple[str, str]] = []
    for line in block.decode("utf-8", "replace").split("\n"):
        line = line.rstrip("\r")
        if line[:1] in (" ", "\t") and fields:
            fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
        elif ":" in line:
            name, value = line.split(":", 1)
            fields.append((name.strip(), value.strip()))
    return fields


def first(fields: list[tuple[str, str]], name: str, default: str = "") -> str:
    return next((v for k, v in fields if k.lower() == name.lower()), default)


def split_block(data: bytes) -> tuple[bytes, bytes]:
    """Headers and what follows the first empty line."""
    found = re.search(rb"\r?\n\r?\n", data)
    return (data[:found.start()], data[found.end():]) if found else (data, b"")


def joined_chunks(body: bytes) -> bytes:
    """The payload without the sizes between its chunks; of a payload cut short, what is there.

    Some crawlers join the chunks but keep the header, so a body that doesn't begin with a chunk is
    returned as it is.
    """
    parts, at = [], 0
    while at < len(body):
        size = _CHUNK.match(body, at)
        end = size.end() + int(size[1], 16) if size else at
        if size and end == size.end():
            break
        if not size or body[end:end + 2] not in (b"\r\n", b"\r", b""):
            if not parts:
                return body
            if not size and b"\n" not in body[at:]:
                break
            raise MalformedRecord("bad chunked payload")
        parts.append(body[size.end():end])
        at = end + 2
    return b"".join(parts)


def undo_coding(coding: str, body: bytes) -> bytes:
    """The payload before one content coding was applied; some servers send deflate without its header."""
    try:
        if coding in ("gzip", "x-gzip"):
            return gzip.decompress(body)
        if coding == "deflate":
            try:
                return zlib.decompress(body)
            except zlib.error:
                return zlib.decompress(body, -zlib.MAX_WBITS)
    except (OSError, EOFError, zlib.error) as e:
        raise MalformedRecord(f"bad {coding} payload") from e
    if coding not in ("", "identity"):
        raise MalformedRecord(f"unknown content coding {coding}")
    return body


def decoded_body(fields: list[tuple[str, str]], body: bytes) -> str:
    """The payload as text: chunks joined, content coding undone, then the declared or found character set."""
    if "chunked" in first(fields, "Transfer-Encoding").lower():
        body = joined_chunks(body)
    kind = first(fields, "Content-Type")
    if kind and not _TEXT_TYPE.match(kind):
        raise MalformedRecord(f"no text in a payload of type {kind.split(';')[0].strip()}")
    for coding in reversed(first(fields, "Content-Encoding").lower().split(",")):
        body = undo_coding(coding.strip(), body)
    # A page names its character set before its body begins.
    head = _BODY.search(body)
    named = _CHARSET.search(kind.encode()) or _CHARSET.search(body, 0, head.start() if head else len(body))
    try:
        return body.decode(named[1].decode() if named else "utf-8", "replace")
    except LookupError:
        return body.decode("utf-8", "replace")


def page_text(page: str) -> str:
    """The visible text of an HTML page, a line for each block, blank lines left out.

    The page is read once from front to back. What isn't closed is looked for once only: an open comment
    hides the rest, an element that is never closed hides nothing, and a tag without an end is text.
    """
    parts, at, unclosed = [], 0, set()
    while found := _MARKUP.search(page, at):
        parts.append(page[at:found.start()])
        name = (found[2] or "").lower()
        closing = None
        if found[1]:
            end = page.find("-->", found.end())
            at = end + 3 if end >= 0 else len(page)
            parts.append(" ")
            continue
        if name in _ENDS and page[found.start() + 1] != "/" and name not in unclosed:
            closing = _ENDS[name].search(page, found.end())
            if not closing:
                unclosed.add(name)
        end = closing.end() if closing else page.find(">", found.end()) + 1
        if not end:
            at = found.start()
            break
        parts.append(" " if closing else "\n" if name in _BREAKS else "")
        at = end
    parts.append(page[at:])
    lines = (" ".join(line.split()) for line in html.unescape("".join(parts)).split("\n"))
    return "\n".join(line for line in lines if line)


def page_title(page: str) -> str:
    """The text of the page's first title, empty if it has none or it isn't closed."""
    opened = _TITLE.search(page)
    start = page.find(">", opened.end()) + 1 if opened else 0
    closed = _TITLE_END.search(page, start) if start else None
    return " ".join(html.unescape(page[start:closed.start()]).split()) if closed else ""


def digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def write_record(warc_type: str, source_id: str, source: list[tuple[str, str]], content_type: str, block: bytes) -> dict:
    """A record that refers to ``source_id``. Its id follows from the source and the type, so a task
    that runs again writes the same record."""
    record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {warc_type}')}>"
    kept = [(n, first(source, n)) for n in ("WARC-Target-URI", "WARC-Date", "WARC-Warcinfo-ID", "WARC-IP-Address")]
    kept.append(("WARC-Refers-To-Payload-Digest", first(source, "WARC-Payload-Digest")))
    fields = [("WARC-Type", warc_type), ("WARC-Record-ID", record_id), ("WARC-Refers-To", source_id),
              *((n, v) for n, v in kept if v), ("WARC-Block-Digest", digest(block)), ("Content-Type", content_type),
              ("Content-Length", str(len(block)))]
    head = "WARC/1.0\r\n" + "".join(f"{n}: {v}\r\n" for n, v in fields) + "\r\n"
    return {"warc_type": warc_type, "record_id": record_id, "refers_to": source_id, "target_uri": first(source, "WARC-Target-URI"),
            "date": first(source, "WARC-Date"), "source_payload_digest": first(source, "WARC-Payload-Digest"),
            "block_digest": digest(block), "content": block.decode("utf-8"), "record": head.encode() + block + b"\r\n\r\n", "error": None}


def derive(record: bytes) -> list[dict]:
    """The metadata and the conversion record of one response record.

    If the payload isn't text or can't be decoded, an error takes the place of the conversion record.
    """
    head, rest = split_block(record)
    source = parse_headers(head)
    source_id = first(source, "WARC-Record-ID")
    if not head.startswith(b"WARC/") or first(source, "WARC-Type") != "response" or not source_id:
        raise MalformedRecord("not a response record")
    length = first(source, "Content-Length")
    if not length.isdigit() or int(length) > len(rest):
        raise MalformedRecord("truncated block")
    http, body = split_block(rest[:int(length)])
    status, _, http_fields = http.partition(b"\n")
    sent = parse_headers(http_fields)
    try:
        page, error = decoded_body(sent, body), None
    except MalformedRecord as e:
        page, error = "", str(e)
    facts = [("sourcePayloadDigest", first(source, "WARC-Payload-Digest")), ("sourceBlockDigest", first(source, "WARC-Block-Digest")),
             ("httpStatusLine", status.decode("latin-1").strip()), *((f"httpHeader-{n}", v) for n, v in sent),
             ("title", page_title(page))]
    metadata = "".join(f"{n}: {v}\r\n" for n, v in facts if v).encode()
    described = write_record("metadata", source_id, source, "application/warc-fields", metadata)
    if error:
        return [described, {"warc_type": "error", "refers_to": source_id, "error": error}]
    plain = first(sent, "Content-Type").lower().startswith("text/plain")
    return [described,
            write_record("conversion", source_id, source, "text/plain; charset=utf-8", (page if plain else page_text(page)).encode("utf-8", "replace"))]


def build_derivatives(responses: DataFrame, id_col: str, record_col: str = "record") -> DataFrame:
    """Two rows for each response record, with ``id_col`` of its row: the metadata record first.

    ``record`` is a complete WARC record, ready to be appended to a file. Bytes that aren't a response
    record, NULL included, give one row of type ``error`` that says why; so does a payload that can't be
    decoded, after its metadata record. Other columns are left out.
    """
    prepare_workers(responses.sparkSession)
    kind = responses.select(id_col).schema[0].dataType.simpleString()

    def run(batches):
        for batch in batches:
            ids, rows, owners = batch.column(0), [], []
            for i, record in enumerate(batch.column(1).to_pylist()):
                try:
                    found = derive(record or b"")
                except MalformedRecord as e:
                    found = [{"warc_type": "error", "error": str(e)}]
                rows += found
                owners += [i] * len(found)
            table = pa.RecordBatch.from_pylist(rows, schema=_SCHEMA)
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(owners, pa.int64())), *table.columns], [id_col, *_SCHEMA.names])

    return responses.select(F.col(id_col), F.col(record_col).cast("binary")).mapInArrow(run, f"`{id_col}` {kind}, {COLUMNS}")
