"""Metadata and plain-text conversion records derived from WARC responses."""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from glucoscope.llm.text import free_name

FIELDS = "warc_type string, record_id string, refers_to string, target_uri string, headers map<string,string>, block string"
SLICE_ROWS = 64

#: Parts of a page that are not shown, and the title, by the names of their tags; "!" stands for comments.
OPENING = re.compile(r"<!--|<(script|style|noscript|template|head)\b", re.I)
CLOSING = {"!": re.compile("-->")} | {
    name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template", "head", "title")
}
TITLE = re.compile(r"<title\b[^>]*>", re.I)
TAG = re.compile(r"<(/?[a-zA-Z][a-zA-Z0-9]*|[/!?])[^>]*>")
BLOCKS = set("p div br li ul ol h1 h2 h3 h4 h5 h6 tr table article section header footer nav blockquote pre hr".split())
BLANKS = re.compile(r"[^\S\n]+")
LINE_ENDS = re.compile(r" ?\n[ \n]*")
CHUNK = re.compile(rb"([0-9a-fA-F]{1,8})[^\r\n]{0,200}\r\n")
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.-]+)", re.I)


def _shown(page: str) -> str:
    """The page without hidden parts. One that is never closed is kept, and its end is looked for once only."""
    parts, kept, at, open_ended = [], 0, 0, set()
    while found := OPENING.search(page, at):
        kind, at = (found[1] or "!").lower(), found.end()
        end = None if kind in open_ended else CLOSING[kind].search(page, at)
        if end:
            parts.append(page[kept : found.start()])
            kept = at = end.end()
        else:
            open_ended.add(kind)
    return " ".join([*parts, page[kept:]])


def plain_text(page: str) -> str:
    """Visible text of an HTML page: a line for each block, entities resolved, white space folded."""
    page = _shown(page)
    last = page.rfind(">") + 1
    shown = TAG.sub(lambda tag: "\n" if tag[1].lstrip("/").lower() in BLOCKS else "", page[:last]) + page[last:]
    return LINE_ENDS.sub("\n", BLANKS.sub(" ", html.unescape(shown))).strip()


def _title(page: str) -> str | None:
    start = TITLE.search(page, 0, page.rfind(">") + 1)
    end = start and CLOSING["title"].search(page, start.end())
    return " ".join(html.unescape(page[start.end() : end.start()]).split()) if end else None


def _headers(lines: str) -> dict[str, str]:
    """Header fields by name as written; values of repeated names are joined by a comma."""
    found: dict[str, str] = {}
    for line in lines.split("\r\n"):
        name, colon, value = line.partition(":")
        if colon:
            name = next((known for known in found if known.lower() == name.strip().lower()), name.strip())
            found[name] = f"{found[name]}, {value.strip()}" if name in found else value.strip()
    return found


def _get(headers: dict[str, str], name: str) -> str | None:
    return next((value for key, value in headers.items() if key.lower() == name.lower()), None)


def _digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def _agrees(digest: str, data: bytes) -> bool:
    """Whether a SHA-1 digest, in base 32 or hexadecimal, is that of the data."""
    value = hashlib.sha1(data)
    return digest.partition(":")[2].lower() in (base64.b32encode(value.digest()).decode().lower(), value.hexdigest())


def _joined(payload: bytes) -> bytes:
    """The data of a chunked payload; one whose chunks are joined already stays as it is."""
    parts, at = [], 0
    while size := CHUNK.match(payload, at):
        length = int(size[1], 16)
        if not length:
            return b"".join(parts)
        parts.append(payload[size.end() : size.end() + length])
        at = size.end() + length + 2
    return b"".join(parts) if parts else payload


def _body(payload: bytes, encoding: str | None, transfer: str | None) -> bytes:
    """The payload without its chunks and its gzip or deflate coding, of which all members are read.

    Data that cannot be inflated stays as it is; after a readable member, it is left out.
    """
    if transfer and "chunked" in transfer.lower():
        payload = _joined(payload)
    if (encoding or "").lower() not in ("gzip", "x-gzip", "deflate"):
        return payload
    parts, rest = [], payload
    while rest:
        member = zlib.decompressobj(47)
        try:
            parts.append(member.decompress(rest))
        except zlib.error:
            break
        rest = member.unused_data
    return b"".join(parts) if parts else payload


def derivatives(record: bytes | None) -> list[dict]:
    """The metadata and the conversion record of one WARC response.

    Both refer to the response's record id and carry its target, date and digest. The metadata block lists
    the HTTP status and headers, the source's digests, whether the payload digest holds, the page's title
    and the id of the conversion. A null record, one that is no response or one without an id or an HTTP
    part gives a single row of type ``unreadable``.
    """
    head, _, block = (record or b"").partition(b"\r\n\r\n")
    source = _headers(head.decode("utf-8", "replace"))
    source_id, target = _get(source, "WARC-Record-ID"), _get(source, "WARC-Target-URI")
    if (_get(source, "WARC-Type") or "").lower() != "response" or not source_id or not block.startswith(b"HTTP/"):
        return [{"warc_type": "unreadable", "record_id": None, "refers_to": source_id, "target_uri": target,
                 "headers": list(source.items()), "block": None}]
    length = _get(source, "Content-Length") or ""
    block = block[: int(length)] if length.isdigit() else block.removesuffix(b"\r\n\r\n")
    http_head, _, payload = block.partition(b"\r\n\r\n")
    status, _, lines = http_head.decode("utf-8", "replace").partition("\r\n")
    http = _headers(lines)
    body = _body(payload, _get(http, "Content-Encoding"), _get(http, "Transfer-Encoding"))
    named = CHARSET.search(_get(http, "Content-Type") or "") or CHARSET.search(body[:2048].decode("latin-1"))
    try:
        page = body.decode(named[1] if named else "utf-8", "replace")
    except LookupError:
        page = body.decode("utf-8", "replace")
    text = plain_text(page)
    ids = {kind: f"<{uuid.uuid5(uuid.NAMESPACE_URL, kind + source_id).urn}>" for kind in ("metadata", "conversion")}
    title = _title(page)
    payload_digest = _get(source, "WARC-Payload-Digest")
    fields = [("http-status", status.partition(" ")[2]), *((f"http-header-{name.lower()}", value) for name, value in http.items())]
    fields += [(f"source-{name.lower()}", value) for name, value in source.items() if name.lower().endswith("-digest")]
    if payload_digest:
        fields.append(("payload-digest-holds", str(_agrees(payload_digest, payload)).lower()))
    if title is not None:
        fields.append(("title", title))
    fields.append(("conversion-record-id", ids["conversion"]))
    blocks = {
        "metadata": ("application/warc-fields", "".join(f"{name}: {value}\r\n" for name, value in fields)),
        "conversion": ("text/plain; charset=utf-8", text),
    }
    out = []
    for kind, (content_type, content) in blocks.items():
        data = content.encode("utf-8", "replace")
        headers = [("WARC-Type", kind), ("WARC-Record-ID", ids[kind]), ("WARC-Refers-To", source_id)]
        headers += [(name, value) for name in ("WARC-Target-URI", "WARC-Date") if (value := _get(source, name))]
        headers += [("WARC-Block-Digest", _digest(data)), ("Content-Type", content_type), ("Content-Length", str(len(data)))]
        out.append({"warc_type": kind, "record_id": ids[kind], "refers_to": source_id, "target_uri": target,
                    "headers": headers, "block": data.decode()})
    return out


def derive_records(responses: DataFrame, record: str = "record") -> DataFrame:
    """Derived records for a column of whole WARC response records (bytes).

    Other columns are repeated on each derived row; those named like a derived column are replaced.
    """
    added = T.StructType.fromDDL(FIELDS)
    kept = [f for f in responses.schema if f.name.lower() not in {*(a.name for a in added), record.lower()}]
    arrow = pa.list_(pa.struct([
        ("warc_type", pa.string()), ("record_id", pa.string()), ("refers_to", pa.string()), ("target_uri", pa.string()),
        ("headers", pa.map_(pa.string(), pa.string())), ("block", pa.string()),
    ]))

    whole = free_name([f.name for f in kept], "_record")

    def derive(batches):
        for batch in batches:
            for low in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(low, SLICE_ROWS)
                made = pa.array([derivatives(x.as_py()) for x in part.column(whole)], arrow)
                rows = part.drop_columns([whole]).take(made.value_parent_indices()) if kept else None
                columns = made.flatten().flatten()
                yield pa.RecordBatch.from_arrays(
                    [*(rows.columns if rows else []), *columns], names=[*(f.name for f in kept), *added.names]
                )

    source = responses.select(*(f"`{f.name}`" for f in kept), responses[record].alias(whole))
    return source.mapInArrow(derive, T.StructType([*kept, *added]))


def record_bytes(derived: DataFrame) -> DataFrame:
    """``derived`` with ``record``, the complete WARC record of each row, ready to be written; null if unreadable."""
    lines = F.transform(F.map_entries("headers"), lambda x: F.concat(x["key"], F.lit(": "), x["value"]))
    whole = F.concat(F.lit("WARC/1.1\r\n"), F.concat_ws("\r\n", lines), F.lit("\r\n\r\n"), F.col("block"), F.lit("\r\n\r\n"))
    return derived.withColumn("record", F.when(F.col("block").isNotNull(), F.encode(whole, "UTF-8")))
