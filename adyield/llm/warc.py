"""WARC derivatives: metadata and plain-text conversion records built from response records.

Both derivatives name their source in WARC-Refers-To and keep its target address, date and payload
digest.  The metadata record lists the source's HTTP headers, the page title and its links; the
conversion record holds the visible text.  Ids are derived from the source's id, so building the
same records again gives the same ids.
"""

from __future__ import annotations

import base64
import hashlib
import html
import re
import uuid
import zlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adyield.llm.batches import column_function

RECORD_END = "\r\n\r\n"
DERIVED_TYPE = (
    "array<struct<record_type:string,record_id:string,refers_to:string,target_uri:string,date:string,content_type:string,"
    "content_length:long,block_digest:string,source_payload_digest:string,block:string,record:string>>"
)

HIDDEN = re.compile(r"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|title)\b.*?(?:</\1\s*>|\Z)", re.I | re.S)
BREAK = re.compile(r"</?(?:address|article|aside|blockquote|br|dd|div|dl|dt|fieldset|figure|footer|form|h[1-6]|header|hr|li|main|nav|ol|p|pre|section|table|td|th|tr|ul)\b[^>]*(?:>|\Z)", re.I)
TAG = re.compile(r"</?[a-z!?][^>]*(?:>|\Z)", re.I)
TITLE, TITLE_END = re.compile(r"<title\b[^>]*(?:>|\Z)", re.I), re.compile(r"</title\s*>", re.I)
LINK = re.compile(r"<a\b([^>]*)(?:>|\Z)", re.I)
HREF = re.compile(r"\bhref\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|(\S+))", re.I)
CHUNK_SIZE = re.compile(rb"[ \t]*([0-9a-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n", re.I)
PIECE = 1 << 16
CHARSET = re.compile(r"charset\s*=\s*[\"']?([\w.:-]+)", re.I)


def digest(block: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()


def parse_headers(head: bytes) -> tuple[str, list[tuple[str, str]]]:
    """The first line, and the (name, value) fields after it; folded lines continue a value."""
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    fields: list[tuple[str, str]] = []
    for line in lines:
        if line[:1] in (" ", "\t") and fields:
            fields[-1] = (fields[-1][0], fields[-1][1] + " " + line.strip())
        elif ":" in line:
            name, value = line.split(":", 1)
            fields.append((name.strip(), value.strip()))
    return first, fields


def without_chunks(body: bytes) -> bytes:
    """A chunked body in one piece, up to the first chunk that is cut off or malformed; any other body as it is."""
    parts, at = [], 0
    while size := CHUNK_SIZE.match(body, at):
        end = size.end() + int(size[1], 16)
        parts.append(body[size.end():end])
        if end == size.end():
            break
        at = end + (2 if body[end:end + 2] == b"\r\n" else 1)
    return b"".join(parts) if parts else body


def unpacked(body: bytes) -> bytes:
    """A body packed by gzip or deflate, as far as it can be unpacked; any other body as it is."""
    for window in (47, -15):  # a gzip or zlib header, then none
        out, rest = [], body
        while rest:
            packer, before = zlib.decompressobj(window), len(out)
            try:
                for i in range(0, len(rest), PIECE):
                    out.append(packer.decompress(rest[i:i + PIECE]))
                    if packer.eof:
                        break
            except zlib.error:
                break
            # More packed parts can follow one another.
            rest = packer.unused_data + rest[i + PIECE:] if packer.eof and len(out) > before else b""
        if any(out):
            return b"".join(out)
    return body


def page_title(page: str) -> str:
    start = TITLE.search(page)
    end = start and TITLE_END.search(page, start.end())
    return one_line(html.unescape(page[start.end():end.start()])) if end else ""


def link_targets(shown: str) -> list[str]:
    """The distinct targets of all links, in order."""
    found = (HREF.search(link[1]) for link in LINK.finditer(shown))
    targets = (one_line(html.unescape(href[1] or href[2] or href[3] or "")) for href in found if href)
    return [target for target in dict.fromkeys(targets) if target]


def visible_text(shown: str) -> str:
    """The text of HTML without hidden parts: a line per block, without markup."""
    text = html.unescape(TAG.sub("", BREAK.sub("\n", shown.replace("\n", " ").replace("\r", " "))))
    return "\n".join(line for line in (" ".join(part.split()) for part in text.split("\n")) if line)


def one_line(value: str) -> str:
    return " ".join(value.split())


def derive(record: bytes | None) -> list[dict]:
    """The metadata and the conversion record of one response record; none for anything else."""
    head, found, rest = (record or b"").partition(b"\r\n\r\n")
    version, fields = parse_headers(head)
    warc = {name.lower(): value for name, value in fields}
    if not found or not version.startswith("WARC/") or warc.get("warc-type") != "response" or "warc-record-id" not in warc:
        return []
    length = warc.get("content-length", "")
    block = rest[: int(length)] if length.isdigit() else rest.removesuffix(b"\r\n\r\n")
    http_head, _, body = block.partition(b"\r\n\r\n")
    status, http = parse_headers(http_head)
    coding = {n.lower(): v.lower() for n, v in http}
    if "chunked" in coding.get("transfer-encoding", ""):
        body = without_chunks(body)
    kind = next((v for n, v in http if n.lower() == "content-type"), "text/html")
    charset = CHARSET.search(kind)
    payload = warc.get("warc-payload-digest") or digest(body)
    if any(name in coding.get("content-encoding", "") for name in ("gzip", "deflate")):
        body = unpacked(body)
    try:
        page = body.decode(charset[1] if charset else "utf-8", "replace")
    except LookupError:
        page = body.decode("utf-8", "replace")
    is_html = "html" in kind.lower()
    shown = HIDDEN.sub(" ", page) if is_html else ""
    about = [("http-status", status), *((f"http-header-{n}", v) for n, v in http), ("title", page_title(page) if is_html else "")]
    about += [("outlink", link) for link in link_targets(shown)]
    blocks = {
        "metadata": ("application/warc-fields", "".join(f"{n}: {one_line(v)}\r\n" for n, v in about if v)),
        "conversion": ("text/plain; charset=utf-8", visible_text(shown) if is_html else page if kind.lower().startswith("text/") else ""),
    }
    return [_record(name, content_type, text, warc, payload) for name, (content_type, text) in blocks.items()]


def _record(name: str, content_type: str, text: str, source: dict[str, str], payload: str) -> dict:
    raw = text.encode("utf-8", "replace")
    row = {
        "record_type": name,
        "record_id": f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, source['warc-record-id'] + '#' + name)}>",
        "refers_to": source["warc-record-id"],
        "target_uri": source.get("warc-target-uri"),
        "date": source.get("warc-date"),
        "content_type": content_type,
        "content_length": len(raw),
        "block_digest": digest(raw),
        "source_payload_digest": payload,
        "block": raw.decode(),
    }
    lines = [
        "WARC/1.1", f"WARC-Type: {name}", f"WARC-Record-ID: {row['record_id']}", f"WARC-Refers-To: {row['refers_to']}",
        row["target_uri"] and f"WARC-Target-URI: {row['target_uri']}", row["date"] and f"WARC-Date: {row['date']}",
        f"WARC-Block-Digest: {row['block_digest']}", f"WARC-Source-Payload-Digest: {payload}",
        f"Content-Type: {content_type}", f"Content-Length: {len(raw)}",
    ]
    return row | {"record": "\r\n".join(filter(None, lines)) + RECORD_END + row["block"]}


def derived_records(record: Column | str) -> Column:
    """Both derivatives of a binary response record, as an array of structs.

    Null records, other record types and bytes that are no WARC record have no derivatives.
    """
    return column_function(derive, DERIVED_TYPE)(record)


def build_derivatives(responses: DataFrame, key: str) -> DataFrame:
    """A row per derived record of responses (key, record); key goes along unchanged.

    Chunked and compressed pages are unpacked first.  Repeated rows give repeated records.
    """
    return responses.select(F.col(key), F.explode(derived_records("record")).alias("_derived")).select(key, "_derived.*")


def write_records(derivatives: DataFrame, path: str) -> None:
    """Write the records as WARC files, each record closed by two line breaks."""
    derivatives.select("record").write.option("lineSep", RECORD_END).text(path)
