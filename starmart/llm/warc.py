"""Derived WARC records: a metadata and a plain-text conversion record for each response."""

from __future__ import annotations

import base64
import hashlib
import uuid

from pyspark.sql import DataFrame

from starmart.llm.page_text import visible_text
from starmart.llm.texts import map_batches

_COLUMNS = ("kind", "record_id", "refers_to", "target_uri", "record")


def split_head(data: bytes) -> tuple[str, list[tuple[str, str]], bytes]:
    """First line, header fields in order, and what follows the empty line."""
    head, _, rest = data.partition(b"\r\n\r\n")
    first, *lines = head.decode("utf-8", "replace").split("\r\n")
    return first, [(name.strip(), value.strip()) for name, _, value in (line.partition(":") for line in lines)], rest


def _value(fields: list[tuple[str, str]], name: str) -> str:
    return next((v for k, v in fields if k.lower() == name.lower()), "")


def build_record(fields: list[tuple[str, str]], block: bytes) -> bytes:
    """A WARC/1.1 record with its length and block digest."""
    digest = "sha1:" + base64.b32encode(hashlib.sha1(block).digest()).decode()
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in fields if v), f"WARC-Block-Digest: {digest}", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def derive(record: bytes | None) -> list[tuple]:
    """The derived records of one source record as values of (kind, record_id, refers_to, target_uri, record).

    Both carry the source's target and date and refer to its id. The metadata
    record lists all header fields of the source and of its HTTP response, its
    digests among them. New ids follow from the source id, so that a repeated
    run derives the same records. Anything but a response with an id gives a
    single row of kind ``skipped``.
    """
    version, source, rest = split_head(record or b"")
    source_id, target = _value(source, "WARC-Record-ID"), _value(source, "WARC-Target-URI")
    length = _value(source, "Content-Length")
    if not version.startswith("WARC/") or _value(source, "WARC-Type") != "response" or not source_id \
            or not length.isdecimal() or int(length) > len(rest):
        return [("skipped", None, source_id or None, target or None, None)]
    status, http, body = split_head(rest[:int(length)])
    described = "".join(f"source-{k}: {v}\r\n" for k, v in source) + f"http-status: {status}\r\n" \
        + "".join(f"http-{k}: {v}\r\n" for k, v in http)
    charset = _value(http, "Content-Type").lower().partition("charset=")[2].split(";")[0].strip("\"' ") or "utf-8"
    try:
        page = body.decode(charset, "replace")
    except LookupError:
        page = body.decode("utf-8", "replace")
    out = []
    for kind, media, block in (("metadata", "application/warc-fields", described.encode()),
                               ("conversion", "text/plain; charset=utf-8", visible_text(page).encode())):
        record_id = f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{source_id} {kind}')}>"
        fields = [("WARC-Type", kind), ("WARC-Record-ID", record_id), ("WARC-Refers-To", source_id),
                  ("WARC-Target-URI", target), ("WARC-Date", _value(source, "WARC-Date")), ("Content-Type", media)]
        out.append((kind, record_id, source_id, target, build_record(fields, block)))
    return out


def derive_records(responses: DataFrame, key: str) -> DataFrame:
    """Derive records from the ``record`` column (one whole WARC record per row), keeping the integer ``key``."""

    def derived(batch) -> dict:
        rows = [(k, *row) for k, record in zip(batch.column(key).to_pylist(), batch.column("record").to_pylist())
                for row in derive(record)]
        return dict(zip((key, *_COLUMNS), zip(*rows)))

    return map_batches(responses.select(key, "record"), derived,
                       f"{key} long, kind string, record_id string, refers_to string, target_uri string, record binary")
