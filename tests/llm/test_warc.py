"""Derived WARC records of small made-up responses."""

from starmart.llm.warc import build_record, derive_records, split_head


def test_derived_records(spark):
    body = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=latin-1\r\nX-A: b: c\r\n\r\n<script>no</script><nav>Menu</nav><form><p>caf\xe9 &amp; t\r\n\r\nea".encode("latin-1")
    head = [("WARC-Type", "response"), ("WARC-Record-ID", "<urn:uuid:1>"), ("WARC-Target-URI", "http://a/"), ("WARC-Date", "2026-01-01T00:00:00Z"),
            ("WARC-Payload-Digest", "sha1:ABC")]
    rows = [(1, build_record(head, body)), (2, None), (3, b"junk"), (4, build_record([("WARC-Type", "request")], b"")), (5, build_record(head, b""))]
    found = derive_records(spark.createDataFrame([(*r, "x") for r in rows], "page_id long, record binary, kind string"), "page_id").collect()
    assert [(r.page_id, r.kind) for r in sorted(found, key=lambda r: r.page_id)] == [
        (1, "metadata"), (1, "conversion"), (2, "skipped"), (3, "skipped"), (4, "skipped"), (5, "metadata"), (5, "conversion")]
    meta, text = [r for r in found if r.page_id == 1]
    _, fields, block = split_head(bytes(text.record))
    assert block == "Menu\ncafé & t ea\r\n\r\n".encode() and dict(fields)["WARC-Refers-To"] == text.refers_to == "<urn:uuid:1>"
    assert b"source-WARC-Payload-Digest: sha1:ABC\r\n" in bytes(meta.record) and b"http-X-A: b: c\r\n" in bytes(meta.record)


def test_no_records(spark):
    assert derive_records(spark.createDataFrame([], "page_id long, record binary"), "page_id").count() == 0
