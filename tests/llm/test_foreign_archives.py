"""Archives as other crawlers write them: any header spelling and record type."""

import gzip
import io

import pytest

from tessera.llm import warc

# Made up for the test.
INFO = b"WARC/1.0\r\nWARC-Type:warcinfo\r\nWARC-Record-ID:<urn:uuid:1>\r\nContent-Type: application/warc-fields\r\nContent-Length: 14\r\n\r\nsoftware: test\r\n\r\n"
PAGE = b"HTTP/1.1 200 OK\r\nServer: a\r\n\r\n<p>one</p>\r\n\r\n<p>two</p>"
RESPONSE = (
    b"WARC/1.0\r\nwarc-type: response\r\nwarc-record-id: <urn:uuid:2>\r\nWARC-TARGET-URI:http://a.example/x\r\n"
    b"X-Note: first\r\n second: line\r\ncontent-type:application/http; msgtype=response\r\ncontent-length:%d\r\n\r\n" % len(PAGE)
) + PAGE
REVISIT = b"WARC/1.0\nWARC-Type: revisit\nWARC-Record-ID: <urn:uuid:3>\nContent-Type: application/http\nWARC-Payload-Digest: SHA1:ABC\nContent-Length: 0\n\n"


def test_records_of_other_crawlers_are_normalised_and_read(spark, tmp_path):
    stream = INFO + RESPONSE + b"\r\n\r\n" + b"\r\n" + REVISIT + b"\n\n" + INFO
    (tmp_path / "a.warc.gz").write_bytes(gzip.compress(stream))
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(INFO) + gzip.compress(RESPONSE + b"\r\n\r\n"))
    (tmp_path / "c.warc.gz").write_bytes(gzip.compress(b""))
    files = spark.createDataFrame([(f"file://{tmp_path}/{n}.warc.gz",) for n in "abc"], "path string")
    index = warc.normalise(files, f"file://{tmp_path}/new")
    found = warc.read_pages(index).collect()
    assert sorted(r.record_type for r in found) == ["response"] * 2 + ["revisit"] + ["warcinfo"] * 3
    assert all(r.page_id is None and r.refers_to is None for r in found)
    for r in found:
        if r.record_type == "response":
            assert (r.url, bytes(r.payload)) == ("http://a.example/x", b"<p>one</p>\r\n\r\n<p>two</p>")
        elif r.record_type == "revisit":
            assert (r.payload, r.payload_bytes, r.payload_digest) == (None, None, "ABC")
        else:
            assert bytes(r.payload) == b"software: test"


def test_long_header_values_are_joined_and_short_records_raise():
    assert warc.read_record(io.BytesIO(RESPONSE))[0]["x-note"] == "first second: line"
    with pytest.raises(EOFError, match="urn:uuid:2"):
        warc.read_record(io.BytesIO(RESPONSE[:-5]))
