"""Web archives whose records can be read one by one.

Crawlers often leave WARC files that are one gzip stream, which can only be
read from the start. The normaliser inflates such a stream once, writes every
record as a gzip member of its own and puts an index of their offsets beside
the file. Records are handled one at a time, so memory does not grow with files.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import re
import uuid
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.common import read_table, small_side
from tessera.session import cut_lineage, hadoop_delete, run_id, work_path

_INDEX = "path string, offset long, length long, record_id string, record_type string"


def _files(path: str):
    """The file system that holds a path or URI, and the path there."""
    from pyarrow import fs

    return fs.FileSystem.from_uri(path)


def record_bytes(headers: dict[str, str], block: bytes) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {v}" for k, v in headers.items()), f"Content-Length: {len(block)}", "", ""]
    return "\r\n".join(lines).encode("utf-8") + block + b"\r\n\r\n"


def read_record(stream) -> tuple[dict[str, str], bytes, bytes] | None:
    """The next record as headers, block and all its bytes; None at the end.

    Header names are given in lower case. Crawlers differ in how they write
    headers: spaces after the colon, long values over several lines, bare line
    feeds and any number of blank lines between records are all read. A record
    cut short raises ``EOFError``.
    """
    head = stream.readline()
    while head and not head.strip():
        head = stream.readline()
    if not head:
        return None
    lines, headers, name = [head], {}, None
    while (line := stream.readline()).strip():
        lines.append(line)
        text = line.decode("utf-8", "replace")
        if text[0] in " \t" and name:
            headers[name] += " " + text.strip()
        else:
            name, _, value = text.partition(":")
            name = name.strip().lower()
            headers[name] = value.strip()
    size = int(headers["content-length"])
    block = stream.read(size)
    if len(block) < size:
        raise EOFError(f"record {headers.get('warc-record-id')} ends after {len(block)} of {size} bytes")
    return headers, block, b"".join(lines) + line + block + b"\r\n\r\n"


def payload_of(headers: dict[str, str], block: bytes) -> tuple[bytes, bytes]:
    """The HTTP headers of a record's block, if it has any, and its payload."""
    if not headers.get("content-type", "").lower().startswith("application/http"):
        return b"", block
    end = re.search(rb"\r?\n\r?\n", block)
    return (block[: end.start()], block[end.end() :]) if end else (block, b"")


def choose_responses(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """``page_id, url, payload, digest, refers_to``; ``refers_to`` is null for responses.

    Of pages with equal payloads of at least ``least_bytes``, that with the largest
    ``page_id`` is the response. Rows that repeat it are responses, too.
    """
    rows = pages.select(
        F.col("page_id").cast("long"),
        F.col("url").cast("string"),
        F.encode(F.coalesce(F.col("html").cast("string"), F.lit("")), "UTF-8").alias("payload"),
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    shared = (
        rows.where(F.octet_length("payload") >= least_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("_first"), F.count("*").alias("_n"))
        .where("_n > 1")
        .drop("_n")
    )
    other = ~F.col("page_id").eqNullSafe(F.col("_first"))
    return rows.join(small_side(shared), "digest", "left").select(
        "page_id", "url", "payload", "digest", F.when(other, F.col("_first")).alias("refers_to")
    )


def write_streams(pages: DataFrame, folder: str) -> DataFrame:
    """Write the rows of ``choose_responses`` as WARC files of one gzip stream each; returns their paths."""
    when = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def one(page_id, url, payload, digest, refers_to) -> bytes:
        headers = {
            "WARC-Type": "response" if refers_to is None else "revisit",
            "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
            "WARC-Date": when,
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(digest).decode(),
            "Content-Type": "application/http;msgtype=response",
        }
        if url is not None:
            headers["WARC-Target-URI"] = re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url)
        if refers_to is not None:
            headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
            headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
        return record_bytes(headers, http.encode() + (payload if refers_to is None else b""))

    def run(batches):
        path, out = f"{folder}/{uuid.uuid4().hex}.warc.gz", None
        for batch in batches:
            for row in zip(*batch.columns):
                if out is None:
                    store, at = _files(path)
                    store.create_dir(at.rpartition("/")[0])
                    sink = store.open_output_stream(at, compression=None)
                    out = gzip.GzipFile(fileobj=sink, mode="wb", compresslevel=1)
                out.write(one(*(x.as_py() for x in row)))
        if out is not None:
            out.close()
            sink.close()
            yield pa.RecordBatch.from_pydict({"path": [path]})

    return cut_lineage(pages.mapInArrow(run, "path string"))


def normalise(files: DataFrame, folder: str, level: int = 4) -> DataFrame:
    """Rewrite WARC files of one gzip stream with a member per record; returns the index.

    ``files`` holds their ``path``; any crawler's files and record types will do. Each new file has its index beside it, as JSON
    lines in ``<file>.index``. A task that is run again writes new files; only
    those of the attempt that counts are in the result.
    """

    def run(batches):
        for batch in batches:
            for source in batch["path"].to_pylist():
                path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                store, at = _files(path)
                store.create_dir(at.rpartition("/")[0])
                origin, there = _files(source)
                offset, index = 0, []
                with (
                    origin.open_input_stream(there, compression=None) as raw,
                    gzip.GzipFile(fileobj=raw) as stream,
                    store.open_output_stream(at, compression=None) as out,
                    store.open_output_stream(at + ".index", compression=None) as beside,
                ):
                    while found := read_record(stream):
                        member = gzip.compress(found[2], level, mtime=0)
                        out.write(member)
                        row = dict(
                            path=path,
                            offset=offset,
                            length=len(member),
                            record_id=found[0].get("warc-record-id"),
                            record_type=found[0].get("warc-type"),
                        )
                        beside.write(json.dumps(row).encode() + b"\n")
                        index.append(row)
                        offset += len(member)
                        if len(index) == 10_000:
                            yield pa.RecordBatch.from_pylist(index)
                            index = []
                if index:
                    yield pa.RecordBatch.from_pylist(index)

    parts = max(1, files.count())
    return cut_lineage(files.repartition(parts).mapInArrow(run, _INDEX))


def read_pages(index: DataFrame) -> DataFrame:
    """Read every record of an index at its offset.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to,
    payload, url``. A revisit has no payload of its own; its size and digest are those its headers give,
    or null. Records that ``archive_pages`` didn't write have no ``page_id``. The payload is what
    follows the HTTP headers, as it was sent, or the whole block of a record without them.
    """
    schema = (
        "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary, "
        "url string"
    )

    def number(uri: str | None) -> int | None:
        own = re.fullmatch(r"<urn:page:(-?\d+)>", uri or "")
        return int(own[1]) if own else None

    def run(batches):
        path, file = None, None
        for batch in batches:
            for at in range(0, len(batch), 256):
                rows = []
                for source, offset, length in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)):
                    if source != path:
                        store, there = _files(source)
                        path, file = source, store.open_input_file(there)
                    member = io.BytesIO(gzip.decompress(file.read_at(length, offset)))
                    headers, block, _ = read_record(member)
                    http, payload = payload_of(headers, block)
                    kind = headers.get("warc-type")
                    own = kind != "revisit"
                    if own:
                        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
                    else:
                        given = re.search(rb"(?i)^content-length:\s*(\d+)", http, re.M)
                        size, digest = int(given[1]) if given else None, headers.get("warc-payload-digest")
                    rows.append(
                        dict(
                            page_id=number(headers.get("warc-record-id")),
                            payload_bytes=size,
                            payload_digest=digest and re.sub("(?i)^sha1:", "", digest),
                            record_type=kind,
                            refers_to=number(headers.get("warc-refers-to")),
                            payload=payload if own else None,
                            url=headers.get("warc-target-uri"),
                        )
                    )
                fields = [
                    ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                    ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload", pa.binary()),
                    ("url", pa.string()),
                ]
                yield pa.RecordBatch.from_pylist(rows, pa.schema(fields))

    return index.select("path", "offset", "length").mapInArrow(run, schema)


def archive_pages(pages: DataFrame, folder: str, least_bytes: int = 0) -> DataFrame:
    """Archive ``pages`` (``page_id``, ``url``, ``html``) under ``folder``, normalised; returns the index.

    Null html is an empty payload, a null URL has no target header. Other
    columns are ignored. No row gives no file and an empty index.
    """
    streams = write_streams(choose_responses(pages, least_bytes), f"{folder}/streams")
    index = normalise(streams, f"{folder}/records")
    hadoop_delete(pages.sparkSession, f"{folder}/streams")  # written above
    return index


def archive_all_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page and read the archives back."""
    index = archive_pages(read_table(spark, base_dir, "pages"), work_path(spark, "archives", run_id()))
    return read_pages(index).drop("payload", "url")
