"""Web archives: pages to WARC files with an index, and indexed records back to pages.

Each record is a gzip member of its own, so any record can be read alone. While a file
is written, the offset, length, URL and payload digest of every record go to an index
table. Readers start from the index: the wanted records are sorted by file and offset,
and neighbours are fetched with one byte-range read.

Pages with equal payloads are stored once; the others become revisit records that name
the page which holds the payload and repeat its length and digest.

Files get a new name in each attempt of a task, and only files that the index names
count, so lost or repeated attempts do no harm.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .shared import materialize, open_shared, slices, table, work_dir

RESPONSE, REVISIT = "response", "revisit"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

#: Records closer together than this are fetched with one read, of at most this size.
MAX_GAP, MAX_READ = 64 * 1024, 8 * 1024 * 1024


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool) -> bytes:
    """One WARC record, uncompressed. A revisit has the response's HTTP header but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = [
        ("WARC-Type", REVISIT if revisit else RESPONSE),
        ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"),
        ("WARC-Date", "1970-01-01T00:00:00Z"),  # the pages have no fetch time
        ("WARC-Target-URI", quote(url, safe=":/?#[]@!$&'()*+,;=%~") if url is not None else None),
        ("WARC-Payload-Digest", f"sha1:{payload_digest(payload)}"),
        ("WARC-Profile", SAME_PAYLOAD if revisit else None),
        ("Page-ID", page_id),
        ("Refers-To-Page-ID", refers_to if revisit else None),
        ("Content-Type", "application/http; msgtype=response"),
        ("Content-Length", len(block)),
    ]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return f"WARC/1.1\r\n{head}\r\n".encode() + block + b"\r\n\r\n"


def read_record(data: bytes) -> dict:
    """Page id, record type, reference, and length and digest of the full payload of one compressed record."""
    head, _, rest = zlib.decompress(data, wbits=31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    revisit = fields["WARC-Type"] == REVISIT
    length = int(http.rpartition(b"Content-Length: ")[2]) if revisit else len(payload)
    number = {name: int(fields[name]) if name in fields else None for name in ("Page-ID", "Refers-To-Page-ID")}
    return {
        "page_id": number["Page-ID"], "payload_bytes": length,
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
        "record_type": fields["WARC-Type"], "refers_to": number["Refers-To-Page-ID"],
    }


def with_references(pages: DataFrame, min_bytes: int = 0) -> DataFrame:
    """``pages`` (page_id, url, html) with ``refers_to`` and ``revisit``.

    Of equal payloads of at least ``min_bytes`` bytes, the smallest page_id holds the
    payload; rows that repeat this id hold it too. NULL html is an empty payload, and a
    group without any page_id has responses only.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", "html", F.sha1(payload).alias("_sha"))
    groups = rows.where(F.octet_length(F.coalesce("html", F.lit(""))) >= min_bytes).groupBy("_sha").agg(
        F.min("page_id").alias("_first"), F.count("*").alias("_n")).where("_n > 1").select("_sha", "_first")
    # Stored first, so that the size of the list of repeated payloads is known when the join is planned.
    joined = rows.join(materialize(groups, "repeated-payloads"), "_sha", "left")
    revisit = F.col("_first").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("_first"))
    return joined.select("page_id", "url", "html", F.when(revisit, F.col("_first")).alias("refers_to"), revisit.alias("revisit"))


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write one record per row of ``pages`` and return the index: page_id, url, digest, file, offset, length."""
    files, root = open_shared(folder)
    files.create_dir(root, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, root = open_shared(folder)
        path, at = f"{root}/{uuid.uuid4().hex}.warc.gz", 0
        with files.open_output_stream(path, compression=None) as out:
            for batch in batches:
                for start, htmls in slices(batch.column("html")):
                    part = batch.slice(start, len(htmls))
                    offsets, lengths, digests = [], [], []
                    for html, page, url, to, revisit in zip(
                            htmls, *(part.column(c).to_pylist() for c in ("page_id", "url", "refers_to", "revisit"))):
                        payload = (html or "").encode()
                        packer = zlib.compressobj(4, wbits=31)
                        data = packer.compress(record(page, url, payload, to, revisit)) + packer.flush()
                        out.write(data)
                        offsets.append(at)
                        lengths.append(len(data))
                        digests.append(payload_digest(payload))
                        at += len(data)
                    yield pa.RecordBatch.from_arrays(
                        [part.column("page_id"), part.column("url"), pa.array(digests, pa.string()),
                         pa.array([path] * len(htmls), pa.string()), pa.array(offsets, pa.int64()), pa.array(lengths, pa.int64())],
                        names=["page_id", "url", "digest", "file", "offset", "length"])

    return materialize(pages.mapInArrow(run, "page_id long, url string, digest string, file string, offset long, length long"), "warc-index")


def _reads(rows: list[tuple[str, int, int]]) -> Iterator[list[tuple[str, int, int]]]:
    """Sorted records in runs that one read fetches."""
    run: list[tuple[str, int, int]] = []
    for path, offset, length in rows:
        if run and (path != run[0][0] or offset > run[-1][1] + run[-1][2] + MAX_GAP or offset + length > run[0][1] + MAX_READ):
            yield run
            run = []
        run.append((path, offset, length))
    if run:
        yield run


def read_archives(index: DataFrame, folder: str) -> DataFrame:
    """The records that ``index`` selects (all or some rows of the written index), from the archives."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files, _ = open_shared(folder)
        schema = pa.schema([("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("record_type", pa.string()), ("refers_to", pa.int64())])
        source, opened = None, None
        for batch in batches:
            for records in _reads(list(zip(*(batch.column(c).to_pylist() for c in ("file", "offset", "length"))))):
                path, first, _ = records[0]
                if path != opened:
                    source, opened = files.open_input_file(path), path
                data = source.read_at(records[-1][1] + records[-1][2] - first, first)
                yield pa.RecordBatch.from_pylist(
                    [read_record(data[offset - first:offset - first + length]) for _, offset, length in records], schema)

    n = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    wanted = index.select("file", "offset", "length").repartitionByRange(n, "file", "offset").sortWithinPartitions("file", "offset")
    return wanted.mapInArrow(run, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page on shared storage and read all records back."""
    folder = work_dir(spark, "warc")
    return read_archives(write_archives(with_references(table(spark, tables_dir, "pages")), folder), folder)
