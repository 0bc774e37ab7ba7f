"""WARC archives with a record index, and ranged reads of selected records.

Each task writes one archive of separately compressed records and returns an
index row for each: file, offset, length, URL and payload digest.  Finding or
filtering records needs the index alone.  Reading sorts the wanted records by
file and offset, merges neighbours into one byte range and fetches only those.

Pages with equal payloads are stored once: the smallest page_id keeps the
payload, the others become revisit records that name it.  Payloads shorter than
``min_revisit_bytes`` are always stored.

A task that is run again writes a new file, and the index names only files of
tasks that ended well.  A null payload is an empty one; a null URL is left out
of the record.  A page without a page_id is always stored in full.  An empty
table gives an empty index.
"""

from __future__ import annotations

import base64
import datetime
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MERGE_GAP = 64 << 10
MERGE_BYTES = 8 << 20
TASK_BYTES = 64 << 20

_INDEX = ("page_id long, url string, payload_digest string, record_type string, "
          "file string, offset long, length long")
_RECORD = ("page_id long, url string, record_type string, refers_to long, "
           "payload_bytes long, payload_digest string, payload binary")


def storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system of a folder that Spark names, and the folder's path in it.

    Object stores have names of their own in Spark; their credentials come from the
    environment of the executors.
    """
    scheme, mark, rest = folder.partition("://")
    return fs.FileSystem.from_uri({"s3a": "s3", "s3n": "s3"}.get(scheme, scheme) + mark + rest)


def payload_digest(payload: bytes) -> str:
    """SHA-1 in upper-case base32, as WARC files name payloads."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record_bytes(page_id: int, url: str | None, payload: bytes, refers_to: int | None,
                 date: str) -> tuple[bytes, str]:
    """One compressed WARC record, and the digest of its full payload."""
    digest = payload_digest(payload)
    http = ("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            "Content-Length: {0}\r\n\r\n").format(len(payload)).encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", "WARC-Type: " + ("response" if refers_to is None else "revisit"),
            "WARC-Record-ID: <urn:page:{0}>".format("" if page_id is None else page_id), "WARC-Date: " + date,
            "WARC-Payload-Digest: sha1:" + digest,
            "Content-Type: application/http; msgtype=response",
            "Content-Length: {0}".format(len(block))]
    if url is not None:
        head.append("WARC-Target-URI: " + " ".join(url.split()))
    if refers_to is not None:
        head += ["WARC-Refers-To: <urn:page:{0}>".format(refers_to),
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    whole = "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"
    return packer.compress(whole) + packer.flush(), digest


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")[1:]
    return dict(line.split(": ", 1) for line in lines)


def parse_record(data: bytes) -> dict:
    """The fields of ``read_records`` for one compressed record."""
    head, _, rest = zlib.decompress(data, 31).partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = rest[:int(warc["Content-Length"])].partition(b"\r\n\r\n")
    digest = warc["WARC-Payload-Digest"].removeprefix("sha1:")
    refers_to = warc.get("WARC-Refers-To")
    if refers_to is None and payload_digest(payload) != digest:
        raise ValueError("damaged record " + warc["WARC-Record-ID"])
    digits = lambda urn: urn.strip("<>").rpartition(":")[2]
    page_id = digits(warc["WARC-Record-ID"])
    return {"page_id": int(page_id) if page_id else None, "url": warc.get("WARC-Target-URI"),
            "record_type": warc["WARC-Type"],
            "refers_to": None if refers_to is None else int(digits(refers_to)),
            "payload_bytes": int(_fields(http)["Content-Length"]), "payload_digest": digest,
            "payload": None if refers_to is not None else payload}


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages`` (page_id, url, html) as WARC files and return their stored index."""
    spark = pages.sparkSession
    date = datetime.datetime.now(datetime.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    full = pages.select(F.col("page_id").cast("long"), "url",
                        F.coalesce("html", F.lit("")).alias("html")) \
        .withColumn("sha", F.unhex(F.sha1("html")))
    repeated = (full.where(F.octet_length("html") >= min_revisit_bytes).groupBy("sha")
                .agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
                .where("first < last").select("sha", "first"))
    typed = full.join(repeated, "sha", "left").select(
        "page_id", "url", "html", F.when(F.col("first") < F.col("page_id"), F.col("first"))
        .alias("refers_to"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name, out, at = None, None, 0
        system, root = storage(folder)
        try:
            for batch in batches:
                rows = []
                for page_id, url, html, refers_to in zip(*(c.to_pylist() for c in batch.columns)):
                    if out is None:
                        name = "part-{0:05d}-{1}.warc.gz".format(
                            TaskContext.get().partitionId(), uuid.uuid4().hex)
                        system.create_dir(root + "/archives")
                        out = system.open_output_stream(root + "/archives/" + name, compression=None)
                    data, digest = record_bytes(page_id, url, html.encode(), refers_to, date)
                    out.write(data)
                    rows.append((page_id, url, digest,
                                 "response" if refers_to is None else "revisit", name, at, len(data)))
                    at += len(data)
                if rows:
                    kinds = (pa.int64(), *[pa.string()] * 4, pa.int64(), pa.int64())
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, k) for c, k in zip(zip(*rows), kinds)],
                        names=[c.split()[0] for c in _INDEX.split(", ")])
        finally:
            if out is not None:
                out.close()

    typed.mapInArrow(write, _INDEX).write.parquet(folder + "/index")
    return spark.read.parquet(folder + "/index")


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the records that ``index`` lists, merging reads of close neighbours.

    Returns page_id, url, record_type, refers_to, payload_bytes, payload_digest
    and payload (null for revisits).
    """
    names = [c.split()[0] for c in _RECORD.split(", ")]
    schema = pa.schema(list(zip(names, (pa.int64(), pa.string(), pa.string(), pa.int64(),
                                        pa.int64(), pa.string(), pa.binary()))))

    def fetch(system: fs.FileSystem, path: str, run: list[tuple[int, int]]) -> pa.RecordBatch:
        first, last = run[0][0], max(at + size for at, size in run)
        with system.open_input_file(path) as source:
            data = source.read_at(last - first, first)
        return pa.RecordBatch.from_pylist(
            [parse_record(data[at - first:at - first + size]) for at, size in run], schema=schema)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = storage(folder)
        for batch in batches:
            run, file = [], None
            for name, at, size in zip(*(c.to_pylist() for c in batch.columns)):
                if run and (name != file or at > sum(run[-1]) + MERGE_GAP
                            or at + size > run[0][0] + MERGE_BYTES):
                    yield fetch(system, "{0}/archives/{1}".format(root, file), run)
                    run = []
                file = name
                run.append((at, size))
            if run:
                yield fetch(system, "{0}/archives/{1}".format(root, file), run)

    # Neighbours stay together, and every core gets a share, of TASK_BYTES at most on average.
    total = index.agg(F.sum("length")).first()[0] or 0
    tasks = max(index.sparkSession.sparkContext.defaultParallelism, -(-total // TASK_BYTES))
    return (index.select("file", "offset", "length").repartitionByRange(tasks, "file", "offset")
            .sortWithinPartitions("file", "offset").mapInArrow(read, _RECORD))
