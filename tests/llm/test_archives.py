import base64
import gzip
import hashlib
from pathlib import Path

from pyspark.sql import functions as F

from climalake.llm.web_archives import read_records, storage, write_archives

PAGES = "page_id long, url string, html string, page_url string"


def digest(payload):
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected(rows, least):
    first = {}
    for r in sorted(rows):
        first.setdefault(r.html or "", r.page_id)
    out = {}
    for r in rows:
        payload = (r.html or "").encode()
        to = first[r.html or ""] if len(payload) >= least and first[r.html or ""] != r.page_id else None
        out[r.page_id] = (r.url, "response" if to is None else "revisit", to, len(payload),
                          digest(payload), payload if to is None else None)
    return out


def check(pages, folder, least=0):
    index = write_archives(pages, folder, least)
    got = {r.page_id: (*r[1:6], r.payload and bytes(r.payload) if r.payload is None else bytes(r.payload))
           for r in read_records(index, folder).collect()}
    assert got == expected(pages.collect(), least)
    return index


def test_round_trip_of_pages(spark, data_root, scratch):
    pages = spark.read.parquet(data_root + "/sf0.001/pages.parquet")
    index = check(pages, scratch)
    one = index.where("page_id = 7")
    assert [r.page_id for r in read_records(one, scratch).collect()] == [7]
    row = one.first()
    data = Path(scratch, "archives", row.file).read_bytes()[row.offset:row.offset + row.length]
    assert gzip.decompress(data).startswith(b"WARC/1.1\r\nWARC-Type: response")


def test_odd_pages_and_revisits(spark, scratch):
    rows = [(5, None, "same", "a"), (2, "http://x/é", "same", "b"), (9, "u", None, "c"), (3, "u", "", "d"),
            (4, "a\r\nb: c", "\r\n\r\nWARC/1.1\r\n", "e"), (8, "u", "same", "f"), (10, "u", "long" * 99999, "g")]
    pages = spark.createDataFrame(rows, PAGES)
    clean = pages.replace("a\r\nb: c", "a b: c", "url")
    index = write_archives(pages, scratch + "/a")
    got = {r.page_id: r.refers_to for r in read_records(index, scratch + "/a").collect()}
    assert got == {2: None, 5: 2, 8: 2, 3: None, 9: 3, 4: None, 10: None}
    check(clean, scratch + "/b", least=5)


def test_no_pages(spark, scratch):
    assert read_records(write_archives(spark.createDataFrame([], PAGES), scratch), scratch).count() == 0


def test_pages_without_an_id(spark, scratch):
    pages = spark.createDataFrame([(None, "u", "same", "a"), (3, "u", "same", "b"), (4, "u", "same", "c")], PAGES)
    got = {r.page_id: (r.record_type, r.refers_to) for r in read_records(write_archives(pages, scratch), scratch).collect()}
    assert got == {None: ("response", None), 3: ("response", None), 4: ("revisit", 3)}


def test_records_are_read_in_several_tasks(spark, data_root, scratch):
    index = write_archives(spark.read.parquet(data_root + "/sf0.01/pages.parquet"), scratch)
    read = read_records(index, scratch).groupBy(F.spark_partition_id()).count().collect()
    assert len(read) > 1 and sum(r["count"] for r in read) == index.count()


def test_object_stores_are_known_by_the_names_spark_uses(monkeypatch, scratch):
    assert storage(scratch)[1] == storage("file://" + scratch)[1] == scratch
    asked = []
    monkeypatch.setattr("climalake.llm.web_archives.fs", type("", (), {"FileSystem": type(
        "", (), {"from_uri": staticmethod(asked.append)})}))
    storage("s3a://bucket/a")
    assert asked == ["s3://bucket/a"]
