import base64
import gzip
import hashlib
from pathlib import Path

from sensorlag.llm import warc

PAGES = "page_id long, url string, html string, digest string"
# Invented pages: equal and empty payloads, a null address, a line break in an address, repeated rows.
ROWS = [(1, "http://a.example/", "<p>one</p>", "x"), (2, None, "<p>one</p>", None), (3, "http://b.example/\r\nX: 1", None, "y"),
        (4, "http://c.example/é", "", "z"), (5, "http://d.example/", "<p>\r\n\r\n</p>", None), (-7, "u", "é" * 5000, None),
        (8, "u", "é" * 5000, None), (9, "v", "only", None), (9, "v", "only", None), (None, "w", "<p>one</p>", None)]


def _digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def test_round_trip_and_revisits(spark, tmp_path):
    folder = str(tmp_path / "archive")
    manifest = warc.write_archive(spark.createDataFrame(ROWS, PAGES), folder, shard_bytes=6000, file_bytes=300)
    got = [tuple(r) for r in warc.read_archive(spark, folder, with_payload=True)
           .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload").collect()]
    expected = []
    for page, _, html, _ in ROWS:
        same = [p for p, _, h, _ in ROWS if p is not None and (h or "") == (html or "")]
        first = min(same, default=None)
        revisit = page is not None and page > first
        data = (html or "").encode()
        expected.append((page, len(data), _digest(html), "revisit" if revisit else "response", first if revisit else None,
                         b"" if revisit else data))
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    files = manifest.collect()
    assert len(files) > 2 and sum(f.records for f in files) == len(ROWS)
    for f in files:
        data = Path(folder, f.file).read_bytes()
        assert hashlib.sha1(data).hexdigest() == f.sha1 and gzip.decompress(data).startswith(b"WARC/1.0\r\n")


def test_same_pages_give_the_same_files(spark, tmp_path):
    pages = spark.createDataFrame(ROWS, PAGES)
    first = warc.write_archive(pages, str(tmp_path / "one"), shard_bytes=6000, file_bytes=300)
    second = warc.write_archive(pages.repartition(5), str(tmp_path / "two"), shard_bytes=6000, file_bytes=300)
    assert sorted(map(tuple, first.collect())) == sorted(map(tuple, second.collect()))


def test_empty_table(spark, tmp_path):
    folder = str(tmp_path / "empty")
    assert warc.write_archive(spark.createDataFrame([], PAGES), folder).count() == 0
    assert warc.read_archive(spark, folder).count() == 0
