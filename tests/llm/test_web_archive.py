import gzip
import hashlib
import os

import pytest

from viewtrail.llm import jobs, web_archive

LARGE = "<p>large page é</p>" * 100
ROWS = [(1, "http://www.Example.com/a", LARGE), (2, "http://www.example.com/a", LARGE), (-3, None, LARGE),
        (4, "https://user@b.example.com:80/x y?q=1#f", "small"), (5, "no url \n at all", "small"), (6, "http://e.com", None),
        (7, "http://e.com", ""), (8, "http://e.com/é", "<p>é\r\n\r\n</p>" * 40000)]


def expected(rows):
    out = []
    for page, _, html in rows:
        payload = (html or "").encode()
        last = max(p for p, _, h in rows if (h or "") == (html or ""))
        revisit = len(payload) >= 1000 and last != page
        out.append((page, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response",
                    last if revisit else None))
    return sorted(out)


def stored(df, folder):
    shards = web_archive.archive_pages(df, folder)
    return sorted((r.page_id, r.payload_bytes, r.payload_digest, r.record_type, r.refers_to)
                  for r in web_archive.read_captures(df, folder, shards).collect())


@pytest.mark.parametrize("lines", [1000, 2])
def test_round_trip(spark, scratch, monkeypatch, lines):
    monkeypatch.setattr(web_archive, "BLOCK_LINES", lines)
    df = spark.createDataFrame([(*r, "x") for r in ROWS], "page_id long, url string, html string, key string")
    assert stored(df, scratch) == expected(ROWS)


def test_lookup_of_single_captures(spark, scratch):
    df = spark.createDataFrame(ROWS, "page_id long, url string, html string")
    shards = web_archive.archive_pages(df, scratch)
    wanted = spark.createDataFrame([("http://e.com", 7), ("http://e.com", 99), ("http://a.a", 1), ("http://z.zz", 1)],
                                   "url string, page_id long")
    assert [r.page_id for r in web_archive.read_captures(wanted, scratch, shards).collect()] == [7]


def test_archives_are_plain_gzip_members(spark, scratch):
    stored(spark.createDataFrame(ROWS, "page_id long, url string, html string"), scratch)
    records = b"".join(gzip.open(os.path.join(scratch, f)).read() for f in os.listdir(scratch) if f.endswith(".gz"))
    assert records.count(b"WARC/1.1\r\n") == len(ROWS)


def test_empty_and_repeated_rows(spark, scratch):
    df = spark.createDataFrame(ROWS[:1] * 2, "page_id long, url string, html string")
    assert stored(df, scratch) == expected(ROWS[:1]) * 2
    assert stored(df.limit(0), scratch) == []


def test_corpus_round_trip(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    rows = [(r.page_id, r.url, r.html) for r in spark.read.parquet(f"{folder}/pages.parquet").collect()]
    assert sorted(tuple(r) for r in jobs.archived_pages(spark, folder).collect()) == expected(rows)
