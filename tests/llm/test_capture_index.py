import gzip
import hashlib
import re
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from sparkworks.llm import capture_index as ci


def plain(rows):
    first = {}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        if len(payload) >= 100 and page_id is not None:
            first[payload] = min(page_id, first.get(payload, page_id))
    out = []
    for page_id, _, html in rows:
        payload = (html or "").encode()
        to = first.get(payload)
        to = None if to == page_id else to
        out.append((page_id, len(payload), hashlib.sha256(payload).hexdigest(), "revisit" if to is not None else "response", to))
    return sorted(out, key=str)


CONTRACT = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]


def test_keys(spark):
    urls = ["http://www.Example.org:80/a?b=1#c", "https://u@x.net", "no url", None, "//h.de/x y"]
    got = [r[0] for r in spark.createDataFrame([(u,) for u in urls], "u string").select(ci.url_key(F.col("u"))).collect()]
    assert got == ["org,example,www)/a?b=1", "net,x)", "no%20url", "", "de,h)/x%20y"]


def test_odd_pages_read_back(spark):
    long, split = "<p>é</p>" * 40, "a\r\n\r\nb: c\r\n" * 20
    rows = [(4, "http://a.org/1", long), (2, "http://a.org/1", long), (2, "http://a.org/1", long), (7, None, long),
            (None, "http://b.org", long), (9, "http://b.org", None), (10, "x\ny", ""), (11, "http://a.org/2", "short"),
            (12, "http://a.org/2", "short"), (13, "http://c.org", split), (14, "http://c.org", "big " * 500_000)]
    pages = spark.createDataFrame([(*r, "z") for r in rows], "page_id long, url string, html string, digest string")
    got = ci.archive_and_read_back(pages)
    assert sorted((tuple(r) for r in got.select(CONTRACT).collect()), key=str) == plain(rows)
    assert {r.payload.decode() for r in got.where("record_type = 'response'").collect()} == {h or "" for *_, h in rows}
    assert ci.archive_and_read_back(pages.limit(0)).count() == 0


def test_lookup_reads_only_what_it_needs(spark, small, tmp_path):
    pages = spark.read.parquet(f"{small}/pages.parquet")
    captures = ci.write_archives(pages, f"file://{tmp_path}/warc")
    directory = ci.build_index(captures, f"file://{tmp_path}/index", block_lines=7)
    assert directory.count() >= pages.count() // 7
    url = pages.orderBy("page_id").first().url
    key = spark.range(1).select(ci.url_key(F.lit(url)).alias("key"))
    got = ci.look_up(key, directory).collect()
    assert {(r.page_id, r.payload.decode()) for r in got} == {
        (r.page_id, r.html) for r in pages.where(ci.url_key(F.col("url")) == ci.url_key(F.lit(url))).collect()}
    whole = b"".join(gzip.decompress(p.read_bytes()) for p in (tmp_path / "warc").iterdir())  # valid for any reader
    assert whole.count(b"WARC/1.1\r\n") == pages.count()


def test_pages(spark, odd):
    pages = spark.read.parquet(f"{odd}/pages.parquet")
    got = ci.archive_and_read_back(pages).select(CONTRACT).collect()
    assert sorted(map(tuple, got), key=str) == plain([(r.page_id, r.url, r.html) for r in pages.collect()])


def test_every_record_has_its_mandatory_fields(spark, tmp_path):
    pages = spark.createDataFrame([(1, "http://a.org", "x" * 200), (2, None, "x" * 200), (None, "u", "a"), (None, "u", "a")],
                                  "page_id long, url string, html string")
    ci.write_archives(pages, f"file://{tmp_path}", datetime(2026, 3, 1, 1, tzinfo=timezone(timedelta(hours=2)))).count()
    whole = b"".join(gzip.decompress(p.read_bytes()) for p in tmp_path.iterdir()).decode()
    assert whole.count("WARC-Date: 2026-02-28T23:00:00Z\r\n") == whole.count("WARC-Type: ") == 4
    assert len(set(re.findall(r"WARC-Record-ID: <(urn:(?:page|uuid):[^>]+)>", whole))) == 4
