"""Archives read back what was written, and their index is in order."""

import datetime as dt
import hashlib
import random

import pytest
from pyspark.sql import functions as F

from opsledger.llm.run import archived_pages
from opsledger.llm.warc import merge_captures, merge_runs, read_archives, url_key, write_archives

SCHEMA = "page_id long, url string, html string, record_type int, at timestamp"


@pytest.fixture(scope="module")
def pages():
    rng, start = random.Random(4), dt.datetime(2024, 1, 1)
    bodies = ["<p>short</p>", "x" * 99, "y" * 100, "é" * 50, "<html>\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n" + "z" * 80, "long " * 50_000]
    rows = [(i, f"http://{rng.choice('abc')}.Example.com/{rng.randrange(9)}", rng.choice(bodies), i, start + dt.timedelta(days=rng.randrange(40)))
            for i in rng.sample(range(1000), 120)]
    return rows + [(2000, None, None, None, start), (2001, "", "", None, start), (2002, "http://odd url\r\nX: y", bodies[4], None, start)]


def expected(rows):
    least = {}
    for number, _, html, *_ in rows:
        least[html] = min(number, least.get(html, number))
    out = {}
    for number, _, html, *_ in rows:
        data = (html or "").encode()
        first = least[html] if len(data) >= 100 else number
        out[number] = (len(data), hashlib.sha256(data).hexdigest(), "response" if first == number else "revisit", None if first == number else first)
    return out


def test_round_trip(spark, pages, scratch):
    write_archives(spark.createDataFrame(pages, SCHEMA).repartition(4), f"{scratch}/warc", captured_at=F.col("at"), archive_bytes=200_000)
    records = read_archives(spark, f"{scratch}/warc").collect()
    assert {r.id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in records} == expected(pages)
    texts = {r.id: r.payload for r in records if r.record_type == "response"}
    times = {r.id: r.captured_at for r in records}
    for number, _, html, _, at in pages:
        refers_to = expected(pages)[number][3]
        assert texts[number if refers_to is None else refers_to] == (html or "").encode()
        assert times[number] == at.strftime("%Y-%m-%dT%H:%M:%SZ")
    # every record is found at its place in the archive
    for r in records[:20]:
        with open(r.archive.removeprefix("file:"), "rb") as archive:
            archive.seek(r.start)
            assert archive.read(r.length).startswith(b"WARC/1.1\r\n")


def _archives(spark, path):
    sizes = {}
    for r in read_archives(spark, path, payloads=False).collect():
        sizes.setdefault(r.archive, {})[r.id] = r.length
    return sizes


def _pages(spark, bodies, parts):
    rows = [(number, "http://a.org", body) for number, body in enumerate(bodies)]
    return spark.sparkContext.parallelize(rows, parts).toDF("page_id long, url string, html string")


def test_pages_that_stand_once_are_not_moved(spark, scratch):
    bodies = ["same " * 50 if i % 10 == 3 else "page " * 40 + str(i) for i in range(30)]
    write_archives(_pages(spark, bodies, 3), f"{scratch}/warc")
    found = [set(ids) - {3, 13, 23} for ids in _archives(spark, f"{scratch}/warc").values()]
    assert sorted(sorted(ids) for ids in found if ids) == [[i for i in range(k, k + 10) if i % 10 != 3] for k in (0, 10, 20)]
    records = {r.id: r.refers_to for r in read_archives(spark, f"{scratch}/warc", payloads=False).collect()}
    assert len(records) == 30 and {i: to for i, to in records.items() if to is not None} == {13: 3, 23: 3}


def test_long_pages_that_stand_together_are_spread(spark, scratch):
    bodies = [("long " * 10_000 if i >= 300 else "short") + str(i) for i in range(312)]
    write_archives(_pages(spark, bodies, 1), f"{scratch}/warc", archive_bytes=100_000)
    sizes = _archives(spark, f"{scratch}/warc")
    assert sum(map(len, sizes.values())) == 312 and max(sum(ids.values()) for ids in sizes.values()) < 400_000


def test_index_is_in_global_order(spark, pages, scratch):
    write_archives(spark.createDataFrame(pages, SCHEMA), f"{scratch}/warc", captured_at=F.col("at"), archive_bytes=100_000)
    records = read_archives(spark, f"{scratch}/warc", payloads=False)
    assert records.select("archive").distinct().count() > 3
    got = [(r.url_key, r.captured_at, r.id) for r in merge_captures(records, range_captures=30).collect()]
    assert got == sorted(got) and len(got) == len(pages)


def test_merge_runs_matches_sorting():
    rng = random.Random(1)
    for count in (0, 1, 2, 3, 7, 16):
        runs = [sorted(rng.randrange(20) for _ in range(rng.randrange(12))) for _ in range(count)]
        merged = list(merge_runs(runs))
        assert [runs[r][i] for r, i in merged] == sorted(x for run in runs for x in run)
        assert merged == sorted(merged, key=lambda at: (runs[at[0]][at[1]], at))


def test_url_keys(spark):
    cases = {"http://www.Example.com/a?b=1#top": "com,example,www)/a?b=1", "https://user@example.com:8080": "com,example)/",
             "example.org/x": "org,example)/x", "": ")/", None: ""}
    df = spark.createDataFrame([(u,) for u in cases], "url string").select("url", url_key(F.col("url")).alias("key"))
    assert {r.url: r.key for r in df.collect()} == cases


def test_job_over_a_folder(spark, pages, scratch):
    spark.createDataFrame(pages, SCHEMA).write.parquet(f"{scratch}/pages.parquet")
    got = archived_pages(spark, scratch)
    assert {r[0]: tuple(r[1:5]) for r in got.collect()} == expected(pages)
    spark.createDataFrame([], SCHEMA).write.parquet(f"{scratch}/none/pages.parquet")
    assert archived_pages(spark, f"{scratch}/none").count() == 0
