import base64
import gzip
import hashlib
import os

from lakecraft.llm.warc import archive_pages, pages_archived, read_warc


def test_pages_round_trip(spark, tmp_path):
    pages = [(5, "http://a/1", "<p>é</p>"), (2, "http://a/2", "<p>é</p>"), (9, "http://a/\r\nX: y", "<p>é</p>"), (3, None, None), (4, "u", ""),
             (7, "v", "big " * 100_000), (8, "w", "WARC/1.1\r\n\r\n\r\n"), (8, "w", "WARC/1.1\r\n\r\n\r\n"), (None, "x", "no id"), (None, "x", "<p>é</p>")]
    df = spark.createDataFrame([(*p, "other", 1) for p in pages], "page_id long, url string, html string, digest string, first int")
    archive_pages(df, f"{tmp_path}/a")
    got = read_warc(spark, f"{tmp_path}/a").collect()
    assert len(got) == len(pages)
    first = {}
    for i, _, html in pages:
        first[html or ""] = min(i if i is not None else 1e9, first.get(html or "", 1e9))
    plain = []
    for i, url, html in pages:
        body, one = (html or "").encode(), first[html or ""]
        again = i != one and one < 1e9
        plain.append((f"<urn:page:{i}>".replace("None", "null"), "revisit" if again else "response", f"<urn:page:{one}>" if again else None, len(body),
                      b"" if again else body, "sha1:" + base64.b32encode(hashlib.sha1(body).digest()).decode(), url and url.replace("\r\n", "%0D%0A")))
    assert sorted(((r.record_id, r.record_type, r.refers_to, r.payload_bytes, bytes(r.payload), r.payload_digest, r.target_uri) for r in got), key=repr) == sorted(plain, key=repr)


def test_small_payloads_are_always_written(spark, tmp_path):
    df = spark.createDataFrame([(1, "a", "xx"), (2, "b", "xx"), (3, "c", "xxxx"), (4, "d", "xxxx")], "page_id long, url string, html string")
    archive_pages(df, f"{tmp_path}/a", revisit_bytes=3)
    assert {r.record_id: r.record_type for r in read_warc(spark, f"{tmp_path}/a", payload=False).collect()} == {
        "<urn:page:1>": "response", "<urn:page:2>": "response", "<urn:page:3>": "response", "<urn:page:4>": "revisit"}


def test_conditions_are_pushed_into_the_read(spark, tmp_path):
    df = spark.createDataFrame([(i, f"http://h{i % 3}/{i}", f"text {i % 40}") for i in range(100)], "page_id long, url string, html string")
    archive_pages(df, f"{tmp_path}/a")
    rows = read_warc(spark, f"{tmp_path}/a").where("record_type = 'response' AND target_uri LIKE 'http://h1/%' AND payload_bytes > 6")
    assert {r.record_id for r in rows.collect()} == {f"<urn:page:{i}>" for i in range(40) if i % 3 == 1 and i % 40 > 9}
    plan = rows._jdf.queryExecution().executedPlan().toString()
    assert "payload_bytes" in plan.split("Filter")[1].split("\n")[0] and "target_uri" not in plan.split("Filter")[1].split("\n")[0]


def test_archives_of_other_tools(spark, tmp_path):
    """Made-up records: plain files, members without a size, folded headers, blocks that are not HTTP."""
    info = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nWARC-Record-ID: <urn:a>\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
    http = b"HTTP/1.1 200 OK\r\nX: y\r\n\r\n" + b"z" * 300_000
    page = b"WARC/1.0\r\nWARC-Type: response\r\nWARC-Target-URI: http://x/\r\n  y\r\nContent-Type: application/http;msgtype=response\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (len(http), http)
    (tmp_path / "a.warc").write_bytes(info + page + info)
    (tmp_path / "b.warc.gz").write_bytes(gzip.compress(page) + gzip.compress(info))
    (tmp_path / "c.warc").write_bytes(b"")
    (tmp_path / "notes.txt").write_bytes(b"not an archive")
    rows = read_warc(spark, str(tmp_path))
    assert sorted((r.record_type, r.payload_bytes) for r in rows.collect()) == [("response", 300_000)] * 2 + [("warcinfo", 4)] * 3
    assert [r.target_uri for r in rows.where("record_type = 'response'").collect()] == ["http://x/ y"] * 2
    assert rows.where("record_type IN ('warcinfo', 'metadata')").count() == 3


def test_no_pages(spark, tmp_path):
    archive_pages(spark.createDataFrame([], "page_id long, url string, html string"), f"{tmp_path}/a")
    assert read_warc(spark, f"{tmp_path}/a").count() == 0


def test_whole_table(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    pages = spark.read.parquet(f"{tables}/pages.parquet").collect()
    got = {r.page_id: r for r in pages_archived(spark, tables).collect()}
    assert len(got) == len(pages)
    for page in pages:
        body = (page.html or "").encode()
        assert (got[page.page_id].payload_bytes, got[page.page_id].payload_digest) == (len(body), base64.b32encode(hashlib.sha1(body).digest()).decode())
