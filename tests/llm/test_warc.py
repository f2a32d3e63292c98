import base64
import hashlib

from paperlake.llm.warc import read_archives, write_archives


def test_archives_round_trip(spark, tmp_path):
    """Pages made up for the test, with damaged-looking urls and texts that look like record headers."""
    odd = [None, "", "WARC/1.1\r\n\r\n", "\r\n\r\nContent-Length: 5", "é" * 9, "x" * 300_000]
    rows = [(i, f"http://h/{i}%0A\n", f"<p>page number {i % 400} of some site</p>" * 9) for i in range(900)] + [(1000 + i, None, h) for i, h in enumerate(odd * 2)]
    pages = spark.createDataFrame([(*r, "clash") for r in [*rows, (None, "u", "nobody")]], "page_id long, url string, html string, refers_to string").repartition(3)
    for least in (0, 8):
        folder = f"{tmp_path}/archive{least}"
        files = write_archives(pages, folder, min_bytes=least, file_bytes=20_000)
        out = read_archives(spark, folder, files).collect()
        assert len(out) == len(rows) + 1 and files.count() > 3
        last = {}
        for i, _, h in rows:
            last[h or ""] = max(i, last.get(h or "", 0))
        got = {r.page_id: r for r in out}
        for i, url, h in rows:
            data, r = (h or "").encode(), got[i]
            refers = last[h or ""] if last[h or ""] != i and len(data) >= least else None
            assert (r.url, r.refers_to, r.record_type) == (url, refers, "response" if refers is None else "revisit")
            assert (r.payload_bytes, r.payload_digest) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
            assert r.payload == (data if refers is None else None)
        assert got[None].payload == b"nobody"


def test_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(spark, str(tmp_path), write_archives(pages, str(tmp_path))).count() == 0


def test_addresses_are_written_as_they_are():
    from paperlake.llm.warc import record

    assert b"WARC-Target-URI: http://h/a%20b?c=%25\r\n" in record(1, "http://h/a%20b?c=%25", b"x", None, "2026-01-01T00:00:00Z")
