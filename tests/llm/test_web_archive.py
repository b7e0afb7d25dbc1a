"""Web archives: exact round trip through files and index."""

from __future__ import annotations

import gzip
import hashlib

from clicktrail.llm.web_archive import read_records, write_archives


def test_pages_survive_the_round_trip(spark, tmp_path):
    long, other = "é\r\n\r\n" * 400, "x" * 999
    pages = [(1, "http://a.example/ b", long), (9, None, long), (4, "http://c.example/", long), (5, "u", other), (6, "u", other), (7, "u", None), (8, "u", ""), (None, "u", "no id"), (-3, "u", long)]
    index = write_archives(spark.createDataFrame([(*p, 1) for p in pages], "page_id bigint, url string, html string, offset int"), str(tmp_path / "warc"))
    rows = {r.page_id: r for r in read_records(index).collect()}
    assert len(rows) == index.count() == len(pages)
    for page_id, url, html in pages:
        payload, revisit = (html or "").encode(), html == long and page_id != 9
        row = rows[page_id]
        assert (row.url, row.record_type, row.refers_to) == (url, "revisit" if revisit else "response", 9 if revisit else None)
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert row.payload == (None if revisit else payload)


def test_selected_records_are_read_alone_and_archives_are_plain_gzip(spark, tmp_path):
    pages = spark.range(300).selectExpr("id as page_id", "concat('http://a.example/', id) as url", "repeat(string(id), 50) as html")
    index = write_archives(pages.repartition(3), str(tmp_path / "warc"))
    chosen = read_records(index.where("url in ('http://a.example/7', 'http://a.example/250')")).collect()
    assert {(r.page_id, r.payload.decode()) for r in chosen} == {(7, "7" * 50), (250, "250" * 50)}
    data = b"".join(gzip.decompress(f.read_bytes()) for f in (tmp_path / "warc").iterdir())
    assert data.count(b"WARC/1.1\r\n") == 300
    assert read_records(write_archives(pages.limit(0), str(tmp_path / "none"))).count() == 0
