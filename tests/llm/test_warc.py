import gzip
import hashlib

import pytest

from strata.llm import warc

PAGES = "page_id bigint, url string, html string, digest string, payload string"


def expected(rows):
    stored = {}
    for page, _, html in rows:
        if len((html or "").encode()) >= 1000 and page is not None:
            stored[html] = max(page, stored.get(html, page))
    out = []
    for page, _, html in rows:
        raw, keeper = (html or "").encode(), stored.get(html)
        revisit = keeper is not None and keeper != page
        out.append((page, len(raw), hashlib.sha1(raw).hexdigest(), "revisit" if revisit else "response", keeper if revisit else None))
    return sorted(out, key=str)


@pytest.mark.parametrize("split_bytes", [700, 16 << 20])
def test_every_page_comes_back_once(spark, tmp_path, prose, split_bytes):
    big, short = "<p>" + prose(1, 400), "<p>same</p>"
    rows = [(i, f"http://a.example/{i}", f"<html>é {prose(i, 40)}") for i in range(60)]
    rows += [(100 + i, "http://b.example/a b\nc", big) for i in range(5)] + [(200, None, short), (201, None, short), (202, "u", None), (203, "u", ""), (204, "u", prose(8, 30_000))]
    rows += [(205, "u", "WARC/1.1\r\n\r\n\x1f\x8b\x08"), (206, "u", "x" * 999), (207, "u", "x" * 999), (208, "u", "y" * 1000), (209, "u", "y" * 1000)]
    pages = spark.createDataFrame([(*r, "d", "p") for r in rows], PAGES)
    records = warc.read_archives(warc.write_archives(pages, str(tmp_path / "out")), split_bytes)
    found = records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()
    assert sorted(map(tuple, found), key=str) == expected(rows)
    texts = {r["page_id"]: r["payload"] for r in records.where("record_type = 'response'").collect()}
    assert all(texts[i].decode() == (html or "") for i, _, html in rows if i in texts)


def test_archives_are_plain_gzip_and_empty_tables_make_none(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "<p>hi", "d", "p")], PAGES)
    archive = warc.write_archives(pages, str(tmp_path / "one")).first()["archive"]
    with gzip.open(archive) as file:
        assert file.read().startswith(b"WARC/1.1\r\nWARC-Type: response\r\n")
    assert warc.read_archives(warc.write_archives(spark.createDataFrame([], PAGES), str(tmp_path / "none"))).count() == 0
