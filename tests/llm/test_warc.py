"""Archives round-trip, whatever the byte ranges they are read by."""

import gzip
import os

import pytest

from tillroll.llm import warc

PAGES = "page_id long, url string, html string, digest string"


def make(spark, rows):
    return spark.createDataFrame([(i, u, h, "clash") for i, u, h in rows], PAGES).repartition(3)


@pytest.fixture(scope="module")
def rows():
    html = [None, "", "<p>é</p>", "<p>é</p>", "x" * 300_000] + [f"<b>{i % 40}</b>" * (i % 90) for i in range(300)]
    return [(i, None if i % 50 == 0 else f"http://host/a b?q={i}\n", h) for i, h in enumerate(html)]


def test_pages_come_back(spark, rows):
    got = {r.page_id: r for r in warc.archive_pages(make(spark, rows)).collect()}
    first = {}
    for i, _, html in rows:
        data = (html or "").encode()
        keeper = first.setdefault(data, i)
        want = (i, len(data), warc.payload_digest(data), "response" if keeper == i else "revisit", None if keeper == i else keeper)
        assert tuple(got[i]) == want
    assert len(got) == len(rows)


def test_any_split_gives_every_record_once(spark, rows, tmp_path):
    folder = str(tmp_path / "archives")
    warc.write_archives(make(spark, rows), folder, min_revisit_bytes=10**9)
    for split in (1500, 70_001, 1 << 24):
        got = {r.record_id: bytes(r.payload) for r in warc.read_archives(spark, folder, split_bytes=split).collect()}
        assert got == {f"urn:x-page:{i}": (h or "").encode() for i, _, h in rows}
    part = next(f for f in os.listdir(folder) if f.startswith("part-"))
    with gzip.open(os.path.join(folder, part)) as f:  # any gzip reader can read the file
        assert f.read(8) == b"WARC/1.1"


def test_long_members_and_empty_table(spark, monkeypatch):
    data = bytes(17 << 20)
    assert gzip.decompress(warc._member(data, 1) + b"\0") == data
    assert warc.archive_pages(make(spark, [])).count() == 0
