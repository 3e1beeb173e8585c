import gzip
import hashlib
import io

from sluice.llm import warc


def rows():
    trap = "page about archives\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\nhello" + "é" * 600
    return [(1, "http://a.example/x", "a" * 1000), (7, "http://b.example/?q=1#f", "a" * 1000), (3, None, "a" * 1000),
            (4, "http://c.example", "b" * 999), (5, "http://c.example", "b" * 999), (6, "no url", trap), (8, "u", trap),
            (9, "http://d.example/\r\nX: y", None), (10, None, None), (11, "e", ""), (12, "f", "\n\r\n\x00<html> ")]


def test_pages_come_back(spark):
    repeated = [rows()[k] for k in (0, 1, 1, 3, 8)]
    pages = spark.createDataFrame([(*r, "x") for r in rows()] + [(*r, "again") for r in repeated],
                                  "page_id long, url string, html string, name string")
    want = []
    for page, _, html in rows():
        data = (html or "").encode()
        same = [p for p, _, h in rows() if (h or "").encode() == data and len(data) >= 1000]
        original = max(same, default=page)
        want.append((page, len(data), hashlib.sha1(data).hexdigest(), "response" if original == page else "revisit",
                     None if original == page else original))
    # Copies of a large page revisit it, also those of the page that holds the payload.
    want += [want[0], *[(*want[1][:3], "revisit", 7)] * 2, want[3], want[8]]
    assert sorted(map(tuple, warc.archived_pages(pages).collect())) == sorted(want)
    assert warc.archived_pages(pages.limit(0)).count() == 0


def test_archives_are_standard(spark, tmp_path):
    pages = spark.createDataFrame(rows(), "page_id long, url string, html string")
    warc.write_warc(pages, str(tmp_path / "w"))
    seen = []
    for file in (tmp_path / "w").glob("*.gz"):
        data = gzip.decompress(file.read_bytes())
        for fields, block in warc.parse_records(io.BytesIO(data)):
            assert int(fields["content-length"]) == len(block)
            seen.append(fields["warc-type"])
    assert len(seen) == 3 * len(rows()) and seen.count("revisit") == 3
    captures = warc.assemble(warc.read_warc(spark, str(tmp_path / "w"))).collect()
    assert len(captures) == len(rows())
    by_page = {c.metadata.payload: c for c in captures}
    whole = by_page[b"page_id: 12\r\n"]
    assert bytes(whole.response.payload).decode() == rows()[-1][2] and whole.request.http_head.startswith("GET f HTTP")


def test_incomplete_captures(spark):
    records = spark.createDataFrame(
        [("r1", "response", None), ("q2", "request", "r2"), ("m1", "metadata", "r1"), ("i", "warcinfo", None), ("q3", "request", None)],
        "record_id string, type string, concurrent_to string")
    got = {r.capture: (r.request is None, r.response is None, r.metadata is None) for r in warc.assemble(records).collect()}
    assert got == {"r1": (True, False, False), "r2": (False, True, True)}
