"""Archives: what goes in comes out, frame by frame."""

from __future__ import annotations

import hashlib

import zstandard

from tiffin.llm import archives


def test_round_trip(spark, monkeypatch):
    monkeypatch.setattr(archives, "FRAME_BYTES", 3000)
    long, other = "é<p>" * 400, "x\r\n\r\nWARC/1.1\r\n" * 90
    rows = [(1, "http://a/ b\r\nX: y", long), (2, None, long), (3, "u", "short"), (4, "u", "short"), (5, "u", None), (6, "u", ""),
            (7, "u", other), (9, "u", long), (None, "u", other), (9, "u", long), *((i, "u", f"{i}" * 500) for i in range(20, 60))]
    pages = spark.createDataFrame([(*r, 0) for r in rows], "page_id long, url string, html string, frame int").repartition(3)
    index = archives.write_archives(pages)
    got = {r.page_id: r for r in archives.read_archives(index).collect()}
    assert index.count() == len(rows) and index.select("bundle", "frame").distinct().count() > 5
    for page, _, html in rows:
        payload = (html or "").encode()
        refers_to = {long: 9, other: 7}.get(html)
        revisit = refers_to is not None and refers_to != page
        r = got[page]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), hashlib.sha1(payload).hexdigest())
        assert (r.record_type, r.refers_to) == (("revisit", refers_to) if revisit else ("response", None))
        assert r.payload == (None if revisit else payload)
    assert archives.read_archives(archives.write_archives(pages.limit(0))).collect() == []


def test_index_finds_one_record_and_bundles_are_plain_zstandard(spark):
    pages = spark.createDataFrame([(i, "u", f"{i} " * 700) for i in range(50)], "page_id long, url string, html string")
    row = archives.write_archives(pages.coalesce(1)).where("page_id = 33").first()
    store, place = archives._location(row.bundle)
    with store.open_input_file(place) as file:
        at, size = archives.read_seek_table(file)[row.frame]
        frame = zstandard.ZstdDecompressor().decompress(file.read_at(size, at))
        file.seek(0)
        whole = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    (fields, block), = archives.read_records(frame[row.start:row.start + row.size])
    assert fields["WARC-Record-ID"] == "<urn:page:33>" and block.endswith(("33 " * 700).encode())
    assert len(list(archives.read_records(whole))) == 50
