"""Archives: round trips, revisits, and what the reader says about broken ones."""

from __future__ import annotations

import io
import struct

import pytest
import zstandard

from termstats.llm import warc


def test_pages_round_trip(spark, scratch):
    rows = [(1, "http://a/ b", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "u\r\nX: y", None), (4, "u", ""), (5, "u", "z" * 300_000), (None, "u", "<p>é</p>")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(2)
    archives = warc.write_archives(pages, f"file://{scratch}/archives")
    found = {r.record_id: r for r in warc.read_archives(archives).collect()}
    assert len(found) == len(rows) and not any(r.problem for r in found.values())
    kinds = {k: (r.record_type, r.refers_to, r.payload_bytes) for k, r in found.items()}
    assert kinds["<urn:page:1>"] == ("revisit", "<urn:page:2>", 9)
    assert kinds["<urn:page:2>"] == ("response", None, 9)
    assert kinds["<urn:page:3>"] == ("revisit", "<urn:page:4>", 0)
    assert kinds["<urn:page:>"] == ("response", None, 9)
    assert bytes(found["<urn:page:5>"].payload) == b"z" * 300_000
    assert warc.read_archives(warc.write_archives(pages.limit(0), f"file://{scratch}/none")).count() == 0


def test_listed_pages_keep_their_ids(spark, scratch):
    # Negative and repeated ids, and columns whose names the result has too.
    rows = [(-5, "u", "<p>a</p>", "x"), (-7, "u", "<p>a</p>", "x"), (3, "u", "<p>b</p>", "x"), (3, "u", "<p>b</p>", "x"), (None, "u", None, "x")]
    spark.createDataFrame(rows, "page_id long, url string, html string, record_type string").write.parquet(f"{scratch}/pages.parquet")
    found = [(r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in warc.archived_pages(spark, scratch).collect()]
    want = [(-5, "response", None, 8), (-7, "revisit", -5, 8), (3, "response", None, 8), (3, "response", None, 8), (None, "response", None, 0)]
    assert sorted(found, key=repr) == sorted(want, key=repr)


def test_unsupported_folders_stop_with_a_message():
    with pytest.raises(ValueError, match="cannot be kept in dbfs:/archives"):
        warc._store("dbfs:/archives")


def _problems(data: bytes) -> list[str | None]:
    return [p if f is None else warc.parse_record(f).get("problem") for f, p in warc._frames(io.BytesIO(data))]


def test_broken_archives_are_reported():
    record = warc._record(1, "u", b"payload", None, "2026-01-01T00:00:00Z")
    raw = b"dictionary of the archive" * 20
    plain = zstandard.ZstdCompressionDict(raw)
    frame = zstandard.ZstdCompressor(dict_data=plain).compress
    packed = zstandard.ZstdCompressor().compress(raw)  # the dictionary may itself be compressed
    for content in (raw, packed):
        head = struct.pack("<II", warc.DICTIONARY_FRAME, len(content)) + content
        assert _problems(head + frame(record) + frame(record)) == [None, None]
        assert _problems(head + frame(record) + frame(record)[:-5])[1] == "the last frame is cut short"
        assert "digest" in _problems(head + frame(record.replace(b"payload\r", b"Payload\r")))[0]
        assert "Content-Length" in _problems(head + frame(record[:-6] + b"\r\n\r\n"))[0]
        assert "lacks WARC-Date" in _problems(head + frame(record.replace(b"WARC-Date", b"X-Date")))[0]
    assert _problems(zstandard.ZstdCompressor().compress(record)) == [None]
    assert "cannot be decoded" in _problems(b"not an archive at all")[0]
