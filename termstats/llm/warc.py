"""Writing web pages as Zstandard-compressed WARC archives, and reading such archives.

An archive (``.warc.zst``) begins with a skippable frame that holds a dictionary; every
record after it is a frame of its own, compressed with that dictionary. Pages whose payload
another page also has are written as revisits, without the payload.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Callable, Iterator
from datetime import datetime, timezone
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.sinks.steps import keep, new_folder
from termstats.sources.tables import read_table

#: Magic number of the skippable frame that holds a dictionary, and that of a normal frame.
DICTIONARY_FRAME, ZSTD_FRAME = 0x184D2A5D, 0xFD2FB528
DICTIONARY_BYTES = 32_768

#: Uncompressed payload after which a task begins a new archive.
ARCHIVE_BYTES = 256_000_000

#: Largest record that is read; a longer one is reported, not loaded.
MAX_RECORD_BYTES = 1 << 30

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_REQUIRED = ("WARC-Type", "WARC-Record-ID", "WARC-Date", "Content-Length")
_RECORDS = (
    "archive string, record_id string, record_type string, target_uri string, refers_to string, "
    "payload_digest string, payload_bytes long, payload binary, problem string"
)


def _store(uri: str) -> tuple[fs.FileSystem, str]:
    """File system and path of a folder or file as Spark names it."""
    try:
        return fs.FileSystem.from_uri(re.sub(r"^s3[an]://", "s3://", uri))
    except (pa.ArrowInvalid, pa.ArrowNotImplementedError) as error:
        raise ValueError(f"archives cannot be kept in {uri}: use a local, hdfs, s3, gs or abfs folder") from error


def payload_digest(payload: bytes) -> str:
    """SHA-1 of a payload in upper-case base 32, as WARC headers carry it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _record(number: int | None, url: str | None, payload: bytes, original: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if original is not None else http + payload
    headers = {
        "WARC-Type": "response" if original is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if number is None else number}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%:/?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if original is not None:
        headers |= {"WARC-Refers-To": f"<urn:page:{original}>", "WARC-Profile": REVISIT_PROFILE}
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(samples: list[bytes]) -> zstandard.ZstdCompressionDict:
    """A dictionary learnt from some records, or made of them if they are too few to learn from."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:
        return zstandard.ZstdCompressionDict(b"".join(samples)[-DICTIONARY_BYTES:].rjust(8, b" "), dict_type=1)


def _write(folder: str, date: str) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _store(folder)
        store.create_dir(root, recursive=True)
        out, name, size, records = None, "", 0, 0

        def done() -> pa.RecordBatch:
            out.close()
            return pa.RecordBatch.from_pydict({"archive": [f"{folder}/{name}"], "records": [records]})

        for batch in batches:
            for begin in range(0, batch.num_rows, 500):
                rows = batch.slice(begin, 500).to_pylist()
                made = [_record(r["page_id"], r["url"], r["payload"] or b"", r["original"], date) for r in rows]
                if out is None:
                    name, size, records = f"{uuid.uuid4().hex}.warc.zst", 0, 0
                    out = store.open_output_stream(f"{root}/{name}")
                    dictionary = _dictionary([r[:4_096] for r in made])
                    raw = dictionary.as_bytes()
                    out.write(struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw)
                    compressor = zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)
                for record in made:
                    out.write(compressor.compress(record))
                size, records = size + sum(map(len, made)), records + len(made)
                if size >= ARCHIVE_BYTES:
                    yield done()
                    out = None
        if out is not None:
            yield done()

    return write


def write_archives(pages: DataFrame, folder: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write ``pages (page_id, url, html)`` into archives under ``folder``; other columns are ignored.

    Of pages with equal payloads of at least ``min_revisit_bytes``, the one with the largest
    page_id is a response and the others revisit it. A null html is an empty payload; a page
    without page_id is a response that nothing refers to. Returns the finished archives,
    ``archive, records``: files of tasks that were lost are not among them.
    """
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        "url",
        F.coalesce(F.col("html").cast("binary"), F.lit(b"")).alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    originals = (
        pages.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.min("page_id").alias("least"))
        .where("least < original")
        .select("digest", "original")
    )
    date = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = pages.join(originals, "digest", "left").select(
        "page_id", "url", "payload", F.when(F.col("page_id") < F.col("original"), F.col("original")).alias("original")
    )
    return keep(records.mapInArrow(_write(folder, date), "archive string, records long"), "archives")


def _frames(source: BinaryIO) -> Iterator[tuple[bytes | None, str | None]]:
    """Decompressed frames of an archive one after the other, or what is wrong with one."""
    head = source.read(8)
    magic, size = struct.unpack("<II", head) if len(head) == 8 else (0, 0)
    rest, decompressor = head, zstandard.ZstdDecompressor()
    if magic == DICTIONARY_FRAME:
        raw, rest = source.read(size), b""
        if len(raw) < size:
            yield None, "the dictionary is cut short"
            return
        if raw[:4] == struct.pack("<I", ZSTD_FRAME):
            raw = decompressor.decompress(raw, max_output_size=MAX_RECORD_BYTES)
        decompressor = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(raw))
    while rest or (rest := source.read(1 << 20)):
        frame, parts, length = decompressor.decompressobj(), [], 0
        try:
            while not frame.eof:
                parts.append(frame.decompress(rest))
                length += len(parts[-1])
                rest = frame.unused_data if frame.eof else source.read(1 << 20)
                if length > MAX_RECORD_BYTES:
                    parts = []
                if not frame.eof and not rest:
                    yield None, "the last frame is cut short"
                    return
        except zstandard.ZstdError as error:
            yield None, f"a frame cannot be decoded: {error}"  # where the next one begins is unknown
            return
        yield (b"".join(parts), None) if length <= MAX_RECORD_BYTES else (None, "a record is too long")


def parse_record(frame: bytes) -> dict:
    """Fields of one record; ``problem`` says what is wrong with its headers or lengths, if anything is."""
    head, _, body = frame.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8", "replace").split("\r\n")
    headers = {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}
    get = lambda name: headers.get(name.lower())
    out = {
        "record_id": get("WARC-Record-ID"),
        "record_type": get("WARC-Type"),
        "target_uri": get("WARC-Target-URI"),
        "refers_to": get("WARC-Refers-To"),
        "payload_digest": (get("WARC-Payload-Digest") or "").removeprefix("sha1:") or None,
    }
    missing = [name for name in _REQUIRED if not get(name)]
    if not re.fullmatch(r"WARC/1\.[01]", version):
        return out | {"problem": "it does not begin with a WARC version"}
    if missing:
        return out | {"problem": f"it lacks {', '.join(missing)}"}
    length = get("Content-Length")
    if not length.isdecimal() or len(body) != int(length) + 4 or not body.endswith(b"\r\n\r\n"):
        return out | {"problem": f"Content-Length is {length}, the block has {len(body) - 4} bytes"}
    http, _, payload = body[:-4].partition(b"\r\n\r\n")
    full = re.search(rb"(?im)^content-length:\s*(\d+)\s*$", http)
    out["payload_bytes"] = int(full[1]) if full else len(payload)
    if out["record_type"] == "revisit":
        return out
    out["payload"] = payload
    if out["payload_bytes"] != len(payload):
        return out | {"problem": f"the payload has {len(payload)} bytes, not {out['payload_bytes']}"}
    if out["payload_digest"] and out["payload_digest"] != payload_digest(payload):
        return out | {"problem": "the payload does not have its digest"}
    return out


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [field.split()[0] for field in _RECORDS.split(", ")]
    kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
    schema = pa.schema([(name, kinds.get(name, pa.string())) for name in names])
    for batch in batches:
        for archive in batch.column("archive").to_pylist():
            store, path = _store(archive)
            rows, size = [], 0
            with store.open_input_stream(path) as source:
                for frame, problem in _frames(source):
                    rows.append({"archive": archive} | (parse_record(frame) if frame is not None else {"problem": problem}))
                    size += len(frame or b"")
                    if size > 8_000_000:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, size = [], 0
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)


def read_archives(archives: DataFrame) -> DataFrame:
    """Records of the archives listed in column ``archive`` (a task reads whole archives).

    Returns one row for each record: ``archive, record_id, record_type, target_uri, refers_to,
    payload_digest, payload_bytes, payload, problem``. A revisit has no payload; its size and
    digest are those of the payload it stands for. ``problem`` is null for a valid record, and
    otherwise says what is wrong; a broken frame ends its archive.
    """
    # A fixed number: Spark would join the few bytes of all paths into one task.
    tasks = max(1, archives.count())
    return archives.select("archive").repartition(tasks, "archive").mapInArrow(_read, _RECORDS)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the pages of a folder of tables and list what the archives hold."""
    pages = read_table(spark, folder, "pages", ["page_id", "url", "html"])
    records = read_archives(write_archives(pages, new_folder(spark, "warc")))
    number = lambda column: F.regexp_extract(column, r"^<urn:page:(-?\d+)>$", 1).try_cast("long")
    return records.select(
        number("record_id").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        number("refers_to").alias("refers_to"),
        "problem",
    )
