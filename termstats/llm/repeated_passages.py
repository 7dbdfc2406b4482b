"""Removing passages that repeat across or inside documents.

Every window of 20 consecutive words gets a Rabin-Karp hash. Windows are dealt into
buckets by a second, independent hash and counted there: of equal windows the first (by
doc_id, then position) stays, the others are marked. Marked windows of a document merge
into maximal intervals of words, which are removed.

A task first settles repeats among its own documents, so that a passage found in a third of
all documents reaches its bucket once for each run of documents, not once for each document.
A window travels as about ten bytes: its hash, and its place as a difference from the one
before it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.llm.tables import read_documents
from termstats.llm.words import chunks, mix, split_words, windows
from termstats.sinks.steps import keep

WINDOW_WORDS = 20

#: Windows that meet in one task, about 150 bytes of memory each while they are counted.
WINDOWS_PER_BUCKET = 1_500_000

#: Bytes of text for each word, from below, to choose the number of buckets.
_BYTES_PER_WORD = 5

#: Columns of packed places, see ``_pack``.
_PLACES = ("docs", "counts", "steps")
_PACKED = "docs binary, counts binary, steps binary"


def _pack(docs: np.ndarray, starts: np.ndarray) -> tuple[bytes, bytes, bytes]:
    """Places sorted by document and start: the documents, their number of places, the steps.

    The steps' lowest bytes come first and their highest last, which compresses well.
    """
    new = np.ones(len(docs), dtype=bool)
    new[1:] = docs[1:] != docs[:-1]
    at = np.flatnonzero(new)
    steps = np.diff(starts, prepend=0)
    steps[at] = starts[at]
    counts = np.diff(np.append(at, len(docs))).astype(np.uint32)
    planes = np.ascontiguousarray(steps.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    return docs[at].tobytes(), counts.tobytes(), planes.tobytes()


def _unpack(docs: bytes, counts: bytes, steps: bytes) -> tuple[np.ndarray, np.ndarray]:
    each = np.frombuffer(counts, dtype=np.uint32).astype(np.int64)
    planes = np.frombuffer(steps, dtype=np.uint8).reshape(4, -1)
    sums = np.cumsum(np.ascontiguousarray(planes.T).view("<u4").ravel().astype(np.int64))
    before = np.concatenate([[0], sums])[np.cumsum(each) - each]
    return np.repeat(np.frombuffer(docs, dtype=np.int64), each), sums - np.repeat(before, each)


def _later(hashes: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Which windows have an equal one at an earlier place; places come in any order."""
    order = np.argsort(hashes)
    ranked = hashes[order]
    same = ranked[1:] == ranked[:-1]
    repeated = np.zeros(len(hashes), dtype=bool)
    repeated[1:] = same
    repeated[:-1] |= same
    order = order[repeated]
    order = order[np.lexsort((starts[order], docs[order], hashes[order]))]
    group = np.ones(len(order), dtype=bool)
    group[1:] = hashes[order[1:]] != hashes[order[:-1]]
    first = order[np.flatnonzero(group)[np.cumsum(group) - 1]] if len(order) else order
    out = np.zeros(len(hashes), dtype=bool)
    out[order] = (docs[order] != docs[first]) | (starts[order] != starts[first])
    return out


def _deal(buckets: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.sort_by("doc_id"), "text"):
                words = split_words(part.column("text"))
                hashes, begin, bounds = windows(words, WINDOW_WORDS)
                if not len(hashes):
                    continue
                each = np.diff(bounds)
                docs = np.repeat(part.column("doc_id").to_numpy(), each)
                starts = begin - np.repeat(words.first[:-1], each)
                words.value = mix(words.value + np.uint64(1))
                choice = (windows(words, WINDOW_WORDS)[0] % np.uint64(buckets)).astype(np.int32)
                later = _later(hashes, docs, starts)
                rows = []
                if later.any():
                    known = _pack(docs[later], starts[later])
                    rows.append((int(choice[0]), None, *known))
                order = np.flatnonzero(~later)
                order = order[np.argsort(choice[order], kind="stable")]
                cuts = np.append(np.flatnonzero(np.diff(choice[order], prepend=-1)), len(order))
                for a, b in zip(cuts[:-1], cuts[1:]):
                    own = order[a:b]
                    rows.append((int(choice[own[0]]), hashes[own].tobytes(), *_pack(docs[own], starts[own])))
                types = [pa.int32(), *[pa.binary()] * 4]
                names = ["bucket", "hashes", *_PLACES]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names)

    return deal


def _repeats_of_bucket(parts: int) -> Callable[[pa.Table], pa.Table]:
    """The windows of a bucket that are not the first of their kind, dealt by document into parts."""

    def repeats(rows: pa.Table) -> pa.Table:
        known, found = [], []
        for row in zip(*(rows.column(n).to_pylist() for n in ("hashes", *_PLACES))):
            (known if row[0] is None else found).append((row[0], *_unpack(*row[1:])))
        docs, starts = (np.concatenate([np.zeros(0, np.int64), *(k[i] for k in known)]) for i in (1, 2))
        if found:
            hashes = np.concatenate([np.frombuffer(f[0], dtype=np.uint64) for f in found])
            own_docs, own_starts = (np.concatenate([f[i] for f in found]) for i in (1, 2))
            later = _later(hashes, own_docs, own_starts)
            docs, starts = np.append(docs, own_docs[later]), np.append(starts, own_starts[later])
        part = (mix(docs.view(np.uint64)) % np.uint64(parts)).astype(np.int32)
        order = np.lexsort((starts, docs, part))
        docs, starts, part = docs[order], starts[order], part[order]
        cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part))
        packed = [(int(part[a]), *_pack(docs[a:b], starts[a:b])) for a, b in zip(cuts[:-1], cuts[1:])]
        types = [pa.int32(), *[pa.binary()] * 3]
        return pa.table({n: pa.array([r[i] for r in packed], types[i]) for i, n in enumerate(("part", *_PLACES))})

    return repeats


def _by_document(rows: pa.Table) -> pa.Table:
    """All marked windows of each document of a part."""
    places = [_unpack(*row) for row in zip(*(rows.column(n).to_pylist() for n in _PLACES))]
    docs, starts = (np.concatenate([p[i] for p in places]) for i in (0, 1))
    order = np.lexsort((starts, docs))
    docs, starts = docs[order], starts[order].astype(np.int32)
    cuts = np.flatnonzero(np.append(True, docs[1:] != docs[:-1]))
    lists = [own.tobytes() for own in np.split(starts, cuts[1:])]
    return pa.table({"doc_id": docs[cuts], "marked": pa.array(lists, pa.binary())})


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut the marked windows out of each text."""
    for batch in batches:
        out = []
        for doc, text, marked in zip(*(batch.column(n).to_pylist() for n in ("doc_id", "text", "marked"))):
            words = (text or b"").split()
            begins = ends = np.zeros(0, dtype=np.int64)
            if marked:
                starts = np.unique(np.frombuffer(marked, dtype=np.int32)).astype(np.int64)
                apart = np.flatnonzero(np.diff(starts) > WINDOW_WORDS)
                begins = starts[np.append(0, apart + 1)]
                ends = np.minimum(starts[np.append(apart, len(starts) - 1)] + WINDOW_WORDS, len(words))
            stays = np.ones(len(words), dtype=bool)
            for a, b in zip(begins.tolist(), ends.tolist()):
                stays[a:b] = False
            removed = len(words) - int(stays.sum())
            out.append((doc, len(words), removed, begins, ends, b" ".join(compress(words, stays) if removed else words)))
        if out:
            types = [pa.int64()] * 3 + [pa.list_(pa.int64())] * 2 + [pa.binary()]
            arrays = [pa.array(c, t) for c, t in zip(zip(*out), types)]
            names = ["doc_id", "n_words", "n_removed", "begins", "ends", "kept_text"]
            yield pa.RecordBatch.from_arrays([*arrays[:-1], arrays[-1].cast(pa.string())], names)


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Remove every word that lies in a window of 20 words seen earlier.

    Takes ``doc_id`` and ``text``; other columns are ignored. Earlier means a smaller
    doc_id, or the same document and an earlier start; windows are judged on the texts as
    given. Returns for each row ``doc_id, n_words, n_removed, begins, ends, kept_text``: the
    removed intervals of words (end exclusive) and the remaining words joined by one space.
    A null text has no words. A row without doc_id is compared with nothing and kept whole.
    Rows that repeat a doc_id are taken as copies of one document.
    """
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = int(size // _BYTES_PER_WORD // WINDOWS_PER_BUCKET) + 1
    marked = keep(
        documents.where("doc_id IS NOT NULL")
        .mapInArrow(_deal(buckets), f"bucket int, hashes binary, {_PACKED}")
        .groupBy("bucket")
        .applyInArrow(_repeats_of_bucket(buckets), f"part int, {_PACKED}"),
        "repeats",
    )
    by_document = marked.groupBy("part").applyInArrow(_by_document, "doc_id long, marked binary")
    return (
        documents.withColumn("text", F.col("text").cast("binary"))
        .join(by_document, "doc_id", "left")
        .mapInArrow(
            _remove, "doc_id long, n_words long, n_removed long, begins array<long>, ends array<long>, kept_text string"
        )
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What remains of each document of a folder of tables once repeated passages are gone."""
    return remove_repeated_passages(read_documents(spark, folder)).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )
