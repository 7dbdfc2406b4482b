"""Finding benchmark passages in training texts, also where words were replaced.

Spaced seeds: a mask lays over consecutive words and ignores some of them, so words that were
replaced there do not matter. Each mask gives one hash for every position of the benchmark
items and of the documents. Equal hashes are hits; around each hit the two texts are laid side
by side and compared word by word. The masks leave no gap: wherever the words that may differ
stand in an overlap, some mask fits between them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.llm.tables import read_documents
from termstats.llm.words import Words, chunks, mix, split_words
from termstats.sources.tables import read_table

#: ``1`` marks words that must agree, ``0`` words that are ignored. Whichever 3 of 13 words in
#: a row are replaced, one of these masks fits somewhere among the 13 and ignores all three.
MASKS = ("1101111", "11010111", "111001011", "1101000111", "11110000101")

#: An overlap is this many words in a row (all of a shorter item) of which this share agree.
MIN_OVERLAP = 13
MIN_AGREEING_PERCENT = 75

#: Bytes of benchmark text that are compared in one pass over the documents.
BLOCK_BYTES = 16_000_000

#: Hits that are compared at once.
HITS = 200_000

_RESULT = "doc_id long, item_id long, begin long, end long, agreeing long"


def _seeds(words: Words, mask: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the masked words at each position inside a text, and these positions."""
    at = np.arange(max(len(words.value) - len(mask) + 1, 0))
    text = np.searchsorted(words.first, at, side="right")
    at = at[at + len(mask) <= words.first[np.minimum(text, words.texts)]]
    out = np.full(len(at), int(mask, 2) + 1, dtype=np.uint64)
    for k, used in enumerate(mask):
        if used == "1":
            out = (out + words.value[at + k]) * np.uint64(0x9E3779B97F4A7C15)
    return mix(out), at


def _parts(size: int) -> list[tuple[int, int]]:
    """Cut a short item into one part more than words of it may differ, so that one part is intact."""
    parts = size * (100 - MIN_AGREEING_PERCENT) // 100 + 1
    return [(size * k // parts, size * (k + 1) // parts) for k in range(parts)]


class Benchmark:
    """Words and seeds of a block of benchmark items."""

    def __init__(self, items: pa.Table) -> None:
        self.item = items.column("item_id").to_numpy()
        words = split_words(items.column("text").combine_chunks(), lower=True, bare=True)
        self.value, self.first = words.value, words.first
        self.need = np.minimum(words.counts, MIN_OVERLAP)
        long = np.repeat(words.counts >= MIN_OVERLAP, words.counts)
        starts: dict[str, list[np.ndarray]] = {}
        for size in range(1, MIN_OVERLAP):
            for begin, end in _parts(size):
                own = words.first[:-1][words.counts == size] + begin
                if len(own):
                    starts.setdefault("1" * (end - begin), []).append(own)
        self.seeds = []
        for mask in (*MASKS, *starts):
            hashes, at = _seeds(words, mask)
            own = np.flatnonzero(np.isin(at, np.concatenate(starts[mask])) if mask in starts else long[at])
            own = own[np.argsort(hashes[own], kind="stable")]
            hashes, at = hashes[own], at[own]
            filter_ = np.zeros(1 << 22, dtype=bool)
            filter_[hashes >> np.uint64(42)] = True
            self.seeds.append((mask, hashes, at, np.packbits(filter_)))

    def hits(self, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of a document word and a benchmark word whose seeds are equal, some at a time."""
        for mask, hashes, at, packed in self.seeds:
            own, where = _seeds(words, mask)
            filter_ = np.unpackbits(packed).view(bool)
            maybe = np.flatnonzero(filter_[own >> np.uint64(42)])
            low = np.searchsorted(hashes, own[maybe])
            count = np.searchsorted(hashes, own[maybe], side="right") - low
            last = np.cumsum(count)
            for k in range(0, int(count.sum()), HITS):
                hit = np.arange(k, min(k + HITS, int(last[-1])))
                which = np.searchsorted(last, hit, side="right")
                yield where[maybe[which]], at[hit - (last - count)[which] + low[which]]


def _alignments(bench: Benchmark, words: Words) -> np.ndarray:
    """Document, item and shift of the hits around which enough words agree, each once."""
    near = np.arange(1 - MIN_OVERLAP, MIN_OVERLAP)
    found = [np.zeros((0, 3), dtype=np.int64)]
    for mine, theirs in bench.hits(words):
        doc = np.searchsorted(words.first, mine, side="right") - 1
        item = np.searchsorted(bench.first, theirs, side="right") - 1
        low = np.maximum(words.first[doc] - mine, bench.first[item] - theirs)
        high = np.minimum(words.first[doc + 1] - mine, bench.first[item + 1] - theirs)
        sums = np.zeros((len(near) + 1, len(mine)), dtype=np.int8)
        for k, step in enumerate(near.tolist()):
            equal = words.value.take(mine + step, mode="clip") == bench.value.take(theirs + step, mode="clip")
            sums[k + 1] = sums[k] + (equal & (low <= step) & (step < high))
        most = (sums[MIN_OVERLAP:] - sums[:-MIN_OVERLAP]).max(axis=0).astype(np.int64)
        good = np.flatnonzero(100 * most >= MIN_AGREEING_PERCENT * bench.need[item])
        found.append(np.unique(np.stack([doc, item, mine - theirs], axis=1)[good], axis=0))
    return np.unique(np.concatenate(found), axis=0)


def _overlaps(bench: Benchmark, words: Words) -> tuple[np.ndarray, ...]:
    """Document, item, and the words of the overlap in each alignment."""
    rows = []
    for d, i, shift in _alignments(bench, words).tolist():
        low = max(int(bench.first[i]), int(words.first[d]) - shift)
        high = min(int(bench.first[i + 1]), int(words.first[d + 1]) - shift)
        equal = bench.value[low:high] == words.value[low + shift : high + shift]
        need = int(bench.need[i])
        if len(equal) < need:
            continue
        sums = np.concatenate([[0], np.cumsum(equal)])
        good = np.flatnonzero(100 * (sums[need:] - sums[:-need]) >= MIN_AGREEING_PERCENT * need)
        if len(good):
            begin, end = int(good[0]), int(good[-1]) + need
            at = low + shift - int(words.first[d])
            rows.append((d, i, begin + at, end + at, int(sums[end] - sums[begin])))
    return tuple(np.array(rows, dtype=np.int64).reshape(-1, 5).T)


def _search(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bench = shared.value
        for batch in batches:
            for part in chunks(batch, "text"):
                doc, item, *rest = _overlaps(bench, split_words(part.column("text"), lower=True, bare=True))
                if len(doc):
                    columns = [part.column("doc_id").take(pa.array(doc)), pa.array(bench.item[item]), *map(pa.array, rest)]
                    yield pa.RecordBatch.from_arrays(columns, ["doc_id", "item_id", "begin", "end", "agreeing"])

    return search


def benchmark_overlaps(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Overlaps of documents (``doc_id, text``) with benchmark items (``item_id, text``).

    Returns one row for each document and item that overlap, with the interval of the
    document's words (``begin`` to ``end``, exclusive; words are runs of letters and digits)
    and how many of them agree. Case and punctuation make no difference. Documents without an
    overlap have no row. Null texts, and items without a word, overlap with nothing. An item of a
    few words overlaps with every document that has them in a row, so leave out items that are
    too short to tell anything. Other columns are ignored; repeated items give repeated rows for
    their own ids only.

    Benchmark items travel to the workers in blocks of bounded size, one pass over the
    documents for each block; benchmarks usually fit into one.
    """
    spark = documents.sparkSession
    items = benchmark.select(F.col("item_id").cast("long").alias("item_id"), "text").where(
        "item_id IS NOT NULL AND text IS NOT NULL"
    )
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = int(size // BLOCK_BYTES) + 1
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("text IS NOT NULL")
    found = None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block).toArrow()
        shared = spark.sparkContext.broadcast(Benchmark(own))
        part = documents.mapInArrow(_search(shared), _RESULT)
        found = part if found is None else found.unionByName(part)
    return (
        found.groupBy("doc_id", "item_id")
        .agg(F.max(F.struct("agreeing", "begin", "end")).alias("best"))
        .select("doc_id", "item_id", "best.begin", "best.end", "best.agreeing")
    )


def plain_text(text: Column | str) -> Column:
    """The words of a text in lower case with one space between them; words are as in overlaps."""
    return F.trim(F.regexp_replace(F.lower(text), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+", " "))


def whole_line_matches(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Documents with a line that is a benchmark item: distinct ``doc_id, item_id``.

    Case and punctuation make no difference; items without a word match nothing. This finds
    items of a few words, which may stand inside any sentence by chance.
    """
    items = benchmark.select("item_id", plain_text("text").alias("line")).where("line != ''")
    if items.isEmpty():
        return documents.select("doc_id").limit(0).join(items.select("item_id"))
    lines = documents.select("doc_id", F.explode(F.array_distinct(F.split("text", r"\n"))).alias("line"))
    return lines.select("doc_id", plain_text("line").alias("line")).join(items, "line").select("doc_id", "item_id").distinct()


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages found in the documents of a folder of tables."""
    return benchmark_overlaps(read_documents(spark, folder), read_table(spark, folder, "benchmark", ["item_id", "text"]))
