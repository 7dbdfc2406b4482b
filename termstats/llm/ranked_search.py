"""Ranked lexical search over all documents, through K2-treaps of a term-document grid.

Documents are indexed in blocks, each built where its texts are read, so texts are never
shuffled. A block is a grid with a row for each of its terms and a column for each of its
documents; the cell of a term in a document holds the term's impact there. The grid is kept
as a quadtree with one entry for each quarter that is not empty: four bits that say which of
its own quarters are not empty, and the greatest impact within, as the difference to that of
the quarter around it.

A search follows the rows of its terms down the tree together. The greatest impacts of all
rows over a range of documents bound the score of any document in it, so the most promising
ranges are halved first, and the rest of a block is left alone once its best documents are
certain. Many searches go down a block side by side.

Terms are the longest runs of letters, digits and characters outside ASCII; A-Z count as a-z.
In the index they are 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.llm.tables import read_documents
from termstats.llm.words import chunks, count_words, split_words
from termstats.operators.ranking import top_n_per_group
from termstats.sinks.steps import keep
from termstats.sources.tables import read_table

#: Bytes of text in one block of the index; a longer text has a block of its own.
BLOCK_BYTES = 4_000_000

#: Searches that are sent to a block together, and those of them that go down it side by side.
GROUP_SIZE, SIDE_BY_SIDE = 256, 64

#: Saturation of repeated terms, and the share (in percent) of it that follows the text's length.
SATURATION, LENGTH_PERCENT = 1.2, 25

_INDEX = "doc_ids array<long>, terms array<long>, documents array<int>, rows binary, depth int, quarters binary, drops binary"
_BITS = np.array([bin(v).count("1") for v in range(16)], dtype=np.uint8)


def _spread(values: np.ndarray) -> np.ndarray:
    """Put a zero bit before each bit of 32-bit values."""
    out = values.astype(np.uint64)
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        out = (out | (out << np.uint64(shift))) & np.uint64(mask)
    return out


@dataclass
class Treap:
    """A grid of positive values as a quadtree; entries are numbered level by level from the top."""

    depth: int
    quarters: np.ndarray
    greatest: np.ndarray
    first: np.ndarray

    @staticmethod
    def pack(rows: np.ndarray, columns: np.ndarray, values: np.ndarray) -> tuple[int, bytes, bytes]:
        """Depth, quarter bits and differences of the greatest values for cells (at least one)."""
        depth = max(int(rows.max()), int(columns.max())).bit_length()
        cells = (_spread(rows) << np.uint64(1)) | _spread(columns)
        order = np.argsort(cells)
        cells, greatest = cells[order], values[order].astype(np.int32)
        quarters, drops = [], []
        for _ in range(depth):
            above = cells >> np.uint64(2)
            begin = np.flatnonzero(np.concatenate([[True], above[1:] != above[:-1]]))
            bits = np.left_shift(np.uint8(1), (cells & np.uint64(3)).astype(np.uint8))
            quarters.append(np.bitwise_or.reduceat(bits, begin))
            top = np.maximum.reduceat(greatest, begin)
            drops.append(np.repeat(top, np.diff(np.append(begin, len(cells)))) - greatest)
            cells, greatest = above[begin], top
        drops.append(-greatest)
        nothing = [np.zeros(0, dtype=np.uint8)]
        drops = pa.compress(np.concatenate(drops[::-1]).astype(np.int32).tobytes(), "zstd", asbytes=True)
        return depth, np.concatenate([*nothing, *quarters[::-1]]).tobytes(), drops

    @staticmethod
    def unpack(depth: int, quarters: bytes, drops: bytes) -> Treap:
        quarters = np.frombuffer(quarters, dtype=np.uint8)
        below = _BITS[quarters].astype(np.int32)
        drops = np.frombuffer(pa.decompress(drops, 4 * (1 + int(below.sum())), "zstd"), dtype=np.int32)
        first = 1 + np.cumsum(below, dtype=np.int32) - below
        greatest = np.empty(len(drops), dtype=np.int32)
        greatest[0], begin, end = -drops[0], 0, 1
        for _ in range(depth):
            after = end + int(below[begin:end].sum())
            greatest[end:after] = np.repeat(greatest[begin:end], below[begin:end]) - drops[end:after]
            begin, end = end, after
        return Treap(depth, quarters, greatest, first)


def best_columns(
    treap: Treap, search: np.ndarray, rows: np.ndarray, weights: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``n`` columns with the greatest sums of weighted values, for many searches at once.

    Row ``rows[i]`` counts ``weights[i]`` times (0 or more) in search ``search[i]``; ``search``
    is sorted. Columns with equal sums come in their order; those with the sum 0 are left out.
    Returns searches, columns and sums.
    """
    begin = np.flatnonzero(np.concatenate([[True], search[1:] != search[:-1]])) if len(search) else np.zeros(0, dtype=np.int64)
    # Ranges of columns that are still open or settled, and, end to end, where each row stands in them.
    owner, column, level = search[begin], np.zeros(len(begin), dtype=np.int64), np.full(len(begin), treap.depth)
    size = np.diff(np.append(begin, len(search)))
    term, entry = np.arange(len(search), dtype=np.int32), np.zeros(len(search), dtype=np.int32)
    bound = np.add.reduceat(weights * treap.greatest[0], begin) if len(begin) else np.zeros(0, dtype=np.int64)
    width = n
    while True:
        order = np.lexsort((column, -bound, owner))
        fresh = np.concatenate([[True], owner[order][1:] != owner[order][:-1]])[: len(order)]
        place = np.arange(len(order)) - np.maximum.accumulate(np.where(fresh, np.arange(len(order)), 0))
        settled = level[order] == 0
        ahead = np.cumsum(settled) - settled
        ahead -= np.maximum.accumulate(np.where(fresh, ahead, 0))
        needed, chosen = np.zeros(len(order), dtype=bool), np.zeros(len(order), dtype=bool)
        needed[order] = (ahead < n) & (bound[order] > 0)
        chosen[order] = ~settled & (place < width)
        chosen &= needed
        if not chosen.any():
            order = order[needed[order]]
            return owner[order], column[order], bound[order]
        width *= 2
        rest = needed & ~chosen
        at, of_rest = np.repeat(chosen, size), np.repeat(rest, size)
        halves = _halves(treap, rows, weights, term[at], entry[at], owner[chosen], column[chosen], level[chosen] - 1, size[chosen])
        left = (owner[rest], column[rest], level[rest], size[rest], bound[rest], term[of_rest], entry[of_rest])
        owner, column, level, size, bound, term, entry = (np.concatenate(parts) for parts in zip(left, *halves))


def _halves(treap, rows, weights, term, entry, owner, column, level, size):
    """Both halves of ranges of columns, without those that none of their rows reaches."""
    begin = np.cumsum(size) - size
    lower = (rows[term] >> np.repeat(level, size)) & 1
    bits, first = treap.quarters[entry], treap.first[entry]
    for half in (0, 1):
        quarter = (2 * lower + half).astype(np.uint8)
        there = (bits >> quarter) & 1 > 0
        below = first + _BITS[bits & ((np.uint8(1) << quarter) - np.uint8(1))]
        worth = np.zeros(len(term), dtype=np.int64)
        worth[there] = weights[term[there]] * treap.greatest[below[there]]
        held = np.add.reduceat(there, begin, dtype=np.int64)
        some = held > 0
        yield (
            owner[some],
            column[some] + (half << level[some]),
            level[some],
            held[some],
            np.add.reduceat(worth, begin)[some],
            term[there],
            below[there],
        )


def _postings(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each distinct term of each text: text, term, occurrences; and the number of terms of each text."""
    words = split_words(texts, lower=True, bare=True)
    text = np.repeat(np.arange(words.texts), words.counts)
    order = np.lexsort((words.value, text))
    text, value = text[order], words.value[order]
    new = np.flatnonzero(np.concatenate([[True], (value[1:] != value[:-1]) | (text[1:] != text[:-1])])[: len(value)])
    return text[new], value[new].view(np.int64), np.diff(np.append(new, len(value))), words.counts


def _block(parts: list[pa.RecordBatch], documents: int, terms: int) -> pa.RecordBatch | None:
    """The index of one block of documents, in the order of their ids."""
    found, before = [], 0
    for part in parts:
        text, term, times, counts = _postings(part.column("text"))
        found.append((text + before, term, times, counts))
        before += len(counts)
    text, term, times, counts = (np.concatenate(x) for x in zip(*found))
    if not len(text):
        return None
    ids = pa.chunked_array([part.column("doc_id") for part in parts])
    full = np.flatnonzero(counts)
    order = full[pc.sort_indices(ids.take(pa.array(full)), null_placement="at_start").to_numpy()]
    column = np.zeros(before, dtype=np.int64)
    column[order] = np.arange(len(order))
    known, row, held = np.unique(term, return_inverse=True, return_counts=True)
    # Frequent terms have neighbouring rows, which keeps the tree small.
    place = np.empty(len(known), dtype=np.uint32)
    place[np.argsort(-held, kind="stable")] = np.arange(len(known))
    length = 100 - LENGTH_PERCENT + (LENGTH_PERCENT * counts * documents) // terms
    impact = (1_000_000_000 * times) // (1000 * times + round(10 * SATURATION) * length[text])
    depth, quarters, drops = Treap.pack(place[row], column[text], impact)
    return pa.RecordBatch.from_arrays(
        [
            pa.array([ids.take(pa.array(order)).to_pylist()], pa.list_(pa.int64())),
            pa.ListArray.from_arrays([0, len(known)], known),
            pa.ListArray.from_arrays([0, len(known)], held.astype(np.int32)),
            pa.array([place.tobytes()], pa.binary()),
            pa.array([depth], pa.int32()),
            pa.array([quarters], pa.binary()),
            pa.array([drops], pa.binary()),
        ],
        ["doc_ids", "terms", "documents", "rows", "depth", "quarters", "drops"],
    )


def build_index(documents: DataFrame) -> DataFrame:
    """Index the texts of ``documents (doc_id, text)``; the index is written to the shared folder.

    The texts are read twice, first for the number and the mean length of the documents that
    hold a term; others are not indexed. Each row of the result is a block: the ids of its
    documents, its terms with the number of documents that hold them, and its tree.
    """

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [count_words(part.column("text"), bare=True) for part in chunks(batch, "text")]
            filled, total = (sum(int(f(c)) for c in counts) for f in (np.count_nonzero, np.sum))
            yield pa.RecordBatch.from_pydict({"documents": [filled], "terms": [total]})

    totals = documents.select("text").mapInArrow(measure, "documents long, terms long")
    held, terms = totals.agg(F.coalesce(F.sum("documents"), F.lit(0)), F.coalesce(F.sum("terms"), F.lit(0))).first()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts, size = [], 0
        for batch in batches:
            for part in chunks(batch, "text"):
                added = part.column("text").nbytes
                if parts and size + added > BLOCK_BYTES:
                    yield from filter(None, [_block(parts, held, terms)])
                    parts, size = [], 0
                parts.append(part)
                size += added
        if parts:
            yield from filter(None, [_block(parts, held, terms)])

    return keep(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(index, _INDEX), "search-index")


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            text, term, times, _ = _postings(part.column("text"))
            yield pa.RecordBatch.from_arrays(
                [part.column("item_id").take(pa.array(text)), pa.array(term), pa.array(times)], ["item_id", "term", "uses"]
            )


def search(index: DataFrame, queries: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` best documents for each of ``queries (item_id, text)``: ``item_id, rank, doc_id, score``.

    A document's score is the sum of its impacts over the terms of the query, repeats included,
    each weighted by how few documents hold the term. Only scores above 0 count; equal ones are
    ranked by doc_id, a missing one first. If an ``item_id`` stands in several rows, the greatest
    text is asked for it; null is an id like others. Queries without a known term have no rows.
    Every group of queries meets every block of the index.
    """
    asked = queries.groupBy(F.col("item_id").cast("long").alias("item_id")).agg(F.max("text").alias("text"))
    terms = keep(asked.mapInArrow(_query_terms, "item_id long, term long, uses long"), "query-terms")
    documents = index.agg(F.coalesce(F.sum(F.size("doc_ids")), F.lit(0))).first()[0]
    held = (
        index.select(F.inline(F.arrays_zip("terms", "documents")))
        .join(terms.select(F.col("term").alias("terms")).distinct(), "terms", "left_semi")
        .groupBy(F.col("terms").alias("term"))
        .agg(F.sum("documents").alias("df"))
    )
    rarity = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.col("df") + 1)))
    groups = terms.agg(F.ceil(F.count_distinct("item_id") / GROUP_SIZE)).first()[0]
    grouped = (
        terms.join(held, "term")
        .select(F.struct("item_id", "term", (F.col("uses") * rarity).alias("weight")).alias("asked"))
        .groupBy(F.pmod(F.xxhash64("asked.item_id"), F.lit(max(groups, 1))).alias("group"))
        .agg(F.sort_array(F.collect_list("asked")).alias("asked"))
        .select("asked")
    )

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(batch.num_rows):
                yield _search_block(batch.slice(at, 1), n)

    found = index.drop("documents").crossJoin(grouped).mapInArrow(find, "item_id long, doc_id long, score long")
    best = top_n_per_group(found, ["item_id"], n, [F.desc("score"), F.asc_nulls_first("doc_id")])
    return best.select("item_id", "rank", "doc_id", "score")


def _search_block(row: pa.RecordBatch, n: int) -> pa.RecordBatch:
    asked = row.column("asked").flatten()
    items, wanted, weights = (asked.field(k) for k in range(3))
    wanted, weights = wanted.to_numpy(), weights.to_numpy()
    known = row.column("terms").flatten().to_numpy()
    # Queries are in the order of item_id, so each is a run of rows; a null id comes first.
    filled = items.fill_null(0).to_numpy()
    missing = np.asarray(items.is_null())
    search_no = np.cumsum(np.concatenate([[False], (filled[1:] != filled[:-1]) | (missing[1:] != missing[:-1])]))
    at = np.minimum(np.searchsorted(known, wanted), len(known) - 1)
    here = known[at] == wanted
    rows = np.frombuffer(row.column("rows")[0].as_buffer(), dtype=np.uint32)[at[here]].astype(np.int64)
    treap = Treap.unpack(*(row.column(name)[0].as_py() for name in ("depth", "quarters", "drops")))
    search_of, weights = search_no[here], weights[here]
    cuts = np.searchsorted(search_of, np.arange(0, search_no[-1] + 1 + SIDE_BY_SIDE, SIDE_BY_SIDE))
    found = [best_columns(treap, search_of[a:b], rows[a:b], weights[a:b], n) for a, b in zip(cuts[:-1], cuts[1:])]
    owner, column, score = (np.concatenate(parts) for parts in zip(*found))
    _, start = np.unique(search_no, return_index=True)
    return pa.RecordBatch.from_arrays(
        [items.take(pa.array(start[owner])), row.column("doc_ids").flatten().take(pa.array(column)), pa.array(score)],
        ["item_id", "doc_id", "score"],
    )


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 documents that answer each benchmark item best, for a folder of tables."""
    return search(build_index(read_documents(spark, folder)), read_table(spark, folder, "benchmark", ["item_id", "text"]))
