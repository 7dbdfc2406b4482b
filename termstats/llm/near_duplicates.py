"""Near-duplicate documents by a multi-index Hamming join of b-bit MinHash signatures.

1. A document's shingle set (runs of five words, A-Z as a-z) gives a signature of 64
   MinHash values, 16 bits each. Documents with equal sets become one node.
2. Signatures are split into 12 chunks. Two that differ in at most ``MAX_DISTANCE`` (23) of
   64 values have, by the pigeonhole principle, a chunk with at most one difference, so
   each chunk is indexed once for every value that may be wrong. Each pair within the
   distance thereby shares a key. At a similarity of 0.85 more than 23 values differ about
   once in 100,000 pairs.
3. Nodes that share a key are compared by their signatures, and those within the distance hang
   together as a cluster. Keys with the same nodes are compared once; a key with very many
   nodes is cut into blocks, and each two blocks meet in a task of their own.
4. Clusters are cut into blocks of bounded size as well, and each pair of blocks is compared
   on the full shingle sets.
5. Both comparisons return a spanning forest of the links they find, not the links. Components of
   the last forests are the result, the same as if all links had been listed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.llm.tables import read_documents
from termstats.llm.words import chunks, mix, release_memory, split_words, windows
from termstats.operators.components import connected_components
from termstats.operators.joins import bounded_broadcast
from termstats.sinks.steps import keep

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 85
VALUES = 64
CHUNKS = 12
MAX_DISTANCE = 2 * CHUNKS - 1

#: Nodes of a key that are compared at once with each other or with as many more.
KEY_BLOCK = 4_096

#: Shingles (and 200 for each document) that one block of a cluster holds on average.
BLOCK_SIZE = 250_000

_BOUNDS = np.linspace(0, VALUES, CHUNKS + 1).astype(int)
_MULTIPLIERS = (mix(np.arange(1, VALUES + 1, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)


def _shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of each text, end to end, and where each text's begin."""
    hashes, _, bounds = windows(split_words(texts, lower=True), SHINGLE_WORDS, whole_if_shorter=True)
    for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        hashes[begin:end].sort()
    new = np.ones(len(hashes), dtype=bool)
    new[1:] = hashes[1:] != hashes[:-1]
    new[bounds[:-1][bounds[:-1] < len(hashes)]] = True
    return hashes[new], np.concatenate([[0], np.cumsum(new)])[bounds]


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in chunks(batch, "text"):
            hashes, bounds = _shingle_sets(part.column("text"))
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            sums = np.zeros((2, len(sizes)), dtype=np.uint64)
            signatures = np.zeros((len(sizes), VALUES), dtype=np.uint16)
            if len(full):
                at = bounds[:-1][full]
                sums[0, full] = np.add.reduceat(hashes, at)
                sums[1, full] = np.add.reduceat(mix(hashes + np.uint64(1)), at)
                short = (hashes >> np.uint64(32)).astype(np.uint32)
                for k, by in enumerate(_MULTIPLIERS):
                    least = np.minimum.reduceat(short * by, at)
                    signatures[full, k] = (mix(least.astype(np.uint64)) & np.uint64(0xFFFF)).astype(np.uint16)
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("doc_id"),
                    pa.array(sizes),
                    pa.array(sums[0].view(np.int64)),
                    pa.array(sums[1].view(np.int64)),
                    pa.array([row.tobytes() for row in signatures], pa.binary()),
                ],
                ["doc_id", "n_shingles", "set_a", "set_b", "signature"],
            )
    release_memory()


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One key for each chunk of a signature and each of its values that may differ."""
    place = mix(np.arange(1, VALUES + 1, dtype=np.uint64))
    for batch in batches:
        if not batch.num_rows:
            continue
        signatures = np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype=np.uint16)
        values = mix(signatures.reshape(-1, VALUES).astype(np.uint64) + place)
        keys = np.empty_like(values)
        for begin, end in zip(_BOUNDS[:-1], _BOUNDS[1:]):
            part = values[:, begin:end]
            keys[:, begin:end] = part.sum(axis=1, keepdims=True) - part + place[begin:end]
        nodes = np.repeat(batch.column("node").to_numpy(), VALUES)
        yield pa.RecordBatch.from_arrays([pa.array(mix(keys).ravel().view(np.int64)), pa.array(nodes)], ["key", "node"])
    release_memory()


def _differences(signatures: np.ndarray, others: np.ndarray) -> np.ndarray:
    """In how many values signatures differ from others."""
    eights = (signatures != others).view(np.uint64).sum(axis=1, dtype=np.uint64)  # each byte counts up to 8
    return (eights * np.uint64(0x0101010101010101)) >> np.uint64(56)


def _connect(signatures: np.ndarray) -> np.ndarray:
    """For each signature the first one that steps of at most ``MAX_DISTANCE`` lead to.

    Signatures that already hang together are not compared again, so near copies of one text
    take one pass and not one for each of them.
    """
    label = np.arange(len(signatures))
    for k in range(len(signatures) - 1):
        apart = k + 1 + np.flatnonzero(label[k + 1 :] != label[k])
        if not len(apart):
            if (label == label[k]).all():
                break
            continue
        near = apart[_differences(signatures[apart], signatures[k]) <= MAX_DISTANCE]
        if len(near):
            joined = np.unique(np.append(label[near], label[k]))
            label[np.isin(label, joined)] = joined[0]
    return label


def _whole_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Cut sorted rows into tables that split no ``group``."""
    rest = None
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch])
        table = pa.concat_tables([rest, table]) if rest is not None else table
        group = table.column("group").to_numpy()
        last = int(np.argmax(group == group[-1]))
        if last:
            yield table.slice(0, last)
        rest = table.slice(last)
    if rest is not None:
        yield rest


def _compare_signatures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Link the nodes of each group whose signatures are within the distance, as a forest."""
    for rows in _whole_groups(batches):
        nodes, group = rows.column("node").to_numpy(), rows.column("group").to_numpy()
        signatures = np.frombuffer(b"".join(rows.column("signature").to_pylist()), dtype=np.uint16).reshape(-1, VALUES)
        begin = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        size = np.diff(np.append(begin, len(group)))
        hub = np.repeat(begin, size)
        far = _differences(signatures, signatures[hub]) > MAX_DISTANCE
        for k in np.flatnonzero(np.logical_or.reduceat(far, begin)).tolist():
            own = slice(begin[k], begin[k] + size[k])
            hub[own] = begin[k] + _connect(signatures[own])
        found = hub != np.arange(len(hub))
        yield pa.RecordBatch.from_arrays([pa.array(nodes[found]), pa.array(nodes[hub[found]])], ["node", "hub"])
    release_memory()


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the texts by their shingle sets."""
    for batch in batches:
        for part in chunks(batch, "text"):
            hashes, bounds = _shingle_sets(part.column("text"))
            sets = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
            names = ["node", "cluster", "block", "blocks"]
            yield pa.RecordBatch.from_arrays([*(part.column(n) for n in names), pa.array(sets, pa.binary())], [*names, "shingles"])
    release_memory()


def _shared(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sizes of the intersections of the ``left`` sets with the ``right`` ones."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = counts[column] > 1
    rows, column = rows[common], (np.cumsum(counts > 1) - 1)[column[common]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    out, width = np.zeros((len(left), len(right)), dtype=np.float32), 1024
    for begin in range(0, int(column[-1]) + 1 if len(column) else 0, width):
        a, b = np.searchsorted(column, [begin, begin + width])
        has = np.zeros((len(sets), width), dtype=np.float32)
        has[rows[a:b], column[a:b] - begin] = 1
        out += has[left] @ has[right].T
    return out


def _compare_blocks(rows: pa.Table) -> pa.Table:
    """Link the documents of two blocks (or within one) and return a forest of the links."""
    nodes = rows.column("node").to_numpy()
    blocks = rows.column("block").to_numpy()
    sets = [np.frombuffer(s, dtype=np.uint64) for s in rows.column("shingles").to_pylist()]
    sizes = np.array([len(s) for s in sets], dtype=np.float32)
    left = np.flatnonzero(blocks == blocks.min())
    right = np.flatnonzero(blocks == blocks.max())
    shared = _shared(sets, left, right)
    linked = 100 * shared >= MIN_SIMILARITY_PERCENT * (sizes[left][:, None] + sizes[right] - shared)
    a, b = np.nonzero(linked)
    a, b = left[a], right[b]
    hub, before = nodes.copy(), None
    while before is None or (hub != before).any():
        before = hub.copy()
        np.minimum.at(hub, a, before[b])
        np.minimum.at(hub, b, before[a])
    found = hub != nodes
    return pa.table({"node": nodes[found], "hub": hub[found]})


def shingle_signatures(documents: DataFrame) -> DataFrame:
    """Size, digest and MinHash signature of the shingle set of each document."""
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _sign, "doc_id long, n_shingles long, set_a long, set_b long, signature binary"
    )


def candidate_edges(nodes: DataFrame) -> DataFrame:
    """Link nodes that share a key and whose signatures are within the distance.

    Takes ``node`` and ``signature``. Returns ``node, hub``, enough links to connect all such nodes.
    """
    keys = nodes.select("node", "signature").mapInArrow(_index, "key long, node long")
    groups = (
        keys.groupBy("key")
        .agg(F.count("*").alias("size"), F.min("node").alias("a"), F.max("node").alias("b"), F.bit_xor(F.xxhash64("node")).alias("c"))
        .where("a < b")
        .groupBy("size", "a", "b", "c")  # keys with the same nodes would find the same links
        .agg(F.min("key").alias("key"))
        .select("key", F.ceil(F.col("size") / KEY_BLOCK).cast("int").alias("blocks"))
    )
    block = F.pmod(F.xxhash64("node"), "blocks").cast("int")
    others = F.when(F.col("blocks") == 1, F.array(F.lit(0))).otherwise(
        F.array_except(F.sequence(F.lit(0), F.col("blocks") - 1), F.array("block"))
    )
    return (
        keys.join(groups, "key")
        .withColumn("block", block)
        .withColumn("other", F.explode(others))
        .select("node", F.xxhash64("key", F.least("block", "other"), F.greatest("block", "other")).alias("group"))
        .join(nodes.select("node", "signature"), "node")
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(_compare_signatures, "node long, hub long")
        .distinct()
    )


def near_duplicates(documents: DataFrame) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of at least 0.85.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns for each row
    ``doc_id, n_shingles, component_id, kept``: the size of its shingle set, the smallest
    doc_id that links lead to, and whether that is its own. A text of fewer than five words
    has one shingle, all of it; a null text or one without words has none and stands alone.
    Rows with the same doc_id count as one document. A row without doc_id is kept and has
    no component.
    """
    signed = keep(shingle_signatures(documents), "signatures")
    nodes = keep(
        signed.where("n_shingles > 0 AND doc_id IS NOT NULL")
        .groupBy("set_a", "set_b")
        .agg(F.min("doc_id").alias("node"), F.min("n_shingles").alias("size"), F.min("signature").alias("signature")),
        "nodes",
    )
    near = connected_components(candidate_edges(nodes))
    clusters = near.select("node", F.col("hub").alias("cluster")).unionByName(
        near.select(F.col("hub").alias("node"), F.col("hub").alias("cluster")).distinct()
    )
    members = clusters.join(nodes.select("node", "size"), "node")
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum(F.col("size") + 200) / BLOCK_SIZE).cast("int").alias("blocks"))
    members = keep(
        members.join(blocks, "cluster")
        .select("node", "cluster", "blocks", F.pmod(F.xxhash64("node"), "blocks").cast("int").alias("block"))
        .distinct(),
        "members",
    )
    sets = (
        documents.select(F.col("doc_id").cast("long").alias("node"), "text")
        .join(bounded_broadcast(members), "node")  # four numbers a row; texts stay where they are if they are few
        .mapInArrow(_with_sets, "node long, cluster long, block int, blocks int, shingles binary")
    )
    links = (
        sets.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")})
        .groupBy("cluster", "low", "high")
        .applyInArrow(_compare_blocks, "node long, hub long")
    )
    linked = connected_components(links)
    components = nodes.join(linked, "node", "left").select(
        "set_a", "set_b", F.coalesce("hub", "node").alias("component_id")
    )
    return (
        signed.select("doc_id", "n_shingles", "set_a", "set_b")
        .join(components, ["set_a", "set_b"], "left")
        .select(
            "doc_id",
            "n_shingles",
            F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"),
        )
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents of a folder of tables."""
    return near_duplicates(read_documents(spark, folder))
