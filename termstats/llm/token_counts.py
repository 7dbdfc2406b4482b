"""Counting the tokens of texts without encoding the same word twice.

Words are looked up in two tiers, both inside the task that reads the text, so no word is
ever shuffled. First comes a compact table of words that are frequent in a small sample, sent
to every worker: their 64-bit hashes, sorted, and their numbers of tokens. Words not in it are
encoded by the tokenizer library and remembered by the worker. The sample changes the speed,
never a count.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from termstats.llm.tables import read_documents
from termstats.llm.vocabulary import tokenizer_json
from termstats.llm.words import chunks, split_words

#: Token budget of a training sequence.
LIMIT = 2048

#: Words in the table that every worker gets (ten bytes each), documents that they are taken
#: from, and how many of its most frequent words each task proposes.
TABLE_WORDS = 65_536
SAMPLE_DOCUMENTS = 1_000
PROPOSED_WORDS = 4_096

#: Other words that a worker remembers before it starts anew, about 100 bytes each.
REMEMBERED_WORDS = 500_000


def _propose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The most frequent words of a task's texts, from a counter of bounded size."""
    counts: Counter[bytes] = Counter()
    for batch in batches:
        for text in batch.column("text").to_pylist():
            counts.update((text or b"").split())
            if len(counts) > 32 * PROPOSED_WORDS:
                counts = Counter(dict(counts.most_common(4 * PROPOSED_WORDS)))
    top = [(w, n) for w, n in counts.most_common(PROPOSED_WORDS) if len(w) <= 64]
    if top:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*top)], ["word", "n"])


def frequent_words(documents: DataFrame) -> list[str]:
    """At most ``TABLE_WORDS`` words that are frequent in about ``SAMPLE_DOCUMENTS`` documents."""
    share = min(1.0, SAMPLE_DOCUMENTS / max(documents.count(), 1))
    sample = documents.sample(share, seed=1).select(F.col("text").cast("binary").alias("text"))
    counts: Counter[bytes] = Counter()
    for word, n in sample.mapInArrow(_propose, "word binary, n long").toLocalIterator():
        counts[bytes(word)] += n
    return [word.decode() for word, _ in counts.most_common(TABLE_WORDS)]


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> tuple[Tokenizer, dict[int, int]]:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task for each core already
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer, {}


def _lengths(tokenizer: Tokenizer, words: list[str]) -> list[int]:
    return [len(e.ids) for e in tokenizer.encode_batch(words, add_special_tokens=False)]


def _count(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, table, table_lengths = shared.value
        tokenizer, known = _tokenizer(definition)
        for batch in batches:
            for part in chunks(batch, "text"):
                words = split_words(part.column("text"))
                at = np.minimum(np.searchsorted(table, words.value), len(table) - 1)
                lengths = table_lengths[at].astype(np.int64)
                missed = np.flatnonzero(table[at] != words.value)
                hashes, example, which = np.unique(words.value[missed], return_index=True, return_inverse=True)
                found = [known.get(h, -1) for h in hashes.tolist()]
                new = [i for i, n in enumerate(found) if n < 0]
                if new:
                    raw, spans = words.data.tobytes(), missed[example[new]]
                    made = _lengths(
                        tokenizer,
                        [raw[a:b].decode() for a, b in zip(words.start[spans].tolist(), words.end[spans].tolist())],
                    )
                    if len(known) + len(new) > REMEMBERED_WORDS:
                        known.clear()
                    known.update(zip(hashes[new].tolist(), made))
                    for i, n in zip(new, made):
                        found[i] = n
                lengths[missed] = np.array(found, dtype=np.int64)[which]
                tokens = np.diff(np.concatenate([[0], np.cumsum(lengths)])[words.first])
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(np.diff(words.offsets)), pa.array(tokens)],
                    ["doc_id", "n_bytes", "n_tokens"],
                )

    return count


def count_tokens(documents: DataFrame, tokenizer_path: str | None = None, limit: int = LIMIT) -> DataFrame:
    """Count the tokens of each text, as the tokenizer library would give them.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id, n_bytes,
    n_tokens, over_limit``: the size in UTF-8, the number of tokens of the whole text, and
    whether they are more than ``limit``. A null text is empty and has no tokens.
    """
    definition = tokenizer_json(tokenizer_path)
    words = frequent_words(documents) or [""]
    table = split_words(pa.array(words)).value if words != [""] else np.zeros(1, dtype=np.uint64)
    lengths = np.array(_lengths(_tokenizer(definition)[0], words), dtype=np.uint16)
    order = np.argsort(table)
    shared = documents.sparkSession.sparkContext.broadcast((definition, table[order], lengths[order]))
    return (
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
        .mapInArrow(_count(shared), "doc_id long, n_bytes long, n_tokens long")
        .withColumn("over_limit", F.col("n_tokens") > limit)
    )


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents of a folder of tables."""
    return count_tokens(read_documents(spark, folder))
