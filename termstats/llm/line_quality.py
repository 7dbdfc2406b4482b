"""Cleaning documents line by line, then judging what is left.

Each line of a text is tested on its own:

* punctuation: it ends like a sentence, and is not mostly punctuation marks or symbols;
* navigation: it is not a row of menu entries between separators;
* boilerplate: it has none of the phrases of licences, cookie notices and page furniture,
  as whole words.

Lines that fail are removed. A document that loses too many of its words this way is
rejected, and so is one that fails the base rules: too short, or made of repeated passages.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.llm.tables import read_documents
from termstats.llm.words import Words, chunks, hash_bytes, mix, split_words, windows

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3

#: Largest share of a document's words that may lie in removed lines.
MAX_LOST_PERCENT = 50

#: A line fails if more than this share of its characters are punctuation marks or symbols,
#: a few marks aside.
MAX_PUNCTUATION_PERCENT, FREE_MARKS = 15, 3

#: Separators between menu entries; a line with so many of them is navigation.
MIN_SEPARATORS = 3

#: Phrases of licence lines, notices and page furniture, in lower case.
BOILERPLATE = (
    "all rights reserved",
    "licensed under",
    "released under the",
    "terms of use",
    "terms of service",
    "privacy policy",
    "cookie policy",
    "use cookies",
    "javascript is disabled",
    "enable javascript",
    "click here",
    "read more",
    "sign in",
    "log in",
    "subscribe to",
    "lorem ipsum",
)

_BOILERPLATE = re.compile(b"|".join(re.escape(p.encode()) for p in BOILERPLATE), re.IGNORECASE)


def _among(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=np.int64)
    table[list(characters.encode("ascii"))] = 1
    return table


_SYMBOLS = _among("#*$%&|<>")
_MARKS = _among("!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~")
_SEPARATORS = _among("|>")

#: Characters that end a sentence, in any script, by the number of their bytes.
_SENTENCE_ENDS = {
    size: np.array([int.from_bytes(c.encode()) for c in ".!?:;\"')]…”’»›。！？：；।॥؟۔։።」』）》】" if len(c.encode()) == size])
    for size in (1, 2, 3)
}
_IN_WORD = np.arange(256) >= 0x80
_IN_WORD[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"]] = True
_STARTS_CHARACTER = (np.arange(256) & 0xC0 != 0x80).astype(np.int64)


def _sums(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(values)])


def _ends_sentence(data: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Whether the characters whose last bytes are given end a sentence."""
    found, value = np.zeros(len(last), dtype=bool), np.zeros(len(last), dtype=np.int64)
    for size, ends in _SENTENCE_ENDS.items():
        value |= data[np.maximum(last - size + 1, 0)].astype(np.int64) << (8 * (size - 1))
        found |= np.isin(value, ends)
    return found


def _with_boilerplate(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> Iterator[int]:
    """Lines (given by where they begin and end) that hold a phrase as whole words."""
    raw, at = data.tobytes(), 0
    while match := _BOILERPLATE.search(raw, at):
        start, stop = match.span()
        line = int(np.searchsorted(begin, start, side="right")) - 1
        inside = stop <= end[line]
        opens = start == begin[line] or not _IN_WORD[data[start - 1]]
        closes = inside and (stop == end[line] or not _IN_WORD[data[stop]])
        if opens and closes:
            yield line
        # What only looked like a phrase may hide the beginning of one.
        at = stop if inside else start + 1


def _repeated_words(words: Words) -> np.ndarray:
    """Words of each text that lie in a 3-word window found more than once in it."""
    hashes, begin, bounds = windows(words, REPEAT_WINDOW)
    text = np.repeat(np.arange(words.texts, dtype=np.uint64), np.diff(bounds))
    _, which, counts = np.unique(mix(hashes + mix(text + np.uint64(1))), return_inverse=True, return_counts=True)
    at = begin[counts[which] > 1]
    covered = np.zeros(len(words.value), dtype=bool)
    for k in range(REPEAT_WINDOW):
        covered[at + k] = True
    return np.diff(_sums(covered)[words.first])


def _measure(part: pa.RecordBatch, texts: bool) -> pa.RecordBatch:
    words = split_words(part.column("text"))
    data, offsets = words.data, words.offsets
    breaks = np.flatnonzero(data == 0x0A)
    # Lines: from each text's start or after a line break, up to the next break or text end.
    text = np.concatenate([np.arange(words.texts), np.searchsorted(offsets, breaks, side="right") - 1])
    begin, end = np.concatenate([offsets[:-1], breaks + 1]), np.concatenate([offsets[1:], breaks])
    begin, end, text = begin[np.lexsort((begin, text))], end[np.lexsort((end, text))], np.sort(text)

    first = np.searchsorted(words.start, begin)
    line_words = np.searchsorted(words.start, end) - first
    some = line_words > 0
    marks, separators = _sums(_MARKS[data]), _sums(_SEPARATORS[data])
    characters = _sums(_STARTS_CHARACTER[data])
    last = words.end[np.minimum(first + line_words, len(words.end)) - 1] - 1 if len(words.end) else np.zeros(len(begin), int)
    sentence = np.zeros(len(begin), dtype=bool)
    sentence[some] = _ends_sentence(data, last[some])
    n_marks = marks[end] - marks[begin]
    noisy = 100 * (n_marks - FREE_MARKS) > MAX_PUNCTUATION_PERCENT * (characters[end] - characters[begin])
    navigation = separators[end] - separators[begin] >= MIN_SEPARATORS
    boilerplate = np.zeros(len(begin), dtype=bool)
    boilerplate[list(_with_boilerplate(data, begin, end))] = True
    failed = some & (~sentence | noisy | navigation | boilerplate)

    def per_text(values: np.ndarray) -> np.ndarray:
        return np.bincount(text, weights=values, minlength=words.texts).astype(np.int64)

    hashes = mix(hash_bytes(data, begin, end) + mix(text.astype(np.uint64) + np.uint64(1)))
    _, original = np.unique(hashes[some], return_index=True)
    copies = some.copy()
    copies[np.flatnonzero(some)[original]] = False

    word_characters = _sums(characters[words.end] - characters[words.start])[words.first]
    columns = {
        "doc_id": part.column("doc_id"),
        "n_words": words.counts,
        "word_chars": np.diff(word_characters),
        "n_symbols": np.diff(_sums(_SYMBOLS[data])[offsets]),
        "n_dup_lines": per_text(copies),
        "n_repeat_words": _repeated_words(words),
        "n_lines_removed": per_text(failed),
        "n_words_removed": per_text(line_words * failed),
    }
    if texts:
        raw, stays = data.tobytes(), ~failed
        cuts = np.searchsorted(text, np.arange(words.texts + 1))
        columns["clean_text"] = pa.array(
            [b"\n".join(raw[begin[i] : end[i]] for i in range(a, b) if stays[i]).decode() for a, b in zip(cuts[:-1], cuts[1:])],
            pa.string(),
        )
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], list(columns))


def _measurer(texts: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch, "text"):
                yield _measure(part, texts)

    return measure


def clean_lines(documents: DataFrame, texts: bool = True) -> DataFrame:
    """Remove bad lines and judge each document.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns for each row

    * ``n_words``, ``word_chars`` (characters in words), ``n_symbols`` (any of ``#*$%&|<>``),
      ``n_dup_lines`` (lines with a word that equal an earlier one) and ``n_repeat_words``
      (words in 3-word windows that occur twice or more), all of the text as given;
    * ``n_lines_removed`` and ``n_words_removed``: what the line rules take away;
    * ``base_failed``: fewer than 50 words, or over half of them in repeated windows;
    * ``kept``: not so, and at most half of the words lie in removed lines;
    * ``clean_text`` (unless ``texts`` is false): the remaining lines.

    A null or empty text has no words and fails the base rules.
    """
    schema = (
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "n_lines_removed long, n_words_removed long" + ", clean_text string" * texts
    )
    measured = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(_measurer(texts), schema)
    return measured.withColumn(
        "base_failed",
        (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")),
    ).withColumn(
        "kept", ~F.col("base_failed") & (100 * F.col("n_words_removed") <= MAX_LOST_PERCENT * F.col("n_words"))
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality figures and verdict for each document of a folder of tables."""
    return clean_lines(read_documents(spark, folder), texts=False)
