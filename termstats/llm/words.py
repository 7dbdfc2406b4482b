"""Words and word sequences of many texts at once, as arrays of 64-bit hashes.

A word is a run of bytes other than ASCII white space (``[^\\x20\\x09-\\x0D]+``). The
functions here work on the bytes of a whole Arrow column, so that a task spends no
Python step on a single word. Hashes are polynomials modulo 2**64 whose values are mixed
at the end; they are the same in every process.
"""

from __future__ import annotations

import ctypes
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; one longer text is handled on its own.
CHUNK_BYTES = 1_000_000

_BASE = np.uint64(0x9E3779B97F4A7C15 | 1)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_SEPARATOR = np.zeros(256, dtype=bool)
_SEPARATOR[[0x20, *range(0x09, 0x0E)]] = True
_NO_LETTER = np.arange(256) < 0x80
_NO_LETTER[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits (a bijection)."""
    out = values ^ (values >> np.uint64(33))
    out *= np.uint64(0xFF51AFD7ED558CCD)
    out ^= out >> np.uint64(33)
    out *= np.uint64(0xC4CEB9FE1A85EC53)
    out ^= out >> np.uint64(33)
    return out


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64))


class _Powers:
    """Powers of the base and of its inverse, extended when longer ones are needed."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < size:
            made = max(size, 2 * len(self.up))
            up = np.full(made, _BASE, dtype=np.uint64)
            down = np.full(made, _BASE_INVERSE, dtype=np.uint64)
            up[0] = down[0] = 1
            self.up, self.down = np.cumprod(up), np.cumprod(down)
        return self.up[:size], self.down[:size]


_POWERS = _Powers()


@dataclass
class Words:
    """Words of a run of texts.

    ``first[d]:first[d + 1]`` are the words of text ``d``; word ``w`` is
    ``data[start[w]:end[w]]`` and has the hash ``value[w]``.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    value: np.ndarray

    @property
    def texts(self) -> int:
        return len(self.first) - 1

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each text begins; a null is an empty text."""
    if texts.null_count:
        texts = texts.fill_null("")
    wide = pa.types.is_large_string(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts):
        return np.zeros(0, dtype=np.uint8), np.zeros(1, dtype=np.int64)
    at = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)
    at = at[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def _hash_runs(values: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash the runs ``values[begin[i]:end[i]]`` with one pass over the values."""
    up, down = _POWERS.upto(len(values) + 1)
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values * up[:-1], out=sums[1:])
    return mix((sums[end] - sums[begin]) * down[begin])


def hash_bytes(data: np.ndarray, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash the byte strings ``data[begin[i]:end[i]]``; a word's hash is that of its bytes."""
    return _hash_runs(_BYTE_VALUE[data], begin, end)


def _word_bounds(data: np.ndarray, offsets: np.ndarray, bare: bool) -> tuple[np.ndarray, np.ndarray]:
    """Where the words of texts begin and end."""
    inside = ~(_NO_LETTER if bare else _SEPARATOR)[data]
    size = len(data)
    opens = np.empty(size + 1, dtype=bool)
    opens[:size], opens[size] = inside, False
    opens[1:size] &= ~inside[:-1]
    edges = offsets[(offsets < size)]
    opens[edges] = inside[edges]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    before = edges[edges > 0] - 1
    closes[before] = inside[before]
    return np.flatnonzero(opens), np.flatnonzero(closes) + 1


def count_words(texts: pa.Array, bare: bool = False) -> np.ndarray:
    """The number of words of each text, without hashing them."""
    data, offsets = text_bytes(texts)
    start, _ = _word_bounds(data, offsets, bare)
    return np.diff(np.searchsorted(start, offsets))


def split_words(texts: pa.Array, lower: bool = False, bare: bool = False) -> Words:
    """Find and hash the words of texts.

    ``lower`` makes A-Z equal to a-z. With ``bare``, words are runs of letters and digits:
    any other ASCII character separates them too, so that punctuation makes no difference.
    """
    data, offsets = text_bytes(texts)
    if lower:
        data = _LOWER[data]
    start, end = _word_bounds(data, offsets, bare)
    return Words(data, offsets, start, end, np.searchsorted(start, offsets), _hash_runs(_BYTE_VALUE[data], start, end))


def runs(words: Words, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hash the runs of words ``begin[i]:end[i]``; equal word sequences have equal hashes."""
    return _hash_runs(words.value, begin, end)


def windows(words: Words, length: int, whole_if_shorter: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every run of ``length`` words inside one text, in text order.

    With ``whole_if_shorter`` a text of fewer words (but at least one) gives one run, all
    its words. Returns the hashes, the first word of each run, and where the runs of each
    text begin (one entry more than there are texts).
    """
    counts = words.counts
    made = np.maximum(counts - length + 1, 0)
    if whole_if_shorter:
        made = np.where((counts > 0) & (made == 0), 1, made)
    bounds = np.concatenate([[0], np.cumsum(made)])
    begin = np.arange(bounds[-1]) + np.repeat(words.first[:-1] - bounds[:-1], made)
    end = np.minimum(begin + length, np.repeat(words.first[1:], made))
    return runs(words, begin, end), begin, bounds


def release_memory() -> None:
    """Hand back what a task no longer needs; workers live on and share the executor's memory.

    The C library keeps freed memory for itself unless told otherwise; only glibc can be told.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)


def chunks(batch: pa.RecordBatch, column: str, size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a record batch into runs of rows whose texts have about ``size`` bytes together."""
    if not batch.num_rows:
        return
    _, offsets = text_bytes(batch.column(column))
    begin = 0
    while begin < batch.num_rows:
        stop = int(np.searchsorted(offsets, offsets[begin] + size, side="right")) - 1
        stop = min(max(stop, begin + 1), batch.num_rows)
        yield batch.slice(begin, stop - begin)
        begin = stop
