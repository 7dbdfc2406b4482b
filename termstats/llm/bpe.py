"""Byte-pair encoding and decoding of whole texts.

A short word is held as two contiguous arrays: its parts, and the rank of the merge of each
part with the next. The smallest rank is looked up by scanning, the boundary behind it is
deleted, and the two ranks next to it are refreshed. The few long words use a heap in place
of the scan. Encoded words are remembered by each worker, as texts repeat most of theirs.

Where a word begins and ends, and what its lower case is, follows Unicode. The tokenizer
library's tables are newer than Python's for a few scripts, so it is asked about texts that
have characters beyond the Latin, Greek and Cyrillic blocks.
"""

from __future__ import annotations

import heapq
import json
import unicodedata
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from termstats.llm.tables import read_documents
from termstats.llm.vocabulary import tokenizer_json

#: Words that a worker remembers, about 300 bytes each; it starts anew when they are full.
REMEMBERED_WORDS = 250_000

#: Symbols up to which scanning for the smallest rank beats a heap.
SHORT_WORD = 64

#: Rank of two parts that do not merge, and a stand-in for the token they would make.
_NO_MERGE = (1 << 60, -1)

#: Characters from here on are left to the tokenizer library.
_OTHER_SCRIPTS = regex.compile("[\u0530-\U0010ffff--\u2000-\u203e]", regex.V1)


def byte_characters() -> dict[int, int]:
    """The printable character that stands for each byte in a byte-level vocabulary.

    Printable bytes of Latin-1 stand for themselves, the others for code points from 256 on.
    """
    plain = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = [b for b in range(256) if b not in plain]
    return {b: 256 + k for k, b in enumerate(others)}


_BYTE_CHARACTERS = byte_characters()


class WordBpe:
    """Encoder for a vocabulary whose tokens end words with ``</w>``."""

    def __init__(self, definition: str) -> None:
        parsed = json.loads(definition)
        model = parsed["model"]
        vocabulary = self.vocabulary = model["vocab"]
        self.suffix = model["end_of_word_suffix"]
        self.token = {number: token for token, number in vocabulary.items()}
        self.merges = {}
        for rank, (a, b) in enumerate(model["merges"]):
            self.merges[vocabulary[a], vocabulary[b]] = (rank, vocabulary[a + b])
        self.special = {t["content"]: t["id"] for t in parsed["added_tokens"]}
        self.token.update({number: content for content, number in self.special.items()})
        self.cut_special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")")
        self.library = Tokenizer.from_str(definition)
        splits = [p["pattern"]["Regex"] for p in parsed["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split"]
        self.pieces = regex.compile(splits[0])
        self.known: dict[str, tuple[bytes, str]] = {}

    def _merge_short(self, parts: list[int]) -> list[int]:
        merge = self.merges.get
        ranks = [merge(pair, _NO_MERGE) for pair in zip(parts, parts[1:])]
        while ranks and (least := min(ranks)) is not _NO_MERGE:
            i = ranks.index(least)
            parts[i] = least[1]
            del parts[i + 1], ranks[i]
            if i < len(ranks):
                ranks[i] = merge((parts[i], parts[i + 1]), _NO_MERGE)
            if i:
                ranks[i - 1] = merge((parts[i - 1], parts[i]), _NO_MERGE)
        return parts

    def _merge_long(self, parts: list[int]) -> list[int]:
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        heap: list[tuple[int, int, int, int]] = []

        def offer(i: int) -> None:
            if i >= 0 and after[i] >= 0 and (pair := self.merges.get((parts[i], parts[after[i]]))):
                heapq.heappush(heap, (pair[0], i, parts[i], parts[after[i]]))

        for i in range(len(parts)):
            offer(i)
        while heap:
            _, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j < 0 or parts[j] != b:
                continue  # one of the two has been merged since
            parts[i], parts[j], after[i] = self.merges[a, b][1], -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
            offer(before[i])
            offer(i)
        return [p for p in parts if p >= 0]

    def encode_piece(self, piece: str) -> list[int]:
        """Token ids of one piece: a run of letters, a digit, or a run of other marks."""
        if not (piece.isascii() and piece.isprintable()):
            piece = piece.encode().decode("latin-1").translate(_BYTE_CHARACTERS)
        parts = [self.vocabulary[c] for c in piece[:-1]] + [self.vocabulary[piece[-1] + self.suffix]]
        return (self._merge_short if len(parts) <= SHORT_WORD else self._merge_long)(parts)

    def _split(self, text: str) -> list[str]:
        """The pieces of a text, in lower case."""
        if text.isascii():
            return self.pieces.findall(text.lower())
        if _OTHER_SCRIPTS.search(text):
            normal = self.library.normalizer.normalize_str(text)
            return [normal[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(normal)]
        # Lower case goes character by character, so a final capital sigma has no special form.
        return self.pieces.findall(unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower())

    def encode(self, text: str) -> tuple[bytes, str]:
        """The ids of a text as little-endian 32-bit integers, and the tokens they stand for."""
        known, found = self.known, []
        for part in self.cut_special.split(text) if "<|" in text else [text]:
            for piece in [part] if part in self.special else self._split(part):
                entry = known.get(piece)
                if entry is None:
                    ids = [self.special[part]] if part in self.special else self.encode_piece(piece)
                    entry = (b"".join([i.to_bytes(4, "little") for i in ids]), self.decode(ids))
                    if len(piece) <= SHORT_WORD:
                        if len(known) >= REMEMBERED_WORDS:
                            known.clear()
                        known[piece] = entry
                found.append(entry)
        return b"".join([e[0] for e in found]), " ".join([e[1] for e in found])

    def decode(self, ids: list[int]) -> str:
        """The tokens of ids, joined by a space; this vocabulary defines no other decoding."""
        return " ".join([self.token[i] for i in ids])


@lru_cache(maxsize=2)
def _encoder(definition: str) -> WordBpe:
    return WordBpe(definition)


def _encode(definition) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(definition.value)
        for batch in batches:
            docs, texts = batch.column("doc_id"), batch.column("text")
            for begin in range(0, batch.num_rows, 256):
                rows = [encoder.encode(t or "") for t in texts.slice(begin, 256).to_pylist()]
                yield pa.RecordBatch.from_arrays(
                    [
                        docs.slice(begin, 256),
                        pa.array([len(r[0]) // 4 for r in rows], pa.int64()),
                        pa.array([r[0] for r in rows], pa.binary()),
                        pa.array([r[1] for r in rows], pa.string()),
                    ],
                    ["doc_id", "n_tokens", "ids", "decoded"],
                )

    return encode


def encode_documents(documents: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Encode each text, and decode it again.

    Takes ``doc_id`` and ``text``; other columns are ignored. Returns ``doc_id, n_tokens,
    ids, decoded``: the number of tokens, their ids as little-endian unsigned 32-bit
    integers, and the decoded text. No text is cut and no token is added; the vocabulary's
    special tokens are recognised where a text spells them out. A null text is empty and has
    no tokens.
    """
    definition = documents.sparkSession.sparkContext.broadcast(tokenizer_json(tokenizer_path))
    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _encode(definition), "doc_id long, n_tokens long, ids binary, decoded string"
    )


def encoded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of each document."""
    return encode_documents(read_documents(spark, folder)).select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256")
    )
