"""Language identification with unigram models over a fixed vocabulary of pieces.

Each language gives every piece of a published vocabulary a probability. The probability of
a word is the sum over all ways to cut it into pieces, found by a forward pass over its
bytes; no single segmentation is preferred. A text goes to the language that makes its words
likeliest.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.llm.tables import read_documents
from termstats.llm.words import chunks, release_memory, split_words
from termstats.sinks.steps import keep
from termstats.sources.tables import read_table

PIECES_FILE = "byte_bpe_multi_50k.tiktoken"

#: Longest run of bytes that is cut into pieces at once; longer words are learnt and scored in
#: parts, so that their probabilities stay above the smallest number.
MAX_RUN = 32

#: For each language, about how many labelled documents to learn from, at most, and how many of
#: their most frequent words.
TRAINING_DOCUMENTS = 6_000
TRAINING_WORDS = 10_000
ROUNDS = 2

#: What a text without a letter is called.
UNDETERMINED = "und"

#: Words that a worker remembers before it starts anew.
REMEMBERED_WORDS = 250_000

_NOT_A_LETTER = regex.compile(r"\P{L}+")
_NUMBER = regex.compile(r"\p{N}")


def read_pieces(path: str | None = None) -> list[bytes]:
    """The pieces of a rank file, by default ``$TOKENIZER_DIR/byte_bpe_multi_50k.tiktoken``."""
    lines = Path(path or os.path.join(os.environ["TOKENIZER_DIR"], PIECES_FILE)).read_bytes().splitlines()
    return [base64.b64decode(line.split()[0]) for line in lines if line]


def _letters(word: str) -> bytes:
    """A word's letters in lower case, after a space; nothing if it has none."""
    found = _NOT_A_LETTER.sub("", word).lower()
    return b" " + found.encode() if found else b""


def _runs(letters: bytes) -> list[bytes]:
    return [letters[k : k + MAX_RUN] for k in range(0, len(letters), MAX_RUN)]


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(44)


def _longer(hashes: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Hashes of byte strings that are longer by one byte."""
    return (hashes + following + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)


@dataclass
class PieceModel:
    """Piece probabilities of several languages, and the scores of words seen before.

    ``pieces`` holds the sorted 64-bit hashes of the pieces, ``longest`` the size of the longest.
    """

    languages: list[str]
    pieces: np.ndarray
    probability: np.ndarray
    longest: int
    known: dict[int, int] = field(default_factory=dict)
    scores: np.ndarray | None = None

    def __post_init__(self) -> None:
        self.seen = np.zeros(1 << 20, dtype=bool)
        self.seen[_slot(self.pieces)] = True

    def lattice(self, runs: list[bytes]) -> tuple[np.ndarray, list[tuple[int, int, np.ndarray, np.ndarray]]]:
        """Lengths of the runs, and all pieces in them, ordered by where they end.

        Each entry ``(begin, end, rows, numbers)`` says which pieces ``runs[row][begin:end]`` are.
        """
        lengths = np.array([len(r) for r in runs])
        width = int(lengths.max())
        padded = np.frombuffer(b"".join([r.ljust(width, b"\0") for r in runs]), dtype=np.uint8).reshape(-1, width)
        grid = np.ascontiguousarray(padded.T).astype(np.uint64)
        hashes, steps = np.zeros_like(grid), []
        for size in range(1, min(width, self.longest) + 1):
            hashes = _longer(hashes[: width - size + 1], grid[size - 1 :])
            end, row = np.nonzero(self.seen[_slot(hashes)])
            keys = hashes[end, row]
            at = np.minimum(np.searchsorted(self.pieces, keys), len(self.pieces) - 1)
            hit = np.flatnonzero(self.pieces[at] == keys)
            end, row, at = end[hit], row[hit], at[hit]
            cuts = np.searchsorted(end, np.arange(width - size + 2))
            steps += [(k, k + size, row[a:b], at[a:b]) for k, (a, b) in enumerate(zip(cuts[:-1], cuts[1:])) if a < b]
        return lengths, sorted(steps, key=lambda step: step[1::-1])

    def score(self, runs: list[bytes]) -> np.ndarray:
        """Log-probability of each run in each language, summed over all segmentations."""
        lengths, steps = self.lattice(runs)
        forward = np.zeros((int(lengths.max()) + 1, len(runs), len(self.languages)))
        forward[0] = 1
        for begin, end, row, piece in steps:
            forward[end, row] += forward[begin, row] * self.probability[piece]
        return np.log(forward[lengths, np.arange(len(runs))])

    def look_up(self, hashes: np.ndarray, word: Callable[[int], str]) -> np.ndarray:
        """Scores of distinct words, whether each has a letter, and its bytes if it has no digit.

        ``word(i)`` spells out the i-th word. Those with digits, such as keys, are in no language.
        """
        size = len(self.languages)
        rows = [self.known.get(h, -1) for h in hashes.tolist()]
        new = [i for i, r in enumerate(rows) if r < 0]
        if self.scores is None or len(self.known) + len(new) > REMEMBERED_WORDS:
            new = list(range(len(rows)))
            self.known = {}
            self.scores = np.zeros((max(REMEMBERED_WORDS, len(new)), size + 2), dtype=np.float32)
        if new:
            used, runs, owner = len(self.known), [], []
            for i in new:
                spelled = word(i)
                letters = _letters(spelled)
                rows[i] = self.known[int(hashes[i])] = used
                self.scores[used] = 0
                own = _runs(letters)
                runs += own
                owner += [used] * len(own)
                self.scores[used, size:] = bool(letters), 0 if _NUMBER.search(spelled) else len(letters)
                used += 1
            order = sorted(range(len(runs)), key=lambda i: len(runs[i]))
            for k in range(0, len(order), 8192):  # runs of about equal length together
                own = order[k : k + 8192]
                made = self.score([runs[i] for i in own])
                np.add.at(self.scores[:, :size], [owner[i] for i in own], made)
        return self.scores[rows]


def _hash(piece: bytes) -> np.uint64:
    """The hash of a piece, as ``PieceModel.lattice`` makes it byte by byte."""
    out = np.zeros(1, dtype=np.uint64)
    for value in piece:
        out = _longer(out, np.uint64(value))
    return out[0]


def fit_piece_model(words: pd.DataFrame, pieces: list[bytes], rounds: int = ROUNDS) -> PieceModel:
    """Learn piece probabilities from ``words (lang, word, n)`` by expectation maximisation.

    Each round counts how often a piece is expected in the words over all segmentations, by a
    forward and a backward pass. Unseen pieces keep a small share.
    """
    hashed = np.unique(np.array([_hash(p) for p in pieces], dtype=np.uint64))
    languages = sorted(words["lang"].unique())
    model = PieceModel(languages, hashed, np.zeros((len(hashed), len(languages))), max(map(len, pieces)))
    for k, language in enumerate(languages):
        own = words[words["lang"] == language]
        pairs = [(run, n) for letters, n in zip(map(_letters, own["word"]), own["n"]) for run in _runs(letters)]
        if not pairs:
            model.probability[:, k] = 1 / len(hashed)
            continue
        lengths, steps = model.lattice([r for r, _ in pairs])
        weight = np.array([n for _, n in pairs], dtype=float)
        share, rows = np.full(len(hashed), 1 / len(hashed)), np.arange(len(pairs))
        for _ in range(rounds + 1):
            forward, backward = np.zeros((2, int(lengths.max()) + 1, len(pairs)))
            forward[0] = 1
            backward[lengths, rows] = 1
            for begin, end, row, piece in steps:
                forward[end, row] += forward[begin, row] * share[piece]
            for begin, end, row, piece in reversed(steps):
                backward[begin, row] += backward[end, row] * share[piece]
            scale = weight / forward[lengths, rows]
            expected = np.full(len(share), 0.01)
            for begin, end, row, piece in steps:
                mass = forward[begin, row] * share[piece] * backward[end, row] * scale[row]
                expected += np.bincount(piece, weights=mass, minlength=len(share))
            share = expected / expected.sum()
        model.probability[:, k] = share
    return model


def training_words(labelled: DataFrame) -> pd.DataFrame:
    """Word counts by language of a sample of ``labelled (doc_id, text, lang)``.

    The sample is bounded for each language by itself, so that a rare one is learnt as well from
    a large table as from a small one.
    """
    labelled = labelled.where("doc_id IS NOT NULL AND lang IS NOT NULL AND text IS NOT NULL")
    shares = labelled.groupBy("lang").agg((TRAINING_DOCUMENTS / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)
    counted = (
        labelled.join(F.broadcast(shares), "lang")
        .where(draw < F.col("share"))
        .select("lang", F.explode(F.regexp_extract_all("text", F.lit(rf"\S{{1,{2 * MAX_RUN}}}"), F.lit(0))).alias("word"))
        .groupBy("lang", "word")
        .agg(F.count("*").alias("n"))
    )
    counted = keep(counted, "training-words")
    languages = [r[0] for r in counted.select("lang").distinct().orderBy("lang").collect()]
    tops = [counted.where(F.col("lang") == x).orderBy(F.desc("n"), "word").limit(TRAINING_WORDS).toPandas() for x in languages]
    return pd.concat(tops) if tops else pd.DataFrame({"lang": [], "word": [], "n": []})


def _identify(shared) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: PieceModel = shared.value
        size = len(model.languages)
        for batch in batches:
            for part in chunks(batch, "text"):
                words = split_words(part.column("text"))
                hashes, example, which = np.unique(words.value, return_index=True, return_inverse=True)
                raw, start, end = words.data.tobytes(), words.start[example].tolist(), words.end[example].tolist()
                own = model.look_up(hashes, lambda i: raw[start[i] : end[i]].decode())[which]
                text = np.repeat(np.arange(words.texts), words.counts)
                total = np.stack([np.bincount(text, weights=own[:, k], minlength=words.texts) for k in range(size + 2)], 1)
                likely, n_words, n_bytes = total[:, :size], total[:, size], total[:, size + 1]
                best = likely.argmax(axis=1)
                posterior = 1 / np.exp(likely - likely.max(axis=1, keepdims=True)).sum(axis=1)
                named = [model.languages[b] if n else UNDETERMINED for b, n in zip(best, n_words)]
                score = np.where(n_words > 0, posterior, 0.0)
                plain = np.where(own[:, size + 1] > 0, own[np.arange(len(own)), best[text]], 0)
                fit = np.bincount(text, weights=plain, minlength=words.texts) / np.maximum(n_bytes, 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(named, pa.string()), pa.array(score), pa.array(fit)],
                    ["doc_id", "lang_pred", "score", "fit"],
                )
        release_memory()

    return identify


def identify_language(documents: DataFrame, labelled: DataFrame, pieces_path: str | None = None) -> DataFrame:
    """Name the language of each text.

    ``documents`` has ``doc_id`` and ``text``, ``labelled`` also ``lang``; other columns are
    ignored. Returns ``doc_id, lang_pred, score, fit``: one of the labelled languages, its
    posterior probability given the whole text, and the text's log-likelihood per byte in it, over words without digits.
    The score only compares the labelled languages with each other; a text in none of them has a
    low fit. A null text, or one without a letter, is ``und`` with a score and fit of 0, and so
    is every text if nothing is labelled.

    The model is learnt from about ``TRAINING_DOCUMENTS`` labelled rows of each language, or all
    if there are fewer.
    """
    words = training_words(labelled)
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    if not len(words):
        nothing = [F.lit(0.0).alias(name) for name in ("score", "fit")]
        return documents.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), *nothing)
    shared = documents.sparkSession.sparkContext.broadcast(fit_piece_model(words, read_pieces(pieces_path)))
    return documents.mapInArrow(_identify(shared), "doc_id long, lang_pred string, score double, fit double")


def held_out(doc_id: str = "doc_id", parts: int = 5, part: int = 0) -> F.Column:
    """Whether a document belongs to the part of the corpus that is never learnt from."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % parts == part


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document of a folder of tables; a fifth of them is held out of training."""
    labelled = read_table(spark, folder, "documents", ["doc_id", "text", "lang"]).where(~held_out())
    return identify_language(read_documents(spark, folder), labelled).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score"
    )
