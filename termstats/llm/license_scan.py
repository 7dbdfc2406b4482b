"""Finding the licences that texts are under, with ordered signatures.

A text is reduced to lower-case words first. Signatures whose keyword occurs are matched, and
the detections are settled in the order of their priority, longer ones first: one that lies
inside a settled detection says nothing new and is suppressed, so ``GPL`` in ``GPL version 3``
is not reported again.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from termstats.llm.license_rules import PHRASES, SIGNATURES, Signature
from termstats.llm.tables import read_documents

#: Letters A-Z in lower case; all ASCII characters but letters and digits become spaces.
_PLAIN = bytes(c + 32 if 65 <= c <= 90 else c if c > 127 or chr(c).isalnum() else 32 for c in range(256))


class Detection(NamedTuple):
    """A match in the plain text, as offsets of bytes."""

    priority: int
    longest_first: int
    start: int
    end: int
    label: str
    certainty: float


def plain_words(text: bytes) -> tuple[bytes, int]:
    """The words of a UTF-8 text with one space before, between and after them, and their number."""
    words = text.translate(_PLAIN).split()
    return b" %s " % b" ".join(words), len(words)


@cache
def _by_keyword(signatures: Sequence[Signature]) -> dict[bytes, list[tuple[re.Pattern, Signature]]]:
    out = defaultdict(list)
    for signature in signatures:
        out[signature.keyword.encode()].append((re.compile(rb"(?<= )(?:%s)(?= )" % signature.pattern.encode()), signature))
    return dict(out)


def detect(plain: bytes, signatures: Sequence[Signature] = SIGNATURES) -> list[Detection]:
    """Detections in a plain text by priority, without those inside another that is settled."""
    found = []
    for keyword, patterns in _by_keyword(signatures).items():
        if keyword in plain:
            for pattern, of in patterns:
                for match in pattern.finditer(plain):
                    start, end = match.span()
                    found.append(Detection(of.priority, start - end, start, end, of.label, of.certainty))
    return _settle(sorted(set(found)))


def _settle(found: list[Detection]) -> list[Detection]:
    """Drop each detection that lies inside an earlier one of the list.

    Settled spans that lie in no other are kept by start; their ends then rise as well, so the
    last one that starts no later than a detection is the only one that can contain it.
    """
    kept, starts, ends = [], [], []
    for one in found:
        at = bisect_right(starts, one.start)
        if at and ends[at - 1] >= one.end:
            continue
        kept.append(one)
        # The new span may contain settled ones.
        first, last = bisect_left(starts, one.start), bisect_right(ends, one.end)
        starts[first : max(first, last)], ends[first : max(first, last)] = [one.start], [one.end]
    return kept


def phrase_places(plain: bytes) -> Iterator[tuple[int, str]]:
    """Each place of a fixed phrase, as the number of words before it, with the phrase's label."""
    for phrase, label in PHRASES.items():
        wanted = b" %s " % phrase.encode()
        at = plain.find(wanted)
        while at >= 0:
            yield plain.count(b" ", 0, at), label
            at = plain.find(wanted, at + 1)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text in batch.column("text").cast(pa.large_binary()):
            plain, n_words = plain_words(text.as_py() or b"")
            places, found = list(phrase_places(plain)), detect(plain)
            named = {label for _, label in places}
            starts = [place for place, _ in places]
            rows.append(
                (
                    n_words,
                    len(places),
                    min(starts, default=None),
                    max(starts, default=None),
                    ",".join(sorted(named)),
                    ",".join(sorted(named | {one.label for one in found})),
                    max((one.certainty for one in found), default=0.0),
                )
            )
        if rows:
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
            columns = [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]
            names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *names])


def scan_licenses(documents: DataFrame) -> DataFrame:
    """The licences that each text of ``documents (doc_id, text)`` names or quotes.

    Returns ``doc_id, n_words``; ``n_base, first_word, last_word, base_labels`` for the fixed
    phrases (number of places, the first and the last one in words from 0, labels);
    ``labels``, those and all others that were detected, sorted and joined by commas; and
    ``score``, the certainty of the surest detection. A null or empty text has no words and no
    labels, and the score 0. Repeated rows and null ids stay; other columns are ignored.
    """
    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", F.col("text").cast("string").alias("text")).mapInArrow(
        _scan,
        f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double",
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Licences of all documents of a folder of tables."""
    return scan_licenses(read_documents(spark, folder))
