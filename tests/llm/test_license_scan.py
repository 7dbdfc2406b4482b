"""Licence detections: fixed phrases against plain Python, labels of well-known notices, suppression."""

from __future__ import annotations

import random
import re

import pytest

from termstats.llm.license_rules import LICENCES, SIGNATURES
from termstats.llm.license_scan import Detection, _settle, detect, document_licenses, plain_words, scan_licenses

_LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
_PHRASES = (("under the mit license", "mit"), ("apache license version 2", "apache-2"), ("cc by nc", "cc-by-nc"))


def _labels(text):
    return [one.label for one in detect(plain_words(text.encode())[0])]


def _base(text):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER))
    places = []
    for phrase, label in _PHRASES:
        wanted = phrase.split()
        places += [(k, label) for k in range(len(words)) if words[k : k + len(wanted)] == wanted]
    starts = [k for k, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({name for _, name in places})))


@pytest.mark.parametrize(
    "text, labels",
    [
        ("Licensed under the Apache License, Version 2.0 (the \"License\")", ["apache-2"]),
        ("SPDX-License-Identifier: LGPL-2.1", ["lgpl-2"]),
        ("under the terms of the GNU General Public License as published by the Free Software Foundation, either version 3 of the License", ["gpl-3"]),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", ["mit"]),
        ("This work is licensed under CC BY-NC-SA 4.0", ["cc-by-nc-sa"]),
        ("GPLv2 or later", ["gpl-2-or-later"]),
        ("Mozilla Public License, v. 2.0; all rights reserved", ["mpl-2", "all-rights-reserved"]),
        ("Komm mit uns, a permit license is no such name", []),
        ("", []),
    ],
)
def test_notices(text, labels):
    assert _labels(text) == labels


def test_every_identifier_has_its_label():
    assert len(SIGNATURES) > 200
    for label, tag, _, _ in LICENCES:
        assert label in _labels(f"SPDX-License-Identifier: {tag}"), tag


def test_keywords_admit_every_match():
    texts = [f"licensed under the {re.sub('[^a-z0-9 ]', ' ', s.pattern)} licence" for s in SIGNATURES]
    texts += [f"{tag} {tag}, released under the {tag} license 2.0" for _, tag, _, _ in LICENCES]
    for text in texts:
        plain, _ = plain_words(text.encode())
        for signature in SIGNATURES:
            if re.search(f"(?<= )(?:{signature.pattern})(?= )", plain.decode()):
                assert signature.keyword.encode() in plain, signature


def test_suppression_equals_pairwise_comparison():
    draw = random.Random(9)
    for _ in range(300):
        found = []
        for _ in range(draw.randint(0, 12)):
            start = draw.randint(0, 20)
            end = start + draw.randint(1, 9)
            found.append(Detection(draw.randint(0, 2), start - end, start, end, "x", 0.5))
        found, kept = sorted(set(found)), []
        for one in found:
            if not any(k.start <= one.start and one.end <= k.end for k in kept):
                kept.append(one)
        assert _settle(found) == kept


def test_rows_of_every_kind(spark, odd, odd_rows, nothing):
    # Made-up texts with the phrases in odd spellings, repeated, and cut by other characters.
    extra = ["UNDER-THE_MIT  license under the mit License", "apache license, version 2apache license version 2", "cc by nc cc by nc", "ücc by nc", "cc by nc cc.by\nnc"]
    rows = [*odd_rows, *((100 + k, text, None, None, None, None, None) for k, text in enumerate(extra))]
    got = scan_licenses(spark.createDataFrame(rows, odd.schema).repartition(3)).collect()
    want = sorted(((r[0], *_base(r[1])) for r in rows), key=repr)
    assert sorted(((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got), key=repr) == want
    assert all(0 <= r.score <= 1 and set(r.base_labels.split(",")) <= {*r.labels.split(","), ""} for r in got)
    assert scan_licenses(nothing).collect() == []


def test_all_documents_of_a_folder(spark, sf0001):
    texts = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text").collect()
    got = document_licenses(spark, sf0001).collect()
    assert sorted((r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in got) == sorted((i, *_base(t)) for i, t in texts)
