"""Encoding, decoding and counting tokens against the tokenizer library."""

from __future__ import annotations

import os
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from termstats.llm.bpe import SHORT_WORD, WordBpe, encode_documents
from termstats.llm.token_counts import count_tokens
from termstats.llm.vocabulary import TOKENIZER_FILE, tokenizer_json


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))


@pytest.fixture(scope="module")
def own():
    return WordBpe(tokenizer_json())


PARTS = st.one_of(st.text(max_size=12), st.sampled_from(["<|endoftext|>", "<|startoftext|>", "'s", "ΑΣ", "İ", "é", " ", "\x1c", "\x85"]))


@settings(max_examples=300, deadline=None, derandomize=True)
@given(parts=st.lists(PARTS, max_size=8))
def test_any_text_round_trips_like_the_library(parts, library, own):
    text = "".join(parts)
    ids = library.encode(text, add_special_tokens=False).ids
    assert own.encode(text) == (struct.pack(f"<{len(ids)}I", *ids), library.decode(ids, skip_special_tokens=False))


def test_long_words_take_the_other_way_to_the_same_tokens(library, own):
    for text in ("thanthe" * SHORT_WORD, "ab" * 5000):
        assert len(own.encode(text)[0]) == 4 * len(library.encode(text, add_special_tokens=False).ids)


def test_documents_and_counts(library, odd, odd_rows, nothing):
    expected = sorted((r[0] or -1, len(library.encode(r[1] or "", add_special_tokens=False).ids)) for r in odd_rows)
    assert sorted((r.doc_id or -1, r.n_tokens) for r in encode_documents(odd).collect()) == expected
    counted = count_tokens(odd, limit=100).collect()
    assert sorted((r.doc_id or -1, r.n_tokens) for r in counted) == expected
    assert all(r.over_limit == (r.n_tokens > 100) for r in counted)
    assert encode_documents(nothing).count() == count_tokens(nothing).count() == 0


def test_counts_need_no_shuffle(odd):
    plan = count_tokens(odd)._jdf.queryExecution().optimizedPlan().toString()
    assert "Aggregate" not in plan and "Join" not in plan and "Sort" not in plan
