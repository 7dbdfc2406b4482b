"""Near duplicates, repeated passages and components against brute force."""

from __future__ import annotations


import re

import numpy as np
import pyarrow as pa
import pytest

from termstats.llm import near_duplicates as near
from termstats.operators.components import connected_components
from termstats.llm.repeated_passages import remove_repeated_passages


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def _components(links, nodes):
    parent = {n: n for n in nodes}

    def root(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    return {n: root(n) for n in nodes}


def _expected(rows):
    sets = {}
    for doc, text in rows:
        words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in _words(text)]
        sets.setdefault(doc, {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    pairs = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]]
    links = [(a, b) for a, b in pairs if 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b])]
    return {d: (len(sets[d]), c) for d, c in _components(links, sets).items()}


def _found(df):
    return {r.doc_id: (r.n_shingles, r.component_id) for r in df.collect()}


def test_components_of_chains_and_stars(spark):
    edges = [(k + 1, k) for k in range(40)] + [(100, k) for k in range(101, 120)] + [(7, 7), (3, 3), (50, 51)]
    found = connected_components(spark.createDataFrame(edges, "node long, hub long"))
    expected = _components(edges, {n for e in edges for n in e})
    assert {r.node: r.hub for r in found.collect()} == {n: c for n, c in expected.items() if n != c}


def test_near_duplicates_equal_brute_force(spark, prose, monkeypatch):
    documents = spark.createDataFrame([r[:2] for r in prose], "doc_id long, text string")
    expected = _expected([r[:2] for r in prose])
    assert _found(near.near_duplicates(documents)) == expected
    assert len({c for _, c in expected.values()}) < len(expected)


def test_pages_of_one_template_form_no_cluster(spark):
    # Made-up pages that share 37% of their signature values, and a near copy of every tenth.
    draw = np.random.default_rng(3)
    template = draw.integers(0, 1 << 16, near.VALUES, dtype=np.uint16)
    pages = draw.integers(0, 1 << 16, (1500, near.VALUES), dtype=np.uint16)
    pages = np.where(draw.random(pages.shape) < 0.61, template, pages)
    pages[::10, :] = pages[1::10, :]
    pages[::10, : near.MAX_DISTANCE] += 1
    apart = (pages[:, None, :] != pages[None, :, :]).sum(axis=2)
    close = [(int(a), int(b)) for a, b in np.argwhere(apart <= near.MAX_DISTANCE) if a < b]
    rows = [(k, bytearray(p.tobytes())) for k, p in enumerate(pages)]
    nodes = spark.createDataFrame(rows, "node long, signature binary")
    for size in (near.KEY_BLOCK, 100):
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(near, "KEY_BLOCK", size)
            edges = [tuple(r) for r in near.candidate_edges(nodes).collect()]
        assert _components(edges, range(1500)) == _components(close, range(1500))
    assert 150 <= len(close) < 1500


def test_signatures_connect_through_others():
    steps = np.zeros((40, near.VALUES), dtype=np.uint16)
    for k in range(40):
        steps[k, : 20 * (k % 4)] = 1 + k % 4  # four values of a kind, 20 or more apart
        steps[k, 63] = k
    apart = (steps[:, None, :] != steps[None, :, :]).sum(axis=2) <= near.MAX_DISTANCE
    expected = _components([(int(a), int(b)) for a, b in np.argwhere(apart) if a < b], range(40))
    assert dict(enumerate(near._connect(steps).tolist())) == expected


def test_blocks_of_a_cluster_find_the_same_links(spark):
    # Each text differs from the one before it by one word, so links form a chain.
    words, rows = [f"v{k}" for k in range(120)], []
    for k in range(60):
        words[(7 * k) % 120] = f"n{k}"
        rows.append((k, " ".join(words)))
    sets = [near._shingle_sets(pa.array([t]))[0] for _, t in rows]
    blocks = [k % 3 for k in range(60)]
    links = []
    for low in range(3):
        for high in range(low, 3):
            own = [k for k in range(60) if blocks[k] in (low, high)]
            table = {"node": own, "block": [blocks[k] for k in own], "shingles": [sets[k].tobytes() for k in own]}
            links += near._compare_blocks(pa.table(table)).to_pylist()
    found = _components([(r["node"], r["hub"]) for r in links], range(60))
    assert found == {d: c for d, (_, c) in _expected(rows).items()}


def test_near_duplicates_of_odd_rows(odd, odd_rows, nothing):
    expected = _expected([r[:2] for r in odd_rows if r[0] is not None])
    rows = near.near_duplicates(odd).collect()
    assert len(rows) == len(odd_rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in rows if r.doc_id is not None} == expected
    assert [r.kept for r in rows if r.doc_id is None] == [True]
    assert near.near_duplicates(nothing).count() == 0


def _without_repeats(rows):
    seen, out = {}, {}
    for doc, text in sorted(rows):
        words = _words(text)
        stays = [True] * len(words)
        for k in range(len(words) - 19):
            if seen.setdefault(tuple(words[k : k + 20]), (doc, k)) != (doc, k):
                stays[k : k + 20] = [False] * 20
        out[doc] = (len(words), stays.count(False), " ".join(w for w, s in zip(words, stays) if s))
    return out


def test_repeated_passages_equal_brute_force(spark, prose, odd, odd_rows, nothing):
    shared = " ".join(f"s{k}" for k in range(55))
    rows = [(d, f"{t} {shared} {d}" if d % 3 == 0 else t) for d, t, _ in prose] + [(900, f"{shared} {shared} {shared}")]
    for documents, expected in (
        (spark.createDataFrame(rows, "doc_id long, text string").repartition(5), _without_repeats(rows)),
        (odd, _without_repeats([(r[0], r[1]) for r in odd_rows if r[0] is not None])),
    ):
        found = remove_repeated_passages(documents).where("doc_id IS NOT NULL").collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in found} == expected
        assert all(sum(r.ends) - sum(r.begins) == r.n_removed for r in found)
    assert remove_repeated_passages(nothing).count() == 0
