"""Near duplicates by odd sketches against all pairs compared in plain Python."""

from __future__ import annotations

import random

import numpy as np

from shoplake.llm import odd_sketches
from shoplake.llm.odd_sketches import MAX_DIFFERENCE, odd_sketch, samples_of, similar_document_groups

SCHEMA = "doc_id long, text string, id long, sketch string"


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + 2]) for i in range(max(1, len(w) - 1))} if w else set()


def components(docs):
    sets, root = [(i, shingles(t)) for i, t in docs], {i: i for i, _ in docs}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if a and b and root[i] != root[j] and 100 * len(a & b) >= 80 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def made_up_documents(seed=4, sizes=(1, 2, 3, 6, 9, 40, 120, 400)):
    rng = random.Random(seed)
    word = lambda: f"w{rng.randrange(3000)}"
    docs = []
    for n in sizes:
        for _ in range(6):
            text = [word() for _ in range(n)]
            for _ in range(rng.choice([1, 2, 8])):
                docs.append(" ".join(text).upper() if rng.random() < 0.2 else "  ".join(text))
                text = list(text)
                for _ in range(rng.choice([0, 1, 1, 1 + n // 40, 1 + n // 15])):
                    text[rng.randrange(n)] = word()
    rng.shuffle(docs)
    return [(i + 5, t) for i, t in enumerate(docs)] + [(1, ""), (2, None), (3, " \n"), (4, "one"), (0, "One")]


def run(spark, docs):
    got = similar_document_groups(spark.createDataFrame([(*d, 7, "x") for d in docs], SCHEMA)).collect()
    assert len(got) == len(docs)
    return got


def test_equals_all_pairs(spark):
    docs = made_up_documents()
    want = components(docs)
    assert len(set(want.values())) < len(docs) - 30
    texts = dict(docs)
    for r in run(spark, docs):
        assert (r.component_id, r.n_shingles, r.kept) == (want[r.doc_id], len(shingles(texts[r.doc_id])), want[r.doc_id] == r.doc_id)


def test_groups_of_many_blocks_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(odd_sketches, "BLOCK_SETS", 7)
    monkeypatch.setattr(odd_sketches, "BLOCK_SHINGLES", 2000)
    base = [f"w{i}" for i in range(200)]
    # Near copies of one text, and texts that share much of it but link with none.
    docs = [(i, " ".join(base[:i] + ["new"] + base[i + 1:])) for i in range(60)]
    docs += [(100 + i, " ".join(base[:150] + [f"x{i}-{k}" for k in range(50)])) for i in range(30)]
    want = components(docs)
    assert len(set(want.values())) == 31
    assert {r.doc_id: r.component_id for r in run(spark, docs)} == want


def test_odd_rows(spark):
    rows = [(None, "a b c", 1, ""), (3, "a b c", 1, ""), (3, "a b c", 1, ""), (3, "other text", 1, ""), (2, "other text", 1, "")]
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id, r.kept) for r in similar_document_groups(
        spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(0, 2, None, True), (2, 1, 2, True), (3, 1, 2, False), (3, 2, 3, True), (3, 2, 3, True)]
    assert similar_document_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_sketches_of_similar_sets_are_near():
    rng = np.random.default_rng(1)
    differences = {0.8: [], 0.3: []}
    for similarity, out in differences.items():
        for _ in range(200):
            union = rng.integers(0, 1 << 63, 900, np.uint64)
            own = int(900 * (1 - similarity) / 2)
            a, b = (odd_sketch(samples_of(np.unique(s))) for s in (union[own:], union[:-own]))
            out.append(int(np.bitwise_count(a ^ b).sum()))
    assert max(differences[0.8]) <= MAX_DIFFERENCE < np.quantile(differences[0.3], 0.05)
