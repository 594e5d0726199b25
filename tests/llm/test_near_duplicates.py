"""Near-duplicate components against all pairs compared in plain Python."""

from __future__ import annotations

import random

import numpy as np

from shoplake.llm import near_duplicates
from shoplake.llm.components import connected_components
from shoplake.llm.near_duplicates import SignatureTree, keep_one_of_each_group, near_duplicate_components

SCHEMA = "doc_id long, text string, id long, set_id string"


def shingles(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def components(docs):
    sets, root = [(i, shingles(t)) for i, t in docs], {i: i for i, _ in docs}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if a and b and root[i] != root[j] and 100 * len(a & b) >= 75 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    return root


def made_up_documents():
    rng = random.Random(4)
    word = lambda: f"w{rng.randrange(3000)}"
    docs = []
    for n in (3, 5, 6, 9, 40, 120, 400):
        for _ in range(6):
            text = [word() for _ in range(n)]
            for _ in range(rng.choice([1, 2, 8])):
                docs.append(" ".join(text).upper() if rng.random() < 0.2 else "  ".join(text))
                text = list(text)
                for _ in range(rng.choice([0, 1, 1, 1 + n // 60, 1 + n // 30])):
                    text[rng.randrange(n)] = word()
    rng.shuffle(docs)
    return [(i + 5, t) for i, t in enumerate(docs)] + [(1, ""), (2, None), (3, " \n"), (4, "one"), (0, "One")]


def test_equals_all_pairs(spark):
    docs = made_up_documents()
    want = components(docs)
    assert len(set(want.values())) < len(docs) - 30
    got = near_duplicate_components(spark.createDataFrame([(*d, 7, "x") for d in docs], SCHEMA)).collect()
    texts = dict(docs)
    assert {r.doc_id: r.component_id for r in got} == want
    assert all(r.n_shingles == len(shingles(texts[r.doc_id])) for r in got)


def test_large_groups_in_blocks_give_the_same(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK_SETS", 7)
    base = [f"w{i}" for i in range(200)]
    docs = [(i, " ".join(base[:i] + ["new"] + base[i + 1:])) for i in range(60)]
    got = near_duplicate_components(spark.createDataFrame([(*d, 7, "x") for d in docs], SCHEMA)).collect()
    assert len(got) == 60 and {r.component_id for r in got} == {0}


def test_odd_rows(spark):
    rows = [(None, "a b c", 1, ""), (3, "a b c", 1, ""), (3, "a b c", 1, ""), (3, "other text", 1, ""), (2, "other text", 1, "")]
    got = sorted((r.doc_id or 0, r.n_shingles, r.component_id) for r in near_duplicate_components(
        spark.createDataFrame(rows, SCHEMA)).collect())
    assert got == [(0, 1, None), (2, 1, 2), (3, 1, 2), (3, 1, 3), (3, 1, 3)]
    assert near_duplicate_components(spark.createDataFrame([], SCHEMA)).count() == 0


def test_tree_never_prunes_a_similar_pair():
    rng = np.random.default_rng(0)
    sets = []
    for _ in range(40):
        s = np.unique(rng.integers(0, 1 << 63, rng.integers(5, 3000), np.uint64))
        sets += [s, np.unique(np.concatenate([s[len(s) // 8:], rng.integers(0, 1 << 63, len(s) // 9, np.uint64)]))]
    groups = SignatureTree(sets, np.arange(len(sets))).join()
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            linked = 7 * len(np.intersect1d(a, b)) >= 3 * (len(a) + len(b))
            assert (groups[i] == groups[j]) == linked


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(20)] + [(7, 7), (300, 200)]
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {100 + i: 100 for i in range(20)} | {200: 200, 300: 200}


def test_one_id_on_different_texts_keeps_both(spark):
    rows = [(1, "a b c", 1, ""), (5, "a b c", 1, ""), (5, "quite another text", 1, ""), (5, "and a third one", 1, ""),
            (7, "and a third one", 2, ""), (8, "twice", 1, ""), (8, "twice", 1, ""), (9, "", 1, ""), (9, None, 1, ""), (None, "a b c", 1, "")]
    got = [tuple(r)[:2] for r in keep_one_of_each_group(spark.createDataFrame(rows, SCHEMA)).collect()]
    assert sorted(got, key=str) == sorted([(1, "a b c"), (5, "quite another text"), (5, "and a third one"), (8, "twice"),
                                           (9, ""), (9, None), (None, "a b c")], key=str)
