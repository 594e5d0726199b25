"""Ranked search against scores added up term by term in plain Python."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from shoplake.llm import lexical_search
from shoplake.llm.lexical_search import Best, ItemTile, rank_documents

DOCS = "doc_id long, text string, item string, score string"
ITEMS = "item_id long, text string, rank int"


def terms(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def expected(docs, items, top=20):
    bags = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_words = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    df = Counter(t for _, b in bags for t in b)
    out = set()
    for item, text in set(items):
        scores = []
        for doc, bag in bags:
            m = 100 - 25 + (25 * bag.total() * n_docs) // max(n_words, 1)
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1)))
                                * (1000000000 * bag[t] // (1000 * bag[t] + 12 * m)) for t in terms(text)), doc))
        best = sorted(s for s in scores if s[0] < 0 and s[1] is not None)[:top]
        out |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(best, 1)}
    return out


def made_up_tables():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(60)] + ["Été", "the", "the", "x-y", "a_b"]
    make = lambda n: rng.choice([" ", "\n", ", "]).join(rng.choices(vocabulary, k=n))
    docs = [(i, make(rng.choice([1, 5, 30, 200]))) for i in range(150)]
    docs += [(200 + i, docs[3][1]) for i in range(30)]
    docs += [(300, None), (301, ""), (302, "?!"), (303, "THE " * 5000), (None, "w1 w2")]
    items = [(i, make(rng.choice([1, 4, 40]))) for i in range(25)]
    return docs, items + [items[3], (50, None), (51, ""), (52, "unheard-of"), (53, "été ÉTÉ"), (54, "the " * 2000), (4, "w1")]


def run(spark, docs, items, **options):
    got = rank_documents(spark.createDataFrame([(*d, "x", "y") for d in docs], DOCS),
                         spark.createDataFrame([(*i, 0) for i in items], ITEMS), **options)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def test_equals_plain_scores(spark):
    docs, items = made_up_tables()
    assert run(spark, docs, items) == expected(docs, items)


def test_small_tiles_and_blocks_give_the_same(spark, monkeypatch):
    docs, items = made_up_tables()
    for name, value in {"ITEM_TILE": 3, "TERM_TILE": 5, "DOC_TILE": 7}.items():
        monkeypatch.setattr(lexical_search, name, value)
    assert run(spark, docs, items, top=3, block_bytes=5000) == expected(docs, items, 3)


def test_empty_tables(spark):
    docs, items = made_up_tables()
    assert run(spark, [], items) == set() and run(spark, docs, []) == set()


def test_sums_beyond_float64_stay_exact():
    weight, n_terms = 2_000_000_003, 3000
    tile = ItemTile([{t: weight + t for t in range(n_terms)}], n_terms)
    got = tile.scores(np.zeros(n_terms, np.int64), np.arange(n_terms), np.full(n_terms, 999_999), 1)
    assert int(got[0, 0]) == sum((weight + t) * 999_999 for t in range(n_terms))


def test_equal_scores_are_kept_for_smaller_ids():
    best = Best(1, 2)
    for ids in ([9, 8], [7, 3], [5, 4]):
        best.add(0, np.array([[5, 5]]), np.array(ids))
    assert best.rows.tolist() == [[0, 5, 3], [0, 5, 4]]
