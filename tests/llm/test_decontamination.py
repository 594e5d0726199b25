"""Benchmark windows against a plain search of every document."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import pytest

from shoplake.llm.decontamination import benchmark_blocks, contamination_report, find_benchmark_items

DOCS = "doc_id long, text string, row string, items string"
ITEMS = "item_id long, text string"


def words(text):
    lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


def expected(text, items):
    doc, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        n = min(13, len(w))
        for window in {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if n else ():
            for at in range(len(doc) - n + 1):
                if tuple(doc[at:at + n]) == window:
                    hit.update(range(at, at + n))
                    found.add(str(item))
    return len(doc), len(hit), len(found), sha256(",".join(sorted(found)).encode()).hexdigest()


@pytest.fixture(scope="module")
def cases():
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)] + ["Été", "the", "x-y"]
    make = lambda n: " ".join(rng.choices(vocabulary, k=n))
    items = [(i, make(rng.choice([3, 12, 13, 14, 40]))) for i in range(30)]
    docs = [(i, f"{make(30)} {rng.choice(items)[1].upper()}! {make(rng.choice([0, 5, 600]))}") for i in range(50)]
    docs += [(100, None), (101, ""), (102, "the " * 3000), (103, "one"), (None, "one two"), (1, docs[1][1])]
    return docs, items + [(7, items[7][1]), (90, None), (91, "..."), (92, "one"), (93, "the " * 30)]


def test_equals_plain_search(spark, cases):
    docs, items = cases
    got = contamination_report(spark.createDataFrame([(*d, "x", "y") for d in docs], DOCS),
                               spark.createDataFrame(items, ITEMS)).collect()
    assert len(got) == len(docs)
    by_id = dict(docs)
    for r in got:
        want = expected(by_id[r.doc_id], items)
        assert tuple(r)[1:5] == want, r.doc_id
        assert r.contaminated == (want[1] > 0 and 20 * want[1] >= want[0])


def test_benchmark_in_many_blocks_gives_the_same(spark, cases):
    docs, items = cases
    tables = spark.createDataFrame([(*d, "x", "y") for d in docs[:20]], DOCS), spark.createDataFrame(items, ITEMS)
    read = lambda found: sorted((r.row.doc_id, r.n_hit, r.items) for r in found.collect())
    assert read(find_benchmark_items(*tables, block_bytes=2000)) == read(find_benchmark_items(*tables))


def test_repeated_items_take_no_room_in_blocks(spark):
    items = spark.createDataFrame([(1, "one two three")] * 50 + [(2, "four five six")], ITEMS)
    blocks = benchmark_blocks(items, "item_id", "text", 26)
    assert [sorted(r.id for r in b.collect()) for b in blocks] == [["1", "2"]]


def test_empty_tables(spark):
    docs, items = spark.createDataFrame([(1, "a b", "", "")], DOCS), spark.createDataFrame([(1, "a b")], ITEMS)
    assert contamination_report(docs.limit(0), items).count() == 0
    assert contamination_report(docs, items.limit(0)).first().n_hit == 0
