"""Repeated passages against a plain dictionary of all 50-byte strings."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from shoplake.llm import suffix_dedup
from shoplake.llm.suffix_dedup import passage_report, repeated_passages, suffix_ranks

SCHEMA = "doc_id long, text string, key string, runs long"


def expected(docs):
    owner = {}
    texts = [(i, (t or "").encode()) for i, t in docs]
    for i, t in texts:
        for p in range(len(t) - 49):
            owner[t[p:p + 50]] = min(i, owner.get(t[p:p + 50], i))
    out = []
    for i, t in texts:
        gone = np.zeros(len(t) + 1, bool)
        for p in range(len(t) - 49):
            if owner[t[p:p + 50]] < i:
                gone[p:p + 50] = True
        left = bytes(b for b, g in zip(t, gone, strict=False) if not g)
        out.append((i, len(t), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), sha256(left).hexdigest()))
    return sorted(out)


def made_up_documents():
    rng = random.Random(8)
    make = lambda n: "".join(rng.choice(["the ", "on", "é", "re", "\n", "sha "]) for _ in range(n))
    shared = [make(n) for n in (10, 18, 20, 25, 60, 300)]
    docs = [(i, make(rng.randrange(60)) + rng.choice(shared) + make(rng.randrange(3)) + rng.choice(shared)) for i in range(80)]
    return docs + [(90, docs[3][1]), (91, "x" * 49), (92, "x" * 49), (93, "y" * 400), (94, "y" * 51), (95, None), (96, ""), (90, docs[5][1]), (90, docs[5][1])]


def test_equals_plain_search(spark):
    docs = made_up_documents()
    rows = spark.createDataFrame([(*d, "x", 1) for d in docs], SCHEMA)
    assert sorted(tuple(r) for r in passage_report(rows).collect()) == expected(docs)
    nothing = passage_report(spark.createDataFrame([(None, "y" * 400, "", 1), (1, "y" * 400, "", 1)], SCHEMA))
    assert [r.n_removed for r in nothing.collect()] == [0, 0]
    assert passage_report(rows.where(F.lit(False))).count() == 0


def test_runs_are_merged_and_broadcast_by_their_number(spark, monkeypatch):
    rng = random.Random(4)
    first, second = ("".join(rng.choices("abcdefgh ", k=2000)) for _ in range(2))
    docs = spark.createDataFrame([(1, first, "", 1), (2, first, "", 1), (3, second + first[:900] + "#" + first[1000:], "", 1)], SCHEMA)
    runs = {r.id: [tuple(x) for x in r.runs] for r in repeated_passages(docs).collect()}
    assert runs == {2: [(0, 2000)], 3: [(2000, 2900), (2901, 3901)]}
    hinted = lambda: "strategy=broadcast" in passage_report(docs)._jdf.queryExecution().logical().toString()
    monkeypatch.setattr(suffix_dedup, "BROADCAST_RUNS", 3)
    assert hinted()
    monkeypatch.setattr(suffix_dedup, "BROADCAST_RUNS", 2)
    assert not hinted()


def test_shards_merged_by_binary_search_give_the_same(monkeypatch):
    rng = np.random.default_rng(3)
    text = np.frombuffer(bytes(rng.choice(list(b"ab"), 60)) * 40 + bytes(rng.choice(list(b"ab"), 6000)), np.uint8)
    heads = np.zeros(len(text) // 60, suffix_dedup.HEADER)
    heads["doc"] = rng.permutation(len(heads))
    heads["size"] = 60
    # One name for all segments, as a frequent passage gives them, fills several shards.
    monkeypatch.setattr(suffix_dedup, "segment_names", lambda text, starts: np.zeros(len(starts), np.uint32))
    read = lambda: sorted(zip(*(x.tolist() for x in suffix_dedup.repeated_runs(heads, text)), strict=True))
    whole = read()
    monkeypatch.setattr(suffix_dedup, "SHARD_BYTES", 500)
    assert len(whole) > 30 and read() == whole


def test_ranks_follow_the_order_of_windows():
    data = np.frombuffer(b"abracadabra" * 12 + b"abra\0\xff" * 30, np.uint8)
    windows = [data[i:i + 50].tobytes() for i in range(len(data) - 49)]
    ranks = suffix_ranks(data)
    for i in range(0, len(windows), 7):
        for j in range(len(windows)):
            assert (ranks[i] < ranks[j]) == (windows[i] < windows[j]) and (ranks[i] == ranks[j]) == (windows[i] == windows[j])
