"""Language-model scores: exact word baseline, proper distribution, better than chance on unseen text."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from zlib import crc32

import numpy as np
import pytest

from shoplake.llm import ppm
from shoplake.llm.ppm import ByteModel, byte_trigrams, score_documents

SCHEMA = "doc_id long, text string, word string, n long"


def test_baseline_counts_are_exact(spark):
    texts = {i: f"The cat {i} sat\non the\tmat {i % 7}" for i in range(60)} | {100: None, 101: "", 102: "É " * 5000}
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in texts.items()], SCHEMA)
    tokens = {i: (t or "").encode().lower().split() + [None] for i, t in texts.items()}
    held = {i for i in texts if crc32(str(i).encode()) % 10 == 0}
    counts = Counter(w for i, ws in tokens.items() if i not in held for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    got = score_documents(docs).collect()
    assert len(got) == len(texts)
    for r in got:
        ws = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in ws)
        assert (r.held_out, r.n_tokens, r.train_tokens) == (r.doc_id in held, len(ws), total)
        assert r.n_known == sum(counts[w] > 0 for w in ws)
        assert r.base_score == pytest.approx(base, rel=1e-9) and r.score < 0


def test_probabilities_sum_to_one_and_exclude_seen_bytes():
    codes, _ = byte_trigrams([b"abracadabra", b"", b"abba"])
    keys, n = np.unique(codes, return_counts=True)
    model = ByteModel(keys.astype(np.int64), n.astype(float))
    assert np.allclose((10.0 ** model.table.astype(float)).sum(axis=1), 1, atol=1e-4)
    # After "ab" only r and b were seen, once or more: 2 x r, 1 x b, and 2 of 5 for escapes.
    row = 10.0 ** model.table[model.row[ord("a") << 8 | ord("b")]]
    assert row[ord("r")] == pytest.approx(2 / 5, rel=1e-4) and row[ord("b")] == pytest.approx(1 / 5, rel=1e-4)
    assert ByteModel(np.zeros(0, np.int64), np.zeros(0)).score([b"a"])[0] == pytest.approx(2 * math.log10(1 / 256), rel=1e-4)


def test_held_out_text_like_the_corpus_scores_better(spark):
    rng = np.random.default_rng(1)
    syllables = ["ba", "ne", "tho", "ri", "sum"]
    text = lambda: " ".join("".join(rng.choice(syllables, 3)) for _ in range(40))
    docs = [(i, text(), None, 1) for i in range(300)]
    odd = next(i for i in range(1000, 2000) if crc32(str(i).encode()) % 10 == 0)
    docs.append((odd, "".join(map(chr, rng.integers(33, 126, 300))), None, 1))
    got = {r.doc_id: r.score / len(dict((d[0], d[1]) for d in docs)[r.doc_id]) for r in
           score_documents(spark.createDataFrame(docs, SCHEMA)).where("held_out").collect()}
    assert len(got) > 10 and got[odd] < 2 * min(v for k, v in got.items() if k != odd)


def test_scores_use_contexts_of_up_to_five_bytes(spark):
    rng = np.random.default_rng(2)
    texts = {i: " ".join(rng.choice(["banana", "bandana", "cabana", "é", "savanna"], rng.integers(0, 30))) for i in range(120)}
    held = {i for i in texts if crc32(str(i).encode()) % 10 == 0}
    strings = {i: [(b"\xff" * 5 + t.encode() + b"\xff")[k:k + 6] for k in range(len(t.encode()) + 1)] for i, t in texts.items()}
    learned = [s for i, ss in strings.items() if i not in held for s in ss]
    keys, n = np.unique(byte_trigrams([t.encode() for i, t in texts.items() if i not in held])[0], return_counts=True)
    short = ByteModel(keys.astype(np.int64), n.astype(float))
    after = {k: defaultdict(Counter) for k in (3, 4, 5)}
    for s in learned:
        for k in after:
            after[k][s[5 - k:5]][s[5]] += 1

    def probability(s):
        p = 10.0 ** float(short.table[short.row[s[3] << 8 | s[4]], s[5]])
        for k, contexts in after.items():
            if seen := contexts.get(s[5 - k:5]):
                p = (seen[s[5]] + len(seen) * p) / (seen.total() + len(seen))
        return p

    docs = spark.createDataFrame([(i, t, None, 1) for i, t in texts.items()], SCHEMA).repartition(3)
    got = {r.doc_id: r.score for r in score_documents(docs).collect()}
    assert got == pytest.approx({i: sum(math.log10(probability(s)) for s in ss) for i, ss in strings.items()}, rel=1e-4)


def test_strings_are_the_same_by_table_and_by_sorting(monkeypatch):
    texts = ["é banana bandana".encode(), b"", bytes(range(128)) * 2]
    by_table = ppm.long_strings(texts)
    monkeypatch.setattr(ppm, "TABLE_SIZE", 0)
    assert all(map(np.array_equal, by_table, ppm.long_strings(texts)))


def test_no_documents(spark):
    assert score_documents(spark.createDataFrame([], SCHEMA)).count() == 0
