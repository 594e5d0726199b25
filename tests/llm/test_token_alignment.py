"""Token alignment against whole texts encoded at once and pairs counted in plain Python."""

from __future__ import annotations

import os
import random
import time
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shoplake.llm import token_alignment
from shoplake.llm.perfect_hash import PerfectHash
from shoplake.llm.token_alignment import alignment_report, align_tokens, byte_symbols

FOLDER = os.environ["TOKENIZER_DIR"]
FILES = f"{FOLDER}/byte_bpe_50k.json", f"{FOLDER}/piece_bpe_32k.model"
SCHEMA = "doc_id long, text string, row string, groups string"


@pytest.fixture(scope="module")
def encoders():
    first, second = Tokenizer.from_file(FILES[0]), SentencePieceProcessor(model_file=FILES[1])
    first.encode_special_tokens = True
    return first, second


def ends(tokens):
    return np.cumsum([0, *map(len, tokens)]).tolist()


def aligned(text, encoders):
    """(links, groups) of one text from the definition."""
    first, second = encoders
    if not text:
        return [], []
    a, b = first.encode(" " + text, add_special_tokens=False).ids, second.encode(text)
    symbols = byte_symbols()
    a_bytes = [bytes(symbols[c] for c in first.id_to_token(i)) for i in a]
    pieces = [second.id_to_piece(i) for i in b]
    b_bytes = [bytes([int(p[3:5], 16)]) if p.startswith("<0x") and len(p) == 6 else p.replace("▁", " ").encode() for p in pieces]
    if not b"".join(a_bytes) == b"".join(b_bytes) == (" " + text).encode():
        return [], []
    ea, eb = ends(a_bytes), ends(b_bytes)
    links = [(x, y) for i, x in enumerate(a) for j, y in enumerate(b) if max(ea[i], eb[j]) < min(ea[i + 1], eb[j + 1])]
    cuts = sorted(set(ea) & set(eb))
    groups = [([x for i, x in enumerate(a) if low <= ea[i] < high], [y for j, y in enumerate(b) if low <= eb[j] < high])
              for low, high in zip(cuts, cuts[1:])]
    return links, groups


def expected(docs, encoders):
    found = [(i, *aligned(t, encoders)) for i, t in docs]
    documents = Counter(pair for _, links, _ in found for pair in set(links))
    most = {}
    for (a, _), n in documents.items():
        most[a] = max(n, most.get(a, 0))
    for i, links, groups in found:
        text = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        yield (i, sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), len(links),
               sum(documents[p] == most[p[0]] for p in links), sum(documents[p] for p in links),
               sha256(text.encode()).hexdigest() if text else "")


def made_up_texts():
    rng = random.Random(8)
    parts = ["a", "Bc", "don't", "1234", " ", "  ", "\n", "\t", "\r\n", "\xa0", "　", "\x85", "\x1c", "▁", "é", "é",
             "漢字", "👩‍👩‍👧", "<|endoftext|>", "</s>", "<0x41>", "!", "!!", "...", "\x00", "ﬁ", "naïve", "the", "ing", " of", "​"]
    texts = ["".join(rng.choices(parts, k=rng.choice([1, 2, 3, 8, 40]))) for _ in range(400)]
    return list(enumerate(texts + [None, "", " ", "   ", "\n", "the " * 300, "x" * 700, texts[5], "the end "]))


def test_equals_whole_texts(spark, encoders):
    docs = made_up_texts()
    got = alignment_report(spark.createDataFrame([(*d, "x", "y") for d in docs], SCHEMA), FOLDER).collect()
    want = {r[0]: r for r in expected(docs, encoders)}
    assert len(got) == len(docs) and sum(r.n_a > 0 for r in got) > 200
    for r in got:
        assert tuple(r) == want[r.doc_id], docs[r.doc_id]


def test_many_passes_give_the_same(spark, encoders, monkeypatch):
    monkeypatch.setattr(token_alignment, "MERGE_PAIRS", 50)
    docs = made_up_texts()[:60]
    got = align_tokens(spark.createDataFrame([(*d, "x", "y") for d in docs], SCHEMA), *FILES, pass_pairs=150).collect()
    want = {r[0]: r for r in expected(docs, encoders)}
    assert {(r.row.doc_id, r.n_links, r.n_best, r.count_sum) for r in got} == {(w[0], *w[4:7]) for w in want.values()}
    assert got[0].row.asDict().keys() == {"doc_id", "text", "row", "groups"}


def test_lining_up_is_cheap_next_to_encoding(encoders):
    # Made-up words with punctuation, so that pairs and groups of all sizes occur.
    rng = random.Random(3)
    words = ["".join(rng.choices("etaoinshrdlu", k=rng.randint(1, 12))) + rng.choice(["", "", "", ",", "."]) for _ in range(20_000)]
    texts = [" ".join(rng.choices(words, k=400)).encode() for _ in range(500)]
    with open(FILES[0], encoding="utf-8") as first, open(FILES[1], "rb") as second:
        aligner = token_alignment.Aligner(first.read(), second.read())
    aligner.load()
    given = [t.decode() for t in texts]

    def seconds(work):
        def once():
            start = time.process_time()
            work()
            return time.process_time() - start
        return min(once() for _ in range(5))

    packed = aligner.encode(texts).field(0).to_pylist()
    encoding = seconds(lambda: ([aligner.encoders[0].encode_ordinary(t) for t in given], aligner.encoders[1].encode(given, num_threads=1)))
    assert seconds(lambda: token_alignment.Alignment(aligner, packed).groups()) < encoding / 2


def test_empty_table(spark):
    assert alignment_report(spark.createDataFrame([], SCHEMA), FOLDER).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 63, 5000])
def test_perfect_hash_is_minimal(n):
    keys = np.unique(np.random.default_rng(n).integers(0, 1 << 63, n, np.uint64))
    index = PerfectHash(keys)
    assert sorted(index.slots(keys).tolist()) == list(range(len(keys)))
    assert (index.slots(keys + np.uint64(1)) < max(len(keys), 1)).all()
