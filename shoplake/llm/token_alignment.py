"""Align the tokens of two tokenizers and count their links over the corpus.

Every text is encoded with a byte-level BPE and with a sentencepiece BPE. Tokens
whose bytes overlap are linked; places where tokens of both end cut the text
into groups. A pair of token ids counts the documents that hold it linked.

The pairs are counted without a table of keys per document:

1. Every text is encoded once and its ids are stored. A first pass aligns them
   and lists the distinct pairs of each task with their counts.
2. The distinct pairs of a shard get a minimal perfect hash. Counts become dense
   vectors indexed by it, which are summed along a tree: within branches of
   tasks first, then over the branches. All pairs of a first id are in one
   shard, which therefore knows that id's most frequent partners.
3. A second pass aligns the ids anew and looks every link up by hash; the key
   stored at the slot confirms the hit.
"""

from __future__ import annotations

import json
import os
import pickle
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.arrow_text import annotate_texts, mix, text_groups
from shoplake.llm.frames import stored
from shoplake.llm.perfect_hash import PerfectHash

# How a byte-level BPE cuts a text before it merges bytes.
PRE_TOKENS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Texts are encoded and aligned together in groups of about this many bytes of text or packed ids.
GROUP_BYTES = 1 << 20
SHARDS, BRANCHES = 64, 16
# So many pairs (some 9 bytes each) are looked up in one pass over the texts; more take further passes.
PASS_PAIRS = 16_000_000
# A task merges its lists of pairs when they hold this many in all.
MERGE_PAIRS = 4_000_000
RESULT = "groups string, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long"


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order, by sorting: ``np.unique`` hashes them, which takes many times as long."""
    values = np.sort(values)
    return values[np.concatenate([values[:1] == values[:1], values[1:] != values[:-1]])]


def byte_symbols() -> dict[str, int]:
    """The character that stands for each byte in a byte-level BPE file.

    Printable Latin-1 characters stand for themselves, all other bytes, in order, for characters from 256 on.
    """
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Aligner:
    """Both tokenizers; loads them where it is used."""

    def __init__(self, byte_bpe: str, piece_bpe: bytes):
        self.files = byte_bpe, piece_bpe
        self.encoders = None

    def __getstate__(self) -> dict:
        return {"files": self.files, "encoders": None}

    def load(self) -> None:
        if self.encoders is not None:
            return
        import tiktoken
        from sentencepiece import SentencePieceProcessor

        model, symbols = json.loads(self.files[0])["model"], byte_symbols()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        if any(model["vocab"]["".join(pair)] != 256 + i for i, pair in enumerate(pairs)):
            raise ValueError("the ids of the byte-level BPE do not follow the order of its merges")
        ranks = {bytes(map(symbols.get, token)): i for token, i in model["vocab"].items() if i < 256 + len(pairs)}
        first = tiktoken.Encoding("bytes", pat_str=PRE_TOKENS, mergeable_ranks=ranks, special_tokens={})
        second = SentencePieceProcessor(model_proto=self.files[1])
        pieces = [second.id_to_piece(i) for i in range(second.get_piece_size())]
        tokens = sorted(ranks, key=ranks.get), [
            bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.tokens = [pa.array(t, pa.large_binary()) for t in tokens]
        self.lengths = [np.array(list(map(len, t))) for t in tokens]
        self.size = max(map(len, tokens))
        self.id_type = np.min_scalar_type(self.size)
        # Every id as text with each character that may follow it.
        self.shown = pa.array([f"{i}{c}" for c in ",|;" for i in range(self.size)])
        self.encoders = first, second

    def encode(self, texts: list[bytes]) -> pa.StructArray:
        """The ids of both tokenizers for each text after a blank, packed; empty unless both give all its bytes back."""
        self.load()
        given = [t.decode(errors="replace") for t in texts]
        first = [np.array(self.encoders[0].encode_ordinary(" " + t), self.id_type) for t in given]
        second = [np.array(ids, self.id_type) for ids in self.encoders[1].encode(given, num_threads=1)]
        wanted = pa.array([b" " + t for t in texts], pa.large_binary())
        same = pc.and_(*[pc.equal(self._joined(kind, ids), wanted) for kind, ids in enumerate((first, second))]).to_pylist()
        packed = [np.uint32(len(a)).tobytes() + a.tobytes() + b.tobytes() if text and ok else b""
                  for text, a, b, ok in zip(texts, first, second, same, strict=True)]
        return pa.StructArray.from_arrays([pa.array(packed, pa.binary())], names=["ids"])

    def _joined(self, kind: int, ids: list[np.ndarray]) -> pa.Array:
        """The bytes of all tokens of every text."""
        tokens = self.tokens[kind].take(pa.array(np.concatenate(ids)))
        return pc.binary_join(pa.LargeListArray.from_arrays(np.cumsum([0, *map(len, ids)]), tokens), pa.scalar(b"", tokens.type))


class Alignment:
    """The tokens of some texts, laid end to end, as numpy arrays."""

    def __init__(self, aligner: Aligner, packed: list[bytes]):
        aligner.load()
        self.aligner = aligner
        first = [int.from_bytes(p[:4], "little") for p in packed]
        every = [np.frombuffer(p, aligner.id_type, offset=min(4, len(p))) for p in packed]
        both = [e[:n] for e, n in zip(every, first, strict=True)], [e[n:] for e, n in zip(every, first, strict=True)]
        self.ids = [np.concatenate(b).astype(np.int64) for b in both]
        self.n_tokens = [np.array(list(map(len, b))) for b in both]
        ends = [np.cumsum(length[i]) for length, i in zip(aligner.lengths, self.ids, strict=True)]
        # Between two places where a token of either kind ends lies one link.
        marks = np.zeros((2, 1 + max(e[-1] if len(e) else 0 for e in ends)), bool)
        for mark, e in zip(marks, ends, strict=True):
            mark[e] = True
        cuts = np.flatnonzero(marks[0] | marks[1])
        self.ending = marks[:, cuts]
        a, b = (i[np.cumsum(here) - here].astype(np.uint64) for i, here in zip(self.ids, self.ending, strict=True))
        links = pa.array(a << np.uint64(32) | b).dictionary_encode()
        # The distinct pairs of ids, and which of them every link is.
        self.pairs, self.links = links.dictionary.to_numpy(), links.indices.to_numpy()
        last = np.concatenate([[0], ends[0]])[np.cumsum([0, *self.n_tokens[0]])]
        self.text_links = np.searchsorted(cuts, last, side="right")
        # A group ends where tokens of both kinds do.
        self.closing = self.ending[0] & self.ending[1]
        self.n_groups = np.diff(np.concatenate([[0], np.cumsum(self.closing)])[self.text_links])

    def documents(self) -> np.ndarray:
        """In how many of the texts every distinct pair is linked."""
        text = np.repeat(np.arange(len(self.n_groups)), np.diff(self.text_links))
        held = sorted_distinct(text * len(self.pairs) + self.links)
        return np.bincount(held % max(len(self.pairs), 1), minlength=len(self.pairs))

    def groups(self) -> pa.Array:
        """The aligned ids of every text."""
        group = np.cumsum(self.closing) - self.closing
        # How many tokens of each kind end before every group, and in all.
        done = [np.concatenate([[0], np.cumsum(here)[self.closing]]) for here in self.ending]
        shown = np.empty(sum(map(len, self.ids)), np.int64)
        for kind, (ids, here) in enumerate(zip(self.ids, self.ending, strict=True)):
            # A group shows its tokens of the first kind, then those of the second.
            place = np.arange(len(ids)) + done[1 - kind][group[here] + kind]
            shown[place] = ids + self.aligner.size * (1 + kind) * self.closing[here]
        ends = np.cumsum([0, *(self.n_tokens[0] + self.n_tokens[1])])
        texts = pc.binary_join(pa.LargeListArray.from_arrays(ends, self.aligner.shown.take(pa.array(shown))), "")
        return pc.ascii_rtrim(texts, ";")


def shard_of(pairs: np.ndarray) -> np.ndarray:
    """The shard of every pair, the same for all pairs of a first id."""
    return (mix(pairs >> np.uint64(32)) % np.uint64(SHARDS)).astype(np.int64)


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with the sum of their counts."""
    every = pa.table({"key": np.concatenate(keys), "n": np.concatenate(counts)})
    total = every.group_by("key", use_threads=False).aggregate([("n", "sum")])
    return total["key"].to_numpy(), total["n_sum"].to_numpy()


def _pairs_of_tasks(encoded: DataFrame, aligner) -> DataFrame:
    """(shard, branch, pairs, counts): the distinct pairs that each task links, with their documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, counts, size = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], 0
        for batch in batches:
            for _, packed in text_groups(batch.column(0), GROUP_BYTES):
                found = Alignment(aligner.value, packed)
                keys.append(found.pairs)
                counts.append(found.documents())
                size += len(found.pairs)
                if size > MERGE_PAIRS + len(keys[0]):
                    keys, counts = ([x] for x in _summed(keys, counts))
                    size = len(keys[0])
        total, n = _summed(keys, counts)
        shard = shard_of(total)
        held = np.unique(shard)
        parts = [[x[shard == s].tobytes() for s in held] for x in (total, n)]
        branch = np.full(len(held), TaskContext.get().partitionId() % BRANCHES)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(branch), *(pa.array(p, pa.binary()) for p in parts)],
                                         names=["shard", "branch", "pairs", "counts"])

    return encoded.select("ids").mapInArrow(run, "shard long, branch long, pairs binary, counts binary")


def _folded(df: DataFrame, keys: list[str], schema: str, fold) -> DataFrame:
    """Hand the rows of each group, one after the other, to ``fold``, which returns the rest of its row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        for key, group in groupby(rows, lambda row: row[:len(keys)]):
            values = (*key, *fold(key[0], (row[len(keys):] for row in group)))
            yield pa.RecordBatch.from_pylist([dict(zip(names, values, strict=True))], schema=None)

    names = [field.split()[0] for field in schema.split(", ")]
    rest = [c for c in df.columns if c not in ("shard", "branch")]
    return df.select(*keys, *rest).repartition(*keys).sortWithinPartitions(*keys).mapInArrow(run, schema)


def _distinct(_: int, rows: Iterator[tuple]) -> tuple[bytes]:
    keys = np.empty(0, np.uint64)
    for pairs, *_ in rows:
        keys = sorted_distinct(np.concatenate([keys, np.frombuffer(pairs, np.uint64)]))
    return (keys.tobytes(),)


def count_pairs(encoded: DataFrame, aligner) -> DataFrame:
    """(shard, n, hash, pairs, counts, best): every pair with its documents, in the order of the shard's hash.

    ``best`` marks pairs with the highest count of their first id.
    """
    tasks = stored(_pairs_of_tasks(encoded, aligner))
    branches = _folded(tasks.select("shard", "branch", "pairs"), ["shard", "branch"], "shard long, branch long, pairs binary", _distinct)
    hashes = stored(_folded(
        branches, ["shard"], "shard long, hash binary",
        lambda shard, rows: (pickle.dumps(PerfectHash(np.frombuffer(_distinct(shard, rows)[0], np.uint64))),)))
    perfect = encoded.sparkSession.sparkContext.broadcast({r.shard: r.hash for r in hashes.collect()})

    def vector(shard: int, rows: Iterator[tuple]) -> tuple[bytes, bytes]:
        index = pickle.loads(perfect.value[shard])
        n = int(np.bitwise_count(index.words).sum())
        keys, total = np.zeros(n, np.uint64), np.zeros(n, np.int64)
        for pairs, counts in rows:
            pairs = np.frombuffer(pairs, np.uint64)
            slot = index.slots(pairs)
            keys[slot] = pairs
            total[slot] += np.frombuffer(counts, np.int64)
        return keys.tobytes(), total.tobytes()

    def whole(_: int, rows: Iterator[tuple]) -> tuple[int, bytes, bytes, bytes]:
        keys = total = 0
        for pairs, counts in rows:
            keys = np.maximum(keys, np.frombuffer(pairs, np.uint64))  # a branch has 0 where it lacks the pair
            total = total + np.frombuffer(counts, np.int64)
        _, first = np.unique(keys >> np.uint64(32), return_inverse=True)
        most = np.zeros(first.max() + 1, np.int64)
        np.maximum.at(most, first, total)
        return len(keys), keys.tobytes(), total.tobytes(), (total == most[first]).tobytes()

    vectors = _folded(tasks, ["shard", "branch"], "shard long, branch long, pairs binary, counts binary", vector)
    return stored(_folded(vectors, ["shard"], "shard long, n long, pairs binary, counts binary, best binary", whole).join(hashes, "shard"))


class PairCounts:
    """Documents and rank of every pair of some shards, found by perfect hash."""

    def __init__(self, rows: list):
        self.shards = {}
        for r in rows:
            counts = np.frombuffer(r.counts, np.int64)
            self.shards[r.shard] = (pickle.loads(r.hash), np.frombuffer(r.pairs, np.uint64),
                                    counts.astype(np.min_scalar_type(int(counts.max()))), np.frombuffer(r.best, bool))

    def look_up(self, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(documents, whether it is the best of its first id) of every pair; none for pairs that are not here."""
        counts, best = np.zeros(len(pairs), np.int64), np.zeros(len(pairs), bool)
        shard = shard_of(pairs)
        order = np.argsort(shard, kind="stable")
        numbers, starts = np.unique(shard[order], return_index=True)
        for s, at in zip(numbers.tolist(), np.split(order, starts[1:]), strict=True):
            if s in self.shards:
                index, keys, total, top = self.shards[s]
                slot = index.slots(pairs[at])
                known = (slot >= 0) & (keys[slot] == pairs[at])
                counts[at[known]], best[at[known]] = total[slot[known]], top[slot[known]]
        return counts, best


def _look_up(aligner, table):
    """The function that aligns the ids of some texts and sums the counts of their links."""
    def compute(packed: list[bytes]) -> pa.StructArray:
        found = Alignment(aligner.value, packed)
        counts, best = (np.concatenate([[0], np.cumsum(x[found.links], dtype=np.int64)])[found.text_links]
                        for x in table.value.look_up(found.pairs))
        numbers = *found.n_tokens, found.n_groups, np.diff(found.text_links), np.diff(best), np.diff(counts)
        return pa.StructArray.from_arrays([found.groups(), *(pa.array(x, pa.int64()) for x in numbers)],
                                          names=[f.split()[0] for f in RESULT.split(", ")])

    return compute


def align_tokens(docs: DataFrame, byte_bpe: str, piece_bpe: str, keep: list[str] | None = None, text_col: str = "text",
                 pass_pairs: int = PASS_PAIRS) -> DataFrame:
    """``row`` with the kept columns (all by default) and the alignment of every document.

    ``byte_bpe`` is the path of a byte-level BPE in JSON, ``piece_bpe`` of a
    sentencepiece model; the caller's machine reads both. ``groups`` lists the
    aligned ids, ``a1,a2|b1;a3|b2,b3``. ``n_links`` counts the links,
    ``n_best`` those whose pair has the most documents of all pairs with its
    first id (ties included), ``count_sum`` adds up their documents.

    Null and empty texts, and texts that one of the tokenizers does not give
    back byte for byte, have no tokens: an empty ``groups`` and zeros. Repeated
    rows count as documents of their own.
    """
    with open(byte_bpe, encoding="utf-8") as first, open(piece_bpe, "rb") as second:
        aligner = docs.sparkSession.sparkContext.broadcast(Aligner(json.dumps(json.load(first)), second.read()))
    encoded = stored(annotate_texts(docs, text_col, keep, "ids binary", lambda texts: aligner.value.encode(texts), GROUP_BYTES).select(
        "row", "result.ids"))
    counted = count_pairs(encoded, aligner)
    passes: list[list[int]] = [[]]
    size = 0
    for r in counted.select("shard", "n").orderBy("shard").collect():
        if passes[-1] and size + r.n > pass_pairs:
            passes.append([])
            size = 0
        passes[-1].append(r.shard)
        size += r.n
    found = encoded.select("row", "ids", *[F.lit(0).cast("long").alias(c) for c in ("n_best", "count_sum")])
    for left, shards in zip(reversed(range(len(passes))), passes, strict=True):
        table = docs.sparkSession.sparkContext.broadcast(PairCounts(counted.where(F.col("shard").isin(shards)).collect()))
        ids = ["ids"] if left else []
        found = annotate_texts(found, "ids", ["row", "n_best", "count_sum", *ids], RESULT, _look_up(aligner, table),
                               GROUP_BYTES).select(
            "row.row", *[f"row.{c}" for c in ids], "result.groups", "result.n_a", "result.n_b", "result.n_groups", "result.n_links",
            *[(F.col(f"row.{c}") + F.col(f"result.{c}")).alias(c) for c in ("n_best", "count_sum")])
        if left:
            found = stored(found)
    return found


def alignment_report(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: sizes of its alignment between two public vocabularies, with a digest of the groups."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    found = align_tokens(docs, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model", keep=["doc_id"])
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return found.select("row.doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", digest.alias("groups_sha256"))
