"""Find benchmark passages in documents with a prefix-filtered join.

A benchmark item occurs in a document where all words of one of its windows
occur in order. For such a full containment a single word of the window has to
be joined: the rarest one. Document words that are no window's rarest word are
dismissed at once. The rest give candidate places, which must leave room for
the whole window before and after the word and are then compared word by word.

The benchmark is read in blocks of bounded size. Every block is broadcast and
all documents are compared with it, so no documents are shuffled.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.arrow_text import annotate_texts, hash_words, window_hashes
from shoplake.session import reliable_checkpoint

WINDOW_WORDS = 13
# Benchmark text per broadcast block; its index takes about 20 times as much memory.
BLOCK_BYTES = 8 << 20
PAIRS_AT_ONCE = 1 << 20
FILTER_BITS = 20

# Words are runs of ASCII letters and digits and all other characters beyond ASCII; A-Z count as a-z.
WORD_BYTES = bytes(ord(chr(b).lower()) if chr(b).isascii() and chr(b).isalnum() else b if b > 127 else 32
                   for b in range(256))


def words_of(text: bytes) -> list[bytes]:
    """The lower-cased words of a UTF-8 text."""
    return text.translate(WORD_BYTES).split()


class WindowIndex:
    """The distinct windows of benchmark items, found by their rarest word."""

    def __init__(self, items: list[tuple[str, bytes]], size: int = WINDOW_WORDS):
        token_lists = [words_of(text) for _, text in items]
        tokens = [w for words in token_lists for w in words]
        self.words = hash_words(tokens)
        lengths = np.array([len(words) for words in token_lists], np.int64)
        first = np.cumsum(lengths) - lengths
        _, place, count = np.unique(self.words, return_inverse=True, return_counts=True)
        # Rare in the benchmark first, then long words, which are rare in any text.
        rarity = count[place] * 1024 - np.minimum([len(w) for w in tokens], 1023) if tokens else count
        names, starts, sizes, keys, owners = sorted({name for name, _ in items}), [], [], [], []
        number = {name: i for i, name in enumerate(names)}
        hashes = []
        for (name, _), begin, n in zip(items, first, lengths, strict=True):
            if n:
                width = min(size, int(n))
                ranks = np.lib.stride_tricks.sliding_window_view(rarity[begin:begin + n], width)
                keys.append(begin + np.arange(len(ranks)) + ranks.argmin(axis=1))
                starts.append(begin + np.arange(len(ranks)))
                sizes.append(np.full(len(ranks), width))
                owners.append(np.full(len(ranks), number[name]))
                hashes.append(window_hashes(self.words[begin:begin + n], size))
        self.names = names
        join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.int64)
        starts, sizes, keys, owners = map(join, (starts, sizes, keys, owners))
        _, one, which = np.unique(join(hashes), return_index=True, return_inverse=True)
        # The items of every distinct window.
        pairs = np.unique(np.stack([which, owners], axis=1), axis=0) if len(owners) else np.zeros((0, 2), np.int64)
        order = np.argsort(self.words[keys[one]], kind="stable")
        renumbered = np.empty(len(one), np.int64)
        renumbered[order] = np.arange(len(one))
        pairs[:, 0] = renumbered[pairs[:, 0]]
        pairs = pairs[np.argsort(pairs[:, 0], kind="stable")]
        self.owners = pairs[:, 1]
        self.owner_ends = np.searchsorted(pairs[:, 0], np.arange(len(one)), side="right")
        one = one[order]
        self.start, self.size, self.offset = starts[one], sizes[one], keys[one] - starts[one]
        self.key = self.words[keys[one]]
        self.filter = np.zeros(1 << FILTER_BITS, bool)
        self.filter[(self.key >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True

    def find(self, words: np.ndarray) -> tuple[np.ndarray, set[int]]:
        """Which document words lie inside an occurring window, and the items of those windows."""
        n = len(words)
        edges = np.zeros(n + 1, np.int64)
        found: list[np.ndarray] = []
        places = np.flatnonzero(self.filter[(words >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
        low = np.searchsorted(self.key, words[places], side="left")
        count = np.searchsorted(self.key, words[places], side="right") - low
        places, low, count = places[count > 0], low[count > 0], count[count > 0]
        ends = np.cumsum(count)
        total = int(ends[-1]) if len(ends) else 0
        for begin in range(0, total, PAIRS_AT_ONCE):
            pair = np.arange(begin, min(begin + PAIRS_AT_ONCE, total))
            at = np.searchsorted(ends, pair, side="right")
            window = low[at] + pair - (ends[at] - count[at])
            first = places[at] - self.offset[window]
            fits = (first >= 0) & (first + self.size[window] <= n)
            window, first = window[fits], first[fits]
            for k in range(int(self.size[window].max(initial=0))):
                inside = k < self.size[window]
                same = ~inside
                same[inside] = words[first[inside] + k] == self.words[self.start[window[inside]] + k]
                window, first = window[same], first[same]
            np.add.at(edges, first, 1)
            np.add.at(edges, first + self.size[window], -1)
            found.append(np.unique(window))
        items: set[int] = set()
        for w in np.unique(np.concatenate(found)) if found else ():
            items.update(self.owners[self.owner_ends[w - 1] if w else 0:self.owner_ends[w]].tolist())
        return np.cumsum(edges[:-1]) > 0, items


def benchmark_blocks(benchmark: DataFrame, id_col: str, text_col: str, block_bytes: int) -> list[DataFrame]:
    """The benchmark's distinct rows split by hash into blocks of about ``block_bytes`` of text."""
    rows = benchmark.select(F.coalesce(F.col(id_col).cast("string"), F.lit("")).alias("id"),
                            F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")).distinct()
    size = rows.agg(F.sum(F.length("text"))).first()[0] or 0
    n = -(-size // block_bytes) or 1
    return [rows.where(F.pmod(F.xxhash64("id", "text"), F.lit(n)) == b) for b in range(n)]


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None,
                         text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
                         size: int = WINDOW_WORDS, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(row, n_words, n_hit, items) for every document.

    ``row`` holds the kept columns (all by default), ``n_hit`` the number of
    words inside any occurring window, ``items`` the distinct ids of the items
    found, sorted as strings. Null and empty texts have no words and match
    nothing; items repeated in the benchmark count once; a null item id is an
    empty string.
    """
    kept = docs.columns if keep is None else keep
    found = docs.select(F.struct(*[docs[c] for c in kept]).alias("row"), docs[text_col].alias("text"),
                        F.array().cast("array<struct<first:long,end:long>>").alias("runs"),
                        F.array().cast("array<string>").alias("items"))
    blocks = benchmark_blocks(benchmark, item_id_col, item_text_col, block_bytes)
    for left, block in zip(reversed(range(len(blocks))), blocks, strict=True):
        index = docs.sparkSession.sparkContext.broadcast(
            WindowIndex([(r.id, bytes(r.text)) for r in block.collect()], size))
        text = ["text"] if left else []
        found = annotate_texts(found, "text", ["row", "runs", "items", *text],
                               "n_words long, runs array<struct<first:long,end:long>>, items array<string>",
                               _finder(index))
        found = found.select("row.row", *[f"row.{c}" for c in text], "result.n_words",
                             F.concat("row.runs", "result.runs").alias("runs"),
                             F.array_union("row.items", "result.items").alias("items"))
        if left:
            found = reliable_checkpoint(found)
    return found.select("row", "n_words", _covered(F.array_sort("runs")).alias("n_hit"),
                        F.array_sort("items").alias("items"))


def _finder(index: Broadcast):
    """The function that reports word counts, runs of hit words and items for a list of texts."""
    def compute(texts: list[bytes]) -> pa.StructArray:
        counts, runs, items = [], [], []
        for text in texts:
            inside, owners = index.value.find(hash_words(words_of(text)))
            edges = np.flatnonzero(np.diff(inside, prepend=False, append=False)) if owners else inside[:0]
            counts.append(len(inside))
            runs.append([{"first": a, "end": b} for a, b in edges.reshape(-1, 2).tolist()])
            items.append([index.value.names[i] for i in owners])
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()),
             pa.array(runs, pa.list_(pa.struct([("first", pa.int64()), ("end", pa.int64())]))),
             pa.array(items, pa.list_(pa.string()))], names=["n_words", "runs", "items"])

    return compute


def _covered(runs: Column) -> Column:
    """The number of words in sorted, possibly overlapping runs."""
    start = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
    return F.aggregate(runs, start, lambda a, r: F.struct(
        F.greatest(a["end"], r["end"]).alias("end"),
        (a["n"] + F.greatest(r["end"] - F.greatest(a["end"], r["first"]), F.lit(0))).alias("n")), lambda a: a["n"])


def contamination_report(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words hit by benchmark windows, items found, and whether it is contaminated."""
    found = find_benchmark_items(docs, benchmark, keep=["doc_id"])
    return found.select("row.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"))


def contaminated(n_hit: Column, n_words: Column) -> Column:
    """At least a twentieth of the words, and at least one, lie in benchmark windows."""
    return (n_hit > 0) & (20 * n_hit >= n_words)
