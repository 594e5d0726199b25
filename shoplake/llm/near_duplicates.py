"""Near-duplicate documents by an n-gram Jaccard join with signature trees.

A document is the set of its five-word shingles; two documents link when the
Jaccard similarity of their sets is at least 0.75. Equal sets are merged first.
Then min-hash bands bring together sets that may be similar: a linked pair
shares at least one of the 40 bands of three except with probability 3e-10.

Inside a band group a signature tree joins the sets. Each node holds the
OR-combined token bitmap and the size range of the sets below it. Two nodes are
compared by the largest overlap that their bitmaps and sizes allow and are
descended into only if that could reach the threshold. Pairs left at the
leaves are compared exactly. Nodes whose sets are already connected are
skipped, so a group of thousands of near copies costs about one comparison per
member and gives one link per member, never all pairs.

Bands are used in three steps. After each, groups whose members are already
connected drop out, so few sets travel more than once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.arrow_text import annotate_texts, hash_words, window_hashes
from shoplake.llm.components import connected_components, hook
from shoplake.llm.frames import broadcast_if_small, stored

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 40, 3
STEPS = ((0, 3), (3, 12), (12, BANDS))
# Larger groups are compared in blocks of this many sets.
BLOCK_SETS = 2000
BITMAP_BITS = 2048
LEAF_SETS = 8
MULTIPLIERS = (np.random.default_rng(11).integers(0, 1 << 31, BANDS * BAND_ROWS, np.uint32) << 1) | 1


def shingle_set(text: bytes) -> np.ndarray:
    """The sorted hashes of the text's distinct shingles; fewer words than a shingle are one, no words none."""
    return np.unique(window_hashes(hash_words(text.lower().split()), SHINGLE_WORDS))


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, equal for sets with equal min-hashes in the band."""
    low = np.full(len(MULTIPLIERS), 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 4096):
        low = np.minimum(low, (MULTIPLIERS[:, None] * values[None, at:at + 4096]).min(axis=1))
    return np.array([xxhash.xxh64_intdigest(row.tobytes(), seed=band) for band, row in enumerate(low.reshape(BANDS, BAND_ROWS))],
                    np.uint64)


def similar(overlap: int, sizes: int) -> bool:
    """Whether sets of ``sizes`` elements together reach a Jaccard similarity of 0.75 with this overlap."""
    return 7 * overlap >= 3 * sizes


class SignatureTree:
    """Sets ordered by size under nodes with combined bitmaps, joined with themselves."""

    def __init__(self, sets: list[np.ndarray], labels: np.ndarray):
        self.order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
        self.sets = [sets[i] for i in self.order]
        self.sizes = np.array([len(s) for s in self.sets])
        self.bits = np.zeros((len(sets), BITMAP_BITS // 64), np.uint64)
        for row, s in zip(self.bits, self.sets, strict=True):
            np.bitwise_or.at(row, (s % np.uint64(BITMAP_BITS // 64)).astype(np.int64),
                             np.uint64(1) << (s >> np.uint64(8)) % np.uint64(64))
        # Elements of a set beyond its number of bits; they can hide in an overlap.
        self.excess = self.sizes - np.bitwise_count(self.bits).sum(axis=1)
        _, self.group = np.unique(np.asarray(labels)[self.order], return_inverse=True)
        self.nodes: dict[tuple[int, int], tuple[np.ndarray, int]] = {}

    def _node(self, low: int, high: int) -> tuple[np.ndarray, int]:
        if (low, high) not in self.nodes:
            self.nodes[low, high] = np.bitwise_or.reduce(self.bits[low:high]), int(self.excess[low:high].max())
        return self.nodes[low, high]

    def _possible(self, a: tuple[int, int], b: tuple[int, int]) -> bool:
        """Whether any set of node ``a`` could be similar to one of node ``b``."""
        (a_bits, a_excess), (b_bits, b_excess) = self._node(*a), self._node(*b)
        least = int(self.sizes[a[0]] + self.sizes[b[0]])
        most = min(int(self.sizes[a[1] - 1]), int(self.sizes[b[1] - 1]),
                   int(np.bitwise_count(a_bits & b_bits).sum()) + min(a_excess, b_excess))
        return similar(most, least)

    def _connected(self, a: tuple[int, int], b: tuple[int, int]) -> bool:
        first = self.group[a[0]]
        return bool((self.group[a[0]:a[1]] == first).all() and (self.group[b[0]:b[1]] == first).all())

    def _compare(self, i: int, j: int) -> None:
        if self.group[i] != self.group[j] and self._possible((i, i + 1), (j, j + 1)):
            overlap = len(np.intersect1d(self.sets[i], self.sets[j], assume_unique=True))
            if similar(overlap, int(self.sizes[i] + self.sizes[j])):
                self.group[self.group == self.group[j]] = self.group[i]

    def join(self) -> np.ndarray:
        """A group number for every set; sets connected by links, or by their labels before, share it."""
        pairs = [((0, len(self.sets)),) * 2]
        while pairs:
            a, b = pairs.pop()
            if self._connected(a, b) or not self._possible(a, b):
                continue
            if max(a[1] - a[0], b[1] - b[0]) <= LEAF_SETS:
                for i in range(*a):
                    for j in range(max(b[0], i + 1) if a == b else b[0], b[1]):
                        self._compare(i, j)
                continue
            halves = lambda n: [n] if n[1] - n[0] <= LEAF_SETS else [(n[0], sum(n) // 2), (sum(n) // 2, n[1])]
            if a == b:
                left, right = halves(a)
                pairs += [(left, right), (right, right), (left, left)]
            else:
                pairs += [(x, y) for x in halves(a) for y in halves(b)]
        out = np.empty(len(self.sets), np.int64)
        out[self.order] = self.group
        return out


def _join_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the sets of each block; rows of a block follow each other."""
    def links(rows: list[tuple]) -> tuple[list[int], list[int]]:
        ids = np.array([r[1] for r in rows])
        groups = SignatureTree([np.frombuffer(r[3], np.uint64) for r in rows], np.array([r[2] for r in rows])).join()
        lowest = pd.Series(ids).groupby(groups).transform("min").to_numpy()
        return ids[ids != lowest].tolist(), lowest[ids != lowest].tolist()

    block: list[tuple] = []
    for batch in batches:
        a, b = [], []
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if block and block[0][0] != row[0]:
                for out, new in zip((a, b), links(block), strict=True):
                    out += new
                block = []
            block.append(row)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])
    if block:
        a, b = links(block)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])


def _blocks(members: DataFrame, sizes: DataFrame, step: int, last: bool) -> DataFrame:
    """(block, set_id, label): each group as one block, or as several if it is too large for one.

    Before the last step a large group is dealt out at random, which connects
    dense groups. In the last step every two parts of it meet in some block.
    """
    dealt = members.join(sizes, "band").withColumn("parts", F.ceil(F.col("n") / BLOCK_SETS)).withColumn(
        "part", F.pmod(F.xxhash64("set_id", F.lit(step)), F.col("parts")))
    if not last:
        return dealt.select(F.xxhash64("band", "part").alias("block"), "set_id", "label")
    others = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))
    return dealt.withColumn("other", others).select(
        F.xxhash64("band", F.least("part", "other"), F.greatest("part", "other")).alias("block"), "set_id", "label")


def near_duplicate_components(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the document's
    own included. Documents without words link with nothing. Rows without an
    id stay out of all links and get a null component. Rows that share an id
    count as separate documents of that id.
    """
    return _components(docs, id_col, text_col).select(F.col("id").alias(id_col), "n_shingles", "component_id")


def _text_key(id_col: str, text_col: str) -> Column:
    """Tells rows apart that share an id but not their text."""
    return F.xxhash64(F.col(id_col), F.col(text_col))


def _components(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, key, n_shingles, root, component_id) for every row; ``root`` names the component, null without words."""
    def sketch(texts: list[bytes]) -> pa.StructArray:
        sets = [shingle_set(t) for t in texts]
        ids = [xxhash.xxh64_intdigest(s.tobytes()) - (1 << 63) if len(s) else None for s in sets]
        keys = [band_keys(s).view(np.int64) if len(s) else None for s in sets]
        return pa.StructArray.from_arrays(
            [pa.array(list(map(len, sets)), pa.int64()), pa.array(ids, pa.int64()),
             pa.array(keys, pa.list_(pa.int64()))], names=["n_shingles", "set_id", "bands"])

    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), _text_key(id_col, text_col).alias("key"))
    sketches = stored(annotate_texts(
        named, "text", ["id", "key"], "n_shingles long, set_id long, bands array<long>", sketch).select("row.*", "result.*"))
    # One document stands for all with an equal set.
    first = sketches.where("id IS NOT NULL AND set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("id").alias("first_id"), F.any_value("bands").alias("bands"))
    classes = stored(first)
    members = classes.select("set_id", F.posexplode("bands").alias("number", "band"))
    crowded = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1")
    members = stored(members.join(crowded.select("band"), "band", "left_semi"))

    wanted = broadcast_if_small(members.select("set_id").distinct().join(classes, "set_id").select(
        F.col("first_id").alias("id")).distinct())
    sets = stored(annotate_texts(
        named.join(wanted, "id", "left_semi"), "text", [], "set_id long, shingles binary", _whole_sets).select(
        "result.*").where("set_id IS NOT NULL").dropDuplicates(["set_id"]))

    edges, roots = None, None
    for step, (begin, end) in enumerate(STEPS):
        labelled = members.where((F.col("number") >= begin) & (F.col("number") < end))
        if roots is None:
            labelled = labelled.withColumn("label", F.col("set_id"))
        else:
            labelled = labelled.join(roots, F.col("set_id") == F.col("node"), "left").withColumn(
                "label", F.coalesce("root", "set_id"))
        sizes = labelled.groupBy("band").agg(
            F.count("*").alias("n"), F.min("label").alias("low"), F.max("label").alias("high"))
        blocks = _blocks(labelled.select("band", "set_id", "label"), sizes.where("low < high").select("band", "n"),
                         step, end == BANDS)
        new = stored(blocks.join(sets, "set_id").select("block", "set_id", "label", "shingles").repartition(
            "block").sortWithinPartitions("block").mapInArrow(_join_blocks, "a long, b long"))
        edges = new if edges is None else edges.unionByName(new)
        if end < BANDS:
            # Labels only save comparisons, so a node's smallest neighbour will do.
            edges = hook(edges)
            roots = broadcast_if_small(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")))
    roots = broadcast_if_small(connected_components(edges))

    lowest = classes.select("set_id", "first_id").join(roots, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "first_id", F.coalesce("root", "set_id").alias("root"))
    components = lowest.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = broadcast_if_small(lowest.join(components, "root").select("set_id", "root", "component_id"))
    return sketches.join(found, "set_id", "left").select(
        "id", "key", "n_shingles", "root",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"))


def _whole_sets(texts: list[bytes]) -> pa.StructArray:
    sets = [shingle_set(t).tobytes() for t in texts]
    ids = [xxhash.xxh64_intdigest(s) - (1 << 63) if s else None for s in sets]
    return pa.StructArray.from_arrays([pa.array(ids, pa.int64()), pa.array(sets, pa.binary())], names=["set_id", "shingles"])


def keep_one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with one row of every near-duplicate component: that with the smallest id.

    Rows that share an id but not their text are separate documents, each kept
    or dropped by its own component. Documents without words or without an id
    all stay.
    """
    found = stored(_components(docs, id_col, text_col)).where("id IS NOT NULL AND root IS NOT NULL")
    first = found.groupBy("root").agg(F.min(F.struct("id", "key"))["key"].alias("kept_key"), F.count("*").alias("members"))
    copies = broadcast_if_small(found.join(first.where("members > 1"), "root").select(
        F.col("key").alias("found_key"), (F.col("key") == F.col("kept_key")).alias("stays")).distinct())
    packed = docs.select(F.struct("*").alias("row"), _text_key(id_col, text_col).alias("key"))
    joined = packed.join(copies, F.col("key") == F.col("found_key"), "left")
    alone = joined.where("found_key IS NULL").select("row.*")
    return alone.unionByName(joined.where("stays").dropDuplicates(["key"]).select("row.*"))
