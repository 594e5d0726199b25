"""Near-duplicate documents by two-word shingles, with odd sketches as the filter.

A document is the set of its two-word shingles; two documents link when the
Jaccard similarity of their sets is at least 0.8. Equal sets are merged first.

Min-hash bands bring together sets that may be similar: a linked pair shares at
least one of the 40 bands of four except with probability 7e-10. All samples of
a set are also folded into an odd sketch, a bitmap that holds for every bit
whether an odd number of samples fell on it. The population count of two
sketches' XOR grows with the number of samples in which the sets differ, so it
tells high similarities apart precisely, from 64 bytes a set. Only sets with a
partner that passes this test travel on with all their shingles, which decide.

Bands are used in steps. After each, groups whose sets are already connected
drop out. A group too large for one task is dealt out at random, which connects
dense groups piece by piece; what is then still unconnected meets in full in the
last step.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.arrow_text import annotate_texts, hash_words, mix, window_hashes
from shoplake.llm.components import connected_components, hook
from shoplake.llm.frames import broadcast_if_small, stored

SHINGLE_WORDS = 2
BANDS, BAND_ROWS = 40, 4
STEPS = ((0, 4), (4, 14), (14, BANDS))
SKETCH_BITS = 512
# Larger groups are compared in parts with about this many sets and shingles.
BLOCK_SETS, BLOCK_SHINGLES = 4096, 4_000_000
MULTIPLIERS = (np.random.default_rng(23).integers(0, 1 << 31, BANDS * BAND_ROWS, np.uint32) << 1) | 1


def similar(overlap: np.ndarray | int, sizes: np.ndarray | int) -> np.ndarray | bool:
    """Whether sets of ``sizes`` elements together reach a Jaccard similarity of 0.8 with this overlap."""
    return 9 * overlap >= 4 * sizes


def largest_difference(samples: int, bits: int, similarity: float = 0.8, missed: float = 1e-9) -> int:
    """The XOR population count that sets of this similarity exceed with a probability of at most ``missed``.

    Each sample that differs, with probability 1 - similarity, flips two random bits.
    """
    chance = np.zeros(bits + 1)
    chance[0] = 1
    odd = np.arange(bits + 1) / bits
    for _ in range(samples):
        flipped = chance
        for _ in range(2):
            up, down = flipped * (1 - odd), flipped * odd
            flipped = np.concatenate([[0], up[:-1]]) + np.concatenate([down[1:], [0]])
        chance = similarity * chance + (1 - similarity) * flipped
    above = chance[::-1].cumsum()[::-1]
    return int(np.argmax(above <= missed)) - 1


MAX_DIFFERENCE = largest_difference(BANDS * BAND_ROWS, SKETCH_BITS)


def shingle_set(text: bytes) -> np.ndarray:
    """The sorted hashes of the text's distinct shingles; fewer words than a shingle are one, no words none."""
    return np.unique(window_hashes(hash_words(text.lower().split()), SHINGLE_WORDS))


def samples_of(shingles: np.ndarray) -> np.ndarray:
    """The min-hash samples of a set."""
    low = np.full(len(MULTIPLIERS), 0xFFFFFFFF, np.uint32)
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    for at in range(0, len(values), 4096):
        low = np.minimum(low, (MULTIPLIERS[:, None] * values[None, at:at + 4096]).min(axis=1))
    return low


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One 64-bit key per band, equal for sets with equal samples in the band."""
    return np.array([xxhash.xxh64_intdigest(row.tobytes(), seed=band) for band, row in enumerate(
        samples.reshape(BANDS, BAND_ROWS))], np.uint64).view(np.int64)


def odd_sketch(samples: np.ndarray) -> np.ndarray:
    """The parity of the number of samples on each bit, as 64-bit words."""
    place = mix(samples + (np.arange(len(samples), dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    parity = np.bincount(place.astype(np.int64), minlength=SKETCH_BITS) & 1
    return np.packbits(parity.astype(np.uint8), bitorder="little").view(np.uint64)


def set_name(shingles: np.ndarray) -> int | None:
    """A 64-bit name, equal for equal sets; the empty set has none."""
    return xxhash.xxh64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else None


class Sketches:
    """The sketches, sizes and group numbers of sets that are compared with each other."""

    def __init__(self, sketches: list[bytes], sizes: list[int], labels: list[int]):
        self.bits = np.frombuffer(b"".join(sketches), np.uint64).reshape(-1, SKETCH_BITS // 64)
        self.sizes = np.array(sizes)
        self.group = np.unique(labels, return_inverse=True)[1]

    def partners(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """(sets before ``i`` of other groups that may be similar to it, their XOR population counts)."""
        size, before = self.sizes[i], self.sizes[:i]
        at = np.flatnonzero((self.group[:i] != self.group[i]) & similar(np.minimum(before, size), before + size))
        difference = np.bitwise_count(self.bits[at] ^ self.bits[i]).sum(axis=1, dtype=np.int64)
        near = difference <= MAX_DIFFERENCE
        return at[near], difference[near]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple]]:
    """The rows of each block as one list; the first column names the block, whose rows follow each other."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for _, block in groupby(rows, lambda row: row[0]):
        yield list(block)


def _promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(cluster, set_id, label) of the sets with a partner by sketch; equal clusters of sets share their name."""
    for rows in _rows(batches):
        _, ids, labels, sizes, sketches = zip(*rows, strict=True)
        block = Sketches(sketches, sizes, labels)
        found = np.zeros(len(rows), bool)
        for i in range(1, len(rows)):
            at, _ = block.partners(i)
            if len(at):
                found[at] = found[i] = True
        some = np.array(ids)[found]
        if len(some):
            cluster = xxhash.xxh64_intdigest(np.sort(some).tobytes()) - (1 << 63)
            yield pa.RecordBatch.from_arrays(
                [pa.array([cluster] * len(some), pa.int64()), pa.array(some), pa.array(np.array(labels)[found])],
                names=["cluster", "set_id", "label"])


def link_sets(sets: list[np.ndarray], block: Sketches) -> np.ndarray:
    """A group number for every set; sets connected by links, or by their labels before, share it.

    The nearest partner by sketch is compared first, which settles most sets
    among near copies. If it is no link, one look at the lists of sets that
    hold each shingle gives the overlap with all partners.
    """
    holders = None

    def merge(i: int, j: int) -> None:
        block.group[block.group == block.group[j]] = block.group[i]

    for i in range(1, len(sets)):
        at, difference = block.partners(i)
        if not len(at):
            continue
        nearest = at[difference.argmin()]
        if similar(len(np.intersect1d(sets[i], sets[nearest], assume_unique=True)), len(sets[i]) + len(sets[nearest])):
            merge(i, nearest)
            at = at[block.group[at] != block.group[i]]
        if len(at):
            if holders is None:
                owner = np.repeat(np.arange(len(sets)), block.sizes)
                shingle = np.unique(np.concatenate(sets), return_inverse=True)[1]
                holders = owner[np.argsort(shingle, kind="stable")]
                ends = np.cumsum(np.bincount(shingle))
                mine = np.split(shingle, np.cumsum(block.sizes)[:-1])
            overlap = np.bincount(np.concatenate([holders[ends[s - 1] if s else 0:ends[s]] for s in mine[i].tolist()]),
                                  minlength=len(sets))
            for j in at[similar(overlap[at], block.sizes[at] + block.sizes[i])]:
                merge(i, j)
    return block.group


def _confirmed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) from every set to the smallest name of its group."""
    for rows in _rows(batches):
        _, ids, labels, sketches, packed = zip(*rows, strict=True)
        sets = [np.frombuffer(s, np.uint64) for s in packed]
        groups = link_sets(sets, Sketches(sketches, list(map(len, sets)), labels))
        names = np.array(ids)
        lowest = pd.Series(names).groupby(groups).transform("min").to_numpy()
        yield pa.RecordBatch.from_arrays([pa.array(names[names != lowest]), pa.array(lowest[names != lowest])], names=["a", "b"])


def _blocks(classes: DataFrame, begin: int, end: int) -> DataFrame:
    """(block, set_id, label, n_shingles, sketch): sets that share a band and are not connected yet."""
    last = end == BANDS
    members = classes.select("set_id", "label", "n_shingles", "sketch", F.posexplode("bands").alias("number", "band"))
    members = members.where(F.col("number") < end) if last else members.where(F.col("number").between(begin, end - 1))
    groups = members.groupBy("band").agg(
        F.count("*").alias("n"), F.sum("n_shingles").alias("weight"), F.min("number").alias("number"),
        F.min("label").alias("low"), F.max("label").alias("high")).where("low < high").select("band", "number", F.ceil(
            F.greatest(F.col("n") / BLOCK_SETS, F.col("weight") / BLOCK_SHINGLES)).alias("parts"))
    if last:  # groups of earlier steps were compared in full unless they were dealt out
        groups = groups.where((F.col("number") >= begin) | (F.col("parts") > 1))
    part = F.pmod(F.xxhash64("set_id", F.lit(begin)), F.col("parts"))
    dealt = members.drop("number").join(groups.drop("number"), "band").withColumn("part", part)
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)) if last else F.col("part")
    return dealt.withColumn("other", other).select(
        F.xxhash64("band", F.least("part", "other"), F.greatest("part", "other")).alias("block"),
        "set_id", "label", "n_shingles", "sketch")


def _sketch(texts: list[bytes]) -> pa.StructArray:
    sets = [shingle_set(t) for t in texts]
    samples = [samples_of(s) if len(s) else None for s in sets]
    return pa.StructArray.from_arrays(
        [pa.array(list(map(len, sets)), pa.int64()), pa.array(list(map(set_name, sets)), pa.int64()),
         pa.array([None if s is None else band_keys(s) for s in samples], pa.list_(pa.int64())),
         pa.array([None if s is None else odd_sketch(s).tobytes() for s in samples], pa.binary())],
        names=["n_shingles", "set_id", "bands", "sketch"])


def _whole_sets(texts: list[bytes]) -> pa.StructArray:
    sets = [shingle_set(t) for t in texts]
    return pa.StructArray.from_arrays([pa.array(list(map(set_name, sets)), pa.int64()),
                                       pa.array([s.tobytes() for s in sets], pa.binary())], names=["set_id", "shingles"])


def _links(named: DataFrame, classes: DataFrame, begin: int, end: int) -> DataFrame:
    """Confirmed links among the labelled classes that share one of the bands ``begin`` to ``end``."""
    found = _blocks(classes, begin, end).repartition("block").sortWithinPartitions("block").mapInArrow(
        _promising, "cluster long, set_id long, label long")
    clusters = stored(found.distinct())
    chosen = clusters.select("set_id").distinct().join(classes.select("set_id", "first_id", "sketch"), "set_id")
    wanted = broadcast_if_small(chosen.select(F.col("first_id").alias("id")).distinct())
    sets = annotate_texts(named.join(wanted, "id", "left_semi"), "text", [], "set_id long, shingles binary", _whole_sets).select(
        "result.*").where("set_id IS NOT NULL").dropDuplicates(["set_id"])
    rows = clusters.join(sets.join(chosen.select("set_id", "sketch"), "set_id"), "set_id")
    return stored(rows.select("cluster", "set_id", "label", "sketch", "shingles").repartition("cluster").sortWithinPartitions(
        "cluster").mapInArrow(_confirmed, "a long, b long"))


def similar_document_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the document's
    own included; ``kept`` marks the documents that have that id. Documents
    without words link with nothing. Rows without an id stay out of all links,
    get a null component and are kept. Rows that share an id count as separate
    documents of that id.
    """
    named = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sketches = stored(annotate_texts(named, "text", ["id"], "n_shingles long, set_id long, bands array<long>, sketch binary",
                                     _sketch).select("row.id", "result.*"))
    # One document stands for all with an equal set.
    classes = stored(sketches.where("id IS NOT NULL AND set_id IS NOT NULL").groupBy("set_id").agg(
        F.min("id").alias("first_id"), *[F.any_value(c).alias(c) for c in ("n_shingles", "bands", "sketch")]))
    edges = None
    labelled = classes.withColumn("label", F.col("set_id"))
    for begin, end in STEPS:
        new = _links(named, labelled, begin, end)
        edges = new if edges is None else edges.unionByName(new)
        if end < BANDS:
            # Labels only save comparisons, so a node's smallest neighbour will do.
            edges = hook(edges)
            roots = broadcast_if_small(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("root")))
            labelled = classes.join(roots, F.col("set_id") == F.col("node"), "left").withColumn(
                "label", F.coalesce("root", "set_id")).drop("node", "root")
    roots = broadcast_if_small(connected_components(edges))

    lowest = classes.select("set_id", "first_id").join(roots, F.col("set_id") == F.col("node"), "left").select(
        "set_id", "first_id", F.coalesce("root", "set_id").alias("root"))
    components = lowest.groupBy("root").agg(F.min("first_id").alias("component_id"))
    found = broadcast_if_small(lowest.join(components, "root").select("set_id", "component_id"))
    component = F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id"))
    return sketches.select("id", "n_shingles", "set_id").join(found, "set_id", "left").select(
        F.col("id").alias(id_col), "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"))
