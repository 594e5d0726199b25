"""Remove passages that occur in an earlier document, with suffix arrays.

A byte goes if a 50-byte string that covers it also starts in a document with
a smaller id. To find such strings without comparing all documents with each
other, every 50-byte window is sent to the partition that its smallest hashed
16-byte substring names; equal windows name the same one. Neighbouring windows
with the same name travel as one segment, packed and compressed by partition.

A partition first drops segments whose name only one document has. It sorts
the rest in shards: a suffix array per shard, built by refining groups of equal
prefixes to twice the length each time (Larsson and Sadakane). The distinct
windows of all shards are then merged by binary search, which tells the
smallest document that holds each window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.arrow_text import mix, text_groups
from shoplake.llm.frames import broadcast_if_small

WINDOW = 50
NAME_BYTES = 16
SHARD_BYTES = 2 << 20
# Segments take about four times the room of their text, so they go to this many times the usual partitions.
BUCKETS = 4
# At most this many removed runs (some tens of MB) are broadcast to the texts.
BROADCAST_RUNS = 500_000
# A segment: the document, a mark that tells apart texts with one id, its place and size. Its name follows from its text.
HEADER = np.dtype([("doc", np.int64), ("mark", np.uint16), ("at", np.int64), ("size", np.int64)])


def packed_words(data: np.ndarray) -> np.ndarray:
    """The eight bytes at every position as a number that sorts like them; the end is filled with zeros."""
    padded = np.concatenate([data, np.zeros(7, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        padded = (padded[:-width] << np.uint64(8 * width)) | padded[width:]
    return padded


def window_names(data: np.ndarray) -> np.ndarray:
    """For every window, the smallest hash of its 16-byte substrings."""
    words = packed_words(data)
    low = mix(words[:-8] ^ mix(words[8:]))[:len(data) - NAME_BYTES + 1]
    span, reach = WINDOW - NAME_BYTES + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        low = np.minimum(low[:-step], low[step:])
        reach += step
    return low


def segments(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(name, start, end) arrays of the runs of windows with one name, for pieces of the text."""
    for begin in range(0, max(len(text) - WINDOW + 1, 0), SHARD_BYTES):
        names = window_names(np.frombuffer(text, np.uint8)[begin:begin + SHARD_BYTES + WINDOW - 1])
        first = np.flatnonzero(np.concatenate([[True], names[1:] != names[:-1]]))
        yield names[first], begin + first, begin + np.append(first[1:], len(names)) + WINDOW - 1


def segment_names(text: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The name that a segment's windows share, for the segments at ``starts`` of the joined text."""
    names = np.zeros(len(starts), np.uint32)
    for rows in np.split(np.arange(len(starts)), np.flatnonzero(np.diff(starts // SHARD_BYTES)) + 1):
        if len(rows):
            own = starts[rows]
            names[rows] = window_names(text[own[0]:own[-1] + WINDOW])[own - own[0]].astype(np.uint32)
    return names


def suffix_ranks(data: np.ndarray) -> np.ndarray:
    """For every position with a whole window, the rank of that window among all, equal for equal ones.

    Ranks of prefixes of 8 bytes are refined to 16, 32 and 50 bytes: a longer
    prefix is a pair of shorter ones. Positions whose prefix is already unique
    keep their place and are not sorted again.
    """
    n = len(data) - WINDOW + 1
    rank = _ranks(packed_words(data))
    for length, longer in ((8, 16), (16, 32), (32, WINDOW)):
        count = np.bincount(rank)
        places = np.flatnonzero(count[rank[:len(data) - longer + 1]] > 1)
        ends = np.cumsum(count)
        refined = ends[rank] - count[rank]
        pair = (rank[places].astype(np.uint64) << np.uint64(32)) | rank[places + longer - length].astype(np.uint64)
        order = np.argsort(pair)
        pair = pair[order]
        new = np.concatenate([[True], pair[1:] != pair[:-1]])[:len(pair)]
        group = np.concatenate([[True], pair[1:] >> np.uint64(32) != pair[:-1] >> np.uint64(32)])[:len(pair)]
        index = np.arange(len(pair))
        inside = np.maximum.accumulate(np.where(new, index, 0)) - np.maximum.accumulate(np.where(group, index, 0))
        refined[places[order]] += inside
        rank = refined
    return rank[:n]


def _ranks(keys: np.ndarray) -> np.ndarray:
    order = np.argsort(keys)
    ordered = keys[order]
    out = np.empty(len(keys), np.int64)
    out[order] = np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]])[:len(keys)])
    return out


class WindowOwners:
    """The distinct windows of several shards in order, each with the smallest document that holds it."""

    def __init__(self):
        self.windows, self.docs = np.zeros(0, f"S{WINDOW}"), np.zeros(0, np.int64)

    def add(self, windows: np.ndarray, docs: np.ndarray) -> None:
        """Merge a shard's sorted distinct windows by binary search."""
        at = np.searchsorted(self.windows, windows)
        known = at < len(self.windows)
        known[known] = self.windows[at[known]] == windows[known]
        self.docs[at[known]] = np.minimum(self.docs[at[known]], docs[known])
        self.windows = np.insert(self.windows, at[~known], windows[~known])
        self.docs = np.insert(self.docs, at[~known], docs[~known])

    def find(self, windows: np.ndarray) -> np.ndarray:
        """The smallest document of each window; all of them have been added."""
        return self.docs[np.searchsorted(self.windows, windows)]


def _shard(heads: np.ndarray, text: np.ndarray, merged: bool) -> tuple[np.ndarray, ...]:
    """The shard's distinct windows and their smallest documents; each window's number, segment and offset.

    The windows themselves are needed only if the shard is ``merged`` with others.
    """
    ranks = suffix_ranks(text)
    segment = np.repeat(np.arange(len(heads)), heads["size"])[:len(ranks)]
    offset = np.arange(len(ranks)) - (np.cumsum(heads["size"]) - heads["size"])[segment]
    whole = offset <= heads["size"][segment] - WINDOW
    places = np.flatnonzero(whole)
    _, one, number = np.unique(ranks[places], return_index=True, return_inverse=True)
    docs = np.full(len(one), np.iinfo(np.int64).max)
    np.minimum.at(docs, number, heads["doc"][segment[places]])
    windows = np.lib.stride_tricks.sliding_window_view(text, WINDOW)[places[one]] if merged else np.zeros((0, WINDOW), np.uint8)
    return np.ascontiguousarray(windows).view(f"S{WINDOW}").ravel(), docs, number, segment[places], offset[places]


def _gather(text: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The pieces of the text at ``starts``, joined."""
    return text[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]


def _later_copies(heads: np.ndarray, starts: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which segments equal a whole segment of a smaller document; they need no sorting."""
    data = memoryview(text)
    digests = np.fromiter((xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(
        starts.tolist(), (starts + heads["size"]).tolist(), strict=True)), np.uint64, len(heads))
    _, number = np.unique(digests, return_inverse=True)
    lowest = np.full(len(heads), np.iinfo(np.int64).max)
    np.minimum.at(lowest, number, heads["doc"])
    return heads["doc"] > lowest[number]


def repeated_runs(heads: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, ...]:
    """(document, mark, start, end) of runs of windows that a smaller document holds as well.

    Segments are taken in the order of their names, so equal windows share a
    shard unless one name fills several, whose windows are then merged. Later
    copies of whole segments are settled before.
    """
    starts = np.cumsum(heads["size"]) - heads["size"]
    names = segment_names(text, starts)
    order = np.argsort(names, kind="stable")
    heads, starts = heads[order], starts[order]
    first = np.flatnonzero(np.diff(names[order].astype(np.int64), prepend=-1))
    lengths = np.diff(np.append(first, len(heads)))
    shared = np.zeros(0, bool) if not len(first) else (
        np.minimum.reduceat(heads["doc"], first) < np.maximum.reduceat(heads["doc"], first))
    wanted = np.repeat(shared, lengths)
    heads, starts, group = heads[wanted], starts[wanted], np.repeat(np.arange(len(first)), lengths)[wanted]
    copies = _later_copies(heads, starts, text)
    whole = heads[copies]
    heads, starts, group = heads[~copies], starts[~copies], group[~copies]
    lengths = np.unique(group, return_counts=True)[1]
    before = np.cumsum(heads["size"]) - heads["size"]
    batch = np.repeat(before[np.cumsum(lengths) - lengths] // SHARD_BYTES, lengths)
    out = [(whole["doc"], whole["mark"].astype(np.int64), whole["at"], whole["at"] + whole["size"])]
    for rows in np.split(np.arange(len(heads)), np.flatnonzero(np.diff(batch)) + 1):
        shards, owners = [], WindowOwners()
        part = (before[rows] - before[rows[:1]]) // (2 * SHARD_BYTES)
        for own in np.split(rows, np.flatnonzero(np.diff(part)) + 1):
            if len(own):
                shards.append((heads[own], *_shard(heads[own], _gather(text, starts[own], heads["size"][own]), bool(part[-1]))))
        if len(shards) > 1:
            for shard in shards:
                owners.add(*shard[1:3])
        out += [_late_runs(owners, *shard) for shard in shards]
    return tuple(map(np.concatenate, zip(*out, strict=True)))


def _late_runs(owners: WindowOwners, heads: np.ndarray, windows: np.ndarray, docs: np.ndarray, number: np.ndarray,
               segment: np.ndarray, offset: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of a shard's windows whose smallest document comes before the segment's own."""
    first = owners.find(windows) if len(owners.docs) else docs
    late = first[number] < heads["doc"][segment]
    segment, place = segment[late], heads["at"][segment[late]] + offset[late]
    new = np.concatenate([[True], (segment[1:] != segment[:-1]) | (place[1:] != place[:-1] + 1)])[:len(place)]
    last = np.append(new[1:], True)[:len(place)]
    own = heads[segment[new]]
    return own["doc"], own["mark"].astype(np.int64), place[new], place[last] + WINDOW


def _pack(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    packer = zstandard.ZstdCompressor(level=3)
    for batch in batches:
        ids, marks = batch.column("id").to_numpy(), batch.column("mark").to_numpy()
        for begin, group in text_groups(batch.column("text")):
            heads, names, pieces = [], [], []
            for row, text in enumerate(group, begin):
                for name, start, end in segments(text):
                    head = np.zeros(len(name), HEADER)
                    head["doc"], head["mark"], head["at"], head["size"] = ids[row], marks[row], start, end - start
                    heads.append(head)
                    names.append(name.astype(np.uint32))
                    pieces += [text[a:b] for a, b in zip(start.tolist(), end.tolist(), strict=True)]
            if heads:
                heads = np.concatenate(heads)
                bucket = (mix(np.concatenate(names).astype(np.uint64)) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                numbers, first = np.unique(bucket[order], return_index=True)
                parts = np.split(order, first[1:])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(numbers), pa.array([packer.compress(b"".join(heads[f][p].tobytes() for f in HEADER.names)) for p in parts]),
                     pa.array([packer.compress(b"".join(map(pieces.__getitem__, p.tolist()))) for p in parts])],
                    names=["bucket", "heads", "text"])


def _unpack_heads(packed: bytes) -> np.ndarray:
    n, at = len(packed) // HEADER.itemsize, 0
    heads = np.zeros(n, HEADER)
    for name in HEADER.names:
        heads[name] = np.frombuffer(packed, HEADER[name], n, at)
        at += n * HEADER[name].itemsize
    return heads


def _find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    unpack = zstandard.ZstdDecompressor().decompress
    heads, texts = [np.zeros(0, HEADER)], []
    for batch in batches:
        heads += [_unpack_heads(unpack(h.as_py())) for h in batch.column("heads")]
        texts += [unpack(t.as_py()) for t in batch.column("text")]
    runs = repeated_runs(np.concatenate(heads), np.frombuffer(b"".join(texts), np.uint8))
    yield pa.RecordBatch.from_arrays([pa.array(x) for x in runs], names=["id", "mark", "start", "end"])


def _mark(text: Column) -> Column:
    return F.xxhash64(text).bitwiseAND(F.lit(0xFFFF))


def _merged(runs: Column) -> Column:
    """The runs in order, with those that touch or overlap made one."""
    begin = F.struct(F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("end"),
                     F.array().cast("array<struct<start:long,end:long>>").alias("done"))

    def merge(acc, run):
        touches = run["start"] <= acc["end"]
        return F.when(touches & (acc["end"] > 0), F.struct(
            acc["start"], F.greatest(acc["end"], run["end"]).alias("end"), acc["done"])).otherwise(F.struct(
                run["start"], run["end"], F.when(acc["end"] > 0, F.concat(acc["done"], F.array(F.struct(
                    acc["start"], acc["end"])))).otherwise(acc["done"]).alias("done")))

    return F.aggregate(F.array_sort(runs), begin, merge, lambda a: F.concat(
        a["done"], F.array(F.struct(a["start"], a["end"]))))


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, mark, runs): per document, the (start, end) byte runs that smaller documents hold as well.

    ``mark`` is a hash of the text. Runs are in order and do not touch.
    Documents without an id are neither searched nor compared with.
    """
    buckets = BUCKETS * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.where(F.col(id_col).isNotNull()).select(
        F.col(id_col).cast("long").alias("id"), _mark(F.col(text_col)).alias("mark"),
        F.col(text_col).cast("binary").alias("text"))
    packed = rows.mapInArrow(lambda batches: _pack(batches, buckets), "bucket long, heads binary, text binary")
    found = packed.repartition(buckets, "bucket").mapInArrow(_find, "id long, mark long, start long, end long")
    return found.groupBy("id", "mark").agg(_merged(F.collect_set(F.struct("start", "end"))).alias("runs"))


def remove_repeated_passages(docs: DataFrame, keep: list[str] | None = None, id_col: str = "doc_id",
                             text_col: str = "text") -> DataFrame:
    """(row, n_bytes, n_removed, n_spans, kept) for every document; ``kept`` is what is left, in bytes.

    Strings are judged on the texts as given, not on what is left of them. A
    null text is empty. Rows that share an id do not remove each other's text.
    """
    kept = docs.columns if keep is None else keep
    runs = broadcast_if_small(repeated_passages(docs, id_col, text_col), BROADCAST_RUNS, F.size("runs"))
    joined = docs.select(F.struct(*[docs[c] for c in kept]).alias("row"), F.col(id_col).cast("long").alias("id"),
                         _mark(F.col(text_col)).alias("mark"), F.coalesce(docs[text_col].cast("binary"), F.lit(b"")).alias(
                             "text")).join(runs, ["id", "mark"], "left")
    spans = F.coalesce("runs", F.array().cast("array<struct<start:long,end:long>>"))
    size = F.length("text").cast("long")
    cut = joined.select("row", "text", size.alias("n_bytes"), spans.alias("spans"))
    gaps = F.transform(F.sequence(F.lit(0), F.size("spans")), lambda i: F.substring(
        "text", (F.coalesce(F.get("spans", i - 1)["end"], F.lit(0)) + 1).cast("int"),
        (F.coalesce(F.get("spans", i)["start"], F.col("n_bytes")) - F.coalesce(F.get("spans", i - 1)["end"], F.lit(0))).cast("int")))
    return cut.select("row", "n_bytes", F.aggregate("spans", F.lit(0).cast("long"), lambda a, s: a + s["end"] - s["start"]).alias(
        "n_removed"), F.size("spans").cast("long").alias("n_spans"), F.when(F.size("spans") == 0, F.col("text")).otherwise(
            F.unhex(F.array_join(F.transform(gaps, F.hex), ""))).alias("kept"))


def passage_report(docs: DataFrame) -> DataFrame:
    """Per document: sizes before and after, removed runs, and a digest of what is left."""
    return remove_repeated_passages(docs, ["doc_id"]).select(
        "row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
