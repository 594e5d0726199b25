"""Score documents with a language model trained on the corpus itself.

The model is prediction by partial matching over bytes. It counts which bytes
follow each context of up to five bytes, so it learns words and phrases and
gains from more text. Escape probabilities follow the number of distinct bytes
seen after a context.

Contexts of two bytes, one and none are broadcast: they have at most 2^24
counts whatever the corpus. A byte never seen after the longest of them escapes
to the next shorter one, where the bytes already ruled out are excluded.

Longer contexts are a distributed table. Texts are packed in groups, and every
group lists its distinct strings of six bytes once. They go to the partition
that the three bytes before the last name, which therefore has all counts of
the contexts of three, four and five bytes that it needs. Each of these contexts
is blended with the next shorter one. The values go back to the groups, which add
them up by document.

Beside the model's code length every document gets the usual baseline: the
smoothed unigram log probability of its words, with exact corpus counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from shoplake.llm.arrow_text import hash_words, mix, text_groups
from shoplake.session import reliable_checkpoint

# This byte occurs in no UTF-8 text. It ends every text and fills the context before it.
END = 255
SMOOTHING = 0.1
# Words that make up at least this share of the corpus, at most its inverse in number, are broadcast.
FREQUENT_SHARE = 1e-5
END_WORD = np.uint64(0)
CONTEXTS_AT_ONCE = 4096
SHORT_CONTEXT = 2
LONG_CONTEXT = 5
# Numbers below this are told apart with a table of their range, larger ones by sorting.
TABLE_SIZE = 1 << 26
SLICE = 1 << 18
# Texts are packed in groups of about this many bytes. Larger groups list the strings they share less often.
PACKED_BYTES = 16 << 20
COMPRESSION = 9


def words_of(text: bytes) -> list[bytes]:
    """Lower-cased words: runs of anything but ASCII white space."""
    return text.lower().split()


def _with_fillers(texts: list[bytes], context: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The joined texts with fillers before each and its end after it; each text's bytes with its end; windows to leave out.

    A window is a context and the byte after it. Those that end in a filler are left out.
    """
    lengths = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    gap = bytes([END]) * context
    data = np.frombuffer(gap + gap.join(texts) + gap[:1], np.uint8)
    ends = np.cumsum(lengths + context - 1)[:-1]
    return data, lengths, (ends[:, None] - np.arange(1, context)).ravel()


def byte_trigrams(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Codes of (two bytes before, byte) for every byte and end of the texts, and each text's number of codes."""
    data, lengths, fillers = _with_fillers(texts, SHORT_CONTEXT)
    data = data.astype(np.int32)
    codes = (data[:-2] << 16) | (data[1:-1] << 8) | data[2:]
    return np.delete(codes, fillers), lengths


def _extended(number: np.ndarray, last: np.ndarray, size: int, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct ``number * width + last``, all below ``size``, in order, and each pair's number among them."""
    if size > TABLE_SIZE:
        return np.unique(number.astype(np.int64) * width + last, return_inverse=True)
    # Slices keep what is worked on in the processor's cache.
    slices = [slice(k, k + SLICE) for k in range(0, len(number), SLICE)]
    seen, out = np.zeros(size, bool), np.empty(len(number), np.int32)
    for part in slices:
        pairs = number[part].astype(np.int64) * width + last[part]
        seen[pairs] = True
        out[part] = pairs
    distinct = np.flatnonzero(seen)
    place = np.empty(size, np.int32)
    place[distinct] = np.arange(len(distinct))
    for part in slices:
        out[part] = place.take(out[part])
    return distinct, out


def long_strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct codes of (five bytes before, byte), the number among them for every byte and end, and each text's size.

    Strings are told apart byte by byte, which is much faster than sorting them.
    """
    data, lengths, fillers = _with_fillers(texts, LONG_CONTEXT)
    n = len(data) - LONG_CONTEXT
    used = np.flatnonzero(np.bincount(data, minlength=256))
    place = np.zeros(256, np.uint8)
    place[used] = np.arange(len(used))
    data = np.frombuffer(data.tobytes().translate(place.tobytes()), np.uint8)
    codes, number = used, data[:n]
    for k in range(1, LONG_CONTEXT + 1):
        distinct, number = _extended(number, data[k:k + n], len(codes) * len(used), len(used))
        codes = codes[distinct // len(used)] << 8 | used[distinct % len(used)]
    # Strings that end in a filler stay in the list with a count of zero; no byte refers to them.
    return codes, np.delete(number, fillers), lengths


def corpus_counts(texts: DataFrame) -> DataFrame:
    """(kind, key, n): hashed words ("word") and byte trigrams ("bytes") of all texts, counted.

    Every task sums its own texts before anything is shuffled.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, trigrams = pd.Series(dtype=np.int64), pd.Series(dtype=np.int64)

        def add(total: pd.Series, values: np.ndarray) -> pd.Series:
            keys, n = np.unique(values, return_counts=True)
            return total.add(pd.Series(n, keys), fill_value=0).astype(np.int64) if len(total) else pd.Series(n, keys)

        def rows(kind: str, total: pd.Series) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([kind] * len(total), pa.string()), pa.array(total.index.to_numpy(np.int64)),
                 pa.array(total.to_numpy(np.int64))], names=["kind", "key", "n"])

        for batch in batches:
            for _, group in text_groups(batch.column("text")):
                hashes = [hash_words(words_of(t)) for t in group] + [np.full(len(group), END_WORD)]
                words = add(words, np.concatenate(hashes).view(np.int64))
                trigrams = add(trigrams, byte_trigrams(group)[0].astype(np.int64))
                if len(words) > 2_000_000:
                    yield rows("word", words)
                    words = words[:0]
        yield rows("word", words)
        yield rows("bytes", trigrams)

    return texts.mapInArrow(count, "kind string, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n"))


class ByteModel:
    """Log probabilities of every byte after every context, ready to look up."""

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        contexts, row = np.unique(codes >> 8, return_inverse=True)
        last, first = codes & 255, (codes >> 8) & 255
        one = np.bincount(first << 8 | last, counts, 1 << 16).reshape(256, 256)
        none = one.sum(axis=0)
        order = np.argsort(row, kind="stable")
        row, last, counts = row[order], last[order], counts[order]
        # After the seen contexts come 256 rows for contexts of which only the last byte was seen.
        self.row = len(contexts) + (np.arange(1 << 16) & 255)
        self.row[contexts] = np.arange(len(contexts))
        self.table = np.empty((len(contexts) + 256, 256), np.float32)
        nearest = np.concatenate([contexts & 255, np.arange(256)])
        for begin in range(0, len(nearest), CONTEXTS_AT_ONCE):
            end = min(begin + CONTEXTS_AT_ONCE, len(nearest))
            two = np.zeros((end - begin, 256))
            low, high = np.searchsorted(row, [begin, end])
            two[row[low:high] - begin, last[low:high]] = counts[low:high]
            self.table[begin:end] = np.log10(self._blend([two, one[nearest[begin:end]], np.broadcast_to(none, two.shape)]))

    @staticmethod
    def _blend(orders: list[np.ndarray]) -> np.ndarray:
        """Probabilities from the longest context down, each time without the bytes already seen."""
        shape = orders[0].shape
        out, reach, open_ = np.zeros(shape), np.ones((shape[0], 1)), np.ones(shape, bool)
        for counts in orders:
            here = np.where(open_, counts, 0)
            total, distinct = here.sum(axis=1, keepdims=True), (here > 0).sum(axis=1, keepdims=True)
            # If nothing is left to escape to, nothing is set aside for it.
            escape = np.where(distinct < open_.sum(axis=1, keepdims=True), distinct, 0)
            size = np.maximum(total + escape, 1)
            out += reach * here / size
            reach = np.where(total > 0, reach * escape / size, reach)
            open_ &= counts == 0
        return out + open_ * reach / np.maximum(open_.sum(axis=1, keepdims=True), 1)

    def score(self, texts: list[bytes]) -> np.ndarray:
        """The log10 probability of each text and its end."""
        codes, lengths = byte_trigrams(texts)
        return _sums(self.look_up(codes), lengths)

    def look_up(self, codes: np.ndarray) -> np.ndarray:
        """The log10 probability of each code's last byte after the two before it."""
        return self.table[self.row[codes >> 8], codes & 255]

    def blend_longer(self, codes: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """The log10 probability of each code's last byte after the five before it.

        ``codes`` are distinct and hold every string that was counted with the
        same three bytes before the last.
        """
        out = 10.0 ** self.look_up(codes & 0xFFFFFF).astype(np.float64)
        for context in range(SHORT_CONTEXT + 1, LONG_CONTEXT + 1):
            strings, number = np.unique(codes & ((1 << 8 * (context + 1)) - 1), return_inverse=True)
            n = np.bincount(number, counts, len(strings))
            before = np.cumsum(np.diff(strings >> 8, prepend=-1) != 0) - 1
            total, distinct = np.bincount(before, n)[before], np.bincount(before, n > 0)[before]
            size = np.maximum(total + distinct, 1)
            # A context that was never counted leaves all to the shorter one.
            out = (n / size)[number] + np.where(total > 0, distinct / size, 1)[number] * out
        return np.log10(out)


def _sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, np.cumsum(lengths) - lengths, dtype=np.float64)


def _packed_groups(marked: DataFrame, id_col: str) -> DataFrame:
    """(group, rows, sizes, text): the documents in groups of some MB, with their texts joined and compressed."""
    source = marked.select(F.struct(id_col, "held_out").alias("row"), "text")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=COMPRESSION)
        for batch in batches:
            for start, group in text_groups(batch.column("text"), PACKED_BYTES):
                ends = pa.array([0, len(group)], pa.int32())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(ends, batch.column("row").slice(start, len(group))),
                     pa.ListArray.from_arrays(ends, pa.array(map(len, group), pa.int64())),
                     pa.array([packer.compress(b"".join(group))], pa.binary())], names=["rows", "sizes", "text"])

    schema = StructType([StructField("rows", ArrayType(source.schema["row"].dataType)),
                         StructField("sizes", ArrayType(LongType())), StructField("text", BinaryType())])
    return reliable_checkpoint(source.mapInArrow(pack, schema).withColumn("group", F.monotonically_increasing_id()))


def _unpacked(batch: pa.RecordBatch) -> Iterator[tuple[int, pa.StructArray, list[bytes]]]:
    """(position in the batch, documents, texts) of every group."""
    for i in range(batch.num_rows):
        text = zstandard.ZstdDecompressor().decompress(batch.column("text")[i].as_py())
        ends = np.cumsum([0, *batch.column("sizes")[i].as_py()]).tolist()
        yield i, batch.column("rows")[i].values, [text[a:b] for a, b in zip(ends, ends[1:], strict=False)]


def _packed_floats(values: np.ndarray) -> bytes:
    """32-bit floats, compressed with their first bytes together, then their second ones, and so on."""
    return zstandard.ZstdCompressor(level=COMPRESSION).compress(values.view(np.uint8).reshape(-1, 4).T.tobytes())


def _unpacked_floats(packed: bytes) -> np.ndarray:
    data = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
    return np.ascontiguousarray(data.reshape(4, -1).T).view(np.float32).ravel()


def _by_partition(codes: np.ndarray, partitions: int) -> tuple[np.ndarray, np.ndarray]:
    """The order of the codes by partition, and the partition of each code."""
    partition = (mix((codes >> 8 & 0xFFFFFF).astype(np.uint64)) % np.uint64(partitions)).astype(np.int64)
    return np.argsort(partition, kind="stable"), partition


def long_context_values(groups: DataFrame, model: Broadcast, partitions: int) -> DataFrame:
    """(group, values): the log10 probabilities of each group's distinct strings, by partition and in order.

    Strings are counted in the documents that are not held out.
    """
    def list_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=COMPRESSION)
        for batch in batches:
            for i, rows, texts in _unpacked(batch):
                codes, number, lengths = long_strings(texts)
                learned = np.repeat(~rows.field("held_out").to_numpy(zero_copy_only=False), lengths)
                counts = np.bincount(number[learned], minlength=len(codes))
                order, partition = _by_partition(codes, partitions)
                names, first = np.unique(partition[order], return_index=True)
                parts = np.split(order, first[1:])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([batch.column("group")[i].as_py()] * len(parts), pa.int64()), pa.array(names),
                     pa.array([packer.compress(np.diff(codes[p], prepend=0).tobytes()) for p in parts]),
                     pa.array([packer.compress(counts[p].tobytes()) for p in parts])],
                    names=["group", "part", "codes", "counts"])

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor().decompress
        owners, parts, codes, counts = [], [], [], []
        for batch in batches:
            owners += batch.column("group").to_pylist()
            parts += batch.column("part").to_pylist()
            codes += [np.cumsum(np.frombuffer(unpack(c.as_py()), np.int64)) for c in batch.column("codes")]
            counts += [np.frombuffer(unpack(c.as_py()), np.int64) for c in batch.column("counts")]
        if owners:
            distinct, number = np.unique(np.concatenate(codes), return_inverse=True)
            values = model.value[0].blend_longer(distinct, np.bincount(number, np.concatenate(counts))).astype(np.float32)
            ends = np.cumsum([0, *map(len, codes)]).tolist()
            yield pa.RecordBatch.from_arrays(
                [pa.array(owners, pa.int64()), pa.array(parts, pa.int64()),
                 pa.array([_packed_floats(values[number[a:b]]) for a, b in zip(ends, ends[1:], strict=False)], pa.binary())],
                names=["group", "part", "values"])

    rated = groups.mapInArrow(list_strings, "group long, part long, codes binary, counts binary").repartition(
        partitions, "part").mapInArrow(rate, "group long, part long, values binary")
    return rated.groupBy("group").agg(F.sort_array(F.collect_list(F.struct("part", "values")))["values"].alias("values"))


def score_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Word counts, baseline score and model score of every document.

    The model learns from nine documents in ten, chosen by checksum of their
    id; the others are marked ``held_out``. Documents without an id are
    learned from. A null text is empty and consists of its end only. Repeated
    rows are counted and scored one by one.
    """
    held_out = F.coalesce(F.crc32(F.col(id_col).cast("string").cast("binary")) % 10 == 0, F.lit(False))
    marked = docs.select(F.col(id_col), held_out.alias("held_out"), F.col(text_col).cast("binary").alias("text"))
    groups = _packed_groups(marked, id_col)
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = reliable_checkpoint(corpus_counts(marked.where(~F.col("held_out")).select("text")))
    words = counts.where("kind = 'word'").select(F.col("key").alias("word"), "n")
    total, distinct = words.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    trigrams = counts.where("kind = 'bytes'").select("key", "n").toPandas()
    frequent = words.where(F.col("n") >= max(total * FREQUENT_SHARE, 1)).toPandas().sort_values("word")
    shared = docs.sparkSession.sparkContext.broadcast(
        (ByteModel(trigrams["key"].to_numpy(np.int64), trigrams["n"].to_numpy(np.float64)),
         frequent["word"].to_numpy(np.int64), frequent["n"].to_numpy(np.float64)))

    def compute(texts: list[bytes], parts: list[bytes]) -> pa.StructArray:
        _, keys, n = shared.value
        logs = np.log10(np.append(n, 0) + SMOOTHING)
        tokens, known, base, rare = [], [], [], []
        for text in texts:
            hashes = np.append(hash_words(words_of(text)), END_WORD).view(np.int64)
            at = np.searchsorted(keys, hashes)
            found = np.append(keys, 0)[at] == hashes
            found &= at < len(keys)
            tokens.append(len(hashes))
            known.append(int(found.sum()))
            base.append(float(logs[at[found]].sum()))
            rare.append(hashes[~found])
        ends = np.cumsum([0, *map(len, rare)])
        codes, number, lengths = long_strings(texts)
        values = np.empty(len(codes), np.float32)
        values[_by_partition(codes, partitions)[0]] = np.concatenate([*map(_unpacked_floats, parts), values[:0]])
        return pa.StructArray.from_arrays(
            [pa.array(tokens, pa.int64()), pa.array(known, pa.int64()), pa.array(base, pa.float64()),
             pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(rare))),
             pa.array(_sums(values[number], lengths))], names=["n_tokens", "known", "base", "rare", "score"])

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, rows, texts in _unpacked(batch):
                yield pa.RecordBatch.from_arrays(
                    [rows, compute(texts, batch.column("values")[i].as_py())], names=["row", "result"])

    schema = StructType([StructField("row", groups.schema["rows"].dataType.elementType), StructField(
        "result", StructType.fromDDL("n_tokens long, known long, base double, rare array<long>, score double"))])
    scored = groups.join(long_context_values(groups, shared, partitions), "group").mapInArrow(score, schema)
    scored = reliable_checkpoint(scored.select("row.*", "result.*", F.monotonically_increasing_id().alias("place")))
    looked_up = scored.select("place", F.explode("rare").alias("word")).join(words, "word", "left").groupBy("place").agg(
        F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_base"))
    base = F.col("base") + F.coalesce("rare_base", F.lit(0.0)) - F.col("n_tokens") * F.log10(
        F.lit(total + SMOOTHING * (distinct + 1)))
    return scored.drop("rare").join(looked_up, "place", "left").select(
        id_col, "held_out", "n_tokens", (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), base.alias("base_score"), "score")
