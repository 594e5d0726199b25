"""Rank all documents for a set of query items by weighted term overlap.

Terms are runs of ASCII letters, digits and all non-ASCII characters, with A-Z
in lower case. A query term weighs ``floor(1000 ln((2N + 2) / (2 df + 1)))``; a
document earns for it an impact that grows with the term's occurrences and
falls with the document's length. All scores are exact integers.

Scores come from dense matrix products. A tile of items is a matrix over the
items' own compact vocabulary, a tile of documents one over the same terms, both
in float64. Tiles are cut so that no partial sum reaches 2^53, below which
float64 adds integers exactly; the partial sums are added as 64-bit integers.
Every task keeps the best documents of each item that it has seen, so each item
leaves a task with ``top`` rows at most.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from shoplake.llm.arrow_text import annotate_texts
from shoplake.llm.frames import stored

TOP = 20
# Items are searched in blocks of about this many bytes of text; each block is broadcast.
BLOCK_BYTES = 4 << 20
ITEM_TILE, TERM_TILE, DOC_TILE = 256, 1024, 512
# No impact exceeds this; so much weight per term keeps the sums of a tile exact.
MAX_IMPACT = 1_000_000
MAX_WEIGHT = (1 << 53) // (MAX_IMPACT * TERM_TILE) - 1
# Every byte that is no part of a term becomes a blank, A-Z become lower case.
TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text, in order."""
    return text.translate(TERM_BYTES).split()


def term_weight(n_docs: int, df: int) -> int:
    """The weight of a term that ``df`` of ``n_docs`` documents hold."""
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))


def _counts(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """(id, n, terms, tf): length of every document and its occurrences of vocabulary terms, packed."""
    known = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def compute(texts: list[bytes]) -> pa.StructArray:
        lengths, terms, tfs = [], [], []
        for text in texts:
            words = terms_of(text)
            found = [(known.value[w], c) for w, c in Counter(words).items() if w in known.value]
            lengths.append(len(words))
            terms.append(np.array([t for t, _ in found], np.int32).tobytes())
            tfs.append(np.array([c for _, c in found], np.int64).tobytes())
        return pa.StructArray.from_arrays(
            [pa.array(lengths, pa.int64()), pa.array(terms, pa.binary()), pa.array(tfs, pa.binary())],
            names=["n", "terms", "tf"])

    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return annotate_texts(named, "text", ["id"], "n long, terms binary, tf binary", compute).select("row.id", "result.*")


def _unpacked(column: pa.Array, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """(row numbers, values) of a column of packed arrays."""
    parts = [np.frombuffer(v.as_py(), kind) for v in column]
    return np.repeat(np.arange(len(parts)), [len(p) for p in parts]), np.concatenate([*parts, np.empty(0, kind)])


def _document_frequencies(counts: DataFrame, n_terms: int) -> np.ndarray:
    """The number of documents that hold each vocabulary term."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        df = np.zeros(n_terms, np.int64)
        for batch in batches:
            df += np.bincount(_unpacked(batch.column(0), np.int32)[1], minlength=n_terms)
        held = np.flatnonzero(df)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(df[held])], names=["term", "df"])

    out = np.zeros(n_terms, np.int64)
    for r in counts.select("terms").mapInArrow(run, "term long, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        out[r.term] = r.df
    return out


class ItemTile:
    """Some items as exact float64 matrices over the terms that they use."""

    def __init__(self, items: list[dict[int, int]], n_terms: int):
        used = sorted({t for item in items for t in item})
        self.column = np.full(n_terms, -1)
        self.column[used] = np.arange(len(used))
        weights = np.zeros((len(items), len(used)), np.int64)
        for row, item in zip(weights, items, strict=True):
            row[self.column[list(item)]] = list(item.values())
        self.width = len(used)
        self.parts: list[tuple[slice, np.ndarray]] = []
        for begin in range(0, len(used), TERM_TILE):
            tile = slice(begin, begin + TERM_TILE)
            rest = weights[:, tile]
            while rest.any():  # more than once only where an item repeats a term many hundred times
                part = np.minimum(rest, MAX_WEIGHT)
                self.parts.append((tile, part.astype(np.float64)))
                rest = rest - part
        self.shape = len(items)

    def scores(self, rows: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_docs: int) -> np.ndarray:
        """Scores (items x documents) of documents given by row number, term and impact."""
        column = self.column[terms]
        held = column >= 0
        dense = np.zeros((self.width, n_docs))
        dense[column[held], rows[held]] = impacts[held]
        out = np.zeros((self.shape, n_docs), np.int64)
        for tile, weights in self.parts:
            out += (weights @ dense[tile]).astype(np.int64)
        return out


class Best:
    """The ``top`` best documents per item: highest score first, then smallest id."""

    def __init__(self, n_items: int, top: int):
        self.top = top
        self.least = np.ones(n_items, np.int64)
        self.rows = np.empty((0, 3), np.int64)

    def add(self, first_item: int, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in scores (items x documents); equal scores are kept until ids decide."""
        item, doc = np.nonzero(scores >= self.least[first_item:first_item + len(scores), None])
        if not len(item):
            return
        new = np.stack([item + first_item, scores[item, doc], ids[doc]], axis=1)
        mine = (self.rows[:, 0] >= first_item) & (self.rows[:, 0] < first_item + len(scores))
        rows = np.concatenate([self.rows[mine], new])
        rows = rows[np.lexsort((rows[:, 2], -rows[:, 1], rows[:, 0]))]
        starts = np.searchsorted(rows[:, 0], rows[:, 0])
        place = np.arange(len(rows)) - starts
        last = rows[place == self.top - 1]
        self.least[last[:, 0]] = last[:, 1]
        self.rows = np.concatenate([self.rows[~mine], rows[place < self.top]])


def _search(counts: DataFrame, items: list[dict[int, int]], n_terms: int, n_docs: int, n_words: int, top: int) -> DataFrame:
    """(item, score, id): the best documents of every item in each partition of ``counts``."""
    shared = counts.sparkSession.sparkContext.broadcast(items)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(len(shared.value), top)
        tiles = [ItemTile(shared.value[i:i + ITEM_TILE], n_terms) for i in range(0, len(shared.value), ITEM_TILE)]
        for batch in batches:
            ids, lengths = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            rows, terms = _unpacked(batch.column(2), np.int32)
            tf = _unpacked(batch.column(3), np.int64)[1]
            length = 75 + 25 * lengths * n_docs // max(n_words, 1)
            impacts = 1_000_000_000 * tf // (1000 * tf + 12 * length[rows])
            for begin in range(0, len(ids), DOC_TILE):
                low, high = np.searchsorted(rows, [begin, begin + DOC_TILE])
                some = ids[begin:begin + DOC_TILE]
                for k, tile in enumerate(tiles):
                    best.add(k * ITEM_TILE, tile.scores(rows[low:high] - begin, terms[low:high], impacts[low:high], len(some)), some)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in best.rows.T], names=["item", "score", "id"])

    return counts.where("id IS NOT NULL").mapInArrow(run, "item long, score long, id long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = TOP, id_col: str = "doc_id", text_col: str = "text",
                   item_id_col: str = "item_id", item_text_col: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(item id, rank, document id, score): the ``top`` best documents of every item.

    Only scores above 0 count; equal scores are ranked by ascending document
    id, which must be an integer. Null and empty texts have no terms: such
    documents and items are never in the result. Documents without an id count
    in the term statistics but are not ranked; repeated documents are ranked
    each by itself. Repeated rows of ``items`` count once; items that share an
    id but not their text are ranked separately. All documents are read once
    per ``block_bytes`` of item texts.
    """
    spark = docs.sparkSession
    wanted = items.select(F.col(item_id_col).alias("id"), F.col(item_text_col).cast("binary").alias("text")).where(
        "text IS NOT NULL").distinct()
    blocks = -(-(wanted.agg(F.sum(F.length("text"))).first()[0] or 0) // block_bytes) or 1
    names = StructType([StructField("item", IntegerType()), StructField(item_id_col, wanted.schema["id"].dataType)])
    out = None
    for b in range(blocks):
        rows = wanted.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == b).collect()
        queries = [Counter(terms_of(bytes(r.text))) for r in rows]
        vocabulary = {t: i for i, t in enumerate(sorted(set().union(*queries)))}
        counts = stored(_counts(docs, vocabulary, id_col, text_col))
        n_docs, n_words = counts.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
        df = _document_frequencies(counts, len(vocabulary))
        weights = [{vocabulary[t]: c * term_weight(n_docs, int(df[vocabulary[t]])) for t, c in q.items()} for q in queries]
        found = _search(counts, weights, len(vocabulary), n_docs, n_words, top)
        order = Window.partitionBy("item").orderBy(F.desc("score"), "id")
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        named = ranked.join(F.broadcast(spark.createDataFrame([(i, r.id) for i, r in enumerate(rows)], names)), "item").select(
            item_id_col, "rank", F.col("id").alias(id_col), "score")
        out = named if out is None else out.unionByName(named)
    return out
