"""Run numpy code over whole texts in Arrow batches, and hash their words."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

# Texts are handed on in groups of about this many bytes; one longer text forms a group.
GROUP_BYTES = 8 << 20


def text_groups(column: pa.Array, group_bytes: int = GROUP_BYTES) -> Iterator[tuple[int, list[bytes]]]:
    """(position of the first text, texts) for consecutive groups; a null text is empty."""
    group: list[bytes] = []
    start = size = 0
    for i, value in enumerate(column):
        text = value.as_py() or b""
        if group and size + len(text) > group_bytes:
            yield start, group
            group, start, size = [], i, 0
        group.append(text)
        size += len(text)
    if group:
        yield start, group


def annotate_texts(docs: DataFrame, text_col: str, keep: list[str] | None, result: str,
                   compute: Callable[[list[bytes]], pa.StructArray], group_bytes: int = GROUP_BYTES) -> DataFrame:
    """``(row, result)`` for every row: the kept columns as a struct and what ``compute`` says of its text.

    ``keep`` of None keeps all columns; nesting them avoids any clash of names.
    ``result`` is the struct type that ``compute`` returns for a list of UTF-8
    texts, in order.
    """
    kept = docs.columns if keep is None else keep
    source = docs.select(F.struct(*[docs[c] for c in kept]).alias("row"), docs[text_col].cast("binary").alias("text"))
    schema = StructType([source.schema["row"], StructField("result", StructType.fromDDL(result))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text")
            for start, group in text_groups(texts, group_bytes):
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row").slice(start, len(group)), compute(group)], names=["row", "result"])

    return source.mapInArrow(run, schema)


def hash_words(words: list[bytes]) -> np.ndarray:
    """Stable 64-bit hashes of words."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xFF51AFD7ED558CCD)
    values = values ^ (values >> np.uint64(33))
    values = values * np.uint64(0xC4CEB9FE1A85EC53)
    return values ^ (values >> np.uint64(33))


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all windows of ``size`` words; fewer words, but not none, are one window."""
    n = min(size, len(words))
    if not n:
        return words[:0]
    out = np.full(len(words) - n + 1, n, np.uint64)
    for k in range(n):
        out = mix(out + words[k:len(words) - n + 1 + k])
    return out
