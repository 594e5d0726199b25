"""Write pages to WARC archives and read them back as a chunked record table.

Payloads travel as (record, chunk number) rows of bounded size in both
directions, with a digest that grows chunk by chunk, so no Python task ever
holds a whole record. Records whose payload occurs on an earlier page are
written as revisits that refer to it.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone
from hashlib import sha256
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.frames import broadcast_if_small
from shoplake.session import checkpoint_dir, reliable_checkpoint

CHUNK_BYTES = 1 << 18
# Shorter payloads are always stored: a reference would take as much room.
MIN_REVISIT_BYTES = 100
# A reading task starts at a record boundary about every so many compressed bytes.
SPLIT_BYTES = 32 << 20
# The profile of revisits that repeat an earlier payload.
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
RECORDS = ("record_id string, record_type string, refers_to string, chunk_no long, data binary, "
           "n_bytes long, digest string, last boolean")


def plan_records(pages: DataFrame, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html") -> DataFrame:
    """The record to write for each page: response, or revisit of the page it refers to.

    Of pages with equal payloads the smallest id is stored. A null payload is
    empty. Rows that repeat the smallest id are all stored.
    """
    payload = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    records = pages.select(F.col(id_col).alias("id"), F.col(url_col).alias("url"), payload.alias("payload"),
                           F.sha2(payload, 256).alias("digest"), F.length(payload).cast("long").alias("n_bytes"))
    repeated = records.where(F.col("n_bytes") >= MIN_REVISIT_BYTES).groupBy("digest").agg(
        F.min("id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n")
    revisit = F.coalesce(F.col("id") > F.col("first_id"), F.lit(False))
    return records.join(broadcast_if_small(repeated), "digest", "left").select(
        F.col("id").cast("string").alias("record_id"), "url", "payload", "digest", "n_bytes",
        F.when(revisit, F.col("first_id").cast("string")).alias("refers_to"))


def _head(row, n_bytes: int, date: str) -> bytes:
    kind = "response" if row.refers_to is None else "revisit"
    stored = len(HTTP_HEAD) + n_bytes if kind == "response" else 0
    fields = [("WARC-Type", kind), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"), ("WARC-Date", date),
              ("WARC-Page-ID", row.record_id), ("WARC-Target-URI", row.url and quote(row.url, safe="%/:?#[]@!$&'()*+,;=~")),
              ("WARC-Payload-Digest", f"sha256:{row.digest}"), ("WARC-Payload-Length", n_bytes),
              ("WARC-Refers-To-Page-ID", row.refers_to), ("WARC-Profile", PROFILE if kind == "revisit" else None),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", stored)]
    lines = "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + (HTTP_HEAD if kind == "response" else b"")


def write_archives(records: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write one gzipped archive per partition; return its (path, start, end) splits.

    Every attempt of a task writes a new file, and only files that a finished
    task reports are read, so a lost executor leaves at most an unused file.
    """
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    starts = F.sequence(F.lit(0).cast("long"), F.floor((F.greatest(F.col("n_bytes"), F.lit(1)) - 1) / CHUNK_BYTES))
    stored = F.when(F.col("refers_to").isNull(), starts).otherwise(F.array(F.lit(0).cast("long")))
    data = F.when(F.col("refers_to").isNull(), F.substring(
        "payload", F.col("chunk_no").cast("int") * CHUNK_BYTES + 1, F.lit(CHUNK_BYTES)))
    chunks = records.select("*", F.explode(stored).alias("chunk_no"), F.size(stored).alias("n_chunks")).select(
        "record_id", "url", "digest", "n_bytes", "refers_to", "chunk_no", "n_chunks", data.alias("data"))

    def write(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        store, root = fs.FileSystem.from_uri(folder)
        store.create_dir(root, recursive=True)
        name = f"{uuid.uuid4()}.warc.gz"
        path = f"{folder}/{name}"
        splits, begin = [], 0
        with store.open_output_stream(f"{root}/{name}", compression=None) as out:
            for frame in frames:
                for row in frame.itertuples(index=False):
                    if row.chunk_no == 0:
                        if out.tell() - begin >= SPLIT_BYTES:
                            splits.append((path, begin, out.tell()))
                            begin = out.tell()
                        packed = zlib.compressobj(1, wbits=31)
                        out.write(packed.compress(_head(row, row.n_bytes, date)))
                    out.write(packed.compress(row.data or b""))
                    if row.chunk_no == row.n_chunks - 1:
                        out.write(packed.compress(b"\r\n\r\n") + packed.flush())
            splits.append((path, begin, out.tell()))
        yield pd.DataFrame(splits, columns=["path", "start", "end"])

    return reliable_checkpoint(chunks.mapInPandas(write, "path string, start long, end long"))


class _Reader:
    """Decompressed bytes of consecutive gzip members, a bounded piece at a time."""

    def __init__(self, source, size: int):
        self.source, self.left = source, size
        self.member, self.packed, self.ready = zlib.decompressobj(wbits=31), b"", b""

    def fill(self) -> bool:
        """Add a piece to ``ready``; false at the end."""
        while True:
            if self.member.eof:
                self.packed, self.member = self.member.unused_data, zlib.decompressobj(wbits=31)
            if not self.packed:
                self.packed = self.source.read(min(self.left, CHUNK_BYTES))
                self.left -= len(self.packed)
                if not self.packed:
                    return False
            piece = self.member.decompress(self.packed, CHUNK_BYTES)
            self.packed = self.member.unconsumed_tail
            if piece:
                self.ready += piece
                return True

    def until(self, mark: bytes) -> bytes | None:
        """The bytes up to and including ``mark``; None at the end."""
        while (at := self.ready.find(mark)) < 0:
            if not self.fill():
                return None
        found, self.ready = self.ready[:at + len(mark)], self.ready[at + len(mark):]
        return found

    def take(self, most: int) -> bytes:
        """From one to ``most`` bytes."""
        if not self.ready and not self.fill():
            raise EOFError("archive ends inside a record")
        found, self.ready = self.ready[:most], self.ready[most:]
        return found


def _read_records(reader: _Reader, with_data: bool) -> Iterator[tuple]:
    while (head := reader.until(b"\r\n\r\n")) is not None:
        fields = dict(line.split(": ", 1) for line in head.decode().strip().split("\r\n")[1:])
        common = (fields.get("WARC-Page-ID"), fields["WARC-Type"], fields.get("WARC-Refers-To-Page-ID"))
        left = int(fields["Content-Length"])
        if common[1] == "revisit":
            yield (*common, 0, None, int(fields["WARC-Payload-Length"]),
                   fields["WARC-Payload-Digest"].removeprefix("sha256:"), True)
        else:
            left -= len(reader.until(b"\r\n\r\n"))
            digest, done, number = sha256(), 0, 0
            while True:
                data = reader.take(min(left, CHUNK_BYTES)) if left else b""
                digest.update(data)
                done, left = done + len(data), left - len(data)
                yield (*common, number, data if with_data else None, done, digest.copy().hexdigest(), not left)
                number += 1
                if not left:
                    break
        reader.until(b"\r\n\r\n")


def read_archives(splits: DataFrame, with_data: bool = True) -> DataFrame:
    """The chunked record table: a row per record and chunk, in order.

    ``n_bytes`` and ``digest`` cover the payload up to and including the chunk;
    on the ``last`` chunk they cover all of it. A revisit has one row, whose
    size and digest are those of the payload that it refers to.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in RECORDS.split(", ")]
        for frame in frames:
            for split in frame.itertuples(index=False):
                store, path = fs.FileSystem.from_uri(split.path)
                with store.open_input_file(path) as source:
                    source.seek(split.start)
                    rows, held = [], 0
                    for row in _read_records(_Reader(source, split.end - split.start), with_data):
                        rows.append(row)
                        held += 200 + len(row[4] or b"")
                        if held >= 16 * CHUNK_BYTES:
                            yield pd.DataFrame(rows, columns=names)
                            rows, held = [], 0
                    if rows:
                        yield pd.DataFrame(rows, columns=names)

    # The splits are dealt out evenly from one partition; a given number keeps them from being merged again.
    tasks = int(splits.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return splits.where("end > start").coalesce(1).repartition(tasks).mapInPandas(read, RECORDS)


def archive_round_trip(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archive the pages under the checkpoint folder, read the archives back, and report every record."""
    folder = f"{checkpoint_dir(spark)}/archives-{uuid.uuid4()}"
    chunks = read_archives(write_archives(plan_records(pages), folder), with_data=False)
    kind = pages.schema["page_id"].dataType
    return chunks.where("last").select(
        F.col("record_id").cast(kind).alias("page_id"), F.col("n_bytes").alias("payload_bytes"),
        F.col("digest").alias("payload_digest"), "record_type", F.col("refers_to").cast(kind).alias("refers_to"))
