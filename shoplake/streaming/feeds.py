"""Raw feeds read as streams, kept as a replay-safe log of received rows.

Each feed is a Structured Streaming file source. Every micro-batch is written
to its own folder of the feed's log, named by batch id and replaced if the
batch runs again, so a restart from the checkpoint (which records the files
already taken) neither loses nor doubles a row. The published results are
recomputed from the log by the same batch operators that define them, which
is what makes late rows count: a line whose order arrives in a later batch
is judged against every order received so far, not the ones that came
before it.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import AbstractContextManager, nullcontext
from threading import Lock

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.schema import RAW_SCHEMAS
from shoplake.sources.raw import RawTables
from shoplake.sources.store import is_missing_path


def feed_glob(data_dir: str, name: str) -> str:
    """A glob matching exactly the landing file (or files) of one raw table."""
    return f"{data_dir.rstrip('/')}/{name}.parque[t]"


def start_feed(spark: SparkSession, name: str, source: str, checkpoint: str,
               handle: Callable[[DataFrame, int], None], max_files_per_trigger: int | None = None,
               available_now: bool = True):
    """Stream one raw feed from ``source`` (a folder or glob of Parquet files) into ``handle``, batch by batch."""
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    writer = (reader.parquet(source).writeStream.foreachBatch(handle)
              .option("checkpointLocation", checkpoint)
              .queryName(f"feed_{name}_{abs(hash(checkpoint)) % 10**8}"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


class FeedLog:
    """Append-only log of one raw feed's received rows, one folder per micro-batch."""

    def __init__(self, spark: SparkSession, root: str, name: str):
        self.spark = spark
        self.name = name
        self.root = f"{root.rstrip('/')}/log/{name}"
        self.checkpoint = f"{root.rstrip('/')}/checkpoints/{name}"

    def write_batch(self, df: DataFrame, batch_id: int) -> None:
        df.write.mode("overwrite").parquet(f"{self.root}/batch={batch_id:012d}")

    def read(self) -> DataFrame:
        schema = RAW_SCHEMAS[self.name]
        try:
            df = self.spark.read.schema(schema).parquet(f"{self.root}/batch=*")
        except AnalysisException as error:
            if not is_missing_path(error):
                raise
            return self.spark.createDataFrame([], schema)
        return df.select([f.name for f in schema.fields])

    def stream(self, source: str, max_files_per_trigger: int | None = None,
               on_batch: Callable[[int], None] | None = None, available_now: bool = True,
               turn: AbstractContextManager = nullcontext()):
        """Start the stream from ``source`` (a folder or glob of Parquet files) into the log.

        Each batch is logged and handed to ``on_batch`` while ``turn`` is held.
        """
        def handle(df: DataFrame, batch_id: int) -> None:
            with turn:
                self.write_batch(df, batch_id)
                if on_batch is not None:
                    on_batch(batch_id)

        return start_feed(self.spark, self.name, source, self.checkpoint, handle, max_files_per_trigger, available_now)


class FeedLogs:
    """The logs of the four raw feeds under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.logs = {name: FeedLog(spark, self.root, name) for name in RAW_SCHEMAS}

    def ingest(self, sources: dict[str, str], max_files_per_trigger: int | None = None,
               on_batch: Callable[[str, int], None] | None = None) -> None:
        """Run one stream per given feed until everything available is read.

        With ``on_batch``, the feeds' batches take turns: it never sees a half
        written batch, and what it publishes is never older than what is there.
        """
        turn = nullcontext() if on_batch is None else Lock()
        queries = []
        for name, source in sources.items():
            callback = None if on_batch is None else (lambda bid, n=name: on_batch(n, bid))
            queries.append(self.logs[name].stream(source, max_files_per_trigger, callback, turn=turn))
        for q in queries:
            q.awaitTermination()

    def raw_tables(self) -> RawTables:
        """Everything received so far, as raw tables (an empty table for a feed not yet seen)."""
        return RawTables(
            customers=self.logs["customers_raw"].read(),
            products=self.logs["products_raw"].read(),
            orders=self.logs["orders_raw"].read(),
            order_items=self.logs["order_items_raw"].read(),
        )
