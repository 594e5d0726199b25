"""Streaming versions of line cleaning, monthly revenue and raw validation.

Monthly revenue is kept in a state of which a batch replaces only what it
touches. The other jobs stream the feeds they need into their logs and republish
their result after micro-batches and at the end of the run. Once every row has
been read, each result is exactly the batch job's result on the complete tables;
a restart resumes from the checkpoints.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from shoplake.operators.cleaning import cleaned_from_fates, line_fates, rejected_from_fates
from shoplake.operators.validation import validate_raw_tables
from shoplake.schema import DEFAULT_AS_OF
from shoplake.sources.store import TableStore
from shoplake.streaming.feeds import FeedLogs, start_feed
from shoplake.streaming.sales_state import SalesState


def _publisher(logs: FeedLogs, store: TableStore, build: Callable[[FeedLogs], dict[str, DataFrame]]):
    def publish(*_args) -> None:
        store.publish(build(logs))
    return publish


def _clean_lines_publisher(logs: FeedLogs, store: TableStore):
    """Publish cleaned lines and quarantine from one classification of the received lines."""
    def publish(*_args) -> None:
        raw = logs.raw_tables()
        fates = line_fates(raw.order_items, raw.orders, raw.products).persist()
        try:
            store.publish({"clean_order_items": cleaned_from_fates(fates),
                           "rejected_order_lines": rejected_from_fates(fates)})
        finally:
            fates.unpersist()
    return publish


def stream_clean_order_items(spark: SparkSession, sources: dict[str, str], root: str,
                             max_files_per_trigger: int | None = None,
                             publish_each_batch: bool = True) -> DataFrame:
    """Stream order lines (with orders and products) and keep cleaned lines and quarantine published.

    ``sources`` maps ``order_items_raw``, ``orders_raw`` and ``products_raw``
    to Parquet folders or globs. Returns the published cleaned lines.
    """
    logs = FeedLogs(spark, root)
    store = TableStore(spark, f"{root.rstrip('/')}/published/clean_order_items")
    publish = _clean_lines_publisher(logs, store)
    logs.ingest(sources, max_files_per_trigger, publish if publish_each_batch else None)
    publish()
    return store.read("clean_order_items")


def stream_monthly_revenue(spark: SparkSession, sources: dict[str, str], root: str,
                           max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream orders, lines and products, and keep the revenue of the months they touch up to date.

    A batch costs what it touches and not what has been received before; see
    :mod:`shoplake.streaming.sales_state`. Batches of the feeds take turns.
    """
    base = f"{root.rstrip('/')}/sales"
    state = SalesState(spark, f"{base}/state")
    turn = Lock()

    def taker(name: str) -> Callable[[DataFrame, int], None]:
        def take(records: DataFrame, _batch_id: int) -> None:
            with turn:
                state.add(name, records)
        return take

    feeds = [start_feed(spark, name, source, f"{base}/checkpoints/{name}", taker(name), max_files_per_trigger)
             for name, source in sources.items()]
    for feed in feeds:
        feed.awaitTermination()
    return state.monthly_revenue()


def stream_validate_raw_tables(spark: SparkSession, sources: dict[str, str], root: str,
                               as_of: dt.datetime = DEFAULT_AS_OF,
                               max_files_per_trigger: int | None = None,
                               publish_each_batch: bool = True) -> DataFrame:
    """Stream the four raw feeds, republishing the seventeen quality counts as rows arrive."""
    logs = FeedLogs(spark, root)
    store = TableStore(spark, f"{root.rstrip('/')}/published/validation")
    publish = _publisher(logs, store, lambda lg: {"validation_report": validate_raw_tables(lg.raw_tables(), as_of)})
    logs.ingest(sources, max_files_per_trigger, publish if publish_each_batch else None)
    publish()
    return store.read("validation_report")
