"""Small DataFrame helpers shared by the training-data operators."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.session import checkpoint_dir

# A table with at most this many narrow rows (some MB) may be broadcast.
BROADCAST_ROWS = 100_000


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` under ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as a table of its own in the shared checkpoint folder and read it back.

    Unlike a checkpoint, the table has a known size, so later joins are
    planned by it and loops do not compound their estimates.
    """
    spark = df.sparkSession
    path = f"{checkpoint_dir(spark)}/tables/{uuid.uuid4()}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROWS, weight: Column | None = None) -> DataFrame:
    """Materialise ``df`` and mark it for broadcast when its row count is within ``max_rows``.

    Where rows hold arrays, ``weight`` says how many rows each counts as.
    Larger tables come back unmarked, so the planner shuffles both sides and
    adaptive execution splits skewed keys.
    """
    table = stored(df)
    rows = table.count() if weight is None else table.agg(F.coalesce(F.sum(weight), F.lit(0))).first()[0]
    return F.broadcast(table) if rows <= max_rows else table
