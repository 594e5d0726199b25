"""Readers for the four raw shop feeds.

Feeds are read with declared schemas (never inferred), so a bad file fails
loudly instead of changing a column's type. Parquet is the storage format of
the landing tables; header CSV files, as a shop's export jobs send them, are
ingested with every column as text and null tokens mapped to null.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.schema import CLEAN_SCHEMAS, NULL_TOKENS, RAW_SCHEMAS


@dataclass(frozen=True)
class RawTables:
    """The four raw feeds as received: nothing validated, nothing cleaned."""

    customers: DataFrame
    products: DataFrame
    orders: DataFrame
    order_items: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {
            "customers_raw": self.customers,
            "products_raw": self.products,
            "orders_raw": self.orders,
            "order_items_raw": self.order_items,
        }


def read_raw_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw landing table, stored as ``<data_dir>/<name>.parquet``, read with its declared schema."""
    schema = RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_raw_tables(spark: SparkSession, data_dir: str) -> RawTables:
    """The four raw landing tables of ``data_dir``."""
    return RawTables(
        customers=read_raw_table(spark, data_dir, "customers_raw"),
        products=read_raw_table(spark, data_dir, "products_raw"),
        orders=read_raw_table(spark, data_dir, "orders_raw"),
        order_items=read_raw_table(spark, data_dir, "order_items_raw"),
    )


def csv_headers(spark: SparkSession, path: str) -> dict[tuple[str, ...], list[str]]:
    """The files under ``path`` by their header, whose columns may be in any order."""
    lines = spark.read.text(path).where("_metadata.file_block_start = 0").select(
        F.col("_metadata.file_path").alias("file"), "value", F.monotonically_increasing_id().alias("line"))
    out: dict[tuple[str, ...], list[str]] = {}
    for r in lines.groupBy("file").agg(F.min_by("value", "line").alias("header")).collect():
        out.setdefault(tuple(next(csv.reader([r.header.lstrip("\ufeff")]))), []).append(unquote(r.file))
    return out


def _read_csv_text(spark: SparkSession, path: str, name: str, multi_line: bool) -> DataFrame:
    """The feed's columns as text by header name, plus ``_damaged``: the text of a record that does not fit."""
    wanted = RAW_SCHEMAS[name].fieldNames()
    parts = []
    headers = csv_headers(spark, path)
    if not headers:
        raise ValueError(f"{path} holds no header")
    for header, files in sorted(headers.items()):
        missing = [c for c in wanted if c not in header]
        if missing:
            raise ValueError(f"{files[0]} has no column {', '.join(missing)}")
        parts.append(spark.read
                     .schema(T.StructType([T.StructField(c, T.StringType()) for c in [*header, "_damaged"]]))
                     .option("header", True)
                     .option("enforceSchema", False)
                     .option("mode", "PERMISSIVE")
                     .option("columnNameOfCorruptRecord", "_damaged")
                     .option("ignoreLeadingWhiteSpace", False)
                     .option("ignoreTrailingWhiteSpace", False)
                     .option("multiLine", multi_line)
                     .option("escape", '"')
                     .csv(sorted(files)).select(*wanted, "_damaged"))
    return reduce(DataFrame.unionByName, parts)


def damaged_csv_records(spark: SparkSession, path: str, name: str, multi_line: bool = True) -> DataFrame:
    """``feed, record``: the text of every record with too few or too many fields."""
    df = _read_csv_text(spark, path, name, multi_line)
    # Spark refuses to read the damaged text alone, so a column goes with it.
    first = F.col(RAW_SCHEMAS[name].fieldNames()[0])
    return (df.filter(F.col("_damaged").isNotNull() & (F.length(F.coalesce(first, F.lit(""))) >= 0))
            .select(F.lit(name).alias("feed"), F.col("_damaged").alias("record")))


def read_raw_csv(spark: SparkSession, path: str, name: str, multi_line: bool = True) -> DataFrame:
    """One header CSV feed read as text; fields that are exactly empty or a null token are null.

    Columns go by header name in every file; a missing one is an error. Damaged records are
    left out here and returned by :func:`damaged_csv_records`. Without
    ``multi_line`` Spark can split large files, but values must not contain
    line breaks.

    Text columns keep their exact characters (padding included); key,
    price and timestamp columns are then cast to the raw table's types, a
    value that does not fit becoming null.
    """
    schema = RAW_SCHEMAS[name]
    first = F.col(schema.fieldNames()[0])
    df = _read_csv_text(spark, path, name, multi_line).filter(
        F.col("_damaged").isNull() & (F.length(F.coalesce(first, F.lit(""))) >= 0))
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        c = F.when(~((c == "") | c.isin(*NULL_TOKENS)), c)
        if not isinstance(f.dataType, T.StringType):
            c = F.trim(c).try_cast(f.dataType)
        cols.append(c.alias(f.name))
    return df.select(cols)


def write_tables_csv(tables: dict[str, DataFrame], out_dir: str, mode: str = "overwrite") -> None:
    """Write tables as header CSV folders ``<out_dir>/<name>``, replacing them by default, padding intact."""
    for name, df in tables.items():
        (df.write.mode(mode)
         .option("header", True)
         .option("ignoreLeadingWhiteSpace", False)
         .option("ignoreTrailingWhiteSpace", False)
         .option("escape", '"')
         .csv(f"{out_dir.rstrip('/')}/{name}"))


def write_raw_csv(raw: RawTables, out_dir: str) -> None:
    """Write the four feeds as header CSV folders, keeping padding intact."""
    write_tables_csv(raw.as_dict(), out_dir)


def read_clean_csv(spark: SparkSession, csv_dir: str) -> dict[str, DataFrame]:
    """Cleaned tables written as header CSV, read back with their typed schemas (flags as booleans)."""
    out = {}
    for name, schema in CLEAN_SCHEMAS.items():
        out[name] = (spark.read.schema(schema).option("header", True)
                     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
                     .option("multiLine", True).option("escape", '"').csv(f"{csv_dir.rstrip('/')}/{name}"))
    return out


def ingest_raw_files(spark: SparkSession, csv_dir: str) -> RawTables:
    """The four raw feeds from ``<csv_dir>/<name>`` header CSV files or folders."""
    base = csv_dir.rstrip("/")
    return RawTables(
        customers=read_raw_csv(spark, f"{base}/customers_raw", "customers_raw"),
        products=read_raw_csv(spark, f"{base}/products_raw", "products_raw"),
        orders=read_raw_csv(spark, f"{base}/orders_raw", "orders_raw"),
        order_items=read_raw_csv(spark, f"{base}/order_items_raw", "order_items_raw"),
    )
