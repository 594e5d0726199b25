"""Tables cut into parts by key, of which a run replaces only those it touches.

A part is a range of keys. Each change writes the parts it replaces into fresh
folders and then publishes a manifest that names the folder of every part, so
readers see all of a change or nothing, and the files of other parts stay as
they are. The manifest has one row per part and is held by the process that
writes; a store has one writer at a time.
"""

from __future__ import annotations

import re
import time
from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.sources.store import TableStore

MANIFEST_SCHEMA = "table string, part bigint, version string"
IDS_PER_PART = 1_000_000


@dataclass(frozen=True)
class PartitionedTable:
    """Columns of a table (as DDL) and the SQL expression that gives a row's part."""

    schema: str
    part: str


def key_range(key: str, ids_per_part: int = IDS_PER_PART) -> str:
    """Parts of ``ids_per_part`` neighbouring values of a whole-number key; null keys share one."""
    return f"coalesce({key} div {ids_per_part}, -1)"


class PartitionedStore:
    """Partitioned Parquet tables under ``root``, changed together."""

    def __init__(self, spark: SparkSession, root: str, tables: dict[str, PartitionedTable]):
        self.spark = spark
        self.root = root.rstrip("/")
        self.tables = tables
        self.manifests = TableStore(spark, f"{self.root}/manifests")
        self.versions: dict[str, dict[int, str]] = {name: {} for name in tables}
        newest = self.manifests.current_version()
        if newest is not None:
            for row in self.manifests.read("parts", newest).collect():
                self.versions[row["table"]][row["part"]] = row["version"]

    def parts_of(self, name: str, rows: DataFrame) -> set[int]:
        """The parts of table ``name`` that ``rows``, which have its key, belong to."""
        return {row[0] for row in rows.select(F.expr(self.tables[name].part)).distinct().collect()}

    def read(self, name: str, parts: Iterable[int] | None = None) -> DataFrame:
        """All rows of a table, or only those of ``parts``; empty where nothing is stored."""
        return self._read(name, self.versions[name], parts)

    def _read(self, name: str, versions: dict[int, str], parts: Iterable[int] | None) -> DataFrame:
        chosen = sorted(versions if parts is None else versions.keys() & set(parts))
        schema = self.tables[name].schema
        if not chosen:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(
            *[f"{self.root}/{name}/v={versions[part]}/key_part={part}" for part in chosen])

    def change(self) -> Change:
        """A change that stays invisible to readers until it is committed."""
        return Change(self)


class Change:
    """Replaced parts of one or more tables, committed together."""

    def __init__(self, store: PartitionedStore):
        self.store = store
        self.version = f"{time.time_ns():020d}"
        self.versions = {name: dict(parts) for name, parts in store.versions.items()}

    def read(self, name: str, parts: Iterable[int] | None = None) -> DataFrame:
        """Like the store's ``read``, with what this change has replaced so far."""
        return self.store._read(name, self.versions[name], parts)

    def replace(self, name: str, parts: set[int], rows: DataFrame) -> None:
        """Let ``rows``, which all belong to ``parts``, take the place of everything in them."""
        if not parts:
            return
        table = self.store.tables[name]
        folder = f"{self.store.root}/{name}/v={self.version}"
        columns = self.store.spark.createDataFrame([], table.schema).columns
        # Rebalancing gives small parts one file and spreads large ones over several tasks.
        (rows.select(*columns, F.expr(table.part).alias("key_part")).hint("rebalance", "key_part")
         .write.partitionBy("key_part").option("compression", "zstd").parquet(folder))
        files = self.store.spark.read.schema(f"{table.schema}, key_part bigint").parquet(folder).inputFiles()
        written = {int(re.search(r"/key_part=(-?\d+)/", file)[1]) for file in files}
        kept = {part: version for part, version in self.versions[name].items() if part not in parts}
        self.versions[name] = kept | dict.fromkeys(written, self.version)

    def commit(self) -> None:
        rows = [(name, part, version) for name, parts in self.versions.items() for part, version in parts.items()]
        self.store.manifests.publish({"parts": self.store.spark.createDataFrame(rows, MANIFEST_SCHEMA)})
        self.store.versions = self.versions
