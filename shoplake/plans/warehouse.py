"""The warehouse: cleaned tables that pass the integrity rules.

The lenient load sets aside every row that breaks a key, not-null or
allowed-value rule and keeps the rest; every analytics job reads these four
tables. References are not checked here: a line may point to an order that
was set aside, and sales queries then skip it through their inner joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.operators.cleaning import CleanTables, clean_tables
from shoplake.operators.constraints import classify_rows
from shoplake.schema import CLEAN_SCHEMAS, DEFAULT_AS_OF, TABLE_KEYS
from shoplake.sources.raw import RawTables

# The warehouse holds the same four tables, with the same layout, as the cleaned set.
Warehouse = CleanTables


def split_for_load(clean: CleanTables) -> tuple[Warehouse, DataFrame]:
    """Warehouse tables, and every rejected row as ``(table, key_value, reason, record)``.

    ``record`` is the rejected row as JSON text, so rows of the four tables
    share one quarantine table.
    """
    loaded = {}
    rejected = None
    for table, df in clean.as_dict().items():
        classified = classify_rows(df, table, table in clean.unique_keys)
        cols = [f.name for f in CLEAN_SCHEMAS[table].fields]
        loaded[table] = classified.filter(F.col("reason").isNull()).select(cols)
        rej = (classified.filter(F.col("reason").isNotNull())
               .select(F.lit(table).alias("table"),
                       F.col(TABLE_KEYS[table]).cast("bigint").alias("key_value"),
                       "reason",
                       F.to_json(F.struct(*cols)).alias("record")))
        rejected = rej if rejected is None else rejected.unionByName(rej)
    return Warehouse(**loaded, unique_keys=clean.unique_keys), rejected


def lenient_warehouse(clean: CleanTables) -> Warehouse:
    """Just the loadable rows of each cleaned table (the rejected rows are not planned at all)."""
    loaded = {}
    for table, df in clean.as_dict().items():
        cols = [f.name for f in CLEAN_SCHEMAS[table].fields]
        loaded[table] = (classify_rows(df, table, table in clean.unique_keys)
                         .filter(F.col("reason").isNull()).select(cols))
    return Warehouse(**loaded, unique_keys=clean.unique_keys)


def build_warehouse(raw: RawTables, as_of: dt.datetime | Column = DEFAULT_AS_OF, in_place: bool = False) -> Warehouse:
    """Raw feeds to warehouse tables in one plan: clean (see there for ``in_place``), then the lenient load."""
    return lenient_warehouse(clean_tables(raw, as_of, in_place))


def load_counts(clean: CleanTables) -> DataFrame:
    """Per table, rows loaded and rows rejected by the lenient load."""
    out = None
    for table, df in clean.as_dict().items():
        part = (classify_rows(df, table, table in clean.unique_keys)
                .agg(F.count_if(F.col("reason").isNull()).alias("loaded_rows"),
                     F.count_if(F.col("reason").isNotNull()).alias("rejected_rows"))
                .select(F.lit(table).alias("table"),
                        F.col("loaded_rows").cast("bigint"), F.col("rejected_rows").cast("bigint")))
        out = part if out is None else out.unionByName(part)
    return out


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """``table, row_count`` for each named table."""
    out = None
    for name, df in tables.items():
        part = df.agg(F.count("*").cast("bigint").alias("row_count")).select(F.lit(name).alias("table"),
                                                                              "row_count")
        out = part if out is None else out.unionByName(part)
    return out
