"""Ad hoc SQL over the warehouse tables, under their own names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoplake.plans.warehouse import Warehouse


def register_views(wh: Warehouse, prefix: str = "") -> list[str]:
    """Expose the four warehouse tables as temporary views; returns the view names."""
    names = []
    for table, df in wh.as_dict().items():
        df.createOrReplaceTempView(prefix + table)
        names.append(prefix + table)
    return names


def run_sql(spark: SparkSession, wh: Warehouse, statements: str | list[str]) -> DataFrame:
    """Run the caller's statements against the warehouse views; returns the last result.

    ``statements`` is one statement or a list of them; each is handed to
    Spark SQL as written, so Catalyst plans it like any other query.
    """
    register_views(wh)
    items = [statements] if isinstance(statements, str) else list(statements)
    if not items:
        raise ValueError("no SQL statement given")
    result = None
    for sql in items:
        result = spark.sql(sql)
    return result
