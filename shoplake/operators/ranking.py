"""Exact ranks, row numbers and equal-count buckets without a single-task window.

A window with no ``partitionBy`` (or with a hot partition key) sorts all of
its rows in one task. These helpers give the same numbers with work spread
over the cluster:

1. range-partition the rows by (group, order) and materialise them in the
   reliable checkpoint folder, which fixes each row's partition;
2. number rows inside each (partition, group);
3. add, per (partition, group), the rows of the same group in earlier
   partitions. Only the first group of a partition can continue from an
   earlier one, so at most one offset per partition is non-zero; that small
   table (bounded by the partition count) is broadcast.

Ranks with gaps and dense ranks are numbered the same way; a value that
continues from an earlier partition keeps the rank it has there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.session import reliable_checkpoint

_PART = "_part"


def _partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _ranged(df: DataFrame, order_by: list[Column], groups: list[str], num_partitions: int | None = None) -> DataFrame:
    """``df`` range-partitioned by group and order, with its partition number, read from a checkpoint."""
    keys = [F.col(g).asc_nulls_first() for g in groups] + list(order_by)
    ranged = df.repartitionByRange(num_partitions or _partitions(df), *keys)
    return reliable_checkpoint(ranged.withColumn(_PART, F.spark_partition_id()))


def _join_offsets(local: DataFrame, parts: DataFrame, groups: list[str], columns: list[str]) -> DataFrame:
    """Adds ``columns`` of ``parts`` where a group continues from an earlier partition, else nulls.

    Only a partition's first group can continue, so the broadcast side has at
    most one row per partition.
    """
    offsets = parts.filter(F.col("_off") > 0).select(
        F.col(_PART).alias("_o_part"), *[F.col(g).alias(f"_o_{i}") for i, g in enumerate(groups)], *columns)
    cond = F.col(_PART) == F.col("_o_part")
    for i, g in enumerate(groups):
        cond = cond & F.col(g).eqNullSafe(F.col(f"_o_{i}"))
    return local.join(F.broadcast(offsets), cond, "left")


def positions(df: DataFrame, order_by: list[Column], partition_by: list[str] | None = None,
              weight: Column | None = None, name: str = "position",
              num_partitions: int | None = None, size_name: str | None = None,
              few_groups: bool = False) -> DataFrame:
    """Adds ``name``: 1-based running count (or running ``weight`` sum) in ``order_by`` order.

    ``order_by`` must be a total order within each group (append a unique key
    to break ties). With ``partition_by``, numbering restarts in each group.
    ``size_name`` also adds each group's total weight; with ``few_groups`` the
    caller states that the groups are few enough to broadcast, so that rows are
    not shuffled to a handful of keys. The input is
    evaluated once, into the checkpoint; everything returned reads from it.
    """
    groups = list(partition_by or [])
    w_col = F.lit(1).cast("bigint") if weight is None else weight
    ranged = _ranged(df.withColumn("_w", w_col), order_by, groups, num_partitions)

    local_w = (Window.partitionBy(_PART, *groups).orderBy(*order_by)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = ranged.withColumn("_local", F.sum("_w").over(local_w))

    per_part = ranged.groupBy(_PART, *groups).agg(F.sum("_w").alias("_cnt"))
    carry_w = (Window.partitionBy(*groups).orderBy(_PART)
               .rowsBetween(Window.unboundedPreceding, -1)) if groups else \
        Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    joined = _join_offsets(local, per_part.withColumn("_off", F.sum("_cnt").over(carry_w)), groups, ["_off"])
    out = joined.select(*df.columns, (F.coalesce(F.col("_off"), F.lit(0)) + F.col("_local"))
                        .cast("bigint").alias(name))
    if size_name is None:
        return out
    if not groups:
        total = per_part.agg(F.sum("_cnt").cast("bigint").alias(size_name))
        return out.crossJoin(F.broadcast(total))
    sizes = (per_part.groupBy(*groups).agg(F.sum("_cnt").cast("bigint").alias(size_name))
             .select(*[F.col(g).alias(f"_s_{i}") for i, g in enumerate(groups)], size_name))
    if few_groups:
        sizes = F.broadcast(sizes)
    cond = None
    for i, g in enumerate(groups):
        c = F.col(g).eqNullSafe(F.col(f"_s_{i}"))
        cond = c if cond is None else cond & c
    return out.join(sizes, cond, "left").select(*out.columns, size_name)


def ntile_bucket(position: Column, n: Column, buckets: int) -> Column:
    """The ``ntile(buckets)`` bucket of a 1-based position among ``n`` rows.

    With ``q = n div buckets`` and ``m = n mod buckets`` the first ``m``
    buckets hold ``q + 1`` rows and the rest ``q``.
    """
    q = F.floor(n / buckets).cast("bigint")
    m = (n - q * buckets).cast("bigint")
    big = m * (q + 1)
    return (F.when(position <= big, F.floor((position - 1) / (q + 1)) + 1)
            .otherwise(m + F.floor((position - 1 - big) / F.greatest(q, F.lit(1))) + 1)).cast("bigint")


def ntile(df: DataFrame, order_by: list[Column], buckets: int, name: str,
          partition_by: list[str] | None = None, few_groups: bool = False) -> DataFrame:
    """Adds ``name``: the equal-count bucket (1..buckets) of each row in ``order_by`` order."""
    pos = positions(df, order_by, partition_by, name="_pos", size_name="_n", few_groups=few_groups)
    return pos.withColumn(name, ntile_bucket(F.col("_pos"), F.col("_n"), buckets)).drop("_pos", "_n")


def rank_by_value(df: DataFrame, value: str, name: str, descending: bool = True,
                  partition_by: list[str] | None = None, dense: bool = False,
                  unique_key: list[str] | None = None) -> DataFrame:
    """Adds ``name``: rank of ``value`` within its group; nulls rank last and share a rank.

    ``dense=False`` gives ``rank`` (1 + rows with a better value, gaps
    follow ties); ``dense=True`` gives ``dense_rank`` (1 + distinct better
    values). Rows with equal values are spread by ``unique_key`` (else by a
    hash of the row), so a value that most rows share fills several
    partitions; each of them takes that value's rank from the first one.
    """
    groups = list(partition_by or [])
    order = F.col(value).desc_nulls_last() if descending else F.col(value).asc_nulls_last()
    spread = [F.col(k) for k in unique_key] if unique_key else [F.xxhash64(*df.columns)]
    ranged = _ranged(df, [order, *spread], groups)
    step = F.dense_rank() if dense else F.rank()
    local = ranged.withColumn("_local", step.over(Window.partitionBy(_PART, *groups).orderBy(order)))

    # One row per partition and group; _top is the local rank of the last value.
    parts = local.groupBy(_PART, *groups).agg(
        F.count("*").alias("_rows"), F.max("_local").alias("_top"),
        F.min_by(value, "_local").alias("_first"), F.max_by(value, "_local").alias("_last"))
    in_order = Window.partitionBy(*groups).orderBy(_PART)
    before = in_order.rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_continues", F.lag(_PART).over(in_order).isNotNull()
                             & F.lag("_last").over(in_order).eqNullSafe(F.col("_first")))
    if dense:
        shared = F.sum(F.col("_continues").cast("bigint")).over(
            in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        parts = parts.withColumn("_off", F.sum("_top").over(before) - shared).withColumn("_tied", F.lit(None).cast("bigint"))
    else:
        parts = parts.withColumn("_off", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        # The last value's rank, unless the whole partition continues an earlier value.
        last_rank = F.when(~(F.col("_continues") & (F.col("_top") == 1)), F.col("_off") + F.col("_top"))
        parts = (parts.withColumn("_last_rank", last_rank)
                 .withColumn("_tied", F.when(F.col("_continues"), F.last("_last_rank", ignorenulls=True).over(before))))
    joined = _join_offsets(local, parts, groups, ["_off", "_tied"])
    rank = F.when((F.col("_local") == 1) & F.col("_tied").isNotNull(), F.col("_tied")).otherwise(
        F.coalesce("_off", F.lit(0)) + F.col("_local"))
    return joined.select(*df.columns, rank.cast("bigint").alias(name))
