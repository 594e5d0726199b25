"""Distributed positions, ranks and buckets equal Spark's single-task window functions."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from shoplake.operators import ranking
from shoplake.operators.ranking import ntile, ntile_bucket, positions, rank_by_value


def _frame(spark, n, groups, seed):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        g = None if rng.random() < 0.05 else (0 if rng.random() < 0.4 else rng.randrange(groups))
        v = None if rng.random() < 0.05 else rng.choice([rng.randrange(5), rng.randrange(1000)])
        rows.append((i, g, v))
    return spark.createDataFrame(rows, "id long, g int, v long")


@pytest.mark.parametrize("parts", [1, 3, 8])
def test_grouped_positions_equal_row_number(spark, parts):
    df = _frame(spark, 600, 7, 1)
    order = [F.col("v").asc_nulls_first(), F.col("id").asc()]
    got = positions(df, order, ["g"], name="pos", num_partitions=parts)
    native = df.withColumn("want", F.row_number().over(Window.partitionBy("g").orderBy(*order)))
    joined = got.join(native, "id")
    assert joined.filter(F.col("pos") != F.col("want")).count() == 0
    assert got.count() == 600


def test_global_ntile_equals_native(spark):
    for n in (1, 2, 4, 5, 7, 23, 101):
        df = _frame(spark, n, 1, n)
        order = [F.col("v").desc_nulls_last(), F.col("id").asc()]
        got = ntile(df, order, 5, "b")
        native = df.withColumn("want", F.ntile(5).over(Window.orderBy(*order)))
        assert got.join(native, "id").filter(F.col("b") != F.col("want")).count() == 0


@pytest.mark.parametrize("dense", [False, True])
def test_rank_by_value_equals_native(spark, dense):
    df = _frame(spark, 500, 4, 7)
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    fn = F.dense_rank() if dense else F.rank()
    native = df.withColumn("want", fn.over(w))
    got = rank_by_value(df, "v", "r", descending=True, partition_by=["g"], dense=dense)
    joined = got.join(native, "id")
    assert joined.count() == 500
    assert joined.filter(F.col("r") != F.col("want")).count() == 0


def test_ntile_bucket_matches_native_for_many_sizes(spark):
    rows = [(n, p) for n in range(1, 41) for p in range(1, n + 1)]
    df = spark.createDataFrame(rows, "n long, p long")
    for k in (4, 5):
        native = F.ntile(k).over(Window.partitionBy("n").orderBy("p"))
        bad = df.select(ntile_bucket(F.col("p"), F.col("n"), k).alias("b"), native.alias("w")).filter("b != w")
        assert bad.count() == 0


def test_rank_with_unique_key_equals_native(spark):
    df = _frame(spark, 500, 4, 11)
    w = Window.partitionBy("g").orderBy(F.col("v").desc_nulls_last())
    native = df.withColumn("want", F.rank().over(w))
    got = rank_by_value(df, "v", "r", descending=True, partition_by=["g"], unique_key=["id"])
    joined = got.join(native, "id")
    assert joined.count() == 500
    assert joined.filter(F.col("r") != F.col("want")).count() == 0


def test_edge_inputs(spark):
    empty = spark.createDataFrame([], "id long, g int, v long")
    order = [F.col("v").asc_nulls_first(), F.col("id")]
    assert positions(empty, order, ["g"], name="p").count() == 0
    assert ntile(empty, order, 5, "b").count() == 0
    assert rank_by_value(empty, "v", "r").count() == 0
    tiny = spark.createDataFrame([(1, 0, None), (2, 0, None), (3, 1, 7)], "id long, g int, v long")
    got = {r.id: r.p for r in positions(tiny, order, ["g"], name="p", num_partitions=16).collect()}
    assert got == {1: 1, 2: 2, 3: 1}
    ranks = {r.id: r.r for r in rank_by_value(tiny, "v", "r", partition_by=["g"]).collect()}
    assert ranks == {1: 1, 2: 1, 3: 1}
    buckets = {r.id: r.b for r in ntile(tiny, order, 5, "b").collect()}
    assert buckets == {1: 1, 2: 2, 3: 3}


@pytest.mark.parametrize("dense", [False, True])
@pytest.mark.parametrize("descending", [False, True])
def test_a_value_shared_by_most_rows_keeps_its_rank_over_partitions(spark, dense, descending):
    df = spark.range(900).select("id", F.when(F.col("id") % 10 < 7, 40).when(F.col("id") % 10 < 9, F.col("id") % 60).alias("v"))
    order = F.col("v").desc_nulls_last() if descending else F.col("v").asc_nulls_last()
    want = df.withColumn("want", (F.dense_rank() if dense else F.rank()).over(Window.orderBy(order)))
    got = rank_by_value(df, "v", "r", descending=descending, dense=dense)
    joined = got.join(want, "id")
    assert joined.count() == 900
    assert joined.filter(~F.col("r").eqNullSafe(F.col("want"))).count() == 0


def test_ranks_never_join_rows_by_value(spark, monkeypatch):
    monkeypatch.setattr(ranking, "reliable_checkpoint", lambda df: df)
    plan = rank_by_value(spark.range(9).withColumn("v", F.lit(1)), "v", "r")._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" not in plan and "BroadcastHashJoin" in plan
