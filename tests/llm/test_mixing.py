"""Poisson replication: exact inverse, target shares, odd rows."""

from __future__ import annotations

import math
from collections import Counter

from pyspark.sql import functions as F

from shoplake.llm.mixing import mix_sources, poisson_count

SCHEMA = "doc_id long, text string, source string, _rate string, row string"


def inverse(rate, uniform):
    k, p = 0, math.exp(-rate)
    below = p
    while below <= uniform:
        k += 1
        p *= rate / k
        below += p
    return k


def test_count_inverts_the_distribution(spark):
    rows = [(rate, u) for rate in (0.01, 0.5, 1.0, 7.3, 80.0) for u in (0.0, 0.1, 0.5, 0.9, 0.999999)]
    df = spark.createDataFrame(rows, "rate double, u double")
    for r in df.withColumn("k", poisson_count(F.col("rate"), F.col("u"))).collect():
        assert r.k == inverse(r.rate, r.u), r
    big = spark.createDataFrame([(5000.0, 0.5), (0.0, 0.5)], "rate double, u double")
    assert [r[0] for r in big.select(poisson_count(F.col("rate"), F.col("u"))).collect()] == [5000, 0]


def test_sources_reach_their_target_shares(spark):
    rows = [(i, f"t{i}", "big" if i % 4 else "small", "x", "y") for i in range(20_000)]
    docs = spark.createDataFrame(rows, SCHEMA)
    mixed = mix_sources(docs, {"big": 1.0, "small": 1.0})
    assert mixed.columns == docs.columns
    got = [r.source for r in mixed.select("source").collect()]
    counts = Counter(got)
    assert abs(counts["big"] - 10_000) < 400 and abs(counts["small"] - 10_000) < 400
    assert Counter(mix_sources(docs, {"big": 1.0}).select("source").toPandas()["source"]).keys() == {"big"}
    first = [r.doc_id for r in mixed.limit(500).collect()]
    assert first != sorted(first)
    assert sorted(first) == sorted(r.doc_id for r in mix_sources(docs, {"big": 1.0, "small": 1.0}).limit(500).collect())


def test_odd_rows(spark):
    odd = [(None, None, None, None, None)] * 3 + [(1, "", "a", None, None)] * 2
    mixed = mix_sources(spark.createDataFrame(odd, SCHEMA), total_rows=500.0)
    assert {r.source for r in mixed.collect()} == {None, "a"}
    assert mix_sources(spark.createDataFrame([], SCHEMA)).count() == 0
