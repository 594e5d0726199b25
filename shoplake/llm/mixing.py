"""Mix sources to target weights by Poisson replication.

Each source gets a repetition rate: the rows it should contribute over the
rows it has. Every document draws its number of copies from a Poisson
distribution with that mean, by inverting the distribution at a uniform value
hashed from the document, so a rerun gives the same copies. The copies are
then dealt out and ordered by hash, which shuffles them globally. Everything
runs on built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.frames import broadcast_if_small


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, default_weight: float = 0.0,
                 temperature: float = 0.7, total_rows: float | None = None,
                 source_col: str = "source") -> DataFrame:
    """(source, rate): the mean number of copies of a document of each source.

    With ``weights`` a source gets its weight's share of ``total_rows`` and
    sources not named get ``default_weight``. Without, the weight is the
    source's row count to the power ``temperature``, which lifts small sources.
    ``total_rows`` defaults to the rows of ``docs``. Rows without a source form
    a source of their own.
    """
    sizes = docs.groupBy(F.col(source_col).alias("_source")).agg(F.count("*").cast("double").alias("_rows"))
    if weights is None:
        weight = F.pow("_rows", F.lit(temperature))
    else:
        weight = F.lit(float(default_weight))
        for name, value in weights.items():
            weight = F.when(F.col("_source") == name, float(value)).otherwise(weight)
    sizes = broadcast_if_small(sizes.withColumn("_weight", weight))
    rows, weight_sum = sizes.agg(F.sum("_rows"), F.sum("_weight")).first()
    if not weight_sum:
        return sizes.select("_source", F.lit(0.0).alias("_rate"))
    total = rows if total_rows is None else total_rows
    return sizes.select("_source", (F.col("_weight") / weight_sum * total / F.col("_rows")).alias("_rate"))


def poisson_count(rate: Column, uniform: Column) -> Column:
    """The smallest k whose cumulative Poisson probability exceeds ``uniform``.

    Probabilities are carried as logarithms, so large rates do not underflow.
    The search ends far in the tail, beyond any value a double can name.
    """
    last = F.ceil(rate + 12 * F.sqrt(rate) + 30).cast("int")
    start = F.struct((-rate).alias("log_p"), F.lit(0.0).alias("below"), F.lit(0).alias("k"))

    def step(acc: Column, k: Column) -> Column:
        below = acc["below"] + F.exp(acc["log_p"])
        return F.struct((acc["log_p"] + F.log(rate / (k + 1))).alias("log_p"), below.alias("below"),
                        (acc["k"] + (below <= uniform).cast("int")).alias("k"))

    return F.when(rate > 0, F.aggregate(F.sequence(F.lit(0), last), start, step, lambda a: a["k"])).otherwise(0)


def mix_sources(docs: DataFrame, weights: dict[str, float] | None = None, default_weight: float = 0.0,
                temperature: float = 0.7, total_rows: float | None = None, seed: int = 17,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mixed and globally shuffled documents, with the columns of ``docs``.

    Expected rows per source follow the target weights (see ``source_rates``).
    Rows equal in id and text draw the same number of copies. Null ids and
    texts are hashed like any value; an empty table stays empty.
    """
    rates = source_rates(docs, weights, default_weight, temperature, total_rows, source_col)
    drawn = docs.select(F.struct("*").alias("row"), F.col(source_col).alias("source"),
                        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("draw"))
    uniform = F.shiftrightunsigned("draw", 11) * F.lit(2.0 ** -53)
    copies = drawn.join(rates, F.col("source").eqNullSafe(F.col("_source")), "left").select(
        "row", "draw", F.posexplode(F.array_repeat(F.lit(0), poisson_count(F.col("_rate"), uniform))).alias("copy", "zero"))
    return (copies.select("row", F.xxhash64(F.lit(seed + 1), "draw", "copy").alias("place"))
            .repartition("place").sortWithinPartitions("place").select("row.*"))
