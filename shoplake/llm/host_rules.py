"""Document quality rules with verdicts per host.

Each document gets word, symbol and repetition counts and a pass or fail. The
failures are then aggregated by host. Small hosts have noisy failure rates, so
each rate is shrunk towards the mean of all hosts with a beta prior fitted to
the data, and documents of hosts whose shrunk rate is too high are dropped as
well. Everything runs on built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.llm.frames import broadcast_if_small, let
from shoplake.session import reliable_checkpoint

SPACE = r"[\x20\x09-\x0D]+"
NOT_SYMBOL = "[^#*$%&|<>]+"


def words(text: Column) -> Column:
    """The words of ``text``: runs of anything but ASCII white space."""
    return F.filter(F.split(text, SPACE), lambda w: w != "")


def repeated_window_words(word_list: Column, size: int = 5) -> Column:
    """Number of words inside a window of ``size`` words that occurs twice or more.

    Windows are compared by 64-bit hash and sorted together with their
    positions, so the cost per document is n log n.
    """
    def covered(windows: Column) -> Column:
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        repeated = let(placed, lambda s: F.filter(s, lambda p, j: F.coalesce(
            p["h"] == F.get(s, j - 1)["h"], F.lit(False)) | F.coalesce(
            p["h"] == F.get(s, j + 1)["h"], F.lit(False))))
        starts = F.sort_array(F.transform(repeated, lambda p: p["i"]))
        steps = let(starts, lambda s: F.transform(s, lambda p, j: F.least(
            F.lit(size), F.coalesce(F.get(s, j + 1) - p, F.lit(size)))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda a, x: a + x)

    def windows_of(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(hashes) - size),
                           lambda i: F.xxhash64(*[F.get(hashes, i + k) for k in range(size)]))

    def count(hashes: Column) -> Column:
        return let(windows_of(hashes), lambda g: F.when(
            F.size(F.array_distinct(g)) < F.size(g), covered(g)).otherwise(F.lit(0).cast("long")))

    return let(F.transform(word_list, lambda w: F.xxhash64(w)), lambda h: F.when(
        F.size(h) > size, count(h)).otherwise(F.lit(0).cast("long")))


def document_counts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    host_col: str = "source") -> DataFrame:
    """Rule inputs and the document's own verdict: one narrow row per input row.

    A null text counts as empty, which fails the minimum length.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    word_list = F.col("_words")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counted = docs.select(
        F.col(id_col), F.col(host_col).alias("host"), words(text).alias("_words"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, NOT_SYMBOL, "")).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    ).select(
        id_col, "host", F.size(word_list).cast("long").alias("n_words"), "word_chars", "n_symbols",
        "n_dup_lines", repeated_window_words(word_list).alias("n_repeat_words"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counted.withColumn("base_failed", failed)


def beta_prior(hosts: DataFrame) -> tuple[float, float]:
    """(mean, strength) of the beta prior that fits the hosts' failure counts by moments.

    ``hosts`` has ``n`` documents and ``failed`` of them per row. The strength
    is the prior's weight in documents. Hosts that do not differ more than
    chance allows get a strength of all documents, which pulls every rate to
    the mean.
    """
    n, failed = F.col("n").cast("double"), F.col("failed").cast("double")
    docs, fails, squares, sizes, k = hosts.agg(
        F.sum(n), F.sum(failed), F.sum(failed * failed / n), F.sum(n * n), F.count("*")).first()
    if not docs:
        return 0.0, 1.0
    mean = fails / docs
    chance = mean * (1 - mean)
    spread = docs - sizes / docs
    if chance == 0 or k < 2 or spread <= 0:
        return mean, 1.0
    between = (squares - fails * fails / docs - chance * (k - 1)) / spread
    strength = chance / between - 1 if between > 0 else docs
    return mean, min(max(strength, 1.0), docs)


def apply_host_rules(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     host_col: str = "source", max_failure_rate: float = 0.8) -> DataFrame:
    """Counts, own verdict, host verdict and final ``kept`` flag for every document.

    A document is kept when it passes its own rules and its host's shrunk
    failure rate is at most ``max_failure_rate``. Documents without a host have
    no host verdict. Repeated rows are judged and counted one by one; an empty
    table gives an empty result; other columns of ``docs`` are ignored.
    """
    counts = reliable_checkpoint(document_counts(docs, id_col, text_col, host_col))
    hosts = counts.where(F.col("host").isNotNull()).groupBy("host").agg(
        F.count("*").alias("n"), F.sum(F.col("base_failed").cast("long")).alias("failed"))
    hosts = reliable_checkpoint(hosts)
    mean, strength = beta_prior(hosts)
    rate = (F.col("failed") + mean * strength) / (F.col("n") + strength)
    verdicts = broadcast_if_small(hosts.select("host", rate.alias("host_failure_rate")))
    blocked = F.coalesce(F.col("host_failure_rate") > max_failure_rate, F.lit(False))
    return counts.join(verdicts, "host", "left").select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", (~F.col("base_failed") & ~blocked).alias("kept"), "host", "host_failure_rate")
