"""Grade documents with an ordinal cumulative-link regression.

Ratings are ordered grades 0, 1, 2, ... One set of weights over hashed text
features gives every document a score; ordered thresholds cut the scores into
grades, so P(grade <= j) = sigmoid(threshold_j - score). The model yields an
expected grade and the probability of reaching each grade, which selection can
use with any cut. It is fitted on a bounded, documented sample of the rated
documents and applied to all.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.arrow_text import annotate_texts, hash_words
from shoplake.llm.decontamination import words_of

FEATURE_BITS = 18
# Rated documents used for fitting; their features go to the driver.
MAX_TRAINING_ROWS = 20_000
# Features are used whose documents' mean grade lies this many standard errors off the overall mean.
MIN_DEVIATION = 3.0
EPOCHS = 12
BATCH = 64
RATE = 0.15
DECAY = 2e-5

# Keeps ASCII punctuation and blanks everything else.
SYMBOL_BYTES = bytes(b if 32 < b < 127 and not chr(b).isalnum() else 32 for b in range(256))


def text_features(text: bytes) -> np.ndarray:
    """Distinct hashed features of a text.

    These are its words, their first four bytes, its runs of punctuation, and
    levels of length, repetition, capitals and symbols.
    """
    words, symbols = words_of(text), text.translate(SYMBOL_BYTES).split()
    distinct, lines = set(words), text.split(b"\n")
    n = max(len(words), 1)
    levels = [("length", min(n, 1 << 20).bit_length()), ("distinct", 10 * len(distinct) // n),
              ("lines", 10 * len(set(lines)) // len(lines)), ("symbols", min(10 * len(symbols) // n, 20)),
              ("upper", 10 * sum(map(bytes.isupper, text.split())) // n)]
    tokens = distinct | {b"\2" + w[:4] for w in distinct} | {b"\0" + s for s in symbols} | {f"\1{name}{level}".encode() for name, level in levels}
    return np.unique(hash_words(list(tokens)) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


@dataclass
class GradeModel:
    """Weights over hashed features and the ordered thresholds between grades."""

    weights: np.ndarray
    thresholds: np.ndarray

    def score(self, features: np.ndarray) -> float:
        return float(self.weights[features].sum())

    def tail_probabilities(self, scores: np.ndarray) -> np.ndarray:
        """P(grade >= j) for j from 1, one row per score."""
        return _sigmoid(np.asarray(scores)[:, None] - self.thresholds[None, :])


def _telling_features(features: list[np.ndarray], grades: np.ndarray) -> np.ndarray:
    """Which features go with higher or lower grades beyond chance; the others would only fit noise."""
    count, total = np.zeros(1 << FEATURE_BITS, np.int64), np.zeros(1 << FEATURE_BITS)
    # Text by text, as one array of all features would take many times their own memory.
    for distinct, grade in zip(features, grades, strict=True):
        count[distinct] += 1
        total[distinct] += grade
    spread = (grades.std() if len(grades) else 0) + 1e-9
    return np.abs(total - count * grades.mean() if len(grades) else total) > MIN_DEVIATION * spread * np.sqrt(count)


def fit_grades(features: list[np.ndarray], grades: np.ndarray, n_grades: int, seed: int = 5) -> GradeModel:
    """Maximise the ordinal likelihood with AdaGrad steps over small batches.

    Without rows every grade is as likely as any other.
    """
    even = np.arange(1, n_grades) / n_grades
    counts = np.bincount(grades, minlength=n_grades) + 0.5
    below = np.cumsum(counts)[:-1] / counts.sum() if len(grades) else even
    theta = np.log(below / (1 - below))
    weights, sums = np.zeros(1 << FEATURE_BITS), np.ones(1 << FEATURE_BITS)
    theta_sums = np.full(n_grades - 1, 1e-6)
    telling = _telling_features(features, grades)
    features = [x[telling[x]] for x in features]
    rng = np.random.default_rng(seed)
    for _ in range(EPOCHS):
        order = rng.permutation(len(features))
        for at in range(0, len(order), BATCH):
            rows = order[at:at + BATCH]
            sizes = np.array([len(features[i]) for i in rows])
            flat, owner = np.concatenate([features[i] for i in rows]), np.repeat(np.arange(len(rows)), sizes)
            score = np.bincount(owner, weights[flat], len(rows))
            edges = np.concatenate([[-np.inf], theta, [np.inf]])
            y = grades[rows]
            high, low = _sigmoid(edges[y + 1] - score), _sigmoid(edges[y] - score)
            high[y == n_grades - 1], low[y == 0] = 1, 0
            likely = np.maximum(high - low, 1e-9)
            used, place = np.unique(flat, return_inverse=True)
            step = np.bincount(place, (high + low - 1)[owner]) - DECAY * len(rows) * weights[used]
            sums[used] += step * step
            weights[used] += RATE * step / np.sqrt(sums[used])
            up = np.bincount(y, high * (1 - high) / likely, n_grades)[:-1]
            down = np.bincount(y, low * (1 - low) / likely, n_grades)[1:]
            theta_sums += (up - down) ** 2
            theta = np.maximum.accumulate(theta + RATE * (up - down) / np.sqrt(theta_sums))
    return GradeModel(weights, theta)


def train_grade_model(docs: DataFrame, ratings: DataFrame, n_grades: int, id_col: str = "doc_id",
                      text_col: str = "text", max_rows: int = MAX_TRAINING_ROWS) -> GradeModel:
    """Fit on up to ``max_rows`` rated documents, chosen by hash of their id.

    ``ratings`` has (id, grade). Documents rated more than once take their
    lowest grade; ratings without an id or grade are ignored.
    """
    chosen = ratings.select(F.col(id_col).alias("rated"), F.col("grade").cast("int").alias("grade")).dropna().groupBy(
        "rated").agg(F.min("grade").alias("grade")).orderBy(F.xxhash64("rated"), "rated").limit(max_rows)
    texts = docs.select(F.col(id_col).alias("rated"), F.col(text_col).alias("text")).join(
        F.broadcast(chosen), "rated").select("grade", "text")

    def compute(group: list[bytes]) -> pa.StructArray:
        return pa.StructArray.from_arrays(
            [pa.array([text_features(t).tobytes() for t in group], pa.binary())], names=["features"])

    table = annotate_texts(texts, "text", ["grade"], "features binary", compute).select(
        "result.features", "row.grade").toArrow()
    rows = sorted(zip(*(column.to_pylist() for column in table.columns), strict=True))
    return fit_grades([np.frombuffer(features, np.int32) for features, _ in rows],
                      np.array([grade for _, grade in rows], np.int64), n_grades)


def grade_documents(docs: DataFrame, model: GradeModel, keep: list[str] | None = None,
                    text_col: str = "text") -> DataFrame:
    """(row, expected_grade, at_least) for every document.

    ``row`` holds the kept columns (all by default), ``at_least[j]`` is the
    probability of grade j + 1 or more. Null texts are graded as empty ones.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def compute(group: list[bytes]) -> pa.StructArray:
        tails = shared.value.tail_probabilities(np.array([shared.value.score(text_features(t)) for t in group]))
        return pa.StructArray.from_arrays(
            [pa.array(tails.sum(axis=1)), pa.array(tails.tolist(), pa.list_(pa.float64()))],
            names=["expected_grade", "at_least"])

    return annotate_texts(docs, text_col, keep, "expected_grade double, at_least array<double>", compute).select(
        "row", "result.*")


def combined_ratings(labels: DataFrame) -> DataFrame:
    """Grades 0 to 2 from the labels: a point for good quality and one for not being toxic."""
    return labels.select("doc_id", (F.col("quality") + 1 - F.col("toxic")).alias("grade"))


def select_by_grade(docs: DataFrame, labels: DataFrame, keep: list[str] | None = None,
                    min_probability: float = 0.5) -> DataFrame:
    """Grade all documents; ``kept`` marks those that more likely than not have both points."""
    model = train_grade_model(docs, combined_ratings(labels), n_grades=3)
    return grade_documents(docs, model, keep).withColumn("kept", F.col("at_least")[1] >= min_probability)
