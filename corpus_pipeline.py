"""Prepare a training corpus from raw documents, stage by stage.

Every stage takes ``(spark, docs, data_dir)`` and returns documents with the
same columns. Its result is written as Parquet and read back as the next
stage's input, so a stopped run loses one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.decontamination import contaminated, find_benchmark_items
from shoplake.llm.frames import read_table, stored
from shoplake.llm.mixing import mix_sources
from shoplake.llm.near_duplicates import keep_one_of_each_group
from shoplake.llm.ordinal import select_by_grade
from shoplake.llm.private_data import redact_private_data


def select_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the grade model rejects as poor or toxic."""
    return select_by_grade(docs, read_table(spark, data_dir, "labels")).where("kept").select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return keep_one_of_each_group(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which benchmark passages make up a twentieth or more."""
    found = find_benchmark_items(docs, read_table(spark, data_dir, "benchmark"))
    return found.where(~contaminated(F.col("n_hit"), F.col("n_words"))).select("row.*")


def redact(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind and count the characters anew."""
    return redact_private_data(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Replicate documents to temper the sources' shares, and shuffle them."""
    return mix_sources(docs)


STAGES = [
    ("quality", select_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("private_data", redact),
    ("mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages in order, over the documents under ``data_dir``."""
    docs = read_table(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir))
    return docs
