"""Ready-to-run jobs over the corpus tables, each taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.llm.decontamination import contamination_report
from shoplake.llm.frames import read_table
from shoplake.llm.host_rules import apply_host_rules
from shoplake.llm.lexical_search import rank_documents
from shoplake.llm.mixing import mix_sources
from shoplake.llm.near_duplicates import near_duplicate_components
from shoplake.llm.odd_sketches import similar_document_groups
from shoplake.llm.ordinal import select_by_grade
from shoplake.llm.ppm import score_documents
from shoplake.llm.private_data import private_data_report
from shoplake.llm.suffix_dedup import passage_report
from shoplake.llm.token_alignment import alignment_report
from shoplake.llm.warc import archive_round_trip


def host_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdicts of all documents, with verdicts per source."""
    return apply_host_rules(read_table(spark, data_dir, "documents"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents replicated to temper the sources' shares, in shuffled order."""
    return mix_sources(read_table(spark, data_dir, "documents"))


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page as it comes back from the WARC archives that it was written to."""
    return archive_round_trip(spark, read_table(spark, data_dir, "pages"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word baseline and byte-model score of all documents."""
    return score_documents(read_table(spark, data_dir, "documents"))


def graded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expected quality grade and selection verdict of all documents."""
    graded = select_by_grade(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"), ["doc_id"])
    tails = [F.col("at_least")[j].alias(f"p_grade_{j + 1}_up") for j in range(2)]
    return graded.select("row.doc_id", "expected_grade", *tails, "kept")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages found in all documents."""
    return contamination_report(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicate_components(read_table(spark, data_dir, "documents"))


def repeated_passages_removed(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without passages of earlier documents."""
    return passage_report(read_table(spark, data_dir, "documents"))


def private_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in all documents."""
    return private_data_report(read_table(spark, data_dir, "documents"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents for every benchmark item."""
    return rank_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the tokens of two public vocabularies line up in all documents."""
    return alignment_report(read_table(spark, data_dir, "documents"))


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of every document by two-word shingles, and which document stands for it."""
    return similar_document_groups(read_table(spark, data_dir, "documents"))
