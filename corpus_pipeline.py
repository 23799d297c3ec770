"""Clean a text corpus in five stages: quality, near duplicates, benchmark passages, personal
data, and finally sampled SentencePiece ids. Each stage works on all that the one before kept."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starmetrics.llm.decontamination import remove_passages
from starmetrics.llm.near_duplicates import keep_one_of_each_group
from starmetrics.llm.personal_data import redact_documents
from starmetrics.llm.piece_sampling import sampled_pieces
from starmetrics.llm.quality_rules import keep_good_documents
from starmetrics.llm.staging import Staged
from starmetrics.sources.tables import read_table


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules reject go."""
    return keep_good_documents(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates stays."""
    return keep_one_of_each_group(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Passages of benchmark items are cut out of the texts."""
    return remove_passages(docs, read_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Personal data is replaced by its kind."""
    return redact_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each text becomes the ids of sampled segmentations."""
    return sampled_pieces(docs)


STAGES = [
    ("quality rules", quality_rules),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontaminate),
    ("personal data", redact),
    ("piece ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages in turn over ``documents``; each result is written and read again."""
    staged = Staged(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = staged.save(stage(spark, docs, sf_dir), str(number))
    return docs
