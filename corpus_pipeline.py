"""From raw documents to token files, in five stages.

Each stage gets what its predecessor kept and returns documents with the
columns of the first table; the last returns the index of the written tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskwise.llm import decontaminate, mixing, quality_classifier, similar_sets
from riskwise.llm.common import read, written
from riskwise.llm.queries import indexed_tokens


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality_classifier.train(docs, read(spark, data_dir, "labels"))
    return quality_classifier.score_documents(docs, model).filter(F.col("score") >= 0.5).select(docs.columns)


def different_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return similar_sets.one_of_each(docs)


def uncontaminated_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without benchmark passages of weight."""
    return decontaminate.clean_documents(docs, read(spark, data_dir, "benchmark"))


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn for a flatter mix of sources and languages."""
    return mixing.mix(docs).filter("sampled").select(docs.columns)


def token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Index of the token files written from the documents."""
    return indexed_tokens(spark, docs)


STAGES = [
    ("quality classifier", good_documents),
    ("n-gram Jaccard join", different_documents),
    ("benchmark decontamination", uncontaminated_documents),
    ("mixing sources to target weights", mixed_documents),
    ("token-ID / binary output", token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``data_dir``."""
    docs = read(spark, data_dir, "documents")
    for _, stage in STAGES:
        docs = written(stage(spark, docs, data_dir))
    return docs
