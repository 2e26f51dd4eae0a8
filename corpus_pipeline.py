"""From raw documents to packed training sequences.

Each stage takes the documents that the stage before it kept and returns those
that go on; the last one returns the pieces of the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from badgelog.llm import mixing, near_dedup, packing, personal_data, quality_model
from badgelog.llm.store import saved
from badgelog.sources.tables import table_path


def good_quality(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Drop documents that a classifier, learned from the labelled ones, rejects."""
    return quality_model.good_documents(docs, spark.read.parquet(table_path(location, "labels")))


def one_of_each(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.without_duplicates(docs)


def without_personal_data(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Replace personal identifiers by their kinds."""
    return personal_data.redact_documents(docs)


def mixed(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Take words from each source in proportion to its weight."""
    return mixing.mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, location: str) -> DataFrame:
    """Token ids of all documents and their places in training sequences."""
    return packing.pack_documents(docs, with_ids=True)


STAGES = [
    ("good_quality", good_quality),
    ("one_of_each", one_of_each),
    ("without_personal_data", without_personal_data),
    ("mixed", mixed),
    ("packed", packed),
]


def run(spark: SparkSession, location: str) -> DataFrame:
    """All stages over the documents at ``location``; each stage's result is stored and read again."""
    docs = spark.read.parquet(table_path(location, "documents"))
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, location), name)
    return docs
