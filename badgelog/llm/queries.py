"""Corpus queries over the stored tables, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from badgelog.llm import (exact_dedup, html_text, license_scan, middle_filling, mixing, near_dedup, packing,
                          personal_data, quality_model, quality_rules, token_counts, tokenizer_alignment, vector_search)
from badgelog.session import scratch_dir
from badgelog.sources.tables import table_path


def _table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(location, name))


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Words that a weighted mix of all sources takes from each document."""
    return mixing.mix_sizes(_table(spark, location, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source")


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """Every document's pieces and their places in 1024-token training sequences."""
    return packing.pack_documents(_table(spark, location, "documents"))


def quality_rules_report(spark: SparkSession, location: str) -> DataFrame:
    """Word statistics of every document and whether the quality rules keep it."""
    return quality_rules.judged(_table(spark, location, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "class_distance", "word_distance")


def license_notices(spark: SparkSession, location: str) -> DataFrame:
    """License phrases and notices in every document."""
    return license_scan.scan(_table(spark, location, "documents"))


def personal_data_report(spark: SparkSession, location: str) -> DataFrame:
    """Plain and disguised personal identifiers in every document."""
    return personal_data.find_personal_data(_table(spark, location, "documents"))


def token_counts_after_edits(spark: SparkSession, location: str) -> DataFrame:
    """Tokens of every document before and after its repeated lines are removed."""
    return token_counts.counts_after(token_counts.token_trees(_table(spark, location, "documents")))


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """The 10 nearest vectors found for every hundredth vector."""
    vectors = _table(spark, location, "embeddings")
    return vector_search.nearest(vectors, vectors.where(F.col("vec_id") % 100 == 0))


def page_texts(spark: SparkSession, location: str) -> DataFrame:
    """The visible text of every web page."""
    return html_text.page_texts(_table(spark, location, "pages"))


def near_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """The class of near duplicates of every document."""
    return near_dedup.duplicate_classes(_table(spark, location, "documents"))


def quality_scores(spark: SparkSession, location: str) -> DataFrame:
    """A learned quality score for every document."""
    return quality_model.score_documents(_table(spark, location, "documents"), _table(spark, location, "labels"))


def exact_duplicates(spark: SparkSession, location: str) -> DataFrame:
    """The row that stays for the text of every document, after all of them have streamed in."""
    out = scratch_dir(spark, "exact-duplicates")
    exact_dedup.run_dedup_stream(spark, location, out)
    return exact_dedup.duplicates(spark, location, out).withColumnRenamed("digest", "text_sha256")


def tokenizer_alignment_report(spark: SparkSession, location: str) -> DataFrame:
    """How the tokens of two tokenizers cover every document."""
    return tokenizer_alignment.alignment_counts(_table(spark, location, "documents"))


def middle_filling_report(spark: SparkSession, location: str) -> DataFrame:
    """Every document rearranged for fill-in-the-middle training, and restored, as digests."""
    outputs = middle_filling.rearranged(_table(spark, location, "documents"))
    return middle_filling.restored(outputs.withColumn("output_sha256", F.sha2("output", 256))).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256",
        F.sha2("restored", 256).alias("restored_sha256"))
