"""Each operator applied to the documents or pages under one folder.

All functions take a session and the folder, and return one row per document
or page unless they say otherwise.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ranking import ensure_checkpoint_dir
from ..sources.io import run_folder
from . import (
    backoff_lm, decontamination, importance_sampling, language_id, minhash_dedup, ngram_join, quality_rules,
    sentencepiece_codec, sharding, substring_dedup, warc,
)


def _fold(count: int) -> Column:
    """A document's fold by its id, for hold-out tests."""
    return F.crc32(F.col("doc_id").cast("string")) % count


def _documents(spark: SparkSession, root: str) -> DataFrame:
    ensure_checkpoint_dir(spark)
    return spark.read.parquet(f"{root}/documents.parquet")


def tokenizer_model(path: str | None = None) -> bytes:
    """A SentencePiece model file; by default the one in the folder TOKENIZER_DIR names."""
    return Path(path or Path(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")).read_bytes()


def benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Where documents hold benchmark items, with up to a tenth of edits; one row per find."""
    return decontamination.contaminated(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-probabilities by a model that a seventh of the documents is held out from."""
    docs = _documents(spark, root).select("doc_id", "text", (_fold(7) != 2).alias("learn"))
    return backoff_lm.scored(docs, "learn").select(
        "doc_id", (~F.col("learn")).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages written as WARC records without repeated payloads, as read back."""
    ensure_checkpoint_dir(spark)
    path = run_folder(spark, "archives")
    warc.write_archives(spark.read.parquet(f"{root}/pages.parquet"), path, "2024-01-01T00:00:00Z")
    return warc.read_archives(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def token_ids(spark: SparkSession, root: str) -> DataFrame:
    """Each document's SentencePiece ids, and whether they decode to its very text."""
    docs = _documents(spark, root).select("doc_id", "text")
    return sentencepiece_codec.encoded(docs, tokenizer_model()).withColumn("n_tokens", F.size("token_ids"))


def byte_shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards of nearly equal bytes, equal texts together."""
    rows, _ = sharding.assigned(_documents(spark, root), 8)
    return rows.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts of each text, whether it fails the base limits, and the verdict of all rules."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return quality_rules.judged(_documents(spark, root).select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"),
        (F.col("kept") & ~failed).alias("kept"), "failed")


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Documents that share passages, each with the document that keeps them; one row per such pair."""
    found = substring_dedup.repeated_paragraphs(_documents(spark, root))
    return found.groupBy("doc_id", "original_id").agg(
        F.count("*").alias("n_paragraphs"), F.min("start").alias("first_word"),
        (F.max("start") + substring_dedup.PARAGRAPH - 1).alias("last_word")).withColumn(
        "removed", F.col("doc_id") != F.col("original_id"))


def similar_documents(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents with a Jaccard similarity of 0.9 on 3-word shingles."""
    return ngram_join.linked_documents(_documents(spark, root), k=3, num=9, den=10)


def predicted_languages(spark: SparkSession, root: str) -> DataFrame:
    """Languages by a network that a third of the documents is held out from."""
    docs = _documents(spark, root)
    net = language_id.train(docs.where(_fold(3) != 1))
    return language_id.identify(docs.select("doc_id", (_fold(3) == 1).alias("held_out"), "text"), net, keep_text=False)


def resampled_documents(spark: SparkSession, root: str) -> DataFrame:
    """A twentieth of the documents, drawn towards the wording of the benchmark; the others have no rank."""
    return importance_sampling.resampled(_documents(spark, root), spark.read.parquet(f"{root}/benchmark.parquet")).select(
        "doc_id", "n_features", "weight", "score", "rank")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents with a Jaccard similarity of 0.85 on 5-word shingles, and which one to keep."""
    return minhash_dedup.near_duplicates(_documents(spark, root), num=85, den=100)
