"""The language-model data operators applied to whole tables, as ``query(spark, base_dir)``."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontaminate, language, mixing, quality, repeats, shards, simhash, tokens, toxicity
from starmart.sources.store import ensure_checkpoint_dir, shared_dir


def _documents(spark: SparkSession, base_dir: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir}/documents.parquet")


def word_count(text: Column) -> Column:
    """Words of a text: runs of characters other than space and the controls 0x09 to 0x0D; NULL has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document: 4-word shingles, up to 4 differing bits."""
    return simhash.near_duplicates(_documents(spark, base_dir), shingle=4, distance=4)


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Put every document into one of 16 contiguous shards of nearly equal byte size."""
    ensure_checkpoint_dir(spark)
    text = F.coalesce("text", F.lit(""))
    sizes = _documents(spark, base_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    ).checkpoint()
    placed = shards.balanced_shards(sizes, [F.col(c) for c in ("doc_id", "text_crc32", "size")], shards=16)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words taken from every document when sources weighing 5, 2, 1 in turn fill one and a half times all words."""
    docs = _documents(spark, base_dir).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixing.mix_sources(docs, weights=(5.0, 2.0, 1.0), share=1.5, most=2).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"), "source", "draws"
    )


def token_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all documents as token ids and list each document's ids as read back from the files."""
    return encoded(spark, _documents(spark, base_dir))


def encoded(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Token files of ``docs`` in a new shared folder, read back as one row per document."""
    path = f"{shared_dir(spark)}/tokens-{uuid.uuid4().hex}"
    tokens.write_tokens(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), path)
    return tokens.read_documents(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predict the language of every document from its text, by a network trained on the labelled ones."""
    docs = _documents(spark, base_dir)
    return language.identify_languages(docs, language.train(docs))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document, ranked by preference between labelled ones."""
    docs = _documents(spark, base_dir)
    return quality.score_quality(docs, quality.train_ranking(docs, spark.read.parquet(f"{base_dir}/labels.parquet")))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document from its nearest labelled examples, listed as evidence."""
    return toxicity.score_toxicity(_documents(spark, base_dir), spark.read.parquet(f"{base_dir}/labels.parquet"))


def repeated_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of every document that stand earlier in the corpus, with the documents that keep them."""
    return repeats.repeated_passages(_documents(spark, base_dir))


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that hold a copy of a benchmark item, edited or not, with the item and the alignment score."""
    return decontaminate.contaminated_passages(_documents(spark, base_dir), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
