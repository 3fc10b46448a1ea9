"""From raw documents to token files: filter, de-duplicate, decontaminate, mix and encode.

Each stage takes ``(spark, docs, base_dir)``, where ``docs`` is all that the
stage before it kept, and returns a DataFrame.  All but the last return the
columns of ``documents``.  ``run`` writes every stage's result as Parquet in
the session's shared folder and gives the next stage what it reads from there, so a stage never
repeats the work of an earlier one.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import decontaminate, mixing, quality, simhash
from starmart.llm.queries import encoded, word_count
from starmart.sources.store import shared_dir


def keep_good(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that the quality ranking rejects."""
    return quality.keep_good(docs, quality.train_ranking(docs, spark.read.parquet(f"{base_dir}/labels.parquet")))


def keep_one_copy(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of every near-duplicate group."""
    return simhash.keep_one_per_group(docs, simhash.near_duplicates(docs, shingle=4, distance=4))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop the documents that hold a benchmark item."""
    benchmark = spark.read.parquet(f"{base_dir}/benchmark.parquet")
    return decontaminate.remove_contaminated(docs, decontaminate.contaminated_passages(docs, benchmark))


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat or leave out documents so that every source comes near its target weight."""
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mixing.repeat_documents(docs, mixing.mix_sources(sizes))


def write_token_files(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Encode the documents into token files and list them as read back."""
    return encoded(spark, docs)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", keep_one_copy),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    folder = f"{shared_dir(spark)}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
