"""Prepares a corpus for training: from raw documents to token ids.

Toxic documents go first, then repeated lines, near-copies and documents that hold benchmark
passages. What is left is encoded. Each stage works on all documents that the one before kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.bpe import encode_texts
from pitwall.llm.decontaminate import drop_contaminated
from pitwall.llm.line_dedup import remove_repeated_lines
from pitwall.llm.ngram_join import drop_near_copies
from pitwall.llm.queries import toxicity_model, vocabulary_path
from pitwall.llm.tables import stored
from pitwall.llm.toxicity import drop_toxic


def without_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose toxicity score is 0.5 or more."""
    return drop_toxic(docs, toxicity_model(docs, spark.read.parquet(f"{source_dir}/labels.parquet")))


def without_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep each line where it first occurs; documents of which nothing is left go."""
    left = remove_repeated_lines(docs).where((F.col("_lines_removed") == 0) | F.col("text").rlike(r"[^\x00-\x20]"))
    return left.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def without_near_copies(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word n-grams."""
    return drop_near_copies(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each document."""
    return encode_texts(docs, vocabulary_path())


STAGES = [
    ("toxicity", without_toxic),
    ("line dedup", without_repeated_lines),
    ("n-gram join", without_near_copies),
    ("decontamination", without_benchmark),
    ("encoding", encoded),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages over the documents of ``source_dir``, each one's result stored for the next."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
