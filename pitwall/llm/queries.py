"""Corpus jobs over a folder of tables, one function (spark, source_dir) for each."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pitwall.llm.bpe import decode_tokens, encode_texts
from pitwall.llm.decontaminate import find_passages
from pitwall.llm.language import fit_languages, predict_languages
from pitwall.llm.line_dedup import remove_repeated_lines
from pitwall.llm.ngram_join import ngram_links
from pitwall.llm.samples import fold, labelled_sample
from pitwall.llm.secrets import count_kind, find_secrets, written
from pitwall.llm.sharding import shuffle_into_shards
from pitwall.llm.text_model import score_texts
from pitwall.llm.token_rollup import commit_batch, token_totals
from pitwall.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from pitwall.llm.vector_dedup import vector_links
from pitwall.session import run_dir

VOCABULARY = "byte_bpe_50k.json"
#: Labelled documents that the classifiers are fitted on, at most.
TOXICITY_SAMPLE = 3000
LANGUAGE_SAMPLE = 1200


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def vocabulary_path() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def toxicity_model(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model fitted on a sample of the labelled documents outside fold 0."""
    labels = labels.where(fold(F.col("doc_id")) != 0)
    return fit_toxicity(labelled_sample(docs, labels, "toxic", TOXICITY_SAMPLE))


def document_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group the documents that share at least 0.8 of their five-word n-grams."""
    return ngram_links(_table(spark, source_dir, "documents"))


def document_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Encode every text, decode the ids again, and return digests of both."""
    path = vocabulary_path()
    decoded = decode_tokens(encode_texts(_table(spark, source_dir, "documents"), path), path)
    return decoded.select("doc_id", F.expr("octet_length(tokens) div 4").alias("n_tokens"),
                          F.sha2("tokens", 256).alias("ids_sha256"),
                          F.sha2("text", 256).alias("decoded_sha256"))


def document_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every text: how many of each strong kind, and all their spans."""
    found = find_secrets(_table(spark, source_dir, "documents"))
    return found.select(
        "doc_id", *(count_kind(F.col("strong"), k).alias(f"n_{k}") for k in ("assign", "access", "hex")),
        F.sha2(written(F.col("strong")), 256).alias("base_sha256"),
        written(F.array_sort(F.concat("strong", "linked"))).alias("spans"))


def embedding_near_copies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Link embedding vectors with a cosine of 0.9 or more."""
    return vector_links(_table(spark, source_dir, "embeddings"))


def corpus_token_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer, after loading all documents."""
    docs = _table(spark, source_dir, "documents").select("doc_id", "text", "source", "lang")
    counted = encode_texts(docs, vocabulary_path(), keep=["source", "lang"])
    path = run_dir(spark, "token-totals")
    commit_batch(counted.withColumns({"change": F.lit("insert"), "old_tokens": F.lit(0),
                                      "tokenizer": F.lit(VOCABULARY)}), path, "documents")
    return token_totals(spark, path)


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity of every text, learnt from labelled documents outside fold 0."""
    docs = _table(spark, source_dir, "documents")
    scored = score_toxicity(docs, toxicity_model(docs, _table(spark, source_dir, "labels")))
    return scored.select("doc_id", F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every text, learnt from documents outside fold 0."""
    docs = _table(spark, source_dir, "documents")
    sample = labelled_sample(docs, docs.where(fold(F.col("doc_id")) != 0).select("doc_id", "lang"),
                             "lang", LANGUAGE_SAMPLE)
    return predict_languages(docs, fit_languages(sample)).select(
        "doc_id", F.coalesce(fold(F.col("doc_id")) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Log probabilities of every text by models counted over the documents outside fold 1."""
    docs = _table(spark, source_dir, "documents")
    held_out = F.coalesce(fold(F.col("doc_id")) == 1, F.lit(False))
    scored = score_texts(docs, docs.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score")


def document_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one of any document."""
    return remove_repeated_lines(_table(spark, source_dir, "documents").select("doc_id", "text")).select(
        "doc_id", F.col("_lines_removed").alias("lines_removed"), "text")


def benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with the items they hold."""
    return find_passages(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def document_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Deal all documents into eight shards of equal size in a random order; digests of each."""
    dealt = shuffle_into_shards(_table(spark, source_dir, "documents"), shards=8)
    text = F.coalesce("text", F.lit(""))
    return dealt.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
                        F.crc32(text).alias("text_crc32"), F.lit("rows").alias("law"), "shard", "slot",
                        F.lit(None).cast("int").alias("grown_shard"))
