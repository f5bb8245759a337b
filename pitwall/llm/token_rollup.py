"""Token totals by source, language and tokenizer, kept up to date by signed changes.

Totals are additive, so a batch of changes is first summed on its own and stored as a few rows.
The current totals are the sum over the stored batches; no document is ever counted again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

KEYS = ["source", "lang", "tokenizer"]


def signed_changes(changes: DataFrame) -> DataFrame:
    """Turn a feed of changes into signed counts: (source, lang, tokenizer, documents, tokens).

    ``change`` is ``insert``, ``delete`` or ``revise``; ``n_tokens`` is the document's count and,
    for a revision, ``old_tokens`` the count it replaces. A document that moves to another
    source, language or tokenizer is a deletion there and an insertion here. Null counts are 0.
    Rows with any other ``change`` alter nothing.
    """
    n, old = (F.coalesce(c, F.lit(0)).cast("long") for c in ("n_tokens", "old_tokens"))
    kind = F.col("change")
    return changes.where(kind.isin("insert", "delete", "revise")).select(
        *KEYS,
        F.when(kind == "insert", 1).when(kind == "delete", -1).otherwise(0).cast("long").alias("documents"),
        F.when(kind == "insert", n).when(kind == "delete", -n).otherwise(n - old).alias("tokens"))


def commit_batch(changes: DataFrame, path: str, batch_id: str) -> None:
    """Add one batch of changes to the totals under ``path``.

    A batch may be committed again, after a failure or by mistake: every try is stored as its
    own rows, which say how many there are, and :func:`token_totals` counts one complete try of
    each batch.
    """
    sums = signed_changes(changes).groupBy(*KEYS).agg(
        F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    size = F.count("*").over(Window.partitionBy(F.lit(0)))  # rows of sums, not of documents
    (sums.withColumn("batch_rows", size).withColumn("batch_id", F.lit(batch_id))
     .withColumn("attempt", F.lit(uuid.uuid4().hex)).write.mode("append").parquet(path))


def token_totals(spark: SparkSession, path: str) -> DataFrame:
    """Current totals: (source, lang, tokenizer, documents, tokens); groups at zero are left out.

    Null sources and languages are groups of their own.
    """
    rows = spark.read.parquet(path)
    tries = (rows.groupBy("batch_id", "attempt")
             .agg(F.count("*").alias("n"), F.max("batch_rows").alias("all")).where("n = all")
             .groupBy("batch_id").agg(F.min("attempt").alias("attempt")))
    return (rows.join(tries, ["batch_id", "attempt"], "left_semi").groupBy(*KEYS)
            .agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
            .where("documents <> 0 or tokens <> 0"))
