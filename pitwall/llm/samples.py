"""Bounded training samples and the split into learning and held-out documents."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def fold(doc_id: Column) -> Column:
    """A document's fold, 0 to 4, from its id alone."""
    return F.crc32(doc_id.cast("string")) % 5


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, rows: int,
                    longest: int = 8_000) -> pd.DataFrame:
    """Up to ``rows`` pairs (text, label), drawn by a hash of the id, for fitting a classifier.

    ``labels`` has one value of ``label`` for each ``doc_id``; of several, the largest counts.
    Texts over ``longest`` characters aren't drawn, so that the sample's size is bounded.
    """
    drawn = (labels.where(f"doc_id is not null and `{label}` is not null")
             .groupBy("doc_id").agg(F.max(label).alias("label"))
             .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    return (docs.where(F.length("text").between(1, longest)).select("doc_id", "text")
            .join(F.broadcast(drawn), "doc_id").groupBy("doc_id")
            .agg(F.max("text").alias("text"), F.max("label").alias("label"))
            .orderBy("doc_id").toPandas())
