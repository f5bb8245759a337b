"""Reading raw tables by name from a source folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pitwall.sources.schemas import RAW_SCHEMAS


def raw_path(source_dir: str, name: str) -> str:
    """Location of raw table ``name`` under ``source_dir`` (one Parquet file or folder each)."""
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read raw table ``name`` with its declared schema.

    Extra columns in the files are ignored and missing ones read as NULL, so staging models
    see a fixed shape. Filters and projections applied later reach the Parquet scan.
    """
    schema = RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(raw_path(source_dir, name))


class RawSource:
    """The raw layer: all source tables of the warehouse in one folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_table(self.spark, self.source_dir, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.source_dir, name)
