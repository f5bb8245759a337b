"""Stream readers and the run loop shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery


def read_stream(spark: SparkSession, schema: T.StructType, folder: str,
                file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally only those matching ``file_glob``),
    picking up new files as they land."""
    r = spark.readStream.schema(schema)
    if file_glob:
        r = r.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return r.parquet(folder)


def read_table_stream(spark: SparkSession, schema: T.StructType, source_dir: str, name: str,
                      file_glob: str | None = None,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream raw table ``name`` under ``source_dir``, which is one Parquet file or a folder of them.

    With ``file_glob``, stream the matching files of ``source_dir`` itself instead (all for "").
    """
    if file_glob is not None:
        return read_stream(spark, schema, source_dir, file_glob or None, max_files_per_trigger)
    # Spark streams a path that is a single file only if it is written as a pattern.
    path = f"{source_dir.rstrip('/')}/{{{name}.parquet}}"
    return read_stream(spark, schema, path, None, max_files_per_trigger)


def drain(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish what has landed, and surface its error."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
