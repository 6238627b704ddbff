"""Shared pieces of the streaming jobs: sources, versioned outputs, running.

Exactly-once output with ``foreachBatch``: every micro-batch writes into
folders named by its batch id with overwrite, and reads state only from the
versions of earlier batches.  A batch replayed after a failure therefore
rewrites the same folders with the same rows, and the checkpoint records it
as done only after its writes.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from viewledger.schema import RAW_SCHEMAS
from viewledger.sources.folders import file_system


def is_directory(spark: SparkSession, path: str) -> bool:
    fs, p = file_system(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def table_stream(spark: SparkSession, base_dir: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table as a file stream under its schema.

    A table stored as a folder streams its files; a table stored as a single
    file streams from its parent folder, restricted to that file name.
    """
    path = os.path.join(base_dir, f"{name}.parquet")
    reader = spark.readStream.schema(RAW_SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(base_dir)


def version_path(folder: str, batch_id: int) -> str:
    return os.path.join(folder, f"batch_id={batch_id}")


def committed_versions(spark: SparkSession, folder: str) -> list[int]:
    """Batch ids with a completed write (a ``_SUCCESS`` marker) under ``folder``."""
    fs, p = file_system(spark, folder)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("batch_id="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
                status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def latest_before(spark: SparkSession, folder: str, batch_id: int) -> int | None:
    earlier = [v for v in committed_versions(spark, folder) if v < batch_id]
    return earlier[-1] if earlier else None


def write_version(df: DataFrame, folder: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(version_path(folder, batch_id))


def read_all_versions(spark: SparkSession, folder: str, schema) -> DataFrame:
    """Union of every committed batch folder (an append-only output)."""
    versions = committed_versions(spark, folder)
    if not versions:
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(schema).option("basePath", folder).parquet(
        *[version_path(folder, v) for v in versions])
    return rows.drop("batch_id")


def read_latest(spark: SparkSession, folder: str, schema) -> DataFrame:
    versions = committed_versions(spark, folder)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(version_path(folder, versions[-1]))


def run_available(query: StreamingQuery) -> None:
    """Block until a query started with ``availableNow`` has drained its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
