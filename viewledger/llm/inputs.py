"""Input tables of the text-corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewledger.sources.tables import table_path


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))
