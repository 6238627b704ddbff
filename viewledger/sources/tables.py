"""Typed scans of the raw tables.

Each table lives at ``{base_dir}/{name}.parquet`` (a file or a folder of
Parquet files) and is read under its fixed schema, so column pruning and
filter pushdown reach the Parquet reader.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from viewledger.schema import RAW_SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def typed_scan(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one raw table under its declared schema."""
    schema = RAW_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(base_dir, name))
