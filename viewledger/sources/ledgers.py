"""Append-only ledgers: each row is added once, by its id, and never changed.

A ledger is a folder of Parquet files divided by ranges of ids.  Before rows are
appended, those with a stored id are left out; only stored ids between the new ones
are read for that.  An append can therefore be repeated, and one that was cut
off is completed by the next.  Existing files are never touched.  One job at a time
may append to a ledger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from viewledger.operators.keys import RANGE_IDS, bucket_of
from viewledger.sources.folders import exists

_RANGE = "id_range"


def stored_rows(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All rows of a ledger; none if nothing has been appended yet."""
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def not_stored(rows: DataFrame, path: str, key: str, unique: bool = False) -> DataFrame:
    """The rows whose id the ledger doesn't hold, one for each id.

    Of ``unique`` rows no two have the same id; they need not be compared, and are
    returned as they are if the ledger holds no id between theirs.
    """
    known = _known_ids(rows, path, key)
    if not unique:
        rows = rows.dropDuplicates([key])
    return rows if known is None else rows.join(known.select(key), key, "left_anti").select(*rows.columns)


def _known_ids(rows: DataFrame, path: str, key: str) -> DataFrame | None:
    """Stored ids, with their ranges, that may be among those of ``rows``; None if there are none."""
    spark = rows.sparkSession
    if not exists(spark, path):
        return None
    # As many numbers as the new ids have ranges; they prune the ledger's folders.
    spans = rows.groupBy(bucket_of(key, RANGE_IDS)).agg(F.min(key), F.max(key)).collect()
    if not spans:
        return None
    known = spark.read.schema(f"{key} long, {_RANGE} long").parquet(path).where(
        F.col(_RANGE).isin([span[0] for span in spans])
        & F.col(key).between(min(span[1] for span in spans), max(span[2] for span in spans)))
    return None if known.isEmpty() else known


def append(new: DataFrame, path: str, key: str) -> None:
    """Append rows that are known to be new."""
    (new.withColumn(_RANGE, bucket_of(key, RANGE_IDS)).repartition(_RANGE)
     .write.mode("append").option("compression", "zstd").partitionBy(_RANGE).parquet(path))


def append_new(rows: DataFrame, path: str, key: str, unique: bool = False) -> None:
    """Append the rows with new ids.  ``rows`` are read twice, so store costly ones before."""
    append(not_stored(rows, path, key, unique), path, key)
