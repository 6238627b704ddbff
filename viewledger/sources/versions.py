"""Tables kept in versions that share what didn't change.

A table is divided into buckets by a hash of its key.  A new version writes the
buckets that changed into a new folder and names the older folders for the rest, so
its cost follows the size of the change.  Nothing is overwritten: a reader of an
earlier version still finds all of it, and a write that was cut off leaves a folder
that no version names.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructType

from viewledger.sources.folders import folder_names, is_complete

#: Buckets of a table; each is written by one task.
BUCKETS = 64

#: Small row groups let a lookup of one key read little of its bucket.
ROW_GROUP_BYTES = 8 << 20


class VersionedTable:
    """``folder/parts/part=<name>/bucket=<n>`` and the versions that name them.

    Within a bucket, rows are sorted by the key and then by ``order``, and the key
    has a Bloom filter.
    """

    def __init__(self, spark: SparkSession, folder: str, schema: StructType, key: str,
                 order: Sequence[Column] = (), buckets: int = BUCKETS):
        self.spark, self.schema, self.key, self.order, self.buckets = spark, schema, key, order, buckets
        self.parts = os.path.join(folder, "parts")
        self.versions = os.path.join(folder, "versions")

    def _bucket(self, key: Column) -> Column:
        return F.pmod(F.xxhash64(key.cast("long")), F.lit(self.buckets)).cast("int")

    def latest(self, before: int | None = None) -> int | None:
        """Number of the last complete version (before a given one)."""
        numbers = sorted((int(name.split("=")[1]) for name in folder_names(self.spark, self.versions)), reverse=True)
        return next((n for n in numbers if (before is None or n < before) and self._listing(n)), None)

    def _listing(self, version: int) -> str | None:
        folder = os.path.join(self.versions, f"version={version}")
        attempts = [os.path.join(folder, name) for name in folder_names(self.spark, folder)]
        return next((path for path in attempts if is_complete(self.spark, path)), None)

    def parts_of(self, version: int | None) -> dict[int, str]:
        """The part that holds each bucket; empty ones have none."""
        if version is None:
            return {}
        listing = self.spark.read.schema("bucket int, part string").parquet(self._listing(version))
        return {row.bucket: row.part for row in listing.collect()}

    def touched(self, rows: DataFrame) -> list[int]:
        """The buckets that ``rows`` belong to."""
        return sorted(r[0] for r in rows.select(self._bucket(F.col(self.key))).distinct().collect())

    def read(self, version: int | None, buckets: Sequence[int] | None = None) -> DataFrame:
        """A version's rows, or those of some buckets; none without a version."""
        paths = [os.path.join(self.parts, f"part={part}", f"bucket={bucket}")
                 for bucket, part in self.parts_of(version).items() if buckets is None or bucket in buckets]
        if not paths:
            # With limit(0) the optimizer sees that it is empty, and drops joins with it.
            return self.spark.createDataFrame([], self.schema).limit(0)
        schema = StructType([*self.schema.fields]).add("part", StringType()).add("bucket", IntegerType())
        return (self.spark.read.schema(schema).option("basePath", self.parts).parquet(*paths)
                .select(*self.schema.fieldNames()))

    def lookup(self, value: int, version: int | None = None) -> DataFrame:
        """The rows of one key in a version, by default the latest; reads one bucket."""
        version = self.latest() if version is None else version
        bucket = self.spark.range(1).select(self._bucket(F.lit(value))).first()[0]
        return self.read(version, [bucket]).where(F.col(self.key) == F.lit(value))

    def write(self, rows: DataFrame, version: int, previous: int | None = None) -> None:
        """Store ``rows`` as the whole content of their buckets; the others stay as in ``previous``.

        A version that is complete already is left as it is.
        """
        if self._listing(version):
            return
        part = uuid.uuid4().hex
        path = os.path.join(self.parts, f"part={part}")
        (rows.select(*self.schema.fieldNames()).withColumn("bucket", self._bucket(F.col(self.key)))
         .repartition("bucket").sortWithinPartitions("bucket", self.key, *self.order)
         .write.option("compression", "zstd").option(f"parquet.bloom.filter.enabled#{self.key}", "true")
         .option("parquet.block.size", str(ROW_GROUP_BYTES)).partitionBy("bucket").parquet(path))
        written = [int(name.split("=")[1]) for name in folder_names(self.spark, path)]
        listing = self.parts_of(previous) | {bucket: part for bucket in written}
        (self.spark.createDataFrame(list(listing.items()), "bucket int, part string").coalesce(1)
         .write.parquet(os.path.join(self.versions, f"version={version}", f"attempt={part}")))
