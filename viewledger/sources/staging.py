"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from viewledger.session import new_run_dir
from viewledger.sources.folders import file_system


#: The folder of each staged table.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()

#: Removes the shuffle files of a query once it has ended.
_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def staged(spark: SparkSession, table: DataFrame, name: str, codec: str | None = None) -> DataFrame:
    """Write ``table`` to a new folder under ``spark.checkpoint.dir`` and read it back.

    Work that several later steps need is then done once, and a lost executor
    costs no more than a new read.  The folder goes when the session's JVM ends, the
    shuffle files behind it as soon as it is written.  ``codec`` compresses the files
    (by default, the session's).
    """
    path = new_run_dir(spark, name)
    before = spark.conf.get(_CLEANUP, "false")
    spark.conf.set(_CLEANUP, "true")
    try:
        table.write.parquet(path, compression=codec)
    finally:
        spark.conf.set(_CLEANUP, before)
    fs, target = file_system(spark, path)
    fs.deleteOnExit(target)
    out = spark.read.schema(table.schema).parquet(path)
    _folders[out] = path
    return out


def discard(*tables: DataFrame) -> None:
    """Remove the folders of ``staged`` tables that nothing will read again."""
    for table in tables:
        fs, target = file_system(table.sparkSession, _folders.pop(table))
        fs.delete(target, True)
