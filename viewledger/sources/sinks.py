"""Writers: snapshots, quarantines and read-optimised layouts.

Every write goes to a folder the caller names; a new version of a table is a
new folder, never an edit of the old one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewledger.operators.keys import bucket_of


def write_snapshot(df: DataFrame, path: str) -> str:
    """Write ``df`` as a new table version at ``path``."""
    df.write.mode("errorifexists").parquet(path)
    return path


def write_ledger_by_month(ledger: DataFrame, path: str, file_rows: int = 1 << 22) -> str:
    """The ledger divided into ``year=/month=`` folders of ``recorded_at``.

    Rows are shuffled on the month and a range of ``file_rows`` entry ids, so a
    month is written by many tasks, each with at most so many rows, and still
    gets few, large files; a month filter then prunes every other folder.
    """
    dated = ledger.withColumns({"year": F.year("recorded_at").cast("int"),
                                "month": F.month("recorded_at").cast("int")})
    (dated.repartition(F.col("year"), F.col("month"), bucket_of("entry_id", file_rows)).write.mode("errorifexists")
     .partitionBy("year", "month").parquet(path))
    return path


def write_access_log_buckets(log: DataFrame, path: str, table: str, buckets: int) -> str:
    """The access log in a fixed number of buckets by profile, sorted inside.

    Registered as a bucketed table so joins on ``profile_id`` with another
    table bucketed the same way skip the shuffle.
    """
    (log.write.mode("errorifexists").bucketBy(buckets, "profile_id").sortBy("profile_id")
     .option("path", path).saveAsTable(table))
    return path


def write_by_state(subscribers: DataFrame, path: str, files: int | None = None) -> str:
    """Subscribers in order of state; a large state is split by id."""
    (subscribers.repartitionByRange(*([files] if files else []), "state", "subscriber_id")
     .sortWithinPartitions("state", "subscriber_id")
     .write.mode("errorifexists").parquet(path))
    return path
