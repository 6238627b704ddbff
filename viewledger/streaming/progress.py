"""The progress feed as a stream: sessions and engagement kept current.

Each micro-batch is taken into the stored sessions and the ledger as a delivery is
(``plans.deliveries``): it is checked once, and only the buckets that hold its
profiles are read and written.  A replayed batch finds its version complete and its
entries stored, and changes nothing.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    LongType,
    StringType,
    StructField,
    StructType,
)

from viewledger.operators import playback
from viewledger.operators.governance import check_grant, deidentified_profiles
from viewledger.operators.rules import accepted
from viewledger.plans.context import Tables
from viewledger.plans.deliveries import StoredPlayback
from viewledger.plans.reports import (
    AS_OF,
    engagement_from,
    engagement_metrics,
    region_means,
    region_sums,
)
from viewledger.sources.versions import VersionedTable
from viewledger.streaming import common

ITEM_TOTALS = StructType([
    StructField("profile_id", LongType()), StructField("item_kind", StringType()),
    StructField("item_id", LongType()), StructField("watched_s", LongType()),
])
REGION_SUMS = StructType([
    StructField("region", StringType()), StructField("ages", LongType()),
    StructField("profiles", LongType()), StructField("watched_s", LongType()),
])


class ProgressStream:
    """Micro-batch step keeping sessions and the ledger under ``out_dir``."""

    def __init__(self, spark: SparkSession, base_dir: str, out_dir: str):
        self.tables = Tables(spark, base_dir)
        self.out_dir = out_dir
        self.store = StoredPlayback(self.tables, out_dir)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self.apply(self.store.take_in(batch, batch_id), batch_id)

    def apply(self, entries: DataFrame, batch_id: int) -> None:
        """What else to do with the ledger entries of a micro-batch."""

    def sessions(self) -> DataFrame:
        return self.store.current_sessions()

    def ledger(self) -> DataFrame:
        return self.store.ledger()


class EngagementStream(ProgressStream):
    """Also keeps the seconds watched per profile and item, from which engagement is derived."""

    def __init__(self, spark: SparkSession, base_dir: str, out_dir: str):
        super().__init__(spark, base_dir, out_dir)
        self.totals = VersionedTable(spark, os.path.join(out_dir, "item_totals"), ITEM_TOTALS, "profile_id")

    def apply(self, entries: DataFrame, batch_id: int) -> None:
        before = self.totals.latest(batch_id)
        stored = self.totals.read(before, None if before is None else self.totals.touched(entries))
        self.totals.write(stored.unionByName(entries.select(*ITEM_TOTALS.fieldNames())).groupBy(*playback.KEY)
                          .agg(F.sum("watched_s").cast("long").alias("watched_s")), batch_id, before)

    def engagement(self, spark: SparkSession, as_of: dt.date = AS_OF) -> DataFrame:
        t = self.tables
        base = deidentified_profiles(accepted(t.profiles_v), accepted(t.subscribers_v), as_of)
        sessions = self.store.sessions
        return engagement_from(base, engagement_metrics(
            self.totals.read(self.totals.latest()), sessions.read(sessions.latest())))


class RegionStream(ProgressStream):
    """Also keeps mean age and viewing hours per region, in the analysts' folder.

    Each micro-batch adds its own ledger entries to the regions' sums, so its
    cost does not grow with the viewing read before.
    """

    DATASET = "engagement_by_region"

    def __init__(self, spark: SparkSession, base_dir: str, out_dir: str, as_of: dt.date = AS_OF):
        super().__init__(spark, base_dir, out_dir)
        self.sums_dir = os.path.join(out_dir, "region_sums")
        self.regions_dir = os.path.join(out_dir, "ANALYST", self.DATASET)
        t = self.tables
        self.people = t.staged("people", deidentified_profiles(
            accepted(t.profiles_v), accepted(t.subscribers_v), as_of).select(
            "profile_id", F.col("state").alias("region"), F.col("age").cast("long").alias("ages")))

    def apply(self, entries: DataFrame, batch_id: int) -> None:
        spark = entries.sparkSession
        if common.latest_before(spark, self.sums_dir, batch_id) is None:
            before = self.unwatched()
        else:
            before = spark.read.schema(REGION_SUMS).parquet(common.version_path(
                self.sums_dir, common.latest_before(spark, self.sums_dir, batch_id)))
        watched = entries.groupBy("profile_id").agg(F.sum("watched_s").alias("watched_s"))
        added = watched.join(self.people, "profile_id").select(
            "region", F.lit(0).alias("ages"), F.lit(0).alias("profiles"), "watched_s")
        common.write_version(region_sums(before.unionByName(added)), self.sums_dir, batch_id)
        common.write_version(region_means(spark.read.schema(REGION_SUMS).parquet(
            common.version_path(self.sums_dir, batch_id))), self.regions_dir, batch_id)

    def unwatched(self) -> DataFrame:
        return self.people.select("region", "ages", F.lit(1).alias("profiles"), F.lit(0).alias("watched_s"))

    def regions(self, spark: SparkSession, role: str) -> DataFrame:
        """The dataset as of the last micro-batch, for a role that may read it."""
        check_grant(role, self.DATASET)
        if not common.committed_versions(spark, self.regions_dir):
            # Nothing has been watched yet.
            return region_means(region_sums(self.unwatched()))
        return common.read_latest(spark, self.regions_dir,
                                  "region string, avg_age decimal(10,4), avg_hours decimal(14,4)")


def run_progress_stream(spark: SparkSession, base_dir: str, out_dir: str,
                        checkpoint: str, max_files_per_trigger: int | None = None,
                        kind: type[ProgressStream] = ProgressStream) -> ProgressStream:
    """Drain the progress feed available now through the micro-batch step."""
    step = kind(spark, base_dir, out_dir)
    source = common.table_stream(spark, base_dir, "progress", max_files_per_trigger)
    query = (source.writeStream.foreachBatch(step)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    common.run_available(query)
    return step
