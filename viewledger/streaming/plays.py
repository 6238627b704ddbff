"""Play presses as a stream: the access log and running traffic counts.

Retries carry the same ``play_id``; streaming ``dropDuplicates`` keeps the
ids seen so far in the checkpointed state store, so a retry arriving in any
later micro-batch, or after a restart, is dropped.  No watermark is used:
client clocks may be weeks off, and dropping a late retry by event time could
also drop a first delivery.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from viewledger import schema as S
from viewledger.functions.text import collated, plain
from viewledger.operators import validation
from viewledger.operators.keys import number_rows
from viewledger.operators.rules import accepted, rejected
from viewledger.plans.context import Tables
from viewledger.streaming import common

# Log ids are (batch id << BATCH_SHIFT) + position in the batch: unique and
# increasing across micro-batches without reading earlier output.
BATCH_SHIFT = 40

TRAFFIC_COUNTS = StructType([
    StructField("state", StringType()), StructField("device", StringType()),
    StructField("access_count", LongType()),
])


def _checked(t: Tables, batch: DataFrame) -> DataFrame:
    return validation.validate_plays(batch, t.accepted_profile_ids, t.accepted_movie_ids,
                                     t.accepted_episode_ids, deduplicate=False)


class AccessLogStream:
    """Micro-batch step appending accepted plays to ``out_dir/access_logs``."""

    def __init__(self, spark: SparkSession, base_dir: str, out_dir: str):
        self.tables = Tables(spark, base_dir)
        self.log_dir = os.path.join(out_dir, "access_logs")
        self.rejected_dir = os.path.join(out_dir, "rejected")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        stamp = dt.datetime.now(dt.timezone.utc)
        checked = _checked(self.tables, batch)
        common.write_version(rejected(checked).select(*S.RAW_SCHEMAS["plays"].fieldNames(),
                                                      "rules"), self.rejected_dir, batch_id)
        good = accepted(checked).select(
            "play_id", "profile_id", "movie_id", "episode_id", "ip",
            F.col("device_canonical").alias("device"))
        numbered = number_rows(good, "play_id", "log_id", start=(batch_id << BATCH_SHIFT) + 1)
        common.write_version(
            numbered.select(*S.ACCESS_LOG_COLUMNS[:-1],
                            F.lit(stamp).cast("timestamp").alias("event_at")),
            self.log_dir, batch_id)

    def log(self, spark: SparkSession) -> DataFrame:
        return common.read_all_versions(spark, self.log_dir, S.ACCESS_LOG)


class TrafficStream:
    """Micro-batch step adding accepted plays into running (state, device) counts."""

    def __init__(self, spark: SparkSession, base_dir: str, out_dir: str):
        self.tables = Tables(spark, base_dir)
        self.counts_dir = os.path.join(out_dir, "traffic_counts")
        self.rejected_dir = os.path.join(out_dir, "rejected")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        t = self.tables
        checked = _checked(t, batch)
        common.write_version(rejected(checked).select(*S.RAW_SCHEMAS["plays"].fieldNames(),
                                                      "rules"), self.rejected_dir, batch_id)
        per_profile = (accepted(checked)
                       .groupBy("profile_id", F.col("device_canonical").alias("device"))
                       .agg(F.count(F.lit(1)).alias("n")))
        owners = accepted(t.profiles_v).select("profile_id", "subscriber_id")
        states = accepted(t.subscribers_v).select("subscriber_id", "state")
        fresh = (per_profile.join(owners, "profile_id").join(states, "subscriber_id")
                 .groupBy("state", "device").agg(F.sum("n").cast("long").alias("access_count")))
        v = common.latest_before(spark, self.counts_dir, batch_id)
        prior = (spark.read.schema(TRAFFIC_COUNTS).parquet(common.version_path(self.counts_dir, v))
                 if v is not None else spark.createDataFrame([], TRAFFIC_COUNTS))
        merged = (prior.unionByName(fresh).groupBy("state", "device")
                  .agg(F.sum("access_count").cast("long").alias("access_count")))
        common.write_version(merged, self.counts_dir, batch_id)

    def counts(self, spark: SparkSession) -> DataFrame:
        """Running counts with states compared ignoring case, accents and trailing blanks."""
        raw = common.read_latest(spark, self.counts_dir, TRAFFIC_COUNTS)
        grouped = raw.groupBy(collated("state").alias("_state"), "device").agg(
            F.min(plain("state")).alias("state"),
            F.sum("access_count").cast("long").alias("access_count"))
        return (grouped.select("state", "device", "access_count")
                .orderBy("state", F.col("access_count").desc(), "device"))


def _run(spark: SparkSession, base_dir: str, step, checkpoint: str,
         max_files_per_trigger: int | None):
    source = common.table_stream(spark, base_dir, "plays", max_files_per_trigger)
    query = (source.dropDuplicates(["play_id"]).writeStream.foreachBatch(step)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    common.run_available(query)
    return step


def run_access_log_stream(spark: SparkSession, base_dir: str, out_dir: str, checkpoint: str,
                          max_files_per_trigger: int | None = None) -> AccessLogStream:
    return _run(spark, base_dir, AccessLogStream(spark, base_dir, out_dir), checkpoint,
                max_files_per_trigger)


def run_traffic_stream(spark: SparkSession, base_dir: str, out_dir: str, checkpoint: str,
                       max_files_per_trigger: int | None = None) -> TrafficStream:
    return _run(spark, base_dir, TrafficStream(spark, base_dir, out_dir), checkpoint,
                max_files_per_trigger)
