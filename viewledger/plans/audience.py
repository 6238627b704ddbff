"""What analysts learn from the published engagement view, and from nothing else."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewledger.functions.numeric import round_half_up_ratio
from viewledger.functions.text import collated, plain
from viewledger.operators.governance import role_session
from viewledger.plans.reports import CATALOG_SQL, profile_engagement
from viewledger.session import new_run_dir

#: Viewing times are ranked within ranges of so many seconds.
RANGE_S = 3600


def spread_by_region(engagement: DataFrame) -> DataFrame:
    """How unevenly the profiles of each region watch.

    Profiles with equal viewing time are counted together and ranked within an hour of
    viewing time; earlier hours only add their counts.  So no task ranks a whole region.
    """
    key, span = collated("region").alias("_region"), F.floor(F.col("watched_s") / RANGE_S).alias("_range")
    values = engagement.groupBy(key, F.col("total_watched_s").alias("watched_s")).agg(
        F.min(plain("region")).alias("region"), F.count("*").alias("n")).withColumn("_range", span)
    of_region, by_range = Window.partitionBy("_region"), Window.partitionBy("_region").orderBy("_range")
    ranges = values.groupBy("_region", "_range").agg(
        F.sum("n").alias("_n"), F.sum(F.col("n") * F.col("watched_s")).alias("_s")).select(
        "_region", "_range", F.coalesce(F.sum("_n").over(by_range.rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.sum("_n").over(of_region).alias("_profiles"), F.sum("_s").over(of_region).alias("_total"))
    place = F.sum("n").over(Window.partitionBy("_region", "_range").orderBy("watched_s"))
    ranked = values.withColumn("_place", place).join(ranges, ["_region", "_range"]).withColumn(
        "_place", F.col("_place") + F.col("_before"))
    # The places above this one are those of the tenth that watches most.
    below_top = F.col("_profiles") - F.ceil(F.col("_profiles") / 10)
    in_top = F.greatest(F.lit(0), F.least("n", F.col("_place") - below_top))
    found = ranked.groupBy("_region").agg(
        F.min("region").alias("region"), F.sum("n").alias("profiles"),
        F.coalesce(F.sum(F.when(F.col("watched_s") == 0, F.col("n"))), F.lit(0)).alias("idle_profiles"),
        F.min(F.when(2 * F.col("_place") >= F.col("_profiles"), F.col("watched_s"))).alias("median_s"),
        F.min(F.when(10 * F.col("_place") >= 9 * F.col("_profiles"), F.col("watched_s"))).alias("p90_s"),
        F.sum(in_top * F.col("watched_s")).alias("_top"), F.first("_total").alias("_total"))
    return found.select("region", "profiles", "idle_profiles", "median_s", "p90_s",
                        round_half_up_ratio("_top", "_total", 4, 5).alias("top_share"))


def audience_spread(spark: SparkSession, base_dir: str) -> DataFrame:
    """Publish the engagement view and answer from it, as an analyst, how regions watch."""
    folder = new_run_dir(spark, "published")
    profile_engagement(spark, base_dir, folder)
    return spread_by_region(role_session(spark, folder, "ANALYST").table("profile_engagement"))


# Reference SQL (DuckDB): profiles ranked within their region.
AUDIENCE_SPREAD_SQL = CATALOG_SQL + """,
ranked AS (
  SELECT rtrim(strip_accents(lower(region))) AS k, region, total_watched_s AS s,
         row_number() OVER (PARTITION BY rtrim(strip_accents(lower(region))) ORDER BY total_watched_s) AS place,
         count(*) OVER (PARTITION BY rtrim(strip_accents(lower(region)))) AS n
  FROM engagement)
SELECT min(region) AS region, count(*)::BIGINT AS profiles, count(*) FILTER (s = 0)::BIGINT AS idle_profiles,
       min(s) FILTER (place = (n + 1) // 2)::BIGINT AS median_s,
       min(s) FILTER (place = (9 * n + 9) // 10)::BIGINT AS p90_s,
       CASE WHEN sum(s) > 0 THEN
         ((20000 * coalesce(sum(s) FILTER (place > n - (n + 9) // 10), 0) + sum(s))::HUGEINT // (2 * sum(s)::HUGEINT)
         )::DECIMAL(9, 0) / 10000 END::DECIMAL(5, 4) AS top_share
FROM ranked GROUP BY k
"""
