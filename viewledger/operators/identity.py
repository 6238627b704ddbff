"""Unique emails and tax ids where a refused row reserves neither value.

Two unique keys interact: a row refused for its email must not block a later row's
tax id.  So rows are accepted one by one in id order, each if nobody accepted before
it has its email or tax id.  Only contested rows, which share a value with another
row, need that.  Two aggregates find them and give each value a number.

Up to ``ONE_PASS_ROWS`` contested rows are settled in one ordered pass.  Beyond that,
rows that are connected by shared values form groups, and each group is settled in a
pass of its own.  Groups that are themselves larger go through rounds of window
functions: accept every row with the lowest id left for both of its values, refuse
those that share a value with it, and repeat.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from viewledger.functions.text import collated
from viewledger.operators.components import components
from viewledger.session import configure
from viewledger.sources.staging import staged

#: Contested rows that one task settles; it holds the values of accepted ones.
ONE_PASS_ROWS = 1_000_000

ROUNDS_PER_WRITE = 4

_SETTLED = "id long, accepted boolean, clash_with long, dup_email boolean, dup_tax boolean"


def _settled(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    group, emails, taxes = None, {}, {}
    for rows in batches:
        out = []
        for own, row, email, tax in rows.itertuples(index=False):
            if own != group:
                group, emails, taxes = own, {}, {}
            holders = [emails.get(email), taxes.get(tax)]
            found = [holder for holder in holders if holder is not None]
            if not found:
                emails[email] = taxes[tax] = row
            out.append((row, not found, min(found, default=0), holders[0] is not None, holders[1] is not None))
        yield pd.DataFrame(out, columns=["id", "accepted", "clash_with", "dup_email", "dup_tax"])


def _round(state: DataFrame) -> DataFrame:
    """One round over the rows still ``open``; decided rows keep their decision.

    Written with windows over the one state frame, so rounds can be chained
    lazily without the plan doubling per round.
    """
    is_open = F.col("decision") == "open"
    by_e, by_t = Window.partitionBy("email"), Window.partitionBy("tax")
    ranked = state.withColumns({"_min_e": F.min(F.when(is_open, F.col("id"))).over(by_e),
                                "_min_t": F.min(F.when(is_open, F.col("id"))).over(by_t)})
    wins = is_open & (F.col("id") == F.col("_min_e")) & (F.col("id") == F.col("_min_t"))
    flagged = ranked.withColumn("_win", wins).withColumns({
        "_hit_e": F.max("_win").over(by_e), "_hit_t": F.max("_win").over(by_t)})
    decision = (F.when(F.col("_win"), F.lit("accepted"))
                .when(is_open & (F.col("_hit_e") | F.col("_hit_t")), F.lit("refused"))
                .otherwise(F.col("decision")))
    return flagged.select("id", "email", "tax", decision.alias("decision"))


def _settled_in_rounds(rows: DataFrame) -> DataFrame:
    spark = rows.sparkSession
    state = rows.select("id", "email", "tax", F.lit("open").alias("decision"))
    # Each round decides at least the lowest open id, so this ends by itself.
    for n in itertools.count():
        for _ in range(ROUNDS_PER_WRITE):
            state = _round(state)
        state = staged(spark, state, f"identities-{n}")
        if state.where(F.col("decision") == "open").isEmpty():
            break
    won = state.where(F.col("decision") == "accepted")
    out = (state.join(won.groupBy("email").agg(F.min("id").alias("_e")), "email", "left")
           .join(won.groupBy("tax").agg(F.min("id").alias("_t")), "tax", "left"))
    refused = F.col("decision") == "refused"
    return out.select("id", (~refused).alias("accepted"), F.least("_e", "_t").alias("clash_with"),
                      (refused & F.coalesce(F.col("_e") < F.col("id"), F.lit(False))).alias("dup_email"),
                      (refused & F.coalesce(F.col("_t") < F.col("id"), F.lit(False))).alias("dup_tax"))


def _settle(contested: DataFrame, one_pass_rows: int) -> DataFrame:
    def in_order(rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions("group", "id").mapInPandas(_settled, _SETTLED)

    columns = ("group", "id", "email", "tax")
    if contested.count() <= one_pass_rows:
        return in_order(contested.withColumn("group", F.lit(0)).select(*columns).coalesce(1))
    links = contested.select(F.col("id").alias("a"), F.explode(F.array("email", "tax")).alias("b"))
    # A row that shares one value only still has a link, to the first holder of it.
    groups = components(links).select(F.col("node").alias("id"), F.col("root").alias("group"))
    grouped = staged(contested.sparkSession, contested.join(groups, "id").select(*columns), "identity-groups")
    large = grouped.groupBy("group").count().where(F.col("count") > one_pass_rows).select("group")
    small = in_order(grouped.join(large, "group", "left_anti").repartition("group"))
    return small if large.isEmpty() else small.unionByName(
        _settled_in_rounds(grouped.join(large, "group", "left_semi")))


def resolve_unique_identities(rows: DataFrame, id_col: str = "subscriber_id", email_col: str = "email",
                              tax_col: str = "tax_id", one_pass_rows: int = ONE_PASS_ROWS) -> DataFrame:
    """One row per input row: ``id_col, accepted, clash_with, dup_email, dup_tax``.

    ``clash_with`` is the lowest accepted id sharing the email or the tax id
    of a refused row; ``dup_email``/``dup_tax`` tell which value an earlier
    accepted row already holds.  Rows without an email or a tax id are left out.
    """
    spark = configure(rows.sparkSession)
    keyed = rows.select(F.col(id_col).alias("id"), collated(email_col).alias("_ek"), collated(tax_col).alias("_tk"))
    # A value's number is the lowest id that has it.
    per_e = keyed.groupBy("_ek").agg(F.min("id").alias("email"), F.count("*").alias("_ne"))
    per_t = keyed.groupBy("_tk").agg(F.min("id").alias("tax"), F.count("*").alias("_nt"))
    counted = keyed.join(per_e, "_ek").join(per_t, "_tk").select(
        "id", "email", "tax", ((F.col("_ne") > 1) | (F.col("_nt") > 1)).alias("contested"))
    contested = staged(spark, counted.where("contested").drop("contested"), "contested-identities")
    no = F.lit(False)
    out = counted.where("not contested").select(
        "id", F.lit(True).alias("accepted"), F.lit(None).cast("long").alias("clash_with"),
        no.alias("dup_email"), no.alias("dup_tax")).unionByName(_settle(contested, one_pass_rows))
    return out.select(F.col("id").alias(id_col), "accepted",
                      F.when(~F.col("accepted"), F.col("clash_with")).alias("clash_with"), "dup_email", "dup_tax")
