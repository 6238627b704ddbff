"""The viewing ledger from the progress stream, with the play heads as keyed state.

The state holds, for each profile and item, the last applied seq and its position, so
the work of a micro-batch follows its own rows and nothing stored is read again.
Profiles with neighbouring ids share a state, as every state costs a call.  Each row
yields its forward move as a ledger entry, or is set aside: as late (at or below
the last applied seq, as a repeated row is) or as rejected, with the rules it breaks.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from viewledger import schema as S
from viewledger.functions.items import item_id, item_kind
from viewledger.operators import validation
from viewledger.operators.keys import bucket_of
from viewledger.plans.context import Tables
from viewledger.streaming import common

_STATE = "profiles array<long>, kinds array<string>, items array<long>, seqs array<long>, positions array<long>"
_OUT = ("profile_id long, item_kind string, item_id long, seq long, watched_s long, "
        "recorded_at timestamp_ntz, given string, status string")

_COLUMNS = ["profile_id", "item_kind", "item_id", "seq", "watched_s", "recorded_at", "given", "status"]

#: Profile ids whose play heads are one state.
PROFILES_TOGETHER = 256

#: Rejected rows need no state; they are dealt into so many groups.
REJECTED_GROUPS = 1024


class PlayHeads(StatefulProcessor):
    """Forward moves of the play heads of some profiles.

    One state for all their items takes far fewer calls than one for each.
    """

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("heads", _STATE)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame], timerValues) -> Iterator[pd.DataFrame]:
        batch = pd.concat(rows, ignore_index=True).sort_values("seq", kind="stable")
        if not key[1]:
            yield batch.assign(watched_s=0, status="rejected")[_COLUMNS]
            return
        stored = self.state.get()
        heads = {tuple(head): last for *head, last in zip(*stored[:3], zip(*stored[3:]))} if stored else {}
        moved, status = [], []
        items = zip(batch["profile_id"].tolist(), batch["item_kind"], batch["item_id"].tolist())
        for item, seq, position in zip(items, batch["seq"].tolist(), batch["position_s"].tolist()):
            last, before = heads.get(item, (None, 0))
            late = last is not None and seq <= last
            moved.append(0 if late else position - before)
            status.append("late" if late else "entry" if position > before else "still")
            if not late:
                heads[item] = seq, position
        self.state.update(tuple(map(list, [*zip(*heads), *zip(*heads.values())])))
        out = batch.assign(watched_s=moved, status=status)
        yield out.loc[out["status"] != "still", _COLUMNS]

    def close(self) -> None:
        pass


class LedgerStream:
    """Ledger entries and rows set aside, one folder for each micro-batch."""

    def __init__(self, spark: SparkSession, base_dir: str, out_dir: str):
        self.tables = Tables(spark, base_dir)
        self.rows_dir = os.path.join(out_dir, "ledger_rows")

    def prepared(self, source: DataFrame) -> DataFrame:
        """Checked rows, the rejected ones as delivered."""
        t = self.tables
        checked = validation.validate_progress(
            source, t.accepted_profile_ids, t.accepted_movie_ids, t.accepted_episode_ids, deduplicate=False)
        good = F.col("status") == "accepted"
        dealt = F.pmod("seq", F.lit(REJECTED_GROUPS))
        return checked.select(
            F.when(good, bucket_of("profile_id", PROFILES_TOGETHER)).otherwise(dealt).alias("together"),
            F.when(good, F.col("profile_id")).otherwise(dealt).alias("profile_id"),
            good.alias("good"), F.when(good, item_kind()).otherwise("").alias("item_kind"),
            F.when(good, item_id()).otherwise(0).alias("item_id"),
            "seq", F.when(good, F.col("position_s")).otherwise(0).alias("position_s"),
            F.col("event_ts").alias("recorded_at"),
            F.when(~good, F.to_json(F.struct(*S.RAW_SCHEMAS["progress"].fieldNames(), "rules"))).alias("given"))

    def write(self, batch: DataFrame, batch_id: int) -> None:
        # One write, as a second one would run the micro-batch again.
        batch.write.mode("overwrite").partitionBy("status").parquet(common.version_path(self.rows_dir, batch_id))

    def _rows(self, spark: SparkSession) -> DataFrame:
        return common.read_all_versions(spark, self.rows_dir, _OUT)

    def ledger(self, spark: SparkSession) -> DataFrame:
        def item(kind: str):
            return F.when(F.col("item_kind") == kind, F.col("item_id"))
        return self._rows(spark).where("status = 'entry'").select(
            F.col("seq").alias("entry_id"), "profile_id", item(S.ITEM_MOVIE).alias("movie_id"),
            item(S.ITEM_EPISODE).alias("episode_id"), "watched_s", "recorded_at")

    def set_aside(self, spark: SparkSession) -> DataFrame:
        """Late rows, and rejected ones as delivered (in ``given``, with their rules)."""
        return self._rows(spark).where("status != 'entry'")


def run_ledger_stream(spark: SparkSession, base_dir: str, out_dir: str, checkpoint: str,
                      max_files_per_trigger: int | None = None) -> LedgerStream:
    """Drain the progress feed available now into the ledger."""
    stream = LedgerStream(spark, base_dir, out_dir)
    source = common.table_stream(spark, base_dir, "progress", max_files_per_trigger)
    entries = stream.prepared(source).groupBy("together", "good").transformWithStateInPandas(
        PlayHeads(), _OUT, "append", "none")
    query = (entries.writeStream.foreachBatch(stream.write).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    common.run_available(query)
    return stream
