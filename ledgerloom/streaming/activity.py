"""Active owners over any range of hours, from mergeable summaries kept by a stream."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF
from ..functions.timecols import epoch
from ..operators.swaps import wallet_tokens
from ..plans.common import as_instant
from ..sources.tables import Ledger
from .common import BatchLog, run_available, stream_dir, stream_table

SUMMARY_SCHEMA = "token string, hour bigint, owners binary"
# 2^15 registers give a standard error of 0.6 %; a summary of few owners is small and nearly exact.
SKETCH_SIZE = 15


def owner_summaries(transfers: DataFrame, wallets: DataFrame) -> DataFrame:
    """One HyperLogLog sketch of the senders and recipients per token and hour (its first second).

    Sketches of the same owners merge to the same sketch, so repeated transfers change nothing.
    """
    ok = transfers.filter("successful").select("utime", "source_wallet", "source_owner", "destination_owner")
    typed = ok.join(wallet_tokens(wallets, "source_wallet"), "source_wallet")
    people = typed.select(F.col("jetton_master").alias("token"), F.expr("utime - pmod(utime, 3600)").alias("hour"),
                          F.explode(F.array("source_owner", "destination_owner")).alias("who"))
    return people.groupBy("token", "hour").agg(F.hll_sketch_agg("who", SKETCH_SIZE).alias("owners"))


def active_owners_between(summaries: DataFrame, start: int, end: int) -> DataFrame:
    """Distinct owners per token over the hours from ``start`` until before ``end``, in epoch seconds."""
    inside = summaries.filter((F.col("hour") >= start) & (F.col("hour") < end))
    return inside.groupBy("token").agg(F.hll_sketch_estimate(F.hll_union_agg("owners")).alias("active_owners"))


def active_owners_range(spark: SparkSession, location: str, start: datetime | str | None = None,
                        end: datetime | str | None = None) -> DataFrame:
    """Bring the summaries up to date, then answer a range of whole UTC hours from them alone.

    Each micro-batch of transfers is summarised per token and hour and adds its summaries to the table.
    A late transfer so counts in the hour it happened, and no earlier summary is read or rewritten.
    """
    first, last = (epoch(as_instant(*x)) for x in ((start, DEFAULT_AS_OF - timedelta(days=7)), (end, DEFAULT_AS_OF)))
    if first % 3600 or last % 3600 or first >= last:
        raise ValueError("start and end must be whole UTC hours, start before end")
    base = stream_dir(spark, location, "owner_activity")
    log = BatchLog(spark, f"{base}/summaries", SUMMARY_SCHEMA)
    wallets = Ledger(spark, location).wallets

    def summarise(batch: DataFrame, batch_id: int) -> None:
        # In order of time, so that a range reads only its part of the files.
        log.write(owner_summaries(batch, wallets).repartitionByRange("hour").sortWithinPartitions("hour"), batch_id)

    run_available(stream_table(spark, location, "jetton_transfers").writeStream.foreachBatch(summarise), f"{base}/checkpoint")
    return active_owners_between(log.read(), first, last)
