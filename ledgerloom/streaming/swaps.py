"""Swap mart kept current from streams of transfers, messages and transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.swaps import SWAP_COLUMNS, reconstruct_swaps
from ..sources.sinks import _fs
from ..sources.tables import SCHEMAS, Ledger
from .common import BatchLog, run_available, stream_dir, stream_table

SWAP_SCHEMA = (
    "msg_id bigint, originated_msg_id bigint, platform string, swap_time timestamp, "
    "swap_src_owner string, swap_src_token string, swap_src_amount decimal(38,0), "
    "swap_dst_owner string, swap_dst_token string, swap_dst_amount decimal(38,0)"
)
STREAMED = ("jetton_transfers", "messages", "chain_transactions")


def land(spark: SparkSession, location: str, base: str, max_files: int | None = None) -> None:
    """Copy newly arrived rows of the three streamed tables into landed tables (exactly once)."""
    for name in STREAMED:
        src = stream_table(spark, location, name, max_files)
        run_available(src.writeStream.format("parquet").outputMode("append").option("path", f"{base}/landed/{name}"),
                      f"{base}/checkpoints/{name}")


def landed(spark: SparkSession, base: str, name: str) -> DataFrame:
    path = f"{base}/landed/{name}"
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return spark.createDataFrame([], SCHEMAS[name])
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def swaps_stream_incremental(spark: SparkSession, location: str, max_files: int | None = None) -> DataFrame:
    """Land streamed rows, then upsert the swaps they complete or change; return the swap mart.

    Legs and chain messages may land in any order and in different batches, and a
    late leg can change which legs of a trace pair up.  Each round evaluates the
    swap shapes over everything landed so far and writes only the difference to
    the previous state: a +1 row for each new swap row and a -1 row for each
    swap row that no longer holds.  The mart is the set of rows whose signs sum
    to one, so every ``msg_id`` appears once.  A round writes under its own
    number and is skipped when already complete, so a restart neither loses nor
    repeats swaps; the signed log is also the change stream that downstream
    streaming jobs read.
    """
    lg = Ledger(spark, location)
    base = stream_dir(spark, location, "swaps")
    land(spark, location, base, max_files)
    log = BatchLog(spark, f"{base}/log", SWAP_SCHEMA + ", sign int")
    done = log.batches()
    round_id = done[-1] + 1 if done else 0
    previous = current_swaps(log, before=round_id)
    swaps = reconstruct_swaps(landed(spark, base, "jetton_transfers"), lg.wallets,
                              landed(spark, base, "messages"), landed(spark, base, "chain_transactions"),
                              lg.dex_pools).select(SWAP_COLUMNS)
    changes = swaps.subtract(previous).withColumn("sign", F.lit(1)).unionByName(
        previous.subtract(swaps).withColumn("sign", F.lit(-1)))
    log.write(changes, round_id)
    return current_swaps(log)


def current_swaps(log: BatchLog, before: int | None = None) -> DataFrame:
    """Swap rows whose signed log entries sum to one."""
    rows = log.read(before)
    return rows.groupBy(*SWAP_COLUMNS).agg(F.sum("sign").alias("n")).filter(F.col("n") > 0).select(SWAP_COLUMNS)
