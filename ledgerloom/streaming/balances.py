"""Balance mart kept current from streams of transfers and supply operations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import balances as B
from ..operators.swaps import wallet_tokens
from ..sources.tables import Ledger
from .common import BatchLog, run_available, stream_dir, stream_table

EVENT_COLUMNS = ["event_key", "source_wallet", "destination_owner", "kind", "amount", "created_lt"]
DELTA_SCHEMA = "owner string, wallet_address string, delta decimal(38,0)"
KEY_SCHEMA = "event_key string"


def transfer_events(transfers: DataFrame) -> DataFrame:
    return transfers.filter(F.col("successful")).select(
        F.concat(F.lit("transfer:"), F.col("msg_id").cast("string")).alias("event_key"),
        "source_wallet", "destination_owner", F.lit("transfer").alias("kind"), "amount", "created_lt")


def supply_events(supply: DataFrame) -> DataFrame:
    key = F.sha2(F.concat_ws("|", "wallet", "kind", F.col("amount").cast("string"),
                             F.col("created_lt").cast("string"), F.col("utime").cast("string")), 256)
    return supply.filter(F.col("successful") & F.col("kind").isin("mint", "burn")).select(
        F.concat(F.lit("supply:"), key).alias("event_key"), F.col("wallet").alias("source_wallet"),
        F.lit(None).cast("string").alias("destination_owner"), "kind", "amount", "created_lt")


def event_deltas(events: DataFrame, opening: DataFrame, tokens: DataFrame) -> DataFrame:
    """Per (owner, wallet) deltas of new events after each wallet's opening snapshot."""
    keys = opening.select("owner", "wallet_address", "jetton_master", F.col("last_tx_lt").alias("open_lt"))
    moves = events.filter(F.col("kind") != "transfer").join(
        keys.withColumnRenamed("wallet_address", "source_wallet"), "source_wallet").select(
        "owner", F.col("source_wallet").alias("wallet_address"), "created_lt", "open_lt",
        F.when(F.col("kind") == "burn", -F.col("amount")).otherwise(F.col("amount")).alias("delta"))
    transfers = events.filter(F.col("kind") == "transfer")
    outs = transfers.join(keys.withColumnRenamed("wallet_address", "source_wallet"), "source_wallet").select(
        "owner", F.col("source_wallet").alias("wallet_address"), "created_lt", "open_lt",
        (-F.col("amount")).alias("delta"))
    ins = transfers.join(tokens, "source_wallet").join(
        keys.withColumnRenamed("owner", "destination_owner"), ["destination_owner", "jetton_master"]).select(
        F.col("destination_owner").alias("owner"), "wallet_address", "created_lt", "open_lt",
        F.col("amount").alias("delta"))
    rows = moves.unionByName(outs).unionByName(ins).filter(F.col("created_lt") > F.col("open_lt"))
    return rows.groupBy("owner", "wallet_address").agg(F.sum("delta").cast("decimal(38,0)").alias("delta"))


def balances_stream_upsert(spark: SparkSession, location: str, max_files: int | None = None) -> DataFrame:
    """Apply streamed transfers, mints and burns to the balance mart; return the mart.

    Each micro-batch drops events already applied by earlier batches (their keys
    are kept in a batch log), turns the rest into per-wallet deltas against the
    static opening snapshots, and writes both under its batch id, so a replayed
    batch rewrites the same folder.  The mart is the opening balance plus the
    sum of logged deltas per wallet.
    """
    lg = Ledger(spark, location)
    base = stream_dir(spark, location, "balances")
    opening = B.opening_balances(lg.wallets, lg.states)
    tokens = wallet_tokens(lg.wallets, "source_wallet")
    deltas = BatchLog(spark, f"{base}/deltas", DELTA_SCHEMA)
    applied = BatchLog(spark, f"{base}/applied", KEY_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        fresh = batch.dropDuplicates(["event_key"]).join(
            applied.read(before=batch_id).select("event_key"), "event_key", "left_anti").persist()
        try:
            applied.write(fresh.select("event_key"), batch_id)
            deltas.write(event_deltas(fresh, opening, tokens), batch_id)
        finally:
            fresh.unpersist()

    events = transfer_events(stream_table(spark, location, "jetton_transfers", max_files)).unionByName(
        supply_events(stream_table(spark, location, "jetton_supply", max_files)))
    run_available(events.writeStream.foreachBatch(apply), f"{base}/checkpoint")
    return current_balances(spark, opening, deltas)


def current_balances(spark: SparkSession, opening: DataFrame, deltas: BatchLog) -> DataFrame:
    moved = deltas.read().groupBy("owner", "wallet_address").agg(F.sum("delta").alias("moved"))
    return opening.join(moved, ["owner", "wallet_address"], "left").select(
        "owner", "wallet_address",
        (F.col("balance") + F.coalesce(F.col("moved"), F.lit(0))).cast("decimal(38,0)").alias("balance"))
