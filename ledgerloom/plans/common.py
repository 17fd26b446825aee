"""Shared pieces of the jobs: parameter parsing, the swap mart and the workspace paths."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT_AS_OF, NATIVE_COIN, NATIVE_SWAP_FEE
from ..operators.swaps import reconstruct_swaps
from ..session import shared_dir
from ..sources.sinks import workspace
from ..sources.tables import Ledger

SWAP_SCHEMA = (
    "msg_id bigint, originated_msg_id bigint, platform string, swap_time timestamp, "
    "swap_src_owner string, swap_src_token string, swap_src_amount decimal(38,0), "
    "swap_dst_owner string, swap_dst_token string, swap_dst_amount decimal(38,0)"
)
BALANCE_SCHEMA = "owner string, wallet_address string, balance decimal(38,0)"
TOKEN_HISTORY_SCHEMA = (
    "build_time timestamp, address string, creation_time timestamp, symbol string, price double, "
    "market_volume_ton bigint, market_volume_rank bigint, active_owners_24 bigint, total_holders bigint"
)
PLATFORM_HISTORY_SCHEMA = "build_time timestamp, platform string, market_volume_ton bigint"
TVL_HISTORY_SCHEMA = (
    "build_time timestamp, platform string, address string, jetton_a string, jetton_b string, tvl_ton bigint"
)
OBSERVATION_SCHEMA = (
    "last_update_time timestamp, platform string, address string, jetton_a string, jetton_b string, "
    "balance_a decimal(38,0), balance_b decimal(38,0)"
)
TICKER_SCHEMA = (
    "check_time timestamp, platform string, address string, symbol string, price double, "
    "market_volume_ton_24 bigint"
)


def as_instant(value: datetime | str | int | None, default: datetime = DEFAULT_AS_OF) -> datetime:
    """A UTC datetime from a datetime, ISO text or epoch seconds."""
    if value is None:
        return default
    if isinstance(value, (int, float)):
        return datetime.fromtimestamp(value, tz=timezone.utc)
    if isinstance(value, str):
        value = datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc)


def ledger(spark: SparkSession, location: str) -> Ledger:
    return Ledger(spark, location)


def swaps_of(lg: Ledger, native: str = NATIVE_COIN, fee: int = NATIVE_SWAP_FEE,
             since: int | None = None, until: int | None = None, dedup: bool = True, keep=None) -> DataFrame:
    """Reconstructed swaps of the inputs, all or those with ``since < time <= until`` in epoch seconds."""
    return reconstruct_swaps(lg.transfers, lg.wallets, lg.messages, lg.transactions, lg.dex_pools,
                             native, fee, since, until, dedup, keep)


def mart_path(spark: SparkSession, location: str, name: str) -> str:
    return f"{workspace(spark, location)}/marts/{name}"


def history_path(spark: SparkSession, location: str, name: str) -> str:
    return f"{workspace(spark, location)}/history/{name}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and continue from the files.

    Used for intermediate results that several branches of a job read (the swap
    rows, parsed tickers, the priced set of an iteration): the branches then
    scan one columnar file set, with column pruning and pushed filters, instead
    of re-planning the joins that produced it, and a lost executor recomputes
    nothing upstream of it.  One write job computes the rows once.
    """
    spark = df.sparkSession
    path = f"{shared_dir(spark)}/ledgerloom/intermediate/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
