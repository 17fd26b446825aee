"""Token prices, volumes, ranking and the token and platform history builds.

Every operator here carries a ``build_time`` column: rows are first assigned to
the builds whose trailing window contains them (see ``builds``), and every
grouping, rank and join includes ``build_time``.  One build is the grid of one
time; a backfill is a longer grid computed in the same job.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import (BASE_ASSETS, LAST_TRADES, LIST_MIN_RANK, LIST_MIN_VOLUME,
                      MIN_PRICE_VOLUME, NANO)
from ..functions.numeric import div_round_half_away, ratio, round_half_away_amount
from .builds import BuildGrid, assign_builds, sliding_distinct_count
from .swaps import wallet_tokens

DAY = timedelta(days=1)
TRADE_COLUMNS = ["build_time", "msg_id", "platform", "swap_time", "swap_owner", "token",
                 "amount_token", "amount_ton", "direction"]


def _flag(token_col: str, base_assets) -> F.Column:
    return F.coalesce(F.col(token_col).isin(*base_assets), F.lit(False))


def recent_swaps(swaps: DataFrame, grid: BuildGrid, base_assets=BASE_ASSETS,
                 window: timedelta = DAY) -> DataFrame:
    """Swaps of the trailing window of each build, flagged when a side is a base asset."""
    seconds = F.unix_seconds(F.col("swap_time"))
    recent = assign_builds(swaps, seconds, int(window.total_seconds()), grid)
    return recent.withColumn("src_is_ton", _flag("swap_src_token", base_assets)) \
        .withColumn("dst_is_ton", _flag("swap_dst_token", base_assets))


def direct_trades(recent: DataFrame) -> DataFrame:
    """Swaps against a base asset as a 'sell' of the input or a 'buy' of the output token."""
    sell = F.when(F.col("dst_is_ton"), F.struct(
        F.lit("sell").alias("direction"), F.col("swap_src_token").alias("token"),
        F.col("swap_src_amount").alias("amount_token"), F.col("swap_dst_amount").alias("amount_ton")))
    buy = F.when(F.col("src_is_ton"), F.struct(
        F.lit("buy").alias("direction"), F.col("swap_dst_token").alias("token"),
        F.col("swap_dst_amount").alias("amount_token"), F.col("swap_src_amount").alias("amount_ton")))
    sides = F.filter(F.array(sell, buy), lambda x: x.isNotNull())
    out = recent.select("build_time", "msg_id", "platform", "swap_time",
                        F.col("swap_src_owner").alias("swap_owner"), F.explode(sides).alias("t"))
    return out.select("build_time", "msg_id", "platform", "swap_time", "swap_owner", "t.token",
                      "t.amount_token", "t.amount_ton", "t.direction")


def last_trade_prices(direct: DataFrame, trades: int = LAST_TRADES) -> DataFrame:
    """Raw price per token: ratio of summed amounts over the latest trades of each side.

    Trades are ranked per (build, token, direction) by time, newest first, with
    ties sharing a rank; ranks up to ``trades`` are kept.  The rank filter is
    evaluated partially before the shuffle, so a heavily traded token sends only
    its top trades across the network.
    """
    w = Window.partitionBy("build_time", "token", "direction").orderBy(F.col("swap_time").desc())
    top = direct.select("build_time", "token", "direction", "swap_time", "amount_ton", "amount_token") \
        .withColumn("r", F.rank().over(w)).filter(F.col("r") <= trades)
    sums = top.groupBy("build_time", "token").agg(F.sum("amount_ton").alias("ton"),
                                                  F.sum("amount_token").alias("tok"))
    return sums.select("build_time", "token", ratio(F.col("ton"), F.col("tok")).alias("price_raw"))


def direct_volumes(direct: DataFrame) -> DataFrame:
    """Whole-TON direct volume per token (half away from zero, exact)."""
    return direct.groupBy("build_time", "token").agg(F.sum("amount_ton").alias("v")) \
        .select("build_time", "token", div_round_half_away(F.col("v"), NANO).alias("volume"))


def significant_prices(direct: DataFrame, prices: DataFrame,
                       min_volume: int = MIN_PRICE_VOLUME) -> DataFrame:
    """Prices of tokens whose direct volume exceeds ``min_volume`` whole TON."""
    big = direct_volumes(direct).filter(F.col("volume") > min_volume).select("build_time", "token")
    return prices.join(big, ["build_time", "token"]).select("build_time", "token", "price_raw")


def valued_trades(recent: DataFrame, direct: DataFrame, significant: DataFrame) -> DataFrame:
    """Direct trades plus token-for-token swaps valued through the other side's price."""
    other = recent.filter(~F.col("src_is_ton") & ~F.col("dst_is_ton"))
    base = other.select("build_time", "msg_id", "platform", "swap_time",
                        F.col("swap_src_owner").alias("swap_owner"), "swap_src_token",
                        "swap_src_amount", "swap_dst_token", "swap_dst_amount")
    sig = significant.select("build_time", "token", "price_raw")
    sells = base.join(sig.withColumnRenamed("token", "swap_dst_token"), ["build_time", "swap_dst_token"]) \
        .select("build_time", "msg_id", "platform", "swap_time", "swap_owner",
                F.col("swap_src_token").alias("token"), F.col("swap_src_amount").alias("amount_token"),
                round_half_away_amount(F.col("swap_dst_amount").cast("double") * F.col("price_raw"))
                .alias("amount_ton"), F.lit("sell").alias("direction"))
    buys = base.join(sig.withColumnRenamed("token", "swap_src_token"), ["build_time", "swap_src_token"]) \
        .select("build_time", "msg_id", "platform", "swap_time", "swap_owner",
                F.col("swap_dst_token").alias("token"), F.col("swap_dst_amount").alias("amount_token"),
                round_half_away_amount(F.col("swap_src_amount").cast("double") * F.col("price_raw"))
                .alias("amount_ton"), F.lit("buy").alias("direction"))
    return direct.select(TRADE_COLUMNS).unionByName(sells.select(TRADE_COLUMNS)) \
        .unionByName(buys.select(TRADE_COLUMNS))


def token_volume_rank(valued: DataFrame, cex_latest: DataFrame) -> DataFrame:
    """DEX volume (whole TON) plus newest exchange volume per token, ranked per build.

    The rank window holds one row per traded token of a build, not per trade.
    """
    dex = valued.groupBy("build_time", "token").agg(F.sum("amount_ton").alias("v")).select(
        "build_time", "token", div_round_half_away(F.col("v"), NANO).alias("dex"))
    cex = cex_latest.groupBy("build_time", F.col("address").alias("token")).agg(
        F.sum("market_volume_ton_24").alias("cex"))
    total = dex.join(cex, ["build_time", "token"], "left").select(
        "build_time", "token",
        (F.col("dex") + F.coalesce(F.col("cex"), F.lit(0))).cast("long").alias("market_volume_ton"))
    w = Window.partitionBy("build_time").orderBy(F.col("market_volume_ton").desc())
    return total.withColumn("market_volume_rank", F.rank().over(w).cast("long"))


def scaled_prices(ranked: DataFrame, prices: DataFrame, masters: DataFrame,
                  min_rank: int = LIST_MIN_RANK, min_volume: int = LIST_MIN_VOLUME) -> DataFrame:
    """Human-unit price ``price_raw * 10^(decimals - 9)`` of listed tokens (null decimals = 9)."""
    m = masters.select(F.col("address").alias("token"), "symbol", "decimals")
    out = ranked.join(m, "token").join(prices, ["build_time", "token"])
    out = out.filter((F.col("market_volume_rank") > min_rank) | (F.col("market_volume_ton") > min_volume))
    scale = F.pow(F.lit(10.0), F.coalesce(F.col("decimals"), F.lit(9)) - 9)
    return out.select("build_time", "token", "symbol", (F.col("price_raw") * scale).alias("price"),
                      "market_volume_ton", "market_volume_rank")


def token_creation_time(masters: DataFrame, messages: DataFrame, transactions: DataFrame) -> DataFrame:
    """Earliest time of a transaction that sent a message to each token master."""
    to_master = messages.select(F.col("destination").alias("address"), F.col("out_tx_id").alias("tx_id")) \
        .join(masters.select("address").distinct(), "address", "left_semi")
    sent = to_master.join(transactions.select("tx_id", "utime"), "tx_id")
    return sent.groupBy("address").agg(F.min("utime").alias("t")).select(
        "address", F.timestamp_seconds("t").alias("creation_time"))


def active_owners(transfers: DataFrame, wallets: DataFrame, grid: BuildGrid,
                  approximate: bool = False, window: timedelta = DAY, rsd: float = 0.01) -> DataFrame:
    """Distinct senders and recipients of successful transfers per token in each build's window.

    The time filter on ``utime`` is pushed to the scan; long backfills count
    with interval events instead of copying transfers into every build.
    """
    seconds = int(window.total_seconds())
    in_range = (F.col("utime") <= F.lit(grid.last_s)) & (F.col("utime") > F.lit(grid.start_s - seconds))
    # Repeated transfer rows name the same owners, so distinct counting absorbs them.
    ok = transfers.filter(F.col("successful") & in_range).select(
        "utime", "source_wallet", "source_owner", "destination_owner")
    typed = ok.join(wallet_tokens(wallets, "source_wallet"), "source_wallet")
    people = typed.select(F.col("jetton_master").alias("token"), "utime",
                          F.explode(F.array("source_owner", "destination_owner")).alias("who")) \
        .filter(F.col("who").isNotNull())
    if approximate:
        recent = assign_builds(people, F.col("utime"), seconds, grid)
        return recent.groupBy("build_time", "token").agg(
            F.approx_count_distinct("who", rsd).cast("long").alias("active_owners_24"))
    return sliding_distinct_count(people, ["token"], "who", F.col("utime"), seconds, grid, "active_owners_24")


def top_tokens(scaled: DataFrame, created: DataFrame, holders: DataFrame, active: DataFrame) -> DataFrame:
    """Token history rows: a token missing any metric drops out and leaves its rank gap."""
    out = scaled.join(created.withColumnRenamed("address", "token"), "token") \
        .join(holders, "token").join(active, ["build_time", "token"])
    return out.select("build_time", F.col("token").alias("address"), "creation_time", "symbol", "price",
                      "market_volume_ton", "market_volume_rank", "active_owners_24", "total_holders")


def platform_volumes(valued: DataFrame, cex_latest: DataFrame) -> DataFrame:
    """Whole-TON volume per DEX platform, unioned with (not added to) that per exchange."""
    dex = valued.groupBy("build_time", "platform").agg(F.sum("amount_ton").alias("v")).select(
        "build_time", "platform", div_round_half_away(F.col("v"), NANO).alias("market_volume_ton"))
    cex = cex_latest.groupBy("build_time", "platform").agg(
        F.sum("market_volume_ton_24").cast("long").alias("market_volume_ton"))
    return dex.unionByName(cex)
