"""Trades against base assets over all time: hourly candles and the profit of traders."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import BASE_ASSETS
from ..functions.timecols import hour_start
from .asof import newest_before

AMOUNT = "decimal(38,0)"


def all_trades(swaps: DataFrame, base_assets=BASE_ASSETS) -> DataFrame:
    """Each swap as a sell of its source token, a buy of its destination token, or both.

    A sell needs a base asset as destination, a buy one as source.
    """
    def trade(direction: str, token: str, base: str):
        return F.when(F.col(f"swap_{base}_token").isin(*base_assets), F.struct(
            F.lit(direction).alias("direction"), F.col(f"swap_{token}_token").alias("token"),
            F.col(f"swap_{token}_amount").alias("amount_token"), F.col(f"swap_{base}_amount").alias("amount_ton")))

    trades = F.array_compact(F.array(trade("sell", "src", "dst"), trade("buy", "dst", "src")))
    return swaps.select("msg_id", "platform", "swap_time", F.col("swap_src_owner").alias("trader"), F.inline(trades))


def base_trades(swaps: DataFrame, base_assets=BASE_ASSETS) -> DataFrame:
    """The trades whose amounts are both above 0, so that they have a price."""
    return all_trades(swaps, base_assets).drop("platform").filter("amount_token > 0 AND amount_ton > 0")


def volume_cube(trades: DataFrame) -> DataFrame:
    """Trades, traders and volume for every combination of day, platform and token and every subtotal.

    A column that a row is totalled over is null.  Trades are first summed per trader, so that
    the eight levels copy and shuffle those sums instead of single trades.
    """
    daily = trades.groupBy(F.to_date("swap_time").alias("day"), "platform", "token", "trader").agg(
        F.count("*").alias("n"), F.sum("amount_ton").alias("ton"))
    return daily.cube("day", "platform", "token").agg(
        F.sum("n").alias("trades"), F.count_distinct("trader").alias("traders"), F.sum("ton").cast(AMOUNT).alias("volume_ton"))


def handovers(resolved: DataFrame, registries: DataFrame) -> DataFrame:
    """Transfers of a token between two owners, neither of them a registered address: ``day, token, a, b``."""
    listed = registries.select("address").distinct()
    moved = resolved.filter("source_owner <> destination_owner").select(
        F.to_date("swap_time").alias("day"), F.col("jetton_master").alias("token"),
        F.col("source_owner").alias("a"), F.col("destination_owner").alias("b")).distinct()
    for end in "ab":
        moved = moved.join(listed.withColumnRenamed("address", end), end, "left_anti")
    return moved.select("day", "token", "a", "b")


def circular_volumes(trades: DataFrame, rings: DataFrame) -> DataFrame:
    """Trades and volume per day and platform, and the part of traders who are in a ring of the token that day."""
    members = rings.select("day", "token", F.col("node").alias("trader"), F.lit(True).alias("circular"))
    marked = trades.withColumn("day", F.to_date("swap_time")).join(members, ["day", "token", "trader"], "left")
    return marked.groupBy("day", "platform").agg(
        F.count("*").alias("trades"), F.sum("amount_ton").cast(AMOUNT).alias("volume_ton"), F.count("circular").alias("circular_trades"),
        F.coalesce(F.sum(F.when(F.col("circular"), F.col("amount_ton"))), F.lit(0)).cast(AMOUNT).alias("circular_ton"))


def trade_prices(swaps: DataFrame, base_assets=BASE_ASSETS) -> DataFrame:
    """Price of every trade in base units: ``token, at, msg_id, price``, with ``at`` in epoch seconds."""
    return base_trades(swaps, base_assets).select(
        "token", F.unix_seconds("swap_time").alias("at"), "msg_id",
        (F.col("amount_ton").cast("double") / F.col("amount_token").cast("double")).alias("price"))


def swap_values(swaps: DataFrame, store: Callable[[DataFrame], DataFrame], base_assets=BASE_ASSETS) -> DataFrame:
    """Both sides of every swap at the newest trade price before it; null without an earlier trade.

    Base assets have price 1.  ``store`` writes an intermediate table and returns it.
    """
    trades = trade_prices(swaps, base_assets)
    sides = F.array(*[F.struct(F.lit(side).alias("side"), F.col(f"swap_{side}_token").alias("token")) for side in ("src", "dst")])
    asked = swaps.select("msg_id", F.unix_seconds("swap_time").alias("at"), F.inline(sides)).filter(~F.col("token").isin(*base_assets))
    found = newest_before(asked, trades, "token", "at", "msg_id", "price", store).groupBy("msg_id").agg(
        *[F.max(F.when(F.col("side") == side, F.col("price"))).alias(f"{side}_found") for side in ("src", "dst")])
    price = {side: F.when(F.col(f"swap_{side}_token").isin(*base_assets), F.lit(1.0)).otherwise(F.col(f"{side}_found")) for side in ("src", "dst")}
    return swaps.join(found, "msg_id", "left").select(
        "msg_id", "platform", "swap_time", *[price[side].alias(f"{side}_price") for side in ("src", "dst")],
        *[(F.col(f"swap_{side}_amount").cast("double") * price[side]).alias(f"{side}_value") for side in ("src", "dst")])


def hourly_candles(trades: DataFrame, masters: DataFrame) -> DataFrame:
    """Open, high, low and close price, volume and number of trades per token and UTC hour."""
    decimals = masters.groupBy(F.col("address").alias("token")).agg(F.max("decimals").alias("decimals"))
    scale = F.pow(F.lit(10.0), F.coalesce("decimals", F.lit(9)) - 9)
    priced = trades.join(decimals, "token", "left").withColumn(
        "price", F.col("amount_ton").cast("double") / F.col("amount_token").cast("double") * scale)
    place = F.struct("swap_time", "msg_id", "direction")
    return priced.groupBy(hour_start(F.col("swap_time")).alias("hour"), "token").agg(
        F.min_by("price", place).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", place).alias("close"), F.sum("amount_ton").cast(AMOUNT).alias("volume_ton"),
        F.count(F.lit(1)).alias("trades"))


@dataclass
class Position:
    """What a trader holds of a token, at average cost."""

    trades: int = 0
    profit: float = 0.0
    cost: float = 0.0
    held: int = 0
    unmatched: int = 0

    def apply(self, direction: str, tokens: int, ton: int) -> None:
        self.trades += 1
        if direction == "buy":
            self.held += tokens
            self.cost += ton
            return
        sold = min(tokens, self.held)
        self.unmatched += tokens - sold
        if sold:
            cost = self.cost if sold == self.held else self.cost * (sold / self.held)
            self.profit += ton * sold / tokens - cost
            self.cost -= cost
            self.held -= sold


def trader_positions(trades: DataFrame) -> DataFrame:
    """Realised profit and open position per trader and token.

    Each trade depends on the position before it, so trades are sorted within
    partitions and folded as they stream by: a task holds one position and one
    batch of rows, however many trades a trader made.
    """
    ordered = trades.select("trader", "token", "swap_time", "msg_id", "direction", "amount_token", "amount_ton") \
        .repartition("trader", "token").sortWithinPartitions("trader", "token", "swap_time", "msg_id")
    return ordered.drop("swap_time", "msg_id").mapInPandas(
        _fold, f"trader string, token string, trades long, profit_ton double, cost_ton double, held {AMOUNT}, unmatched {AMOUNT}")


def _fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["trader", "token", "trades", "profit_ton", "cost_ton", "held", "unmatched"]
    key, position = None, Position()

    def finished() -> tuple:
        return (*key, position.trades, position.profit, position.cost, Decimal(position.held), Decimal(position.unmatched))

    for batch in batches:
        out = []
        for trader, token, direction, tokens, ton in batch.itertuples(index=False):
            if (trader, token) != key:
                if key is not None:
                    out.append(finished())
                key, position = (trader, token), Position()
            position.apply(direction, int(tokens), int(ton))
        yield pd.DataFrame(out, columns=columns)
    if key is not None:
        yield pd.DataFrame([finished()], columns=columns)
