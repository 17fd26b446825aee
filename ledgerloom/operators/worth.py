"""What holdings were worth over time: balances and prices change by the second and are averaged by day.

A wallet that keeps its balance while the price moves needs no row per price: each
price carries the sum of price times seconds since the day began, so that the time under a
balance is the difference of two such sums.  Days count from 0, seconds are epoch seconds.

Every change of a balance is shuffled several times.  Until the result is complete, owners and wallets are
therefore named by a number, the least ``state_id`` of their snapshots, instead of their long addresses.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import BASE_ASSETS
from ..functions.timecols import SECONDS_PER_DAY as DAY
from .asof import newest_before
from .balances import wallet_events, wallet_snapshots
from .swaps import wallet_tokens

Store = Callable[[DataFrame], DataFrame]  # writes a table and returns it
AMOUNT = "decimal(38,0)"


def numbered_snapshots(wallets: DataFrame, states: DataFrame) -> DataFrame:
    """One snapshot per wallet and logical time, the greatest balance among ties, with numbers for the names.

    ``holder`` stands for the owner, ``wallet`` for the owner and wallet address, ``holding`` for these and the
    token.  ``is_first`` marks one row of each holding.  All of this needs a single shuffle, by owner.
    """
    def least(column: str, *names: str):
        return F.min(column).over(Window.partitionBy("owner", *names))

    wallet = ["owner", "wallet_address"]
    return wallet_snapshots(wallets, states).filter("owner IS NOT NULL") \
        .withColumn("holder", least("state_id")).withColumn("wallet", least("state_id", "wallet_address")) \
        .withColumn("holding", least("state_id", "wallet_address", "jetton_master")) \
        .groupBy(*wallet, "holder", "wallet", F.col("last_tx_lt").alias("lt")) \
        .agg(F.max(F.struct("balance", "jetton_master", "holding")).alias("s")).select(*wallet, "holder", "wallet", "lt", "s.*") \
        .withColumn("is_first", F.col("lt") == least("lt", "wallet_address", "jetton_master"))


def with_second(rows: DataFrame, transactions: DataFrame, start: int, ends: list[int], store: Store) -> DataFrame:
    """Adds the first ``second`` by which the chain had reached the logical time ``lt`` of each row.

    ``ends`` holds the greatest logical time before ``start`` and before the end of each day after it.
    Rows from before ``start`` get ``start``; rows after the last day drop out.
    """
    day = F.floor((F.col("second") - start) / DAY)
    before = F.element_at(F.array(*[F.lit(end).cast("long") for end in ends]), (day + 1).cast("int"))
    clock = transactions.filter((F.col("utime") >= start) & (F.col("utime") < start + DAY * (len(ends) - 1))) \
        .groupBy(F.col("utime").alias("second")).agg(F.max("lt").alias("lt")) \
        .withColumn("lt", F.greatest(F.max("lt").over(Window.partitionBy(day).orderBy("second")), before))
    # The earliest second at or after a logical time is the newest one before it in reversed order.
    known = clock.select(F.lit(0).alias("chain"), (-F.col("lt")).alias("at"), (-F.col("second")).alias("tie"), "second")
    asked = rows.filter((F.col("lt") > ends[0]) & (F.col("lt") <= ends[-1])) \
        .select("*", F.lit(0).alias("chain"), (1 - F.col("lt")).alias("at"))
    later = newest_before(asked, known, "chain", "at", "tie", "second", store).drop("chain", "at")
    return rows.filter(F.col("lt") <= ends[0]).withColumn("second", F.lit(start).cast("long")).unionByName(later)


def balance_steps(wallets: DataFrame, states: DataFrame, transfers: DataFrame, supply: DataFrame, transactions: DataFrame,
                  start: int, ends: list[int], store: Store) -> DataFrame:
    """Balance of each wallet from every second on in which it changed: ``holder, wallet, second, balance``.

    A snapshot sets the balance, later events of its token move it.  Events are summed per second first, so
    that the busiest wallet has one row a second at most.
    """
    snaps = store(numbered_snapshots(wallets, states))
    numbers = ["holder", "wallet", "holding"]
    keys = snaps.filter("is_first").select("owner", "wallet_address", "jetton_master", *numbers)
    set_to = snaps.select(*numbers, "lt", "balance", F.lit(None).cast(AMOUNT).alias("delta"))
    moves = wallet_events(keys, wallets, transfers, supply).select(
        *numbers, F.col("created_lt").alias("lt"), F.lit(None).cast(AMOUNT).alias("balance"), "delta")
    timed = store(with_second(store(set_to.unionByName(moves)), transactions, start, ends, store))

    at = ["holder", "wallet", "second"]
    newest = timed.filter("delta IS NULL").groupBy(at).agg(F.max(F.struct("lt", "balance", "holding")).alias("snap"))
    moved = timed.filter("delta IS NOT NULL") \
        .join(newest.select("wallet", "second", F.col("snap.lt").alias("snap_lt")), ["wallet", "second"], "left") \
        .filter("snap_lt IS NULL OR lt > snap_lt")  # a snapshot holds what happened before it
    steps = newest.select(*at, F.lit(0).alias("is_move"), "snap.holding", F.col("snap.balance").alias("amount")).union(
        moved.groupBy(*at, F.lit(1).alias("is_move"), "holding").agg(F.sum("delta").alias("amount")))

    in_order = Window.partitionBy("wallet").orderBy("second", "is_move")
    snap = F.last(F.when(F.col("is_move") == 0, F.struct("second", "holding")), ignorenulls=True).over(in_order)
    since = Window.partitionBy("wallet", "snap.second").orderBy("second", "is_move")
    return steps.withColumn("snap", snap).filter("snap IS NOT NULL AND holding = snap.holding") \
        .withColumn("balance", F.sum("amount").over(since)) \
        .groupBy(at).agg(F.max_by("balance", "is_move").alias("balance"))


def price_steps(trades: DataFrame, start: int, days: int, base_assets=BASE_ASSETS) -> DataFrame:
    """Price of each token from every second on in which it traded, and from the start of each later day.

    ``trades`` has ``token, at, msg_id, price``; base assets have price 1.  ``share`` is the price as a part of
    the day's highest, ``top``, ``seconds`` how long it lasted that day, and ``area`` the sum of share times seconds
    before it.  These are decimals: differences of such sums stay exact, however far the prices lie apart.
    """
    base = trades.sparkSession.createDataFrame([(token, start, 1.0) for token in base_assets], "token string, second long, price double")
    traded = trades.filter(~F.col("token").isin(*base_assets) & (F.col("at") < start + days * DAY)) \
        .groupBy("token", F.greatest("at", F.lit(start)).alias("second")) \
        .agg(F.max_by("price", F.struct("at", "msg_id")).alias("price")).unionByName(base) \
        .withColumn("day", F.floor((F.col("second") - start) / DAY).cast("int"))
    closing = traded.groupBy("token", "day").agg(F.max_by("price", "second").alias("close"))
    every_day = closing.groupBy("token").agg(F.explode(F.sequence(F.min("day"), F.lit(days - 1))).alias("day"))
    before = Window.partitionBy("token").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    opening = every_day.join(closing, ["token", "day"], "left").select(
        "token", (F.col("day").cast("long") * DAY + start).alias("second"), F.last("close", ignorenulls=True).over(before).alias("price"), "day")
    steps = traded.withColumn("is_trade", F.lit(1)).unionByName(opening.filter("price IS NOT NULL").withColumn("is_trade", F.lit(0))) \
        .groupBy("token", "day", "second").agg(F.max_by("price", "is_trade").alias("price"))

    of_day = Window.partitionBy("token", "day")
    in_order = of_day.orderBy("second")
    day_end = (F.col("day").cast("long") + 1) * DAY + start
    lasted = F.col("share") * F.col("seconds").cast("decimal(5,0)")
    return steps.withColumn("top", F.max("price").over(of_day)) \
        .withColumn("share", F.try_divide("price", "top").cast("decimal(31,30)")) \
        .withColumn("seconds", F.coalesce(F.lead("second").over(in_order), day_end) - F.col("second")) \
        .withColumn("area", F.coalesce(F.sum(lasted).over(in_order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("decimal(38,30)"))


def owner_values(balances: DataFrame, wallets: DataFrame, prices: DataFrame, start: int, days: int, store: Store) -> DataFrame:
    """Mean value over each day's seconds and value at its last one: ``day, owner, mean_value, end_value``.

    Takes the results of ``balance_steps`` and ``price_steps``.  Balances below 0 and tokens
    not yet traded count as 0; owners without any value on a day have no row.
    """
    names = wallets.select("state_id", "owner", "address").dropDuplicates(["state_id"])
    tokens = names.select(F.col("state_id").alias("wallet"), "address").join(wallet_tokens(wallets, "address"), "address") \
        .select("wallet", F.col("jetton_master").alias("token"))
    balances, prices = store(balances.join(tokens, "wallet")), store(prices)
    points = prices.select("token", F.col("second").alias("at"), "day", F.struct("second", "share", "area").alias("point"))
    asked = balances.filter(F.col("second") > start).withColumn("at", F.col("second") + 1)
    passed = (F.col("second") - F.col("point.second")).cast("decimal(5,0)")
    area = F.coalesce(F.col("point.area") + F.col("point.share") * passed, F.lit(0)).cast("decimal(38,29)")
    placed = newest_before(asked, points, "token", "at", "day", "point", store).withColumn("area", area).drop("at", "point") \
        .unionByName(balances.filter(F.col("second") == start).withColumn("area", F.lit(0).cast("decimal(38,29)")))

    def day_of(second):
        return F.floor((second - start) / DAY).cast("int")

    wallet = Window.partitionBy("wallet", "token").orderBy("second")
    spans = placed.withColumn("stop", F.coalesce(F.lead("second").over(wallet), F.lit(start + days * DAY))) \
        .withColumn("stop_area", F.lead("area").over(wallet)).filter("balance > 0") \
        .withColumn("day", F.explode(F.sequence(day_of(F.col("second")), day_of(F.col("stop") - 1))))
    whole = prices.groupBy("token", "day").agg(
        F.sum(F.col("share") * F.col("seconds").cast("decimal(5,0)")).cast("decimal(38,29)").alias("total"),
        F.first("top").alias("top"), F.max_by("price", "second").alias("close"))
    to_end = F.col("stop") >= (F.col("day").cast("long") + 1) * DAY + start
    since = F.when(F.col("day") == day_of(F.col("second")), F.col("area")).otherwise(F.lit(0))
    share = F.when(to_end, F.col("total")).otherwise(F.col("stop_area")) - since
    held = F.col("balance").cast("double")
    values = spans.join(whole, ["token", "day"]).groupBy("day", "holder").agg(
        F.sum(held * F.col("top") * (share.cast("double") / DAY)).alias("mean_value"),
        F.sum(F.when(to_end, held * F.col("close")).otherwise(0.0)).alias("end_value")).filter("mean_value > 0")
    return values.join(names.select(F.col("state_id").alias("holder"), "owner"), "holder").select("day", "owner", "mean_value", "end_value")
