"""Token balances rolled forward from wallet snapshots.

A wallet's latest stored snapshot gives its opening balance at logical time L;
successful transfers, mints and burns strictly after L move it.  All rules are
joins on wallet or (owner, token) keys followed by one aggregation per wallet,
so partial sums are formed map-side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import NATIVE_COIN
from .swaps import wallet_tokens

AMOUNT = "decimal(38,0)"


def wallet_snapshots(wallets: DataFrame, states: DataFrame) -> DataFrame:
    """Distinct wallet rows joined to their account state (missing states drop out)."""
    w = wallets.dropDuplicates(["state_id"])
    s = states.select("state_id", "last_tx_lt")
    return w.join(s, "state_id").select(
        "owner", F.col("address").alias("wallet_address"), "jetton_master", "balance",
        "last_tx_lt", "state_id")


def latest_wallet_state(wallets: DataFrame, states: DataFrame) -> DataFrame:
    """Every snapshot at the greatest ``last_tx_lt`` of its (owner, wallet); ties stay.

    A null owner forms its own group.
    """
    snaps = wallet_snapshots(wallets, states)
    group = Window.partitionBy("owner", "wallet_address")
    return snaps.withColumn("_newest", F.max("last_tx_lt").over(group)) \
        .filter(F.col("last_tx_lt") == F.col("_newest")).select(
            "owner", "wallet_address", "jetton_master", "balance", "last_tx_lt", "state_id")


def opening_balances(wallets: DataFrame, states: DataFrame, at_lt: int | None = None) -> DataFrame:
    """One opening row per (owner, wallet): the newest snapshot, greatest balance among ties.

    Only snapshots with a known owner count; with ``at_lt`` only snapshots at or
    before that logical time are eligible.
    """
    snaps = wallet_snapshots(wallets, states).filter(F.col("owner").isNotNull())
    if at_lt is not None:
        snaps = snaps.filter(F.col("last_tx_lt") <= F.lit(at_lt))
    best = snaps.groupBy("owner", "wallet_address").agg(
        F.max(F.struct("last_tx_lt", "balance", "jetton_master")).alias("s"))
    return best.select("owner", "wallet_address", F.col("s.jetton_master").alias("jetton_master"),
                       F.col("s.last_tx_lt").alias("last_tx_lt"), F.col("s.balance").alias("balance"))


def wallet_events(keys: DataFrame, wallets: DataFrame, transfers: DataFrame, supply: DataFrame) -> DataFrame:
    """Successful transfers, mints and burns of the wallets in ``keys``, as signed changes.

    ``keys`` holds owner, wallet_address and jetton_master.  Its other columns are
    returned beside type, created_lt and delta, for the caller to filter on.
    """
    ok = transfers.filter(F.col("successful")) \
        .select("msg_id", "created_lt", "source_wallet", "destination_owner", "amount").dropDuplicates(["msg_id"])
    ops = supply.filter(F.col("successful") & F.col("kind").isin("mint", "burn")) \
        .select(F.col("wallet").alias("wallet_address"), "kind", "amount", "created_lt", "utime").distinct()
    out = [*[c for c in keys.columns if c != "jetton_master"], "type", "created_lt", "delta"]

    def change(rows: DataFrame, kind, delta) -> DataFrame:
        return rows.withColumn("type", kind).withColumn("delta", delta.cast(AMOUNT)).select(out)

    outs = ok.withColumnRenamed("source_wallet", "wallet_address").join(keys, "wallet_address")
    ins = ok.join(wallet_tokens(wallets, "source_wallet"), "source_wallet") \
        .withColumnRenamed("destination_owner", "owner").join(keys, ["owner", "jetton_master"])
    supplied = ops.join(keys, "wallet_address")
    signed = F.when(F.col("kind") == "burn", -F.col("amount")).otherwise(F.col("amount"))
    return change(outs, F.lit("transfer_out"), -F.col("amount")) \
        .unionByName(change(ins, F.lit("transfer_in"), F.col("amount"))) \
        .unionByName(change(supplied, F.col("kind"), signed))


def balance_changes(wallets: DataFrame, states: DataFrame, transfers: DataFrame, supply: DataFrame,
                    at_lt: int | None = None, followed: DataFrame | None = None, keep=lambda df: df) -> DataFrame:
    """Signed ledger: opening balance, transfers out and in, mints and burns.

    Columns: owner, wallet_address, type, lt, delta.  Summing ``delta`` per
    (owner, wallet_address) gives the current balance.  With ``followed``, a small part
    of the rows of ``wallets``, only these wallets are followed.  ``keep`` may store the
    opening balances, which every kind of change reads.
    """
    if followed is not None:  # only what touches these wallets is then made distinct and joined
        own, owners = followed.select(F.col("address").alias("source_wallet")), followed.select(F.col("owner").alias("destination_owner"))
        transfers = transfers.join(own.distinct(), "source_wallet", "left_semi") \
            .unionByName(transfers.join(owners.distinct(), "destination_owner", "left_semi"))
    opening = keep(opening_balances(wallets if followed is None else followed, states, at_lt))
    if at_lt is not None:
        transfers, supply = (df.filter(F.col("created_lt") <= F.lit(at_lt)) for df in (transfers, supply))
    open_rows = opening.select("owner", "wallet_address", F.lit("balance").alias("type"),
                               F.col("last_tx_lt").alias("lt"), F.col("balance").alias("delta"))
    keys = opening.select("owner", "wallet_address", "jetton_master", F.col("last_tx_lt").alias("open_lt"))
    events = wallet_events(keys, wallets, transfers, supply).filter(F.col("created_lt") > F.col("open_lt"))
    return open_rows.unionByName(events.select("owner", "wallet_address", "type", F.col("created_lt").alias("lt"), "delta"))


def snapshots_in_order(wallets: DataFrame, states: DataFrame) -> DataFrame:
    """One snapshot per (owner, wallet, logical time), the greatest balance among ties."""
    snaps = wallet_snapshots(wallets, states).filter(F.col("owner").isNotNull())
    return snaps.groupBy("owner", "wallet_address", F.col("last_tx_lt").alias("lt")).agg(
        F.max(F.struct("balance", "jetton_master")).alias("s")).select("owner", "wallet_address", "lt", "s.*")


def balance_drift(wallets: DataFrame, states: DataFrame, transfers: DataFrame, supply: DataFrame) -> DataFrame:
    """Snapshots that differ from the one before them rolled forward: a sign of missing events."""
    order = Window.partitionBy("owner", "wallet_address").orderBy("lt")
    steps = snapshots_in_order(wallets, states).select(
        "owner", "wallet_address", "lt", F.col("balance").alias("stored"), F.lag("lt").over(order).alias("previous_lt"),
        F.lag("balance").over(order).alias("previous"), F.lag("jetton_master").over(order).alias("jetton_master")) \
        .filter(F.col("previous_lt").isNotNull())
    keys = steps.select("owner", "wallet_address", "jetton_master", "previous_lt", "lt")
    moved = wallet_events(keys, wallets, transfers, supply) \
        .filter((F.col("created_lt") > F.col("previous_lt")) & (F.col("created_lt") <= F.col("lt"))) \
        .groupBy("owner", "wallet_address", "lt").agg(F.sum("delta").alias("moved"))
    expected = (F.col("previous") + F.coalesce("moved", F.lit(0))).cast(AMOUNT)
    return steps.join(moved, ["owner", "wallet_address", "lt"], "left").withColumn("expected", expected) \
        .filter(F.col("stored") != F.col("expected")).select(
            "owner", "wallet_address", "previous_lt", "lt", "stored", "expected",
            (F.col("stored") - F.col("expected")).cast(AMOUNT).alias("drift"))


def balance_spans(wallets: DataFrame, states: DataFrame, transfers: DataFrame, supply: DataFrame,
                  day_ends: list[int]) -> DataFrame:
    """Balance of every wallet at the ascending logical times ``day_ends``, as spans of days: owner, wallet_address, first, stop, balance, moves.

    ``day`` counts from 0.  A snapshot's ``balance`` serves the days from ``first`` to before ``stop``, changed by
    ``moves``, the sum of its events per day, so a busy wallet holds one entry a day.
    """
    def day_of(lt):  # first day whose end is at or after a logical time
        return F.size(F.filter(F.array(*[F.lit(end).cast("long") for end in day_ends]), lambda end: end < lt))

    order = Window.partitionBy("owner", "wallet_address").orderBy("lt")
    spans = snapshots_in_order(wallets, states).withColumn("next_lt", F.lead("lt").over(order)).select(
        "owner", "wallet_address", "jetton_master", "balance", F.col("lt").alias("open_lt"), day_of(F.col("lt")).alias("first"),
        F.when(F.col("next_lt").isNull(), len(day_ends)).otherwise(day_of(F.col("next_lt"))).alias("stop")) \
        .filter(F.col("first") < F.col("stop"))
    key = ["owner", "wallet_address", "open_lt"]
    moves = wallet_events(spans.drop("balance", "first"), wallets, transfers, supply) \
        .filter(F.col("created_lt") > F.col("open_lt")).withColumn("day", day_of(F.col("created_lt"))) \
        .filter(F.col("day") < F.col("stop")).groupBy(*key, "day").agg(F.sum("delta").alias("moved")) \
        .groupBy(key).agg(F.collect_list(F.struct("day", "moved")).alias("moves"))
    return spans.join(moves, key, "left").select("owner", "wallet_address", "first", "stop", "balance", "moves")


def holdings(spans: DataFrame, wallets: DataFrame) -> DataFrame:
    """Each owner's holding of a token per day: the sum of the owner's positive balances in it.

    Takes the result of ``balance_spans``.  Spans are brought together by token and owner before they are
    laid out as days, so no row per day is shuffled.
    """
    def moved_by(day):
        until = F.filter(F.coalesce("moves", F.array()), lambda move: move["day"] <= day)
        return F.aggregate(until, F.lit(0).cast(AMOUNT), lambda total, move: (total + move["moved"]).cast(AMOUNT))

    owned = spans.join(wallet_tokens(wallets, "wallet_address"), "wallet_address") \
        .select(F.col("jetton_master").alias("token"), "owner", "first", "stop", "balance", "moves").repartition("token", "owner")
    return owned.withColumn("day", F.explode(F.sequence("first", F.col("stop") - 1))) \
        .withColumn("balance", (F.col("balance") + moved_by(F.col("day"))).cast(AMOUNT)).filter(F.col("balance") > 0) \
        .groupBy("day", "token", "owner").agg(F.sum("balance").cast(AMOUNT).alias("holding"))


def concentration(held: DataFrame, top: int = 10) -> DataFrame:
    """Holders, held amount and the share of the ``top`` largest holdings per day and token."""
    largest = Window.partitionBy("day", "token").orderBy(F.col("holding").desc(), "owner")
    tops = held.withColumn("place", F.row_number().over(largest)).filter(F.col("place") <= top) \
        .groupBy("day", "token").agg(F.sum("holding").alias("top"))
    return held.groupBy("day", "token").agg(F.count(F.lit(1)).alias("holders"), F.sum("holding").cast(AMOUNT).alias("held")) \
        .join(tops, ["day", "token"]).select(
            "day", "token", "holders", "held", (F.col("top").cast("double") / F.col("held").cast("double")).alias("top10_share"))


def token_balances(changes: DataFrame) -> DataFrame:
    """Balance per (owner, wallet_address) as the sum of its ledger; negatives stay."""
    return changes.groupBy("owner", "wallet_address").agg(
        F.sum("delta").cast(AMOUNT).alias("balance"))


def holder_counts(balances: DataFrame, wallets: DataFrame, approximate: bool = False,
                  rsd: float = 0.01) -> DataFrame:
    """Distinct non-null owners with a positive balance, per token of the wallet."""
    held = balances.filter((F.col("balance") > 0) & F.col("owner").isNotNull()) \
        .join(wallet_tokens(wallets, "wallet_address"), "wallet_address")
    if approximate:
        agg = F.approx_count_distinct("owner", rsd).alias("total_holders")
    else:
        agg = F.count_distinct("owner").alias("total_holders")
    return held.groupBy(F.col("jetton_master").alias("token")).agg(agg) \
        .select("token", F.col("total_holders").cast("long"))


def balance_audit(balances: DataFrame, wallets: DataFrame) -> DataFrame:
    """Per-token totals of the balance mart: wallets, sum, negative and zero wallets."""
    b = balances.join(wallet_tokens(wallets, "wallet_address"), "wallet_address")
    return b.groupBy(F.col("jetton_master").alias("token")).agg(
        F.count(F.lit(1)).alias("wallets"),
        F.sum("balance").cast(AMOUNT).alias("total_balance"),
        F.count_if(F.col("balance") < 0).alias("negative_wallets"),
        F.count_if(F.col("balance") == 0).alias("zero_wallets"),
    )


def latest_account_state(states: DataFrame, addresses: DataFrame) -> DataFrame:
    """Newest account snapshot (greatest lt, then greatest balance) of each address."""
    s = states.join(addresses.select("address").distinct(), "address", "left_semi")
    best = s.groupBy("address").agg(F.max(F.struct("last_tx_lt", "balance")).alias("s"))
    return best.select("address", F.col("s.last_tx_lt").alias("last_tx_lt"),
                       F.col("s.balance").alias("balance"))


def native_balances(pool_addresses: DataFrame, states: DataFrame, messages: DataFrame,
                    transactions: DataFrame) -> DataFrame:
    """Native-coin balance of each pool: latest snapshot plus later settled messages.

    Incoming messages add ``value - fee`` of the receiving transaction, outgoing
    ones subtract ``value + fee`` of the sending transaction; only transactions
    after the snapshot with both result codes 0 count.  A fee is charged once per
    message.
    """
    pools = pool_addresses.select("address").distinct()
    snap = latest_account_state(states, pools)
    msgs = messages.select("msg_id", "in_tx_id", "out_tx_id", "source", "destination", "value").filter(F.col("value").isNotNull())

    def of_pools(side):  # copies are dropped among the pools' messages only
        return msgs.join(pools.withColumnRenamed("address", side), side, "left_semi").dropDuplicates(["msg_id"])

    settled = transactions.filter((F.col("action_result_code") == 0) & (F.col("compute_exit_code") == 0)) \
        .select("tx_id", "lt", "fee")
    lts = snap.select("address", F.col("last_tx_lt").alias("open_lt"))

    inbound = of_pools("destination").join(lts.withColumnRenamed("address", "destination"), "destination") \
        .join(settled.withColumnRenamed("tx_id", "in_tx_id"), "in_tx_id") \
        .filter(F.col("lt") > F.col("open_lt")) \
        .select(F.col("destination").alias("address"), (F.col("value") - F.col("fee")).alias("delta"))
    outbound = of_pools("source").join(lts.withColumnRenamed("address", "source"), "source") \
        .join(settled.withColumnRenamed("tx_id", "out_tx_id"), "out_tx_id") \
        .filter(F.col("lt") > F.col("open_lt")) \
        .select(F.col("source").alias("address"), (-(F.col("value") + F.col("fee"))).alias("delta"))
    moved = inbound.unionByName(outbound).groupBy("address").agg(F.sum("delta").alias("moved"))
    return snap.join(moved, "address", "left").select(
        "address", "last_tx_lt",
        (F.col("balance") + F.coalesce(F.col("moved"), F.lit(0))).cast(AMOUNT).alias("balance_ton"))


def native_pools(pairs: DataFrame, native: str = NATIVE_COIN) -> DataFrame:
    """Pools whose side b is the native coin."""
    return pairs.filter(F.col("jetton_b") == native).select("address").distinct()


__all__ = [
    "wallet_snapshots", "latest_wallet_state", "opening_balances", "wallet_events", "balance_changes",
    "snapshots_in_order", "balance_drift", "balance_spans", "holdings", "concentration",
    "token_balances", "holder_counts", "balance_audit", "latest_account_state",
    "native_balances", "native_pools",
]
