"""Swap reconstruction from token transfers, messages and transactions.

Three swap shapes are recognised:

* token to native coin on a direct pool: the transfer into a ``token2ton`` pool
  is followed by four messages whose last one pays the seller;
* native coin to token on a direct pool: the pool's payout transfer is traced back
  to the buyer's paying message;
* token to token: two transfers of one trace, into an ``in`` pool and out of an
  ``out`` pool of the same platform, whose legs are adjacent in time.

The chain walks are equi-joins on transaction ids, never joins on the pool
address, so a hot pool never concentrates a join on one task.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import NATIVE_COIN, NATIVE_SWAP_FEE

SWAP_COLUMNS = [
    "msg_id", "originated_msg_id", "platform", "swap_time",
    "swap_src_owner", "swap_src_token", "swap_src_amount",
    "swap_dst_owner", "swap_dst_token", "swap_dst_amount",
]

RESOLVED_COLUMNS = [
    "msg_id", "originated_msg_id", "query_id", "created_lt", "utime", "source_wallet",
    "source_owner", "destination_owner", "amount", "sub_op", "jetton_master", "swap_time",
]


def wallet_tokens(wallets: DataFrame, name: str = "wallet") -> DataFrame:
    """Distinct (wallet address, token) pairs of the wallet snapshots.

    Tokens are collected per wallet, so the rows are shuffled once, by the wallet they are joined on.
    """
    return wallets.groupBy(F.col("address").alias(name)).agg(F.collect_set(F.struct("jetton_master")).alias("tokens")) \
        .select(name, F.inline("tokens"))


def resolve_transfers(transfers: DataFrame, wallets: DataFrame, dedup: bool = True) -> DataFrame:
    """Successful transfers with the token of the sending wallet.

    Transfers from unknown wallets drop out; a wallet naming several tokens gives
    one row per token.  With ``dedup`` repeated transfer rows appear once; the
    swap shapes skip it because their results are made distinct anyway, which
    saves a shuffle of the whole transfer table.
    """
    ok = transfers.filter(F.col("successful")).drop("successful")
    if dedup:
        ok = ok.dropDuplicates(["msg_id"])
    resolved = ok.join(wallet_tokens(wallets, "source_wallet"), "source_wallet")
    added = [c for c in ok.columns if c not in RESOLVED_COLUMNS]
    return resolved.withColumn("swap_time", F.timestamp_seconds("utime")).select(*RESOLVED_COLUMNS, *added)


def followed_sales(transfers: DataFrame, pools: DataFrame, messages: DataFrame, transactions: DataFrame) -> DataFrame:
    """Transfers into a ``token2ton`` pool with a matching opcode, with its platform and the transaction ``tx3`` they lead to.

    Walks m1 -> t1 -> m2 -> t2 -> m3 -> t3, where every transaction must exist.
    """
    pool_ops = (pools.filter((F.col("type") == "token2ton") & F.col("sub_op").isNotNull())
                .select("platform", F.col("address").alias("destination_owner"), "sub_op")
                .distinct())
    sells = transfers.join(pool_ops, ["destination_owner", "sub_op"])
    tx_ids = transactions.select("tx_id").distinct()

    def existing(df, col):  # an inner join, as Spark moves a semi join on to all messages
        return df.join(tx_ids.withColumnRenamed("tx_id", col), col)

    def hop(df, src, dst):
        nxt = messages.select(F.col("out_tx_id").alias(src), F.col("in_tx_id").alias(dst))
        return existing(df.join(nxt, src), dst)

    step = sells.join(messages.select("msg_id", F.col("in_tx_id").alias("tx1")), "msg_id")
    step = existing(step, "tx1")
    step = hop(step, "tx1", "tx2")
    return hop(step, "tx2", "tx3").drop("tx1", "tx2")


def paid_sales(sales: DataFrame, payments: DataFrame, native: str = NATIVE_COIN) -> DataFrame:
    """Swaps of the followed sales, with their token, whose last message m4, one of ``payments``, pays the seller."""
    paid = sales.join(
        payments.select(F.col("out_tx_id").alias("tx3"), F.col("destination").alias("source_owner"),
                        F.col("value").alias("swap_dst_amount")),
        ["tx3", "source_owner"])
    return paid.select(
        "msg_id", "originated_msg_id", "platform", "swap_time",
        F.col("source_owner").alias("swap_src_owner"),
        F.col("jetton_master").alias("swap_src_token"),
        F.col("amount").alias("swap_src_amount"),
        F.col("source_owner").alias("swap_dst_owner"),
        F.lit(native).alias("swap_dst_token"),
        "swap_dst_amount",
    )


def token_to_native_swaps(resolved: DataFrame, pools: DataFrame, messages: DataFrame,
                          transactions: DataFrame, native: str = NATIVE_COIN) -> DataFrame:
    """Token sold for the native coin on a ``token2ton`` pool with a matching opcode.

    Walks m1 -> t1 -> m2 -> t2 -> m3 -> t3 -> m4, where every transaction must
    exist and m4 pays the original sender; the output amount is m4's value.
    Repeated message rows only repeat result rows, which the final distinct
    removes, so messages are not deduplicated first.
    """
    return paid_sales(followed_sales(resolved, pools, messages, transactions), messages, native).distinct()


def native_to_token_swaps(resolved: DataFrame, pools: DataFrame, messages: DataFrame,
                          native: str = NATIVE_COIN, fee: int = NATIVE_SWAP_FEE, dedup: bool = True) -> DataFrame:
    """Native coin paid for a token: a ``ton2token`` pool's payout and the buyer's message.

    m2 is a message into the transaction that sent the payout message m1, sent by
    the recipient; the registry row matching m2's destination and opcode names the
    platform.  The input amount is m2's value minus the fixed fee and may be negative.
    """
    payers = (pools.filter(F.col("type") == "ton2token")
              .select(F.col("address").alias("source_owner")).distinct())
    payouts = resolved.join(payers, "source_owner", "left_semi")
    step = payouts.join(messages.select("msg_id", F.col("out_tx_id").alias("tx0")), "msg_id")
    platforms = (pools.filter(F.col("sub_op").isNotNull())
                 .select("platform", F.col("address").alias("pay_destination"),
                         F.col("sub_op").alias("pay_op")).distinct())
    # The small registry picks the paying messages before these are shuffled.
    payments = messages.select(
        F.col("in_tx_id").alias("tx0"), F.col("source").alias("destination_owner"), F.col("destination").alias("pay_destination"),
        F.col("op").alias("pay_op"), F.col("value").alias("pay_value")).join(platforms, ["pay_destination", "pay_op"])
    step = step.join(payments, ["tx0", "destination_owner"])
    swaps = step.select(
        "msg_id", "originated_msg_id", "platform", "swap_time",
        F.col("destination_owner").alias("swap_src_owner"),
        F.lit(native).alias("swap_src_token"),
        (F.col("pay_value") - F.lit(Decimal(fee))).cast("decimal(38,0)").alias("swap_src_amount"),
        F.col("destination_owner").alias("swap_dst_owner"),
        F.col("jetton_master").alias("swap_dst_token"),
        F.col("amount").alias("swap_dst_amount"),
    )
    return swaps.distinct() if dedup else swaps


def paired_swaps(resolved: DataFrame, pools: DataFrame, outgoing: DataFrame | None = None, dedup: bool = True) -> DataFrame:
    """Token-for-token swaps made of two legs of one trace and query id.

    Leg 1 goes into an ``in`` pool and leg 2 comes out of an ``out`` pool of the
    same platform; a null registry opcode matches any, otherwise it must equal
    leg 1's forwarded opcode.  Legs are ranked per trace by logical time (ties
    share a rank) and only pairs of adjacent rank are kept.  The pair join is on
    (trace, query id, trader, platform), never on the pool alone, so a hot pool
    does not concentrate the join.  Transfers out of pools are looked for in ``outgoing``
    if it is given, else in ``resolved`` too.
    """
    legs = resolved.filter(F.col("query_id").isNotNull())
    out_legs = legs if outgoing is None else outgoing.filter(F.col("query_id").isNotNull())
    in_pools = (pools.filter(F.col("type") == "in")
                .select("platform", F.col("address").alias("destination_owner"),
                        F.col("sub_op").alias("pool_op")).distinct())
    out_pools = (pools.filter(F.col("type") == "out")
                 .select("platform", F.col("address").alias("source_owner"),
                         F.col("sub_op").alias("pool_op")).distinct())
    first = legs.join(in_pools, "destination_owner")
    first = first.filter(F.col("pool_op").isNull() | (F.col("pool_op") == F.col("sub_op")))
    first = first.select(
        "platform", "originated_msg_id", "query_id",
        F.col("source_owner").alias("trader"),
        F.col("msg_id").alias("msg_id_1"), F.col("created_lt").alias("lt_1"),
        F.col("sub_op").alias("op_1"), F.col("swap_time"),
        F.col("jetton_master").alias("token_1"), F.col("amount").alias("amount_1"))
    second = out_legs.join(out_pools, "source_owner").select(
        "platform", "originated_msg_id", "query_id",
        F.col("destination_owner").alias("trader"),
        F.col("msg_id").alias("msg_id_2"), F.col("created_lt").alias("lt_2"),
        F.col("pool_op").alias("out_op"),
        F.col("jetton_master").alias("token_2"), F.col("amount").alias("amount_2"))
    pairs = first.join(second, ["originated_msg_id", "query_id", "trader", "platform"]).filter(
        (F.col("msg_id_1") != F.col("msg_id_2"))
        & (F.col("token_1") != F.col("token_2"))
        & (F.col("lt_1") < F.col("lt_2"))
        & (F.col("out_op").isNull() | (F.col("out_op") == F.col("op_1"))))
    # Adjacent ranks: no other leg of the trace has leg 1's time or one between both times.
    # Each pair stands at the times of both its legs, so one pass over the trace sees them all.
    legs_at = pairs.select("*", F.posexplode(F.array("lt_1", "lt_2")).alias("side", "lt")) \
        .withColumn("leg", F.when(F.col("side") == 0, F.col("msg_id_1")).otherwise(F.col("msg_id_2")))
    newest_first = Window.partitionBy("originated_msg_id").orderBy(F.col("lt").desc())
    same_time = newest_first.rangeBetween(Window.currentRow, Window.currentRow)
    adjacent = legs_at.select(
        "*", F.min("lt").over(newest_first.rangeBetween(Window.unboundedPreceding, -1)).alias("next_lt"),
        (F.min("leg").over(same_time) == F.max("leg").over(same_time)).alias("alone")) \
        .filter((F.col("side") == 0) & F.col("alone") & (F.col("lt_2") == F.col("next_lt")))
    swaps = adjacent.select(
        F.col("msg_id_1").alias("msg_id"), "originated_msg_id", "platform", "swap_time",
        F.col("trader").alias("swap_src_owner"), F.col("token_1").alias("swap_src_token"),
        F.col("amount_1").alias("swap_src_amount"), F.col("trader").alias("swap_dst_owner"),
        F.col("token_2").alias("swap_dst_token"), F.col("amount_2").alias("swap_dst_amount"),
    )
    return swaps.distinct() if dedup else swaps


def dex_swaps(*parts: DataFrame, dedup: bool = True) -> DataFrame:
    """Union of the reconstructed swap shapes, distinct (the swap mart's rows) unless ``dedup`` is off."""
    out = parts[0].select(SWAP_COLUMNS)
    for part in parts[1:]:
        out = out.unionByName(part.select(SWAP_COLUMNS))
    return out.distinct() if dedup else out


def reconstruct_swaps(transfers: DataFrame, wallets: DataFrame, messages: DataFrame,
                      transactions: DataFrame, pools: DataFrame,
                      native: str = NATIVE_COIN, fee: int = NATIVE_SWAP_FEE,
                      since: int | None = None, until: int | None = None, dedup: bool = True, keep=None) -> DataFrame:
    """All swaps from raw inputs, or those with ``since < swap time <= until`` in epoch seconds.

    Each shape first keeps the transfers that touch its kind of registered pool
    (a join against the small registry), and only those are joined to the wallet
    table, instead of resolving every transfer.  A time window reaches the scan: the
    swap's time is that of its transfer, or of the first leg of a pair.  Traces with such
    a leg are kept whole, as the ranks of legs depend on all of them.  Without ``dedup`` a swap
    may be repeated, for callers that count distinct traces; columns that they don't use are
    then never shuffled.  ``keep`` may store the sales for the native coin once they are followed:
    their few ids then pick the payments, before the addresses and amounts of all messages are shuffled.
    """
    recent = transfers
    if since is not None:
        recent = recent.filter(F.col("utime") > since)
    if until is not None:
        recent = recent.filter(F.col("utime") <= until)

    def touching(types, side, rows=recent):
        addresses = pools.filter(F.col("type").isin(*types)).select(F.col("address").alias(side)).distinct()
        return rows.join(addresses, side, "left_semi")

    def resolved(df):
        return resolve_transfers(df, wallets, dedup=False)

    legs = [touching(["in"], "destination_owner", transfers), touching(["out"], "source_owner", transfers)]
    if recent is not transfers:
        traces = touching(["in"], "destination_owner").select("originated_msg_id").distinct()
        legs = [side.join(traces, "originated_msg_id", "left_semi") for side in legs]
    pairs = paired_swaps(resolved(legs[0]), pools, resolved(legs[1]), dedup=False)
    if since is not None:
        pairs = pairs.filter(F.col("swap_time") > F.timestamp_seconds(F.lit(since)))
    if until is not None:
        pairs = pairs.filter(F.col("swap_time") <= F.timestamp_seconds(F.lit(until)))
    sales, payments = followed_sales(touching(["token2ton"], "destination_owner"), pools, messages, transactions), messages
    if keep is not None:
        sales = keep(sales.filter(F.col("successful")))
        payments = messages.join(sales.select(F.col("tx3").alias("out_tx_id")), "out_tx_id", "left_semi")
    return dex_swaps(
        pairs, paid_sales(resolved(sales), payments, native),
        native_to_token_swaps(resolved(touching(["ton2token"], "source_owner")), pools, messages,
                              native, fee, dedup=False),
        dedup=dedup)
