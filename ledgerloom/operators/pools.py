"""Liquidity pools: discovery, reserves, pair inference, prices and TVL.

Reserves come from two places: pools that report them through getter calls
(decoded from landed payloads) and pools whose reserves are recovered from the
chain (their own token wallets, or their native-coin balance).  Prices come from
pools paired with a base asset and propagate one or more hops through pools paired
with an already priced token.  Operators that depend on a build carry
``build_time``; chain-recovered reserves do not and are joined to every build.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import (BASE_ASSETS, LP_TOKEN_PREFIX, MASTER_REPORTING_PLATFORM, MIN_BASE_RESERVE,
                      MIN_PAIR_SWAPS, NANO, NATIVE_COIN, NATIVE_SYMBOL, WALLET_REPORTING_PLATFORM)
from ..functions import payloads as P
from ..functions.numeric import div_round_half_away
from .builds import BuildGrid, assign_builds, assign_spans, sliding_distinct_count
from .swaps import wallet_tokens

RESERVE_COLUMNS = ["platform", "type", "address", "jetton_a", "jetton_b", "balance_a", "balance_b"]
OBSERVATION_COLUMNS = ["last_update_time", "platform", "address", "jetton_a", "jetton_b",
                       "balance_a", "balance_b"]
AMOUNT = "decimal(38,0)"


def pools_by_admin(masters: DataFrame, admin: str, prefix: str = LP_TOKEN_PREFIX) -> DataFrame:
    """Share-token masters issued by ``admin`` whose name starts with ``prefix`` (case-sensitive)."""
    return masters.filter((F.col("admin_address") == admin) & F.col("name").startswith(prefix)) \
        .select("address").distinct()


def pools_by_registry(pools: DataFrame, platform: str) -> DataFrame:
    """Addresses of the platform's inbound swap-registry entries."""
    return pools.filter((F.col("platform") == platform) & (F.col("type") == "in")) \
        .select("address").distinct()


def latest_pool_state(pool_addresses: DataFrame, states: DataFrame) -> DataFrame:
    """Every snapshot at the greatest ``last_tx_lt`` of each pool (ties stay)."""
    s = states.join(pool_addresses.select("address").distinct(), "address", "left_semi")
    newest = F.max("last_tx_lt").over(Window.partitionBy("address"))
    return s.withColumn("_newest", newest).filter(F.col("last_tx_lt") == F.col("_newest")) \
        .select("address", "check_time", "code_hash", "data")


def _int_at(v, pos: int):
    return F.trim(P.text_at(v, f"$.result[{pos}]")).try_cast(AMOUNT)


def decode_reserves(parsed: DataFrame) -> DataFrame:
    """Reserve observations decoded from usable getter payloads, with their landing id.

    Wallet-reporting pools answer one getter with reserves and token wallets;
    master-reporting pools answer two getters at one poll (token roots and
    balances), paired on (pool, check time); the pair lands with its later payload.
    """
    ok = parsed.filter(F.col("reason").isNull())
    pool_data = ok.filter((F.col("source") == WALLET_REPORTING_PLATFORM) & (F.col("method") == "get_pool_data"))
    single = pool_data.select(
        F.col("payload_id").alias("landing"), F.col("check_time").alias("last_update_time"),
        F.col("source").alias("platform"), F.col("subject").alias("address"),
        P.text_at(F.col("v"), "$.result[2]").alias("jetton_a"),
        P.text_at(F.col("v"), "$.result[3]").alias("jetton_b"),
        _int_at(F.col("v"), 0).alias("balance_a"), _int_at(F.col("v"), 1).alias("balance_b"))
    vault = ok.filter(F.col("source") == MASTER_REPORTING_PLATFORM)
    roots = vault.filter(F.col("method") == "get_token_roots").select(
        F.col("payload_id").alias("roots_id"), "check_time", "source", "subject",
        P.text_at(F.col("v"), "$.result[0]").alias("jetton_a"),
        P.text_at(F.col("v"), "$.result[1]").alias("jetton_b"))
    amounts = vault.filter(F.col("method") == "get_balances").select(
        F.col("payload_id").alias("balances_id"), "check_time", "source", "subject",
        _int_at(F.col("v"), 1).alias("balance_a"), _int_at(F.col("v"), 2).alias("balance_b"))
    paired = roots.join(amounts, ["check_time", "source", "subject"]).select(
        F.greatest("roots_id", "balances_id").alias("landing"),
        F.col("check_time").alias("last_update_time"), F.col("source").alias("platform"),
        F.col("subject").alias("address"), "jetton_a", "jetton_b", "balance_a", "balance_b")
    return single.unionByName(paired)


def first_landed(observations: DataFrame) -> DataFrame:
    """One observation per (address, last_update_time): the one that landed first."""
    best = observations.groupBy("address", "last_update_time").agg(
        F.min(F.struct("landing", *[c for c in OBSERVATION_COLUMNS
                                    if c not in ("address", "last_update_time")])).alias("o"))
    return best.select("o.landing", "last_update_time", "o.platform", "address", "o.jetton_a", "o.jetton_b",
                       "o.balance_a", "o.balance_b")


def pool_token_activity(lp_pools: DataFrame, transfers: DataFrame, wallets: DataFrame) -> DataFrame:
    """Two most frequent inbound tokens per registered pool (failed transfers count too)."""
    pools = lp_pools.select(F.col("address").alias("destination_owner")).distinct()
    inbound = transfers.select("msg_id", "source_wallet", "destination_owner") \
        .join(pools, "destination_owner", "left_semi").dropDuplicates(["msg_id"])
    typed = inbound.join(wallet_tokens(wallets, "source_wallet"), "source_wallet")
    counts = typed.groupBy(F.col("destination_owner").alias("address"), "jetton_master").agg(
        F.count(F.lit(1)).alias("transfers_cnt"))
    w = Window.partitionBy("address").orderBy(F.col("transfers_cnt").desc(), F.col("jetton_master").desc())
    return counts.withColumn("activity_rank", F.row_number().over(w)).filter(F.col("activity_rank") <= 2)


def infer_pool_pairs(lp_pools: DataFrame, activity: DataFrame, native: str = NATIVE_COIN) -> DataFrame:
    """Token pair of each registered pool from its registered type and inbound activity."""
    top = activity.groupBy("address").agg(
        F.max(F.when(F.col("activity_rank") == 1, F.col("jetton_master"))).alias("t1"),
        F.max(F.when(F.col("activity_rank") == 2, F.col("jetton_master"))).alias("t2"))
    rows = lp_pools.join(top.filter(F.col("t1").isNotNull()), "address")
    two = F.col("t2").isNotNull()
    a = (F.when(F.col("type") == "ton2token", F.col("t1"))
         .when((F.col("type") == "token2token") & two, F.greatest("t1", "t2")))
    b = (F.when(F.col("type") == "ton2token", F.lit(native))
         .when((F.col("type") == "token2token") & two, F.least("t1", "t2")))
    return rows.select("platform", "type", "address", a.alias("jetton_a"), b.alias("jetton_b"))


def recovered_reserves(pairs: DataFrame, balances: DataFrame, wallets: DataFrame,
                       native_balances: DataFrame) -> DataFrame:
    """Reserves from the pool's own token wallets, or its native balance for ``ton2token`` side b."""
    known = pairs.filter(F.col("jetton_a").isNotNull() & F.col("jetton_b").isNotNull())
    owned = wallets.select(F.col("owner").alias("address"), "jetton_master",
                           F.col("address").alias("wallet_address")).distinct() \
        .join(known.select("address").distinct(), "address", "left_semi")
    held = owned.join(balances.select("wallet_address", "balance"), "wallet_address") \
        .select("address", "jetton_master", "balance")
    side_a = held.select("address", F.col("jetton_master").alias("jetton_a"), F.col("balance").alias("balance_a"))
    side_b = held.select("address", F.col("jetton_master").alias("jetton_b"), F.col("balance").alias("token_b"))
    native = native_balances.select("address", F.col("balance_ton"))
    out = known.join(side_a, ["address", "jetton_a"], "left") \
        .join(side_b, ["address", "jetton_b"], "left") \
        .join(native, "address", "left")
    out = out.withColumn("balance_b", F.when(F.col("type") == "ton2token", F.col("balance_ton"))
                         .otherwise(F.col("token_b")).cast(AMOUNT))
    return out.filter((F.col("balance_a") > 0) & (F.col("balance_b") > 0)).select(RESERVE_COLUMNS).distinct()


def reported_reserves(observations: DataFrame, wallets: DataFrame, grid: BuildGrid | None = None,
                      wallet_platform: str = WALLET_REPORTING_PLATFORM,
                      master_platform: str = MASTER_REPORTING_PLATFORM) -> DataFrame:
    """Newest self-reported reserves per pool, kept only if both are positive.

    Without a grid the newest report overall is used; with a grid, the newest
    report at or before each build (each report serves the builds up to the next).
    Wallet-reporting platforms name token wallets, resolved here to masters.
    """
    obs = observations.filter(F.col("platform").isin(wallet_platform, master_platform))
    if grid is None:
        newest = F.max("last_update_time").over(Window.partitionBy("address"))
        latest = obs.withColumn("_n", newest).filter(F.col("last_update_time") == F.col("_n")).drop("_n")
        keys: list[str] = []
    else:
        times = obs.select("address", "last_update_time").distinct()
        times = times.withColumn("next_time", F.lead("last_update_time").over(
            Window.partitionBy("address").orderBy("last_update_time")))

        def seconds(c):
            return F.unix_micros(c) / F.lit(1_000_000)

        spans = assign_spans(times, seconds(F.col("last_update_time")), seconds(F.col("next_time")), grid)
        latest = obs.join(spans.drop("next_time"), ["address", "last_update_time"])
        keys = ["build_time"]
    latest = latest.filter((F.col("balance_a") > 0) & (F.col("balance_b") > 0))
    tokens = wallet_tokens(wallets)
    by_wallet = latest.filter(F.col("platform") == wallet_platform) \
        .join(tokens.select(F.col("wallet").alias("jetton_a"), F.col("jetton_master").alias("master_a")), "jetton_a") \
        .join(tokens.select(F.col("wallet").alias("jetton_b"), F.col("jetton_master").alias("master_b")), "jetton_b") \
        .select(*keys, "platform", "address", F.col("master_a").alias("jetton_a"),
                F.col("master_b").alias("jetton_b"), "balance_a", "balance_b")
    by_master = latest.filter(F.col("platform") == master_platform).select(
        *keys, "platform", "address", "jetton_a", "jetton_b", "balance_a", "balance_b")
    out = by_wallet.unionByName(by_master).withColumn("type", F.lit("get"))
    return out.select(*keys, *RESERVE_COLUMNS).distinct()


def pair_activity(swaps: DataFrame, grid: BuildGrid, days: int = 30) -> DataFrame:
    """Distinct swap traces per ordered token pair in each build's trailing ``days``.

    Both orders of a pair have the same traces, so they are counted once, with interval events
    per (pair, trace) rather than by copying every swap into each build of its thirty-day window.
    """
    one, other = F.col("swap_src_token"), F.col("swap_dst_token")
    traces = swaps.filter(one.isNotNull() & other.isNotNull()).select(
        "originated_msg_id", F.unix_seconds("swap_time").alias("t"), F.least(one, other).alias("first"), F.greatest(one, other).alias("second"))
    counts = sliding_distinct_count(traces, ["first", "second"], "originated_msg_id", F.col("t"), days * 86400, grid, "swaps_cnt")
    orders = F.array_distinct(F.array(F.struct(F.col("first").alias("jetton_a"), F.col("second").alias("jetton_b")),
                                      F.struct(F.col("second").alias("jetton_a"), F.col("first").alias("jetton_b"))))
    return counts.select("build_time", F.inline(orders), "swaps_cnt")


def _active_pools(reserves: DataFrame, activity: DataFrame, min_swaps: int) -> DataFrame:
    busy = activity.filter(F.col("swaps_cnt") > min_swaps).select("build_time", "jetton_a", "jetton_b")
    return reserves.join(busy, ["build_time", "jetton_a", "jetton_b"], "left_semi")


def reserve_prices(reserves: DataFrame, activity: DataFrame, base_assets=BASE_ASSETS,
                   min_swaps: int = MIN_PAIR_SWAPS, min_base: float = MIN_BASE_RESERVE) -> DataFrame:
    """Price of side-a tokens pooled against a base asset: ``sum(b) / sum(a)``."""
    return base_prices(_active_pools(reserves, activity, min_swaps), base_assets, min_base)


def base_prices(pools: DataFrame, base_assets=BASE_ASSETS, min_base: float = MIN_BASE_RESERVE) -> DataFrame:
    """Reserve prices from pools already known to be busy."""
    sums = pools.filter(F.col("jetton_b").isin(*base_assets)).groupBy("build_time", F.col("jetton_a").alias("address")).agg(
        F.sum("balance_a").alias("a"), F.sum("balance_b").alias("b"))
    return sums.filter(F.col("b").cast("double") > F.lit(float(min_base))).select(
        "build_time", "address", F.try_divide(F.col("b").cast("double"), F.col("a").cast("double")).alias("price"))


def next_prices(pools: DataFrame, priced: DataFrame, hops: int) -> DataFrame:
    """Prices of the tokens that the one-hop rule reaches ``hops`` hops from a reserve price.

    A token gets its price as soon as a pool leads to a priced one, so only tokens
    priced in the hop before can price new ones.
    """
    frontier = priced.filter(F.col("hops") == hops - 1).select("build_time", F.col("address").alias("jetton_b"), F.col("price").alias("pb"))
    value = F.try_divide(F.col("balance_b").cast("double"), F.col("balance_a").cast("double")) * F.col("pb")
    reached = pools.join(frontier, ["build_time", "jetton_b"]).groupBy("build_time", F.col("jetton_a").alias("address")) \
        .agg(F.avg(value).alias("price"))
    return reached.join(priced.select("build_time", "address"), ["build_time", "address"], "left_anti") \
        .withColumn("hops", F.lit(hops))


def hop_prices(reserves: DataFrame, activity: DataFrame, priced: DataFrame,
               min_swaps: int = MIN_PAIR_SWAPS) -> DataFrame:
    """One hop: mean of ``b / a * price(b)`` per side-a token over busy pools with a priced side b."""
    pools = _active_pools(reserves, activity, min_swaps)
    p = priced.select("build_time", F.col("address").alias("jetton_b"), F.col("price").alias("pb"))
    vals = pools.join(p, ["build_time", "jetton_b"]).select(
        "build_time", F.col("jetton_a").alias("address"),
        (F.try_divide(F.col("balance_b").cast("double"), F.col("balance_a").cast("double")) * F.col("pb"))
        .alias("v"))
    return vals.groupBy("build_time", "address").agg(F.avg("v").alias("price"))


def propagated_prices(reserves: DataFrame, activity: DataFrame, direct: DataFrame,
                      min_swaps: int = MIN_PAIR_SWAPS) -> DataFrame:
    """Reserve prices, plus one hop for tokens without one (a reserve price wins)."""
    hop = hop_prices(reserves, activity, direct, min_swaps)
    out = direct.select("build_time", "address", F.col("price").alias("d")).join(
        hop.select("build_time", "address", F.col("price").alias("h")), ["build_time", "address"], "full_outer")
    return out.select("build_time", "address", F.coalesce("d", "h").alias("price"))


def pool_tvl(reserves: DataFrame, prices: DataFrame, base_assets=BASE_ASSETS) -> DataFrame:
    """Value locked per pool in whole TON, by the first applicable rule; unpriced pools drop."""
    pa = prices.select("build_time", F.col("address").alias("jetton_a"), F.col("price").alias("pa"))
    pb = prices.select("build_time", F.col("address").alias("jetton_b"), F.col("price").alias("pb"))
    r = reserves.join(pa, ["build_time", "jetton_a"], "left").join(pb, ["build_time", "jetton_b"], "left")
    a_base = F.col("jetton_a").isin(*base_assets)
    b_base = F.col("jetton_b").isin(*base_assets)
    has_a = F.col("pa").isNotNull()
    has_b = F.col("pb").isNotNull()
    a_val = F.col("balance_a").cast("double") * F.col("pa")
    b_val = F.col("balance_b").cast("double") * F.col("pb")
    whole = F.round(F.lit(1.0) / NANO * F.when(has_a & has_b, a_val + b_val)
                    .when(has_a, 2 * a_val).otherwise(2 * b_val), 0).cast("long")
    tvl = (F.when(b_base, div_round_half_away(F.col("balance_b") * 2, NANO))
           .when(a_base, div_round_half_away(F.col("balance_a") * 2, NANO))
           .when(has_a | has_b, whole))
    return r.withColumn("tvl_ton", tvl).filter(F.col("tvl_ton").isNotNull()).select(
        "build_time", "address", "platform", "jetton_a", "jetton_b", "tvl_ton")


def with_symbols(tvl: DataFrame, masters: DataFrame, native: str = NATIVE_COIN,
                 native_symbol: str = NATIVE_SYMBOL) -> DataFrame:
    """Replace token addresses by symbols; the native coin reads ``TON``, unknown ones null."""
    sym = masters.select(F.col("address").alias("t"), F.col("symbol").alias("s"))
    columns = tvl.columns
    out = tvl
    for side in ("jetton_a", "jetton_b"):
        looked = sym.withColumnRenamed("t", side).withColumnRenamed("s", f"{side}_symbol")
        out = out.join(looked, side, "left").withColumn(
            side, F.when(F.col(side) == native, F.lit(native_symbol)).otherwise(F.col(f"{side}_symbol"))
        ).drop(f"{side}_symbol")
    return out.select(columns)


def as_build(df: DataFrame, grid: BuildGrid) -> DataFrame:
    """Repeat rows that do not depend on the build time once per build of ``grid``.

    Used for chain-recovered reserves, one row per registered pool, so the copy
    count is pools times builds, a parameter-sized product.
    """
    k = F.explode(F.sequence(F.lit(0), F.lit(grid.count - 1)))
    return df.withColumn("_k", k).withColumn("build_time", grid.build_time(F.col("_k"))).drop("_k")


__all__ = [
    "pools_by_admin", "pools_by_registry", "latest_pool_state", "decode_reserves", "first_landed",
    "pool_token_activity", "infer_pool_pairs", "recovered_reserves", "reported_reserves",
    "pair_activity", "reserve_prices", "base_prices", "next_prices", "hop_prices", "propagated_prices", "pool_tvl",
    "with_symbols", "as_build", "assign_builds",
]
