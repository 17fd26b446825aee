"""Pool discovery, reserve and TVL jobs."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from ..config import (BASE_ASSETS, DEFAULT_AS_OF, DEFAULT_BACKFILL_START, LP_TOKEN_PREFIX,
                      MASTER_REPORTING_PLATFORM, MIN_BASE_RESERVE, MIN_PAIR_SWAPS, PAIR_ACTIVITY_DAYS,
                      TVL_BUILD_STEP, WALLET_REPORTING_PLATFORM)
from ..functions.timecols import ts_lit
from ..operators import balances as B
from ..operators import pools as L
from ..operators import tickers as T
from ..operators.builds import BuildGrid
from ..operators.routes import best_routes, closure_by_build, lasting_shifts, pool_values
from ..session import shared_dir
from ..sources.sinks import append_builds, append_new, logged_builds, mark_for_recheck, refresh_mart
from .common import (OBSERVATION_SCHEMA, as_instant, history_path, ledger,
                     mart_path, materialize, swaps_of)

RESERVE_KEY = ["address"]


def default_admin(lg) -> DataFrame:
    """Admin of the router-style platform's share tokens: its inbound registry address."""
    return lg.dex_pools.filter((F.col("platform") == WALLET_REPORTING_PLATFORM) & (F.col("type") == "in")) \
        .select(F.col("address").alias("admin_address")).distinct()


def discovered_pools(lg, admin: str | None = None, prefix: str = LP_TOKEN_PREFIX,
                     platform: str = MASTER_REPORTING_PLATFORM) -> DataFrame:
    """Union of share-token pools of the router platform and registry pools of the vault platform."""
    return lp_pools(lg, admin, prefix).unionByName(L.pools_by_registry(lg.dex_pools, platform)).distinct()


def lp_pools(lg, admin: str | None = None, prefix: str = LP_TOKEN_PREFIX) -> DataFrame:
    if admin is not None:
        return L.pools_by_admin(lg.masters, admin, prefix)
    masters = lg.masters.filter(F.col("name").startswith(prefix))
    return masters.join(default_admin(lg), "admin_address", "left_semi").select("address").distinct()


def lp_pools_by_admin(spark: SparkSession, location: str, admin: str | None = None,
                      prefix: str = LP_TOKEN_PREFIX) -> DataFrame:
    """Share-token masters of the router platform's admin."""
    return lp_pools(ledger(spark, location), admin, prefix)


def pools_by_registry(spark: SparkSession, location: str, platform: str = MASTER_REPORTING_PLATFORM) -> DataFrame:
    """Vault platform pools from the swap registry's inbound entries."""
    return L.pools_by_registry(ledger(spark, location).dex_pools, platform)


def latest_pool_state(spark: SparkSession, location: str) -> DataFrame:
    """Newest account snapshot of each discovered pool (the getter-call input)."""
    lg = ledger(spark, location)
    return L.latest_pool_state(discovered_pools(lg), lg.states)


def _decoded(lg) -> DataFrame:
    return L.decode_reserves(T.parse_payloads(lg.payloads))


def decode_pool_reserves(spark: SparkSession, location: str) -> DataFrame:
    """Reserve observations decoded from landed getter results."""
    return _decoded(ledger(spark, location)).drop("landing").distinct()


def first_observations(lg) -> DataFrame:
    """One observation per (pool, time), the first to land (the append-if-absent result)."""
    return L.first_landed(_decoded(lg)).drop("landing")


def observation_append_new(spark: SparkSession, location: str, path: str | None = None) -> DataFrame:
    """Append decoded observations whose (address, time) is absent; return the table."""
    lg = ledger(spark, location)
    target = path or mart_path(spark, location, "pool_observations")
    return append_new(spark, first_observations(lg), target, ["address", "last_update_time"],
                      OBSERVATION_SCHEMA)


def pool_getter_ingest(spark: SparkSession, location: str, path: str | None = None) -> DataFrame:
    """Whole reserve-polling job over landed getter results.

    Prepares the latest pool states (the getter input), quarantines unusable
    payloads, appends new observations of discovered pools and marks the polled
    pools for recheck.  Returns the observation table.
    """
    lg = ledger(spark, location)
    base = path or mart_path(spark, location, "pool_polling")
    pools = materialize(discovered_pools(lg))
    refresh_mart(L.latest_pool_state(pools, lg.states), f"{base}/pool_states", None)
    parsed = T.parse_payloads(lg.payloads)
    getters = parsed.filter(F.col("source").isin(WALLET_REPORTING_PLATFORM, MASTER_REPORTING_PLATFORM))
    refresh_mart(T.quarantine(getters), f"{base}/quarantine", ["payload_id"])
    obs = L.first_landed(L.decode_reserves(parsed)).drop("landing").join(pools, "address", "left_semi")
    table = append_new(spark, obs, f"{base}/observations", ["address", "last_update_time"], OBSERVATION_SCHEMA)
    refresh_mart(recheck_marks(lg, pools), f"{base}/accounts", ["address"])
    return table


def account_checks(lg) -> DataFrame:
    """The indexer's account check table: newest check time per account."""
    return lg.states.groupBy("address").agg(F.max("check_time").alias("last_check_time"))


def recheck_marks(lg, pools: DataFrame) -> DataFrame:
    return mark_for_recheck(account_checks(lg), pools)


def pools_mark_recheck(spark: SparkSession, location: str) -> DataFrame:
    """Account check table with the check time of every discovered pool nulled."""
    lg = ledger(spark, location)
    return recheck_marks(lg, discovered_pools(lg))


def pool_token_activity(spark: SparkSession, location: str) -> DataFrame:
    """Two most frequent inbound tokens per registered liquidity pool."""
    lg = ledger(spark, location)
    return L.pool_token_activity(lg.lp_info, lg.transfers, lg.wallets)


def _pairs(lg) -> DataFrame:
    return L.infer_pool_pairs(lg.lp_info, L.pool_token_activity(lg.lp_info, lg.transfers, lg.wallets))


def infer_pool_pairs(spark: SparkSession, location: str) -> DataFrame:
    """Token pair of each registered liquidity pool."""
    return _pairs(ledger(spark, location))


def recent_swaps(lg, grid: BuildGrid, days: int) -> DataFrame:
    """Swaps of the ``days`` before each build, some repeated: pair activity counts distinct traces."""
    return swaps_of(lg, since=grid.start_s - days * 86400, until=grid.last_s, dedup=False, keep=materialize)


class PoolMart:
    """Reserves, prices and TVL for every build of a grid."""

    def __init__(self, lg, grid: BuildGrid, swaps: DataFrame | None = None, observations: DataFrame | None = None,
                 bounded_reports: bool = True, base_assets=BASE_ASSETS, min_swaps: int = MIN_PAIR_SWAPS,
                 min_base: float = MIN_BASE_RESERVE, days: int = PAIR_ACTIVITY_DAYS):
        self.lg = lg
        self.grid = grid
        self._swaps = swaps
        self._observations = observations
        self.bounded_reports = bounded_reports
        self.base_assets = base_assets
        self.min_swaps = min_swaps
        self.min_base = min_base
        self.days = days

    @cached_property
    def pairs(self) -> DataFrame:
        return materialize(_pairs(self.lg))

    @cached_property
    def balances(self) -> DataFrame:
        """Balances of the pools' own wallets."""
        lg, pools = self.lg, self.pairs.select(F.col("address").alias("owner"))
        own = materialize(lg.wallets.join(pools, "owner", "left_semi"))
        return B.token_balances(B.balance_changes(lg.wallets, lg.states, lg.transfers, lg.supply, followed=own))

    @cached_property
    def native(self) -> DataFrame:
        lg = self.lg
        return B.native_balances(B.native_pools(self.pairs), lg.states, lg.messages, lg.transactions)

    @cached_property
    def recovered(self) -> DataFrame:
        return L.recovered_reserves(self.pairs, self.balances, self.lg.wallets, self.native)

    @cached_property
    def observations(self) -> DataFrame:
        if self._observations is not None:
            return self._observations
        return first_observations(self.lg)

    @cached_property
    def reported(self) -> DataFrame:
        grid = self.grid if self.bounded_reports else None
        rep = L.reported_reserves(self.observations, self.lg.wallets, grid)
        return rep if grid is not None else L.as_build(rep, self.grid)

    @cached_property
    def reserves(self) -> DataFrame:
        rec = L.as_build(self.recovered, self.grid)
        return materialize(self.reported.unionByName(rec.select(self.reported.columns)))

    @cached_property
    def swaps(self) -> DataFrame:
        """The given swaps, or those that the builds' windows of pair activity can hold."""
        return self._swaps if self._swaps is not None else recent_swaps(self.lg, self.grid, self.days)

    @cached_property
    def activity(self) -> DataFrame:
        """Pairs with enough swaps for a price, stored, as every kind of price reads them."""
        return materialize(L.pair_activity(self.swaps, self.grid, self.days).filter(F.col("swaps_cnt") > self.min_swaps))

    @cached_property
    def direct_prices(self) -> DataFrame:
        return L.reserve_prices(self.reserves, self.activity, self.base_assets, self.min_swaps, self.min_base)

    @cached_property
    def prices(self) -> DataFrame:
        return L.propagated_prices(self.reserves, self.activity, self.direct_prices, self.min_swaps)

    @cached_property
    def tvl(self) -> DataFrame:
        return L.pool_tvl(self.reserves, self.prices, self.base_assets)

    def with_symbols(self) -> DataFrame:
        return L.with_symbols(self.tvl, self.lg.masters)


def _current(spark, location, as_of=None, bounded: bool = False) -> PoolMart:
    """Pool mart at one build time; reported reserves use every observation unless ``bounded``."""
    grid = BuildGrid.single(as_instant(as_of, DEFAULT_AS_OF))
    return PoolMart(ledger(spark, location), grid, bounded_reports=bounded)


def recovered_reserves(spark: SparkSession, location: str) -> DataFrame:
    """Reserves recovered from pool wallets and native balances."""
    return _current(spark, location).recovered


def reported_reserves(spark: SparkSession, location: str, wallet_platform: str = WALLET_REPORTING_PLATFORM,
                      master_platform: str = MASTER_REPORTING_PLATFORM) -> DataFrame:
    """Newest self-reported reserves per pool, both positive."""
    lg = ledger(spark, location)
    return L.reported_reserves(first_observations(lg), lg.wallets, None, wallet_platform, master_platform)


def pool_reserves_refresh(spark: SparkSession, location: str, path: str | None = None) -> DataFrame:
    """Rebuild the pool reserve mart (reported and recovered), failing on a repeated address."""
    mart = _current(spark, location)
    target = path or mart_path(spark, location, "pool_reserves")
    return refresh_mart(mart.reserves.drop("build_time"), target, RESERVE_KEY)


def pair_swap_activity(spark: SparkSession, location: str, as_of=None, days: int = PAIR_ACTIVITY_DAYS) -> DataFrame:
    """Distinct swap traces per ordered token pair over the trailing ``days``."""
    lg = ledger(spark, location)
    grid = BuildGrid.single(as_instant(as_of, DEFAULT_AS_OF))
    return L.pair_activity(recent_swaps(lg, grid, days), grid, days).drop("build_time")


def reserve_prices(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Prices of tokens pooled against a base asset."""
    return _current(spark, location, as_of).direct_prices.drop("build_time")


def propagated_prices(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Reserve prices plus one hop."""
    return _current(spark, location, as_of).prices.drop("build_time")


def closure_prices(pools: DataFrame, direct: DataFrame) -> DataFrame:
    """Prices through chains of busy pools of any length: build_time, address, price, hops.

    Every hop appends the tokens it prices to one stored table and reads it again, so the
    lineage stays one hop deep.  The loop ends when a hop prices nothing, after at most
    as many hops as the longest chain of pools.
    """
    spark = pools.sparkSession
    path = f"{shared_dir(spark)}/ledgerloom/intermediate/{uuid.uuid4().hex}"
    hops, new = 0, direct.select("build_time", "address", "price", F.lit(0).alias("hops"))
    while True:
        seen = Observation()
        new.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("append").parquet(path)
        priced = spark.read.schema("build_time timestamp, address string, price double, hops int").parquet(path)
        if not seen.get["rows"]:
            return priced
        hops += 1
        new = L.next_prices(pools, priced, hops)


def price_propagation_closure(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Prices through pool chains of any length, one hop per round until nothing new is priced."""
    mart = _current(spark, location, as_of)
    pools = materialize(mart.reserves.join(mart.activity, ["build_time", "jetton_a", "jetton_b"], "left_semi"))
    return closure_prices(pools, L.base_prices(pools, mart.base_assets, mart.min_base)).select("address", "price", "hops")


def stored_pools(spark: SparkSession, location: str, start=None, end=None, history: str | None = None) -> tuple[DataFrame, DataFrame]:
    """Usable pools of the stored reserve builds in ``[start, end]``, and these builds, with those logged in ``history``."""
    first, last = (ts_lit(as_instant(*x)) for x in ((start, DEFAULT_BACKFILL_START), (end, DEFAULT_AS_OF)))
    stored = ledger(spark, location).reserve_history.filter(F.col("build_time").between(first, last))
    builds = stored.select("build_time")
    if history is not None:
        builds = builds.union(logged_builds(spark, history).filter(F.col("build_time").between(first, last)))
    return stored.filter("jetton_a IS NOT NULL AND jetton_b IS NOT NULL AND swaps_cnt IS NOT NULL AND balance_a > 0 AND balance_b > 0"), \
        builds.distinct()


def price_propagation_closure_history(spark: SparkSession, location: str, start=None, end=None, base_assets=BASE_ASSETS,
                                      min_swaps: int = MIN_PAIR_SWAPS, min_base: float = MIN_BASE_RESERVE,
                                      path: str | None = None) -> DataFrame:
    """Closure prices of every stored reserve build in ``[start, end]``, all builds in one pass.

    A rerun replaces its builds, also those that now have no price.
    """
    target = path or history_path(spark, location, "closure_prices")
    pools, builds = stored_pools(spark, location, start, end, target)
    busy = pools.filter(F.col("swaps_cnt") > min_swaps)
    return append_builds(closure_by_build(busy, L.base_prices(busy, base_assets, min_base)), target, builds)


def best_route_price_history(spark: SparkSession, location: str, start=None, end=None, base_assets=BASE_ASSETS,
                             min_swaps: int = MIN_PAIR_SWAPS, path: str | None = None) -> DataFrame:
    """Prices through the most trustworthy chain of busy pools, for every stored reserve build in ``[start, end]``.

    A rerun replaces its builds, also those that now have no price.
    """
    target = path or history_path(spark, location, "best_route_prices")
    pools, builds = stored_pools(spark, location, start, end, target)
    return append_builds(best_routes(pools.filter(F.col("swaps_cnt") > min_swaps), base_assets), target, builds)


def pool_value_shifts(spark: SparkSession, location: str, min_builds: int = 6, penalty: float = 1.0, start=None, end=None,
                      base_assets=BASE_ASSETS, min_swaps: int = MIN_PAIR_SWAPS, min_base: float = MIN_BASE_RESERVE) -> DataFrame:
    """When pools changed their value for good, at closure prices, over the stored reserve builds in ``[start, end]``."""
    prices = price_propagation_closure_history(spark, location, start, end, base_assets, min_swaps, min_base)
    pools, _ = stored_pools(spark, location, start, end)
    return lasting_shifts(pool_values(pools, prices, base_assets), min_builds, penalty)


def pool_tvl(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Current value locked per pool in whole TON."""
    return _current(spark, location, as_of).tvl.drop("build_time")


def tvl_with_symbols(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Current pool values with token symbols."""
    return _current(spark, location, as_of).with_symbols().drop("build_time")


def _write_tvl(spark, mart: PoolMart, path: str) -> DataFrame:
    columns = ["build_time", "platform", "address", "jetton_a", "jetton_b", "tvl_ton"]
    return append_builds(mart.tvl.select(columns), path, mart.grid.frame(spark))


def tvl_history_build(spark: SparkSession, location: str, as_of=None, path: str | None = None) -> DataFrame:
    """Hourly TVL job: refresh the reserve mart and append one TVL build."""
    mart = _current(spark, location, as_of)
    refresh_mart(mart.reserves.drop("build_time"), mart_path(spark, location, "pool_reserves"), RESERVE_KEY)
    return _write_tvl(spark, mart, path or history_path(spark, location, "tvl"))


def tvl_history(spark: SparkSession, location: str, grid: BuildGrid) -> PoolMart:
    """Pool mart over a grid, with reported reserves bounded by each build time."""
    return PoolMart(ledger(spark, location), grid, bounded_reports=True)


def tvl_history_backfill(spark: SparkSession, location: str, start=None, end=None, step=TVL_BUILD_STEP,
                         path: str | None = None) -> DataFrame:
    """Rebuild the TVL history for every build time in ``[start, end]`` and write it."""
    grid = BuildGrid(as_instant(start, DEFAULT_BACKFILL_START), as_instant(end, DEFAULT_AS_OF), step)
    return _write_tvl(spark, tvl_history(spark, location, grid), path or history_path(spark, location, "tvl"))


# DuckDB statements of the same results (tables registered under their names).
POOL_CTES = """
WITH dex AS (SELECT DISTINCT platform, address, type, sub_op FROM registries WHERE registry = 'dex_pools_info'),
lp AS (SELECT platform, address, type FROM registries WHERE registry = 'lp_info'),
admins AS (SELECT DISTINCT address FROM dex WHERE platform = 'riverswap' AND type = 'in'),
by_admin AS (SELECT DISTINCT m.address FROM jetton_master m
             WHERE m.admin_address IN (SELECT address FROM admins) AND starts_with(m.name, 'LP Token for')),
by_registry AS (SELECT DISTINCT address FROM dex WHERE platform = 'tidevault' AND type = 'in'),
discovered AS (SELECT address FROM by_admin UNION SELECT address FROM by_registry),
pool_states AS (SELECT address, check_time, code_hash, data FROM (
                  SELECT *, max(last_tx_lt) OVER (PARTITION BY address) AS newest FROM account_state
                  WHERE address IN (SELECT address FROM discovered)) WHERE last_tx_lt = newest),
inbound AS (SELECT DISTINCT msg_id, source_wallet, destination_owner FROM jetton_transfers
            WHERE destination_owner IN (SELECT address FROM lp)),
activity AS (
  SELECT * FROM (
    SELECT i.destination_owner AS address, w.jetton_master, count(*) AS transfers_cnt,
           row_number() OVER (PARTITION BY i.destination_owner
                              ORDER BY count(*) DESC, w.jetton_master DESC) AS activity_rank
    FROM inbound i JOIN (SELECT DISTINCT address, jetton_master FROM jetton_wallets) w ON w.address = i.source_wallet
    GROUP BY i.destination_owner, w.jetton_master)
  WHERE activity_rank <= 2),
tops AS (SELECT address, max(CASE WHEN activity_rank = 1 THEN jetton_master END) AS t1,
                max(CASE WHEN activity_rank = 2 THEN jetton_master END) AS t2 FROM activity GROUP BY address),
pairs AS (
  SELECT l.platform, l.type, l.address,
         CASE WHEN l.type = 'ton2token' THEN t.t1
              WHEN l.type = 'token2token' AND t.t2 IS NOT NULL THEN greatest(t.t1, t.t2) END AS jetton_a,
         CASE WHEN l.type = 'ton2token' THEN 'EQALc7nreOAMkyVwtkjjlvB0zteJJWUD_HQkMntfc5hMtZbw'
              WHEN l.type = 'token2token' AND t.t2 IS NOT NULL THEN least(t.t1, t.t2) END AS jetton_b
  FROM lp l JOIN tops t ON t.address = l.address WHERE t.t1 IS NOT NULL)
"""
LP_POOLS_BY_ADMIN_SQL = POOL_CTES + "SELECT * FROM by_admin"
POOLS_BY_REGISTRY_SQL = POOL_CTES + "SELECT * FROM by_registry"
LATEST_POOL_STATE_SQL = POOL_CTES + "SELECT * FROM pool_states"
POOL_TOKEN_ACTIVITY_SQL = POOL_CTES + "SELECT * FROM activity"
INFER_POOL_PAIRS_SQL = POOL_CTES + "SELECT * FROM pairs"
