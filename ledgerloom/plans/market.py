"""Token market jobs: recent trades, prices, volume ranking and the token and platform builds."""

from __future__ import annotations

from datetime import datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import (BASE_ASSETS, DEFAULT_AS_OF, DEFAULT_BACKFILL_START, LIST_MIN_RANK,
                      LIST_MIN_VOLUME, MIN_PRICE_VOLUME, TOKEN_BUILD_STEP)
from ..operators import balances as B
from ..operators import market as M
from ..operators import tickers as T
from ..operators import trades as D
from ..operators.builds import BuildGrid
from ..operators.rings import ring_members
from ..operators.swaps import resolve_transfers
from ..sources.sinks import append_builds, publish_builds, publish_mart, read_run, refresh_mart, stage_builds, stage_mart
from .common import (PLATFORM_HISTORY_SCHEMA, TOKEN_HISTORY_SCHEMA, as_instant, history_path, ledger,
                     mart_path, materialize, swaps_of)
from .swaps import SWAP_CTES


class TokenMart:
    """The token datamart computed for every build of a grid.

    Each property is a lazy DataFrame; properties share their inputs, so one
    action plans the whole chain once.
    """

    def __init__(self, lg, grid: BuildGrid, swaps: DataFrame | None = None,
                 balances: DataFrame | None = None, base_assets=BASE_ASSETS,
                 min_price_volume: int = MIN_PRICE_VOLUME, list_min_rank: int = LIST_MIN_RANK,
                 list_min_volume: int = LIST_MIN_VOLUME):
        self.lg = lg
        self.grid = grid
        self._swaps = swaps
        self._balances = balances
        self.base_assets = base_assets
        self.min_price_volume = min_price_volume
        self.list_min_rank = list_min_rank
        self.list_min_volume = list_min_volume

    @cached_property
    def swaps(self) -> DataFrame:
        """The given swap mart, or the swaps that the builds' one-day windows can hold."""
        since = self.grid.start_s - int(M.DAY.total_seconds())
        return self._swaps if self._swaps is not None else materialize(swaps_of(self.lg, since=since, until=self.grid.last_s))

    @cached_property
    def recent(self) -> DataFrame:
        return M.recent_swaps(self.swaps, self.grid, self.base_assets)

    @cached_property
    def direct(self) -> DataFrame:
        return M.direct_trades(self.recent)

    @cached_property
    def prices(self) -> DataFrame:
        """Stored, as ranking the copies of the trades in all builds is costly and several steps read the result."""
        return materialize(M.last_trade_prices(self.direct))

    @cached_property
    def significant(self) -> DataFrame:
        return M.significant_prices(self.direct, self.prices, self.min_price_volume)

    @cached_property
    def valued(self) -> DataFrame:
        return M.valued_trades(self.recent, self.direct, self.significant)

    @cached_property
    def tickers(self) -> DataFrame:
        return materialize(T.tickers(T.parse_payloads(self.lg.payloads), self.lg.cex_pairs))

    @cached_property
    def cex_latest(self) -> DataFrame:
        return T.latest_polls(self.tickers, self.grid)

    @cached_property
    def ranked(self) -> DataFrame:
        return M.token_volume_rank(self.valued, self.cex_latest)

    @cached_property
    def scaled(self) -> DataFrame:
        return M.scaled_prices(self.ranked, self.prices, self.lg.masters, self.list_min_rank,
                               self.list_min_volume)

    @cached_property
    def created(self) -> DataFrame:
        return M.token_creation_time(self.lg.masters, self.lg.messages, self.lg.transactions)

    @cached_property
    def balances(self) -> DataFrame:
        if self._balances is not None:
            return self._balances
        lg = self.lg
        return B.token_balances(B.balance_changes(lg.wallets, lg.states, lg.transfers, lg.supply, keep=materialize))

    @cached_property
    def holders(self) -> DataFrame:
        return B.holder_counts(self.balances, self.lg.wallets)

    @cached_property
    def active(self) -> DataFrame:
        return M.active_owners(self.lg.transfers, self.lg.wallets, self.grid)

    @cached_property
    def top(self) -> DataFrame:
        return M.top_tokens(self.scaled, self.created, self.holders, self.active)

    @cached_property
    def platforms(self) -> DataFrame:
        return M.platform_volumes(self.valued, self.cex_latest)


def _single(spark: SparkSession, location: str, as_of) -> TokenMart:
    return TokenMart(ledger(spark, location), BuildGrid.single(as_of_value(as_of)))


def as_of_value(as_of) -> datetime:
    return as_instant(as_of, DEFAULT_AS_OF)


def recent_swaps_flagged(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Swaps of the day before ``as_of`` flagged for base-asset sides."""
    return _single(spark, location, as_of).recent.drop("build_time")


def direct_trades(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Recent base-asset swaps as token buys and sells."""
    return _single(spark, location, as_of).direct.drop("build_time")


def last_trade_prices(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Raw price per token from its latest three buys and sells of the day."""
    return _single(spark, location, as_of).prices.drop("build_time")


def significant_prices(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Raw prices of tokens with enough direct volume to value other trades."""
    return _single(spark, location, as_of).significant.drop("build_time")


def valued_trades(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """All recent swaps valued in the native coin."""
    return _single(spark, location, as_of).valued.drop("build_time")


def latest_cex_data(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Ticker rows of each exchange's newest poll at or before ``as_of``."""
    return _single(spark, location, as_of).cex_latest.drop("build_time")


def token_volume_rank(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """DEX plus exchange volume per token, ranked."""
    return _single(spark, location, as_of).ranked.drop("build_time")


def scaled_prices(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Human-unit prices of listed tokens."""
    return _single(spark, location, as_of).scaled.drop("build_time")


def token_creation_time(spark: SparkSession, location: str) -> DataFrame:
    """Creation time of each token master."""
    lg = ledger(spark, location)
    return M.token_creation_time(lg.masters, lg.messages, lg.transactions)


def active_owners_24h(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Distinct transfer senders and recipients per token in the day before ``as_of``."""
    lg = ledger(spark, location)
    return M.active_owners(lg.transfers, lg.wallets, BuildGrid.single(as_of_value(as_of))).drop("build_time")


def active_owners_approx(spark: SparkSession, location: str, as_of=None, rsd: float = 0.01) -> DataFrame:
    """Approximate (HyperLogLog++) daily active owners per token."""
    lg = ledger(spark, location)
    return M.active_owners(lg.transfers, lg.wallets, BuildGrid.single(as_of_value(as_of)),
                           approximate=True, rsd=rsd).drop("build_time")


def _columns(schema: str) -> list[str]:
    return [c.split()[0] for c in schema.split(", ")]


def _write_build(spark, frame: DataFrame, path: str, grid: BuildGrid, schema: str) -> DataFrame:
    """Write the builds of ``grid`` (replacing only those builds) and read them back."""
    return append_builds(frame.select(_columns(schema)), path, grid.frame(spark))


def top_tokens_build(spark: SparkSession, location: str, as_of=None, path: str | None = None) -> DataFrame:
    """Compute one token build and write it to the token history (a rerun replaces it)."""
    mart = _single(spark, location, as_of)
    target = path or history_path(spark, location, "top_jettons")
    return _write_build(spark, mart.top, target, mart.grid, TOKEN_HISTORY_SCHEMA)


def platform_volume_build(spark: SparkSession, location: str, as_of=None,
                          path: str | None = None, swaps: DataFrame | None = None) -> DataFrame:
    """Compute one platform-volume build, from ``swaps`` if given, and write it to the platform history."""
    mart = TokenMart(ledger(spark, location), BuildGrid.single(as_of_value(as_of)), swaps=swaps)
    target = path or history_path(spark, location, "platforms")
    return _write_build(spark, mart.platforms, target, mart.grid, PLATFORM_HISTORY_SCHEMA)


def token_datamart_run(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """One scheduled run: refresh the swap and balance marts, then append both builds.

    All four outputs are written and checked first and published only then, so a
    failure in any step leaves earlier marts and builds as they were.  The builds read
    the staged marts, which also cuts the lineage of the long plan.
    """
    lg = ledger(spark, location)
    grid = BuildGrid.single(as_of_value(as_of))
    paths = [mart_path(spark, location, name) for name in ("dex_swaps", "jetton_balances")]
    marts = [stage_mart(swaps_of(lg), paths[0], ["msg_id"]), stage_mart(
        B.token_balances(B.balance_changes(lg.wallets, lg.states, lg.transfers, lg.supply, keep=materialize)), paths[1], ["wallet_address"])]
    mart = TokenMart(lg, grid, swaps=marts[0], balances=marts[1])
    builds = [(history_path(spark, location, "top_jettons"), mart.top.select(_columns(TOKEN_HISTORY_SCHEMA))),
              (history_path(spark, location, "platforms"), mart.platforms.select(_columns(PLATFORM_HISTORY_SCHEMA)))]
    runs = [stage_builds(rows, path) for path, rows in builds]
    for staged, path in zip(marts, paths):
        publish_mart(staged, path)
    for (path, _), run in zip(builds, runs):
        publish_builds(grid.frame(spark), path, run)
    return read_run(builds[0][1], builds[0][0], runs[0])


def token_history(spark: SparkSession, location: str, grid: BuildGrid, swaps: DataFrame | None = None) -> DataFrame:
    """Token builds for every build time of ``grid``, computed in one job (not written)."""
    return TokenMart(ledger(spark, location), grid, swaps=swaps).top


def token_history_backfill(spark: SparkSession, location: str, start=None, end=None,
                           step=TOKEN_BUILD_STEP, path: str | None = None) -> DataFrame:
    """Rebuild the token history for every build time in ``[start, end]`` and write it.

    The swap mart is refreshed first and read back, so the many windows of the
    backfill start from a materialized table.
    """
    grid = BuildGrid(as_instant(start, DEFAULT_BACKFILL_START), as_instant(end, DEFAULT_AS_OF), step)
    lg = ledger(spark, location)
    swaps = refresh_mart(swaps_of(lg), mart_path(spark, location, "dex_swaps"), ["msg_id"])
    target = path or history_path(spark, location, "top_jettons")
    return _write_build(spark, TokenMart(lg, grid, swaps=swaps).top, target, grid, TOKEN_HISTORY_SCHEMA)


def token_candles_build(spark: SparkSession, location: str, base_assets=BASE_ASSETS) -> DataFrame:
    """Hourly price candles of every token from all its trades against base assets."""
    lg = ledger(spark, location)
    return D.hourly_candles(D.base_trades(swaps_of(lg), base_assets), lg.masters)


def trader_profit(spark: SparkSession, location: str, base_assets=BASE_ASSETS) -> DataFrame:
    """Realised profit and open position of every trader in every token, at average cost."""
    return D.trader_positions(D.base_trades(swaps_of(ledger(spark, location)), base_assets))


def trading_volume_cube(spark: SparkSession, location: str, base_assets=BASE_ASSETS) -> DataFrame:
    """Trades, traders and volume by day, platform and token with every subtotal, over all time."""
    return D.volume_cube(D.all_trades(swaps_of(ledger(spark, location)), base_assets))


def swaps_valued_at_time(spark: SparkSession, location: str, base_assets=BASE_ASSETS) -> DataFrame:
    """Both sides of every swap in the native coin, at the newest price before the swap."""
    return D.swap_values(materialize(swaps_of(ledger(spark, location))), materialize, base_assets)


def circular_trading_report(spark: SparkSession, location: str, base_assets=BASE_ASSETS, path: str | None = None) -> DataFrame:
    """Daily volume of each platform, and how much of it comes from owners who pass the token round among themselves.

    These owners are written to a table of their own, by day and token; each run replaces it.
    """
    lg = ledger(spark, location)
    moved = D.handovers(resolve_transfers(lg.transfers, lg.wallets, dedup=False), lg.registries)
    rings = refresh_mart(ring_members(moved, ["day", "token"], materialize), path or mart_path(spark, location, "trading_rings"),
                         ["day", "token", "node"])
    return D.circular_volumes(D.all_trades(swaps_of(lg), base_assets), rings)


# DuckDB statements of the single-build results at the default build time
# (tables registered under their names).
def _body(ctes: str) -> str:
    return ctes.strip()[len("WITH "):]


def _whole_ton(x: str) -> str:
    return f"(sign({x}) * ((abs({x})::HUGEINT + 500000000) // 1000000000))"


_BASE_SQL = "('" + "', '".join(BASE_ASSETS) + "')"
_AS_OF_SQL = "TIMESTAMP '2026-12-01 00:00:00'"
_AS_OF_S = 1796083200


def _market_ctes() -> str:
    from .balances import BALANCE_CTES
    from .tickers import TICKER_BODY
    return SWAP_CTES + ",\n" + _body(BALANCE_CTES) + ",\n" + TICKER_BODY + f""",
recent AS (
  SELECT s.*, coalesce(s.swap_src_token IN {_BASE_SQL}, false) AS src_is_ton,
         coalesce(s.swap_dst_token IN {_BASE_SQL}, false) AS dst_is_ton
  FROM swaps s WHERE s.swap_time > {_AS_OF_SQL} - INTERVAL 1 DAY AND s.swap_time <= {_AS_OF_SQL}),
direct AS (
  SELECT msg_id, platform, swap_time, swap_src_owner AS swap_owner, swap_src_token AS token,
         swap_src_amount AS amount_token, swap_dst_amount AS amount_ton, 'sell' AS direction FROM recent WHERE dst_is_ton
  UNION ALL
  SELECT msg_id, platform, swap_time, swap_src_owner, swap_dst_token, swap_dst_amount, swap_src_amount, 'buy'
  FROM recent WHERE src_is_ton),
prices AS (
  SELECT token, CAST(sum(amount_ton) AS DOUBLE) / nullif(CAST(sum(amount_token) AS DOUBLE), 0) AS price_raw
  FROM (SELECT *, rank() OVER (PARTITION BY token, direction ORDER BY swap_time DESC) AS rk FROM direct)
  WHERE rk <= 3 GROUP BY token),
significant AS (
  SELECT p.token, p.price_raw FROM prices p
  JOIN (SELECT token, sum(amount_ton) AS v FROM direct GROUP BY token) d ON d.token = p.token
  WHERE {_whole_ton('d.v')} > 100),
valued AS (
  SELECT msg_id, platform, swap_time, swap_owner, token, amount_token, amount_ton, direction FROM direct
  UNION ALL
  SELECT r.msg_id, r.platform, r.swap_time, r.swap_src_owner, r.swap_src_token, r.swap_src_amount,
         CAST(round(CAST(r.swap_dst_amount AS DOUBLE) * s.price_raw) AS DECIMAL(38,0)), 'sell'
  FROM recent r JOIN significant s ON s.token = r.swap_dst_token WHERE NOT r.src_is_ton AND NOT r.dst_is_ton
  UNION ALL
  SELECT r.msg_id, r.platform, r.swap_time, r.swap_src_owner, r.swap_dst_token, r.swap_dst_amount,
         CAST(round(CAST(r.swap_src_amount AS DOUBLE) * s.price_raw) AS DECIMAL(38,0)), 'buy'
  FROM recent r JOIN significant s ON s.token = r.swap_src_token WHERE NOT r.src_is_ton AND NOT r.dst_is_ton),
cex_latest AS (
  SELECT t.platform, t.address, t.price, t.market_volume_ton_24 FROM tickers t
  JOIN (SELECT platform, max(check_time) AS newest FROM tickers
        WHERE check_time <= TIMESTAMPTZ '2026-12-01 00:00:00+00' GROUP BY platform) l
    ON l.platform = t.platform AND l.newest = t.check_time),
ranked AS (
  SELECT token, market_volume_ton, rank() OVER (ORDER BY market_volume_ton DESC) AS market_volume_rank FROM (
    SELECT d.token, CAST({_whole_ton('d.v')} + coalesce(c.cex, 0) AS BIGINT) AS market_volume_ton
    FROM (SELECT token, sum(amount_ton) AS v FROM valued GROUP BY token) d
    LEFT JOIN (SELECT address, sum(market_volume_ton_24) AS cex FROM cex_latest GROUP BY address) c
      ON c.address = d.token)),
scaled AS (
  SELECT r.token, m.symbol, p.price_raw * pow(10, coalesce(m.decimals, 9) - 9) AS price,
         r.market_volume_ton, r.market_volume_rank
  FROM ranked r JOIN jetton_master m ON m.address = r.token JOIN prices p ON p.token = r.token
  WHERE r.market_volume_rank > 100 OR r.market_volume_ton > 10),
created AS (
  SELECT m.destination AS address, make_timestamp(min(x.utime) * 1000000) AS creation_time
  FROM messages m JOIN chain_transactions x ON x.tx_id = m.out_tx_id
  WHERE m.destination IN (SELECT address FROM jetton_master) GROUP BY m.destination),
holders AS (
  SELECT wt.jetton_master AS token, count(DISTINCT b.owner) AS total_holders
  FROM balances b JOIN wt ON wt.address = b.wallet_address
  WHERE b.balance > 0 AND b.owner IS NOT NULL GROUP BY wt.jetton_master),
active AS (
  SELECT token, count(DISTINCT who) AS active_owners_24 FROM (
    SELECT w.jetton_master AS token, unnest([x.source_owner, x.destination_owner]) AS who
    FROM (SELECT DISTINCT * FROM jetton_transfers WHERE successful
          AND utime > {_AS_OF_S} - 86400 AND utime <= {_AS_OF_S}) x
    JOIN w ON w.address = x.source_wallet)
  WHERE who IS NOT NULL GROUP BY token),
top AS (
  SELECT {_AS_OF_SQL} AS build_time, s.token AS address, c.creation_time, s.symbol, s.price,
         s.market_volume_ton, s.market_volume_rank, a.active_owners_24, h.total_holders
  FROM scaled s JOIN created c ON c.address = s.token JOIN holders h ON h.token = s.token
  JOIN active a ON a.token = s.token),
platforms AS (
  SELECT {_AS_OF_SQL} AS build_time, platform, CAST({_whole_ton('sum(amount_ton)')} AS BIGINT) AS market_volume_ton
  FROM valued GROUP BY platform
  UNION ALL
  SELECT {_AS_OF_SQL}, platform, CAST(sum(market_volume_ton_24) AS BIGINT) FROM cex_latest GROUP BY platform)
"""


MARKET_CTES = _market_ctes()
RECENT_SWAPS_SQL = MARKET_CTES + "SELECT * FROM recent"
DIRECT_TRADES_SQL = MARKET_CTES + "SELECT * FROM direct"
LAST_TRADE_PRICES_SQL = MARKET_CTES + "SELECT * FROM prices"
SIGNIFICANT_PRICES_SQL = MARKET_CTES + "SELECT * FROM significant"
VALUED_TRADES_SQL = MARKET_CTES + "SELECT * FROM valued"
LATEST_CEX_SQL = MARKET_CTES + "SELECT * FROM cex_latest"
TOKEN_VOLUME_RANK_SQL = MARKET_CTES + "SELECT * FROM ranked"
SCALED_PRICES_SQL = MARKET_CTES + "SELECT * FROM scaled"
TOKEN_CREATION_SQL = MARKET_CTES + "SELECT * FROM created"
ACTIVE_OWNERS_SQL = MARKET_CTES + "SELECT * FROM active"
TOP_TOKENS_SQL = MARKET_CTES + "SELECT * FROM top"
PLATFORM_VOLUME_SQL = MARKET_CTES + "SELECT * FROM platforms"

_TRADE_CTES = SWAP_CTES + f""",
trades AS (
  SELECT msg_id, platform, swap_time, swap_src_owner AS trader, swap_src_token AS token,
         swap_src_amount AS amount_token, swap_dst_amount AS amount_ton FROM swaps WHERE swap_dst_token IN {_BASE_SQL}
  UNION ALL
  SELECT msg_id, platform, swap_time, swap_src_owner, swap_dst_token, swap_dst_amount, swap_src_amount
  FROM swaps WHERE swap_src_token IN {_BASE_SQL})
"""
TRADING_VOLUME_CUBE_SQL = _TRADE_CTES + """
SELECT CAST(swap_time AS DATE) AS day, platform, token, count(*) AS trades, count(DISTINCT trader) AS traders,
       CAST(sum(amount_ton) AS DECIMAL(38,0)) AS volume_ton
FROM trades GROUP BY CUBE (CAST(swap_time AS DATE), platform, token)
"""
SWAPS_VALUED_AT_TIME_SQL = _TRADE_CTES + f""",
priced AS (
  SELECT token, swap_time AS at, max_by(CAST(amount_ton AS DOUBLE) / CAST(amount_token AS DOUBLE), msg_id) AS price
  FROM trades WHERE amount_ton > 0 AND amount_token > 0 GROUP BY token, swap_time),
found AS (
  SELECT s.*, CASE WHEN swap_src_token IN {_BASE_SQL} THEN 1.0 ELSE a.price END AS src_price,
         CASE WHEN swap_dst_token IN {_BASE_SQL} THEN 1.0 ELSE b.price END AS dst_price
  FROM swaps s ASOF LEFT JOIN priced a ON a.token = s.swap_src_token AND a.at < s.swap_time
  ASOF LEFT JOIN priced b ON b.token = s.swap_dst_token AND b.at < s.swap_time)
SELECT msg_id, platform, swap_time, src_price, dst_price, CAST(swap_src_amount AS DOUBLE) * src_price AS src_value,
       CAST(swap_dst_amount AS DOUBLE) * dst_price AS dst_value FROM found
"""
