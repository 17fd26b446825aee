"""Balance mart jobs."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF
from ..functions.timecols import epoch
from ..operators import balances as B
from ..operators import pools as L
from ..operators import worth as V
from ..operators.trades import trade_prices
from ..sources.sinks import append_builds, refresh_mart
from .common import history_path, ledger, mart_path, materialize, swaps_of


def _changes(lg, at_lt=None) -> DataFrame:
    return B.balance_changes(lg.wallets, lg.states, lg.transfers, lg.supply, at_lt, keep=materialize)


def current_balances(lg) -> DataFrame:
    """Balances of every (owner, wallet) rolled forward to now, without writing them."""
    return B.token_balances(_changes(lg))


def latest_wallet_state(spark: SparkSession, location: str) -> DataFrame:
    """Newest stored snapshot of each wallet (ties kept)."""
    lg = ledger(spark, location)
    return B.latest_wallet_state(lg.wallets, lg.states)


def balance_changes(spark: SparkSession, location: str) -> DataFrame:
    """Signed ledger of opening balances and later transfers, mints and burns."""
    return _changes(ledger(spark, location))


def token_balances_refresh(spark: SparkSession, location: str, path: str | None = None) -> DataFrame:
    """Rebuild the balance mart as a new version, failing on a repeated wallet address."""
    lg = ledger(spark, location)
    target = path or mart_path(spark, location, "jetton_balances")
    return refresh_mart(current_balances(lg), target, ["wallet_address"])


def wallet_balance_as_of(spark: SparkSession, location: str, at_lt: int | None = None) -> DataFrame:
    """Balances as of a logical time (all of time when ``at_lt`` is None)."""
    lg = ledger(spark, location)
    return B.token_balances(_changes(lg, at_lt))


def holder_counts(spark: SparkSession, location: str) -> DataFrame:
    """Distinct owners with a positive balance per token."""
    lg = ledger(spark, location)
    return B.holder_counts(current_balances(lg), lg.wallets)


def holder_counts_approx(spark: SparkSession, location: str, rsd: float = 0.01) -> DataFrame:
    """Approximate (HyperLogLog++) holder counts per token."""
    lg = ledger(spark, location)
    return B.holder_counts(current_balances(lg), lg.wallets, approximate=True, rsd=rsd)


def token_balance_audit(spark: SparkSession, location: str) -> DataFrame:
    """Per-token totals of the balance mart."""
    lg = ledger(spark, location)
    return B.balance_audit(current_balances(lg), lg.wallets)


def balance_drift_audit(spark: SparkSession, location: str) -> DataFrame:
    """Wallet snapshots that the events since the snapshot before do not explain."""
    lg = ledger(spark, location)
    return B.balance_drift(lg.wallets, lg.states, lg.transfers, lg.supply)


def day_ends(lg, first_day: date, days: int) -> list[int]:
    """Greatest logical time before the end of each UTC day; -1 before the first transaction."""
    start = epoch(datetime.combine(first_day, time(), timezone.utc))
    day = F.greatest(F.floor((F.col("utime") - start) / 86400), F.lit(0)).alias("day")
    newest = {r.day: r.lt for r in lg.transactions.filter(F.col("utime") < start + days * 86400)
              .groupBy(day).agg(F.max("lt").alias("lt")).collect()}
    ends, last = [], -1
    for k in range(days):
        last = max(last, newest.get(k) or -1)
        ends.append(last)
    return ends


def holder_history_build(spark: SparkSession, location: str, first_day: date | None = None, last_day: date | None = None,
                         path: str | None = None) -> DataFrame:
    """Holders, held amount and concentration of every token at each day's end; a rerun replaces its days.

    The days default to the thirty before the default build time.
    """
    last_day = last_day or DEFAULT_AS_OF.date() - timedelta(days=1)
    first_day = first_day or last_day - timedelta(days=29)
    lg = ledger(spark, location)
    days = (last_day - first_day).days + 1
    spans = B.balance_spans(lg.wallets, lg.states, lg.transfers, lg.supply, day_ends(lg, first_day, days))
    rows = B.concentration(materialize(B.holdings(spans, lg.wallets)))
    dated = rows.withColumn("day", F.date_add(F.lit(first_day), F.col("day")))
    covered = spark.range(days).select(F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("day"))
    return append_builds(dated, path or history_path(spark, location, "holders"), covered, "day")


def owner_value_history(spark: SparkSession, location: str, first_day: date | None = None, last_day: date | None = None,
                        path: str | None = None) -> DataFrame:
    """What each owner's tokens were worth in the native coin, on average over each day and at its end.

    The days default to the thirty before the default build time; a rerun replaces its days.
    """
    last_day = last_day or DEFAULT_AS_OF.date() - timedelta(days=1)
    first_day = first_day or last_day - timedelta(days=29)
    days = (last_day - first_day).days + 1
    lg = ledger(spark, location)
    start = epoch(datetime.combine(first_day, time(), timezone.utc))
    ends = day_ends(lg, first_day - timedelta(days=1), days + 1)
    steps = V.balance_steps(lg.wallets, lg.states, lg.transfers, lg.supply, lg.transactions, start, ends, materialize)
    trades = materialize(trade_prices(swaps_of(lg, until=start + days * 86400 - 1)))  # prices read them several times
    prices = V.price_steps(trades, start, days)
    rows = V.owner_values(steps, lg.wallets, prices, start, days, materialize)
    dated = rows.withColumn("day", F.date_add(F.lit(first_day), F.col("day")))
    covered = spark.range(days).select(F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("day"))
    return append_builds(dated, path or history_path(spark, location, "owner_values"), covered, "day")


def pool_pairs(lg) -> DataFrame:
    activity = L.pool_token_activity(lg.lp_info, lg.transfers, lg.wallets)
    return L.infer_pool_pairs(lg.lp_info, activity)


def native_balances_of(lg) -> DataFrame:
    return B.native_balances(B.native_pools(pool_pairs(lg)), lg.states, lg.messages, lg.transactions)


def native_pool_balances(spark: SparkSession, location: str) -> DataFrame:
    """Native-coin balance of pools whose side b is the native coin."""
    return native_balances_of(ledger(spark, location))


# DuckDB statements of the same results (tables registered under their names).
BALANCE_CTES = """
WITH wd AS (SELECT DISTINCT * FROM jetton_wallets),
snap AS (SELECT w.owner, w.address AS wallet_address, w.jetton_master, w.balance, s.last_tx_lt, w.state_id
         FROM wd w JOIN account_state s ON s.state_id = w.state_id),
opening AS (
  SELECT owner, wallet_address, jetton_master, balance, last_tx_lt FROM (
    SELECT *, row_number() OVER (PARTITION BY owner, wallet_address
                                 ORDER BY last_tx_lt DESC, balance DESC, jetton_master DESC) AS rn
    FROM snap WHERE owner IS NOT NULL) WHERE rn = 1),
bt AS (SELECT DISTINCT * FROM jetton_transfers WHERE successful),
sup AS (SELECT DISTINCT * FROM jetton_supply WHERE successful AND kind IN ('mint', 'burn')),
wt AS (SELECT DISTINCT address, jetton_master FROM jetton_wallets),
changes AS (
  SELECT owner, wallet_address, 'balance' AS type, last_tx_lt AS lt, balance AS delta FROM opening
  UNION ALL
  SELECT o.owner, o.wallet_address, 'transfer_out', t.created_lt, -t.amount
  FROM opening o JOIN bt t ON t.source_wallet = o.wallet_address AND t.created_lt > o.last_tx_lt
  UNION ALL
  SELECT o.owner, o.wallet_address, 'transfer_in', t.created_lt, t.amount
  FROM opening o JOIN bt t ON t.destination_owner = o.owner AND t.created_lt > o.last_tx_lt
  JOIN wt ON wt.address = t.source_wallet AND wt.jetton_master = o.jetton_master
  UNION ALL
  SELECT o.owner, o.wallet_address, sup.kind, sup.created_lt,
         CASE WHEN sup.kind = 'burn' THEN -sup.amount ELSE sup.amount END
  FROM opening o JOIN sup ON sup.wallet = o.wallet_address AND sup.created_lt > o.last_tx_lt),
balances AS (SELECT owner, wallet_address, CAST(sum(delta) AS DECIMAL(38,0)) AS balance
             FROM changes GROUP BY owner, wallet_address)
"""

TOKEN_BALANCES_SQL = BALANCE_CTES + "SELECT * FROM balances"
BALANCE_CHANGES_SQL = BALANCE_CTES + """
SELECT owner, wallet_address, type, lt, CAST(delta AS DECIMAL(38,0)) AS delta FROM changes
"""
LATEST_WALLET_STATE_SQL = BALANCE_CTES + """
SELECT owner, wallet_address, jetton_master, balance, last_tx_lt, state_id FROM (
  SELECT *, max(last_tx_lt) OVER (PARTITION BY owner, wallet_address) AS newest FROM snap)
WHERE last_tx_lt = newest
"""
HOLDER_COUNTS_SQL = BALANCE_CTES + """
SELECT wt.jetton_master AS token, count(DISTINCT b.owner) AS total_holders
FROM balances b JOIN wt ON wt.address = b.wallet_address
WHERE b.balance > 0 AND b.owner IS NOT NULL GROUP BY wt.jetton_master
"""
TOKEN_BALANCE_AUDIT_SQL = BALANCE_CTES + """
SELECT wt.jetton_master AS token, count(*) AS wallets, CAST(sum(b.balance) AS DECIMAL(38,0)) AS total_balance,
       count(*) FILTER (WHERE b.balance < 0) AS negative_wallets,
       count(*) FILTER (WHERE b.balance = 0) AS zero_wallets
FROM balances b JOIN wt ON wt.address = b.wallet_address GROUP BY wt.jetton_master
"""
