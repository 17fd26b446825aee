"""Monitoring jobs: freshness checks, the hourly watchdog and TVL alerts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import (DEFAULT_AS_OF, FRESHNESS_LIMITS, PARSE_QUEUE_LIMIT, TVL_BUILD_STEP,
                      UNCHECKED_ACCOUNTS_LIMIT)
from ..operators import quality as Q
from ..operators import references as R
from ..operators import tickers as T
from ..operators.builds import BuildGrid
from ..operators.pools import with_symbols
from ..sources.sinks import append_builds, read_history, refresh_mart
from ..sources.tables import SCHEMAS
from .common import TOKEN_HISTORY_SCHEMA, as_instant, history_path, ledger, mart_path, materialize, swaps_of
from .market import token_history_backfill
from .pools import tvl_history


def _as_of(as_of):
    return as_instant(as_of, DEFAULT_AS_OF)


def freshness_checks(lg, as_of) -> DataFrame:
    """Lag of every monitored feed: exchange tickers, swaps and chain transactions."""
    parsed = T.parse_payloads(lg.payloads)
    pairs = lg.cex_pairs
    feeds = [
        ("cex_last lag", T.last_price_tickers(parsed, pairs), "check_time"),
        ("cex_list lag", T.list_quotes(parsed, pairs), "check_time"),
        ("cex_book lag", T.order_book_tickers(parsed, pairs), "check_time"),
        ("swap lag", swaps_of(lg), "swap_time"),
        ("chain lag", lg.transactions.select(F.timestamp_seconds("utime").alias("t")), "t"),
    ]
    parts = [Q.freshness(name, df.select(F.col(col).alias("t")), "t", FRESHNESS_LIMITS[name], as_of)
             for name, df, col in feeds]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def token_ops_check(lg, as_of) -> DataFrame:
    name = "token operations lag"
    return Q.combined_freshness(name, [(lg.transfers, "utime"), (lg.supply, "utime")],
                                FRESHNESS_LIMITS[name], as_of)


def table_freshness(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Lag in seconds of each monitored feed, with its limit."""
    return freshness_checks(ledger(spark, location), _as_of(as_of))


def token_ops_freshness(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Lag of the newest transfer, mint or burn."""
    return token_ops_check(ledger(spark, location), _as_of(as_of))


def parse_backlog(spark: SparkSession, location: str) -> DataFrame:
    """Unusable landed payloads (the parse queue) and accounts never checked, against their limits.

    The parse queue is the set of landed payloads that did not parse; unchecked
    accounts are addresses that send or receive messages but have no account snapshot.
    """
    lg = ledger(spark, location)
    queue = T.quarantine(T.parse_payloads(lg.payloads))
    seen = lg.messages.select(F.explode(F.array("source", "destination")).alias("address")).filter("address IS NOT NULL")
    unchecked = seen.distinct().join(lg.states, "address", "left_anti")
    return Q.backlog("parse queue", queue, PARSE_QUEUE_LIMIT).unionByName(
        Q.backlog("unchecked accounts", unchecked, UNCHECKED_ACCOUNTS_LIMIT))


def _evaluated(lg, as_of) -> DataFrame:
    return Q.evaluate_checks(freshness_checks(lg, as_of).unionByName(token_ops_check(lg, as_of)))


def evaluate_checks(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Which monitoring checks are violated."""
    return _evaluated(ledger(spark, location), _as_of(as_of))


def quality_watchdog_run(spark: SparkSession, location: str, as_of=None, path: str | None = None) -> DataFrame:
    """Hourly watchdog: evaluate every check and append violations to the alert table."""
    when = _as_of(as_of)
    out = materialize(Q.check_messages(_evaluated(ledger(spark, location), when)))
    alerts = out.filter(F.col("violated")).select(
        F.timestamp_seconds(F.lit(int(when.timestamp()))).alias("as_of"), "check", "value", "limit", "message")
    append_builds(alerts, path or history_path(spark, location, "check_alerts"),
                  BuildGrid.single(when).frame(spark, "as_of"), "as_of")
    return out


def two_newest_builds(spark: SparkSession, location: str, as_of=None):
    """The TVL builds at ``as_of`` and one hour earlier, with symbols (last, prev)."""
    when = _as_of(as_of)
    grid = BuildGrid(when - TVL_BUILD_STEP, when, TVL_BUILD_STEP)
    mart = tvl_history(spark, location, grid)
    rows = materialize(with_symbols(mart.tvl, mart.lg.masters))
    last = rows.filter(F.col("build_time") == grid.build_time(F.lit(1))).drop("build_time")
    prev = rows.filter(F.col("build_time") == grid.build_time(F.lit(0))).drop("build_time")
    return last, prev


def pool_membership_changes(spark: SparkSession, location: str, as_of=None) -> DataFrame:
    """Pools new in, or missing from, the newest TVL build."""
    last, prev = two_newest_builds(spark, location, as_of)
    return Q.membership_changes(last, prev)


def tvl_moves(spark: SparkSession, location: str, as_of=None, min_percent: float = 0.0,
              min_pool: float = 0.0) -> DataFrame:
    """Pools whose TVL moved sharply between the two newest builds."""
    last, prev = two_newest_builds(spark, location, as_of)
    return Q.tvl_moves(last, prev, min_percent, min_pool)


def alert_messages(spark: SparkSession, location: str, as_of=None, min_percent: float = 0.0,
                   min_pool: float = 0.0) -> DataFrame:
    """Alert texts for membership changes and TVL moves."""
    last, prev = two_newest_builds(spark, location, as_of)
    return Q.alert_messages(Q.membership_changes(last, prev), Q.tvl_moves(last, prev, min_percent, min_pool))


def tvl_alerts_run(spark: SparkSession, location: str, as_of=None, min_percent: float = 0.0,
                   min_pool: float = 0.0, path: str | None = None) -> DataFrame:
    """Hourly TVL alert job: emit texts and append them to the alert table (a rerun replaces them)."""
    when = _as_of(as_of)
    texts = materialize(alert_messages(spark, location, when, min_percent, min_pool))
    target = path or history_path(spark, location, "tvl_alerts")
    stamped = texts.select(F.timestamp_seconds(F.lit(int(when.timestamp()))).alias("as_of"), "address", "label", "text")
    return append_builds(stamped, target, BuildGrid.single(when).frame(spark, "as_of"), "as_of").select(
        "address", "label", "text")



def token_history_freshness(spark: SparkSession, location: str, as_of=None, path: str | None = None) -> DataFrame:
    """Lag of the newest build of the token history stored at ``path``, or of a backfill with defaults."""
    when = _as_of(as_of)
    history = read_history(spark, path, TOKEN_HISTORY_SCHEMA) if path else token_history_backfill(spark, location)
    if history is None:
        raise ValueError(f"no token history at {path}")
    lag = F.round((F.lit(int(when.timestamp() * 1_000_000)) - F.max(F.unix_micros("build_time"))) / 1_000_000)
    return history.agg(lag.cast("long").alias("value")).select(
        F.lit("token history lag").alias("check"), "value", F.lit(FRESHNESS_LIMITS["token history lag"]).cast("long").alias("limit"),
        F.lit("<").alias("condition"))


def reference_audit(spark: SparkSession, location: str, min_share: float = 0.9, path: str | None = None) -> DataFrame:
    """Columns whose values mostly occur in another column, with the number of values and rows that don't.

    The rows that hold such a value are written to a table of their own, with the names of both columns.
    """
    lg = ledger(spark, location)
    tables = {name: lg.table(name) for name in SCHEMAS}
    columns = R.compared_columns(tables)
    values = materialize(R.value_columns(tables))
    pairs = materialize(R.column_references(values, columns, min_share))
    refresh_mart(R.named(R.broken_rows(tables, values, pairs, materialize), columns), path or mart_path(spark, location, "broken_references"), None)
    return R.named(pairs, columns)
