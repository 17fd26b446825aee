"""Hand-worked cases of the reports on made-up histories: trends, missing images, and freshness."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from ledgerloom.operators import reports as R
from ledgerloom.operators.builds import BuildGrid
from ledgerloom.plans import market, reports
from ledgerloom.plans.common import TOKEN_HISTORY_SCHEMA
from ledgerloom.plans.market import TokenMart
from ledgerloom.sources.tables import Ledger

from .conftest import data_dir

NOW = datetime(2026, 12, 1, tzinfo=timezone.utc)
BEFORE = NOW - timedelta(hours=25)


def history(spark, rows):
    """``(build time, token, price, volume, rank, active owners, holders)`` as a token history."""
    return spark.createDataFrame([(t, a, NOW - timedelta(days=9), a.lower(), p, v, rank, active, holders)
                                  for t, a, p, v, rank, active, holders in rows], TOKEN_HISTORY_SCHEMA)


def test_trends_are_exact_and_never_overflow(spark):
    now = [("HALF", 1.5964, 205, 1, 3, 1), ("RISE", 1e12, 10**18, 2, 201, 3), ("NEW", 1.0, 5, 3, 1, 1), ("ZERO", 2.0, 400, 99, 5, 8)]
    before = [("HALF", 1.04, 200, 1, 2, 8), ("RISE", 1.0, 1, 2, 200, 2), ("ZERO", 0.0, 0, 9, 0, 16)]
    rows = history(spark, [(NOW, *r) for r in now] + [(BEFORE, *r) for r in before])
    got = {r.address: r for r in R.with_trends(R.top_with_previous(rows, NOW)).collect()}
    # 1.5964 / 1.04 is just below 1.535 as stored; 2.5 and 0.5 percent go to the even neighbour.
    assert (got["HALF"].price.percent, got["HALF"].market_volume.percent, got["HALF"].active_owners_24h.percent) == (53, 2, 50)
    assert got["HALF"].total_holders.percent == -88  # -87.5
    assert (got["RISE"].price.percent, got["RISE"].market_volume.percent, got["RISE"].active_owners_24h.percent) == (None, None, 0)
    assert got["NEW"].price == (1.0, None) and got["ZERO"].market_volume == (400, None)
    assert got["ZERO"].total_holders.percent == -50


def test_top_lists_by_volume_or_rank_beside_the_newest_older_build(spark):
    rows = history(spark, [
        (NOW, "BIG", 1.0, 301, 50, 1, 1), (NOW, "FIRST", 1.0, 1, 9, 1, 1), (NOW, "SMALL", 1.0, 300, 10, 1, 1),
        (BEFORE, "BIG", 7.0, 1, 1, 1, 1), (BEFORE - timedelta(hours=1), "FIRST", 9.0, 1, 1, 1, 1), (NOW - timedelta(days=1), "BIG", 8.0, 1, 1, 1, 1)])
    got = {r.address: (r.prev_price, r.since_creation) for r in R.top_with_previous(rows, NOW).collect()}
    assert got == {"BIG": (7.0, 9 * 86400), "FIRST": (None, 9 * 86400)}


def test_missing_images(spark):
    top = spark.createDataFrame([("A", "a"), ("B", "b"), ("C", "c"), ("C", "c")], "address string, symbol string")
    images = spark.createDataFrame([("A", "url"), ("B", "missing")], "address string, kind string")
    assert sorted(tuple(r) for r in R.missing_images(top, images).collect()) == [("B", "b"), ("C", "c")]


def test_trade_prices_are_stored_for_the_steps_that_read_them(spark):
    mart = TokenMart(Ledger(spark, data_dir("sf0.001")), BuildGrid.single(NOW))
    assert mart.prices.count() > 0
    assert not set(mart.prices.inputFiles()) & set(mart.swaps.inputFiles())


def test_market_report_reconstructs_swaps_once(spark, monkeypatch):
    calls, swaps_of = [], market.swaps_of

    def counted(*args, **window):
        calls.append(window)
        return swaps_of(*args, **window)

    for module in (market, reports):
        monkeypatch.setattr(module, "swaps_of", counted, raising=False)
    got = reports.market_report_run(spark, data_dir("sf0.001")).drop("total_volume_ton").collect()
    assert len(calls) == 1
    assert got and sorted(got) == sorted(reports.platform_volume_report(spark, data_dir("sf0.001")).collect())


def test_opening_balances_are_stored_for_the_changes_that_read_them(spark):
    mart = TokenMart(Ledger(spark, data_dir("sf0.001")), BuildGrid.single(NOW))
    assert any("/intermediate/" in file for file in mart.balances.inputFiles())
