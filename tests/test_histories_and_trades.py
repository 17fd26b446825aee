"""Hand-worked cases for candles, trader positions, balance audits and stored histories, on small made-up rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date, datetime, timezone
from decimal import Decimal as D

import pytest

from ledgerloom.config import NATIVE_COIN
from ledgerloom.operators import balances as B
from ledgerloom.operators import nft as N
from ledgerloom.operators import trades as T
from ledgerloom.plans import balances, nft, pools, quality, reports
from ledgerloom.plans.common import PLATFORM_HISTORY_SCHEMA, SWAP_SCHEMA
from ledgerloom.sources.sinks import append_builds
from ledgerloom.sources.tables import SCHEMAS

from .conftest import data_dir, write_tables

NOON = datetime(2026, 11, 5, 12, tzinfo=timezone.utc)


def swap(msg_id, src, src_amount, dst, dst_amount, minute=0, owner="ANN"):
    return (msg_id, msg_id, "dex", NOON.replace(minute=minute), owner, src, D(src_amount), owner, dst, D(dst_amount))


def buy(msg_id, tokens, ton, **more):
    return swap(msg_id, NATIVE_COIN, ton, "TK", tokens, **more)


def sell(msg_id, tokens, ton, **more):
    return swap(msg_id, "TK", tokens, NATIVE_COIN, ton, **more)


def test_trader_positions_at_average_cost(spark):
    swaps = spark.createDataFrame([
        sell(3, 25, 100, minute=3), buy(1, 10, 20, minute=1), buy(2, 10, 40, minute=2),
        sell(4, 7, 5, owner=None), buy(5, 0, 9), swap(6, "TK", 5, "OTHER", 5)], SWAP_SCHEMA)
    got = {tuple(r) for r in T.trader_positions(T.base_trades(swaps)).collect()}
    assert got == {("ANN", "TK", 3, 20.0, 0.0, D(0), D(5)), (None, "TK", 1, 0.0, 0.0, D(0), D(7))}


def test_positions_stream_over_batches(spark):
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    try:
        swaps = spark.createDataFrame([buy(k, 2, 3, owner=f"T{k % 4}") for k in range(40)], SWAP_SCHEMA)
        got = sorted(tuple(r) for r in T.trader_positions(T.base_trades(swaps)).collect())
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert got == [(f"T{k}", "TK", 10, 0.0, 30.0, D(20), D(0)) for k in range(4)]


def test_candles(spark):
    prices = [2, 5, 1, 3]
    swaps = spark.createDataFrame([buy(k, 100, 100 * p) for k, p in enumerate(prices)] + [
        swap(9, NATIVE_COIN, 50, "SIX", 5)], SWAP_SCHEMA)
    masters = spark.createDataFrame([("SIX", None, None, 6, None, None, None)], SCHEMAS["jetton_master"])
    got = {r.token: tuple(r)[2:] for r in T.hourly_candles(T.base_trades(swaps), masters).collect()}
    assert got["TK"] == (2.0, 5.0, 1.0, 3.0, D(1100), 4)
    assert got["SIX"][0] == pytest.approx(0.01)


def test_drift_of_a_snapshot_with_missing_events(spark):
    def table(name, rows):
        return spark.createDataFrame(rows, SCHEMAS[name])

    wallets = table("jetton_wallets", [("W", "ANN", "TK", D(100), 1), ("W", "ANN", "TK", D(70), 2), ("W", "ANN", "TK", D(70), 2),
                                       ("V", "BOB", "TK", D(9), 3)])
    states = table("account_state", [(k, "x", lt, D(0), 0, None, None) for k, lt in ((1, 10), (2, 20), (3, 5))])
    moves = [(1, 1, "0", 15, 0, True, "W", "ANN", "BOB", D(30), None), (2, 2, "0", 20, 0, True, "V", "BOB", "ANN", D(5), None),
             (3, 3, "0", 12, 0, False, "W", "ANN", "BOB", D(50), None)]
    got = B.balance_drift(wallets, states, table("jetton_transfers", moves + moves[:1]), table("jetton_supply", [])).collect()
    assert [tuple(r) for r in got] == [("ANN", "W", 10, 20, D(70), D(75), D(-5))]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_holder_history_equals_balances_as_of_each_day(spark, folder):
    location = data_dir(folder)
    days = [date(2026, 11, 20), date(2026, 11, 21)]
    history = balances.holder_history_build(spark, location, *days).collect()
    lg = balances.ledger(spark, location)
    tokens = defaultdict(set)
    for r in lg.wallets.select("address", "jetton_master").distinct().collect():
        tokens[r.address].add(r.jetton_master)
    want = {}
    for day, at_lt in zip(days, balances.day_ends(lg, days[0], 2)):
        held = defaultdict(Counter)
        for r in balances.wallet_balance_as_of(spark, location, at_lt).where("balance > 0").collect():
            for token in tokens[r.wallet_address]:
                held[token][r.owner] += int(r.balance)
        for token, own in held.items():
            total = sum(own.values())
            want[day, token] = (len(own), total, pytest.approx(sum(sorted(own.values())[-10:]) / total))
    assert {(r.day, r.token): (r.holders, int(r.held), r.top10_share) for r in history} == want


def test_closure_prices_a_long_chain_and_reruns_replace_builds(spark):
    def pool(a, b, amount_a=10, amount_b=10, count=101):
        return (NOON, "dex", f"{a}-{b}", a, b, D(amount_a), D(amount_b), count)

    base = 2 * 10**11
    chain = [pool(f"T{k}", f"T{k - 1}") for k in range(1, 70)]
    rows = [pool("T0", NATIVE_COIN, base, 2 * base), *chain, pool("Y", "T2", 10, 5), pool("QUIET", "T0", count=100),
            pool("LOST", "NOWHERE"), pool("EMPTY", "T0", 0), pool("POOR", NATIVE_COIN)]
    location = write_tables(spark, {"reserve_history": rows})
    spark.sparkContext.setJobGroup("closure", "closure of a long chain")
    priced = pools.price_propagation_closure_history(spark, location, start=NOON, end=NOON)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("closure")) < len(chain)  # not one pass over the pools per hop
    got = {r.address: (r.price, r.hops) for r in priced.collect()}
    assert got == {"Y": (1.0, 3)} | {f"T{k}": (2.0, k) for k in range(70)}
    assert pools.price_propagation_closure_history(spark, location, start=NOON, end=NOON, min_swaps=999).count() == 0


def test_collection_market(spark):
    listings = spark.createDataFrame(
        [("I1", "C", "ANN", D(5)), ("I2", "C", "ANN", D(3)), ("I3", "C", None, None), ("I4", None, "BOB", D(1)), ("I5", "E", "BOB", None)],
        "address string, collection string, owner string, price decimal(38,0)")
    deals = spark.createDataFrame(
        [("I1", NOON, D(7)), ("I1", NOON, None), ("I1", NOON.replace(day=4), D(9)), ("I4", NOON, D(1))],
        "address string, deal_time timestamp, price decimal(38,0)")
    got = {tuple(r) for r in N.collection_market(listings, deals, NOON, 1).collect()}
    assert got == {("C", 3, 1, 2, D(3), 2, D(7)), ("E", 1, 1, 0, None, 0, D(0))}


def test_two_transfers_of_one_second_are_two_deals(spark):
    location = write_tables(spark, {
        "nft_item_sale": [("SALE", "ANN", D(5))] * 2,
        "nft_transfers": [("I", "SALE", "BOB", 1, 9, True), ("I", "SALE", "BOB", 2, 9, True), ("I", "SALE", "BOB", 2, 9, True)]})
    assert nft.nft_deals_refresh(spark, location).count() == 2


def test_platform_report_reads_a_stored_history(spark, tmp_path):
    later = NOON.replace(hour=13)
    rows = spark.createDataFrame([(NOON, "dex", 5), (NOON, "dex", 6), (later, "dex", 9)],
                                 "build_time timestamp, platform string, market_volume_ton long")
    append_builds(rows, str(tmp_path / "platforms"), rows.select("build_time"))
    got = reports.platform_volume_report(spark, "unused", NOON, str(tmp_path / "platforms"))
    assert sorted(r.market_volume_ton for r in got.collect()) == [5, 6]
    assert ", ".join(f"{n} {t}" for n, t in got.dtypes) == PLATFORM_HISTORY_SCHEMA


def test_accounts_without_a_snapshot_are_unchecked(spark):
    location = write_tables(spark, {
        "messages": [(1, 1, None, None, "A", None, 0, 1), (2, 2, 1, "A", "B", D(1), 0, 2), (3, 3, 1, "B", "C", D(1), 0, 2)],
        "account_state": [(1, "A", 1, D(0), 5, None, None)]})
    assert {r[0]: r[1] for r in quality.parse_backlog(spark, location).collect()} == {"parse queue": 0, "unchecked accounts": 2}
