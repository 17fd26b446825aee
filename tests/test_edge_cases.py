"""Hand-worked cases for each operator's rules, on small made-up rows."""

from __future__ import annotations

import base64
from datetime import datetime, timezone
from decimal import Decimal as D

from pyspark.sql import functions as F

from ledgerloom.config import NATIVE_COIN
from ledgerloom.functions.numeric import div_round_half_away, percent_change_half_even
from ledgerloom.operators import balances as B
from ledgerloom.operators import market as M
from ledgerloom.operators import nft as N
from ledgerloom.operators import pools as L
from ledgerloom.operators import quality as Q
from ledgerloom.operators import reports as R
from ledgerloom.operators import swaps as S
from ledgerloom.operators import tickers as T
from ledgerloom.operators.builds import BuildGrid
from ledgerloom.operators.traces import trace_roots
from ledgerloom.plans.common import materialize, swaps_of
from ledgerloom.plans.pools import PoolMart
from ledgerloom.sources.tables import SCHEMAS, Ledger

from .conftest import data_dir
from .oracle import spark_rows

AS_OF = datetime(2026, 12, 1, tzinfo=timezone.utc)
DEX = "platform string, address string, type string, sub_op bigint"


def frame(spark, name, rows):
    return spark.createDataFrame(rows, SCHEMAS[name])


def transfer(msg_id, src_wallet, src_owner, dst_owner, amount, lt=1, sub_op=None, orig=None, query="1",
             ok=True, utime=1796000000):
    return (msg_id, orig if orig is not None else msg_id, query, lt, utime, ok, src_wallet, src_owner, dst_owner,
            D(amount), sub_op)


def test_token_to_native_needs_fourth_message_back_to_seller(spark):
    transfers = frame(spark, "jetton_transfers", [
        transfer(1, "W1", "SELLER", "POOL", 100, sub_op=7),
        transfer(2, "W1", "SELLER", "POOL", 100, sub_op=7)])
    wallets = frame(spark, "jetton_wallets", [("W1", "SELLER", "TK", D(0), 1)])
    messages = frame(spark, "messages", [
        (1, 10, None, "W1", "POOL", D(1), 0, 1), (11, 20, 10, "a", "b", D(1), 0, 2),
        (12, 30, 20, "b", "c", D(1), 0, 3), (13, None, 30, "c", "SELLER", D(55), 0, 4),
        (2, 110, None, "W1", "POOL", D(1), 0, 1), (21, 120, 110, "a", "b", D(1), 0, 2),
        (22, 130, 120, "b", "c", D(1), 0, 3), (23, None, 130, "c", "ELSEWHERE", D(55), 0, 4)])
    txs = frame(spark, "chain_transactions", [(t, t, 1, D(0), 0, 0) for t in (10, 20, 30, 110, 120, 130)])
    pools = spark.createDataFrame([("dex", "POOL", "token2ton", 7)], DEX)
    out = S.token_to_native_swaps(S.resolve_transfers(transfers, wallets), pools, messages, txs).collect()
    assert [(r.msg_id, r.swap_dst_amount, r.swap_dst_token) for r in out] == [(1, D(55), NATIVE_COIN)]


def test_native_to_token_subtracts_fixed_fee(spark):
    transfers = frame(spark, "jetton_transfers", [
        transfer(5, "PW", "POOL", "BUYER", 70), transfer(6, "PW", "POOL", "BUYER2", 80)])
    wallets = frame(spark, "jetton_wallets", [("PW", "POOL", "TK", D(0), 1)])
    messages = frame(spark, "messages", [
        (5, None, 50, "PW", "BUYER", D(1), 0, 2), (51, 50, None, "BUYER", "ROUTER", D(1140000000), 9, 1),
        (6, None, 60, "PW", "BUYER2", D(1), 0, 2), (61, 60, None, "BUYER2", "ROUTER", D(100000000), 9, 1)])
    pools = spark.createDataFrame([("dex", "POOL", "ton2token", None), ("dex", "ROUTER", "in", 9)], DEX)
    out = S.native_to_token_swaps(S.resolve_transfers(transfers, wallets), pools, messages).collect()
    assert sorted((r.msg_id, r.swap_src_amount) for r in out) == [(5, D(1000000000)), (6, D(-40000000))]


def test_paired_swaps_keep_adjacent_legs_only(spark):
    transfers = frame(spark, "jetton_transfers", [
        transfer(1, "WA", "U", "IN", 10, lt=1, orig=100), transfer(2, "WB_OUT", "OUT", "U", 20, lt=2, orig=100),
        transfer(3, "WB", "U", "IN", 20, lt=3, orig=100), transfer(4, "WC_OUT", "OUT", "U", 30, lt=4, orig=100)])
    wallets = frame(spark, "jetton_wallets", [
        ("WA", "U", "A", D(0), 1), ("WB_OUT", "OUT", "B", D(0), 2), ("WB", "U", "B", D(0), 3),
        ("WC_OUT", "OUT", "C", D(0), 4)])
    pools = spark.createDataFrame([("dex", "IN", "in", None), ("dex", "OUT", "out", None)], DEX)
    out = S.paired_swaps(S.resolve_transfers(transfers, wallets), pools).collect()
    assert sorted((r.swap_src_token, r.swap_dst_token) for r in out) == [("A", "B"), ("B", "C")]


def test_legs_of_equal_time_share_a_rank(spark):
    transfers = frame(spark, "jetton_transfers", [
        transfer(1, "WA", "U", "IN", 10, lt=1, orig=100), transfer(2, "WB", "U", "IN", 10, lt=1, orig=100),
        transfer(3, "WC_OUT", "OUT", "U", 30, lt=2, orig=100), transfer(4, "WA", "U", "IN", 10, lt=1, orig=200),
        transfer(5, "WB_OUT", "OUT", "U", 20, lt=2, orig=200), transfer(6, "WC_OUT", "OUT", "U", 30, lt=2, orig=200)])
    wallets = frame(spark, "jetton_wallets", [
        ("WA", "U", "A", D(0), 1), ("WB", "U", "B", D(0), 2), ("WB_OUT", "OUT", "B", D(0), 3), ("WC_OUT", "OUT", "C", D(0), 4)])
    pools = spark.createDataFrame([("dex", "IN", "in", None), ("dex", "OUT", "out", None)], DEX)
    out = S.paired_swaps(S.resolve_transfers(transfers, wallets), pools).collect()
    # Trace 100 has ranks 1, 1 and 3, so no pair is adjacent; trace 200 has ranks 1, 2 and 2.
    assert sorted((r.originated_msg_id, r.swap_dst_token) for r in out) == [(200, "B"), (200, "C")]


def test_each_leg_of_a_pair_is_read_once(spark):
    ledger = Ledger(spark, data_dir("sf0.001"))
    plan = plan_of(S.paired_swaps(S.resolve_transfers(ledger.transfers, ledger.wallets, dedup=False), ledger.dex_pools))
    assert sum("FileScan" in line and "originated_msg_id" in line for line in plan.splitlines()) == 2


def test_pool_prices_count_swaps_once_and_store_the_counts(spark):
    mart = PoolMart(Ledger(spark, data_dir("sf0.001")), BuildGrid.single(AS_OF), min_swaps=0)
    assert "Window" not in plan_of(mart.prices)


def test_stored_sales_give_the_same_swaps(spark):
    ledger = Ledger(spark, data_dir("sf0.001"))
    swaps = swaps_of(ledger)
    assert spark_rows(swaps_of(ledger, dedup=False, keep=materialize).distinct()) == spark_rows(swaps)
    assert swaps.filter(F.col("swap_dst_token") == NATIVE_COIN).count()


def test_both_orders_of_a_pair_have_the_same_traces(spark):
    swaps = spark.createDataFrame([(1, "A", "B"), (1, "B", "A"), (2, "A", "B"), (2, "A", "B"), (3, "A", "A"), (4, None, "A")],
                                  "originated_msg_id bigint, swap_src_token string, swap_dst_token string") \
        .withColumn("swap_time", F.lit(AS_OF))
    out = L.pair_activity(swaps, BuildGrid.single(AS_OF)).collect()
    assert sorted((r.jetton_a, r.jetton_b, r.swaps_cnt) for r in out) == [("A", "A", 1), ("A", "B", 2), ("B", "A", 2)]


def test_balance_rolls_forward_from_snapshot(spark):
    wallets = frame(spark, "jetton_wallets", [("W", "O", "TK", D(100), 1), ("X", "P", "TK", D(0), 2)])
    states = frame(spark, "account_state", [(1, "W", 10, D(0), 0, "h", None), (2, "X", 1, D(0), 0, "h", None)])
    transfers = frame(spark, "jetton_transfers", [
        transfer(1, "W", "O", "P", 5, lt=10), transfer(2, "W", "O", "P", 30, lt=11),
        transfer(3, "X", "P", "O", 20, lt=12), transfer(4, "W", "O", "P", 50, lt=13, ok=False)])
    supply = frame(spark, "jetton_supply", [("W", "mint", D(7), 14, 0, True), ("W", "burn", D(2), 15, 0, True)])
    bal = B.token_balances(B.balance_changes(wallets, states, transfers, supply))
    got = {r.wallet_address: r.balance for r in bal.collect()}
    assert got["W"] == D(95)


def test_native_balance_charges_fee_per_message(spark):
    states = frame(spark, "account_state", [(1, "POOL", 5, D(1000), 0, "h", None)])
    messages = frame(spark, "messages", [(1, 9, 8, "A", "POOL", D(100), 0, 1), (2, 7, 9, "POOL", "B", D(50), 0, 2)])
    txs = frame(spark, "chain_transactions", [(9, 6, 1, D(1), 0, 0), (8, 4, 1, D(0), 0, 0), (7, 7, 1, D(0), 0, 0)])
    pools = spark.createDataFrame([("POOL",)], "address string")
    out = B.native_balances(pools, states, messages, txs).collect()
    assert out[0].balance_ton == D(1048)


def plan_of(rows):
    return rows._jdf.queryExecution().executedPlan().toString()


def test_only_messages_and_transfers_of_pools_are_shuffled(spark):
    pools = spark.createDataFrame([("P", "dex", "ton2token")], "address string, platform string, type string")
    messages, transfers, wallets = (frame(spark, name, []) for name in ("messages", "jetton_transfers", "jetton_wallets"))
    native = B.native_balances(pools, frame(spark, "account_state", []), messages, frame(spark, "chain_transactions", []))
    for plan in (plan_of(native), plan_of(L.pool_token_activity(pools, transfers, wallets))):
        shuffled = plan.split("hashpartitioning(msg_id")[1:]
        assert shuffled and all("LeftSemi" in below.split("Scan")[0] for below in shuffled)


def test_holdings_are_laid_out_by_day_after_the_last_shuffle(spark):
    moves = [(2, D(-5)), (1, D(3))]
    spans = spark.createDataFrame([("ANN", "W1", 0, 3, D(4), moves), ("ANN", "W2", 1, 2, D(1), None)],
                                  "owner string, wallet_address string, first int, stop int, balance decimal(38,0), "
                                  "moves array<struct<day int, moved decimal(38,0)>>")
    held = B.holdings(spans, frame(spark, "jetton_wallets", [(w, "ANN", "TK", D(0), k) for k, w in enumerate(["W1", "W2"])]))
    assert sorted((r.day, int(r.holding)) for r in held.collect()) == [(0, 4), (1, 8), (2, 2)]
    plan = plan_of(held)
    assert plan.index("Generate") < plan.index("Exchange")


def test_order_book_price_inverts_position_one(spark):
    payload = '{"success": true, "data": [{"name": "TON-X", "buyPrice": 2, "sellPrice": 3, ' \
              '"quoteVolume24h": 2.5, "mainVolume24h": 3.5}]}'
    landed = frame(spark, "landed_payloads", [(1, datetime(2026, 11, 30), "cex_book", "pairs", None, payload)])
    pairs = spark.createDataFrame([("cex_book", "TON-X", "X", "XA", 1, 9, None)],
                                  "platform string, name string, token string, address string, "
                                  "token_position int, decimals int, price_multiplier double")
    out = T.order_book_tickers(T.parse_payloads(landed), pairs).collect()
    assert out[0].price == 0.4 and out[0].market_volume_ton_24 == 4


def test_last_price_divides_by_same_poll_rate(spark):
    t = datetime(2026, 11, 30, 12, 0, 0)
    landed = frame(spark, "landed_payloads", [
        (1, t, "cex_last", "NATUSD", None, '{"lastPrice": "2", "quoteVolume": "1"}'),
        (2, t, "cex_last", "XUSD", None, '{"lastPrice": "1", "quoteVolume": " 5 "}')])
    pairs = spark.createDataFrame([("cex_last", "XUSD", "X", "XA", 0, 9, None)],
                                  "platform string, name string, token string, address string, "
                                  "token_position int, decimals int, price_multiplier double")
    out = T.last_price_tickers(T.parse_payloads(landed), pairs).collect()
    assert (out[0].price, out[0].market_volume_ton_24) == (0.5, 2)


def test_payload_reasons(spark):
    t = datetime(2026, 11, 30)
    landed = frame(spark, "landed_payloads", [
        (1, t, "cex_last", "A", None, None), (2, t, "cex_last", "A", None, '{"lastPrice": "1",'),
        (3, t, "cex_last", "A", None, '{"lastPrice": 1, "quoteVolume": "2"}'),
        (4, t, "cex_book", "pairs", None, '{"success": false, "data": []}'),
        (5, t, "elsewhere", "A", None, "{}"), (6, t, "riverswap", "P", "get_pool_data", '{"result": ["1", "2"]}')])
    got = {r.payload_id: r.reason for r in T.quarantine(T.parse_payloads(landed)).collect()}
    assert got == {1: "empty", 2: "invalid", 3: "shape", 5: "source", 6: "shape"}


def test_last_trade_price_uses_three_latest_per_side(spark):
    g = BuildGrid.single(AS_OF)
    rows = [(AS_OF, 1, "p", datetime(2026, 11, 30, 23, 0, 0) - (i * (datetime(2026, 1, 1, 1) - datetime(2026, 1, 1))),
             "u", "TK", D(1), D(ton), "sell") for i, ton in enumerate([2, 4, 6, 100])]
    rows.append((AS_OF, 2, "p", datetime(2026, 11, 30, 1), "u", "TK", D(1), D(8), "buy"))
    direct = spark.createDataFrame(rows, "build_time timestamp, msg_id bigint, platform string, swap_time timestamp, "
                                         "swap_owner string, token string, amount_token decimal(38,0), "
                                         "amount_ton decimal(38,0), direction string")
    assert g.count == 1
    assert M.last_trade_prices(direct).collect()[0].price_raw == 5.0


def test_whole_ton_rounding_is_exact(spark):
    df = spark.createDataFrame([(D(1499999999),), (D(1500000000),), (D(1499999500),), (D(-1500000000),)],
                               "x decimal(38,0)")
    got = [r[0] for r in df.select(div_round_half_away(F.col("x"), 1_000_000_000)).collect()]
    assert got == [1, 2, 1, -2]


def test_significant_price_needs_more_than_minimum(spark):
    direct = spark.createDataFrame(
        [(AS_OF, "TK", D(100_000_000_000)), (AS_OF, "TJ", D(100_500_000_000))],
        "build_time timestamp, token string, amount_ton decimal(38,0)")
    prices = spark.createDataFrame([(AS_OF, "TK", 1.0), (AS_OF, "TJ", 2.0)],
                                   "build_time timestamp, token string, price_raw double")
    assert [r.token for r in M.significant_prices(direct, prices).collect()] == ["TJ"]


def test_scaled_price_uses_decimals(spark):
    ranked = spark.createDataFrame([(AS_OF, "TK", 50, 1)], "build_time timestamp, token string, "
                                                           "market_volume_ton bigint, market_volume_rank bigint")
    prices = spark.createDataFrame([(AS_OF, "TK", 500.0)], "build_time timestamp, token string, price_raw double")
    masters = frame(spark, "jetton_master", [("TK", "T", "T", 6, None, None, None)])
    assert M.scaled_prices(ranked, prices, masters).collect()[0].price == 0.5


def test_reserve_price_needs_more_than_minimum_swaps(spark):
    reserves = spark.createDataFrame(
        [(AS_OF, "p", "x", "P1", "A", NATIVE_COIN, D(10**12), D(10**12)),
         (AS_OF, "p", "x", "P2", "B", NATIVE_COIN, D(10**12), D(2 * 10**12))],
        "build_time timestamp, platform string, type string, address string, jetton_a string, jetton_b string, "
        "balance_a decimal(38,0), balance_b decimal(38,0)")
    activity = spark.createDataFrame([(AS_OF, "A", NATIVE_COIN, 100), (AS_OF, "B", NATIVE_COIN, 101)],
                                     "build_time timestamp, jetton_a string, jetton_b string, swaps_cnt bigint")
    got = {r.address: r.price for r in L.reserve_prices(reserves, activity).collect()}
    assert got == {"B": 2.0}


def test_tvl_rules(spark):
    reserves = spark.createDataFrame(
        [(AS_OF, "p", "x", "P1", "A", NATIVE_COIN, D(1), D(5 * 10**9)),
         (AS_OF, "p", "x", "P2", "C", "E", D(1), D(1))],
        "build_time timestamp, platform string, type string, address string, jetton_a string, jetton_b string, "
        "balance_a decimal(38,0), balance_b decimal(38,0)")
    prices = spark.createDataFrame([], "build_time timestamp, address string, price double")
    got = {r.address: r.tvl_ton for r in L.pool_tvl(reserves, prices).collect()}
    assert got == {"P1": 10}


def test_nft_owner_needs_strictly_newer_transfer(spark):
    items = frame(spark, "nft_item", [("I", "OWNER", "C", 1), ("J", "OWNER", "C", 2)])
    states = frame(spark, "account_state", [(1, "I", 10, D(0), 0, "h", None), (2, "J", 10, D(0), 0, "h", None)])
    transfers = frame(spark, "nft_transfers", [("I", "OWNER", "NEW", 10, 0, True), ("J", "OWNER", "NEW", 11, 0, True)])
    got = {r.address: r.owner for r in N.nft_owners(items, states, N.last_nft_transfers(transfers)).collect()}
    assert got == {"I": "OWNER", "J": "NEW"}


def test_return_to_seller_is_not_a_deal(spark):
    sales = frame(spark, "nft_item_sale", [("SALE", "SELLER", D(5))])
    transfers = frame(spark, "nft_transfers", [
        ("I", "SALE", "SELLER", 1, 0, True), ("J", "SALE", "BUYER", 2, 0, True), ("K", "SALE", "B2", 3, 0, False)])
    assert [r.address for r in N.nft_deals(transfers, sales).collect()] == ["J"]


def test_check_limits(spark):
    metrics = spark.createDataFrame([("a", 400, 400, "<"), ("b", 401, 400, "<"), ("c", None, 400, "<"),
                                     ("d", 5, 10, ">")], "check string, value bigint, limit bigint, condition string")
    got = {r.check: r.violated for r in Q.evaluate_checks(metrics).collect()}
    assert got == {"a": False, "b": True, "c": True, "d": True}


def test_tvl_moves_divide_by_new_value(spark):
    cols = "platform string, address string, jetton_a string, jetton_b string, tvl_ton bigint"
    prev = spark.createDataFrame([("p", "A", "x", "y", 100), ("p", "B", "x", "y", 200), ("p", "C", "x", "y", 200)], cols)
    last = spark.createDataFrame([("p", "A", "x", "y", 200), ("p", "B", "x", "y", 100), ("p", "C", "x", "y", 0)], cols)
    got = {r.address: r.delta for r in Q.tvl_moves(last, prev, 0, 0).collect()}
    assert got == {"A": 50, "B": -100, "C": 0}


def test_alert_text_format(spark):
    cols = "platform string, address string, jetton_a string, jetton_b string, tvl_ton bigint"
    last = spark.createDataFrame([("p", "A", "X", None, 12)], cols)
    prev = spark.createDataFrame([], cols)
    texts = Q.alert_messages(Q.membership_changes(last, prev), Q.tvl_moves(last, prev, 0, 0)).collect()
    assert texts[0].text == "❗️ new pool: #X_None on p, 12 TON (A)"


def test_percent_change_half_even(spark):
    df = spark.createDataFrame([(205, 200), (5, 0), (5, None), (203, 200)], "l bigint, p bigint")
    got = [r[0] for r in df.select(percent_change_half_even(F.col("l"), F.col("p"))).collect()]
    assert got == [2, None, None, 2]


def test_price_history_range_is_half_open(spark):
    hist = spark.createDataFrame(
        [(datetime(2026, 11, 30, 0, 0), "T", 1.0, 10), (datetime(2026, 11, 30, 1, 0), "T", 3.0, 30)],
        "build_time timestamp, address string, price double, market_volume_ton bigint")
    start = int(datetime(2026, 11, 30, tzinfo=timezone.utc).timestamp())
    out = R.price_history(hist, "T", start, start + 3600).collect()
    assert [(r.ts, r.price) for r in out] == [(start + 3600, 3.0)]


def test_token_images(spark):
    png = base64.b64encode(bytes.fromhex("89504E470D0A1A0A0000")).decode()
    masters = frame(spark, "jetton_master", [
        ("A", None, None, None, None, "ipfs://CID", png), ("B", None, None, None, None, "ipfs://CID", None),
        ("C", None, None, None, None, "ipfs://CID/x.png", ""), ("D", None, None, None, None, "", "@@@")])
    got = {r.address: (r.kind, r.image_url, r.mime) for r in R.token_images(masters, "https://gw/").collect()}
    assert got == {"A": ("data", None, "image/png"), "B": ("url", "https://gw/CID", None),
                   "C": ("missing", None, None), "D": ("missing", None, None)}


def test_trace_roots_with_a_cycle(spark):
    # A chain 1 <- 2 <- 3 and a made-up damaged cycle 10 <-> 11 with 12 hanging off 11.
    messages = frame(spark, "messages", [
        (1, 100, None, None, "a", None, 0, 1), (2, 200, 100, "a", "b", D(1), 0, 2), (3, None, 200, "b", "c", D(1), 0, 3),
        (10, 1000, 1100, "x", "y", D(1), 0, 1), (11, 1100, 1000, "y", "x", D(1), 0, 2),
        (12, None, 1100, "y", "z", D(1), 0, 3)])
    got = {r.msg_id: (r.root_msg_id, r.depth) for r in trace_roots(messages, lambda d: d.checkpoint()).collect()}
    assert got[1] == (1, 0) and got[2] == (1, 1) and got[3] == (1, 2)
    assert got[10] == (10, 0) and got[11] == (11, 0) and got[12] == (11, 1)


def test_pool_pairs_orientation(spark):
    lp = spark.createDataFrame([("m", "P", "token2token"), ("b", "Q", "ton2token"), ("m", "R", "token2token")],
                               "platform string, address string, type string")
    act = spark.createDataFrame([("P", "AA", 5, 1), ("P", "ZZ", 3, 2), ("Q", "T", 1, 1), ("R", "AA", 1, 1)],
                                "address string, jetton_master string, transfers_cnt bigint, activity_rank int")
    got = {r.address: (r.jetton_a, r.jetton_b) for r in L.infer_pool_pairs(lp, act).collect()}
    assert got == {"P": ("ZZ", "AA"), "Q": ("T", NATIVE_COIN), "R": (None, None)}
