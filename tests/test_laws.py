"""Jobs without a SQL statement, checked against laws, brute force or their single-build form."""

from __future__ import annotations

import json
from datetime import timedelta

from pyspark.sql import functions as F

from ledgerloom.config import DEFAULT_AS_OF
from ledgerloom.operators.builds import BuildGrid
from ledgerloom.plans import balances, ingest, market, pools, quality
from ledgerloom.plans.common import ledger, swaps_of
from ledgerloom.sources.tables import load_table
from ledgerloom.streaming import volume

from .conftest import data_dir
from .oracle import spark_rows

SMALL = "sf0.001"


def test_approximate_counts_stay_within_tolerance(spark):
    loc = data_dir("sf0.01")
    for exact_job, approx_job, col in [
        (balances.holder_counts, balances.holder_counts_approx, "total_holders"),
        (market.active_owners_24h, market.active_owners_approx, "active_owners_24"),
    ]:
        exact = {r[0]: r[1] for r in exact_job(spark, loc).collect()}
        approx = {r[0]: r[1] for r in approx_job(spark, loc).select("token", col).collect()}
        assert exact.keys() == approx.keys()
        for token, e in exact.items():
            assert abs(approx[token] - e) <= max(2, 0.03 * e)


def test_balance_as_of_latest_time_equals_current(spark):
    loc = data_dir(SMALL)
    current = spark_rows(balances.wallet_balance_as_of(spark, loc))
    assert spark_rows(balances.wallet_balance_as_of(spark, loc, at_lt=2**62)) == current
    assert balances.wallet_balance_as_of(spark, loc, at_lt=0).count() == 0


def test_backfill_builds_equal_single_builds(spark):
    loc = data_dir(SMALL)
    grid = BuildGrid(DEFAULT_AS_OF - timedelta(minutes=40), DEFAULT_AS_OF, timedelta(minutes=20))
    history = market.token_history(spark, loc, grid)
    for b in grid.times():
        single = market.TokenMart(ledger(spark, loc), BuildGrid.single(b)).top
        at_b = history.filter(F.col("build_time") == F.lit(b))
        assert spark_rows(at_b) == spark_rows(single)


def test_tvl_backfill_builds_equal_single_builds(spark):
    loc = data_dir(SMALL)
    grid = BuildGrid(DEFAULT_AS_OF - timedelta(hours=2), DEFAULT_AS_OF, timedelta(hours=1))
    history = pools.tvl_history(spark, loc, grid).tvl
    for b in grid.times():
        single = pools.PoolMart(ledger(spark, loc), BuildGrid.single(b), bounded_reports=True).tvl
        assert spark_rows(history.filter(F.col("build_time") == F.lit(b))) == spark_rows(single)


def test_closure_first_hops_equal_one_hop_prices(spark):
    loc = data_dir("sf0.1")
    closure = pools.price_propagation_closure(spark, loc).filter(F.col("hops") <= 1).select("address", "price")
    assert spark_rows(closure) == spark_rows(pools.propagated_prices(spark, loc))


def test_pair_activity_is_symmetric(spark):
    rows = {(r.jetton_a, r.jetton_b): r.swaps_cnt for r in pools.pair_swap_activity(spark, data_dir(SMALL)).collect()}
    assert rows and all(rows[(b, a)] == n for (a, b), n in rows.items())


def test_hourly_stream_equals_hourly_batch(spark):
    loc = data_dir(SMALL)
    swaps = swaps_of(ledger(spark, loc))
    batch = volume.hourly_trades(swaps).groupBy("hour", "token").agg(
        F.count(F.lit(1)).alias("trades"), F.sum("ton").cast("decimal(38,0)").alias("volume_ton"))
    assert spark_rows(volume.token_volume_hourly_stream(spark, loc)) == spark_rows(batch)


def test_decoded_reserves_match_a_direct_reading(spark):
    loc = data_dir(SMALL)
    expected = set()
    rows = load_table(spark, loc, "landed_payloads").filter(F.col("source").isin("riverswap", "tidevault")).collect()
    parsed = {}
    for r in rows:
        try:
            doc = json.loads(r.payload) if r.payload else None
        except ValueError:
            doc = None
        if isinstance(doc, dict) and isinstance(doc.get("result"), list):
            parsed[r.payload_id] = (r, doc["result"])
    for r, res in parsed.values():
        if r.method == "get_pool_data" and len(res) >= 4:
            expected.add((r.check_time, r.source, r.subject, res[2], res[3], int(res[0]), int(res[1])))
    roots = [(r, res) for r, res in parsed.values() if r.method == "get_token_roots" and len(res) >= 2]
    amounts = [(r, res) for r, res in parsed.values() if r.method == "get_balances" and len(res) >= 3]
    for r1, a in roots:
        for r2, b in amounts:
            if (r1.subject, r1.check_time) == (r2.subject, r2.check_time):
                expected.add((r1.check_time, r1.source, r1.subject, a[0], a[1], int(b[1]), int(b[2])))
    got = {(r.last_update_time, r.platform, r.address, r.jetton_a, r.jetton_b, int(r.balance_a), int(r.balance_b))
           for r in pools.decode_pool_reserves(spark, loc).collect()}
    assert got == expected


def test_observation_append_is_idempotent(spark):
    loc = data_dir(SMALL)
    first = spark_rows(pools.observation_append_new(spark, loc))
    assert spark_rows(pools.observation_append_new(spark, loc)) == first
    keys = [(k[0], k[2]) for k in first.elements()]
    assert len(keys) == len(set(keys))


def test_clean_load_keeps_every_distinct_row_once(spark):
    loc = data_dir("odd")
    raw = load_table(spark, loc, "jetton_transfers")
    good = ingest.indexer_table_load(spark, loc)
    bad = raw.filter(ingest.transfer_problems(raw).isNotNull()).distinct().count()
    assert good.count() + bad == raw.distinct().count()
    assert good.filter(F.col("event_date") != F.to_date(F.timestamp_seconds("utime"))).count() == 0


def test_checks_and_alerts(spark):
    loc = data_dir(SMALL)
    checks = {r.check: r for r in quality.evaluate_checks(spark, loc).collect()}
    assert set(checks) == {"cex_last lag", "cex_list lag", "cex_book lag", "swap lag", "chain lag",
                           "token operations lag"}
    run = {r.check: r.message for r in quality.quality_watchdog_run(spark, loc).collect()}
    assert all((run[c] is not None) == checks[c].violated for c in checks)
