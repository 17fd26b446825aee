"""Streaming jobs survive restarts and late or repeated rows; marts publish atomically."""

from __future__ import annotations

import os
import shutil
import tempfile

import pytest
from pyspark.sql import functions as F

from ledgerloom.plans import balances as balance_jobs
from ledgerloom.plans import nft as nft_jobs
from ledgerloom.plans import swaps as swap_jobs
from ledgerloom.sources.sinks import DuplicateKeyError, read_mart, refresh_mart
from ledgerloom.sources.tables import load_table
from ledgerloom.streaming.balances import balances_stream_upsert
from ledgerloom.streaming.nft import nft_deals_stream
from ledgerloom.streaming.swaps import swaps_stream_incremental
from ledgerloom.streaming.tickers import payload_stream_ingest

from .conftest import ALL_TABLES, data_dir
from .oracle import spark_rows

STREAMED = {"jetton_transfers", "jetton_supply", "nft_transfers", "messages", "chain_transactions",
            "landed_payloads"}


def split_copy(spark, source: str, parts: int, streamed=frozenset(STREAMED)):
    """Copy the tables; streamed ones are split into row-ordered files landing one after another.

    Returns the new folder and a function that lands the next file of every streamed table.
    """
    folder = tempfile.mkdtemp(prefix="ledgerloom-stream-")
    pending = {}
    for name in ALL_TABLES:
        if name not in streamed:
            shutil.copy(os.path.join(source, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
            continue
        table = load_table(spark, source, name).toArrow()
        step = max(1, -(-table.num_rows // parts))
        pending[name] = [table.slice(i, step) for i in range(0, table.num_rows, step)] or [table]
    import pyarrow.parquet as pq

    state = {"k": 0}

    def land_next() -> bool:
        k = state["k"]
        more = False
        for name, chunks in pending.items():
            if k < len(chunks):
                target = f"{name}.parquet" if k == 0 else f"{name}-{k:04d}.parquet"
                pq.write_table(chunks[k], os.path.join(folder, target))
                more = more or k + 1 < len(chunks)
        state["k"] = k + 1
        return more

    return folder, land_next


@pytest.mark.parametrize("stream,batch", [
    (balances_stream_upsert, balance_jobs.wallet_balance_as_of),
    (nft_deals_stream, nft_jobs.nft_deals_refresh),
    (swaps_stream_incremental, swap_jobs.dex_swaps_refresh),
])
def test_stream_restarts_match_batch(spark, stream, batch):
    source = data_dir("odd")
    folder, land_next = split_copy(spark, source, 3)
    more = land_next()
    stream(spark, folder)
    while more:
        more = land_next()
        stream(spark, folder)
    stream(spark, folder)
    assert spark_rows(stream(spark, folder)) == spark_rows(batch(spark, source))


def test_refresh_fails_on_repeated_key_and_keeps_previous(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="ledgerloom-mart-"), "mart")
    first = spark.createDataFrame([(1, "a"), (2, "b")], "k int, v string")
    refresh_mart(first, path, ["k"])
    with pytest.raises(DuplicateKeyError):
        refresh_mart(spark.createDataFrame([(1, "a"), (1, "c")], "k int, v string"), path, ["k"])
    assert sorted(tuple(r) for r in read_mart(spark, path).collect()) == [(1, "a"), (2, "b")]
    refresh_mart(spark.createDataFrame([(3, "z")], "k int, v string"), path, ["k"])
    assert [tuple(r) for r in read_mart(spark, path).collect()] == [(3, "z")]


def test_rerun_of_a_build_replaces_only_that_build(spark):
    from ledgerloom.sources.sinks import append_builds, read_history
    path = os.path.join(tempfile.mkdtemp(prefix="ledgerloom-hist-"), "h")
    schema = "v int, build string"
    rows = spark.createDataFrame([(1, "a"), (2, "b"), (3, "c")], schema)
    append_builds(rows, path, rows, "build")
    again = spark.createDataFrame([(5, "b")], schema)
    covered = spark.createDataFrame([("b",), ("c",)], "build string")  # build c has no rows any more
    assert [tuple(r) for r in append_builds(again, path, covered, "build").collect()] == [(5, "b")]
    assert append_builds(again.limit(0), path, again.limit(0), "build").count() == 0
    assert sorted(tuple(r) for r in read_history(spark, path, schema, "build").collect()) == [(1, "a"), (5, "b")]


def test_alert_rerun_with_higher_thresholds_leaves_no_old_texts(spark):
    from ledgerloom.plans import quality
    location = data_dir("sf0.001")
    quality.tvl_alerts_run(spark, location)
    rerun = quality.tvl_alerts_run(spark, location, min_percent=1e9)
    assert rerun.count() == quality.alert_messages(spark, location, min_percent=1e9).count()


def test_backfill_returns_the_builds_of_its_own_grid(spark):
    from datetime import datetime, timedelta, timezone

    from ledgerloom.plans import market
    location = data_dir("sf0.001")
    end = datetime(2026, 12, 1, tzinfo=timezone.utc)
    for step, builds in ((20, 7), (60, 3)):
        rows = market.token_history_backfill(spark, location, end - timedelta(hours=2), end, timedelta(minutes=step))
        assert rows.select("build_time").distinct().count() <= builds
        assert rows.where(f"(unix_seconds(build_time) - {int(end.timestamp())}) % {step * 60} <> 0").isEmpty()


def test_windowed_swaps_equal_the_filtered_mart(spark):
    from ledgerloom.plans.common import ledger, swaps_of
    lg = ledger(spark, data_dir("sf0.01"))
    until = 1796083200  # 2026-12-01 00:00 UTC
    window = swaps_of(lg, since=until - 86400, until=until)
    whole = swaps_of(lg).where(f"unix_seconds(swap_time) > {until - 86400} AND unix_seconds(swap_time) <= {until}")
    assert sorted(map(tuple, window.collect())) == sorted(map(tuple, whole.collect()))
    assert "GreaterThan(utime" in window._jdf.queryExecution().executedPlan().toString()


def test_plans_have_no_python_udf_or_cartesian_product(spark):
    from ledgerloom.plans import market, pools
    location = data_dir("sf0.001")
    for df in (market.top_tokens_build(spark, location), pools.pool_tvl(spark, location),
               swap_jobs.paired_swaps(spark, location)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        for bad in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, bad
    assert F is not None
