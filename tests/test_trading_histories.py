"""Swap changes by round, owner summaries, as-of prices and trading rings, on given tables and small made-up rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import datetime, timezone
from decimal import Decimal as D

import pytest

from ledgerloom.config import NATIVE_COIN
from ledgerloom.operators import trades as T
from ledgerloom.operators.asof import newest_before
from ledgerloom.operators.rings import ring_members
from ledgerloom.operators.swaps import SWAP_COLUMNS, reconstruct_swaps
from ledgerloom.plans.common import SWAP_SCHEMA, materialize
from ledgerloom.sources.tables import Ledger
from ledgerloom.streaming.activity import active_owners_range
from ledgerloom.streaming.swap_changes import swap_mart_changes

from .conftest import data_dir, write_table, write_tables
from .test_streams_and_sinks import split_copy

NOON = datetime(2026, 11, 5, 12, tzinfo=timezone.utc)


@pytest.mark.parametrize("folder,rounds", [("odd", [0, 12, 99]), ("sf0.01", [16, 30])])
def test_swap_changes_add_up_to_the_mart_of_each_round(spark, folder, rounds):
    source = data_dir(folder)
    folder, land_next = split_copy(spark, source, 3, {"jetton_transfers", "messages"})
    while land_next():  # each part holds rows of all rounds; the stream starts anew for every part
        swap_mart_changes(spark, folder)
    changes = [tuple(r) for r in swap_mart_changes(spark, folder).collect()]
    assert len(set(changes)) == len(changes) and {c[1] for c in changes} <= {1, -1}
    lg = Ledger(spark, source)
    for last in rounds:
        later = lg.table("load_rounds").where(f"round > {last}").select("msg_id")
        landed = [t.join(later, "msg_id", "left_anti") for t in (lg.transfers, lg.messages)]
        want = reconstruct_swaps(landed[0], lg.wallets, landed[1], lg.transactions, lg.dex_pools).select(SWAP_COLUMNS)
        total = Counter()
        for at, change, *swap in changes:
            total[tuple(swap)] += change if at <= last else 0
        assert {s: n for s, n in total.items() if n} == dict.fromkeys(map(tuple, want.collect()), 1)


def test_late_legs_withdraw_a_swap(spark):
    def leg(msg, lt, wallet, source, target):
        return (msg, 1, "7", lt, lt, True, wallet, source, target, D(msg), None)

    legs = [leg(1, 10, "WA", "ANN", "POOL"), leg(2, 20, "WB", "POOL", "ANN"), leg(3, 30, "WB", "ANN", "POOL"), leg(4, 40, "WC", "POOL", "ANN")]
    location = write_tables(spark, {
        "jetton_transfers": [legs[0], legs[3], legs[3]],
        "jetton_wallets": [(f"W{t}", None, t, D(0), k) for k, t in enumerate("ABC")],
        "registries": [("dex_pools_info", "dex", "POOL", kind, *[None] * 6) for kind in ("in", "out")],
        "load_rounds": [(2, 1), (3, 1)]})

    def seen():
        return {(r.round, r.change, r.swap_src_token + r.swap_dst_token) for r in swap_mart_changes(spark, location).collect()}

    assert seen() == {(0, 1, "AC")}
    write_table(spark, location, "jetton_transfers", legs[1:3], "-2")
    assert seen() == seen() == {(0, 1, "AC"), (1, -1, "AC"), (1, 1, "AB"), (1, 1, "BC")}


def test_active_owners_of_any_range(spark):
    source = data_dir("sf0.01")
    folder, land_next = split_copy(spark, source, 2, {"jetton_transfers"})
    land_next()
    active_owners_range(spark, folder)
    land_next()
    lg = Ledger(spark, source)
    tokens = {r.address: r.jetton_master for r in lg.wallets.collect()}
    moves = [r for r in lg.transfers.where("successful").collect() if r.source_wallet in tokens]
    for start, end in (("2026-11-24T00:00:00Z", None), ("2026-11-30T13:00:00Z", "2026-11-30T14:00:00Z"), ("2020-01-01", "2030-01-01")):
        first, last = (datetime.fromisoformat(t or "2026-12-01").replace(tzinfo=timezone.utc).timestamp() for t in (start, end))
        want = defaultdict(set)
        for r in moves:
            if first <= r.utime < last:
                want[tokens[r.source_wallet]] |= {r.source_owner, r.destination_owner} - {None}
        got = {r.token: r.active_owners for r in active_owners_range(spark, folder, start, end).collect()}
        assert got.keys() == want.keys()
        assert all(abs(n - len(want[t])) <= max(2, 0.03 * len(want[t])) for t, n in got.items())
    for bad in (("2026-11-24T00:30:00Z", None), ("2026-12-01", None)):
        with pytest.raises(ValueError):
            active_owners_range(spark, folder, *bad)


def test_newest_before_equals_a_search(spark):
    rng = random.Random(5)
    known = [(rng.choice("aaaaab"), rng.randint(0, 60), i, rng.choice([float(i), 2.0])) for i in range(150)]
    asked = [(i, rng.choice(["a", "a", "b", "c", None]), rng.randint(0, 70)) for i in range(200)]
    got = newest_before(spark.createDataFrame(asked, "id int, token string, at int"),
                        spark.createDataFrame(known, "token string, at int, trade int, price double").repartition(3),
                        "token", "at", "trade", "price", materialize)
    want = {(i, token, at): max(((t, n, p) for k, t, n, p in known if k == token and t < at), default=(None,))[-1] for i, token, at in asked}
    assert {tuple(r)[:3]: r.price for r in got.collect()} == want


def test_swap_has_the_price_before_it(spark):
    def swap(msg, hour, src, src_amount, dst, dst_amount):
        return (msg, msg, "dex", NOON.replace(hour=hour), "ANN", src, D(src_amount), "ANN", dst, D(dst_amount))

    swaps = spark.createDataFrame([swap(1, 10, "X", 1, NATIVE_COIN, 2), swap(2, 11, "X", 1, NATIVE_COIN, 3), swap(3, 11, "X", 5, "Y", 9),
                                   swap(4, 12, "X", 0, NATIVE_COIN, 9), swap(5, 13, "Y", 1, "X", 10)], SWAP_SCHEMA)
    got = {r.msg_id: tuple(r)[3:] for r in T.swap_values(swaps, materialize).collect()}
    assert got[3] == (2.0, None, 10.0, None) and got[1] == (None, 1.0, None, 2.0) and got[5] == (None, 3.0, None, 30.0)


def brute_rings(edges):
    reach = defaultdict(set)
    for g, a, b in edges:
        reach[g, a].add(b)
    todo = True
    while todo:
        todo = False
        for (g, a), ends in list(reach.items()):
            more = set().union(*(reach.get((g, e), set()) for e in ends)) - ends
            todo = todo or bool(more)
            ends |= more
    return {(g, a) for (g, a), ends in reach.items() if any(b != a and a in reach.get((g, b), ()) for b in ends)}


def test_rings_equal_mutual_reach(spark):
    rng = random.Random(8)
    edges = [(g, f"n{rng.randint(0, 14)}", f"n{rng.randint(0, 14)}") for g in (1, 2, 3) for _ in range(8 * g)]
    edges += [(4, f"c{i}", f"c{i + 1}") for i in range(9)] + [(5, f"c{i}", f"c{(i + 1) % 7}") for i in range(7)] + [(5, "c1", None)]
    got = ring_members(spark.createDataFrame(edges, "g int, a string, b string"), ["g"], materialize).collect()
    assert {(r.g, r.node) for r in got} == brute_rings([e for e in edges if e[2]])
    assert len({r.ring for r in got if r.g == 5}) == 1


def test_circular_trades(spark):
    def swap(msg, owner, token):
        return (msg, msg, "dex", NOON, owner, token, D(5), owner, NATIVE_COIN, D(10))

    trades = T.all_trades(spark.createDataFrame([swap(1, "A", "X"), swap(2, "A", "Y"), swap(3, "D", "X")], SWAP_SCHEMA))
    moves = [("X", "A", "B"), ("X", "B", "C"), ("X", "C", "A"), ("X", "C", "D"), ("Y", "A", "POOL"), ("Y", "POOL", "A"), ("X", None, "A")]
    resolved = spark.createDataFrame([(t, a, b, NOON) for t, a, b in moves], "jetton_master string, source_owner string, destination_owner string, swap_time timestamp")
    moved = T.handovers(resolved, spark.createDataFrame([("POOL",)], "address string"))
    got = T.circular_volumes(trades, ring_members(moved, ["day", "token"], materialize)).collect()
    assert [tuple(r) for r in got] == [(NOON.date(), "dex", 3, D(30), 1, D(10))]
