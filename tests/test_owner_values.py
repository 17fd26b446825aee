"""Value of holdings over time against a second-by-second reckoning; all rows are made up for the tests."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import date, datetime, timezone
from decimal import Decimal as D

import pytest

from ledgerloom.config import BASE_ASSETS
from ledgerloom.operators.worth import balance_steps, owner_values, price_steps
from ledgerloom.plans.balances import day_ends, owner_value_history
from ledgerloom.plans.common import materialize
from ledgerloom.sources.tables import Ledger

from .conftest import data_dir, write_tables

DAY = 86400
START = int(datetime(2026, 11, 10, tzinfo=timezone.utc).timestamp())


def test_values_equal_a_reckoning_of_every_second(spark):
    rng = random.Random(5)
    tokens = ["T0", "T1", BASE_ASSETS[1]]
    owners = {f"W{k}": (f"OWNER{k % 3}", tokens[k // 3]) for k in range(9)}
    times = sorted(START - DAY + rng.randrange(4 * DAY) for _ in range(150))
    times[60:64] = [times[60]] * 4  # several in one second
    ticks = [(k, 10 * k, max(0, at - rng.choice([0, 0, 5000])), D(0), 0, 0) for k, at in enumerate(times)]  # some dated too early
    snaps = [(w, n, 10 * rng.randrange(150) * (n > 0), D(rng.randrange(500))) for w in owners for n in range(3)]
    moves = []
    for k in range(140):
        source = rng.choice(list(owners))
        moves.append((k, k, "0", 10 * k + rng.randrange(10), 0, k % 9 > 0, source, owners[source][0], f"OWNER{rng.randrange(3)}", D(rng.randrange(90)), None))
    location = write_tables(spark, {
        "chain_transactions": ticks, "jetton_transfers": [*moves, moves[3]],
        "jetton_wallets": [(w, owners[w][0], owners[w][1], balance, 10 * int(w[1:]) + n) for w, n, _, balance in snaps],
        "account_state": [(10 * int(w[1:]) + n, w, lt, D(0), 0, "", None) for w, n, lt, _ in snaps]})
    # Prices that lie far apart, one before the first day, two in one second, and one at a day's first second.
    trades = [("T0", START - 50, 1, 3.0), ("T0", START + 900, 2, 1e12), ("T0", START + 950, 3, 1e-6), ("T0", START + 950, 4, 2e-6),
              ("T1", START + DAY + 7000, 5, 0.25), ("T1", START + 2 * DAY, 6, 7.0), ("T1", START + 3 * DAY, 7, 99.0)]

    def balance(wallet, lt):
        known = [(s[2], s[3]) for s in snaps if s[0] == wallet and s[2] <= lt]
        if not known:
            return 0
        opened, amount = max(known)
        owner, token = owners[wallet]
        for _, _, _, at, _, ok, source, _, target, moved, _ in moves:
            if ok and opened < at <= lt:
                amount += moved * ((target == owner and owners[source][1] == token) - (source == wallet))
        return max(0, int(amount))

    def price(token, second):
        known = [t[1:] for t in trades if t[0] == token and t[1] <= second]
        return 1.0 if token in BASE_ASSETS else max(known)[2] if known else 0.0

    changes = {t[2] for t in ticks} | {t[1] for t in trades} | {START + k * DAY for k in range(4)} | {START + k * DAY - 1 for k in range(1, 4)}
    changes = sorted(c for c in changes if START <= c <= START + 3 * DAY)
    want = defaultdict(lambda: [0.0, 0.0])
    for second, after in zip(changes, changes[1:]):
        lt = max((t[1] for t in ticks if t[2] <= second), default=-1)
        for wallet, (owner, token) in owners.items():
            value = balance(wallet, lt) * price(token, second)
            want[(second - START) // DAY, owner][0] += value * (after - second) / DAY
            want[(second - START) // DAY, owner][1] += value * ((after - START) % DAY == 0)

    lg = Ledger(spark, location)
    ends = day_ends(lg, date(2026, 11, 9), 4)
    steps = balance_steps(lg.wallets, lg.states, lg.transfers, lg.supply, lg.transactions, START, ends, materialize)
    prices = price_steps(spark.createDataFrame(trades, "token string, at long, msg_id long, price double"), START, 3)
    got = {(r.day, r.owner): [r.mean_value, r.end_value] for r in owner_values(steps, lg.wallets, prices, START, 3, materialize).collect()}
    assert got == {k: pytest.approx(v, rel=1e-9) for k, v in want.items() if v[0] > 0}


def test_changes_carry_numbers_for_owners_and_wallets(spark):
    wallets = [("W0", "OWNER0", "T0", D(5), 1), ("W0", "OWNER1", "T0", D(7), 2), ("W1", "OWNER0", "T0", D(9), 3)]
    lg = Ledger(spark, write_tables(spark, {
        "chain_transactions": [(1, 10, START, D(0), 0, 0)], "jetton_wallets": wallets,
        "account_state": [(number, wallet, 5, D(0), 0, "", None) for wallet, _, _, _, number in wallets]}))
    steps = balance_steps(lg.wallets, lg.states, lg.transfers, lg.supply, lg.transactions, START, [-1, 10], materialize)
    assert sorted(map(tuple, steps.select("holder", "wallet", "second", "balance").collect())) == [(1, 1, START, 5), (1, 3, START, 9), (2, 2, START, 7)]
    assert "string" not in dict(steps.dtypes).values()


def test_a_days_values_do_not_depend_on_the_range(spark):
    location, day = data_dir("odd"), date(2026, 11, 21)
    alone = {r.owner: r[2:] for r in owner_value_history(spark, location, day, day).collect()}
    among = owner_value_history(spark, location, date(2026, 11, 18), date(2026, 11, 22)).where(f"day = '{day}'").collect()
    assert alone and {r.owner: pytest.approx(r[2:], rel=1e-9) for r in among} == alone
