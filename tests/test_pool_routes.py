"""Best routes against a search of all routes, and value shifts against a search of all cuts, on made-up pools and series."""

from __future__ import annotations

import random
import statistics
from datetime import datetime, timedelta, timezone
from decimal import Decimal as D
from itertools import combinations

import pytest

from ledgerloom.config import NATIVE_COIN, WRAPPED_NATIVE
from ledgerloom.operators.routes import best_cuts
from ledgerloom.plans import pools

from .conftest import write_tables

START = datetime(2026, 11, 25, tzinfo=timezone.utc)


def every_route(pools_, token, bases, used=(), seen=()):
    if token in bases:
        yield used
        return
    for pool in pools_:
        if pool not in used and token in pool[3:5]:
            other = pool[4] if pool[3] == token else pool[3]
            if other != token and other not in seen:
                yield from every_route(pools_, other, bases, (*used, pool), (*seen, token))


def beats(route, other) -> bool:
    weakness = lambda pool: (pool[7], *pool[2:7])
    return min(map(weakness, set(route) - set(other)), default=(10**9,)) > min(map(weakness, set(other) - set(route)), default=(10**9,))


def test_best_routes_equal_a_search_of_all(spark):
    rng = random.Random(2)
    bases, tokens, rows = [NATIVE_COIN, WRAPPED_NATIVE[0]], [f"T{k}" for k in range(7)], []
    for hour in range(3):
        for k in range(12):
            a, b = rng.choices(tokens + bases, k=2)
            rows.append((START + timedelta(hours=hour), "dex", f"P{k}", a, b, D(rng.randint(1, 9)), D(rng.randint(1, 9)), rng.choice([100, 150, 150, 200, 300])))
    rows += [(START, "dex", "LONE", "X", "Y", D(1), D(1), 500), (START, "dex", "ODD", None, "T0", D(1), D(1), 500), (START, "dex", "DRY", "T9", NATIVE_COIN, D(0), D(1), 500)]
    location = write_tables(spark, {"reserve_history": rows})
    got = {(r.build_time.replace(tzinfo=timezone.utc) if r.build_time.tzinfo is None else r.build_time, r.address): (r.price, r.hops, r.weakest_swaps)
           for r in pools.best_route_price_history(spark, location).collect()}
    want = {}
    for hour in range(3):
        build = START + timedelta(hours=hour)
        live = [r for r in rows if r[0] == build and r[7] > 100 and r[3] and r[5] > 0]
        for token in tokens:
            best = None
            for route in every_route(live, token, bases):
                best = route if best is None or beats(route, best) else best
            if best:
                price, at = 1.0, token
                for pool in best:
                    out, into, at = (pool[5], pool[6], pool[4]) if pool[3] == at else (pool[6], pool[5], pool[3])
                    price *= float(into) / float(out)
                want[build, token] = (pytest.approx(price), len(best), min(p[7] for p in best))
    assert got == want and len(want) > 10
    assert pools.best_route_price_history(spark, location, min_swaps=10**6).count() == 0


def test_cuts_equal_a_search_of_all():
    rng = random.Random(6)
    for _ in range(150):
        levels = [rng.choice([0.0, 0.0, 1.0, 3.0]) + rng.choice([0, 0, rng.random()]) for _ in range(rng.randint(0, 11))]
        least, penalty, found = rng.randint(1, 4), rng.choice([0.5, 1.0]), []
        for number in range(len(levels)):
            for cuts in combinations(range(1, len(levels)), number):
                runs = [levels[a:b] for a, b in zip((0, *cuts), (*cuts, len(levels)))]
                if min(map(len, runs)) >= least:
                    found.append((round(sum(abs(v - statistics.median(r)) for r in runs for v in r) + penalty * number, 7), number, cuts))
        assert best_cuts(levels, least, penalty) == (min(found)[2] if found else ())


def test_a_shift_is_found_and_a_single_jump_is_not(spark):
    def pool(hour, address, amount):
        return (START + timedelta(hours=hour), "dex", address, "T", NATIVE_COIN, D(5), D(amount), 500)

    rows = [pool(h, "MOVED", 50 if h < 20 else 100) for h in range(40)] + [pool(h, "ODD", 9000 if h == 7 else 100) for h in range(40)]
    got = pools.pool_value_shifts(spark, write_tables(spark, {"reserve_history": rows})).collect()
    assert [(r.address, r.value_before, r.value_after) for r in got] == [("MOVED", 100.0, 200.0)]
    assert got[0].shift_time.replace(tzinfo=timezone.utc) == START + timedelta(hours=20)
