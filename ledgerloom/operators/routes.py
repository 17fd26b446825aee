"""Prices through chains of pools in every build of a history, and lasting shifts of what pools are worth."""

from __future__ import annotations

import heapq
from bisect import insort
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import BASE_ASSETS

CLOSURE_SCHEMA = "build_time timestamp, address string, price double, hops int"
ROUTE_SCHEMA = "build_time timestamp, address string, price double, hops int, weakest_swaps long"


def closure_by_build(pools: DataFrame, direct: DataFrame) -> DataFrame:
    """Prices through chains of pools of any length in each build: build_time, address, price, hops.

    ``direct`` has the prices to start from. A token without one gets the mean over its pools beside tokens priced one
    hop before. Both balances must be above 0. Pools are shuffled once, however long the chains are: a task follows
    all hops of one build and holds its pools, some 200 bytes each.
    """
    rate = F.col("balance_b").cast("double") / F.col("balance_a").cast("double")
    beside = pools.select("build_time", "jetton_a", "jetton_b", rate.alias("rate"))
    return beside.groupBy("build_time").cogroup(direct.select("build_time", "address", "price").groupBy("build_time")) \
        .applyInPandas(_follow_pools, CLOSURE_SCHEMA)


def _follow_pools(key: tuple, pools: pd.DataFrame, direct: pd.DataFrame) -> pd.DataFrame:
    numbers, tokens = pd.factorize(pd.concat([pools["jetton_a"], pools["jetton_b"], direct["address"]]))
    a, b, start = np.split(numbers, [len(pools), 2 * len(pools)])
    rate = pools["rate"].to_numpy()
    price, hops = np.zeros(len(tokens)), np.full(len(tokens), -1)
    price[start], hops[start] = direct["price"], 0
    for hop in range(len(tokens)):
        unpriced = hops[a] < 0
        a, b, rate = a[unpriced], b[unpriced], rate[unpriced]
        leads = hops[b] == hop
        if not leads.any():
            break
        reached, place = np.unique(a[leads], return_inverse=True)
        price[reached] = np.bincount(place, rate[leads] * price[b[leads]]) / np.bincount(place)
        hops[reached] = hop + 1
    priced = hops >= 0
    return pd.DataFrame({"build_time": key[0], "address": tokens[priced], "price": price[priced], "hops": hops[priced]})


def best_routes(pools: DataFrame, base_assets=BASE_ASSETS) -> DataFrame:
    """Price of every token through its best chain of pools to a base asset, in each build.

    Of two chains the one with the weakest pool loses, pools of both left aside; a pool is weaker with fewer
    swaps, then by address, tokens and balances.  The best chains of all tokens so form one tree, in which the strongest
    pool at the edge of what is reached always leads on.  Builds are independent, and a task holds the pools of one build:
    one row per pool that exists, some 100 bytes each, however long the history is.
    """
    strength = Window.partitionBy("build_time").orderBy("swaps_cnt", "address", "jetton_a", "jetton_b", "balance_a", "balance_b")
    ranked = pools.select("build_time", "jetton_a", "jetton_b", F.col("balance_a").cast("double").alias("balance_a"),
                          F.col("balance_b").cast("double").alias("balance_b"), "swaps_cnt", F.row_number().over(strength).alias("strength"))
    bases = frozenset(base_assets)
    return ranked.groupBy("build_time").applyInPandas(lambda build: _grow_routes(build, bases), ROUTE_SCHEMA)


def _grow_routes(pools: pd.DataFrame, base_assets: frozenset[str]) -> pd.DataFrame:
    beside = defaultdict(list)
    for a, b, left, right, swaps, strength in pools.drop(columns="build_time").itertuples(index=False):
        beside[a].append((-strength, b, left / right, swaps))  # one unit of b in units of a
        beside[b].append((-strength, a, right / left, swaps))
    reached = {token: (1.0, 0, None) for token in base_assets}
    edge = [(*pool, token) for token in base_assets for pool in beside[token]]
    heapq.heapify(edge)
    while edge:
        _, token, rate, swaps, via = heapq.heappop(edge)
        if token in reached:
            continue
        price, hops, weakest = reached[via]
        reached[token] = price * rate, hops + 1, swaps if weakest is None else min(weakest, swaps)
        for pool in beside[token]:
            if pool[1] not in reached:
                heapq.heappush(edge, (*pool, token))
    rows = [(token, *route) for token, route in reached.items() if token not in base_assets]
    found = pd.DataFrame(rows, columns=["address", "price", "hops", "weakest_swaps"])
    found.insert(0, "build_time", pools["build_time"].iloc[0])
    return found


def pool_values(pools: DataFrame, prices: DataFrame, base_assets=BASE_ASSETS) -> DataFrame:
    """Value of each address per build, in base units: twice a base side, else both priced sides, else twice the priced one."""
    sides = pools.select("address", "build_time", "jetton_a", "jetton_b", *[F.col(f"balance_{side}").cast("double") for side in "ab"])
    for side in "ab":
        price = prices.select("build_time", F.col("address").alias(f"jetton_{side}"), F.col("price").alias(f"price_{side}"))
        sides = sides.join(price, ["build_time", f"jetton_{side}"], "left")
    worth = {side: F.col(f"balance_{side}") * F.col(f"price_{side}") for side in "ab"}
    value = F.when(F.col("jetton_b").isin(*base_assets), 2 * F.col("balance_b")) \
        .when(F.col("jetton_a").isin(*base_assets), 2 * F.col("balance_a")) \
        .otherwise(F.coalesce(worth["a"] + worth["b"], 2 * worth["a"], 2 * worth["b"]))
    return sides.groupBy("address", "build_time").agg(F.sum(value).alias("value")).filter("value > 0")


def lasting_shifts(values: DataFrame, min_builds: int = 6, penalty: float = 1.0) -> DataFrame:
    """Times at which an address's value changed for good: ``address, shift_time, value_before, value_after``.

    Its builds are cut into runs of at least ``min_builds`` so that the distances of the logarithms from their run's
    median, plus ``penalty`` per cut, are least; among equals fewer, then earlier cuts win.
    """
    return values.groupBy("address").applyInPandas(
        lambda own: _shifts(own, min_builds, penalty), "address string, shift_time timestamp, value_before double, value_after double")


def _shifts(values: pd.DataFrame, min_builds: int, penalty: float) -> pd.DataFrame:
    values = values.sort_values("build_time", ignore_index=True)
    cuts = best_cuts(np.log(values["value"].to_numpy()).tolist(), min_builds, penalty)
    medians = [values["value"].iloc[a:b].median() for a, b in zip((0, *cuts), (*cuts, len(values)))]
    return pd.DataFrame({"address": values["address"].iloc[0], "shift_time": values["build_time"].iloc[list(cuts)],
                         "value_before": medians[:-1], "value_after": medians[1:]})


def best_cuts(levels: list[float], min_builds: int, penalty: float) -> tuple[int, ...]:
    """Places of the cuts, by the best way to cut each beginning of the series.

    Costs are compared to nine decimals, so that equal ones stay equal however they were added up.
    """
    n = len(levels)
    best: list[tuple | None] = [(0.0, 0, ())] + [None] * n  # for each length: cost, number of cuts, cuts
    for start in range(0, n - min_builds + 1):
        if best[start] is None:
            continue
        before, number, cuts = best[start]
        if start:
            before, number, cuts = before + penalty, number + 1, (*cuts, start)
        run: list[float] = []
        spread = 0.0  # distances from the median
        for end in range(start + 1, n + 1):
            level = levels[end - 1]
            size = len(run)
            if size:  # the old median, or the nearer end of the middle pair, moves towards the new level
                low, high = run[(size - 1) // 2], run[size // 2]
                spread += max(low - level, level - high, 0.0)
            insort(run, level)
            if end - start >= min_builds:
                found = (round(before + spread, 9), number, cuts)
                if best[end] is None or found < best[end]:
                    best[end] = found
    return best[n][2] if best[n] is not None else ()
