"""Build grids: the build times a history job stamps its rows with.

A scheduled job computes its marts "as of" one build time over trailing windows
(the last day of swaps, the last thirty days of pair activity).  A backfill is
the same computation for every build time of a grid.  Instead of running the job
once per build, rows are assigned to every build whose window contains them, and
all builds are then computed together, grouped by ``build_time``.  The number of
builds a row joins is bounded by ``window / step`` (72 for a day of 20-minute
builds), independent of the data size; sums and counts of the copies are combined
before they are shuffled, joins shuffle the copies.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.timecols import epoch


@dataclass(frozen=True)
class BuildGrid:
    """Build times ``start + k * step`` for ``k >= 0`` while ``<= end``."""

    start: datetime
    end: datetime
    step: timedelta

    @classmethod
    def single(cls, as_of: datetime) -> "BuildGrid":
        return cls(as_of, as_of, timedelta(hours=1))

    def __post_init__(self):
        if self.end < self.start:
            raise ValueError("build grid ends before it starts")
        if self.step.total_seconds() <= 0:
            raise ValueError("build step must be positive")

    @property
    def start_s(self) -> int:
        return epoch(self.start)

    @property
    def step_s(self) -> int:
        return int(self.step.total_seconds())

    @property
    def count(self) -> int:
        return (epoch(self.end) - self.start_s) // self.step_s + 1

    @property
    def last_s(self) -> int:
        return self.start_s + (self.count - 1) * self.step_s

    def times(self) -> list[datetime]:
        return [self.start + k * self.step for k in range(self.count)]

    def build_time(self, k: Column) -> Column:
        return F.timestamp_seconds(F.lit(self.start_s) + k * F.lit(self.step_s))

    def frame(self, spark: SparkSession, name: str = "build_time") -> DataFrame:
        """One row per build time."""
        return spark.range(self.count).select(self.build_time(F.col("id")).alias(name))

    def index_at_or_after(self, seconds: Column) -> Column:
        """Index of the first build at or after ``seconds`` (may be out of range)."""
        return F.ceil((seconds - F.lit(self.start_s)) / F.lit(self.step_s)).cast("long")


def _indexes(k_min: Column, k_max: Column) -> Column:
    """Build indexes ``k_min..k_max``; empty when the range is empty."""
    return F.when(k_min <= k_max, F.sequence(k_min, k_max)).otherwise(
        F.array().cast("array<bigint>"))


def assign_builds(df: DataFrame, seconds: Column, window_seconds: int | None,
                  grid: BuildGrid, name: str = "build_time") -> DataFrame:
    """Repeat each row for every build ``b`` of ``grid`` with ``b - window < t <= b``.

    ``seconds`` is the row's event time in epoch seconds.  With ``window_seconds``
    None the window is unbounded (every build at or after the event).  A pushed
    filter first drops rows outside all windows.
    """
    lower_bound = None if window_seconds is None else grid.start_s - window_seconds
    cond = seconds <= F.lit(grid.last_s)
    if lower_bound is not None:
        cond = cond & (seconds > F.lit(lower_bound))
    df = df.filter(cond)
    k_min = F.greatest(grid.index_at_or_after(seconds), F.lit(0))
    if window_seconds is None:
        k_max = F.lit(grid.count - 1)
    else:
        k_max = F.least(grid.index_at_or_after(seconds + F.lit(window_seconds)) - 1,
                        F.lit(grid.count - 1))
    out = df.withColumn("_build_k", F.explode(_indexes(k_min, k_max)))
    return out.withColumn(name, grid.build_time(F.col("_build_k"))).drop("_build_k")


def assign_spans(df: DataFrame, begin_seconds: Column, end_seconds: Column,
                 grid: BuildGrid, name: str = "build_time") -> DataFrame:
    """Repeat each row for every build ``b`` with ``begin <= b < end`` (end may be null = open).

    Used for as-of lookups: an observation taken at ``begin`` and superseded at
    ``end`` is the newest one for exactly those builds.
    """
    k_min = F.greatest(grid.index_at_or_after(begin_seconds), F.lit(0))
    k_max = F.least(
        F.coalesce(grid.index_at_or_after(end_seconds) - 1, F.lit(grid.count - 1)),
        F.lit(grid.count - 1))
    out = df.filter(begin_seconds <= F.lit(grid.last_s)).withColumn(
        "_build_k", F.explode(_indexes(k_min, k_max)))
    return out.withColumn(name, grid.build_time(F.col("_build_k"))).drop("_build_k")


def sliding_distinct_count(rows: DataFrame, keys: list[str], member: str, seconds: Column,
                           window_seconds: int, grid: BuildGrid, name: str = "n") -> DataFrame:
    """Distinct ``member`` values per ``keys`` in each build's trailing window, without fan-out.

    Each (keys, member) pair covers the builds of the union of the intervals
    ``[t, t + window)`` of its rows; overlapping intervals are merged, each
    merged interval becomes a +1 and a -1 event at its first and past-last build
    index, events are summed per (keys, index) and a running sum per key gives
    the count from one event to the next.  The running sum sees at most one row
    per build index and key, so a hot key never holds more rows than the grid
    has builds, and rows are never copied once per build of their window.
    Returns ``build_time, *keys, name`` for builds with a positive count.
    """
    k_lo = F.greatest(grid.index_at_or_after(seconds), F.lit(0))
    k_hi = F.least(grid.index_at_or_after(seconds + F.lit(window_seconds)) - 1, F.lit(grid.count - 1))
    spans = rows.filter((seconds <= F.lit(grid.last_s)) & (seconds > F.lit(grid.start_s - window_seconds))) \
        .select(*keys, member, k_lo.alias("lo"), k_hi.alias("hi")).filter(F.col("lo") <= F.col("hi")).distinct()
    by_member = Window.partitionBy(*keys, member).orderBy("lo", "hi")
    reach = F.max("hi").over(by_member.rowsBetween(Window.unboundedPreceding, -1))
    spans = spans.withColumn("fresh", F.when(reach.isNull() | (F.col("lo") > reach + 1), 1).otherwise(0))
    spans = spans.withColumn("piece", F.sum("fresh").over(by_member.rowsBetween(Window.unboundedPreceding, 0)))
    merged = spans.groupBy(*keys, member, "piece").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi"))
    events = merged.select(*keys, F.explode(F.array(
        F.struct(F.col("lo").alias("k"), F.lit(1).alias("d")),
        F.struct((F.col("hi") + 1).alias("k"), F.lit(-1).alias("d")))).alias("e"))
    steps = events.groupBy(*keys, F.col("e.k").alias("k")).agg(F.sum("e.d").alias("d"))
    by_key = Window.partitionBy(*keys).orderBy("k")
    steps = steps.withColumn(name, F.sum("d").over(by_key.rowsBetween(Window.unboundedPreceding, 0))) \
        .withColumn("k_next", F.lead("k").over(by_key))
    live = steps.filter((F.col(name) > 0) & (F.col("k") < grid.count))
    end = F.least(F.coalesce(F.col("k_next"), F.lit(grid.count)), F.lit(grid.count)) - 1
    out = live.withColumn("_k", F.explode(_indexes(F.col("k"), end)))
    return out.select(grid.build_time(F.col("_k")).alias("build_time"), *keys, F.col(name).cast("long").alias(name))
