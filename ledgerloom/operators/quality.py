"""Monitoring checks: feed freshness, backlog sizes, check evaluation and TVL alerts.

Findings are DataFrames rather than chat messages so that the caller decides how
to deliver them; texts are rendered in the format the alert channel expects.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.timecols import lag_seconds

CHECK_COLUMNS = ["check", "value", "limit", "condition"]


def freshness(name: str, times: DataFrame, time_col: str, limit: int, as_of: datetime) -> DataFrame:
    """One check row: seconds from the newest ``time_col`` value to ``as_of`` (null when empty)."""
    newest = times.agg(F.max(time_col).alias("newest"))
    return newest.select(F.lit(name).alias("check"), lag_seconds(as_of, F.col("newest")).alias("value"),
                         F.lit(limit).cast("long").alias("limit"), F.lit("<").alias("condition"))


def combined_freshness(name: str, sources: list[tuple[DataFrame, str]], limit: int,
                       as_of: datetime) -> DataFrame:
    """Freshness of the newest row over several tables."""
    parts = [df.select(F.timestamp_seconds(F.col(c)) if dict(df.dtypes)[c] in ("bigint", "int")
                       else F.col(c)).toDF("t") for df, c in sources]
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return freshness(name, union, "t", limit, as_of)


def backlog(name: str, rows: DataFrame, limit: int) -> DataFrame:
    """One check row counting ``rows`` against a limit (condition '<')."""
    return rows.agg(F.count(F.lit(1)).alias("value")).select(
        F.lit(name).alias("check"), F.col("value").cast("long"), F.lit(limit).cast("long").alias("limit"),
        F.lit("<").alias("condition"))


def evaluate_checks(metrics: DataFrame) -> DataFrame:
    """Violated when '<' and value > limit, or '>' and value < limit; a null value is violated."""
    v = (F.when(F.col("value").isNull(), True)
         .when(F.col("condition") == "<", F.col("value") > F.col("limit"))
         .when(F.col("condition") == ">", F.col("value") < F.col("limit"))
         .otherwise(False))
    return metrics.select("check", "value", "limit", v.alias("violated"))


def check_messages(evaluated: DataFrame) -> DataFrame:
    """Evaluated checks with an alert text for each violated one."""
    text = F.format_string("%s: %s exceeds limit %s", F.col("check"),
                           F.coalesce(F.col("value").cast("string"), F.lit("no data")),
                           F.col("limit").cast("string"))
    return evaluated.withColumn("message", F.when(F.col("violated"), text))


def membership_changes(last: DataFrame, prev: DataFrame) -> DataFrame:
    """'new pool' rows of the newer build and 'missing pool' rows of the older one."""
    cols = ["platform", "address", "jetton_a", "jetton_b", "tvl_ton"]
    new = last.join(prev.select("address"), "address", "left_anti").select(
        F.lit("new pool").alias("type"), *cols)
    gone = prev.join(last.select("address"), "address", "left_anti").select(
        F.lit("missing pool").alias("type"), *cols)
    return new.unionByName(gone)


def tvl_moves(last: DataFrame, prev: DataFrame, min_percent: float, min_pool: float) -> DataFrame:
    """Pools whose TVL moved by at least ``min_percent`` of the new value (and more than 2 TON)."""
    p = prev.select("address", F.col("tvl_ton").alias("prev_tvl"))
    both = last.join(p, "address").withColumnRenamed("tvl_ton", "last_tvl")
    both = both.filter(F.abs(F.col("last_tvl") - F.col("prev_tvl")) > 2)
    change = F.col("last_tvl") - F.col("prev_tvl")
    delta = F.when(F.col("last_tvl") > 0,
                   F.round(F.lit(100.0) * change.cast("double") / F.col("last_tvl").cast("double"), 0)
                   ).otherwise(0).cast("long")
    out = both.withColumn("delta", delta).filter(
        (F.abs(F.col("delta")) >= F.lit(min_percent))
        & ((F.col("last_tvl") > F.lit(min_pool)) | (F.col("prev_tvl") > F.lit(min_pool))))
    return out.select("platform", "address", "jetton_a", "jetton_b", "prev_tvl", "last_tvl", "delta")


def _text(label, jetton_a, jetton_b, platform, tvl, address):
    def show(c):
        return F.coalesce(c.cast("string"), F.lit("None"))
    return F.concat(F.lit("❗️ "), label, F.lit(": #"), show(jetton_a), F.lit("_"), show(jetton_b),
                    F.lit(" on "), show(platform), F.lit(", "), show(tvl), F.lit(" TON ("), show(address),
                    F.lit(")"))


def alert_messages(changes: DataFrame, moves: DataFrame) -> DataFrame:
    """One-line alert texts for membership changes and TVL moves."""
    c = changes.select("address", F.col("type").alias("label"), "jetton_a", "jetton_b", "platform",
                       F.col("tvl_ton").alias("tvl"))
    label = F.concat(F.lit("delta "), F.col("delta").cast("string"), F.lit("%: "),
                     F.col("prev_tvl").cast("string"), F.lit(" => "), F.col("last_tvl").cast("string"))
    m = moves.select("address", label.alias("label"), "jetton_a", "jetton_b", "platform",
                     F.col("last_tvl").alias("tvl"))
    both = c.unionByName(m)
    return both.select("address", "label", _text(F.col("label"), F.col("jetton_a"), F.col("jetton_b"),
                                                  F.col("platform"), F.col("tvl"), F.col("address")).alias("text"))
