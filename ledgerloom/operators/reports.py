"""Reports over the history marts: listed tokens with trends, platform volumes, price history, images."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import PRICE_HISTORY_MAX_DAYS, TOP_MAX_RANK, TOP_MIN_VOLUME
from ..functions.images import resolve_image
from ..functions.numeric import percent_change_double, percent_change_half_even
from ..functions.timecols import epoch, hour_start, ts_lit

METRICS = ["price", "market_volume_ton", "total_holders", "active_owners_24"]


def _build_at(history: DataFrame, cond) -> DataFrame:
    """Rows of the newest build satisfying ``cond`` (a one-row max joined back)."""
    newest = history.filter(cond).agg(F.max("build_time").alias("build_time"))
    return history.join(newest, "build_time")


def top_with_previous(history: DataFrame, as_of: datetime, min_volume: int = TOP_MIN_VOLUME,
                      max_rank: int = TOP_MAX_RANK) -> DataFrame:
    """Newest build's listed tokens beside their values from the newest build a day older."""
    latest = _build_at(history, F.col("build_time").isNotNull())
    latest = latest.filter((F.col("market_volume_ton") > min_volume) | (F.col("market_volume_rank") < max_rank))
    prev = _build_at(history, F.col("build_time") < ts_lit(as_of - timedelta(days=1))).select(
        "address", F.col("price").alias("prev_price"),
        F.col("market_volume_ton").alias("market_volume_ton_prev"),
        F.col("total_holders").alias("total_holders_prev"),
        F.col("active_owners_24").alias("active_owners_24_prev"))
    out = latest.join(prev, "address", "left")
    since = F.round((F.lit(epoch(as_of) * 1_000_000) - F.unix_micros("creation_time")) / 1_000_000, 0)
    return out.select(
        "address", F.col("symbol").alias("name"), "price", "prev_price", "market_volume_ton",
        "market_volume_ton_prev", "total_holders", "total_holders_prev", "active_owners_24",
        "active_owners_24_prev", "creation_time", since.cast("long").alias("since_creation"),
        "market_volume_rank")


def with_trends(top: DataFrame) -> DataFrame:
    """Value and half-even percent change against the previous day for each metric."""
    def trend(value, prev, exact, value_type):
        pct = percent_change_half_even(F.col(value), F.col(prev)) if exact else \
            percent_change_double(F.col(value), F.col(prev))
        return F.struct(F.col(value).cast(value_type).alias("value"), pct.alias("percent"))

    return top.select(
        "address", "name", "market_volume_rank",
        trend("price", "prev_price", False, "double").alias("price"),
        trend("market_volume_ton", "market_volume_ton_prev", True, "long").alias("market_volume"),
        trend("total_holders", "total_holders_prev", True, "long").alias("total_holders"),
        trend("active_owners_24", "active_owners_24_prev", True, "long").alias("active_owners_24h"))


def newest_build(history: DataFrame, as_of: datetime) -> DataFrame:
    """Rows of the newest build at or before ``as_of``."""
    return _build_at(history, F.col("build_time") <= ts_lit(as_of))


def check_price_range(start_time: int, end_time: int, max_days: int = PRICE_HISTORY_MAX_DAYS) -> None:
    if end_time < start_time:
        raise ValueError("end_time is before start_time")
    if end_time - start_time > max_days * 86400:
        raise ValueError(f"range longer than {max_days} days")


def price_history(history: DataFrame, address: str | None, start_time: int, end_time: int) -> DataFrame:
    """Hourly mean price and rounded mean volume of one token over ``(start, end]``, newest first.

    With ``address`` None the history is taken as already restricted to one token.
    """
    check_price_range(start_time, end_time)
    if address is not None:
        history = history.filter(F.col("address") == address)
    rows = history.filter((F.col("build_time") > F.timestamp_seconds(F.lit(start_time)))
                          & (F.col("build_time") <= F.timestamp_seconds(F.lit(end_time))))
    hourly = rows.groupBy(hour_start(F.col("build_time")).alias("hour")).agg(
        F.avg("price").alias("price"), F.avg("market_volume_ton").alias("v"))
    return hourly.select(F.unix_seconds("hour").alias("ts"), "price",
                         F.round("v", 0).cast("long").alias("volume")).orderBy(F.col("ts").desc())


def token_images(masters: DataFrame, gateway: str) -> DataFrame:
    """Image kind, URL and media type of every token, with a hashed cache key."""
    img = resolve_image(F.col("image"), F.col("image_data"), gateway)
    return masters.select("address", F.sha2(F.encode(F.col("address"), "UTF-8"), 256).alias("address_hash"),
                          img.alias("i")).select("address", "address_hash", "i.kind", "i.image_url", "i.mime")


def missing_images(top: DataFrame, images: DataFrame) -> DataFrame:
    """Listed tokens whose image is missing or unknown."""
    usable = images.filter(F.col("kind") != "missing").select("address")
    return top.join(usable, "address", "left_anti").select("address", "symbol").distinct()

