"""Report jobs over the token and platform histories, and token images."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT_AS_OF, IPFS_GATEWAY, PRICE_HISTORY_MAX_DAYS, TOKEN_BUILD_STEP, TOP_MAX_RANK, TOP_MIN_VOLUME
from ..functions.timecols import epoch, ts_lit
from ..operators import reports as R
from ..operators.builds import BuildGrid
from ..sources.sinks import read_history, refresh_mart
from .common import PLATFORM_HISTORY_SCHEMA, TOKEN_HISTORY_SCHEMA, as_instant, ledger, mart_path, materialize, swaps_of
from .market import TokenMart, platform_volume_build


def _history(spark, location, start, end, step=TOKEN_BUILD_STEP, swaps=None) -> DataFrame:
    """Token builds over ``[start, end]``, computed in one job."""
    return materialize(TokenMart(ledger(spark, location), BuildGrid(start, end, step), swaps=swaps).top)


def _stored(spark, path: str, schema: str, when) -> DataFrame:
    """Builds of a stored history at or before ``when``."""
    history = read_history(spark, path, schema)
    if history is None:
        raise FileNotFoundError(f"no history at {path}")
    return history.filter(F.col("build_time") <= ts_lit(when))


def _top_with_previous(spark, location, as_of, min_volume, max_rank, token_history=None, swaps=None) -> DataFrame:
    """From a stored history, or else from the two builds needed; if one has no rows, from all of a day and an hour."""
    when = as_instant(as_of, DEFAULT_AS_OF)
    if token_history is not None:
        history = _stored(spark, token_history, TOKEN_HISTORY_SCHEMA, when)
    else:
        apart = timedelta(days=1) + TOKEN_BUILD_STEP
        history = _history(spark, location, when - apart, when, apart, swaps)
        if history.select("build_time").distinct().count() < 2:
            history = _history(spark, location, when - timedelta(hours=25), when, swaps=swaps)
    return R.top_with_previous(history, when, min_volume, max_rank)


def top_with_previous(spark: SparkSession, location: str, as_of=None, min_volume: int = TOP_MIN_VOLUME,
                      max_rank: int = TOP_MAX_RANK, token_history: str | None = None) -> DataFrame:
    """Listed tokens of the newest build beside the newest build at least a day older."""
    return _top_with_previous(spark, location, as_of, min_volume, max_rank, token_history)


def token_trends(spark: SparkSession, location: str, as_of=None, min_volume: int = TOP_MIN_VOLUME,
                 max_rank: int = TOP_MAX_RANK, token_history: str | None = None, swaps: DataFrame | None = None) -> DataFrame:
    """Value and percent change against the previous day for each listed token.

    ``swaps`` may hold the swaps of the two days and an hour before ``as_of``, which are else reconstructed.
    """
    return R.with_trends(_top_with_previous(spark, location, as_of, min_volume, max_rank, token_history, swaps))


def platform_volume_report(spark: SparkSession, location: str, as_of=None, platform_history: str | None = None,
                           swaps: DataFrame | None = None) -> DataFrame:
    """Rows of the newest platform build at or before ``as_of``, from the day's ``swaps`` if they are given."""
    when = as_instant(as_of, DEFAULT_AS_OF)
    if platform_history is not None:
        return R.newest_build(_stored(spark, platform_history, PLATFORM_HISTORY_SCHEMA, when), when)
    return R.newest_build(platform_volume_build(spark, location, when, swaps=swaps), when)


def market_report_run(spark: SparkSession, location: str, as_of=None, min_volume: int = TOP_MIN_VOLUME,
                      token_history: str | None = None, platform_history: str | None = None,
                      path: str | None = None) -> DataFrame:
    """Publish the market page: platform volumes with their total, and the listed tokens with trends.

    ``token_history`` and ``platform_history`` are paths of stored histories; one that is not
    given is computed for the builds needed.  Returns the platform rows.
    """
    base = path or mart_path(spark, location, "market_report")
    swaps = None
    if token_history is None and platform_history is None:  # both are computed from the same swaps
        end = epoch(as_instant(as_of, DEFAULT_AS_OF))
        swaps = materialize(swaps_of(ledger(spark, location), since=end - 49 * 3600, until=end))
    refresh_mart(token_trends(spark, location, as_of, min_volume, token_history=token_history, swaps=swaps), f"{base}/tokens", None)
    platforms = materialize(platform_volume_report(spark, location, as_of, platform_history, swaps))
    total = platforms.groupBy("build_time").agg(F.sum("market_volume_ton").alias("total_volume_ton"))
    rows = platforms.join(total, "build_time").select("build_time", "platform", "market_volume_ton", "total_volume_ton")
    return refresh_mart(rows, f"{base}/platforms", None)


def token_price_history(spark: SparkSession, location: str, address: str | None = None,
                        start_time: int | None = None, end_time: int | None = None) -> DataFrame:
    """Hourly mean price and volume of one token over at most seven days.

    ``address`` defaults to the token ranked first at ``end_time``.
    """
    end_s = end_time if end_time is not None else epoch(DEFAULT_AS_OF)
    start_s = start_time if start_time is not None else end_s - PRICE_HISTORY_MAX_DAYS * 86400
    R.check_price_range(start_s, end_s)
    step = int(TOKEN_BUILD_STEP.total_seconds())
    first = (start_s // step + 1) * step
    last = end_s // step * step
    if last < first:
        return ledger(spark, location).masters.limit(0).select(F.lit(0).cast("long").alias("ts"), F.lit(0.0).alias("price"),
                                  F.lit(0).cast("long").alias("volume"))
    history = _history(spark, location, as_instant(first), as_instant(last))
    if address is None:
        newest = history.filter(F.col("build_time") == F.timestamp_seconds(F.lit(last)))
        top = newest.agg(F.min_by("address", F.struct("market_volume_rank", "address")).alias("address"))
        history = history.join(top, "address", "left_semi")
        return R.price_history(history, None, start_s, end_s)
    return R.price_history(history, address, start_s, end_s)


def token_images(spark: SparkSession, location: str, gateway: str = IPFS_GATEWAY) -> DataFrame:
    """Image kind, URL, media type and cache key of every token."""
    return R.token_images(ledger(spark, location).masters, gateway)


def missing_images(spark: SparkSession, location: str, as_of=None, gateway: str = IPFS_GATEWAY) -> DataFrame:
    """Listed tokens of the build at ``as_of`` without a usable image."""
    from .market import _single
    mart = _single(spark, location, as_of)
    return R.missing_images(mart.top, R.token_images(mart.lg.masters, gateway))


# DuckDB statement of the image resolution (tables registered under their names).
TOKEN_IMAGES_SQL = """
WITH m AS (
  SELECT address, image,
         CASE WHEN image_data IS NOT NULL AND length(image_data) > 0 AND length(image_data) % 4 = 0
                   AND regexp_full_match(image_data, '[A-Za-z0-9+/]*={0,2}')
              THEN from_base64(image_data) END AS blob
  FROM jetton_master),
k AS (
  SELECT *, regexp_matches(image, '^(?i)ipfs://') AS is_ipfs,
         regexp_extract(image, '^(?i)ipfs://([^/?#]*)', 1) AS cid,
         regexp_extract(image, '^(?i)ipfs://[^/?#]*([^?#]*)', 1) AS path,
         (image IS NOT NULL AND length(image) > 0) AS has_url,
         upper(hex(blob)) AS h
  FROM m)
SELECT address, sha256(address) AS address_hash,
       CASE WHEN blob IS NOT NULL THEN 'data'
            WHEN has_url AND is_ipfs AND path <> '' THEN 'missing'
            WHEN has_url THEN 'url' ELSE 'missing' END AS kind,
       CASE WHEN blob IS NOT NULL THEN NULL
            WHEN has_url AND is_ipfs AND path = '' THEN 'https://w3s.link/ipfs/' || cid
            WHEN has_url AND NOT is_ipfs THEN image END AS image_url,
       CASE WHEN blob IS NULL THEN NULL
            WHEN starts_with(h, '89504E470D0A1A0A') THEN 'image/png'
            WHEN starts_with(h, 'FFD8FF') THEN 'image/jpeg'
            WHEN starts_with(h, '474946383761') OR starts_with(h, '474946383961') THEN 'image/gif'
            WHEN starts_with(h, '52494646') AND substr(h, 17, 8) = '57454250' THEN 'image/webp'
            WHEN starts_with(h, '3C737667') OR starts_with(h, '3C3F786D6C') THEN 'image/svg+xml'
            ELSE 'application/octet-stream' END AS mime
FROM k
"""
