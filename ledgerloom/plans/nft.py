"""NFT ownership and deals jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT_AS_OF
from ..operators import nft as N
from ..sources.sinks import refresh_mart
from .common import as_instant, ledger, mart_path, materialize


def last_nft_transfers(spark: SparkSession, location: str) -> DataFrame:
    """Each item's latest successful transfer."""
    return N.last_nft_transfers(ledger(spark, location).nft_transfers)


def _owners(lg) -> DataFrame:
    return N.nft_owners(lg.nft_items, lg.states, N.last_nft_transfers(lg.nft_transfers))


def nft_owner_resolution(spark: SparkSession, location: str) -> DataFrame:
    """Current owner of each item."""
    return _owners(ledger(spark, location))


def nft_owners_refresh(spark: SparkSession, location: str, path: str | None = None) -> DataFrame:
    """Rebuild the ownership mart with sale prices, failing on a repeated item address."""
    lg = ledger(spark, location)
    target = path or mart_path(spark, location, "nft_actual")
    return refresh_mart(N.nft_listings(_owners(lg), lg.nft_sales), target, ["address"])


def nft_deals_refresh(spark: SparkSession, location: str, path: str | None = None) -> DataFrame:
    """Rebuild the deals mart."""
    lg = ledger(spark, location)
    target = path or mart_path(spark, location, "nft_deals")
    return refresh_mart(N.nft_deals(lg.nft_transfers, lg.nft_sales), target, None)


def nft_collection_market(spark: SparkSession, location: str, as_of=None, days: int = 30) -> DataFrame:
    """Market state of every NFT collection, with its deals of the last ``days``."""
    lg = ledger(spark, location)
    listings = materialize(N.nft_listings(_owners(lg), lg.nft_sales))
    return N.collection_market(listings, N.nft_deals(lg.nft_transfers, lg.nft_sales), as_instant(as_of, DEFAULT_AS_OF), days)


# DuckDB statements of the same results (tables registered under their names).
NFT_CTES = """
WITH ok AS (SELECT DISTINCT nft_item, current_owner, new_owner, created_lt, utime
            FROM nft_transfers WHERE successful),
last_moves AS (SELECT nft_item, current_owner, new_owner, created_lt, utime FROM (
                 SELECT *, max(created_lt) OVER (PARTITION BY nft_item) AS newest FROM ok)
               WHERE created_lt = newest),
snap AS (SELECT i.address, i.collection, i.owner, s.last_tx_lt
         FROM nft_item i JOIN account_state s ON s.state_id = i.state_id),
owners AS (SELECT DISTINCT s.address, s.collection, coalesce(l.new_owner, s.owner) AS owner
           FROM snap s LEFT JOIN last_moves l ON l.nft_item = s.address AND l.created_lt > s.last_tx_lt
                                            AND l.new_owner IS NOT NULL),
listed AS (SELECT o.address, o.collection, coalesce(s.owner, o.owner) AS owner, s.price
           FROM owners o LEFT JOIN nft_item_sale s ON s.address = o.owner),
deals AS (SELECT s.address AS sale_address, t.nft_item AS address,
                 make_timestamp(t.utime * 1000000) AS deal_time, s.owner AS seller, t.new_owner AS buyer, s.price
          FROM ok t JOIN (SELECT DISTINCT * FROM nft_item_sale) s ON s.address = t.current_owner
          WHERE s.owner IS NOT NULL AND t.new_owner IS NOT NULL AND t.new_owner <> s.owner)
"""
LAST_NFT_TRANSFERS_SQL = NFT_CTES + "SELECT * FROM last_moves"
NFT_OWNERS_SQL = NFT_CTES + "SELECT * FROM owners"
NFT_LISTINGS_SQL = NFT_CTES + "SELECT * FROM listed"
NFT_DEALS_SQL = NFT_CTES + "SELECT * FROM deals"
