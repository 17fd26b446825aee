"""NFT ownership and sales marts.

An item's stored snapshot names its owner as of the snapshot's logical time; a
strictly newer successful transfer overrides it.  Items held by a sale contract
are reported with the seller and asking price, and successful transfers out of a
sale contract to someone other than the seller are deals.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timecols import ts_lit

TRANSFER_COLUMNS = ["nft_item", "current_owner", "new_owner", "created_lt", "utime"]


def last_nft_transfers(transfers: DataFrame) -> DataFrame:
    """Successful transfers at each item's greatest successful logical time (ties stay)."""
    ok = transfers.filter(F.col("successful")).select(TRANSFER_COLUMNS).distinct()
    newest = F.max("created_lt").over(Window.partitionBy("nft_item"))
    return ok.withColumn("_n", newest).filter(F.col("created_lt") == F.col("_n")).select(TRANSFER_COLUMNS)


def nft_owners(items: DataFrame, states: DataFrame, last: DataFrame) -> DataFrame:
    """Snapshot owner unless a strictly newer last transfer names a new owner."""
    snap = items.join(states.select("state_id", "last_tx_lt"), "state_id").select(
        "address", "collection", F.col("owner").alias("snapshot_owner"), "last_tx_lt")
    moves = last.filter(F.col("new_owner").isNotNull()).select(
        F.col("nft_item").alias("address"), F.col("created_lt").alias("moved_lt"), "new_owner")
    joined = snap.join(moves, (snap.address == moves.address) & (moves.moved_lt > snap.last_tx_lt), "left")
    return joined.select(snap.address, "collection",
                         F.coalesce(F.col("new_owner"), F.col("snapshot_owner")).alias("owner")).distinct()


def nft_listings(owners: DataFrame, sales: DataFrame) -> DataFrame:
    """Items held by a sale contract show the seller (when known) and the asking price."""
    s = sales.select(F.col("address").alias("owner"), F.col("owner").alias("seller"), "price")
    out = owners.join(s, "owner", "left")
    return out.select("address", "collection", F.coalesce(F.col("seller"), F.col("owner")).alias("owner"),
                      F.col("price").cast("decimal(38,0)"))


def nft_deals(transfers: DataFrame, sales: DataFrame) -> DataFrame:
    """Successful transfers out of a sale contract to someone other than its known seller."""
    ok = transfers.filter(F.col("successful") & F.col("new_owner").isNotNull()) \
        .select(TRANSFER_COLUMNS).distinct()
    s = sales.filter(F.col("owner").isNotNull()).select(
        F.col("address").alias("current_owner"), F.col("owner").alias("seller"), "price").distinct()
    deals = ok.join(s, "current_owner").filter(F.col("new_owner") != F.col("seller"))
    return deals.select(F.col("current_owner").alias("sale_address"), F.col("nft_item").alias("address"),
                        F.timestamp_seconds("utime").alias("deal_time"), "seller",
                        F.col("new_owner").alias("buyer"), "price")


def collection_market(listings: DataFrame, deals: DataFrame, as_of: datetime, days: int) -> DataFrame:
    """Items, owners, listings, floor price and the deals of the last ``days`` per collection."""
    items = listings.filter(F.col("collection").isNotNull())
    recent = deals.filter((F.col("deal_time") > ts_lit(as_of - timedelta(days=days))) & (F.col("deal_time") <= ts_lit(as_of)))
    sold = recent.select("address", F.col("price").alias("paid")).join(items.select("address", "collection"), "address") \
        .groupBy("collection").agg(F.count(F.lit(1)).alias("deals"), F.sum("paid").alias("volume"))
    state = items.groupBy("collection").agg(
        F.count(F.lit(1)).alias("items"), F.count_distinct("owner").alias("owners"), F.count("price").alias("listed"),
        F.min("price").alias("floor_price"))
    return state.join(sold, "collection", "left").select(
        "collection", "items", "owners", "listed", "floor_price", F.coalesce("deals", F.lit(0).cast("long")).alias("deals"),
        F.coalesce("volume", F.lit(0)).cast("decimal(38,0)").alias("volume"))
