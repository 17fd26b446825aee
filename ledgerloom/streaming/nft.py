"""NFT deals kept current from the transfer stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.nft import TRANSFER_COLUMNS
from ..sources.tables import Ledger
from .common import run_available, stream_dir, stream_table

DEAL_SCHEMA = ("sale_address string, address string, deal_time timestamp, seller string, buyer string, "
               "price decimal(38,0)")


def nft_deals_stream(spark: SparkSession, location: str, max_files: int | None = None) -> DataFrame:
    """Append deals from streamed transfers; return the deals table.

    Transfers are joined with the static sale contracts as they arrive (a
    stream-static join, so late transfers need no state), repeated transfers are
    dropped by a streaming deduplication, and the file sink commits each batch
    exactly once through its metadata log.
    """
    lg = Ledger(spark, location)
    base = stream_dir(spark, location, "nft_deals")
    sales = lg.nft_sales.filter(F.col("owner").isNotNull()).select(
        F.col("address").alias("current_owner"), F.col("owner").alias("seller"), "price").distinct()
    transfers = stream_table(spark, location, "nft_transfers", max_files).filter(
        F.col("successful") & F.col("new_owner").isNotNull()).select(*TRANSFER_COLUMNS).dropDuplicates()
    deals = transfers.join(sales, "current_owner").filter(F.col("new_owner") != F.col("seller")).select(
        F.col("current_owner").alias("sale_address"), F.col("nft_item").alias("address"),
        F.timestamp_seconds("utime").alias("deal_time"), "seller", F.col("new_owner").alias("buyer"), "price")
    run_available(deals.writeStream.format("parquet").outputMode("append")
                  .option("path", f"{base}/deals"), f"{base}/checkpoint")
    return spark.read.schema(DEAL_SCHEMA).parquet(f"{base}/deals")
