"""Hourly base-asset trading volume per token, maintained from the swap stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import BASE_ASSETS
from ..functions.timecols import hour_start
from .common import BatchLog, run_available, stream_dir
from .swaps import SWAP_SCHEMA, swaps_stream_incremental

HOURLY_SCHEMA = "hour timestamp, token string, trades bigint, volume_ton decimal(38,0)"


def hourly_trades(swaps: DataFrame, base_assets=BASE_ASSETS) -> DataFrame:
    """Trades of every swap against a base asset, keyed by the UTC hour of the swap."""
    src = F.coalesce(F.col("swap_src_token").isin(*base_assets), F.lit(False))
    dst = F.coalesce(F.col("swap_dst_token").isin(*base_assets), F.lit(False))
    sell = F.when(dst, F.struct(F.col("swap_src_token").alias("token"), F.col("swap_dst_amount").alias("ton")))
    buy = F.when(src, F.struct(F.col("swap_dst_token").alias("token"), F.col("swap_src_amount").alias("ton")))
    sides = F.filter(F.array(sell, buy), lambda x: x.isNotNull())
    sign = F.col("sign") if "sign" in swaps.columns else F.lit(1)
    return swaps.select(hour_start(F.col("swap_time")).alias("hour"), sign.alias("sign"),
                        F.explode(sides).alias("t")).select("hour", "t.token", "t.ton", "sign")


def token_volume_hourly_stream(spark: SparkSession, location: str, base_assets=BASE_ASSETS) -> DataFrame:
    """Bring the swap log up to date, then fold its new swaps into hourly totals; return them.

    The signed swap log is read as a stream; a streaming aggregation keeps one
    state row per (hour, token) with signed counts and sums, so a late swap
    updates its own hour and a withdrawn swap row is subtracted again.  Updated rows are
    written per micro-batch under the batch id and the newest row of each key
    wins on read, which makes replayed batches harmless.
    """
    swaps_stream_incremental(spark, location)
    base = stream_dir(spark, location, "hourly_volume")
    source = spark.readStream.schema(SWAP_SCHEMA + ", sign int, batch bigint").parquet(
        f"{stream_dir(spark, location, 'swaps')}/log")
    totals = hourly_trades(source, base_assets).groupBy("hour", "token").agg(
        F.sum("sign").cast("long").alias("trades"),
        F.sum(F.col("ton") * F.col("sign")).cast("decimal(38,0)").alias("volume_ton"))
    log = BatchLog(spark, f"{base}/updates", HOURLY_SCHEMA)
    run_available(totals.writeStream.outputMode("update").foreachBatch(lambda df, i: log.write(df, i)),
                  f"{base}/checkpoint")
    newest = Window.partitionBy("hour", "token").orderBy(F.col("batch").desc())
    return log.read().withColumn("_r", F.row_number().over(newest)) \
        .filter((F.col("_r") == 1) & (F.col("trades") > 0)).select("hour", "token", "trades", "volume_ton")
