"""Ticker table kept current from the stream of landed exchange payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import CEX_LAST, USD_RATE_MAX_AGE_SECONDS, USD_RATE_SUBJECT
from ..operators import tickers as T
from ..sources.tables import Ledger
from .common import BatchLog, run_available, stream_dir, stream_table

TICKER_SCHEMA = ("check_time timestamp, platform string, address string, symbol string, price double, "
                 "market_volume_ton_24 bigint")
QUOTE_SCHEMA = "check_time timestamp, subject string, last_price double, quote_volume double"
QUARANTINE_SCHEMA = "payload_id bigint, source string, subject string, reason string"
KEY = ["check_time", "platform", "address"]


def payload_stream_ingest(spark: SparkSession, location: str, max_files: int | None = None,
                          rate_subject: str = USD_RATE_SUBJECT,
                          max_age_seconds: int = USD_RATE_MAX_AGE_SECONDS) -> DataFrame:
    """Parse streamed payloads into the ticker table; return the table.

    Order-book rows depend only on their own payload.  A last-price row depends
    on the dollar rate of the same poll, which may land later, so every batch
    recomputes the last-price rows of its own quotes and of earlier quotes that a
    newly landed rate can serve, against all rates landed so far.  Rows are
    written per batch and the newest version of each key wins on read; a key
    whose recomputation yields no row (no usable rate) is written as a tombstone.
    """
    lg = Ledger(spark, location)
    base = stream_dir(spark, location, "tickers")
    pairs = lg.cex_pairs
    quotes = BatchLog(spark, f"{base}/quotes", QUOTE_SCHEMA)
    rows = BatchLog(spark, f"{base}/rows", TICKER_SCHEMA + ", live boolean")
    quarantine = BatchLog(spark, f"{base}/quarantine", QUARANTINE_SCHEMA)

    def apply(batch: DataFrame, batch_id: int) -> None:
        parsed = T.parse_payloads(batch).persist()
        try:
            quarantine.write(T.quarantine(parsed), batch_id)
            new_quotes = T.last_price_quotes(parsed)
            quotes.write(new_quotes, batch_id)
            all_quotes = quotes.read(before=batch_id + 1).drop("batch").distinct()
            # Rates and quotes meet in buckets as long as a rate is valid: its own and the next.
            width, at = max_age_seconds * 1_000_000, F.unix_micros("check_time")
            new_rates = new_quotes.filter(F.col("subject") == rate_subject).select(at.alias("r")).distinct() \
                .withColumn("bucket", F.explode(F.array(F.floor(F.col("r") / width), F.floor(F.col("r") / width) + 1)))
            served = all_quotes.withColumn("bucket", F.floor(at / width)).join(new_rates, "bucket") \
                .filter((at >= F.col("r")) & (at <= F.col("r") + width)).select(all_quotes.columns)
            touched = new_quotes.unionByName(served).select("check_time", "subject").distinct()
            listed = T.pairs_of(pairs, CEX_LAST).select(F.col("name").alias("subject"), "address")
            keys = touched.join(listed, "subject").select("check_time", F.lit(CEX_LAST).alias("platform"), "address")
            fresh = T.convert_last_prices(all_quotes, pairs, rate_subject, max_age_seconds) \
                .join(keys.select("check_time", "address"), ["check_time", "address"], "left_semi")
            last = keys.join(fresh, KEY, "left").withColumn("live", F.col("price").isNotNull())
            book = T.order_book_tickers(parsed, pairs).withColumn("live", F.lit(True))
            rows.write(last.select(*book.columns).unionByName(book), batch_id)
        finally:
            parsed.unpersist()

    source = stream_table(spark, location, "landed_payloads", max_files)
    run_available(source.writeStream.foreachBatch(apply), f"{base}/checkpoint")
    newest = Window.partitionBy(*KEY).orderBy(F.col("batch").desc())
    latest = rows.read().withColumn("_r", F.row_number().over(newest)).filter(F.col("_r") == 1)
    return latest.filter(F.col("live")).select(*[c.split()[0] for c in TICKER_SCHEMA.split(", ")]).distinct()

