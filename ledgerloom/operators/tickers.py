"""Exchange tickers from landed payloads: parse, convert to native-coin terms, pick latest polls.

Three payload shapes are supported: a per-symbol last-price quote in dollars with
a same-poll dollar rate of the native coin, a list quote in dollars converted by
a dollar-token price from the token history, and an order-book snapshot quoted
directly against the native coin.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import CEX_BOOK, CEX_LAST, CEX_LIST, USD_RATE_MAX_AGE_SECONDS, USD_RATE_SUBJECT
from ..functions import payloads as P
from ..operators.builds import BuildGrid, assign_spans

TICKER_COLUMNS = ["check_time", "platform", "address", "symbol", "price", "market_volume_ton_24"]

BOOK_ENTRY = ("array<struct<name:string, buyPrice:double, sellPrice:double, "
              "quoteVolume24h:double, mainVolume24h:double>>")


def parse_payloads(payloads: DataFrame) -> DataFrame:
    """Landed payloads with the parsed document ``v`` and a failure ``reason`` (null if usable)."""
    v = P.variant(F.col("payload"))
    out = payloads.withColumn("v", v)
    return out.withColumn("reason", P.failure_reason(F.col("source"), F.col("method"),
                                                     F.col("payload"), F.col("v")))


def quarantine(parsed: DataFrame) -> DataFrame:
    """Payloads that cannot be used, with the reason."""
    return parsed.filter(F.col("reason").isNotNull()).select("payload_id", "source", "subject", "reason")


def usable(parsed: DataFrame, source: str) -> DataFrame:
    return parsed.filter((F.col("source") == source) & F.col("reason").isNull())


def pairs_of(pairs: DataFrame, platform: str) -> DataFrame:
    return pairs.filter(F.col("platform") == platform)


def last_price_quotes(parsed: DataFrame) -> DataFrame:
    """Distinct (check_time, subject, last price, quote volume) of the last-price feed."""
    return usable(parsed, CEX_LAST).select(
        "check_time", "subject",
        P.number_at(F.col("v"), "$.lastPrice").alias("last_price"),
        P.number_at(F.col("v"), "$.quoteVolume").alias("quote_volume"),
    ).distinct()


def last_price_tickers(parsed: DataFrame, pairs: DataFrame, rate_subject: str = USD_RATE_SUBJECT,
                       max_age_seconds: int = USD_RATE_MAX_AGE_SECONDS) -> DataFrame:
    """Tickers of the last-price feed from parsed payloads (see ``convert_last_prices``)."""
    return convert_last_prices(last_price_quotes(parsed), pairs, rate_subject, max_age_seconds)


def convert_last_prices(quotes: DataFrame, pairs: DataFrame, rate_subject: str = USD_RATE_SUBJECT,
                        max_age_seconds: int = USD_RATE_MAX_AGE_SECONDS) -> DataFrame:
    """Dollar quotes divided by the newest dollar rate of the native coin at most ``max_age`` older.

    The as-of lookup is an equi-join on minute-sized time buckets (each rate is
    offered to its own and the following buckets) followed by a max per quote, so
    no unpartitioned window is needed.
    """
    rates = quotes.filter(F.col("subject") == rate_subject).select(
        F.col("check_time").alias("rate_time"), F.col("last_price").alias("rate"))
    listed = pairs_of(pairs, CEX_LAST).filter(F.col("name") != rate_subject).select(
        F.col("name").alias("subject"), "address", F.col("token").alias("symbol"))
    tokens = quotes.join(listed, "subject")
    width = max_age_seconds
    spread = max_age_seconds // width + 1

    def bucket(c):
        return F.floor(F.unix_micros(c) / F.lit(width * 1_000_000))

    rates = rates.withColumn("bucket", F.explode(F.sequence(bucket(F.col("rate_time")),
                                                            bucket(F.col("rate_time")) + spread)))
    matched = tokens.withColumn("bucket", bucket(F.col("check_time"))).join(rates, "bucket").filter(
        (F.col("rate_time") <= F.col("check_time"))
        & (F.unix_micros("rate_time") >= F.unix_micros("check_time") - F.lit(max_age_seconds * 1_000_000)))
    newest = matched.groupBy("check_time", "subject", "address", "symbol", "last_price", "quote_volume") \
        .agg(F.max(F.struct("rate_time", "rate")).alias("r"))
    ok = newest.filter(F.col("r.rate") > 0)
    return ok.select(
        "check_time", F.lit(CEX_LAST).alias("platform"), "address", "symbol",
        (F.col("last_price") / F.col("r.rate")).alias("price"),
        F.bround(F.col("quote_volume") / F.col("r.rate"), 0).cast("long").alias("market_volume_ton_24"),
    ).distinct()


def list_quotes(parsed: DataFrame, pairs: DataFrame) -> DataFrame:
    """First element of each list-shaped payload, in dollars, for registered subjects."""
    rows = usable(parsed, CEX_LIST).select(
        "check_time", "subject",
        P.number_at(F.col("v"), "$[0].last").alias("last_usd"),
        P.number_at(F.col("v"), "$[0].quote_volume").alias("quote_volume_usd"))
    listed = pairs_of(pairs, CEX_LIST).select(F.col("name").alias("subject"), "address",
                                              F.col("token").alias("symbol"))
    return rows.join(listed, "subject").select(
        "check_time", "address", "symbol", "last_usd", "quote_volume_usd").distinct()


def dollar_prices(history: DataFrame, pairs: DataFrame) -> DataFrame:
    """One dollar-token price per build of the token history: build_time, price.

    Dollar tokens are the order-book pairs' tokens with decimals 6. Of several in one build the
    most traded counts, then the greatest address.
    """
    dollars = pairs_of(pairs, CEX_BOOK).filter(F.col("decimals") == 6).select("address")
    return history.join(dollars, "address", "left_semi").groupBy("build_time").agg(
        F.max_by("price", F.struct("market_volume_ton", "address")).alias("price"))


def mart_rate_tickers(quotes: DataFrame, history: DataFrame, stable_token: str | None) -> DataFrame:
    """Convert dollar list quotes with the newest history price of a dollar token.

    ``history`` has (build_time, address, price).  For each quote the newest build
    at or before its check time that priced ``stable_token`` gives the rate, however
    old.  With ``stable_token`` None, ``history`` is taken as already restricted
    to the dollar token.  Builds are few (one per build time), so the lead window
    over them is small, and each build is matched to the quotes up to the next.
    """
    if stable_token is not None:
        history = history.filter(F.col("address") == stable_token)
    rates = history.select(
        F.col("build_time").alias("rate_time"), F.col("price").alias("rate")).distinct()
    spans = rates.withColumn("next_time", F.lead("rate_time").over(Window.orderBy("rate_time")))
    # A rate serves the quotes up to the next one; both meet by the day.
    last_quote = F.timestamp_micros(F.lit(quotes.agg(F.max(F.unix_micros("check_time"))).first()[0]).cast("long"))
    until = F.greatest("rate_time", F.coalesce("next_time", last_quote))
    spans = spans.withColumn("day", F.explode(F.sequence(F.to_date("rate_time"), F.to_date(until))))
    q = quotes.withColumn("day", F.to_date("check_time")).join(spans, "day").filter(
        (F.col("rate_time") <= F.col("check_time"))
        & (F.col("next_time").isNull() | (F.col("check_time") < F.col("next_time"))))
    return q.select(
        "check_time", F.lit(CEX_LIST).alias("platform"), "address", "symbol",
        (F.col("last_usd") * F.col("rate")).alias("price"),
        F.bround(F.col("quote_volume_usd") * F.col("rate"), 0).cast("long").alias("market_volume_ton_24"))


def book_entries(parsed: DataFrame) -> DataFrame:
    """One row per entry of successful order-book snapshots."""
    books = usable(parsed, CEX_BOOK).filter(
        F.coalesce(F.try_variant_get(F.col("v"), "$.success", "boolean"), F.lit(False)))
    entries = books.select("check_time", F.explode(F.try_variant_get(F.col("v"), "$.data", BOOK_ENTRY)).alias("e"))
    return entries.select("check_time", "e.*")


def order_book_tickers(parsed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Mid price (times an optional multiplier, inverted for position 1) and 24 h volume."""
    listed = pairs_of(pairs, CEX_BOOK).select("name", "address", F.col("token").alias("symbol"),
                                              "token_position", "price_multiplier")
    rows = book_entries(parsed).join(listed, "name")
    mid = (F.col("buyPrice") + F.col("sellPrice")) / 2 * F.coalesce(F.col("price_multiplier"), F.lit(1.0))
    price = F.when(F.col("token_position") == 1, F.try_divide(F.lit(1.0), mid)).otherwise(mid)
    volume = F.when(F.col("token_position") == 0, F.col("quoteVolume24h")).otherwise(F.col("mainVolume24h"))
    return rows.select(
        "check_time", F.lit(CEX_BOOK).alias("platform"), "address", "symbol",
        price.alias("price"), F.bround(volume, 0).cast("long").alias("market_volume_ton_24"),
    ).distinct()


def unknown_pairs(parsed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Order-book pair names missing from the registry, with first/last sighting and poll count."""
    listed = pairs_of(pairs, CEX_BOOK).select("name")
    unknown = book_entries(parsed).select("check_time", "name").join(listed, "name", "left_anti")
    return unknown.groupBy("name").agg(
        F.min("check_time").alias("first_seen"), F.max("check_time").alias("last_seen"),
        F.count_distinct("check_time").alias("polls"))


def tickers(parsed: DataFrame, pairs: DataFrame) -> DataFrame:
    """Ticker rows of the last-price and order-book feeds."""
    return last_price_tickers(parsed, pairs).unionByName(order_book_tickers(parsed, pairs))


def latest_polls(ticks: DataFrame, grid: BuildGrid) -> DataFrame:
    """Ticker rows of each platform's newest poll at or before every build time.

    Distinct poll times per platform are few (one per poll, not per token); each
    poll serves the builds from its time up to the next poll, found with a lead
    window partitioned by platform.
    """
    polls = ticks.select("platform", "check_time").distinct()
    polls = polls.withColumn("next_time", F.lead("check_time").over(
        Window.partitionBy("platform").orderBy("check_time")))

    def seconds(c):
        return F.unix_micros(c) / F.lit(1_000_000)

    spans = assign_spans(polls, seconds(F.col("check_time")), seconds(F.col("next_time")), grid)
    return ticks.join(spans.drop("next_time"), ["platform", "check_time"]).select(
        "build_time", "platform", "address", "price", "market_volume_ton_24")
