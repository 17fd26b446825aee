"""Changes of the swap mart per loading round, from state kept for each trace.

Transfers and messages arrive as streams.  Walks along messages are joins of streams: each join
keeps what has arrived by its key, and a new row reads only the rows it meets.  What they
find, and the legs of token-for-token swaps, goes to the state of its trace.  There, later legs can
come between two earlier ones, so that a swap no longer holds.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterable, Iterator
from decimal import Decimal

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import NATIVE_COIN, NATIVE_SWAP_FEE
from ..operators.swaps import SWAP_COLUMNS, wallet_tokens
from ..plans.common import SWAP_SCHEMA
from ..sources.sinks import path_exists
from ..sources.tables import Ledger
from .common import run_available, stream_dir, stream_table

CHANGE_SCHEMA = "round int, change int, " + SWAP_SCHEMA
_EVENT = "originated_msg_id bigint, round int, event string"
_OPEN = 2**31 - 1


def swap_mart_changes(spark: SparkSession, location: str, native: str = NATIVE_COIN, fee: int = NATIVE_SWAP_FEE,
                      max_files: int | None = None) -> DataFrame:
    """Process what has newly arrived; return the swaps that each loading round adds (1) or withdraws (-1).

    A row belongs to the round that ``load_rounds`` names for its message, else to round 0.  The mart after a
    round holds the swaps of all rows of that and earlier rounds, whatever the order in which they arrive here:
    a trace that gets a row of an old round corrects what it reported.  The table of changes
    is only ever appended to, so a change counts if its entries do not cancel out.  The stream's checkpoint and
    the table's log make each batch count once, also after a restart.
    """
    base = stream_dir(spark, location, "swap_changes")
    events = swap_events(spark, location, native, fee, max_files)
    changes = events.groupBy("originated_msg_id").applyInPandasWithState(
        _update_trace, "round int, change int, swap string", "events string, reported string", "append", "NoTimeout")
    swap = F.from_json("swap", SWAP_SCHEMA.replace("timestamp", "bigint")).alias("s")
    columns = [F.timestamp_seconds("s.swap_time").alias(c) if c == "swap_time" else F.col(f"s.{c}") for c in SWAP_COLUMNS]
    rows = changes.select("round", "change", swap).select("round", "change", *columns)
    run_available(rows.writeStream.format("parquet").outputMode("append").option("path", f"{base}/changes"), f"{base}/checkpoint")
    if not path_exists(spark, f"{base}/changes"):
        return spark.createDataFrame([], CHANGE_SCHEMA)
    log = spark.read.schema(CHANGE_SCHEMA).parquet(f"{base}/changes")
    net = log.groupBy("round", *SWAP_COLUMNS).agg(F.sum("change").cast("int").alias("change")).where("change <> 0")
    return net.select("round", "change", *SWAP_COLUMNS)


def swap_events(spark: SparkSession, location: str, native: str, fee: int, max_files: int | None) -> DataFrame:
    """Stream of swap legs and of whole swaps with the round that completes them, as JSON, by trace."""
    lg = Ledger(spark, location)
    rounds = lg.table("load_rounds")
    transactions = lg.transactions.select("tx_id")
    pools = lg.dex_pools.distinct()

    def landed(name: str) -> DataFrame:
        return stream_table(spark, location, name, max_files).join(rounds, "msg_id", "left").fillna(0, ["round"])

    def sent_from(**names: str) -> DataFrame:
        return landed("messages").select(*[F.col(old).alias(new) for new, old in names.items()])

    def existing(rows: DataFrame, column: str) -> DataFrame:
        return rows.join(transactions.withColumnRenamed("tx_id", column), column, "left_semi")

    transfers = landed("jetton_transfers").where("successful").join(wallet_tokens(lg.wallets, "source_wallet"), "source_wallet")

    sells = pools.where("type = 'token2ton' AND sub_op IS NOT NULL").select("platform", F.col("address").alias("destination_owner"), "sub_op")
    sold = transfers.join(sells.distinct(), ["destination_owner", "sub_op"])
    step = existing(sold.join(sent_from(msg_id="msg_id", tx1="in_tx_id"), "msg_id"), "tx1")
    step = existing(step.join(sent_from(tx1="out_tx_id", tx2="in_tx_id", round2="round"), "tx1"), "tx2")
    step = existing(step.join(sent_from(tx2="out_tx_id", tx3="in_tx_id", round3="round"), "tx2"), "tx3")
    paid = step.join(sent_from(tx3="out_tx_id", source_owner="destination", value="value", round4="round"), ["tx3", "source_owner"])
    sold = _swap(paid, ["round", "round2", "round3", "round4"], "source_owner",
                 F.col("jetton_master"), F.col("amount"), F.lit(native), F.col("value"))

    payers = pools.where("type = 'ton2token'").select(F.col("address").alias("source_owner")).distinct()
    bought = transfers.join(payers, "source_owner", "left_semi").join(sent_from(msg_id="msg_id", tx0="out_tx_id"), "msg_id")
    bought = bought.join(sent_from(tx0="in_tx_id", destination_owner="source", pool="destination", pool_op="op", value="value", round2="round"),
                         ["tx0", "destination_owner"])
    platforms = pools.where("sub_op IS NOT NULL").select("platform", F.col("address").alias("pool"), F.col("sub_op").alias("pool_op")).distinct()
    bought = _swap(bought.join(platforms, ["pool", "pool_op"]), ["round", "round2"], "destination_owner",
                   F.lit(native), F.col("value") - F.lit(Decimal(fee)), F.col("jetton_master"), F.col("amount"))

    legs = transfers.where("query_id IS NOT NULL")
    into = legs.join(pools.where("type = 'in'").select("platform", F.col("address").alias("destination_owner"),
                                                       F.col("sub_op").alias("pool_op")), "destination_owner")
    into = into.where("pool_op IS NULL OR pool_op = sub_op")
    out = legs.join(pools.where("type = 'out'").select("platform", F.col("address").alias("source_owner"),
                                                       F.col("sub_op").alias("pool_op")), "source_owner")
    return sold.union(bought).union(_leg(into, "in", "source_owner", "sub_op")).union(_leg(out, "out", "destination_owner", "pool_op"))


def _swap(rows: DataFrame, rounds: list[str], owner: str, src_token: F.Column, src_amount: F.Column,
          dst_token: F.Column, dst_amount: F.Column) -> DataFrame:
    """Whole swaps as events; the round is that of the last row needed."""
    values = [F.col("msg_id"), F.col("originated_msg_id"), F.col("platform"), F.col("utime"), F.col(owner), src_token,
              src_amount.cast("decimal(38,0)").cast("string"), F.col(owner), dst_token, dst_amount.cast("string")]
    swap = F.to_json(F.struct(*[v.alias(c) for v, c in zip(values, SWAP_COLUMNS)]), {"ignoreNullFields": "false"})
    return rows.select("originated_msg_id", F.greatest(*rounds).alias("round"), swap.alias("event"))


def _leg(rows: DataFrame, side: str, trader: str, op: str) -> DataFrame:
    leg = F.struct(F.lit(side).alias("side"), "platform", "query_id", F.col(trader).alias("trader"), "msg_id", "created_lt", "utime",
                   F.col("jetton_master").alias("token"), F.col("amount").cast("string").alias("amount"), F.col(op).alias("op"))
    return rows.select("originated_msg_id", "round", F.to_json(leg, {"ignoreNullFields": "false"}).alias("event"))


def _update_trace(key: tuple, batches: Iterable[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """Add the new events of a trace and report how its changes differ from those reported before."""
    events, reported = (json.loads(part) for part in state.get) if state.exists else ({}, [])
    known = dict(events)
    for batch in batches:
        for event, at in zip(batch["event"], batch["round"]):
            events[event] = min(int(at), events.get(event, _OPEN))
    if events == known:
        return
    changes = trace_changes(key[0], events)
    before = {(at, swap): change for at, swap, change in reported}
    state.update((json.dumps(events), json.dumps([[*at_swap, change] for at_swap, change in changes.items()])))
    rows = [(at, changes.get((at, swap), 0) - before.get((at, swap), 0), swap) for at, swap in sorted({*changes, *before})]
    yield pd.DataFrame([r for r in rows if r[1]], columns=["round", "change", "swap"]).astype({"round": "int32", "change": "int32"})


def trace_changes(trace: int, events: dict[str, int]) -> dict[tuple[int, str], int]:
    """Rounds in which swaps of a trace appear (1) or are withdrawn (-1).

    ``events`` gives the round of each leg and each whole swap.  Two legs make a swap from the round that completes
    them until another leg of some swap lies between them, or beside the first.
    """
    spans = defaultdict(list)  # swap -> rounds in which it holds
    first, second = [], defaultdict(list)
    for text, at in events.items():
        event = json.loads(text)
        if "side" not in event:
            spans[text].append((at, _OPEN))
        elif event["side"] == "in":
            first.append((event, at))
        else:
            second[event["platform"], event["query_id"], event["trader"]].append((event, at))
    pairs, legs = [], {}
    for a, at_a in first:
        for b, at_b in second[a["platform"], a["query_id"], a["trader"]]:
            if a["trader"] is not None and a["token"] != b["token"] and a["created_lt"] < b["created_lt"] and b["op"] in (None, a["op"]):
                at = max(at_a, at_b)
                pairs.append((a, b, at))
                for leg in (a, b):
                    name = leg["created_lt"], leg["msg_id"]
                    legs[name] = min(at, legs.get(name, _OPEN))
    for a, b, at in pairs:
        end = min((r for (lt, leg), r in legs.items() if a["created_lt"] <= lt < b["created_lt"] and leg != a["msg_id"]), default=_OPEN)
        if at < end:
            values = (a["msg_id"], int(trace), a["platform"], a["utime"], a["trader"], a["token"], a["amount"], a["trader"], b["token"], b["amount"])
            spans[json.dumps(dict(zip(SWAP_COLUMNS, values)), separators=(",", ":"), ensure_ascii=False)].append((at, end))
    changes = {}
    for swap, held in spans.items():
        holds = False
        for at in sorted({r for span in held for r in span if r < _OPEN}):
            now = any(begin <= at < end for begin, end in held)
            if now != holds:
                changes[at, swap] = 1 if now else -1
            holds = now
    return changes
