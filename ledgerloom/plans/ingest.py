"""Loading jobs: clean indexer tables and message trace roots."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.timecols import utc_date
from ..operators.traces import trace_roots as _trace_roots
from ..sources.sinks import append_builds, refresh_mart
from .common import ledger, mart_path, materialize

# Columns a transfer cannot lack, in the order their absence is reported.
TRANSFER_REQUIRED = ["msg_id", "originated_msg_id", "created_lt", "utime", "successful", "source_wallet",
                     "source_owner", "amount"]


def transfer_problems(df: DataFrame) -> F.Column:
    """Why a transfer row breaks the schema (first problem found), or null."""
    reason = F.when(F.col("amount") < 0, F.lit("negative amount"))
    for col in reversed(TRANSFER_REQUIRED):
        reason = F.when(F.col(col).isNull(), F.lit(f"null {col}")).otherwise(reason)
    return reason


def indexer_table_load(spark: SparkSession, location: str, path: str | None = None) -> DataFrame:
    """Load transfers with their declared schema into a table partitioned by event date.

    Rows breaking the schema go to a quarantine table with the reason; good rows
    are written once each with ``event_date`` (UTC date of ``utime``), replacing
    only the dates present in this load.
    """
    lg = ledger(spark, location)
    base = path or mart_path(spark, location, "clean_transfers")
    checked = lg.transfers.withColumn("reason", transfer_problems(lg.transfers))
    refresh_mart(checked.filter(F.col("reason").isNotNull()), f"{base}/quarantine", None)
    good = checked.filter(F.col("reason").isNull()).drop("reason").distinct() \
        .withColumn("event_date", utc_date(F.col("utime")))
    return append_builds(good, f"{base}/transfers", good.select("event_date"), "event_date")


def trace_roots(spark: SparkSession, location: str) -> DataFrame:
    """First message of every message's causal chain, with the chain depth."""
    return _trace_roots(ledger(spark, location).messages, materialize)


# DuckDB statement of the trace roots for messages without parent cycles
# (tables registered under their names).
TRACE_ROOTS_SQL = """
WITH RECURSIVE m AS (SELECT DISTINCT msg_id, in_tx_id, out_tx_id FROM messages),
par AS (SELECT m.msg_id, min(p.msg_id) AS parent FROM m LEFT JOIN m p ON p.in_tx_id = m.out_tx_id
        GROUP BY m.msg_id),
walk(msg_id, cur, depth) AS (
  SELECT msg_id, msg_id, 0 FROM par
  UNION ALL
  SELECT w.msg_id, p.parent, w.depth + 1 FROM walk w JOIN par p ON p.msg_id = w.cur WHERE p.parent IS NOT NULL)
SELECT msg_id, arg_max(cur, depth) AS root_msg_id, CAST(max(depth) AS INTEGER) AS depth FROM walk GROUP BY msg_id
"""
