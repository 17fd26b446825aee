"""Swap mart jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import NATIVE_COIN, NATIVE_SWAP_FEE
from ..operators import swaps as S
from ..sources.sinks import refresh_mart
from .common import ledger, mart_path, swaps_of


def resolved_transfers(spark: SparkSession, location: str) -> DataFrame:
    """Successful transfers with the token of the sending wallet and the event time."""
    lg = ledger(spark, location)
    return S.resolve_transfers(lg.transfers, lg.wallets)


def token_to_native_swaps(spark: SparkSession, location: str, native: str = NATIVE_COIN) -> DataFrame:
    """Token sold for the native coin on direct pools (four-message walk)."""
    lg = ledger(spark, location)
    resolved = S.resolve_transfers(lg.transfers, lg.wallets)
    return S.token_to_native_swaps(resolved, lg.dex_pools, lg.messages, lg.transactions, native)


def native_to_token_swaps(spark: SparkSession, location: str, native: str = NATIVE_COIN,
                          fee: int = NATIVE_SWAP_FEE) -> DataFrame:
    """Native coin paid for a token on direct pools."""
    lg = ledger(spark, location)
    resolved = S.resolve_transfers(lg.transfers, lg.wallets)
    return S.native_to_token_swaps(resolved, lg.dex_pools, lg.messages, native, fee)


def paired_swaps(spark: SparkSession, location: str) -> DataFrame:
    """Token-for-token swaps made of two adjacent legs of one trace."""
    lg = ledger(spark, location)
    return S.paired_swaps(S.resolve_transfers(lg.transfers, lg.wallets), lg.dex_pools)


def dex_swaps_refresh(spark: SparkSession, location: str, path: str | None = None) -> DataFrame:
    """Rebuild the swap mart as a new version, failing on a repeated ``msg_id``."""
    lg = ledger(spark, location)
    target = path or mart_path(spark, location, "dex_swaps")
    return refresh_mart(swaps_of(lg), target, ["msg_id"])


# DuckDB statements of the same results over tables registered under their own
# names; the test suite runs them beside the jobs.
SWAP_CTES = """
WITH t AS (SELECT DISTINCT * FROM jetton_transfers WHERE successful),
w AS (SELECT DISTINCT address, jetton_master FROM jetton_wallets),
r AS (SELECT t.*, w.jetton_master, make_timestamp(t.utime * 1000000) AS swap_time
      FROM t JOIN w ON w.address = t.source_wallet),
m AS (SELECT DISTINCT * FROM messages),
tx AS (SELECT tx_id FROM chain_transactions),
p AS (SELECT DISTINCT platform, address, type, sub_op FROM registries WHERE registry = 'dex_pools_info'),
t2n AS (
  SELECT DISTINCT r.msg_id, r.originated_msg_id, p.platform, r.swap_time,
         r.source_owner AS swap_src_owner, r.jetton_master AS swap_src_token, r.amount AS swap_src_amount,
         r.source_owner AS swap_dst_owner,
         'EQALc7nreOAMkyVwtkjjlvB0zteJJWUD_HQkMntfc5hMtZbw' AS swap_dst_token, m4.value AS swap_dst_amount
  FROM r
  JOIN p ON p.type = 'token2ton' AND p.address = r.destination_owner AND p.sub_op = r.sub_op
  JOIN m m1 ON m1.msg_id = r.msg_id JOIN tx t1 ON t1.tx_id = m1.in_tx_id
  JOIN m m2 ON m2.out_tx_id = t1.tx_id JOIN tx t2 ON t2.tx_id = m2.in_tx_id
  JOIN m m3 ON m3.out_tx_id = t2.tx_id JOIN tx t3 ON t3.tx_id = m3.in_tx_id
  JOIN m m4 ON m4.out_tx_id = t3.tx_id AND m4.destination = r.source_owner),
n2t AS (
  SELECT DISTINCT r.msg_id, r.originated_msg_id, p2.platform, r.swap_time,
         r.destination_owner AS swap_src_owner,
         'EQALc7nreOAMkyVwtkjjlvB0zteJJWUD_HQkMntfc5hMtZbw' AS swap_src_token,
         CAST(m2.value - 140000000 AS DECIMAL(38,0)) AS swap_src_amount,
         r.destination_owner AS swap_dst_owner, r.jetton_master AS swap_dst_token, r.amount AS swap_dst_amount
  FROM r
  JOIN (SELECT DISTINCT address FROM p WHERE type = 'ton2token') p1 ON p1.address = r.source_owner
  JOIN m m1 ON m1.msg_id = r.msg_id
  JOIN m m2 ON m2.in_tx_id = m1.out_tx_id AND m2.source = r.destination_owner
  JOIN p p2 ON p2.address = m2.destination AND p2.sub_op = m2.op),
legs AS (SELECT * FROM r WHERE query_id IS NOT NULL),
cand AS (
  SELECT DISTINCT i.platform, a.originated_msg_id, a.swap_time, a.source_owner AS trader,
         a.msg_id AS msg_id_1, a.created_lt AS lt_1, a.jetton_master AS token_1, a.amount AS amount_1,
         b.msg_id AS msg_id_2, b.created_lt AS lt_2, b.jetton_master AS token_2, b.amount AS amount_2
  FROM legs a
  JOIN legs b ON a.originated_msg_id = b.originated_msg_id AND a.query_id = b.query_id
     AND a.msg_id <> b.msg_id AND a.source_owner = b.destination_owner
     AND a.jetton_master <> b.jetton_master AND a.created_lt < b.created_lt
  JOIN p i ON i.type = 'in' AND i.address = a.destination_owner AND (i.sub_op IS NULL OR i.sub_op = a.sub_op)
  JOIN p o ON o.type = 'out' AND o.address = b.source_owner AND (o.sub_op IS NULL OR o.sub_op = a.sub_op)
     AND o.platform = i.platform),
leg AS (SELECT originated_msg_id, msg_id_1 AS leg, lt_1 AS lt FROM cand
        UNION SELECT originated_msg_id, msg_id_2, lt_2 FROM cand),
leg_ranks AS (SELECT *, rank() OVER (PARTITION BY originated_msg_id ORDER BY lt) AS rnk FROM leg),
paired AS (
  SELECT DISTINCT c.msg_id_1 AS msg_id, c.originated_msg_id, c.platform, c.swap_time,
         c.trader AS swap_src_owner, c.token_1 AS swap_src_token, c.amount_1 AS swap_src_amount,
         c.trader AS swap_dst_owner, c.token_2 AS swap_dst_token, c.amount_2 AS swap_dst_amount
  FROM cand c
  JOIN leg_ranks r1 ON r1.originated_msg_id = c.originated_msg_id AND r1.leg = c.msg_id_1
  JOIN leg_ranks r2 ON r2.originated_msg_id = c.originated_msg_id AND r2.leg = c.msg_id_2
  WHERE r2.rnk = r1.rnk + 1),
swaps AS (SELECT * FROM paired UNION SELECT * FROM t2n UNION SELECT * FROM n2t)
"""

RESOLVED_TRANSFERS_SQL = SWAP_CTES + """
SELECT msg_id, originated_msg_id, query_id, created_lt, utime, source_wallet, source_owner, destination_owner,
       amount, sub_op, jetton_master, swap_time FROM r
"""
TOKEN_TO_NATIVE_SWAPS_SQL = SWAP_CTES + "SELECT * FROM t2n"
NATIVE_TO_TOKEN_SWAPS_SQL = SWAP_CTES + "SELECT * FROM n2t"
PAIRED_SWAPS_SQL = SWAP_CTES + "SELECT * FROM paired"
DEX_SWAPS_SQL = SWAP_CTES + "SELECT * FROM swaps"
