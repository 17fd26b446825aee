"""Declared schemas of the input tables and a loader that applies them.

Inputs are read with their declared schema rather than an inferred one, so that a
changed file fails at the scan and so that Parquet column pruning and predicate
pushdown see the exact columns each job uses.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMAS: dict[str, str] = {
    "jetton_transfers": (
        "msg_id bigint, originated_msg_id bigint, query_id string, created_lt bigint, "
        "utime bigint, successful boolean, source_wallet string, source_owner string, "
        "destination_owner string, amount decimal(38,0), sub_op bigint"
    ),
    "messages": (
        "msg_id bigint, in_tx_id bigint, out_tx_id bigint, source string, "
        "destination string, value decimal(38,0), op bigint, created_lt bigint"
    ),
    "chain_transactions": (
        "tx_id bigint, lt bigint, utime bigint, fee decimal(38,0), "
        "action_result_code int, compute_exit_code int"
    ),
    "account_state": (
        "state_id bigint, address string, last_tx_lt bigint, balance decimal(38,0), "
        "check_time bigint, code_hash string, data string"
    ),
    "jetton_wallets": (
        "address string, owner string, jetton_master string, balance decimal(38,0), "
        "state_id bigint"
    ),
    "jetton_master": (
        "address string, symbol string, name string, decimals int, admin_address string, "
        "image string, image_data string"
    ),
    "jetton_supply": (
        "wallet string, kind string, amount decimal(38,0), created_lt bigint, utime bigint, "
        "successful boolean"
    ),
    "registries": (
        "registry string, platform string, address string, type string, sub_op bigint, "
        "name string, token string, token_position int, decimals int, price_multiplier double"
    ),
    "nft_item": "address string, owner string, collection string, state_id bigint",
    "nft_transfers": (
        "nft_item string, current_owner string, new_owner string, created_lt bigint, "
        "utime bigint, successful boolean"
    ),
    "nft_item_sale": "address string, owner string, price decimal(38,0)",
    "landed_payloads": (
        "payload_id bigint, check_time timestamp, source string, subject string, "
        "method string, payload string"
    ),
    "load_rounds": "msg_id bigint, round int",
    "reserve_history": (
        "build_time timestamp, platform string, address string, jetton_a string, jetton_b string, "
        "balance_a decimal(38,0), balance_b decimal(38,0), swaps_cnt bigint"
    ),
}

# Tables whose repeated rows are exact copies sharing this key: deduplicating on
# the key alone is equivalent to a full-row distinct and shuffles only the key.
COPY_KEYS: dict[str, list[str]] = {
    "jetton_transfers": ["msg_id"],
    "messages": ["msg_id"],
    "jetton_wallets": ["state_id"],
}


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read one input table from ``location`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(location, name))


def distinct_rows(df: DataFrame, name: str, columns: list[str] | None = None) -> DataFrame:
    """Collapse exact repeated rows of table ``name`` after projecting ``columns``.

    For tables whose copies share a key the key alone is compared, which keeps the
    projection narrow; other tables compare the projected columns.
    """
    key = COPY_KEYS.get(name)
    if columns is not None:
        if key and all(k in columns for k in key):
            return df.select(*columns).dropDuplicates(key)
        df = df.select(*columns)
        return df.distinct()
    if key:
        return df.dropDuplicates(key)
    return df.distinct()


class Ledger:
    """Lazy access to the input tables found under one location.

    Each property is a fresh logical plan over the Parquet file; nothing is read
    until an action runs.  The cleaned views apply the documented copy rules.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def table(self, name: str) -> DataFrame:
        return load_table(self.spark, self.location, name)

    # -- raw tables -----------------------------------------------------------
    @property
    def transfers(self) -> DataFrame:
        return self.table("jetton_transfers")

    @property
    def messages(self) -> DataFrame:
        return self.table("messages")

    @property
    def transactions(self) -> DataFrame:
        return self.table("chain_transactions")

    @property
    def states(self) -> DataFrame:
        return self.table("account_state")

    @property
    def wallets(self) -> DataFrame:
        return self.table("jetton_wallets")

    @property
    def masters(self) -> DataFrame:
        return self.table("jetton_master")

    @property
    def supply(self) -> DataFrame:
        return self.table("jetton_supply")

    @property
    def registries(self) -> DataFrame:
        return self.table("registries")

    @property
    def nft_items(self) -> DataFrame:
        return self.table("nft_item")

    @property
    def nft_transfers(self) -> DataFrame:
        return self.table("nft_transfers")

    @property
    def nft_sales(self) -> DataFrame:
        return self.table("nft_item_sale")

    @property
    def payloads(self) -> DataFrame:
        return self.table("landed_payloads")

    @property
    def reserve_history(self) -> DataFrame:
        return self.table("reserve_history")

    # -- registries -----------------------------------------------------------
    def registry(self, name: str) -> DataFrame:
        return self.registries.filter(F.col("registry") == name)

    @property
    def dex_pools(self) -> DataFrame:
        return self.registry("dex_pools_info").select("platform", "address", "type", "sub_op")

    @property
    def lp_info(self) -> DataFrame:
        return self.registry("lp_info").select("platform", "address", "type")

    @cached_property
    def cex_pairs(self) -> DataFrame:
        return self.registry("cex_pairs").select(
            "platform", "name", "token", "address", "token_position", "decimals",
            "price_multiplier")
