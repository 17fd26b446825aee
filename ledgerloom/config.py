"""Constants and parameter defaults shared by the jobs."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

# Native coin address, used as the token address of TON amounts.
NATIVE_COIN = "EQALc7nreOAMkyVwtkjjlvB0zteJJWUD_HQkMntfc5hMtZbw"

# Wrapped forms of the native coin, valued 1:1 with it.
WRAPPED_NATIVE = (
    "EQDgwAcHLYD5e1YuUChU1dkN7CGIL1geuylKpQfZrCkoDdXZ",
    "EQDMiA7nCzMJ0YawI97IFSe7eTeLQbudSQX9K8oqV_bsthUn",
    "EQCcebT51vAhorXZBgYEHWhy9ibTbtHzAtTzZ3enRoT2vh1o",
    "EQBtmZQ7PHE6iJBUjAP2AgSi_pMRnwkwC1Q1hrQw0NQFmgIE",
)

# Base assets: the native coin and its wrapped forms.
BASE_ASSETS = (NATIVE_COIN,) + WRAPPED_NATIVE

# Symbol shown for the native coin in pool reports.
NATIVE_SYMBOL = "TON"

NANO = 1_000_000_000

# Build time used when a job is run without an explicit one.
DEFAULT_AS_OF = datetime(2026, 12, 1, tzinfo=timezone.utc)

# Default backfill range of the history jobs (one week before DEFAULT_AS_OF).
DEFAULT_BACKFILL_START = DEFAULT_AS_OF - timedelta(days=7)

TOKEN_BUILD_STEP = timedelta(minutes=20)
TVL_BUILD_STEP = timedelta(hours=1)

# Fixed forward fee taken from the paying message of a native-to-token swap.
NATIVE_SWAP_FEE = 140_000_000

# Trades per side used for the last-trade price.
LAST_TRADES = 3
# Direct volume (whole TON) above which a price may value other trades.
MIN_PRICE_VOLUME = 100
# A ranked token is listed when rank > LIST_MIN_RANK or volume > LIST_MIN_VOLUME.
LIST_MIN_RANK = 100
LIST_MIN_VOLUME = 10

# Liquidity pricing: swaps per pair and base reserve (nano) needed for a price.
MIN_PAIR_SWAPS = 100
MIN_BASE_RESERVE = 1e11
PAIR_ACTIVITY_DAYS = 30

# Pool discovery defaults.
LP_TOKEN_PREFIX = "LP Token for"
WALLET_REPORTING_PLATFORM = "riverswap"
MASTER_REPORTING_PLATFORM = "tidevault"

# Exchange payload sources and the dollar-rate subject of the last-price feed.
CEX_LAST = "cex_last"
CEX_LIST = "cex_list"
CEX_BOOK = "cex_book"
USD_RATE_SUBJECT = "NATUSD"
USD_RATE_MAX_AGE_SECONDS = 60

# Report defaults.
TOP_MIN_VOLUME = 300
TOP_MAX_RANK = 10
PRICE_HISTORY_MAX_DAYS = 7
# Public gateway prefix that ipfs:// image links are rewritten to.
IPFS_GATEWAY = "https://w3s.link/ipfs/"

# Monitoring limits: (check, limit seconds, condition).
FRESHNESS_LIMITS = {
    "cex_last lag": 400,
    "cex_list lag": 400,
    "cex_book lag": 400,
    "swap lag": 3600,
    "chain lag": 60,
    "token operations lag": 1800,
    "token history lag": 1800,
}
PARSE_QUEUE_LIMIT = 3000
UNCHECKED_ACCOUNTS_LIMIT = 200
