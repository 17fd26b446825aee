"""ledgerloom: token-ledger, exchange and NFT analytics as Spark DataFrame jobs.

The package rebuilds current-state marts (swaps, balances, NFT owners and deals,
pool reserves), time-stamped history builds (token ranking, platform volume,
pool TVL) and monitoring findings from raw indexer tables, exchange payloads and
caller-supplied registries.  Every job is a composition of DataFrame operators
so that Catalyst and adaptive execution choose the physical plan.
"""

__all__ = ["config", "session"]
