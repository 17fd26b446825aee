"""DataFrame-in, DataFrame-out operators of the ledger, market, pool and NFT marts."""
