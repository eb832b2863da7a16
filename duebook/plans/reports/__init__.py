"""Reports on the ledger and the feeds: lookups, balances, cash and customers."""
