"""Models trained on the ledger: late payment prediction, customer segments and cash forecasts."""
