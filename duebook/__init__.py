"""Accounts receivable on Spark: load three JSON feeds into one ledger, then audit and report."""

__version__ = "0.1.0"
