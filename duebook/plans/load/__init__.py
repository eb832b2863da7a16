"""Load feed records into the ledger: flatten, stage, combine, upsert and export."""
