-- uses: digested_rows
SELECT ledger_id, row_key, row_hash FROM digested_rows WHERE run_no IS NULL
