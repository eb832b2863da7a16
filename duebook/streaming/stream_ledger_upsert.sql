-- uses: digested_rows
SELECT row_key, run_no, row_hash,
       * EXCLUDE (row_key, run_no, row_hash, ledger_id, updated_at, inserted_at, record_id,
                  entry_pos, took_payment, took_statement)
FROM digested_rows
WHERE run_no IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY row_key
                               ORDER BY run_no DESC, record_id DESC, entry_pos DESC)
