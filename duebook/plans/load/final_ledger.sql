-- The ledger after all runs, without the ids of new rows, which are free.
-- uses: written_rows
SELECT * EXCLUDE (ledger_id, updated_at, inserted_at, record_id, entry_pos, run_no, took_payment,
                  took_statement, offered_at, step, old_hash, version_no),
       first(ledger_id) OVER versions AS stored_id,
       offered_at AS updated_at,
       first(coalesce(w.inserted_at, offered_at)) OVER versions AS inserted_at
FROM written_rows w
WINDOW versions AS (PARTITION BY row_key ORDER BY version_no)
QUALIFY lead(version_no) OVER versions IS NULL
