-- The starting ledger and each applied run's batch, numbered per row key.
-- uses: digested_rows
SELECT *, row_number() OVER steps AS step, lag(row_hash) OVER steps AS old_hash
FROM (SELECT d.*, coalesce(started_at, updated_at) AS offered_at
      FROM digested_rows d LEFT JOIN feed_runs USING (run_no)
      WHERE d.run_no IS NULL OR started_at IS NOT NULL
      QUALIFY 1 = row_number() OVER (PARTITION BY d.run_no, row_key
                                     ORDER BY ledger_id DESC, record_id DESC, entry_pos DESC))
WINDOW steps AS (PARTITION BY row_key ORDER BY run_no NULLS FIRST)
