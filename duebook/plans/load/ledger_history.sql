-- uses: written_rows
SELECT row_key, version_no, run_no, row_hash, due_date, balance_allocated, settled_amount,
       offered_at AS valid_from,
       lead(offered_at) OVER (PARTITION BY row_key ORDER BY version_no) AS valid_to,
       version_no = max(version_no) OVER (PARTITION BY row_key) AS is_current
FROM written_rows
