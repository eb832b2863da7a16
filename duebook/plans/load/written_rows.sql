-- Every version that the ledger has held.
-- uses: offered_rows
SELECT *, row_number() OVER (PARTITION BY row_key ORDER BY step)::INT AS version_no
FROM offered_rows
WHERE row_hash IS DISTINCT FROM old_hash
