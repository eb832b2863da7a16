-- uses: digested_rows
SELECT run_no, row_key, row_hash, record_id, entry_pos, original_allocated,
       count(*) OVER rivals AS candidates, count(DISTINCT row_hash) OVER rivals AS versions,
       (sum(original_allocated) OVER rivals - original_allocated)::DECIMAL(23, 2)
           AS dropped_original
FROM digested_rows
WHERE run_no IS NOT NULL
WINDOW rivals AS (PARTITION BY run_no, row_key)
QUALIFY row_number() OVER (rivals ORDER BY record_id DESC, entry_pos DESC) = 1
