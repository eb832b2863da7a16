-- uses: offered_rows
WITH texts AS (
    SELECT run_no, row_key, record_id, entry_pos, step,
           max(step) FILTER (row_hash IS DISTINCT FROM old_hash)
               OVER (PARTITION BY row_key ORDER BY step) AS held_step,
           COLUMNS(* EXCLUDE (ledger_id, updated_at, inserted_at, record_id, entry_pos, run_no,
                              took_payment, took_statement, row_key, row_hash, offered_at, step,
                              old_hash))::VARCHAR
    FROM offered_rows),
cells AS (
    FROM texts
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (
        COLUMNS(* EXCLUDE (run_no, row_key, record_id, entry_pos, step, held_step)))))
SELECT sent.run_no, row_key, column_name,
       CASE WHEN held.cell IS NULL AND sent.cell = '' THEN 'null_to_empty'
            WHEN held.cell = '' AND sent.cell IS NULL THEN 'empty_to_null'
            ELSE 'other' END AS change_kind,
       held.cell AS held_value, sent.cell AS sent_value, sent.record_id, sent.entry_pos
FROM cells sent JOIN cells held USING (row_key, column_name)
WHERE held.step = sent.held_step AND sent.cell IS DISTINCT FROM held.cell
