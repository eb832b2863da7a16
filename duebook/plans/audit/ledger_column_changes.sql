-- uses: written_rows
WITH texts AS (
    SELECT run_no, row_key, version_no,
           COLUMNS(* EXCLUDE (ledger_id, updated_at, inserted_at, record_id, entry_pos, run_no,
                              took_payment, took_statement, row_key, row_hash, offered_at, step,
                              old_hash, version_no))::VARCHAR
    FROM written_rows),
cells AS (
    FROM texts
    UNPIVOT INCLUDE NULLS (
        cell FOR column_name IN (COLUMNS(* EXCLUDE (run_no, row_key, version_no)))))
SELECT n.run_no, row_key, column_name, o.cell AS old_value, n.cell AS new_value
FROM cells n JOIN cells o USING (row_key, column_name)
WHERE n.version_no = o.version_no + 1 AND n.cell IS DISTINCT FROM o.cell
