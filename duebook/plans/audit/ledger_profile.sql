WITH texts AS (
    SELECT COLUMNS(* EXCLUDE (ledger_id, updated_at, inserted_at))::VARCHAR FROM stored_ledger),
counts AS (
    SELECT column_name, cell, count(*) AS n
    FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    GROUP BY column_name, cell)
SELECT column_name,
       coalesce(max(n) FILTER (cell IS NULL), 0) AS null_count,
       coalesce(max(n) FILTER (cell = ''), 0) AS empty_count,
       count(cell) AS distinct_count,
       first(cell ORDER BY n DESC, cell) FILTER (cell IS NOT NULL) AS top_value,
       coalesce(max(n) FILTER (cell IS NOT NULL), 0) AS top_count,
       max(length(cell))::INT AS max_length
FROM counts
GROUP BY column_name
