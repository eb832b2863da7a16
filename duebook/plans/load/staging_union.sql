-- uses: base_rows, pay_rows, ext_rows
SELECT record_type, record_id, coalesce(entry_pos, group_pos) AS item_pos, run_id,
       s.* EXCLUDE (record_type, record_id, entry_pos, group_pos, run_no)
FROM (SELECT 'BASE' AS record_type, * FROM base_rows
      UNION ALL BY NAME SELECT 'PAY' AS record_type, * FROM pay_rows
      UNION ALL BY NAME SELECT 'EXT' AS record_type, * FROM ext_rows) s
JOIN feed_runs USING (run_no)
