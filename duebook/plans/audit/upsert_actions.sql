-- uses: offered_rows, written_rows
SELECT n.run_no, n.row_key,
       CASE WHEN o.row_hash IS NULL THEN 'insert' WHEN o.row_hash = n.row_hash THEN 'unchanged'
            ELSE 'update' END AS action,
       o.row_hash AS old_hash, n.row_hash AS new_hash,
       (n.balance_allocated - coalesce(o.balance_allocated, 0))::DECIMAL(23, 2) AS balance_change,
       (n.settled_amount - coalesce(o.settled_amount, 0))::DECIMAL(23, 2) AS settled_change
FROM offered_rows n ASOF LEFT JOIN written_rows o ON n.row_key = o.row_key AND n.step > o.step
WHERE n.run_no IS NOT NULL
