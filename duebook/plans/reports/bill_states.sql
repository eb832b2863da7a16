-- Each bill's state at every month end of its life.
WITH dated AS (
    FROM stored_ledger
    WHERE company_id IS NOT NULL AND bill_id IS NOT NULL
      AND issue_date IS NOT NULL AND due_date IS NOT NULL),
month_ends AS (
    SELECT company_id, bill_id,
           last_day(unnest(generate_series(date_trunc('month', min(issue_date)), DATE '2024-12-01',
                                           INTERVAL 1 MONTH))) AS month_end
    FROM dated GROUP BY company_id, bill_id)
SELECT company_id, bill_id, month_end, sum(greatest(balance_allocated, 0)) AS balance,
       month_end - min(due_date) FILTER (balance_allocated > 0 OR settled_date > month_end) AS days,
       CASE WHEN days IS NULL THEN 'closed' WHEN days <= 0 THEN 'current'
            WHEN days <= 30 THEN 'late_30' WHEN days <= 60 THEN 'late_60'
            WHEN days <= 90 THEN 'late_90' ELSE 'default' END AS state
FROM month_ends JOIN dated USING (company_id, bill_id)
GROUP BY company_id, bill_id, month_end
