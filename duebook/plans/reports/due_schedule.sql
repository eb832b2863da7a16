SELECT company_id, date_trunc('month', due_date)::DATE AS month_start, count(*) AS row_count,
       count(DISTINCT customer_id) AS customer_count,
       sum(balance_allocated)::DECIMAL(23, 2) AS amount_due,
       sum(amount_due) OVER (PARTITION BY company_id ORDER BY month_start)::DECIMAL(23, 2)
           AS cumulative_due,
       sum(balance_allocated / pow(1.12, (due_date - DATE '2024-12-31') / 365)) AS present_value
FROM stored_ledger
WHERE balance_allocated > 0 AND due_date >= DATE '2024-12-31'
GROUP BY company_id, month_start
