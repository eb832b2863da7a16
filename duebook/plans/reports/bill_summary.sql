SELECT company_id, bill_id, count(DISTINCT installment_id) AS installment_count,
       count(DISTINCT installment_id) FILTER (is_open) AS open_count,
       min(due_date) FILTER (is_open) AS next_due_date,
       coalesce(sum(original_allocated), 0)::DECIMAL(23, 2) AS billed,
       coalesce(sum(balance_allocated), 0)::DECIMAL(23, 2) AS balance,
       coalesce(sum(settled_amount), 0)::DECIMAL(23, 2) AS settled,
       max(settled_date) AS last_settled_date,
       CASE WHEN open_count = 0 THEN 'closed' WHEN next_due_date < DATE '2024-12-31' THEN 'overdue'
            ELSE 'current' END AS status
FROM (SELECT *, sum(balance_allocated) OVER (PARTITION BY company_id, bill_id, installment_id) > 0
                AS is_open
      FROM stored_ledger)
WHERE company_id IS NOT NULL AND bill_id IS NOT NULL AND installment_id IS NOT NULL
GROUP BY company_id, bill_id
