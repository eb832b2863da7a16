SELECT company_id,
       row_number() OVER (PARTITION BY company_id
                          ORDER BY sum(balance_allocated) DESC, customer_id)::INT AS place,
       customer_id, first(customer_name ORDER BY ledger_id DESC) AS customer_name,
       sum(balance_allocated)::DECIMAL(23, 2) AS overdue, count(DISTINCT bill_id) AS bill_count,
       min(due_date) AS oldest_due_date,
       overdue / sum(overdue) OVER (PARTITION BY company_id) AS share
FROM stored_ledger
WHERE balance_allocated > 0 AND due_date < DATE '2024-12-31'
  AND company_id IS NOT NULL AND customer_id IS NOT NULL
GROUP BY company_id, customer_id
QUALIFY place <= 10
