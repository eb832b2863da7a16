SELECT company_id, bill_id,
       lag(installment_id, 1, 0) OVER (PARTITION BY company_id, bill_id ORDER BY installment_id) + 1
           AS gap_from,
       installment_id - 1 AS gap_to, installment_id - gap_from AS missing_count,
       min(due_date) AS next_due_date
FROM stored_ledger
WHERE company_id IS NOT NULL AND bill_id IS NOT NULL AND installment_id >= 1
GROUP BY company_id, bill_id, installment_id
QUALIFY missing_count > 0
