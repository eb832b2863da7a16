SELECT company_id, bill_id, installment_id, count(*) AS row_count,
       sum(coalesce(original_allocated, 0))::DECIMAL(23, 2) AS billed,
       sum(coalesce(balance_allocated, 0))::DECIMAL(23, 2) AS balance,
       sum(coalesce(settled_amount, 0) - coalesce(addition_amount, 0)
           + coalesce(discount_amount, 0))::DECIMAL(23, 2) AS principal_paid,
       (billed - balance - principal_paid)::DECIMAL(23, 2) AS gap,
       CASE WHEN gap < 0 THEN 'over_settled'
            WHEN balance = 0 AND principal_paid = 0 THEN 'closed_without_cash'
            ELSE 'under_settled' END AS problem
FROM stored_ledger
WHERE company_id IS NOT NULL AND bill_id IS NOT NULL AND installment_id IS NOT NULL
GROUP BY company_id, bill_id, installment_id
HAVING abs(gap) > 0.05 * row_count
