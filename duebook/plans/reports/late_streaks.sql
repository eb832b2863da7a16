WITH installments AS (
    SELECT company_id, bill_id, installment_id, sum(coalesce(balance_allocated, 0)) AS balance,
           bool_or(balance_allocated > 0 OR settled_date > due_date) IS TRUE AS late
    FROM stored_ledger
    WHERE company_id IS NOT NULL AND bill_id IS NOT NULL AND installment_id IS NOT NULL
      AND due_date < DATE '2024-12-31'
    GROUP BY company_id, bill_id, installment_id)
SELECT company_id, bill_id, min(installment_id) AS first_installment,
       max(installment_id) AS last_installment, count(*) AS streak_length,
       sum(balance)::DECIMAL(23, 2) AS open_balance, bool_or(is_last) AS ongoing
FROM (SELECT *, lead(installment_id) OVER bill IS NULL AS is_last,
             row_number() OVER bill - row_number() OVER (PARTITION BY company_id, bill_id, late
                                                         ORDER BY installment_id) AS island
      FROM installments
      WINDOW bill AS (PARTITION BY company_id, bill_id ORDER BY installment_id))
WHERE late
GROUP BY company_id, bill_id, island
HAVING streak_length >= 3
