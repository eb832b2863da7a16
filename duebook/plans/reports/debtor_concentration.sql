SELECT * EXCLUDE (whole), cumulative / whole AS cumulative_share,
       CASE WHEN cumulative - balance < 0.80 * whole THEN 'A'
            WHEN cumulative - balance < 0.95 * whole THEN 'B' ELSE 'C' END AS tier
FROM (SELECT *, row_number() OVER ranking AS place,
             sum(balance) OVER ranking::DECIMAL(23, 2) AS cumulative,
             sum(balance) OVER () AS whole
      FROM (SELECT customer_id, sum(balance_allocated)::DECIMAL(23, 2) AS balance
            FROM stored_ledger GROUP BY customer_id)
      WHERE customer_id IS NOT NULL AND balance > 0
      WINDOW ranking AS (ORDER BY balance DESC, customer_id))
