SELECT company_id, customer_id,
       sum(if(days <= 0, owed, 0))::DECIMAL(23, 2) AS not_due,
       sum(if(days BETWEEN 1 AND 30, owed, 0))::DECIMAL(23, 2) AS days_1_30,
       sum(if(days BETWEEN 31 AND 60, owed, 0))::DECIMAL(23, 2) AS days_31_60,
       sum(if(days BETWEEN 61 AND 90, owed, 0))::DECIMAL(23, 2) AS days_61_90,
       sum(if(days > 90, owed, 0))::DECIMAL(23, 2) AS over_90,
       sum(if(days IS NULL, owed, 0))::DECIMAL(23, 2) AS undated,
       sum(least(balance_allocated, 0))::DECIMAL(23, 2) AS credits,
       sum(balance_allocated)::DECIMAL(23, 2) AS total,
       max(days) FILTER (owed > 0)::INT AS oldest_days
FROM (SELECT *, DATE '2024-12-31' - due_date AS days, greatest(balance_allocated, 0) AS owed
      FROM stored_ledger)
WHERE balance_allocated <> 0
GROUP BY company_id, customer_id
