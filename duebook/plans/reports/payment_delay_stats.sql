SELECT company_id, condition_type, count(*) AS row_count, count(*) FILTER (delay > 0) AS late_count,
       list(delay ORDER BY delay)[(row_count + 1) // 2] AS median_delay,
       list(delay ORDER BY delay)[(9 * row_count + 9) // 10] AS p90_delay,
       sum(delay * settled_amount::DECIMAL(20, 2)) / sum(settled_amount) AS weighted_delay,
       coalesce(sum(addition_amount), 0)::DECIMAL(23, 2) AS additions,
       coalesce(sum(discount_amount), 0)::DECIMAL(23, 2) AS discounts
FROM (SELECT *, (settled_date - due_date)::INT AS delay FROM stored_ledger)
WHERE delay IS NOT NULL AND settled_amount > 0
GROUP BY company_id, condition_type
