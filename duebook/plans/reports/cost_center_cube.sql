SELECT grouping(cost_center_id, category_id, due_year)::INT AS rolled_up,
       cost_center_id, category_id, due_year,
       count(*) AS row_count, count(DISTINCT customer_id) AS customer_count,
       coalesce(sum(original_allocated), 0)::DECIMAL(23, 2) AS billed,
       coalesce(sum(balance_allocated), 0)::DECIMAL(23, 2) AS balance,
       coalesce(sum(settled_amount), 0)::DECIMAL(23, 2) AS settled,
       coalesce(sum(addition_amount), 0)::DECIMAL(23, 2) AS additions,
       coalesce(sum(discount_amount), 0)::DECIMAL(23, 2) AS discounts
FROM (SELECT *, year(due_date)::INT AS due_year FROM stored_ledger)
GROUP BY CUBE (cost_center_id, category_id, due_year)
HAVING row_count > 0
