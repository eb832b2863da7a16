-- Printing 24 decimals of a double shows on which side of half a cent it really lies.
-- uses: receipt_categories, pay_rows
WITH floats AS (
    SELECT record_id,
           row_number() OVER (PARTITION BY record_id ORDER BY min(line_order)) - 1 AS group_pos,
           list(coalesce(net_amount::VARCHAR::DOUBLE * financial_category_rate::VARCHAR::DOUBLE, 0)
                / 100 ORDER BY line_order) AS terms
    FROM receipt_categories
    GROUP BY record_id, cost_center_id, coalesce(financial_category_id, ''))
SELECT record_id, group_pos, run_no, company_id, bill_id, installment_id, net_amount AS exact_net,
       round(printf('%.24f', list_reduce(terms, lambda a, b: a + b))::DECIMAL(38, 24), 2)
           ::DECIMAL(13, 2) AS float_net,
       (exact_net - float_net)::DECIMAL(13, 2) AS drift
FROM pay_rows JOIN floats USING (record_id, group_pos)
WHERE drift <> 0
