-- uses: receipt_categories
SELECT record_id,
       (row_number() OVER (PARTITION BY record_id ORDER BY min(line_order)) - 1)::INT AS group_pos,
       run_no, company_id, bill_id, installment_id, cost_center_id,
       first(cost_center_name ORDER BY line_order) AS cost_center_name,
       first(financial_category_id ORDER BY line_order) AS category_id,
       first(financial_category_name ORDER BY line_order) AS category_name,
       round(first(fraction ORDER BY line_order) * 100, 4)::DECIMAL(9, 4) AS rate,
       round(sum(coalesce(l.net_amount, 0) * fraction), 2)::DECIMAL(13, 2) AS settled_amount,
       max(payment_date) AS settled_date,
       round(sum(coalesce(l.addition_amount, 0) * fraction), 2)::DECIMAL(13, 2) AS addition_amount,
       round(sum(coalesce(l.discount_amount, 0) * fraction), 2)::DECIMAL(13, 2) AS discount_amount,
       settled_amount AS net_amount,
       first(account_number ORDER BY payment_date DESC, receipt_pos)
           FILTER (payment_date IS NOT NULL) AS account_number
FROM receipt_categories l
GROUP BY record_id, run_no, company_id, bill_id, installment_id, cost_center_id,
         coalesce(financial_category_id, '')
