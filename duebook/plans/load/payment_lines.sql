-- uses: receipt_categories
SELECT record_id, receipt_pos, movement_pos, category_pos, run_no, company_id, bill_id,
       installment_id, payment_date, account_number, cost_center_id,
       financial_category_id AS category_id, financial_category_rate AS rate,
       round(coalesce(net_amount, 0) * fraction, 6)::DECIMAL(21, 6) AS net_share
FROM receipt_categories
