-- uses: payment_receipts, receipt_categories
SELECT record_id, receipt_pos, r.run_no, r.company_id, r.bill_id, r.installment_id,
       count(DISTINCT movement_pos)::INT AS movement_count,
       coalesce(sum(financial_category_rate), 0)::DECIMAL(23, 8) AS weight,
       CASE movement_count WHEN 0 THEN 'unallocated' WHEN 1 THEN 'rates' ELSE 'repeated' END
           AS problem,
       round(coalesce(r.net_amount, 0) * (weight - 100) * 0.01, 2)::DECIMAL(23, 2) AS excess
FROM payment_receipts r LEFT JOIN receipt_categories USING (record_id, receipt_pos)
GROUP BY record_id, receipt_pos, r.run_no, r.company_id, r.bill_id, r.installment_id, r.net_amount
HAVING abs(weight - 100) > 0.01
