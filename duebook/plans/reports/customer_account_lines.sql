-- uses: latest_installments, latest_receipts
SELECT client_id AS customer_id, row_number() OVER account AS line_no, line_type, line_date,
       company_id, bill_id, installment_id, amount::DECIMAL(23, 2) AS amount,
       sum(amount) OVER account::DECIMAL(23, 2) AS running_balance
FROM (SELECT client_id, 'charge' AS line_type, due_date AS line_date, company_id, bill_id,
             installment_id, 0 AS receipt_pos, coalesce(original_amount, 0) AS amount
      FROM latest_installments
      UNION ALL
      SELECT client_id, 'receipt', payment_date, company_id, bill_id, installment_id, receipt_pos,
             round(coalesce(addition_amount, 0) - coalesce(net_amount, 0)
                   - coalesce(discount_amount, 0), 2)
      FROM latest_installments JOIN latest_receipts USING (company_id, bill_id, installment_id))
WHERE client_id IS NOT NULL
WINDOW account AS (PARTITION BY client_id
                   ORDER BY line_date NULLS LAST, line_type = 'receipt', company_id, bill_id,
                            installment_id, receipt_pos)
