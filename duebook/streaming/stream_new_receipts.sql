-- uses: payment_receipts
SELECT DISTINCT company_id, bill_id, installment_id, payment_date, account_number, net_amount,
       row_number() OVER (PARTITION BY record_id, payment_date, account_number, net_amount)::INT
           AS occurrence
FROM payment_receipts
WHERE company_id IS NOT NULL AND bill_id IS NOT NULL AND installment_id IS NOT NULL
