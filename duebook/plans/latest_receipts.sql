-- The receipts of each installment's latest payment record.
-- uses: payment_receipts
SELECT * FROM payment_receipts
WHERE record_id IN (
    SELECT first(record_id ORDER BY run_no DESC, record_id DESC)
    FROM payment_feed
    WHERE company_id IS NOT NULL AND bill_id IS NOT NULL AND installment_id IS NOT NULL
    GROUP BY company_id, bill_id, installment_id)
