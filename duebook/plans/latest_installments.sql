SELECT * FROM installment_feed
WHERE company_id IS NOT NULL AND bill_id IS NOT NULL AND installment_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY company_id, bill_id, installment_id
                               ORDER BY run_no DESC, record_id DESC)
