WITH bills AS (
    SELECT *, sum(coalesce(original_allocated, 0)) OVER bill::DECIMAL(23, 2) AS billed
    FROM stored_ledger
    WHERE company_id IS NOT NULL AND bill_id IS NOT NULL
    WINDOW bill AS (PARTITION BY company_id, bill_id)
    QUALIFY ledger_id = min(ledger_id) OVER bill)
SELECT company_id, bill_id, customer_id, issue_date, billed,
       count(*) OVER alike AS group_size, min(bill_id) OVER alike AS first_bill_id
FROM bills
WHERE customer_id IS NOT NULL AND issue_date IS NOT NULL AND trim(document_number, ' ') <> ''
WINDOW alike AS (PARTITION BY company_id, customer_id, issue_date, billed,
                              upper(rtrim(strip_accents(document_number), ' ')))
QUALIFY group_size > 1
