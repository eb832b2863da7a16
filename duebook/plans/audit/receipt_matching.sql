-- uses: payment_receipts, statement_entries
WITH paid AS (
    SELECT *, round(coalesce(net_amount, 0), 2)::DECIMAL(23, 2) AS amount,
           row_number() OVER (PARTITION BY record_id, amount
                              ORDER BY payment_date NULLS LAST, receipt_pos)::INT AS nth
    FROM payment_receipts
    WHERE record_id IN (SELECT max(record_id) FROM payment_feed
                        GROUP BY run_no, company_id, bill_id, installment_id)),
stated AS (
    SELECT *, round(coalesce(receipt.net_receipt, 0), 2)::DECIMAL(23, 2) AS amount,
           row_number() OVER (PARTITION BY record_id, entry_pos, amount
                              ORDER BY receipt.receipt_date NULLS LAST, place)::INT AS nth
    FROM (SELECT *, unnest(receipts) AS receipt, generate_subscripts(receipts, 1) AS place
          FROM (SELECT DISTINCT ON (run_no, company_id, bill_id, installment_id) *
                FROM statement_entries ORDER BY record_id DESC, entry_pos DESC)))
SELECT run_no, company_id, bill_id, installment_id, amount, nth,
       CASE WHEN place IS NULL THEN 'payment_only' WHEN receipt_pos IS NULL THEN 'statement_only'
            ELSE 'paired' END AS status,
       receipt_pos AS payment_pos, (place - 1)::INT AS statement_pos,
       (receipt.receipt_date - payment_date)::INT AS day_gap
FROM paid FULL JOIN stated USING (run_no, company_id, bill_id, installment_id, amount, nth)
WHERE company_id IS NOT NULL AND bill_id IS NOT NULL AND installment_id IS NOT NULL
