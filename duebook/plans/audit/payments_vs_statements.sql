-- uses: ext_rows
WITH paid AS (
    SELECT DISTINCT ON (run_no, company_id, bill_id, installment_id) *,
           round(coalesce(list_sum([r.net_amount FOR r IN receipts]), 0), 2)::DECIMAL(23, 2)
               AS paid_total,
           list_max([r.payment_date FOR r IN receipts]) AS paid_date
    FROM payment_feed ORDER BY record_id DESC),
stated AS (
    SELECT DISTINCT ON (run_no, company_id, bill_id, installment_id) *
    FROM ext_rows ORDER BY record_id DESC, entry_pos DESC)
SELECT run_no, company_id, bill_id, installment_id, paid_total, paid_date, statement_net,
       statement_date,
       (coalesce(paid_total, 0) - coalesce(statement_net, 0))::DECIMAL(23, 2) AS difference,
       CASE WHEN stated.record_id IS NULL THEN 'payment_only'
            WHEN paid.record_id IS NULL THEN 'statement_only'
            WHEN difference <> 0 THEN 'amount_differs'
            WHEN paid_date IS DISTINCT FROM statement_date THEN 'date_differs'
            ELSE 'agrees' END AS status
FROM paid FULL JOIN stated USING (run_no, company_id, bill_id, installment_id)
WHERE company_id IS NOT NULL AND bill_id IS NOT NULL AND installment_id IS NOT NULL
