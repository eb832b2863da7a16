-- uses: written_rows
SELECT n.run_no, row_key, n.company_id, n.bill_id, n.installment_id,
       o.settled_amount AS old_settled, n.settled_amount AS new_settled,
       o.settled_date AS old_date, n.settled_date AS new_date,
       CASE WHEN n.took_payment THEN 'payment_lower' WHEN n.took_statement THEN 'statement_only'
            ELSE 'no_match' END AS cause
FROM written_rows n JOIN written_rows o USING (row_key)
WHERE n.version_no = o.version_no + 1 AND o.settled_amount > greatest(n.settled_amount, 0)
